"""Single load steps run alone over a folder of source tables.

Each function takes ``(spark, tables_dir)`` and applies one building block of
the loads - a scan, a column step, a count, a report or a sink - to the
stored tables, returning what it produced (sinks: the target read back).
They show each step's exact effect on real data and are how the steps are
checked one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableload.functions.trip_schema import YELLOW_FIELDS, YELLOW_TIMESTAMPS
from tableload.operators import columns
from tableload.operators.quality import schema_report
from tableload.plans.runs import work_database
from tableload.plans.trips import read_table, read_yellow_lines
from tableload.sinks import targets
from tableload.sources.parquet import scan_parquet


def _green_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/green_trips.parquet"


def scan_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The green trip Parquet data with its own schema."""
    return scan_parquet(spark, _green_path(tables_dir))


def parse_yellow_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both yellow trip times parsed as wall-clock timestamps; times that do
    not parse are null here (a load fails on them instead)."""
    raw = read_yellow_lines(spark, tables_dir).select("file_name", "line_no", *YELLOW_TIMESTAMPS)
    return columns.parse_timestamps(raw, YELLOW_TIMESTAMPS, on_error="null")


def normalize_yellow_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 raw yellow fields with every missing-value token as null."""
    raw = read_yellow_lines(spark, tables_dir).select("file_name", "line_no", *YELLOW_FIELDS)
    return columns.normalize_nulls_all(raw, YELLOW_FIELDS)


def stamp_green_month(spark: SparkSession, tables_dir: str, month: int = 3) -> DataFrame:
    """Green trips with ``month`` set to one run parameter (bigint)."""
    return columns.with_constant(scan_green(spark, tables_dir), "month", month)


def count_green_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of green rows, nulls and repeats included."""
    return columns.row_count(scan_green(spark, tables_dir))


def report_green_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each green column's Spark type and table SQL type."""
    return schema_report(scan_green(spark, tables_dir))


def append_green_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append green trips to a new table twice, the second time with the
    columns reversed; columns bind by name."""
    target = f"{work_database(spark)}.green_appended"
    green = scan_green(spark, tables_dir)
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    targets.append_table(green, target)
    targets.append_table(green.select(*reversed(green.columns)), target)
    return targets.read_target(spark, target)


def replace_zones_with_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill a table with the zone lookup, then replace schema and rows with green trips."""
    target = f"{work_database(spark)}.replaced"
    targets.replace_table(read_table(spark, tables_dir, "taxi_zones"), target)
    targets.replace_table(scan_green(spark, tables_dir), target)
    return targets.read_target(spark, target)


def write_green_parquet_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write green trips to one Parquet path twice; the second write replaces the first."""
    path = targets.new_folder(spark, "parquet-out")
    green = scan_green(spark, tables_dir)
    targets.write_parquet(green, path)
    targets.write_parquet(green, path)
    return spark.read.parquet(path)
