"""End-to-end jobs over typed data: Parquet loads, table resets and exports."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.functions.values import parse_month_argument
from tableload.operators.quality import schema_report
from tableload.sinks.targets import Target, create_table, read_target, replace_table, write_parquet


def log_schema(report: DataFrame) -> None:
    """Write a schema report to the log, one line per column."""
    for r in report.collect():
        logging.getLogger(__name__).info("%s %s (%s)", r["name"], r["sql_type"], r["spark_type"])


def load_parquet(spark: SparkSession, paths: str | list[str], target: Target,
                 show: Callable[[DataFrame], None] = log_schema) -> tuple[DataFrame, DataFrame]:
    """Replace ``target`` with a Parquet dataset as stored, without an index.

    First the schema is reported (each column with its SQL type, from the
    footers only) and handed to ``show``, then all rows are written with NaN as
    NULL.  The old table stays until the new one is complete.  Returns
    ``(schema report, target rows)``.
    """
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else paths))
    report = schema_report(df)
    show(report)
    replace_table(df, target)
    return report, read_target(spark, target)


def month_output(root: str, month: int) -> str:
    return f"{root.rstrip('/')}/month_{month:02d}"


def export_month(df: DataFrame, month: str | int, output_root: str) -> str:
    """Stamp ``month`` (bigint, last column) on every row and write that month's
    Parquet output, replacing only that month.  ``3`` and ``03`` are one month;
    anything but an integer 1 to 12 fails before writing.  Returns the path."""
    m = parse_month_argument(month)
    path = month_output(output_root, m)
    write_parquet(df.withColumn("month", F.lit(m).cast("bigint")), path)
    return path


def read_month_exports(spark: SparkSession, output_root: str) -> DataFrame:
    """Every month output written under ``output_root``."""
    return spark.read.parquet(f"{output_root.rstrip('/')}/month_*")


def export_by_pickup_month(df: DataFrame, output_root: str, pickup_col: str) -> None:
    """Write rows to one folder per pickup year and month
    (``pickup_year=YYYY/pickup_month=M``), replacing only the months present
    in ``df``; other months' folders stay as they are.

    Rows are brought together by month before the write; a month with many rows
    is split over as many tasks and files as its size asks for.
    """
    out = df.withColumn("pickup_year", F.year(pickup_col).cast("int")) \
            .withColumn("pickup_month", F.month(pickup_col).cast("int"))
    (out.hint("rebalance", "pickup_year", "pickup_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("pickup_year", "pickup_month").parquet(output_root))


def create_table_from_schema(df: DataFrame, target: Target) -> DataFrame:
    """Drop ``target`` and create it empty with ``df``'s columns; no rows are read."""
    create_table(df, target)
    return read_target(df.sparkSession, target)


def control_totals(df: DataFrame) -> DataFrame:
    """``df``'s schema report with each column's number of values, ``n_values``,
    and the exact sum, ``total``, of decimal columns."""
    exact = [f.name for f in df.schema.fields if f.dataType.typeName() == "decimal"]
    sums = df.agg(*(F.count(F.col(f"`{c}`")).alias(f"n{i}") for i, c in enumerate(df.columns)),
                  *(F.sum(F.col(f"`{c}`")).alias(f"t{i}") for i, c in enumerate(df.columns) if c in exact))
    rows = F.array(*(F.struct(F.lit(i).alias("position"), F.col(f"n{i}").alias("n_values"),
                              (F.col(f"t{i}") if c in exact else F.lit(None)).cast("decimal(28,2)").alias("total"))
                     for i, c in enumerate(df.columns)))
    return schema_report(df).join(sums.select(F.explode(rows).alias("r")).select("r.*"), "position")
