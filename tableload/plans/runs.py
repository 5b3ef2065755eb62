"""Runs of the jobs over a folder of source tables, ending in the table they produce.

Each function takes ``(spark, tables_dir)``, runs a job (or a short sequence
of runs, such as re-exporting a month) against the tables stored there, and
returns what the job's target holds afterwards.  Targets live in a database
and folders created fresh under the session's shared folder
(``spark.checkpoint.dir``), so runs never touch existing tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.operators.typing import compiled_methods
from tableload.plans import jobs
from tableload.plans.source_checks import load_yellow_lenient, quarantine_bad_yellow_lines
from tableload.plans.trips import read_table
from tableload.sinks.targets import new_folder, replace_table, workspace_root

_DATABASES: dict[str, str] = {}


def work_database(spark: SparkSession) -> str:
    """A database for run targets, located under the session's shared folder."""
    key = spark.sparkContext.applicationId
    if key not in _DATABASES:
        name = f"tableload_{uuid.uuid4().hex[:12]}"
        location = f"{workspace_root(spark)}/tableload-db/{name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
        _DATABASES[key] = name
    return _DATABASES[key]


def load_green_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace table ``greentaxi`` with the green trip Parquet data as stored."""
    _, table = jobs.load_parquet(spark, f"{tables_dir.rstrip('/')}/green_trips.parquet",
                                 f"{work_database(spark)}.greentaxi")
    return table


def export_green_months(spark: SparkSession, tables_dir: str,
                        months: tuple[str, ...] = ("1", "02", "01")) -> DataFrame:
    """Export green trips stamped for each month in turn; read back every month output."""
    root = new_folder(spark, "exports")
    green = read_table(spark, tables_dir, "green_trips")
    for m in months:
        jobs.export_month(green, m, root)
    return jobs.read_month_exports(spark, root)


def export_green_by_pickup_month(spark: SparkSession, tables_dir: str,
                                 rewrite: tuple[int, int] = (2023, 5)) -> DataFrame:
    """Write green trips to one folder per pickup month, then rewrite one
    month's rows; read back everything."""
    root = new_folder(spark, "exports")
    green = read_table(spark, tables_dir, "green_trips")
    jobs.export_by_pickup_month(green, root, "lpep_pickup_datetime")
    y, m = rewrite
    again = green.where((F.year("lpep_pickup_datetime") == y) & (F.month("lpep_pickup_datetime") == m))
    jobs.export_by_pickup_month(again, root, "lpep_pickup_datetime")
    return spark.read.parquet(root)


def reset_green_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a filled table of other columns with an empty one shaped like
    green trips, twice; read it back."""
    target = f"{work_database(spark)}.green_schema_only"
    spark.range(3).withColumnRenamed("id", "other").write.mode("overwrite").saveAsTable(target)
    green = read_table(spark, tables_dir, "green_trips")
    jobs.create_table_from_schema(green, target)
    return jobs.create_table_from_schema(green, target)


def lenient_yellow_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every yellow line typed leniently into a history table."""
    return load_yellow_lenient(spark, tables_dir, f"{work_database(spark)}.yellow_trips_history")


def quarantine_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failing yellow values, with their lines also written to a quarantine table."""
    return quarantine_bad_yellow_lines(spark, tables_dir,
                                       f"{work_database(spark)}.yellow_quarantine")


def refresh_file_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every file notice into a new catalog table."""
    from tableload.plans.notices import upsert_notices

    target = f"{work_database(spark)}.file_catalog_{uuid.uuid4().hex[:8]}"
    return upsert_notices(read_table(spark, tables_dir, "trip_files"), target)


def trip_fact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the table of clean trips that reports read."""
    from tableload.plans.trip_facts import current_trip_facts

    target = f"{work_database(spark)}.trip_facts"
    facts = current_trip_facts(spark, tables_dir)
    with compiled_methods(spark):
        replace_table(facts, target)
    return spark.table(target)


def stage_announced_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every announced file (its latest URL) into a fresh staging folder."""
    from tableload.plans.notices import latest_file_notices
    from tableload.sources.remote import stage_urls

    catalog = latest_file_notices(spark, tables_dir)
    report = stage_urls(catalog, new_folder(spark, "remote"), timeout=10.0)
    path = new_folder(spark, "remote-report")
    report.write.parquet(path)
    return spark.read.parquet(path)


def monthly_counts_from_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly trip counts read from the typed yellow history table.

    The raw lines are typed once into the history table; the report then
    reads typed columns instead of parsing every raw field again.
    """
    from tableload.plans.trip_reports import monthly_trip_counts
    from tableload.plans.trips import TripSource
    history = lenient_yellow_history(spark, tables_dir)
    source = TripSource.from_history(history, read_table(spark, tables_dir, "green_trips"),
                                     read_table(spark, tables_dir, "taxi_zones"))
    return monthly_trip_counts(spark, tables_dir, source=source)
