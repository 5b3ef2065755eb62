"""Checks and profiles of the raw source tables, run before or beside a load.

Functions take ``(spark, tables_dir)`` and read the raw yellow lines, green
trips, zone lookup and file notices stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.trip_schema import YELLOW_FIELDS, yellow_declared
from tableload.functions.values import TIMESTAMP, typed_value
from tableload.operators.quality import (approx_text_profile, collapse_duplicates,
                                         column_profile, failing_values, infer_types, inferred_types,
                                         lines_with_failures, schema_report, token_profile)
from tableload.operators.typing import bad_count
from tableload.plans.trips import file_month, read_table, read_yellow_lines, yellow_lenient
from tableload.sinks.targets import Target, read_target, replace_table


def _yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_yellow_lines(spark, tables_dir)


def quarantine_bad_yellow_lines(spark: SparkSession, tables_dir: str,
                                quarantine: Target | None = None) -> DataFrame:
    """Every yellow field value failing its declared type, with file and line.

    With ``quarantine``, the lines holding such values are also written there
    whole and raw, so a load can set them aside.
    """
    raw = _yellow(spark, tables_dir)
    if quarantine is not None:
        replace_table(lines_with_failures(raw, yellow_declared()), quarantine)
        raw = read_target(spark, quarantine)
    return failing_values(raw, yellow_declared(), ["file_name", "line_no"])


def null_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing-value tokens and true nulls per file month and yellow field."""
    raw = _yellow(spark, tables_dir)
    return token_profile(raw, YELLOW_FIELDS, [file_month("file_name").alias("file_month")])


def late_yellow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow lines whose parsable pickup lies outside their file's month."""
    raw = _yellow(spark, tables_dir)
    fm = file_month("file_name")
    pick = typed_value(F.col("tpep_pickup_datetime"), TIMESTAMP)
    x = raw.select("file_name", "line_no", pick.alias("pickup_datetime"), fm.alias("_fm"))
    off = (F.year("pickup_datetime") * 12 + F.month("pickup_datetime")
           - (F.substring("_fm", 1, 4).cast("int") * 12 + F.substring("_fm", 6, 2).cast("int")))
    return (x.where(F.col("pickup_datetime").isNotNull()
                    & (F.date_format("pickup_datetime", "yyyy-MM") != F.col("_fm")))
            .select("file_name", "line_no", "pickup_datetime", off.cast("int").alias("months_off")))


def yellow_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per yellow file: lines, failing values, late lines, pickup range, loadable."""
    raw = _yellow(spark, tables_dir)
    pick = typed_value(F.col("tpep_pickup_datetime"), TIMESTAMP)
    x = raw.select("file_name", bad_count(raw, yellow_declared()).alias("_bad"),
                   pick.alias("_pick"), file_month("file_name").alias("_fm"))
    late = F.col("_pick").isNotNull() & (F.date_format("_pick", "yyyy-MM") != F.col("_fm"))
    return (x.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.sum("_bad").cast("bigint").alias("n_bad_values"),
                 F.count(F.when(late, 1)).alias("n_late"),
                 F.min("_pick").alias("min_pickup"), F.max("_pick").alias("max_pickup"))
            .withColumn("loadable", F.col("n_bad_values") == 0))


def file_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced yellow files against the lines received: missing, header-only
    and gapped files."""
    lines = (_yellow(spark, tables_dir).groupBy("file_name")
             .agg(F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("max_line_no"),
                  F.min("line_no").alias("_min"), F.count_distinct("line_no").alias("_d")))
    notices = (read_table(spark, tables_dir, "trip_files").where(F.col("dataset") == "yellow")
               .select("file_name").distinct().withColumn("has_notice", F.lit(True)))
    j = lines.join(notices, "file_name", "full")
    n = F.coalesce(F.col("n_lines"), F.lit(0))
    gap_free = F.when(n > 0, (F.col("_min") == 1) & (F.col("max_line_no") == n) & (F.col("_d") == n))
    return j.select("file_name", n.alias("n_lines"), "max_line_no",
                    F.coalesce(F.col("has_notice"), F.lit(False)).alias("has_notice"),
                    gap_free.alias("gap_free"))


def dedupe_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated yellow trips (same file, same 18 raw texts) collapsed to the earliest line."""
    raw = _yellow(spark, tables_dir)
    d = collapse_duplicates(raw, ["file_name", *YELLOW_FIELDS], first_of="line_no")
    return d.select("file_name", "line_no", "n_copies", *YELLOW_FIELDS)


def dedupe_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct green rows (null equals null, NaN equals NaN) with their copy counts."""
    return collapse_duplicates(read_table(spark, tables_dir, "green_trips"))


def green_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, NaN, distinct values and numeric range of every green column."""
    return column_profile(read_table(spark, tables_dir, "green_trips")) \
        .withColumn("position", F.col("position").cast("int"))


def schema_report_green(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each green column with its Spark type and the SQL type a table gives it."""
    return schema_report(read_table(spark, tables_dir, "green_trips"))


def schema_report_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type inference dry run over every yellow line's 18 text fields."""
    return infer_types(_yellow(spark, tables_dir), YELLOW_FIELDS) \
        .withColumn("position", F.col("position").cast("int"))


def approx_column_profile_yellow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact null and token counts and estimated distinct texts per yellow field."""
    return approx_text_profile(_yellow(spark, tables_dir), YELLOW_FIELDS)


def feed_type_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months in which a yellow field's inferred type differs from the month before
    that has one: ``field, file_month, previous_month, previous_type, new_type``."""
    lines = _yellow(spark, tables_dir).withColumn("file_month", file_month("file_name"))
    types = inferred_types(lines, YELLOW_FIELDS, ["file_month"]).where("n_values > 0")
    before = Window.partitionBy("name").orderBy("file_month")
    return (types.select(F.col("name").alias("field"), "file_month",
                         F.lag("file_month").over(before).alias("previous_month"),
                         F.lag("spark_type").over(before).alias("previous_type"),
                         F.col("spark_type").alias("new_type"))
            .where("previous_type <> new_type"))


def load_yellow_lenient(spark: SparkSession, tables_dir: str, target: Target) -> DataFrame:
    """Every yellow line into a typed history table; failing values become null
    and ``n_bad_fields`` flags the line.  The table is replaced in one write
    after the typed rows are complete."""
    typed = yellow_lenient(_yellow(spark, tables_dir))
    out = typed.select("file_name", (F.col("line_no") - 1).alias("index"), *YELLOW_FIELDS,
                       "n_bad_fields")
    replace_table(out, target)
    return read_target(spark, target)
