"""Typed trip data shared by every trip report.

``yellow_trip_rows`` holds the yellow CSV lines as text; reports type them
with the load's declared types but leniently: a value failing its type becomes
null instead of failing the job.  ``green_trips`` is typed Parquet whose NaN
amounts count as null.  ``trips`` stacks both under shared column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.functions.trip_schema import (SHARED_TRIP_COLUMNS, YELLOW_FIELDS,
                                             yellow_declared)
from tableload.functions.values import NULL_TOKENS, normalize_nulls, parse_integer
from tableload.operators.typing import BAD, apply_types
from tableload.sinks.targets import nan_to_null_all

YELLOW, GREEN = "yellow", "green"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Splits, of 128 MB each by default, up to which a table is spread.
FEW_SPLITS = 8


def spread(df: DataFrame) -> DataFrame:
    """``df``, spread over the cluster's cores if its scan has very few splits.

    A table stored as a single row group would otherwise be typed in one task.
    A table of ``FEW_SPLITS`` or more is never moved.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(cores) if splits < min(cores, FEW_SPLITS) else df


def read_yellow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw yellow lines, spread for per-line typing work."""
    return spread(read_table(spark, tables_dir, "yellow_trip_rows"))


def yellow_lenient(raw: DataFrame) -> DataFrame:
    """Yellow lines typed by name; failing values null.

    Keeps ``file_name`` and ``line_no`` and adds ``n_bad_fields`` (int).
    """
    typed = apply_types(raw.select("file_name", "line_no", *YELLOW_FIELDS),
                        yellow_declared(), keep=("file_name", "line_no"))
    return typed.withColumnRenamed(BAD, "n_bad_fields")


def file_month(file_name) -> F.Column:
    """``YYYY-MM`` that a monthly file's name ends with."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([0-9]{4}-[0-9]{2})\.[^/]*$", 1)


def trips(spark: SparkSession, tables_dir: str, with_source: bool = False) -> DataFrame:
    """Yellow and green trips under shared names, integers widened to bigint.

    Columns: ``dataset, pickup_datetime, dropoff_datetime`` and the shared
    trip columns; with ``with_source`` also ``file_name, line_no`` (null for
    green) and ``ehail_fee`` (null for yellow).
    """
    yellow = yellow_lenient(read_yellow_lines(spark, tables_dir))
    green = read_table(spark, tables_dir, "green_trips")
    return unify_trips(yellow, green, with_source)


def unify_trips(yellow: DataFrame, green: DataFrame, with_source: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Stack typed yellow lines (``file_name, line_no`` and the typed fields)
    and green trips under shared names; green NaN becomes null.  Columns in
    ``keep``, which both have, come last."""
    green = nan_to_null_all(green)
    shared = [F.col(c).cast(t).alias(c) for c, t in SHARED_TRIP_COLUMNS]
    y_extra, g_extra = [], []
    if with_source:
        y_extra = [F.col("file_name"), F.col("line_no"),
                   F.lit(None).cast("double").alias("ehail_fee")]
        g_extra = [F.lit(None).cast("string").alias("file_name"),
                   F.lit(None).cast("bigint").alias("line_no"), F.col("ehail_fee")]
    y = yellow.select(F.lit(YELLOW).alias("dataset"),
                      F.col("tpep_pickup_datetime").alias("pickup_datetime"),
                      F.col("tpep_dropoff_datetime").alias("dropoff_datetime"),
                      *shared, *y_extra, *keep)
    g = green.select(F.lit(GREEN).alias("dataset"),
                     F.col("lpep_pickup_datetime").alias("pickup_datetime"),
                     F.col("lpep_dropoff_datetime").alias("dropoff_datetime"),
                     *shared, *g_extra, *keep)
    return y.unionByName(g)


def trim_space(c) -> F.Column:
    """Text without leading and trailing white space."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def stored_order(df: DataFrame) -> DataFrame:
    """Add ``_order``: a struct that sorts rows of a Parquet table in stored order."""
    return df.withColumn("_order", F.struct(F.col("_metadata.file_path").alias("f"),
                                            F.col("_metadata.row_index").alias("r")))


def zone_dimension(zones: DataFrame, tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row per zone id from the raw lookup.

    ``LocationID`` is read as bigint; text fields are trimmed, then
    missing-value tokens become null; for an id with several rows the row
    stored first wins; ``n_source_rows`` counts the id's rows.
    """
    ordered = stored_order(zones)
    clean = ordered.select(
        parse_integer(trim_space("LocationID")).alias("LocationID"),
        *[normalize_nulls(trim_space(c), tokens).alias(c)
          for c in ("Borough", "Zone", "service_zone")],
        "_order")
    return (clean.groupBy("LocationID")
            .agg(F.min_by(F.struct("Borough", "Zone", "service_zone"), F.col("_order")).alias("z"),
                 F.count(F.lit(1)).alias("n_source_rows"))
            .select("LocationID", "z.Borough", "z.Zone", "z.service_zone", "n_source_rows"))


def lookup_ids(zones: DataFrame) -> DataFrame:
    """Distinct zone ids of the lookup, read as integers."""
    return (zones.select(parse_integer(trim_space("LocationID")).alias("zone_id"))
            .where(F.col("zone_id").isNotNull()).distinct())


class TripSource:
    """Where reports take trips and zones from.

    ``from_tables`` types the raw yellow lines on the fly; ``from_history``
    reads a typed yellow history table (as ``load_yellow_lenient`` writes it:
    ``file_name, index`` and the typed fields), so a report does not repeat
    the typing of every raw field.
    """

    def __init__(self, yellow_typed, green: DataFrame, zones: DataFrame):
        self._yellow, self._green, self._zones = yellow_typed, green, zones

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "TripSource":
        return cls(lambda: yellow_lenient(read_yellow_lines(spark, tables_dir)),
                   read_table(spark, tables_dir, "green_trips"),
                   read_table(spark, tables_dir, "taxi_zones"))

    @classmethod
    def from_history(cls, history: DataFrame, green: DataFrame, zones: DataFrame) -> "TripSource":
        typed = history.withColumn("line_no", F.col("index") + 1)
        return cls(lambda: typed, green, zones)

    def trips(self, with_source: bool = False) -> DataFrame:
        return unify_trips(self._yellow(), self._green, with_source)

    def green(self) -> DataFrame:
        return self._green

    def zones(self) -> DataFrame:
        return self._zones
