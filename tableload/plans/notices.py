"""The catalog of published source files, kept current from file notices.

A catalog row summarizes every notice of one file: the fields of its latest
notice, first and last publication time, notice count and whether it was
republished.  The summary is a mergeable aggregate - merging catalogs built
from any split of the notices gives the catalog of all of them - so batch
loads, incremental upserts and the streaming catalog share one definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.plans.trips import read_table
from tableload.sinks.targets import replace_table

NOTICE_FIELDS = ("dataset", "year", "month", "format", "url", "n_bytes")
CATALOG_COLUMNS = ("file_name", *NOTICE_FIELDS, "first_published_at", "last_published_at",
                   "n_notices", "republished")


def notices_as_catalog(notices: DataFrame) -> DataFrame:
    """Each notice as a one-notice catalog row (before merging)."""
    return notices.select("file_name", *NOTICE_FIELDS,
                          F.col("published_at").alias("first_published_at"),
                          F.col("published_at").alias("last_published_at"),
                          F.lit(1).cast("bigint").alias("n_notices"))


def merge_catalog_rows(rows: DataFrame) -> DataFrame:
    """Merge catalog rows per file_name: latest notice's fields win."""
    latest = F.max_by(F.struct(*NOTICE_FIELDS), F.col("last_published_at"))
    return (rows.groupBy("file_name")
            .agg(latest.alias("_l"), F.min("first_published_at").alias("first_published_at"),
                 F.max("last_published_at").alias("last_published_at"),
                 F.sum("n_notices").cast("bigint").alias("n_notices"))
            .select("file_name", *[F.col(f"_l.{f}").alias(f) for f in NOTICE_FIELDS],
                    "first_published_at", "last_published_at", "n_notices",
                    (F.col("first_published_at") < F.col("last_published_at")).alias("republished")))


def upsert_catalog(catalog: DataFrame | None, notices: DataFrame) -> DataFrame:
    """The catalog after merging a batch of notices into it, by file_name."""
    rows = notices_as_catalog(notices)
    if catalog is not None:
        rows = catalog.select(*CATALOG_COLUMNS[:-1]).unionByName(rows)
    return merge_catalog_rows(rows)


def upsert_notices(notices: DataFrame, target: str) -> DataFrame:
    """Merge notices into the catalog table ``target``, made if absent; return its rows."""
    spark = notices.sparkSession
    catalog = spark.table(target) if spark.catalog.tableExists(target) else None
    replace_table(upsert_catalog(catalog, notices), target)
    return spark.table(target)


def latest_file_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One catalog row per published file from all its notices."""
    return upsert_catalog(None, read_table(spark, tables_dir, "trip_files"))
