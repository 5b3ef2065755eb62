"""Table and file sinks: create, append, replace and Parquet export.

A *target* is either a Spark catalog table name (``str``) or a
``JdbcTarget``.  Loads never hand a lazily failing plan to a sink: rows are
validated into a staging folder first, so a bad value fails the load before
the target is touched.  A JDBC database can still keep part of a load if the
final write itself fails, because JDBC commits per partition.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


@dataclass(frozen=True)
class JdbcTarget:
    """A table reached through Spark's JDBC writer.

    Credentials belong in ``properties`` (``user``, ``password``), never in the
    URL.  ``batchsize`` and ``numPartitions`` there bound insert batches and
    concurrent connections.
    """

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)


Target = str | JdbcTarget


def workspace_root(spark: SparkSession, explicit: str | None = None) -> str:
    """Shared folder for staging: ``explicit``, else the session's
    ``spark.checkpoint.dir``.  Cluster runs must name a shared folder there."""
    if explicit:
        return explicit.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("no staging folder: pass one or set spark.checkpoint.dir")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str, explicit: str | None = None) -> str:
    """A fresh, unused folder name under the workspace root."""
    return f"{workspace_root(spark, explicit)}/tableload-{purpose}/{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging output), through Hadoop."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column; tables store NULL."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def table_exists(spark: SparkSession, target: Target) -> bool:
    if isinstance(target, JdbcTarget):
        try:
            read_target(spark, target).schema
            return True
        except Exception:
            return False
    return spark.catalog.tableExists(target)


def read_target(spark: SparkSession, target: Target) -> DataFrame:
    """The target's current rows."""
    if isinstance(target, JdbcTarget):
        props = dict(target.properties)
        props.setdefault("preferTimestampNTZ", "true")
        return spark.read.jdbc(target.url, target.table, properties=props)
    return spark.table(target)


def _write(df: DataFrame, target: Target, mode: str) -> None:
    if isinstance(target, JdbcTarget):
        df.write.mode(mode).jdbc(target.url, target.table, properties=dict(target.properties))
    else:
        df.write.mode(mode).format("parquet").saveAsTable(target)


def create_table(df: DataFrame, target: Target) -> None:
    """Drop any table of that name and create an empty one from ``df``'s schema.

    ``limit(0)`` folds to an empty relation, so no data is read.
    """
    if not isinstance(target, JdbcTarget):
        df.sparkSession.sql(f"DROP TABLE IF EXISTS {target}")
    _write(df.limit(0), target, "overwrite")


def conform_to(df: DataFrame, table_schema) -> DataFrame:
    """``df`` with the table's columns in the table's order, bound by name:
    unknown columns are rejected, absent ones become typed nulls."""
    names = {f.name.lower(): f for f in table_schema.fields}
    unknown = [c for c in df.columns if c.lower() not in names]
    if unknown:
        raise ValueError(f"columns not in the target table: {unknown}")
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in table_schema.fields:
        src = have.get(f.name.lower())
        c = F.col(f"`{src}`") if src else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def append_table(df: DataFrame, target: Target) -> None:
    """Insert rows by column name, keeping duplicates; create the table if absent."""
    df = nan_to_null_all(df)
    spark = df.sparkSession
    if isinstance(target, JdbcTarget):
        _write(df, target, "append")  # Spark creates the table if it is absent
    elif table_exists(spark, target):
        _write(conform_to(df, spark.table(target).schema), target, "append")
    else:
        _write(df, target, "overwrite")


def replace_table(df: DataFrame, target: Target) -> None:
    """Replace schema and rows.  A catalog table stays as it was until all new rows
    are written under another name.  It is then set aside, the new table takes its
    place, and only then is it dropped; if the new one can't, it is brought back.
    A JDBC table is overwritten directly, so pass validated (staged) rows."""
    df = nan_to_null_all(df)
    if isinstance(target, JdbcTarget):
        _write(df, target, "overwrite")
        return
    spark, tag = df.sparkSession, uuid.uuid4().hex
    new, old = f"{target}_{tag}", f"{target}_old_{tag}"
    try:
        _write(df, new, "errorifexists")
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    kept = spark.catalog.tableExists(target)
    if kept:
        rename_table(spark, target, old)
    try:
        rename_table(spark, new, target)
    except Exception:
        if kept:
            rename_table(spark, old, target)
        spark.sql(f"DROP TABLE IF EXISTS {new}")
        raise
    spark.sql(f"DROP TABLE IF EXISTS {old}")


def rename_table(spark: SparkSession, name: str, to: str) -> None:
    spark.sql(f"ALTER TABLE {name} RENAME TO {to}")


def write_parquet(df: DataFrame, path: str) -> None:
    """Write Parquet, replacing any output at ``path``."""
    df.write.mode("overwrite").parquet(path)
