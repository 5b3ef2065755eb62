"""Parquet scans with the file's own schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"


def scan_parquet(spark: SparkSession, paths: str | Sequence[str],
                 nanos_columns: Sequence[str] = ()) -> DataFrame:
    """All rows and columns of Parquet files, typed as stored.

    Spark cannot read nanosecond timestamps.  Name such columns in
    ``nanos_columns``: the session then reads them as nanosecond counts
    (``spark.sql.legacy.parquet.nanosAsLong``, a session setting that stays
    on) and they are converted to wall-clock ``timestamp_ntz``, truncated to
    microseconds with exact integer arithmetic.
    """
    if nanos_columns:
        spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(*([paths] if isinstance(paths, str) else list(paths)))
    if not nanos_columns:
        return df
    cols = []
    for c in df.columns:
        if c in nanos_columns:
            micros = F.expr(f"(`{c}` - pmod(`{c}`, 1000)) div 1000")
            c_out = F.timestamp_add("MICROSECOND", micros, F.lit(EPOCH).cast("timestamp_ntz"))
            cols.append(c_out.alias(c))
        else:
            cols.append(F.col(f"`{c}`"))
    return df.select(*cols)
