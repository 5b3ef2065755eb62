"""The load-request log: argument checks, retry detection and replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.values import month_argument
from tableload.plans.trips import read_table

MONTHLY_LOAD, EXPORT_MONTH = "load_monthly_csv", "export_month"
ALWAYS_VALID = ("load_parquet", "load_lookup")


def request_checks(requests: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason`` (the first failing check, null when valid).

    A monthly load needs a year, a month that is an integer 1 to 12 after
    trimming spaces, and a positive chunk size; an export needs only the
    month rule; Parquet and lookup loads take no checked arguments.
    """
    month_ok = month_argument(F.col("month")).isNotNull()
    job = F.col("job")
    reason = (F.when(job == MONTHLY_LOAD,
                     F.when(F.col("year").isNull(), "year missing")
                     .when(~month_ok, "month invalid")
                     .when(F.coalesce(F.col("chunksize"), F.lit(0)) <= 0, "chunksize invalid"))
              .when(job == EXPORT_MONTH, F.when(~month_ok, "month invalid"))
              .when(job.isin(*ALWAYS_VALID), F.lit(None))
              .otherwise("job unknown"))
    return requests.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged request with whether its arguments are valid and why not."""
    r = request_checks(read_table(spark, tables_dir, "load_requests"))
    return r.select("request_id", "job", "valid", "reason")


def find_retries(requests: DataFrame, window_seconds: int = 600) -> DataFrame:
    """Requests repeating an earlier one with the same arguments within the window.

    Requests with equal arguments (nulls equal, month as exact text) are
    ordered by time then id; a request's predecessor in that order is the
    closest earlier match.  To keep one busy argument set from landing in a
    single task, each set is cut into time buckets of ``window_seconds``: a
    predecessor close enough to count lies in the same bucket (a ``lag``
    there) or is the last request of the previous bucket (one row per bucket
    joined to the next), so no request is ever paired with every other.
    """
    key = ["job", "target_table", "year", "month", "chunksize"]
    r = requests.select(*key, "request_id", "requested_at",
                        F.floor(F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00")
                                                 .cast("timestamp_ntz"), F.col("requested_at"))
                                / window_seconds).alias("_b"))
    w = Window.partitionBy(*key, "_b").orderBy("requested_at", "request_id")
    r = r.select("*", F.lag("request_id").over(w).alias("_lag_id"),
                 F.lag("requested_at").over(w).alias("_lag_at"))
    last = (r.groupBy(*key, "_b")
            .agg(F.max_by(F.struct("request_id", "requested_at"),
                          F.struct("requested_at", "request_id")).alias("_last"))
            .select(*[F.col(k).alias(f"_p_{k}") for k in key],
                    (F.col("_b") + 1).alias("_p_b"), "_last"))
    firsts = r.where(F.col("_lag_id").isNull())
    cond = [firsts[k].eqNullSafe(last[f"_p_{k}"]) for k in key] + [firsts["_b"] == last["_p_b"]]
    firsts = firsts.join(last, cond, "left").select(
        "request_id", "requested_at", F.col("_last.request_id").alias("_lag_id"),
        F.col("_last.requested_at").alias("_lag_at"))
    both = r.where(F.col("_lag_id").isNotNull()).select(
        "request_id", "requested_at", "_lag_id", "_lag_at").unionByName(firsts)
    gap = F.timestamp_diff("SECOND", F.col("_lag_at"), F.col("requested_at"))
    exact = F.timestamp_diff("MICROSECOND", F.col("_lag_at"), F.col("requested_at"))
    return (both.where(F.col("_lag_id").isNotNull() & (exact <= window_seconds * 1_000_000))
            .select("request_id", F.col("_lag_id").alias("original_id"),
                    gap.cast("bigint").alias("gap_seconds")))


def request_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged requests that retry an identical request from at most ten minutes before."""
    return find_retries(read_table(spark, tables_dir, "load_requests"))
