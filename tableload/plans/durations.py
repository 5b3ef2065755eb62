"""Expected trip durations, learned from earlier trips of similar length."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.plans.trips import read_yellow_lines, yellow_lenient

LEARN_UNTIL = dt.datetime(2024, 1, 1)
MEDIAN_ACCURACY = 10_000


def predict_durations(trips: DataFrame, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """``file_name, line_no, duration_min, predicted_min`` for each trip picked up
    from ``learn_until`` on.

    The prediction is the median duration of the earlier trips of as many whole
    miles, or of all earlier trips where there are none or the distance is
    unknown.  Medians are sketches of fixed size, so a common distance fills no
    task.  Without any earlier trip the prediction is 0.
    """
    minutes = F.timestamp_diff("MICROSECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 60e6
    rows = trips.where(F.col("tpep_pickup_datetime").isNotNull()).select(
        "file_name", "line_no", minutes.alias("duration_min"), F.floor("trip_distance").alias("miles"),
        (F.col("tpep_pickup_datetime") < F.lit(learn_until).cast("timestamp_ntz")).alias("earlier"))
    median = F.percentile_approx("duration_min", 0.5, MEDIAN_ACCURACY)
    learned = rows.where(F.col("earlier") & (F.col("duration_min") > 0))
    usual = learned.agg(median).first()[0] or 0.0
    by_miles = learned.where(F.col("miles").isNotNull()).groupBy("miles").agg(median.alias("typical"))
    return (rows.where(~F.col("earlier")).join(by_miles, "miles", "left")
            .select("file_name", "line_no", "duration_min",
                    F.coalesce("typical", F.lit(usual)).cast("double").alias("predicted_min")))


def predict_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each yellow trip from 2024 on takes, judged by earlier trips."""
    return predict_durations(yellow_lenient(read_yellow_lines(spark, tables_dir)))
