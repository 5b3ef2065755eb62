"""The clean trip table that reports read, and fleet and revenue reports for planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.trip_schema import YELLOW_FIELDS, yellow_declared
from tableload.operators.quality import collapse_duplicates
from tableload.operators.typing import apply_types
from tableload.plans.trips import TripSource, read_table, read_yellow_lines, unify_trips, zone_dimension


def trip_facts(yellow_lines: DataFrame, green: DataFrame, zones: DataFrame) -> DataFrame:
    """Both datasets typed and without repeats, with borough and zone names.

    Repeats are found before typing: the same texts in one yellow file, or the
    same whole green row.  ``n_copies`` tells how many input rows a trip stands
    for.  No trip is dropped for odd values or unknown zones.
    """
    yellow = collapse_duplicates(yellow_lines, ["file_name", *YELLOW_FIELDS], first_of="line_no")
    typed = apply_types(yellow.select("n_copies", *YELLOW_FIELDS), yellow_declared(), keep=("n_copies",))
    out = unify_trips(typed, collapse_duplicates(green), keep=("n_copies",))
    names = zone_dimension(zones).where(F.col("LocationID").isNotNull())
    for end, zone_id in (("pu", "PULocationID"), ("do", "DOLocationID")):
        of = names.select(F.col("LocationID").alias(f"_{end}"), F.col("Borough").alias(f"{end}_borough"),
                          F.col("Zone").alias(f"{end}_zone"))
        out = out.join(of, F.col(zone_id) == F.col(f"_{end}"), "left").drop(f"_{end}")
    return out


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """``dataset, trip_date, peak, peak_at``: the most trips in progress at one
    instant of each date, and the first such instant.

    ``trips`` has ``dataset, pickup_datetime, dropoff_datetime``; a trip runs from
    its pickup, included, to its dropoff, excluded, over any number of dates.
    Trips become changes of the number in progress, summed per instant.  A
    running sum within each hour starts from the sum of all hours before, so no
    task ever sorts more than one hour's instants.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    change = F.explode(F.array(F.struct(start.alias("at"), F.lit(1).alias("by")),
                               F.struct(end.alias("at"), F.lit(-1).alias("by"))))
    changes = (trips.where(end > start).select("dataset", change.alias("c"))
               .groupBy("dataset", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
               .where("by <> 0")
               .withColumn("trip_date", F.to_date("at")).withColumn("hour", F.hour("at")))

    earlier = Window.partitionBy("dataset").orderBy("trip_date", "hour") \
        .rowsBetween(Window.unboundedPreceding, -1)
    midnight = F.col("trip_date").cast("timestamp_ntz")
    hours = (changes.groupBy("dataset", "trip_date", "hour")
             .agg(F.sum("by").alias("net"), F.max(F.col("at") == midnight).alias("at_midnight"))
             .withColumn("before", F.coalesce(F.sum("net").over(earlier), F.lit(0))))
    within = Window.partitionBy("dataset", "trip_date", "hour").orderBy("at")
    running = (changes.withColumn("since", F.sum("by").over(within))
               .join(hours.select("dataset", "trip_date", "hour", "before"), ["dataset", "trip_date", "hour"])
               .select("dataset", "trip_date", (F.col("before") + F.col("since")).alias("n"), "at"))

    dates = (hours.groupBy("dataset", "trip_date")
             .agg(F.min_by("before", "hour").alias("before"), F.sum("net").alias("net"),
                  F.max("at_midnight").alias("at_midnight"))
             .withColumn("next", F.lead("trip_date").over(Window.partitionBy("dataset").orderBy("trip_date"))))
    carried = dates.where(~F.col("at_midnight")).select("dataset", "trip_date", F.col("before").alias("n"))
    # Dates on which no trip starts or ends, but some go on.
    quiet = (dates.where((F.col("before") + F.col("net") > 0) & (F.datediff("next", "trip_date") > 1))
             .select("dataset", F.explode(F.sequence(F.date_add("trip_date", 1), F.date_sub("next", 1)))
                     .alias("trip_date"), (F.col("before") + F.col("net")).alias("n")))
    counts = running.unionByName(carried.unionByName(quiet).withColumn("at", midnight))
    first = F.min(F.struct((-F.col("n")).alias("n"), "at"))  # the most trips, then the earliest instant
    return (counts.where("n > 0").groupBy("dataset", "trip_date").agg(first.alias("first"))
            .select("dataset", "trip_date", (-F.col("first.n")).cast("bigint").alias("peak"),
                    F.col("first.at").alias("peak_at")))


def peak_trips_in_progress(spark: SparkSession, tables_dir: str,
                           source: TripSource | None = None) -> DataFrame:
    """How many cabs carried riders at once at each day's busiest moment."""
    return peak_in_progress((source or TripSource.from_tables(spark, tables_dir)).trips())


def zone_month_revenue_pivot(spark: SparkSession, tables_dir: str,
                             source: TripSource | None = None) -> DataFrame:
    """Revenue per pickup borough and year, with one column per calendar month."""
    src = source or TripSource.from_tables(spark, tables_dir)
    trips = src.trips().where(F.col("pickup_datetime").isNotNull())
    zones = zone_dimension(src.zones()).select(F.col("LocationID").alias("_id"), F.col("Borough").alias("borough"))
    month = F.month("pickup_datetime")
    return (trips.join(zones, F.col("PULocationID") == F.col("_id"), "left")
            .groupBy("borough", F.year("pickup_datetime").cast("int").alias("pickup_year"))
            .agg(*(F.sum(F.when(month == m, F.col("total_amount"))).alias(f"m{m:02d}") for m in range(1, 13))))


def current_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``trip_facts`` of a folder of source tables."""
    return trip_facts(read_yellow_lines(spark, tables_dir), read_table(spark, tables_dir, "green_trips"),
                      read_table(spark, tables_dir, "taxi_zones"))
