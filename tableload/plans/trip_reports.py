"""Trip reports over the loaded yellow and green trips.

Each report is a function ``(spark, tables_dir) -> DataFrame`` reading the
source tables stored under ``tables_dir``; pass ``source`` (a ``TripSource``)
to report from an already typed history table instead.  Aggregates are plain ``groupBy``s,
so Spark combines partial aggregates before the shuffle and a hot key (one
pickup zone holds a tenth of all trips) never sends its rows to one task.
Zone attributes come from the deduplicated zone dimension, which the planner
broadcasts if it is small.  Shares, ranks and month-to-month
changes are computed on the aggregated rows, not on trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.functions.values import year_month
from tableload.plans.trips import (GREEN, YELLOW, TripSource, lookup_ids, read_table,
                                   zone_dimension)


def _month(c: str = "pickup_datetime") -> F.Column:
    return year_month(F.col(c)).alias("pickup_month")


def _share(count_col: str, *partition: str) -> F.Column:
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return (F.col(count_col) / total).cast("double")


def _src(spark: SparkSession, tables_dir: str, source: TripSource | None) -> TripSource:
    return source or TripSource.from_tables(spark, tables_dir)


def _zones(src: TripSource) -> DataFrame:
    return zone_dimension(src.zones())


def monthly_trip_counts(spark: SparkSession, tables_dir: str,
                        source: TripSource | None = None) -> DataFrame:
    """Trips, passengers, distance and amount per dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips()
    return (t.groupBy("dataset", _month())
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.sum("passenger_count").cast("bigint").alias("n_passengers"),
                 F.sum("trip_distance").alias("total_distance"),
                 F.sum("total_amount").alias("total_amount")))


def trips_per_pickup_zone(spark: SparkSession, tables_dir: str,
                          source: TripSource | None = None) -> DataFrame:
    """Trips per pickup zone id and dataset, with the zone's share of the dataset."""
    t = _src(spark, tables_dir, source).trips()
    agg = t.groupBy("dataset", F.col("PULocationID").alias("zone_id")) \
        .agg(F.count(F.lit(1)).alias("n_trips"))
    return agg.select("dataset", "zone_id", "n_trips",
                      _share("n_trips", "dataset").alias("share"))


def zone_enriched_green_trips(spark: SparkSession, tables_dir: str,
                              source: TripSource | None = None) -> DataFrame:
    """Every green trip as stored plus pickup and dropoff borough and zone."""
    green = _src(spark, tables_dir, source).green()
    z = _zones(_src(spark, tables_dir, source))
    pu = z.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pu_borough"),
                  F.col("Zone").alias("pu_zone"))
    do = z.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("do_borough"),
                  F.col("Zone").alias("do_zone"))
    out = (green.join(pu, green["PULocationID"].cast("bigint") == pu["_pu"], "left")
           .join(do, green["DOLocationID"].cast("bigint") == do["_do"], "left"))
    return out.select(*green.columns, "pu_borough", "pu_zone", "do_borough", "do_zone")


def daily_trip_summary(spark: SparkSession, tables_dir: str,
                       source: TripSource | None = None) -> DataFrame:
    """Per dataset and pickup date: trips, fares, tips, totals and mean distance."""
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull())
    return (t.groupBy("dataset", F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.sum("fare_amount").alias("total_fare"),
                 F.sum("tip_amount").alias("total_tip"),
                 F.sum("total_amount").alias("total_amount"),
                 F.avg("trip_distance").alias("avg_distance")))


def weekday_hour_profile(spark: SparkSession, tables_dir: str,
                         source: TripSource | None = None) -> DataFrame:
    """Pickups per dataset, weekday (1 Monday to 7 Sunday) and hour of day."""
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull())
    return (t.groupBy("dataset",
                      (F.weekday("pickup_datetime") + 1).cast("int").alias("weekday"),
                      F.hour("pickup_datetime").cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def revenue_by_borough_month(spark: SparkSession, tables_dir: str,
                             source: TripSource | None = None) -> DataFrame:
    """Trips and total amount per pickup borough, dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips()
    z = _zones(_src(spark, tables_dir, source)).select(F.col("LocationID").alias("_id"),
                                         F.col("Borough").alias("borough"))
    j = t.join(z, t["PULocationID"] == z["_id"], "left")
    return (j.groupBy("dataset", "borough", _month())
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("total_amount")))


def top_pickup_zones_per_month(spark: SparkSession, tables_dir: str, k: int = 10,
                               source: TripSource | None = None) -> DataFrame:
    """The ``k`` busiest pickup zones of each dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull()
                                       & F.col("PULocationID").isNotNull())
    agg = (t.groupBy("dataset", _month(), F.col("PULocationID").alias("zone_id"))
           .agg(F.count(F.lit(1)).alias("n_trips")))
    w = Window.partitionBy("dataset", "pickup_month").orderBy(F.desc("n_trips"), "zone_id")
    return (agg.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("dataset", "pickup_month", "rank", "zone_id", "n_trips"))


def payment_type_mix(spark: SparkSession, tables_dir: str,
                     source: TripSource | None = None) -> DataFrame:
    """Share of trips by payment type per dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips()
    agg = t.groupBy("dataset", _month(), "payment_type").agg(F.count(F.lit(1)).alias("n_trips"))
    return agg.select("dataset", "pickup_month", "payment_type", "n_trips",
                      _share("n_trips", "dataset", "pickup_month").alias("share"))


def zone_pair_flows(spark: SparkSession, tables_dir: str,
                    source: TripSource | None = None) -> DataFrame:
    """Trips, mean distance and mean total per pickup/dropoff zone pair and dataset."""
    t = _src(spark, tables_dir, source).trips()
    return (t.groupBy("dataset", F.col("PULocationID").alias("pu_zone_id"),
                      F.col("DOLocationID").alias("do_zone_id"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("total_amount").alias("avg_total")))


def borough_flow_matrix(spark: SparkSession, tables_dir: str,
                        source: TripSource | None = None) -> DataFrame:
    """Trips between pickup and dropoff boroughs per dataset."""
    t = _src(spark, tables_dir, source).trips()
    z = _zones(_src(spark, tables_dir, source))
    pu = z.select(F.col("LocationID").alias("_pu"), F.col("Borough").alias("pu_borough"))
    do = z.select(F.col("LocationID").alias("_do"), F.col("Borough").alias("do_borough"))
    j = (t.join(pu, t["PULocationID"] == pu["_pu"], "left")
         .join(do, t["DOLocationID"] == do["_do"], "left"))
    return j.groupBy("dataset", "pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("n_trips"))


def airport_trip_counts(spark: SparkSession, tables_dir: str,
                        source: TripSource | None = None) -> DataFrame:
    """Trips, airport pickups and airport dropoffs per dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull())
    z = _zones(_src(spark, tables_dir, source)).select(
        F.col("LocationID").alias("_id"),
        (F.coalesce(F.col("service_zone"), F.lit("")) == "Airport").alias("_air"))
    pu = z.select(F.col("_id").alias("_pu"), F.col("_air").alias("_pu_air"))
    do = z.select(F.col("_id").alias("_do"), F.col("_air").alias("_do_air"))
    j = (t.join(pu, t["PULocationID"] == pu["_pu"], "left")
         .join(do, t["DOLocationID"] == do["_do"], "left"))
    return (j.groupBy("dataset", _month())
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.count(F.when(F.col("_pu_air"), 1)).alias("n_airport_pickups"),
                 F.count(F.when(F.col("_do_air"), 1)).alias("n_airport_dropoffs")))


def month_over_month_trips(spark: SparkSession, tables_dir: str,
                           source: TripSource | None = None) -> DataFrame:
    """Monthly trips per dataset with the change from the previous calendar month."""
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull())
    agg = (t.groupBy("dataset", _month(),
                     (F.year("pickup_datetime") * 12 + F.month("pickup_datetime")).alias("_m"))
           .agg(F.count(F.lit(1)).alias("n_trips")))
    prev = agg.select(F.col("dataset").alias("_d"), (F.col("_m") + 1).alias("_pm"),
                      F.col("n_trips").alias("_prev"))
    j = agg.join(prev, (agg["dataset"] == prev["_d"]) & (agg["_m"] == prev["_pm"]), "left")
    p = F.coalesce(F.col("_prev"), F.lit(0)).cast("bigint")
    return j.select("dataset", "pickup_month", "n_trips", p.alias("prev_trips"),
                    F.when(p != 0, 100.0 * (F.col("n_trips") - p) / p).alias("pct_change"))


def tip_share_by_month(spark: SparkSession, tables_dir: str,
                       source: TripSource | None = None) -> DataFrame:
    """Tip as a share of fare for card-paid trips per dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips().where(
        F.col("pickup_datetime").isNotNull() & (F.col("payment_type") == 1)
        & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    agg = (t.groupBy("dataset", _month())
           .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("tip_amount").alias("total_tip"),
                F.sum("fare_amount").alias("total_fare")))
    return agg.withColumn("tip_share", F.col("total_tip") / F.col("total_fare"))


def passenger_count_distribution(spark: SparkSession, tables_dir: str,
                                 source: TripSource | None = None) -> DataFrame:
    """Trips per passenger count (unknown included) and dataset, with shares."""
    t = _src(spark, tables_dir, source).trips()
    agg = t.groupBy("dataset", "passenger_count").agg(F.count(F.lit(1)).alias("n_trips"))
    return agg.select("dataset", "passenger_count", "n_trips",
                      _share("n_trips", "dataset").alias("share"))


def vendor_month_summary(spark: SparkSession, tables_dir: str,
                         source: TripSource | None = None) -> DataFrame:
    """Trips and revenue per provider, dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips()
    return (t.groupBy("dataset", "VendorID", _month())
            .agg(F.count(F.lit(1)).alias("n_trips"), F.sum("total_amount").alias("total_amount")))


def zone_daily_pickups(spark: SparkSession, tables_dir: str,
                       source: TripSource | None = None) -> DataFrame:
    """Pickups per zone and day, yellow and green side by side."""
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull()
                                       & F.col("PULocationID").isNotNull())
    return (t.groupBy(F.col("PULocationID").alias("zone_id"),
                      F.to_date("pickup_datetime").alias("pickup_date"))
            .agg(F.count(F.when(F.col("dataset") == YELLOW, 1)).alias("n_yellow"),
                 F.count(F.when(F.col("dataset") == GREEN, 1)).alias("n_green")))


def rolling_weekly_trips(spark: SparkSession, tables_dir: str,
                         source: TripSource | None = None) -> DataFrame:
    """Daily trips with a trailing seven-calendar-day total per dataset.

    The window runs over the daily aggregate (one row per dataset and day),
    never over trips.
    """
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull())
    daily = (t.groupBy("dataset", F.to_date("pickup_datetime").alias("pickup_date"))
             .agg(F.count(F.lit(1)).alias("n_trips")))
    day = F.datediff("pickup_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("dataset").orderBy(day).rangeBetween(-6, 0)
    return daily.select("dataset", "pickup_date", "n_trips",
                        F.sum("n_trips").over(w).cast("bigint").alias("trips_7d"))


def trip_distance_quantiles(spark: SparkSession, tables_dir: str,
                            accuracy: int = 10000,
        source: TripSource | None = None) -> DataFrame:
    """Approximate p50, p90 and p99 of trip distance per dataset and pickup month.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error is
    at most ``1/accuracy`` of the group's values.
    """
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull()
                                       & F.col("trip_distance").isNotNull())
    q = F.percentile_approx("trip_distance", [0.5, 0.9, 0.99], accuracy)
    return (t.groupBy("dataset", _month())
            .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
            .select("dataset", "pickup_month", "n_values", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_distinct_zone_pairs(spark: SparkSession, tables_dir: str,
                               source: TripSource | None = None) -> DataFrame:
    """Estimated distinct (pickup, dropoff) zone pairs per dataset and month (HLL sketches)."""
    from tableload.operators.quality import approx_distinct
    t = _src(spark, tables_dir, source).trips().where(F.col("pickup_datetime").isNotNull())
    pair = F.when(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull(),
                  F.concat_ws(",", "PULocationID", "DOLocationID"))
    return (t.groupBy("dataset", _month())
            .agg(approx_distinct(pair).cast("double").alias("approx_pairs")))


def unified_trips(spark: SparkSession, tables_dir: str,
                  source: TripSource | None = None) -> DataFrame:
    """Yellow and green trips in one table with shared names and types."""
    return _src(spark, tables_dir, source).trips()


def unknown_zone_ids(spark: SparkSession, tables_dir: str,
                     source: TripSource | None = None) -> DataFrame:
    """Zone ids used by trips but absent from the lookup, with their trip counts.

    Trips are aggregated per id first; only the aggregate meets the lookup.
    """
    t = _src(spark, tables_dir, source).trips()
    ids = lookup_ids(_src(spark, tables_dir, source).zones())
    pairs = t.groupBy("dataset", "PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("n"))
    ends = F.explode(F.array(F.struct(F.lit("pickup").alias("role"), F.col("PULocationID").alias("zone_id")),
                             F.struct(F.lit("dropoff").alias("role"), F.col("DOLocationID").alias("zone_id"))))
    each = (pairs.select("dataset", "n", ends.alias("e")).where("e.zone_id IS NOT NULL")
            .groupBy("dataset", "e.role", "e.zone_id").agg(F.sum("n").alias("n_trips")))
    return each.join(ids, "zone_id", "left_anti").select("dataset", "role", "zone_id", "n_trips")


def invalid_trip_report(spark: SparkSession, tables_dir: str,
                        source: TripSource | None = None) -> DataFrame:
    """Trips breaking plausibility rules, counted per rule, dataset and pickup month."""
    t = _src(spark, tables_dir, source).trips()
    ids = lookup_ids(_src(spark, tables_dir, source).zones())
    pu = ids.select(F.col("zone_id").alias("_pu"), F.lit(True).alias("_pu_ok"))
    do = ids.select(F.col("zone_id").alias("_do"), F.lit(True).alias("_do_ok"))
    j = (t.join(pu, t["PULocationID"] == pu["_pu"], "left")
         .join(do, t["DOLocationID"] == do["_do"], "left"))
    pick, drop = F.col("pickup_datetime"), F.col("dropoff_datetime")

    def n(cond):
        return F.count(F.when(cond, 1))

    unknown = F.col("_pu_ok").isNull() | F.col("_do_ok").isNull()
    return (j.groupBy("dataset", _month())
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 n(drop < pick).alias("dropoff_before_pickup"),
                 n(F.col("trip_distance") == 0).alias("zero_distance"),
                 n(F.col("total_amount") < 0).alias("negative_total"),
                 n(unknown).alias("unknown_zone"),
                 n(drop > pick + F.expr("INTERVAL 24 HOURS")).alias("long_trip")))


def fare_total_mismatch(spark: SparkSession, tables_dir: str,
                        tolerance: float = 0.005,
        source: TripSource | None = None) -> DataFrame:
    """Trips whose total differs from the sum of its charges by more than ``tolerance``."""
    t = _src(spark, tables_dir, source).trips(with_source=True)
    parts = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "improvement_surcharge", "congestion_surcharge"]
    s = F.lit(0.0)
    for p in parts:
        s = s + F.coalesce(F.col(p), F.lit(0.0))
    s = F.when(F.col("dataset") == GREEN, s + F.coalesce(F.col("ehail_fee"), F.lit(0.0))) \
        .otherwise(s)
    return (t.select("dataset", "file_name", "line_no", "pickup_datetime", "total_amount",
                     s.alias("component_sum"))
            .where(F.col("total_amount").isNotNull()
                   & (F.abs(F.col("total_amount") - F.col("component_sum")) > tolerance)))


def trip_speed_outliers(spark: SparkSession, tables_dir: str, max_mph: float = 100.0,
                        source: TripSource | None = None) -> DataFrame:
    """Trips with positive distance whose duration is not positive or whose
    implied speed exceeds ``max_mph``."""
    t = _src(spark, tables_dir, source).trips(with_source=True).where(
        F.col("trip_distance").isNotNull() & F.col("pickup_datetime").isNotNull()
        & F.col("dropoff_datetime").isNotNull() & (F.col("trip_distance") > 0))
    micros = F.timestamp_diff("MICROSECOND", F.col("pickup_datetime"), F.col("dropoff_datetime"))
    dur = (micros / 60_000_000.0).alias("duration_min")
    x = t.select("dataset", "file_name", "line_no", "trip_distance", dur)
    mph = F.when(F.col("duration_min") > 0,
                 F.col("trip_distance") / (F.col("duration_min") / 60.0))
    return (x.withColumn("mph", mph)
            .where((F.col("duration_min") <= 0) | (F.col("mph") > max_mph)))


def top_trips_by_distance(spark: SparkSession, tables_dir: str, n: int = 100,
                          source: TripSource | None = None) -> DataFrame:
    """The ``n`` longest yellow trips by distance; ties by file and line.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged once, so
    no task sorts all trips.
    """
    t = _src(spark, tables_dir, source).trips(with_source=True).where(
        (F.col("dataset") == YELLOW) & F.col("trip_distance").isNotNull())
    top = (t.select("file_name", "line_no", "trip_distance", "pickup_datetime",
                    "dropoff_datetime")
           .orderBy(F.desc("trip_distance"), "file_name", "line_no").limit(n))
    w = Window.orderBy(F.desc("trip_distance"), "file_name", "line_no")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "file_name", "line_no",
                      "trip_distance", "pickup_datetime", "dropoff_datetime")


def clean_zone_dimension(spark: SparkSession, tables_dir: str,
                         source: TripSource | None = None) -> DataFrame:
    """One row per zone id of the raw lookup, first stored row winning."""
    return zone_dimension(_src(spark, tables_dir, source).zones())


def zone_lookup_issues(spark: SparkSession, tables_dir: str,
                       source: TripSource | None = None) -> DataFrame:
    """Repeated ids, conflicting rows, missing values and stray spaces in the lookup."""
    from tableload.functions.values import is_missing
    zones = _src(spark, tables_dir, source).zones()
    fields = ["Borough", "Zone", "service_zone"]
    all_fields = ["LocationID", *fields]
    missing = F.greatest(*[is_missing(F.col(c)) for c in all_fields])
    spaces = F.greatest(*[F.coalesce(F.col(c).rlike(r"^\s|\s$"), F.lit(False))
                          for c in all_fields])
    per_id = zones.groupBy("LocationID").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.struct(*fields)).alias("n_versions"),
        F.count(F.when(missing, 1)).alias("n_missing"),
        F.count(F.when(spaces, 1)).alias("n_spaces"))
    issues = F.array(
        F.when(F.col("n") > 1, F.struct(F.lit("repeated").alias("issue"), F.col("n").alias("n_rows"))),
        F.when(F.col("n_versions") > 1,
               F.struct(F.lit("conflict").alias("issue"), F.col("n").alias("n_rows"))),
        F.when(F.col("n_missing") > 0,
               F.struct(F.lit("missing").alias("issue"), F.col("n_missing").alias("n_rows"))),
        F.when(F.col("n_spaces") > 0,
               F.struct(F.lit("spaces").alias("issue"), F.col("n_spaces").alias("n_rows"))))
    return (per_id.select("LocationID", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
            .select("LocationID", "i.issue", F.col("i.n_rows").cast("bigint").alias("n_rows")))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every source table, nulls and repeats included."""
    names = ["yellow_trip_rows", "green_trips", "taxi_zones", "trip_files", "load_requests"]
    parts = [read_table(spark, tables_dir, n).agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sample_green_trips(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                       seed: int = 20210101,
        source: TripSource | None = None) -> DataFrame:
    """A reproducible Bernoulli sample of green trips: each row kept with
    probability ``fraction``; the same seed and input give the same rows."""
    trips = read_table(spark, tables_dir, "green_trips")
    # A row's place in its file doesn't depend on how the scan is split.
    place = F.xxhash64(F.col("_metadata.file_name"), F.col("_metadata.row_index"), F.lit(seed))
    return trips.where(F.pmod(place, F.lit(1 << 30)) < int(fraction * (1 << 30))).select(*trips.columns)
