"""Trip facts, fleet peaks, replays and remote loads on small rows written here."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tableload.functions.trip_schema import SHARED_TRIP_COLUMNS, YELLOW_FIELDS
from tableload.operators.row_index import with_row_index
from tableload.operators.typing import COMPILED_METHOD_BYTES, METHOD_LIMIT
from tableload.plans import jobs, runs
from tableload.plans.durations import predict_durations
from tableload.plans.trip_facts import peak_in_progress

DAY = dt.datetime(2024, 1, 1)


def at(hours):
    return DAY + dt.timedelta(hours=hours)


def test_peaks_equal_counting_at_every_instant(spark):
    spans = [(1, 2), (1, 2), (2, 3), (1.5, 2.5), (23, 25), (23.5, 24), (24, 24.5), (30, 150), (40, 41), (5, 5), (7, 6),
             (170, 192), (191, 192), (None, 3), (3, None)]
    rows = [("yellow", None if a is None else at(a), None if b is None else at(b)) for a, b in spans]
    trips = spark.createDataFrame(rows, "dataset string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    real = [(a, b) for a, b in spans if a is not None and b is not None and a < b]
    expected = []
    for day in range(10):
        instants = sorted({24 * day} | {x for s in real for x in s if 24 * day <= x < 24 * day + 24})
        n, first = max((sum(a <= x < b for a, b in real), -x) for x in instants)
        if n:
            expected.append(("yellow", at(24 * day).date(), n, at(-first)))
    assert sorted(map(tuple, peak_in_progress(trips).collect())) == expected
    assert peak_in_progress(trips.limit(0)).isEmpty()


def test_fact_table_is_typed_in_methods_that_the_jvm_compiles(spark, scratch_dir, monkeypatch):
    fields = ", ".join(f"`{c}` string" for c in YELLOW_FIELDS)
    blank = [None] * (len(YELLOW_FIELDS) - 1)
    yellow = [("f", 1, "1.0", *blank), ("f", 2, "1.0", *blank), ("f", 3, "x", *blank), ("f", 3, "x", *blank),
              ("f", 4, None, *blank), ("g", 1, "1.0", *blank)]
    spark.createDataFrame(yellow, f"file_name string, line_no long, {fields}") \
        .write.parquet(f"{scratch_dir}/yellow_trip_rows.parquet")
    start = F.lit(DAY).cast("timestamp_ntz")
    spark.range(3).select(start.alias("lpep_pickup_datetime"), start.alias("lpep_dropoff_datetime"),
                          *((F.when(F.col("id") > 0, 7) if c == "PULocationID" else F.lit(None)).cast(t).alias(c)
                            for c, t in SHARED_TRIP_COLUMNS)).write.parquet(f"{scratch_dir}/green_trips.parquet")
    spark.createDataFrame([("7", " Queens ", "Astoria", "Boro"), ("7", "NA", None, None), (None, "none", "none", None)],
                          "LocationID string, Borough string, Zone string, service_zone string") \
        .coalesce(1).write.parquet(f"{scratch_dir}/taxi_zones.parquet")
    limits, write = [], runs.replace_table

    def watched(df, target):
        limits.append(int(spark.conf.get(METHOD_LIMIT)))
        write(df, target)

    monkeypatch.setattr(runs, "replace_table", watched)
    facts = runs.trip_fact_table(spark, scratch_dir).select("dataset", "VendorID", "n_copies", "pu_borough", "pu_zone")
    assert sorted(map(tuple, facts.collect()), key=str) == sorted(
        [("yellow", 1, 2, None, None), ("yellow", None, 2, None, None), ("yellow", None, 1, None, None),
         ("yellow", 1, 1, None, None), ("green", None, 1, None, None), ("green", None, 2, "Queens", "Astoria")], key=str)
    assert limits[0] <= COMPILED_METHOD_BYTES


def test_durations_are_medians_of_earlier_trips(spark):
    def trip(i, day, minutes, miles):
        start = dt.datetime(2023, 12, 31) + dt.timedelta(days=day)
        return "f", i, start, None if minutes is None else start + dt.timedelta(minutes=minutes), miles
    rows = [trip(1, 0, 10, 1.2), trip(2, 0, 12, 1.9), trip(3, 0, 14, 1.0), trip(4, 0, 60, 9.0), trip(5, 0, -5, 1.0),
            trip(6, 1, 11, 1.5), trip(7, 1, None, None), trip(8, 2, 7, 3.0)]
    trips = spark.createDataFrame(rows, "file_name string, line_no long, tpep_pickup_datetime timestamp_ntz, "
                                        "tpep_dropoff_datetime timestamp_ntz, trip_distance double")
    got = {r.line_no: (r.duration_min, r.predicted_min) for r in predict_durations(trips).collect()}
    assert got == {6: (11.0, 12.0), 7: (None, 12.0), 8: (7.0, 12.0)}


def test_line_numbers_never_move_the_lines(spark):
    lines = spark.range(1000).selectExpr("CONCAT('f', id DIV 500) AS _file", "id DIV 100 AS _block",
                                         "id AS _pos", "id % 500 AS v")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        indexed = with_row_index(lines)
        assert "BroadcastHashJoin" in indexed._jdf.queryExecution().executedPlan().toString()
        assert indexed.where("index <> v").isEmpty()
    finally:
        spark.conf.set(key, before)


def test_control_totals_are_exact(spark):
    df = spark.sql("SELECT id, CAST(IF(id = 0, NULL, 0.1) AS decimal(18,2)) AS amount FROM range(11)")
    assert [(r.name, r.n_values, str(r.total)) for r in jobs.control_totals(df).orderBy("position").collect()] \
        == [("id", 11, "None"), ("amount", 10, "1.00")]
