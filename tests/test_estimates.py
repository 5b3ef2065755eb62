"""Approximate reports against exact brute-force answers, within their stated error."""

import math
import os

import pytest

from tableload.plans import source_checks, trip_reports
from tableload.plans.trip_reports_sql import TRIPS_CTE
from tableload.functions.trip_schema import YELLOW_FIELDS
from tests.tables_helpers import present_sql
from tests.conftest import data_root, duck_rows


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_zone_pairs_within_five_percent(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    got = {(r["dataset"], r["pickup_month"]): r["approx_pairs"]
           for r in trip_reports.approx_distinct_zone_pairs(spark, tables).collect()}
    _, rows = duck_rows(tables, TRIPS_CTE + """
        SELECT dataset, strftime(pickup_datetime, '%Y-%m'),
               count(DISTINCT CASE WHEN PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
                                   THEN (PULocationID, DOLocationID) END)
        FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2""")
    exact = {(d, m): n for d, m, n in rows}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_column_profile_counts_exact_and_distinct_close(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    got = {r["name"]: r for r in source_checks.approx_column_profile_yellow(spark, tables).collect()}
    assert list(got) == list(YELLOW_FIELDS)
    for f in YELLOW_FIELDS:
        _, rows = duck_rows(tables, f"""
            SELECT count(*) FILTER (WHERE {f} IS NULL),
                   count(*) FILTER (WHERE {f} IS NOT NULL AND NOT ({present_sql(f)})),
                   count(DISTINCT CASE WHEN {present_sql(f)} THEN {f} END)
            FROM yellow_trip_rows""")
        n_null, n_token, distinct = rows[0]
        assert got[f]["n_null"] == n_null and got[f]["n_token"] == n_token
        assert abs(got[f]["approx_distinct"] - distinct) <= 0.05 * distinct, (f, distinct)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distance_quantiles_rank_error(spark, dataset):
    tables = os.path.join(data_root(), dataset)
    res = trip_reports.trip_distance_quantiles(spark, tables).collect()
    _, rows = duck_rows(tables, TRIPS_CTE + """
        SELECT dataset, strftime(pickup_datetime, '%Y-%m') AS m, list(trip_distance ORDER BY trip_distance)
        FROM trips WHERE pickup_datetime IS NOT NULL AND trip_distance IS NOT NULL GROUP BY 1, 2""")
    values = {(d, m): v for d, m, v in rows}
    assert {(r["dataset"], r["pickup_month"]) for r in res} == set(values)
    for r in res:
        v = values[(r["dataset"], r["pickup_month"])]
        n = len(v)
        assert r["n_values"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in v if x < got)
            hi = sum(1 for x in v if x <= got)
            assert got in v
            # some rank of the returned value lies within 1% of n of q*n
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (q, got, lo, hi, n)


def test_sample_is_reproducible_and_sized(spark):
    tables = os.path.join(data_root(), "sf0.1")
    green = spark.read.parquet(f"{tables}/green_trips.parquet")
    n = green.count()
    a = trip_reports.sample_green_trips(spark, tables)
    b = trip_reports.sample_green_trips(spark, tables)
    k = a.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    # no row appears more often than in the input
    assert a.exceptAll(green).count() == 0
