"""Each trip report against its reference SQL, on small tables and on the odd ones."""

import os

import pytest

from tableload.plans import trip_reports as R
from tableload.plans import trip_reports_sql as Q
from tests.conftest import assert_same_rows, data_root, duck_rows

REPORTS = [
    "monthly_trip_counts", "trips_per_pickup_zone", "zone_enriched_green_trips",
    "daily_trip_summary", "weekday_hour_profile", "revenue_by_borough_month",
    "top_pickup_zones_per_month", "payment_type_mix", "zone_pair_flows",
    "borough_flow_matrix", "airport_trip_counts", "month_over_month_trips",
    "tip_share_by_month", "passenger_count_distribution", "vendor_month_summary",
    "zone_daily_pickups", "rolling_weekly_trips", "unified_trips", "unknown_zone_ids",
    "invalid_trip_report", "fare_total_mismatch", "trip_speed_outliers",
    "top_trips_by_distance", "clean_zone_dimension", "zone_lookup_issues", "row_counts",
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, dataset):
    tables = os.path.join(data_root(), dataset)
    df = getattr(R, name)(spark, tables)
    cols, rows = duck_rows(tables, getattr(Q, name.upper() + "_SQL"))
    assert_same_rows(df, cols, rows)


@pytest.mark.parametrize("name", ["monthly_trip_counts", "revenue_by_borough_month",
                                  "trip_speed_outliers", "top_trips_by_distance",
                                  "invalid_trip_report"])
def test_reports_from_typed_history_match(spark, name):
    from tableload.plans.source_checks import load_yellow_lenient
    from tableload.plans.trips import TripSource, read_table
    tables = os.path.join(data_root(), "odd")
    history = load_yellow_lenient(spark, tables, "history_for_reports")
    source = TripSource.from_history(history, read_table(spark, tables, "green_trips"),
                                     read_table(spark, tables, "taxi_zones"))
    from_history = getattr(R, name)(spark, tables, source=source)
    cols, rows = duck_rows(tables, getattr(Q, name.upper() + "_SQL"))
    assert_same_rows(from_history, cols, rows)
