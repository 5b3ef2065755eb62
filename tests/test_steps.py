"""Single load steps and job runs over the stored tables, against their reference SQL."""

import os

import pytest

from tableload.plans import runs, runs_sql, source_checks_sql, steps, steps_sql
from tests.conftest import assert_same_rows, data_root, duck_rows

CASES = [
    (steps.scan_green, steps_sql.SCAN_GREEN_SQL),
    (steps.parse_yellow_times, steps_sql.PARSE_YELLOW_TIMES_SQL),
    (steps.normalize_yellow_nulls, steps_sql.NORMALIZE_YELLOW_NULLS_SQL),
    (steps.stamp_green_month, steps_sql.STAMP_GREEN_MONTH_SQL),
    (steps.count_green_rows, steps_sql.COUNT_GREEN_ROWS_SQL),
    (steps.report_green_schema, source_checks_sql.SCHEMA_REPORT_GREEN_SQL),
    (steps.append_green_twice, steps_sql.APPEND_GREEN_TWICE_SQL),
    (steps.replace_zones_with_green, steps_sql.REPLACE_ZONES_WITH_GREEN_SQL),
    (steps.write_green_parquet_twice, steps_sql.WRITE_GREEN_PARQUET_TWICE_SQL),
    (runs.load_green_parquet, runs_sql.LOAD_PARQUET_SQL),
    (runs.export_green_months, runs_sql.EXPORT_MONTH_SQL),
    (runs.export_green_by_pickup_month, runs_sql.EXPORT_MONTHS_PARTITIONED_SQL),
    (runs.reset_green_table, runs_sql.CREATE_TABLE_FROM_SCHEMA_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_step_matches_sql(spark, fn, sql, dataset):
    tables = os.path.join(data_root(), dataset)
    cols, rows = duck_rows(tables, sql)
    assert_same_rows(fn(spark, tables), cols, rows)


def test_history_based_counts_match_sql(spark):
    from tableload.plans.trip_reports_sql import MONTHLY_TRIP_COUNTS_SQL
    tables = os.path.join(data_root(), "odd")
    cols, rows = duck_rows(tables, MONTHLY_TRIP_COUNTS_SQL)
    assert_same_rows(runs.monthly_counts_from_history(spark, tables), cols, rows)
