"""Source checks, request checks and the file catalog against their reference SQL."""

import os

import pytest

from tableload.plans import notices, notices_sql, requests, requests_sql
from tableload.plans import source_checks as C
from tableload.plans import source_checks_sql as Q
from tests.conftest import assert_same_rows, data_root, duck_rows

CASES = [
    (C, Q, "quarantine_bad_yellow_lines"), (C, Q, "null_token_profile"),
    (C, Q, "late_yellow_lines"), (C, Q, "yellow_file_summary"),
    (C, Q, "file_reconciliation"), (C, Q, "dedupe_yellow_trips"),
    (C, Q, "dedupe_green_trips"), (C, Q, "green_column_profile"),
    (C, Q, "schema_report_green"), (C, Q, "schema_report_inferred"),
    (requests, requests_sql, "validate_load_requests"),
    (requests, requests_sql, "request_retries"),
    (notices, notices_sql, "latest_file_notices"),
]


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,sqlmod,name", CASES, ids=[c[2] for c in CASES])
def test_check_matches_sql(spark, mod, sqlmod, name, dataset):
    tables = os.path.join(data_root(), dataset)
    df = getattr(mod, name)(spark, tables)
    cols, rows = duck_rows(tables, getattr(sqlmod, name.upper() + "_SQL"))
    assert_same_rows(df, cols, rows)


def test_lenient_history_table(spark):
    tables = os.path.join(data_root(), "odd")
    df = C.load_yellow_lenient(spark, tables, "lenient_history_check")
    cols, rows = duck_rows(tables, Q.LOAD_YELLOW_LENIENT_SQL)
    assert_same_rows(df, cols, rows)
