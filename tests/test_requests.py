"""Retry detection against a brute-force pairwise search on generated request logs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from tableload.plans.requests import find_retries, request_checks

SCHEMA = ("request_id bigint, job string, target_table string, year int, month string, "
          "chunksize bigint, requested_at timestamp_ntz")
T0 = dt.datetime(2024, 6, 1, 0, 0, 0)


def brute(rows, window=600):
    out = {}
    for a in rows:
        best = None
        for b in rows:
            same = a[1:6] == b[1:6]
            earlier = (b[6], b[0]) < (a[6], a[0])
            close = (a[6] - b[6]).total_seconds() <= window
            if same and earlier and close and (best is None or (b[6], b[0]) > (best[6], best[0])):
                best = b
        if best is not None:
            out[a[0]] = (best[0], int((a[6] - best[6]).total_seconds()))
    return out


request = st.tuples(
    st.sampled_from(["load_monthly_csv", "export_month"]),
    st.sampled_from(["t1", "t2"]),
    st.sampled_from([2021, None]),
    st.sampled_from(["1", "01", None]),
    st.sampled_from([100, None]),
    st.integers(min_value=0, max_value=3000),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(request, min_size=1, max_size=40))
def test_retries_match_brute_force(spark, reqs):
    rows = [(1000 + i, j, t, y, m, c, T0 + dt.timedelta(seconds=s))
            for i, (j, t, y, m, c, s) in enumerate(reqs)]
    got = {r.request_id: (r.original_id, r.gap_seconds)
           for r in find_retries(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute(rows)


def test_request_checks_reasons(spark):
    rows = [(1, "load_monthly_csv", "t", None, "1", 5, T0),
            (2, "load_monthly_csv", "t", 2021, " 2", 5, T0),
            (3, "load_monthly_csv", "t", 2021, "13", 5, T0),
            (4, "load_monthly_csv", "t", 2021, "01", 0, T0),
            (5, "export_month", "o", None, "feb", None, T0),
            (6, "export_month", "o", None, "", None, T0),
            (7, "load_parquet", "g", None, None, None, T0),
            (8, "load_monthly_csv", "t", 2021, None, -1, T0)]
    got = {r.request_id: (r.valid, r.reason)
           for r in request_checks(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: (False, "year missing"), 2: (True, None), 3: (False, "month invalid"),
                   4: (False, "chunksize invalid"), 5: (False, "month invalid"),
                   6: (False, "month invalid"), 7: (True, None), 8: (False, "month invalid")}
