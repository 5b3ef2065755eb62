"""Reference SQL (DuckDB dialect) for the source checks, one query per check."""

from __future__ import annotations

from tableload.functions.trip_schema import YELLOW_FIELDS, yellow_declared
from tableload.plans.trip_reports_sql import TOKENS_SQL, YELLOW_TYPED_SQL, _bad, _present, _typed

_DECL = yellow_declared()
_FM = "regexp_extract(file_name, '([0-9]{4}-[0-9]{2})\\.[^/]*$', 1)"
_PICK = _typed("tpep_pickup_datetime", "timestamp_ntz")


QUARANTINE_BAD_YELLOW_LINES_SQL = " UNION ALL ".join(
    f"SELECT file_name, line_no, '{f}' AS field, {f} AS raw_value FROM yellow_trip_rows "
    f"WHERE {_bad(f, _DECL[f])} = 1"
    for f in YELLOW_FIELDS if _DECL[f] != "string")

NULL_TOKEN_PROFILE_SQL = (
    "SELECT file_month, field, token, count(*) AS n_lines FROM ("
    + " UNION ALL ".join(
        f"SELECT {_FM} AS file_month, '{f}' AS field, {f} AS token FROM yellow_trip_rows "
        f"WHERE {f} IS NULL OR {f} IN {TOKENS_SQL}" for f in YELLOW_FIELDS)
    + ") GROUP BY 1, 2, 3")

LATE_YELLOW_LINES_SQL = f"""
SELECT file_name, line_no, p AS pickup_datetime,
  CAST(year(p) * 12 + month(p) - (CAST(substr(fm, 1, 4) AS INTEGER) * 12
       + CAST(substr(fm, 6, 2) AS INTEGER)) AS INTEGER) AS months_off
FROM (SELECT file_name, line_no, {_PICK} AS p, {_FM} AS fm FROM yellow_trip_rows)
WHERE p IS NOT NULL AND strftime(p, '%Y-%m') <> fm"""

YELLOW_FILE_SUMMARY_SQL = f"""
SELECT file_name, count(*) AS n_lines, CAST(sum(bad) AS BIGINT) AS n_bad_values,
  count(*) FILTER (WHERE p IS NOT NULL AND strftime(p, '%Y-%m') <> fm) AS n_late,
  min(p) AS min_pickup, max(p) AS max_pickup, sum(bad) = 0 AS loadable
FROM (SELECT file_name, {_PICK} AS p, {_FM} AS fm,
        {" + ".join(_bad(f, _DECL[f]) for f in YELLOW_FIELDS)} AS bad FROM yellow_trip_rows)
GROUP BY 1"""

FILE_RECONCILIATION_SQL = """
WITH l AS (SELECT file_name, count(*) AS n, max(line_no) AS mx, min(line_no) AS mn,
                  count(DISTINCT line_no) AS d FROM yellow_trip_rows GROUP BY 1),
     n AS (SELECT DISTINCT file_name FROM trip_files WHERE dataset = 'yellow')
SELECT coalesce(l.file_name, n.file_name) AS file_name, coalesce(l.n, 0) AS n_lines,
       l.mx AS max_line_no, n.file_name IS NOT NULL AS has_notice,
       CASE WHEN coalesce(l.n, 0) > 0 THEN l.mn = 1 AND l.mx = l.n AND l.d = l.n END AS gap_free
FROM l FULL OUTER JOIN n ON l.file_name = n.file_name"""

DEDUPE_YELLOW_TRIPS_SQL = (
    "SELECT file_name, min(line_no) AS line_no, count(*) AS n_copies, "
    + ", ".join(YELLOW_FIELDS) + " FROM yellow_trip_rows GROUP BY file_name, "
    + ", ".join(YELLOW_FIELDS))

_GREEN_COLS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, "
               "RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
               "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
               "improvement_surcharge, total_amount, payment_type, trip_type, "
               "congestion_surcharge")

DEDUPE_GREEN_TRIPS_SQL = (f"SELECT {_GREEN_COLS}, count(*) AS n_copies FROM green_trips "
                          f"GROUP BY ALL")

_GREEN_TYPES = [("VendorID", "int"), ("lpep_pickup_datetime", "ts"),
                ("lpep_dropoff_datetime", "ts"), ("store_and_fwd_flag", "text"),
                ("RatecodeID", "int"), ("PULocationID", "int"), ("DOLocationID", "int"),
                ("passenger_count", "int"), ("trip_distance", "dbl"), ("fare_amount", "dbl"),
                ("extra", "dbl"), ("mta_tax", "dbl"), ("tip_amount", "dbl"),
                ("tolls_amount", "dbl"), ("ehail_fee", "dbl"), ("improvement_surcharge", "dbl"),
                ("total_amount", "dbl"), ("payment_type", "int"), ("trip_type", "int"),
                ("congestion_surcharge", "dbl")]


def _profile(i: int, c: str, k: str) -> str:
    nan = f"CAST({c} AS VARCHAR) IN ('nan', '-nan')"
    val = f"CASE WHEN {nan} THEN NULL ELSE {c} END" if k == "dbl" else c
    num = k in ("int", "dbl")
    lo = f"CAST(min({val}) AS DOUBLE)" if num else "CAST(NULL AS DOUBLE)"
    hi = f"CAST(max({val}) AS DOUBLE)" if num else "CAST(NULL AS DOUBLE)"
    n_nan = f"count(*) FILTER (WHERE {nan})" if k == "dbl" else "CAST(0 AS BIGINT)"
    return (f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS name, count(*) AS n_rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS n_null, {n_nan} AS n_nan, "
            f"count(DISTINCT {val}) AS n_distinct, {lo} AS min_value, {hi} AS max_value "
            f"FROM green_trips")


GREEN_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile(i, c, k) for i, (c, k) in enumerate(_GREEN_TYPES))

_SPARK_TYPES = {"VendorID": "int", "PULocationID": "int", "DOLocationID": "int",
                "lpep_pickup_datetime": "timestamp_ntz", "lpep_dropoff_datetime": "timestamp_ntz",
                "store_and_fwd_flag": "string", "RatecodeID": "bigint", "passenger_count": "bigint",
                "payment_type": "bigint", "trip_type": "bigint"}
_SQL_NAMES = {"int": "INTEGER", "bigint": "BIGINT", "double": "FLOAT(53)", "string": "TEXT",
              "timestamp_ntz": "TIMESTAMP WITHOUT TIME ZONE"}

SCHEMA_REPORT_GREEN_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{c}', '{_SPARK_TYPES.get(c, 'double')}', '{_SQL_NAMES[_SPARK_TYPES.get(c, 'double')]}')"
    for i, (c, _) in enumerate(_GREEN_TYPES)) + ") t(position, name, spark_type, sql_type)"


def _infer(i: int, f: str) -> str:
    p = _present(f)
    return (f"SELECT CAST({i} AS INTEGER) AS position, '{f}' AS name, CASE "
            f"WHEN count(*) FILTER (WHERE {p}) = 0 THEN 'string' "
            f"WHEN bool_and(regexp_full_match({f}, '[+-]?[0-9]+') AND TRY_CAST({f} AS BIGINT) "
            f"IS NOT NULL) FILTER (WHERE {p}) THEN 'bigint' "
            f"WHEN bool_and(regexp_full_match({f}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')) "
            f"FILTER (WHERE {p}) THEN 'double' "
            f"WHEN bool_and(lower({f}) IN ('true', 'false')) FILTER (WHERE {p}) THEN 'boolean' "
            f"ELSE 'string' END AS spark_type FROM yellow_trip_rows")


SCHEMA_REPORT_INFERRED_SQL = (
    "SELECT position, name, spark_type, CASE spark_type WHEN 'bigint' THEN 'BIGINT' "
    "WHEN 'double' THEN 'FLOAT(53)' WHEN 'boolean' THEN 'BOOLEAN' ELSE 'TEXT' END AS sql_type "
    "FROM (" + " UNION ALL ".join(_infer(i, f) for i, f in enumerate(YELLOW_FIELDS)) + ")")

LOAD_YELLOW_LENIENT_SQL = (
    "SELECT file_name, line_no - 1 AS \"index\", " + ", ".join(YELLOW_FIELDS)
    + ", n_bad_fields FROM (" + YELLOW_TYPED_SQL + ")")
