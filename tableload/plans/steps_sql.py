"""Reference SQL (DuckDB dialect) for the single load steps."""

from tableload.functions.trip_schema import YELLOW_FIELDS
from tableload.plans.runs_sql import GREEN_COLUMNS, LOAD_PARQUET_SQL
from tableload.plans.trip_reports_sql import _typed

SCAN_GREEN_SQL = f"SELECT {GREEN_COLUMNS} FROM green_trips"

PARSE_YELLOW_TIMES_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{_typed(c, 'timestamp_ntz')} AS {c}"
                for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    + " FROM yellow_trip_rows")

NORMALIZE_YELLOW_NULLS_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{_typed(c, 'string')} AS {c}" for c in YELLOW_FIELDS)
    + " FROM yellow_trip_rows")

STAMP_GREEN_MONTH_SQL = f"SELECT {GREEN_COLUMNS}, CAST(3 AS BIGINT) AS month FROM green_trips"

COUNT_GREEN_ROWS_SQL = "SELECT count(*) AS n_rows FROM green_trips"

APPEND_GREEN_TWICE_SQL = LOAD_PARQUET_SQL + " UNION ALL " + LOAD_PARQUET_SQL

REPLACE_ZONES_WITH_GREEN_SQL = LOAD_PARQUET_SQL

WRITE_GREEN_PARQUET_TWICE_SQL = SCAN_GREEN_SQL
