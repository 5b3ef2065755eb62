"""Reference SQL (DuckDB dialect) for the job runs over green trips."""

GREEN_COLUMNS = ("VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, "
                 "RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, "
                 "fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, "
                 "improvement_surcharge, total_amount, payment_type, trip_type, "
                 "congestion_surcharge")

_NAN_TO_NULL = ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"
    if c in ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
             "ehail_fee", "improvement_surcharge", "total_amount", "congestion_surcharge")
    else c for c in GREEN_COLUMNS.split(", "))

# Green trips as a table stores them: NaN written as NULL.
LOAD_PARQUET_SQL = f"SELECT {_NAN_TO_NULL} FROM green_trips"

# Months 1 and 2 each exported once, whatever the order and spelling of runs.
EXPORT_MONTH_SQL = (f"SELECT {GREEN_COLUMNS}, m AS month FROM green_trips, "
                    "(VALUES (CAST(1 AS BIGINT)), (CAST(2 AS BIGINT))) t(m)")

EXPORT_MONTHS_PARTITIONED_SQL = (
    f"SELECT {GREEN_COLUMNS}, CAST(year(lpep_pickup_datetime) AS INTEGER) AS pickup_year, "
    "CAST(month(lpep_pickup_datetime) AS INTEGER) AS pickup_month FROM green_trips")

CREATE_TABLE_FROM_SCHEMA_SQL = f"SELECT {GREEN_COLUMNS} FROM green_trips WHERE false"
