"""Reference SQL (DuckDB dialect) stating what each trip report returns.

Each constant is one standalone query over the source tables registered as
views under their own names.  Tests run them in DuckDB and compare the rows
with the Spark reports; they restate the rules independently of the Spark
code, row by row, without any of its plan choices.
"""

from __future__ import annotations

from tableload.functions.trip_schema import YELLOW_FIELDS, yellow_declared
from tableload.functions.values import NULL_TOKENS

# The missing-value tokens as a SQL list: ('', 'NA', ...).
TOKENS_SQL = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} NOT IN {TOKENS_SQL})"


def _typed(x: str, t: str) -> str:
    p = _present(x)
    if t == "bigint":
        return (f"CASE WHEN {p} AND regexp_full_match({x}, '[+-]?[0-9]+(\\.0*)?') THEN "
                f"TRY_CAST(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS BIGINT) END")
    if t == "double":
        return (f"CASE WHEN {p} AND regexp_full_match({x}, "
                f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({x} AS DOUBLE) END")
    if t == "timestamp_ntz":
        return (f"CASE WHEN {p} AND regexp_full_match({x}, "
                f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_STRPTIME({x}, '%Y-%m-%d %H:%M:%S') END")
    return f"CASE WHEN {p} THEN {x} END"


def _bad(x: str, t: str) -> str:
    if t == "string":
        return "0"
    return f"CASE WHEN {_present(x)} AND ({_typed(x, t)}) IS NULL THEN 1 ELSE 0 END"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


_DECL = yellow_declared()

# Yellow lines typed leniently, with the count of failing fields per line.
YELLOW_TYPED_SQL = (
    "SELECT file_name, line_no, "
    + ", ".join(f"{_typed(c, _DECL[c])} AS {c}" for c in YELLOW_FIELDS)
    + ", CAST(" + " + ".join(_bad(c, _DECL[c]) for c in YELLOW_FIELDS) + " AS INTEGER) AS n_bad_fields"
    + " FROM yellow_trip_rows"
)

_SHARED = ("VendorID, store_and_fwd_flag, RatecodeID, PULocationID, DOLocationID, "
           "passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount, "
           "tolls_amount, improvement_surcharge, total_amount, payment_type, "
           "congestion_surcharge")


def _nan(c: str) -> str:
    # NaN is recognized by its text form; isnan() is not reliable on every plan.
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END"


_GREEN_SHARED = (
    "CAST(VendorID AS BIGINT) AS VendorID, store_and_fwd_flag, RatecodeID, "
    "CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID, "
    "passenger_count, "
    + ", ".join(f"{_nan(c)} AS {c}" for c in (
        "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
        "improvement_surcharge", "total_amount"))
    + ", payment_type, " + _nan("congestion_surcharge") + " AS congestion_surcharge")

# Yellow and green trips under shared names (source columns and ehail_fee included).
TRIPS_CTE = (
    "WITH yellow AS (" + YELLOW_TYPED_SQL + "), trips AS ("
    "SELECT 'yellow' AS dataset, tpep_pickup_datetime AS pickup_datetime, "
    "tpep_dropoff_datetime AS dropoff_datetime, " + _SHARED + ", file_name, line_no, "
    "CAST(NULL AS DOUBLE) AS ehail_fee FROM yellow "
    "UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime, " + _GREEN_SHARED
    + ", NULL, NULL, " + _nan("ehail_fee") + " FROM green_trips), "
    "zraw AS (SELECT *, row_number() OVER () AS rn FROM taxi_zones), "
    "zones AS (SELECT " + _typed(_trim("LocationID"), "bigint") + " AS LocationID, "
    + ", ".join(f"{_typed(_trim(c), 'string')} AS {c}" for c in ("Borough", "Zone", "service_zone"))
    + ", rn FROM zraw), "
    "zdim AS (SELECT LocationID, Borough, Zone, service_zone, n_source_rows FROM ("
    "SELECT *, count(*) OVER (PARTITION BY LocationID) AS n_source_rows, "
    "row_number() OVER (PARTITION BY LocationID ORDER BY rn) AS k FROM zones) WHERE k = 1), "
    "zids AS (SELECT DISTINCT LocationID AS zone_id FROM zones WHERE LocationID IS NOT NULL) "
)

_M = "strftime(pickup_datetime, '%Y-%m')"

MONTHLY_TRIP_COUNTS_SQL = TRIPS_CTE + f"""
SELECT dataset, {_M} AS pickup_month, count(*) AS n_trips,
       CAST(sum(passenger_count) AS BIGINT) AS n_passengers,
       sum(trip_distance) AS total_distance, sum(total_amount) AS total_amount
FROM trips GROUP BY 1, 2"""

TRIPS_PER_PICKUP_ZONE_SQL = TRIPS_CTE + """
SELECT dataset, PULocationID AS zone_id, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM trips GROUP BY 1, 2"""

ZONE_ENRICHED_GREEN_TRIPS_SQL = TRIPS_CTE + """
SELECT g.*, p.Borough AS pu_borough, p.Zone AS pu_zone, d.Borough AS do_borough, d.Zone AS do_zone
FROM green_trips g LEFT JOIN zdim p ON g.PULocationID = p.LocationID
LEFT JOIN zdim d ON g.DOLocationID = d.LocationID"""

DAILY_TRIP_SUMMARY_SQL = TRIPS_CTE + """
SELECT dataset, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips,
       sum(fare_amount) AS total_fare, sum(tip_amount) AS total_tip,
       sum(total_amount) AS total_amount, avg(trip_distance) AS avg_distance
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""

WEEKDAY_HOUR_PROFILE_SQL = TRIPS_CTE + """
SELECT dataset, CAST(isodow(pickup_datetime) AS INTEGER) AS weekday,
       CAST(hour(pickup_datetime) AS INTEGER) AS hour, count(*) AS n_trips
FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3"""

REVENUE_BY_BOROUGH_MONTH_SQL = TRIPS_CTE + f"""
SELECT dataset, z.Borough AS borough, {_M} AS pickup_month, count(*) AS n_trips,
       sum(total_amount) AS total_amount
FROM trips t LEFT JOIN zdim z ON t.PULocationID = z.LocationID GROUP BY 1, 2, 3"""

TOP_PICKUP_ZONES_PER_MONTH_SQL = TRIPS_CTE + f"""
SELECT dataset, pickup_month, CAST(rank AS INTEGER) AS rank, zone_id, n_trips FROM (
  SELECT dataset, {_M} AS pickup_month, PULocationID AS zone_id, count(*) AS n_trips,
         row_number() OVER (PARTITION BY dataset, {_M} ORDER BY count(*) DESC, PULocationID) AS rank
  FROM trips WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2, 3)
WHERE rank <= 10"""

PAYMENT_TYPE_MIX_SQL = TRIPS_CTE + f"""
SELECT dataset, {_M} AS pickup_month, payment_type, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset, {_M}) AS share
FROM trips GROUP BY 1, 2, 3"""

ZONE_PAIR_FLOWS_SQL = TRIPS_CTE + """
SELECT dataset, PULocationID AS pu_zone_id, DOLocationID AS do_zone_id, count(*) AS n_trips,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_total
FROM trips GROUP BY 1, 2, 3"""

BOROUGH_FLOW_MATRIX_SQL = TRIPS_CTE + """
SELECT dataset, p.Borough AS pu_borough, d.Borough AS do_borough, count(*) AS n_trips
FROM trips t LEFT JOIN zdim p ON t.PULocationID = p.LocationID
LEFT JOIN zdim d ON t.DOLocationID = d.LocationID GROUP BY 1, 2, 3"""

AIRPORT_TRIP_COUNTS_SQL = TRIPS_CTE + f"""
SELECT dataset, {_M} AS pickup_month, count(*) AS n_trips,
       count(*) FILTER (WHERE p.service_zone = 'Airport') AS n_airport_pickups,
       count(*) FILTER (WHERE d.service_zone = 'Airport') AS n_airport_dropoffs
FROM trips t LEFT JOIN zdim p ON t.PULocationID = p.LocationID
LEFT JOIN zdim d ON t.DOLocationID = d.LocationID
WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2"""

MONTH_OVER_MONTH_TRIPS_SQL = TRIPS_CTE + f"""
, m AS (SELECT dataset, {_M} AS pickup_month,
               year(pickup_datetime) * 12 + month(pickup_datetime) AS k, count(*) AS n_trips
        FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.dataset, a.pickup_month, a.n_trips, coalesce(b.n_trips, 0) AS prev_trips,
       CASE WHEN coalesce(b.n_trips, 0) <> 0
            THEN 100.0 * (a.n_trips - b.n_trips) / b.n_trips END AS pct_change
FROM m a LEFT JOIN m b ON a.dataset = b.dataset AND b.k = a.k - 1"""

TIP_SHARE_BY_MONTH_SQL = TRIPS_CTE + f"""
SELECT dataset, {_M} AS pickup_month, count(*) AS n_trips, sum(tip_amount) AS total_tip,
       sum(fare_amount) AS total_fare, sum(tip_amount) / sum(fare_amount) AS tip_share
FROM trips WHERE pickup_datetime IS NOT NULL AND payment_type = 1 AND fare_amount > 0
  AND tip_amount IS NOT NULL GROUP BY 1, 2"""

PASSENGER_COUNT_DISTRIBUTION_SQL = TRIPS_CTE + """
SELECT dataset, passenger_count, count(*) AS n_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS share
FROM trips GROUP BY 1, 2"""

VENDOR_MONTH_SUMMARY_SQL = TRIPS_CTE + f"""
SELECT dataset, VendorID, {_M} AS pickup_month, count(*) AS n_trips,
       sum(total_amount) AS total_amount
FROM trips GROUP BY 1, 2, 3"""

ZONE_DAILY_PICKUPS_SQL = TRIPS_CTE + """
SELECT PULocationID AS zone_id, CAST(pickup_datetime AS DATE) AS pickup_date,
       count(*) FILTER (WHERE dataset = 'yellow') AS n_yellow,
       count(*) FILTER (WHERE dataset = 'green') AS n_green
FROM trips WHERE pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL GROUP BY 1, 2"""

ROLLING_WEEKLY_TRIPS_SQL = TRIPS_CTE + """
, d AS (SELECT dataset, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n_trips
        FROM trips WHERE pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT a.dataset, a.pickup_date, a.n_trips, CAST(sum(b.n_trips) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON a.dataset = b.dataset
 AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date
GROUP BY 1, 2, 3"""

UNIFIED_TRIPS_SQL = TRIPS_CTE + """
SELECT dataset, pickup_datetime, dropoff_datetime, """ + _SHARED + " FROM trips"

UNKNOWN_ZONE_IDS_SQL = TRIPS_CTE + """
SELECT dataset, role, zone_id, count(*) AS n_trips FROM (
  SELECT dataset, 'pickup' AS role, PULocationID AS zone_id FROM trips
  UNION ALL SELECT dataset, 'dropoff', DOLocationID FROM trips)
WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zids) GROUP BY 1, 2, 3"""

INVALID_TRIP_REPORT_SQL = TRIPS_CTE + f"""
SELECT dataset, {_M} AS pickup_month, count(*) AS n_trips,
  count(*) FILTER (WHERE dropoff_datetime < pickup_datetime) AS dropoff_before_pickup,
  count(*) FILTER (WHERE trip_distance = 0) AS zero_distance,
  count(*) FILTER (WHERE total_amount < 0) AS negative_total,
  count(*) FILTER (WHERE PULocationID IS NULL OR DOLocationID IS NULL
     OR PULocationID NOT IN (SELECT zone_id FROM zids)
     OR DOLocationID NOT IN (SELECT zone_id FROM zids)) AS unknown_zone,
  count(*) FILTER (WHERE dropoff_datetime > pickup_datetime + INTERVAL 24 HOUR) AS long_trip
FROM trips GROUP BY 1, 2"""

FARE_TOTAL_MISMATCH_SQL = TRIPS_CTE + """
, s AS (SELECT dataset, file_name, line_no, pickup_datetime, total_amount,
   0.0 + coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
   + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(improvement_surcharge, 0)
   + coalesce(congestion_surcharge, 0)
   + CASE WHEN dataset = 'green' THEN coalesce(ehail_fee, 0) ELSE 0 END AS component_sum
  FROM trips)
SELECT * FROM s WHERE total_amount IS NOT NULL AND abs(total_amount - component_sum) > 0.005"""

TRIP_SPEED_OUTLIERS_SQL = TRIPS_CTE + """
, s AS (SELECT dataset, file_name, line_no, trip_distance,
   date_diff('microsecond', pickup_datetime, dropoff_datetime) / 60000000.0 AS duration_min
  FROM trips WHERE trip_distance IS NOT NULL AND pickup_datetime IS NOT NULL
   AND dropoff_datetime IS NOT NULL AND trip_distance > 0)
SELECT *, CASE WHEN duration_min > 0 THEN trip_distance / (duration_min / 60.0) END AS mph
FROM s WHERE duration_min <= 0 OR trip_distance / (duration_min / 60.0) > 100"""

TOP_TRIPS_BY_DISTANCE_SQL = TRIPS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC, file_name, line_no) AS INTEGER) AS rank,
       file_name, line_no, trip_distance, pickup_datetime, dropoff_datetime
FROM trips WHERE dataset = 'yellow' AND trip_distance IS NOT NULL
ORDER BY trip_distance DESC, file_name, line_no LIMIT 100"""

CLEAN_ZONE_DIMENSION_SQL = TRIPS_CTE + "SELECT * FROM zdim"

ZONE_LOOKUP_ISSUES_SQL = (
    "WITH z AS (SELECT *, "
    "(" + " OR ".join(f"NOT {_present(c)}" for c in ("LocationID", "Borough", "Zone", "service_zone"))
    + ") AS miss, ("
    + " OR ".join(f"coalesce(regexp_matches({c}, '^\\s|\\s$'), false)"
                  for c in ("LocationID", "Borough", "Zone", "service_zone"))
    + ") AS sp FROM taxi_zones), "
    "g AS (SELECT LocationID, count(*) AS n, "
    "count(DISTINCT coalesce(Borough, '<null>') || '|' || coalesce(Zone, '<null>') || '|' || "
    "coalesce(service_zone, '<null>')) AS v, "
    "count(*) FILTER (WHERE miss) AS nm, count(*) FILTER (WHERE sp) AS ns FROM z GROUP BY 1) "
    "SELECT LocationID, 'repeated' AS issue, n AS n_rows FROM g WHERE n > 1 "
    "UNION ALL SELECT LocationID, 'conflict', n FROM g WHERE v > 1 "
    "UNION ALL SELECT LocationID, 'missing', nm FROM g WHERE nm > 0 "
    "UNION ALL SELECT LocationID, 'spaces', ns FROM g WHERE ns > 0")

ROW_COUNTS_SQL = """
SELECT 'yellow_trip_rows' AS table_name, count(*) AS n_rows FROM yellow_trip_rows
UNION ALL SELECT 'green_trips', count(*) FROM green_trips
UNION ALL SELECT 'taxi_zones', count(*) FROM taxi_zones
UNION ALL SELECT 'trip_files', count(*) FROM trip_files
UNION ALL SELECT 'load_requests', count(*) FROM load_requests"""
