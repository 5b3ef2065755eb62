"""Reference SQL (DuckDB dialect) for the load-request checks."""

_MONTH_OK = ("(regexp_full_match(trim(month), '[0-9]+') "
             "AND TRY_CAST(trim(month) AS INTEGER) BETWEEN 1 AND 12)")

VALIDATE_LOAD_REQUESTS_SQL = f"""
SELECT request_id, job, reason IS NULL AS valid, reason FROM (
  SELECT request_id, job, CASE
    WHEN job = 'load_monthly_csv' THEN CASE
      WHEN year IS NULL THEN 'year missing'
      WHEN month IS NULL OR NOT {_MONTH_OK} THEN 'month invalid'
      WHEN coalesce(chunksize, 0) <= 0 THEN 'chunksize invalid' END
    WHEN job = 'export_month' THEN CASE
      WHEN month IS NULL OR NOT {_MONTH_OK} THEN 'month invalid' END
    WHEN job IN ('load_parquet', 'load_lookup') THEN NULL
    ELSE 'job unknown' END AS reason
  FROM load_requests)"""

REQUEST_RETRIES_SQL = """
SELECT a.request_id, b.request_id AS original_id,
       CAST(date_diff('second', b.requested_at, a.requested_at) AS BIGINT) AS gap_seconds
FROM load_requests a JOIN load_requests b
  ON a.job IS NOT DISTINCT FROM b.job AND a.target_table IS NOT DISTINCT FROM b.target_table
 AND a.year IS NOT DISTINCT FROM b.year AND a.month IS NOT DISTINCT FROM b.month
 AND a.chunksize IS NOT DISTINCT FROM b.chunksize
 AND (b.requested_at < a.requested_at
      OR (b.requested_at = a.requested_at AND b.request_id < a.request_id))
 AND b.requested_at >= a.requested_at - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.request_id
                           ORDER BY b.requested_at DESC, b.request_id DESC) = 1"""
