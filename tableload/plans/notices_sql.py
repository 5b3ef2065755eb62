"""Reference SQL (DuckDB dialect) for the file catalog."""

LATEST_FILE_NOTICES_SQL = """
SELECT file_name,
  arg_max(dataset, published_at) AS dataset, arg_max(year, published_at) AS year,
  arg_max(month, published_at) AS month, arg_max(format, published_at) AS format,
  arg_max(url, published_at) AS url, arg_max(n_bytes, published_at) AS n_bytes,
  min(published_at) AS first_published_at, max(published_at) AS last_published_at,
  count(*) AS n_notices, count(DISTINCT published_at) >= 2 AS republished
FROM trip_files GROUP BY file_name"""
