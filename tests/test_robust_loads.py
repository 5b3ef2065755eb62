"""Loads that must not lose data: late files, long lines, failing writes."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tableload.plans.requests import find_retries
from tableload.plans.trip_reports import sample_green_trips
from tableload.sinks import targets
from tests.conftest import data_root

DAY = 86400


def test_jdbc_append_never_overwrites(spark, monkeypatch):
    modes = []
    monkeypatch.setattr(targets, "_write", lambda df, target, mode: modes.append(mode))
    targets.append_table(spark.range(1), targets.JdbcTarget("jdbc:none://nowhere", "t"))
    assert modes == ["append"]


def test_sample_does_not_depend_on_splits(spark):
    folder, key = f"{data_root()}/sf0.01", "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    one = sample_green_trips(spark, folder).collect()
    spark.conf.set(key, "100000")
    try:
        assert sorted(map(str, sample_green_trips(spark, folder).collect())) == sorted(map(str, one))
    finally:
        spark.conf.set(key, before)


def test_retry_window_counts_fractions_of_a_second(spark):
    rows = spark.sql("""SELECT id AS request_id, 'load_lookup' AS job, 't' AS target_table,
        CAST(NULL AS int) AS year, CAST(NULL AS string) AS month, CAST(NULL AS bigint) AS chunksize,
        TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, CASE id WHEN 0 THEN 0 ELSE 600.5 END)
        AS requested_at FROM range(2)""")
    assert find_retries(rows).isEmpty()


def test_many_tasks_fetch_a_short_list_of_files(spark, scratch_dir):
    from tableload.sources.remote import stage_urls
    for i in range(20):
        with open(f"{scratch_dir}/{i}.csv", "w") as f:
            f.write(f"v\n{i}\n")
    files = spark.createDataFrame([(f"{i}.csv", f"file://{scratch_dir}/{i}.csv") for i in range(20)],
                                  "file_name string, url string")
    report = stage_urls(files, f"{scratch_dir}/fetched").select("status", F.spark_partition_id().alias("task")).collect()
    assert {r.status for r in report} == {"stored"} and len({r.task for r in report}) > 4
