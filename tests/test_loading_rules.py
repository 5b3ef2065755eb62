"""Loading rules on small CSV files written by the tests themselves."""

import gzip
import os
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tableload.functions import values
from tableload.operators.quality import infer_types
from tableload.operators.row_index import with_row_index
from tableload.operators.typing import MissingColumnError, apply_types
from tableload.plans import csv_loads, jobs
from tableload.sinks.targets import replace_table
from tableload.sources.csv import CsvOptions, scan_csv_text


def write(folder, name, text, gz=False):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if gz:
        with gzip.open(path, "wt", newline="") as f:
            f.write(text)
    else:
        with open(path, "w", newline="") as f:
            f.write(text)
    return path


def test_columns_bind_by_header_name(spark, scratch_dir):
    write(scratch_dir, "one.csv", "b,a\n1,2\n")
    write(scratch_dir, "two.csv", "a,b\n3,4\n")
    df = scan_csv_text(spark, scratch_dir, "*.csv")
    typed = apply_types(df, {"a": "bigint", "b": "bigint"}, keep=("_file", "_block", "_pos"))
    assert sorted((r.a, r.b) for r in typed.collect()) == [(2, 1), (3, 4)]


def test_tokens_become_null_and_numbers_stay_numeric(spark, scratch_dir):
    tokens = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
              "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
    lines = "\n".join(f"{t},{t}" for t in tokens[1:])
    write(scratch_dir, "t.csv", "txt,num\n,\n" + lines + "\nkeep,7\n")
    raw = scan_csv_text(spark, scratch_dir, "*.csv")
    typed = apply_types(raw, {"num": "bigint"}, keep=("_file", "_block", "_pos"))
    rows = typed.select("txt", "num").collect()
    assert dict(typed.dtypes)["num"] == "bigint"
    assert [(r.txt, r.num) for r in rows if r.txt is not None or r.num is not None] == [("keep", 7)]
    assert len(rows) == len(tokens) + 1


def test_integers_accept_whole_decimals_and_keep_64_bits(spark, scratch_dir):
    write(scratch_dir, "i.csv", "n\n1\n1.0\n9007199254740993\n-4.000\n")
    raw = scan_csv_text(spark, scratch_dir, "*.csv")
    typed = apply_types(raw, {"n": "bigint"}, keep=("_file", "_block", "_pos"))
    assert sorted(r.n for r in typed.collect()) == [-4, 1, 1, 9007199254740993]
    assert typed.agg(F.sum("_n_bad")).first()[0] == 0


@pytest.mark.parametrize("bad", ["1.5", "x", "99999999999999999999"])
def test_non_integer_fails_the_load(spark, scratch_dir, bad):
    write(scratch_dir, "src/f_2021-01.csv", f"n,ts\n1,2021-01-01 00:00:00\n{bad},2021-01-01 00:00:00\n")
    with pytest.raises(csv_loads.LoadError):
        csv_loads.load_csv(spark, f"{scratch_dir}/src", "*.csv",
                           {"n": "bigint", "ts": "timestamp_ntz"}, "bad_int_target")


def test_inference_over_all_rows(spark, scratch_dir):
    write(scratch_dir, "x.csv", "i,d,b,y,t,e\n1,1.5,True,Y,2021-01-01,\n2,2,false,N,2021-01-02,NA\n")
    raw = scan_csv_text(spark, scratch_dir, "*.csv")
    types = {r.name: r.spark_type for r in infer_types(raw, ["i", "d", "b", "y", "t", "e"]).collect()}
    assert types == {"i": "bigint", "d": "double", "b": "boolean", "y": "string",
                     "t": "string", "e": "string"}


def test_gaps_keep_integers_and_all_null_is_text(spark, scratch_dir):
    path = os.path.dirname(write(scratch_dir, "lk/l.csv", "a,b\n1,\nNA,\n"))
    df = csv_loads.load_lookup(spark, path, "gap_lookup")
    assert df.dtypes == [("a", "bigint"), ("b", "string")]
    assert sorted(df.collect(), key=str) == sorted([(1, None), (None, None)], key=str)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_timestamps_are_wall_clock_in_any_zone(spark, scratch_dir, zone):
    write(scratch_dir, "ts.csv", "t\n2021-03-14 02:30:00\n")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        raw = scan_csv_text(spark, scratch_dir, "*.csv")
        typed = apply_types(raw, {"t": "timestamp_ntz"}, keep=("_file", "_block", "_pos"))
        assert str(typed.first().t) == "2021-03-14 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_unparsable_timestamp_fails_and_absent_timestamp_column_fails(spark, scratch_dir):
    write(scratch_dir, "a/x_2021-01.csv", "t\nsoon\n")
    with pytest.raises(csv_loads.LoadError):
        csv_loads.load_csv(spark, f"{scratch_dir}/a", "*.csv", {"t": "timestamp_ntz"}, "ts_target")
    write(scratch_dir, "b/x_2021-01.csv", "u\n1\n")
    with pytest.raises(MissingColumnError):
        csv_loads.load_csv(spark, f"{scratch_dir}/b", "*.csv", {"t": "timestamp_ntz"}, "ts_target")
    out = csv_loads.load_csv(spark, f"{scratch_dir}/b", "*.csv", {"missing": "bigint"}, "ts_target2")
    assert out.columns == ["index", "u"]


def test_quotes_and_line_breaks_survive(spark, scratch_dir):
    write(scratch_dir, "q.csv", 'v,w\n"x ""y"", z",1\n"two\nlines",2\n')
    rows = sorted(scan_csv_text(spark, scratch_dir, "*.csv").select("v", "w").collect(), key=str)
    assert [(r.v, r.w) for r in rows] == [("two\nlines", "2"), ('x "y", z', "1")]


def test_short_lines_pad_and_long_lines_fail(spark, scratch_dir):
    write(scratch_dir, "s/f.csv", "a,b\n1,2\n3\n")
    out = csv_loads.load_csv(spark, f"{scratch_dir}/s", "*.csv", {"a": "bigint", "b": "bigint"},
                             "short_target")
    assert sorted((r.a, r.b) for r in out.collect()) == [(1, 2), (3, None)]
    write(scratch_dir, "l/f.csv", "a,b\n1,2\n4,5,6\n")
    with pytest.raises(csv_loads.LoadError):
        csv_loads.load_csv(spark, f"{scratch_dir}/l", "*.csv", {"a": "bigint", "b": "bigint"},
                           "long_target")


def test_repeated_and_blank_header_names(spark, scratch_dir):
    write(scratch_dir, "h.csv", "a,a,\n1,2,3\n")
    assert scan_csv_text(spark, scratch_dir, "*.csv").columns[:3] == ["a0", "a1", "_c2"]


def test_nan_is_null_in_tables(spark, scratch_dir):
    df = spark.createDataFrame([(1, float("nan")), (2, 1.5)], "k int, v double")
    replace_table(df, "nan_target")
    assert sorted(tuple(r) for r in spark.table("nan_target").collect()) == [(1, None), (2, 1.5)]


def test_index_name_moves_aside_when_taken(spark, scratch_dir):
    write(scratch_dir, "ix/f.csv", "index,v\n7,a\n8,b\n")
    out = csv_loads.load_csv(spark, f"{scratch_dir}/ix", "*.csv", {"index": "bigint"}, "ix_target")
    assert out.columns == ["level_0", "index", "v"]
    assert sorted((r.level_0, r["index"]) for r in out.collect()) == [(0, 7), (1, 8)]


@settings(max_examples=5, deadline=None)
@given(n=st.integers(min_value=0, max_value=3000), split=st.sampled_from([256, 2048, 65536]))
def test_index_is_gap_free_across_splits(spark, n, split):
    import tempfile
    folder = tempfile.mkdtemp(prefix="tableload-split-")
    write(folder, "plain.csv", "k\n" + "".join(f"{i}\n" for i in range(n)))
    write(folder, "packed.csv.gz", "k\n" + "".join(f"{i}\n" for i in range(n)), gz=True)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        raw = scan_csv_text(spark, folder, "*", CsvOptions(multiline=False))
        stage = os.path.join(folder, "stage")
        raw.write.parquet(stage)
        idx = with_row_index(spark.read.parquet(stage).drop("_extra_field"), keep_file=True)
        for path in ("plain.csv", "packed.csv.gz"):
            got = sorted((r["index"], int(r.k)) for r in idx.where(F.col("_file").endswith(path)).collect())
            assert got == [(i, i) for i in range(n)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_month_replace_and_failed_replace_keeps_old_rows(spark, scratch_dir):
    src = f"{scratch_dir}/months"
    decl = {"v": "bigint", "t": "timestamp_ntz"}
    write(src, "y/trips_2024-01.csv.gz", "t,v\n2023-12-31 23:00:00,1\n2024-01-02 00:00:00,2\n", gz=True)
    write(src, "y/trips_2024-02.csv.gz", "t,v\n2024-02-01 00:00:00,3\n", gz=True)
    write(src, "y/trips_2024-03.csv.gz", "t,v\n2024-03-01 00:00:00,4\n2024-03-02 00:00:00,x\n", gz=True)
    jan = csv_loads.load_csv(spark, src, "*2024-01.csv.gz", decl, "month_target")
    assert sorted(r.v for r in jan.collect()) == [1, 2]          # December row kept
    feb = csv_loads.load_csv(spark, src, "*2024-02.csv.gz", decl, "month_target")
    assert [r.v for r in feb.collect()] == [3]                    # January replaced
    with pytest.raises(csv_loads.LoadError):
        csv_loads.load_csv(spark, src, "*2024-03.csv.gz", decl, "month_target")
    assert [r.v for r in spark.table("month_target").collect()] == [3]


def test_header_only_file_gives_empty_table(spark, scratch_dir):
    write(scratch_dir, "e/f.csv", "a,b\n")
    out = csv_loads.load_csv(spark, f"{scratch_dir}/e", "*.csv", {"a": "bigint"}, "empty_target")
    assert out.columns == ["index", "a", "b"] and out.count() == 0


def test_export_month_writes_only_its_month(spark, scratch_dir):
    df = spark.createDataFrame([(1, 3), (2, 4)], "A bigint, B bigint")
    root = f"{scratch_dir}/out"
    jobs.export_month(df, "3", root)
    jobs.export_month(df.where("A = 1"), " 03", root)
    jobs.export_month(df, "4", root)
    back = jobs.read_month_exports(spark, root)
    assert back.columns == ["A", "B", "month"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, 3, 3), (1, 3, 4), (2, 4, 4)]
    for bad in ("13", "0", "feb", ""):
        with pytest.raises(ValueError):
            jobs.export_month(df, bad, root)


def test_nanosecond_parquet_times_read_as_micros(spark, scratch_dir):
    import datetime as dt

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tableload.sources.parquet import scan_parquet
    ns = [1_600_000_000_123_456_789, -1_500, None]
    pq.write_table(pa.table({"k": [1, 2, 3], "ts": pa.array(ns, type=pa.timestamp("ns"))}),
                   f"{scratch_dir}/ns.parquet", coerce_timestamps=None, version="2.6")
    try:
        df = scan_parquet(spark, f"{scratch_dir}/ns.parquet", nanos_columns=["ts"])
        assert df.dtypes == [("k", "bigint"), ("ts", "timestamp_ntz")]
        got = sorted((r.k, r.ts) for r in df.collect())
        epoch = dt.datetime(1970, 1, 1)
        assert got == [(1, epoch + dt.timedelta(seconds=1_600_000_000, microseconds=123_456)),
                       (2, epoch - dt.timedelta(microseconds=2)), (3, None)]
    finally:
        spark.conf.unset("spark.sql.legacy.parquet.nanosAsLong")


def test_numbers_that_a_plain_cast_would_misread(spark):
    texts = ["1.0", "+5", "007.0", "1.5.0", " 2", "2 ", "0x1p3", "1d", "NaN", "1e5", "-.5", "9223372036854775808.0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.i, r.d) for r in df.select("t", values.parse_integer("t").alias("i"), values.parse_double("t").alias("d")).collect()}
    assert got == {"1.0": (1, 1.0), "+5": (5, 5.0), "007.0": (7, 7.0), "1.5.0": (None, None), " 2": (None, None),
                   "2 ": (None, None), "0x1p3": (None, None), "1d": (None, None), "NaN": (None, None), "1e5": (None, 1e5),
                   "-.5": (None, -0.5), "9223372036854775808.0": (None, 9223372036854775808.0)}


def test_missing_integers_are_parsed_as_fast_as_numbers(spark):
    def seconds(text):
        took = []
        for _ in range(2):
            start = time.monotonic()
            rows.select(values.parse_integer(text).alias("v")).write.format("noop").mode("overwrite").save()
            took.append(time.monotonic() - start)
        return min(took)

    rows = spark.range(0, 300_000, 1, 1)
    number = (F.col("id") % 300).cast("string")
    assert seconds(F.when(F.col("id") >= 0, "NA").otherwise(number)) < seconds(number) + 1.5
