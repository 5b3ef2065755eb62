"""Quality operators on small rows built by the tests, odd rows included."""

import math

from pyspark.sql import functions as F

from tableload.operators.quality import (collapse_duplicates, column_profile, failing_values,
                                         infer_types, token_profile)


def test_failing_values_lists_each_bad_field(spark):
    df = spark.createDataFrame(
        [("f", 1, "1", "2.5", "2021-01-01 00:00:00"),
         ("f", 2, "1.5", "x", "2021-02-30 00:00:00"),
         ("f", 3, None, "NA", ""),
         ("f", 4, "1.0", "-3e2", "2021-01-01 00:00:00")],
        "file string, line bigint, i string, d string, t string")
    got = sorted(tuple(r) for r in failing_values(
        df, {"i": "bigint", "d": "double", "t": "timestamp_ntz"}, ["file", "line"]).collect())
    assert got == [("f", 2, "d", "x"), ("f", 2, "i", "1.5"), ("f", 2, "t", "2021-02-30 00:00:00")]


def test_token_profile_counts_exact_tokens_and_nulls(spark):
    df = spark.createDataFrame([("a", "NA"), ("a", None), ("a", " NA"), ("b", "NA"), ("a", "")],
                               "g string, v string")
    got = sorted((tuple(r) for r in token_profile(df, ["v"], [df["g"]]).collect()), key=str)
    assert got == sorted([("a", "v", "NA", 1), ("a", "v", None, 1), ("a", "v", "", 1),
                          ("b", "v", "NA", 1)], key=str)


def test_collapse_duplicates_treats_null_and_nan_as_equal(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, nan, None), (1, nan, None), (1, 2.0, None), (None, nan, "x")],
                               "a int, b double, c string")
    got = {(r.a, "nan" if r.b is not None and math.isnan(r.b) else r.b, r.c): r.n_copies
           for r in collapse_duplicates(df).collect()}
    assert got == {(1, "nan", None): 2, (1, 2.0, None): 1, (None, "nan", "x"): 1}


def test_collapse_duplicates_leaves_single_rows_in_place(spark):
    df = spark.range(0, 200, numPartitions=4).select(F.col("id").alias("n"), F.expr("if(id < 20, 'a', string(id))").alias("k"),
                                                     F.expr("if(id < 20, 0D, -0D)").alias("z"))
    before = {r.k: r.p for r in df.where("n >= 20").select("k", F.spark_partition_id().alias("p")).collect()}
    out = collapse_duplicates(df, ["k", "z"], first_of="n")
    assert out.columns == ["k", "z", "n", "n_copies"]
    got = out.withColumn("p", F.spark_partition_id()).collect()
    assert {r.k: r.p for r in got if r.n_copies == 1} == before
    assert [(r.k, r.n, r.n_copies) for r in got if r.n_copies > 1] == [("a", 0, 20)]
    assert {str(r.z) for r in got} == {"0.0"}


def test_repeated_rows_are_known_without_the_executors_that_found_them(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 1), ("b", None)], "k string, n int")
    out = collapse_duplicates(df)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before
    assert sorted(map(tuple, out.collect()), key=str) == sorted([("a", 1, 2), (None, 1, 2), ("b", None, 1)], key=str)


def test_column_profile_counts(spark):
    nan = float("nan")
    df = spark.createDataFrame([(1, nan, "a"), (1, 3.5, None), (None, None, "b"), (4, -1.0, "a")],
                               "i int, d double, s string")
    rows = {r.name: r for r in column_profile(df).collect()}
    assert (rows["i"].n_rows, rows["i"].n_null, rows["i"].n_nan, rows["i"].n_distinct) == (4, 1, 0, 2)
    assert (rows["i"].min_value, rows["i"].max_value) == (1.0, 4.0)
    assert (rows["d"].n_null, rows["d"].n_nan, rows["d"].n_distinct) == (1, 1, 2)
    assert (rows["d"].min_value, rows["d"].max_value) == (-1.0, 3.5)
    assert (rows["s"].n_distinct, rows["s"].min_value) == (2, None)
    assert [r.position for r in column_profile(df).collect()] == [0, 1, 2]


def test_inference_decided_by_one_odd_value(spark):
    df = spark.createDataFrame(
        [("1", "1", "TRUE", " 5", "99999999999999999999"),
         ("2", "1.0", "false", "6", "1"),
         ("NA", "NaN", None, "7", "2")],
        "a string, b string, c string, d string, e string")
    got = {r.name: (r.spark_type, r.sql_type) for r in infer_types(df, df.columns).collect()}
    assert got == {"a": ("bigint", "BIGINT"), "b": ("double", "FLOAT(53)"),
                   "c": ("boolean", "BOOLEAN"), "d": ("string", "TEXT"),
                   "e": ("double", "FLOAT(53)")}
