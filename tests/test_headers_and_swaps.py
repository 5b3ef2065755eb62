"""Headers that differ between files, large compressed files and failing swaps, on
small files written by the tests."""

import gzip
import tempfile

import pytest
from tableload.sources.csv import CsvOptions, scan_csv_text


def write(folder, name, data):
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data)


def test_headers_use_the_scan_options(spark):
    folder = tempfile.mkdtemp()
    write(folder, "q.csv", b"'a','b,c'\n'1','2'\n")
    rows = scan_csv_text(spark, folder, "*.csv", CsvOptions(quote="'"))
    assert rows.columns[:2] == ["a", "b,c"] and tuple(rows.first())[:2] == ("1", "2")
    folder = tempfile.mkdtemp()
    write(folder, "l.csv", "straße\nß\n".encode("latin-1"))
    rows = scan_csv_text(spark, folder, "*.csv", CsvOptions(encoding="ISO-8859-1"))
    assert rows.columns[0] == "straße" and rows.first()[0] == "ß"


def test_names_that_differ_in_case_are_one_column(spark):
    folder = tempfile.mkdtemp()
    write(folder, "1.csv", b"a,b\n1,2\n")
    write(folder, "2 x.csv", b"B,A,c\n4,3,5\n")
    rows = scan_csv_text(spark, folder, "*.csv", spelling=["A", "b"])
    assert rows.columns[:3] == ["A", "b", "c"]
    assert sorted(tuple(r)[:3] for r in rows.collect()) == [("1", "2", None), ("3", "4", "5")]


def test_long_and_short_lines_are_judged_by_their_own_header(spark):
    folder = tempfile.mkdtemp()
    write(folder, "1.csv", b"a\n1\n2,3\n\"4,5\"\n")
    write(folder, "2.csv", b"b,a\n6,7\n8\n9,9,9\n")
    rows = scan_csv_text(spark, folder, "*.csv").collect()
    assert sorted((r.a, r.b, r._extra_field) for r in rows if r._extra_field) == [("2", None, "2,3"), ("9", "9", "9,9,9")]
    assert len(rows) == 6


def test_more_than_a_thousand_headers_load(spark):
    folder = tempfile.mkdtemp()
    for i in range(1001):
        write(folder, f"{i:04d}.csv", f"v,c{i}\n{i},x\n".encode())
    rows = scan_csv_text(spark, folder, "*.csv")
    assert len(rows.columns) == 1 + 1001 + 4
    assert rows.selectExpr("sum(int(v))", "count(c7)", "count(c1000)").first()[:] == (500500, 1, 1)
