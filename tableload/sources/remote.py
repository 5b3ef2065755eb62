"""Staging remote source files into shared storage before any scan.

Executors fetch the files: a table of URLs is spread over tasks, each task
streams its files to the staging folder (any filesystem pyarrow writes:
local, HDFS, S3) and reports what it stored.  Files that Spark can already
read (``file:``, ``hdfs:``, ``s3a:`` ...) need no staging; this is for
``http(s)`` publications.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableload.sources.files import _local_uri

STAGE_SCHEMA = ("file_name string, url string, stored_path string, n_bytes bigint, "
                "status string, error string")


def _fetch(url: str, dest: str, timeout: float) -> int:
    import urllib.request

    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(_local_uri(dest))
    fs.create_dir(inner.rsplit("/", 1)[0], recursive=True)
    n = 0
    with urllib.request.urlopen(url, timeout=timeout) as src, fs.open_output_stream(inner + ".part") as out:
        while True:
            chunk = src.read(1 << 20)
            if not chunk:
                break
            out.write(chunk)
            n += len(chunk)
        expected = src.headers.get("Content-Length")
    if expected is not None and n != int(expected):
        raise OSError(f"{n} of {expected} bytes arrived")
    fs.move(inner + ".part", inner)  # a broken download never takes the final name
    return n


def stage_urls(files: DataFrame, staging_root: str, timeout: float = 30.0) -> DataFrame:
    """Fetch ``url`` of every ``(file_name, url)`` row to
    ``staging_root/file_name``; one report row per file with the stored
    path and size, or the error that stopped it."""
    root = staging_root.rstrip("/")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for name, url in zip(pdf["file_name"], pdf["url"]):
                dest = f"{root}/{name}"
                try:
                    n = _fetch(url, dest, timeout)
                    out.append((name, url, dest, n, "stored", None))
                except Exception as exc:
                    out.append((name, url, None, None, "failed", f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["file_name", "url", "stored_path", "n_bytes",
                                             "status", "error"]).astype({"n_bytes": "Int64"})

    # A number is given, since Spark would join tasks by the size of these few rows.
    tasks = 4 * files.sparkSession.sparkContext.defaultParallelism
    return (files.select("file_name", "url").repartition(tasks, "file_name")
            .mapInPandas(fetch, STAGE_SCHEMA))


class FetchError(OSError):
    """An announced file could not be fetched."""


def fetch_all(files: DataFrame, staging_root: str, report_path: str, timeout: float = 30.0) -> DataFrame:
    """``stage_urls`` for each different file name, run at once; fails if any file
    does.  The report is kept at ``report_path``, since asking for it again must
    not fetch again."""
    once = files.groupBy("file_name").agg(F.max("url").alias("url"))
    stage_urls(once, staging_root, timeout).write.parquet(report_path)
    report = files.sparkSession.read.parquet(report_path)
    failed = report.where("status <> 'stored'")
    if (first := failed.first()) is not None:
        raise FetchError(f"{failed.count()} files were not fetched, among them {first['file_name']}: {first['error']}")
    return report
