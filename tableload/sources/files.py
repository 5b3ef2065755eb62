"""Finding source files and reading their CSV headers.

Listing goes through Spark's ``binaryFile`` source with only path and length
selected, so no file content is read and large directories are listed in
parallel.  Headers are read by executors, one file per row, decompressing only
the first record of each file.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def month_tag(year: int, month: int) -> str:
    """``YYYY-MM`` with the month zero-padded, as monthly file names carry it."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1 to 12, got {month!r}")
    return f"{int(year):04d}-{int(month):02d}"


def month_glob(months: Iterable[tuple[int, int]], suffix: str = ".csv.gz") -> str:
    """File-name glob matching names that end in ``YYYY-MM<suffix>`` for the months."""
    tags = sorted({month_tag(y, m) for y, m in months})
    if not tags:
        raise ValueError("no months given")
    inner = tags[0] if len(tags) == 1 else "{" + ",".join(tags) + "}"
    return f"*{inner}{suffix}"


def list_files(spark: SparkSession, root: str | Sequence[str],
               name_glob: str | None = None) -> DataFrame:
    """All files under ``root`` (recursively) whose name matches ``name_glob``.

    Returns ``path, uri, length``; ``uri`` is the path as Spark's file sources
    report it in ``_metadata.file_path``.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    roots = [root] if isinstance(root, str) else list(root)
    return reader.load(roots).select("path", F.col("_metadata.file_path").alias("uri"), "length")


def _local_uri(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if path.startswith("s3a://") or path.startswith("s3n://"):
        return "s3://" + path.split("://", 1)[1]
    return path


def _records(path: str, sep: str, quote: str, encoding: str) -> Iterator[list[str]]:
    """The CSV records of one file, decompressed by its suffix; a byte order mark is skipped."""
    import pyarrow.fs as pafs

    fs, inner = pafs.FileSystem.from_uri(_local_uri(path))
    with fs.open_input_stream(inner, compression="detect") as raw:
        text = io.TextIOWrapper(raw, encoding="utf-8-sig" if encoding.lower() in ("utf-8", "utf8") else encoding,
                                newline="")
        yield from csv.reader(text, delimiter=sep, quotechar=quote, doublequote=True)


def read_headers(files: DataFrame, sep: str = ",", quote: str = '"', encoding: str = "UTF-8") -> DataFrame:
    """``path, uri, length, header, error``: the column names of every listed file.

    Each task opens its files and reads one record.  An empty file gets an empty
    header; one that cannot be read gets none, but the reason.
    """

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            headers, errors = [], []
            for path in pdf["uri"]:
                try:
                    headers.append(safe_header(next(_records(path, sep, quote, encoding), [])))
                    errors.append(None)
                except (OSError, EOFError, UnicodeError, csv.Error) as e:
                    headers.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"path": pdf["path"], "uri": pdf["uri"], "length": pdf["length"],
                                "header": pd.Series(headers, dtype=object),
                                "error": pd.Series(errors, dtype=object)})

    return files.select("path", "uri", "length").mapInPandas(
        heads, "path string, uri string, length bigint, header array<string>, error string")


def unreadable_files(files: DataFrame) -> DataFrame:
    """``path, error`` of the listed files whose content cannot be read to its end."""

    def tried(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pyarrow.fs as pafs

        for pdf in batches:
            broken = []
            for path, uri in zip(pdf["path"], pdf["uri"]):
                fs, inner = pafs.FileSystem.from_uri(_local_uri(uri))
                try:
                    with fs.open_input_stream(inner, compression="detect") as raw:
                        while raw.read(1 << 20):
                            pass
                except (OSError, EOFError) as e:
                    broken.append((path, f"{type(e).__name__}: {e}"))
            yield pd.DataFrame(broken, columns=["path", "error"], dtype=object)

    return files.select("path", "uri").mapInPandas(tried, "path string, error string")


def safe_header(names: Sequence[str | None]) -> list[str]:
    """Column names for a raw header: blanks become ``_c<i>``; repeated names
    (compared without case) get their position appended, as Spark's CSV reader
    names them."""
    lowered = [(n or "").lower() for n in names]
    out = []
    for i, n in enumerate(names):
        if n is None or n == "":
            out.append(f"_c{i}")
        elif lowered.count(n.lower()) > 1:
            out.append(f"{n}{i}")
        else:
            out.append(n)
    return out


def read_head_records(files: DataFrame, n: int, sep: str = ",", quote: str = '"') -> DataFrame:
    """The header and first ``n`` records of every listed file, as text.

    ``path, header, index, record``: one row per record, ``index`` its 0-based
    position after the header.  Each task opens its files and stops after
    ``n`` records, so the cost does not grow with file size.
    """
    schema = "path string, header array<string>, index bigint, record array<string>"

    def heads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            paths, headers, idx, recs = [], [], [], []
            for p in pdf["path"]:
                got = list(islice(_records(p, sep, quote, "UTF-8"), n + 1))
                for i, r in enumerate(got[1:n + 1]):
                    paths.append(p)
                    headers.append(got[0])
                    idx.append(i)
                    recs.append(r)
            yield pd.DataFrame({"path": pd.Series(paths, dtype=object),
                                "header": pd.Series(headers, dtype=object),
                                "index": pd.Series(idx, dtype="int64"),
                                "record": pd.Series(recs, dtype=object)})

    return files.select(F.col("uri").alias("path")).mapInPandas(heads, schema)
