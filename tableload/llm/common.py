"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.sinks.targets import new_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Maps the bytes A-Z to a-z and leaves all others, so UTF-8 text stays valid.
LOWER_BYTES = bytes.maketrans(UPPER.encode(), LOWER.encode())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: The folders that ``saved`` made within ``folders_made``.
_made: list[str] | None = None


@contextmanager
def folders_made() -> Iterator[list[str]]:
    """Lists the folders that ``saved`` makes meanwhile, so that they can be deleted
    once what was read from them is written elsewhere.  Those still listed at the end
    count as made within the surrounding ``folders_made``, if any."""
    global _made
    before, _made = _made, []
    try:
        yield _made
    finally:
        if before is not None:
            before += _made
        _made = before


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither repeat its work nor depend on the executors that
    did it, and the planner knows its size.
    """
    folder = new_folder(df.sparkSession, purpose)
    if _made is not None:
        _made.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def text_key(text: str | Column) -> Column:
    """Tells apart rows that share an id but not their text."""
    return F.xxhash64(text)


def held_out(doc_id: str | Column, folds: int = 5) -> Column:
    """True for one in ``folds`` ids, which no model learns from; rows without
    an id are held out too."""
    digest = F.crc32(F.col(doc_id).cast("string").cast("binary")) if isinstance(doc_id, str) \
        else F.crc32(doc_id.cast("string").cast("binary"))
    return F.coalesce(digest % folds == 0, F.lit(True))


def _file_system(path: str):
    import pyarrow.fs as pafs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    if path.startswith(("s3a://", "s3n://")):
        path = "s3://" + path.split("://", 1)[1]
    return pafs.FileSystem.from_uri(path)


def publish(path: str, data: bytes) -> None:
    """Write a file in shared storage from within a task.  It appears under its
    name only when complete; folders are made as needed."""
    fs, name = _file_system(path)
    fs.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(name + ".part") as out:
        out.write(data)
    fs.move(name + ".part", name)


def open_for_read(path: str):
    """A file in shared storage, opened for reading within a task."""
    fs, name = _file_system(path)
    return fs.open_input_file(name)
