"""CSV scans that bind columns by header name and keep each line's file position.

A scan returns every field as text plus three bookkeeping columns:

* ``_file``  - the file the line came from (``_metadata.file_path``),
* ``_block`` - the start offset of the file split that read it,
* ``_pos``   - ``monotonically_increasing_id()``, increasing in file order
  within a split.

Together they give a gap-free 0-based line index per file without sorting or
shuffling the lines themselves (see ``tableload.operators.row_index``).  Long
lines - more fields than the header - land in a sentinel column and are
reported; short lines are padded with nulls.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.operators.typing import MissingColumnError
from tableload.operators.joins import broadcast_if_small
from tableload.sources.files import list_files, read_headers

FILE, BLOCK, POS, EXTRA = "_file", "_block", "_pos", "_extra_field"
CORRUPT = "_corrupt_record"
BOOKKEEPING = (FILE, BLOCK, POS)


@dataclass(frozen=True)
class CsvOptions:
    """How CSV text is split into fields.

    ``multiline`` lets quoted fields hold line breaks; it stops Spark from
    splitting one plain-text file across tasks, so turn it off for large
    plain files known to hold no such fields.  Compressed files never split.
    """

    sep: str = ","
    quote: str = '"'
    multiline: bool = True
    encoding: str = "UTF-8"


def long_line(n_fields: int | Column, sep: str = ",", quote: str = '"') -> Column:
    """The raw text of a line with more than ``n_fields`` fields, else null.

    Spark keeps the text of lines whose length differs from the schema's, so
    fields are counted on those alone; separators within quotes don't count.
    """
    q = re.escape(quote)
    bare = F.regexp_replace(F.col(CORRUPT), f"{q}(?:[^{q}]|{q}{q})*{q}", "")
    return F.when(F.regexp_count(bare, F.lit(re.escape(sep))) >= n_fields, F.col(CORRUPT))


def _reader(spark: SparkSession, names: Sequence[str], opts: CsvOptions):
    schema = ", ".join(f"`{n}` string" for n in [*names, CORRUPT])
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "true")
            .option("sep", opts.sep)
            .option("quote", opts.quote)
            .option("escape", opts.quote)
            .option("multiLine", str(opts.multiline).lower())
            .option("encoding", opts.encoding)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("columnPruning", "false")  # else long lines go unnoticed
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false"))


def _scan(spark: SparkSession, root: str | Sequence[str], name_glob: str | None, opts: CsvOptions,
          names: Sequence[str]) -> DataFrame:
    reader = _reader(spark, names, opts).option("recursiveFileLookup", "true")
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.csv(root if isinstance(root, str) else list(root))


def _position() -> list[Column]:
    return [F.col("_metadata.file_path").alias(FILE), F.col("_metadata.file_block_start").alias(BLOCK),
            F.monotonically_increasing_id().alias(POS)]


def scan_same_layout(spark: SparkSession, root: str | Sequence[str], header: Sequence[str],
                     name_glob: str | None = None, opts: CsvOptions = CsvOptions(),
                     spelling: Sequence[str] = ()) -> DataFrame:
    """``scan_csv_text`` of files that are known to have the columns ``header``, all in
    this order.  No file is opened before the lines are read."""
    known = {c.lower(): c for c in spelling}
    names = [known.get(c.lower(), c) for c in header]
    return _scan(spark, root, name_glob, opts, names).select(
        *(F.col(f"`{n}`") for n in names), long_line(len(names), opts.sep, opts.quote).alias(EXTRA), *_position())


def scan_csv_text(spark: SparkSession, root: str | Sequence[str],
                  name_glob: str | None = None,
                  opts: CsvOptions = CsvOptions(),
                  required: Sequence[str] = (), spelling: Sequence[str] = ()) -> DataFrame:
    """Every line of the matching CSV files as text, columns named by header.

    Names that differ only in case are one column, spelled as in ``spelling`` if
    listed there.  A column absent from a file reads as null there.  Fields are kept
    exactly as written, except that an empty field reads as null.  Every file must
    have the ``required`` columns.

    Where headers differ, lines are read by position and each file's places, one
    row for a file, are joined to them; only the column names reach the driver.
    """
    heads = read_headers(list_files(spark, root, name_glob), opts.sep, opts.quote, opts.encoding).persist()
    try:
        if (broken := heads.where("error IS NOT NULL").first()) is not None:
            raise OSError(f"{broken['path']} cannot be read: {broken['error']}")
        lowered = F.transform("header", F.lower)
        if required:
            lacking = F.array_except(F.array(*(F.lit(c.lower()) for c in required)), lowered)
            if (bad := heads.where(F.size(lacking) > 0).first()) is not None:
                raise MissingColumnError(f"some of the columns {list(required)} are absent from {bad['path']}, "
                                         f"which has the header {bad['header']}")
        known = {c.lower(): c for c in spelling}
        layouts = heads.select("header").distinct().limit(2).collect()
        if not layouts:
            raise FileNotFoundError(f"no files under {root} match {name_glob!r}")
        if len(layouts) == 1:
            return scan_same_layout(spark, root, layouts[0]["header"], name_glob, opts, spelling)
        columns = (heads.select(F.posexplode("header")).groupBy(F.lower("col").alias("name"))
                   .agg(F.min("pos").alias("pos"), F.max("col").alias("col")).orderBy("pos", "name").collect())
        width = heads.agg(F.max(F.size("header"))).first()[0]
        places = broadcast_if_small(heads.select(
            F.col("uri").alias(FILE), F.size("header").alias("_width"),
            F.array(*(F.array_position(lowered, F.lit(c["name"])).cast("int") for c in columns)).alias("_places")))
    finally:
        heads.unpersist()
    fields = [f"_f{i}" for i in range(width)]
    lines = _scan(spark, root, name_glob, opts, fields).select(F.array(*fields).alias("_fields"), CORRUPT, *_position())
    named = [F.try_element_at("_fields", F.nullif(F.col("_places")[i], F.lit(0))).alias(known.get(c["name"], c["col"]))
             for i, c in enumerate(columns)]
    # Spark keeps no text of lines as long as the longest header.
    extra = F.coalesce(long_line(F.col("_width"), opts.sep, opts.quote),
                       F.when(F.col(CORRUPT).isNull() & (F.col("_width") < width),
                              F.array_join("_fields", opts.sep, "")))
    return lines.join(places, FILE).select(*named, extra.alias(EXTRA), *BOOKKEEPING)


def long_line_count(df: DataFrame) -> DataFrame:
    """One row, ``n_long``: lines holding more fields than their header."""
    return df.agg(F.count(F.col(EXTRA)).alias("n_long"))
