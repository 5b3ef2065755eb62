"""Loading typed CSV files into tables.

Every load follows the same plan:

1. list the files (by name glob, e.g. one month) and read their headers;
2. scan all lines as text, binding columns by header name;
3. type the declared columns by name and count failing values;
4. write the typed rows to a staging folder, counting failures with
   ``observe`` in the same pass;
5. only when the counts allow it, number the lines per file and write the
   target from the staged rows.

A failing value therefore fails the load before the target is touched, and
the line index is computed from stable staged data.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from urllib.parse import quote, urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableload.functions.trip_schema import yellow_declared
from tableload.functions.values import NULL_TOKENS, TIMESTAMP
from tableload.operators.joins import broadcast_if_small
from tableload.operators.quality import schema_report
from tableload.operators.row_index import index_column_name, with_row_index
from tableload.operators.typing import BAD, apply_types, compiled_methods
from tableload.sinks.editions import EditionTable
from tableload.sinks.targets import (JdbcTarget, Target, append_table, new_folder, read_target,
                                     remove_own_folder, replace_table)
from tableload.sources.csv import BLOCK, EXTRA, FILE, POS, CsvOptions, scan_csv_text
from tableload.plans.jobs import log_schema
from tableload.sources.files import list_files, month_glob
from tableload.sources.remote import fetch_all


#: A file of this size that only one task can read is typed by many, from staged text.
LARGE_FILE_BYTES = 64 << 20
#: Unit in which staged lines split, also those of a file that one task wrote.
TEXT_BLOCK_BYTES = 16 << 20
COMPRESSED = r"\.(gz|bz2|deflate|snappy|lz4|zst)$"


class LoadError(ValueError):
    """A load found values failing their type, or malformed lines."""


@dataclass
class StagedCsv:
    """Typed lines written to a staging folder, with their failure counts."""

    path: str
    rows: int
    bad_values: int
    long_lines: int

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)


def relative_name(file_col: Column | str, root: str) -> Column:
    """A file's path relative to the scanned root, e.g. ``yellow/b000/x.csv.gz``."""
    base = urlparse(root).path.rstrip("/") if "://" in root or root.startswith("file:") \
        else os.path.abspath(root)
    c = F.col(file_col) if isinstance(file_col, str) else file_col
    return F.regexp_extract(c, "^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?(?://[^/]*)?"
                            + f"(?:{_regex_literal(base)}|{_regex_literal(quote(base))})/(.*)$", 1)


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch not in "/_-" else ch for ch in text)


def _has_large_whole_file(files: DataFrame, opts: CsvOptions) -> bool:
    whole = F.lit(opts.multiline) | F.col("path").rlike(COMPRESSED)
    return not files.where(whole & (F.col("length") >= LARGE_FILE_BYTES)).isEmpty()


def stage_typed_csv(spark: SparkSession, root: str, name_glob: str | None,
                    declared: Mapping[str, str], staging: str | None = None,
                    opts: CsvOptions = CsvOptions(),
                    tokens: tuple[str, ...] = NULL_TOKENS) -> StagedCsv:
    """Scan, type and stage the matching CSV files.

    A compressed file, or one whose fields may hold line breaks, is read by a single
    task.  If one is large, lines are first staged as text with their positions, in
    files that split, so that many tasks type them.
    """
    times = [c for c, t in declared.items() if t == TIMESTAMP]
    raw = scan_csv_text(spark, root, name_glob, opts, required=times, spelling=list(declared))
    text = None
    if _has_large_whole_file(list_files(spark, root, name_glob), opts):
        text = new_folder(spark, "staging-text", staging)
        try:
            raw.write.option("parquet.block.size", TEXT_BLOCK_BYTES).parquet(text)
        except Exception:
            remove_own_folder(spark, text)
            raise
        raw = spark.read.schema(raw.schema).parquet(text)
    typed = apply_types(raw, declared, tokens, keep=(EXTRA, FILE, BLOCK, POS))
    obs = Observation("csv_load")
    path = new_folder(spark, "staging", staging)
    try:
        with compiled_methods(spark):
            (typed.observe(obs, F.count(F.lit(1)).alias("rows"),
                           F.coalesce(F.sum(BAD), F.lit(0)).alias("bad"),
                           F.count(EXTRA).alias("long"))
             .write.mode("errorifexists").option("parquet.block.size", TEXT_BLOCK_BYTES).parquet(path))
    except Exception:
        remove_own_folder(spark, path)
        raise
    finally:
        if text:
            remove_own_folder(spark, text)
    m = obs.get
    return StagedCsv(path, int(m["rows"]), int(m["bad"]), int(m["long"]))


def _fail_if_bad(staged: StagedCsv) -> None:
    if staged.bad_values or staged.long_lines:
        raise LoadError(f"{staged.bad_values} values fail their declared type and "
                        f"{staged.long_lines} lines hold more fields than the header; "
                        "target left unchanged")


def _indexed(staged: DataFrame, keep_file: bool = False) -> DataFrame:
    data = staged.drop(BAD, EXTRA)
    name = index_column_name([c for c in data.columns])
    return with_row_index(data, name=name, keep_file=keep_file)


def write_staged(spark: SparkSession, staged: StagedCsv, target: Target, mode: str = "replace",
                 index: bool = True) -> None:
    """Write staged lines to ``target``, unless some are malformed."""
    _fail_if_bad(staged)
    df = staged.frame(spark)
    out = _indexed(df) if index else df.drop(BAD, EXTRA, FILE, BLOCK, POS)
    (replace_table if mode == "replace" else append_table)(out, target)


def load_csv(spark: SparkSession, root: str, name_glob: str | None,
             declared: Mapping[str, str], target: Target, mode: str = "replace",
             index: bool = True, staging: str | None = None,
             opts: CsvOptions = CsvOptions()) -> DataFrame:
    """Load the matching CSV files into ``target`` (``replace`` or ``append``)
    and return the target's rows.  Any failing value fails the whole load and
    leaves the target as it was."""
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be replace or append, got {mode!r}")
    staged = stage_typed_csv(spark, root, name_glob, declared, staging, opts)
    try:
        write_staged(spark, staged, target, mode, index)
    finally:
        remove_own_folder(spark, staged.path)
    return read_target(spark, target)


def load_monthly_csv(spark: SparkSession, source_root: str, target: Target,
                     year: int = 2021, month: int = 1, chunksize: int = 100000,
                     staging: str | None = None) -> DataFrame:
    """Replace ``target`` with one month of yellow trips: every file under
    ``source_root`` named ``...YYYY-MM.csv.gz``, typed by name, with a 0-based
    ``index`` per file.  ``chunksize`` bounds JDBC insert batches only; it
    never changes the result."""
    if chunksize is None or chunksize <= 0:
        raise ValueError("chunksize must be positive")
    if isinstance(target, JdbcTarget):
        target = replace(target, properties=target.properties | {"batchsize": str(chunksize)})
    return load_csv(spark, source_root, month_glob([(year, month)]),
                    yellow_declared(), target, "replace", True, staging)


def load_month_range(spark: SparkSession, source_root: str, target: Target,
                     months: Iterable[tuple[int, int]], staging: str | None = None) -> DataFrame:
    """Replace ``target`` once with all lines of several months' files."""
    return load_csv(spark, source_root, month_glob(list(months)), yellow_declared(),
                    target, "replace", True, staging)


def append_month(spark: SparkSession, source_root: str, target: Target, year: int,
                 month: int, staging: str | None = None,
                 reorder=None) -> DataFrame:
    """Append one more month of typed, indexed yellow lines to ``target`` by
    column name, creating it if absent.  ``reorder`` may rearrange the typed
    columns before the append (it cannot change values)."""
    staged = stage_typed_csv(spark, source_root, month_glob([(year, month)]),
                             yellow_declared(), staging)
    try:
        _fail_if_bad(staged)
        out = _indexed(staged.frame(spark))
        if reorder is not None:
            out = reorder(out)
        append_table(out, target)
    finally:
        remove_own_folder(spark, staged.path)
    return read_target(spark, target)


def backfill_files(spark: SparkSession, source_root: str, target: Target,
                   rejected_target: Target, name_glob: str | None = "*.csv.gz",
                   staging: str | None = None,
                   declared: Mapping[str, str] | None = None,
                   show: Callable[[DataFrame], None] = log_schema) -> tuple[DataFrame, DataFrame]:
    """Load every file into one history table, rejecting whole any file with a
    failing value or a long line.

    Returns ``(table rows, rejected files)``; rejected files carry
    ``file_name, n_bad_values`` and are written to ``rejected_target``.  The
    history table keeps ``file_name`` and ``index`` so ``(file_name, index)``
    identifies a line.  Both tables are written only after every file has
    been validated and the columns, with their SQL types, were given to ``show``.
    """
    declared = declared or yellow_declared()
    staged = stage_typed_csv(spark, source_root, name_glob, declared, staging)
    try:
        df = staged.frame(spark)
        per_file = (df.groupBy(FILE)
                    .agg((F.sum(BAD) + F.count(EXTRA)).alias("n_bad_values"))
                    .where(F.col("n_bad_values") > 0))
        rows = _indexed(df, keep_file=True).join(
            broadcast_if_small(per_file.select(FILE)), FILE, "left_anti")
        rows = rows.select(relative_name(FILE, source_root).alias("file_name"),
                           *[c for c in rows.columns if c != FILE])
        show(schema_report(rows))
        replace_table(rows, target)
        rejected = per_file.select(relative_name(FILE, source_root).alias("file_name"),
                                   F.col("n_bad_values").cast("bigint"))
        replace_table(rejected, rejected_target)
    finally:
        remove_own_folder(spark, staged.path)
    return read_target(spark, target), read_target(spark, rejected_target)


def load_announced_files(spark: SparkSession, files: DataFrame, target: Target,
                         rejected_target: Target, staging: str | None = None,
                         **options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fetch the CSV files that ``files`` (``file_name, url``) announces, then load
    them all as ``backfill_files`` does.

    A file is fetched once, however often it is announced.  If any fetch fails,
    the load fails and ``target`` keeps its rows.  Returns the table's rows, the
    rejected files and what was fetched.
    """
    root = new_folder(spark, "remote", staging)
    fetched = fetch_all(files, root, new_folder(spark, "remote-report", staging))
    return *backfill_files(spark, root, target, rejected_target, None, staging, **options), fetched


def scan_remote(spark: SparkSession, files: DataFrame, staging: str | None = None) -> DataFrame:
    """The typed lines of the CSV files that ``files`` announces, fetched first;
    see ``scan_typed``."""
    root = new_folder(spark, "remote", staging)
    fetch_all(files, root, new_folder(spark, "remote-report", staging))
    return scan_typed(spark, root, None)


def load_editions(lines: DataFrame, announced: DataFrame, table: EditionTable,
                  declared: Mapping[str, str] | None = None) -> None:
    """Bring ``table`` up to the file editions ``announced (file_name, edition)``.

    ``lines`` has the raw lines of those editions: both columns, ``line_no`` counted
    from the edition's first, and the fields as text.  Fields are typed by name, and
    values that fail their type become null.  ``index`` is the 0-based place in the
    edition.
    """
    declared = declared or yellow_declared()
    keys = ("file_name", "edition", "line_no")
    typed = apply_types(lines.select(*keys, *(c for c in lines.columns if c in declared)), declared, keep=keys, count_bad=False)
    with compiled_methods(lines.sparkSession):
        table.apply(typed.select("file_name", "edition", (F.col("line_no") - 1).alias("index"),
                                 *(c for c in typed.columns if c not in keys)), announced)


def preview_files(spark: SparkSession, source_root: str, name_glob: str | None,
                  n: int = 5, declared: Mapping[str, str] | None = None) -> DataFrame:
    """The first ``n`` lines of every matching file, typed, with ``file_name``
    and ``index``; ``n = 0`` keeps the columns only.

    Only the heads of the files are read, so a failing value anywhere else
    does not matter; a failing value in a returned line fails the preview.
    """
    from tableload.functions.trip_schema import YELLOW_FIELDS
    from tableload.sources.files import read_head_records

    declared = declared or yellow_declared()
    names = list(YELLOW_FIELDS) if declared == yellow_declared() else list(declared)
    heads = read_head_records(list_files(spark, source_root, name_glob), max(n, 0))
    text = heads.select(
        relative_name("path", source_root).alias("file_name"), "index",
        *[F.try_element_at("record", F.nullif(F.array_position("header", F.lit(c)), F.lit(0)).cast("int")).alias(c)
          for c in names])
    typed = apply_types(text, declared, keep=("file_name", "index"))
    bad = F.when(F.col(BAD) > 0, F.raise_error(F.lit("preview line fails its declared type")))
    return typed.select("file_name", "index",
                        *[F.coalesce(F.col(c), bad.cast(typed.schema[c].dataType)).alias(c)
                          for c in names])


def scan_inferred(spark: SparkSession, root: str, name_glob: str | None = None,
                  opts: CsvOptions = CsvOptions(), keep_positions: bool = False) -> DataFrame:
    """CSV files with column types inferred from every row, in one aggregate:
    tokens become null first; then bigint, double, boolean, else string."""
    from tableload.operators.quality import cast_inferred, infer_types

    raw = scan_csv_text(spark, root, name_glob, opts)
    fields = [c for c in raw.columns if c not in (EXTRA, FILE, BLOCK, POS)]
    types = {r["name"]: r["spark_type"] for r in infer_types(raw, fields).collect()}
    typed = cast_inferred(raw, types, keep=(EXTRA, FILE, BLOCK, POS))
    return typed if keep_positions else typed.drop(EXTRA, FILE, BLOCK, POS)


def scan_typed(spark: SparkSession, root: str, name_glob: str | None,
               declared: Mapping[str, str] | None = None,
               opts: CsvOptions = CsvOptions()) -> DataFrame:
    """CSV lines typed by column name, failing values null, with
    ``file_name`` (relative to ``root``), ``index`` and ``_n_bad``.

    A lazy scan for inspection; loads use ``stage_typed_csv`` so that
    failures stop them before a target is written.  The line index is
    computed on positions staged under the workspace folder, which stay
    there while the result is in use.
    """
    staged = stage_typed_csv(spark, root, name_glob, declared or yellow_declared(), None, opts)
    df = staged.frame(spark).drop(EXTRA)
    out = with_row_index(df, keep_file=True)
    return out.select(relative_name(FILE, root).alias("file_name"),
                      *[c for c in out.columns if c != FILE])


def load_lookup(spark: SparkSession, path: str, target: Target, index: bool = False,
                staging: str | None = None, opts: CsvOptions = CsvOptions()) -> DataFrame:
    """Fully refresh ``target`` from an untyped CSV lookup, inferring column
    types from every row (tokens null first; bigint, double, boolean, else
    string).  With ``index``, a leading 0-based row position is kept.  Rows
    are staged before the target is replaced."""
    typed = scan_inferred(spark, path, None, opts, keep_positions=True)
    fields = [c for c in typed.columns if c not in (EXTRA, FILE, BLOCK, POS)]
    obs = Observation("lookup_load")
    stage = new_folder(spark, "staging", staging)
    try:
        typed.observe(obs, F.count(EXTRA).alias("long")).write.parquet(stage)
        if int(obs.get["long"]):
            raise LoadError(f"{obs.get['long']} lines hold more fields than the header")
        staged = spark.read.parquet(stage).drop(EXTRA)
        out = with_row_index(staged, name=index_column_name(fields)) if index \
            else staged.drop(FILE, BLOCK, POS)
        replace_table(out, target)
    finally:
        remove_own_folder(spark, stage)
    return read_target(spark, target)
