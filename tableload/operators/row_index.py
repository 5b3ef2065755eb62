"""Gap-free, 0-based line index per source file.

``row_number()`` over a whole file would send every line of that file to one
task and sort it; a file may hold a third of all rows.  Instead the index is
computed from the scan's own order: within one file split the lines arrive in
file order and ``monotonically_increasing_id()`` increases with them.  A small
aggregate gives each split its line count and first id; a running sum over the
splits of a file gives each split's offset; the offsets join back (one row per
split, so the join side stays small) and

    index = offset(split) + id - first_id(split)

The input must be deterministic - read from staged files, not from a fresh
scan - because the ids are recomputed if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableload.operators.joins import broadcast_if_small
from tableload.sources.csv import BLOCK, BOOKKEEPING, FILE, POS


def split_offsets(df: DataFrame) -> DataFrame:
    """``_file, _block, _first, _offset``: one row per file split."""
    splits = df.groupBy(FILE, BLOCK).agg(
        F.count(F.lit(1)).alias("_n"), F.min(POS).alias("_first"))
    before = (Window.partitionBy(FILE).orderBy(BLOCK)
              .rowsBetween(Window.unboundedPreceding, -1))
    return splits.select(FILE, BLOCK, "_first",
                         F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def with_row_index(df: DataFrame, name: str = "index", keep_file: bool = False) -> DataFrame:
    """Add ``name`` (bigint) as the line's 0-based position in its file, as the
    first column, and drop the bookkeeping columns (keeping ``_file`` when
    asked)."""
    offsets = broadcast_if_small(split_offsets(df))  # the lines themselves stay in place
    data_cols = [c for c in df.columns if c not in BOOKKEEPING]
    joined = df.join(offsets, [FILE, BLOCK])
    index = (F.col("_offset") + F.col(POS) - F.col("_first")).cast("bigint").alias(name)
    extra = [F.col(FILE)] if keep_file else []
    return joined.select(index, *extra, *[F.col(f"`{c}`") for c in data_cols])


def index_column_name(columns: list[str]) -> str:
    """``index``, or ``level_0`` when the data already has an ``index`` column."""
    return "level_0" if "index" in columns else "index"


def split_stats(df: DataFrame, *extra) -> list:
    """Per file split: ``_file, _block, _n, _first`` and any extra aggregates.

    Collected to the driver, so use it only where the number of splits is
    bounded (one micro-batch of files).
    """
    return (df.groupBy(FILE, BLOCK)
            .agg(F.count(F.lit(1)).alias("_n"), F.min(POS).alias("_first"), *extra)
            .collect())


def with_row_index_from_stats(df: DataFrame, stats: list, name: str = "index",
                              keep_file: bool = False) -> DataFrame:
    """``with_row_index`` for a bounded set of splits whose ``split_stats``
    are already known: each split's start is a literal map entry, so no join
    or shuffle is needed."""
    by_file: dict[str, list] = {}
    for r in stats:
        by_file.setdefault(r[FILE], []).append(r)
    entries = []
    for f, rows in by_file.items():
        offset = 0
        for r in sorted(rows, key=lambda x: x[BLOCK]):
            entries += [F.lit(f"{f}\u0000{r[BLOCK]}"), F.lit(offset - r["_first"]).cast("bigint")]
            offset += r["_n"]
    data_cols = [c for c in df.columns if c not in BOOKKEEPING]
    key = F.concat_ws("\u0000", F.col(FILE), F.col(BLOCK).cast("string"))
    start = F.create_map(*entries)[key] if entries else F.lit(None).cast("bigint")
    index = (start + F.col(POS)).cast("bigint").alias(name)
    extra = [F.col(FILE)] if keep_file else []
    return df.select(index, *extra, *[F.col(f"`{c}`") for c in data_cols])
