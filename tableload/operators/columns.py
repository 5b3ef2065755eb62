"""Column-level steps of a load: constants, timestamps, missing values, counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from tableload.functions.values import NULL_TOKENS, TIMESTAMP, is_bad, normalize_nulls, typed_value


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Set ``name`` to one run parameter on every row (last column).

    Python integers become bigint, as a 64-bit parameter would; a bare
    literal would be 32-bit.
    """
    lit = F.lit(value)
    if isinstance(value, bool):
        lit = lit.cast(BooleanType())
    elif isinstance(value, int):
        lit = lit.cast(LongType())
    return df.withColumn(name, lit)


def parse_timestamps(df: DataFrame, names: Sequence[str], on_error: str = "fail",
                     tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Turn the named text columns into wall-clock ``timestamp_ntz`` values
    (``YYYY-MM-DD HH:MM:SS``; tokens become null).

    ``on_error="fail"`` raises when a present value does not parse, so the
    column's type never depends on the data; ``"null"`` nulls such values.
    """
    cols = []
    for c in df.columns:
        if c not in names:
            cols.append(F.col(f"`{c}`"))
            continue
        v = typed_value(F.col(f"`{c}`"), TIMESTAMP, tokens)
        if on_error == "fail":
            bad = is_bad(F.col(f"`{c}`"), TIMESTAMP, tokens)
            v = F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable time in {c}: "),
                                                    F.col(f"`{c}`")))).otherwise(v)
        cols.append(v.cast("timestamp_ntz").alias(c))
    return df.select(*cols)


def normalize_nulls_all(df: DataFrame, names: Sequence[str] | None = None,
                        tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Missing-value tokens become null in the named text columns (default:
    every string column); NaN becomes null in floating columns."""
    from pyspark.sql.types import DoubleType, FloatType, StringType
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType) and (names is None or f.name in names):
            c = normalize_nulls(c, tokens).alias(f.name)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c).alias(f.name)
        out.append(c)
    return df.select(*out)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n_rows``: every row, nulls and repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


