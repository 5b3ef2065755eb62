"""Typing raw text columns by name, counting the values that fail."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.functions.values import NULL_TOKENS, STRING, TIMESTAMP, is_bad, is_missing, parse_as

BAD = "_n_bad"

#: The JVM never compiles a method of more bytes, it only interprets it.
COMPILED_METHOD_BYTES = 8000
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


class MissingColumnError(ValueError):
    """A declared column that must be present is absent from the source."""


def check_declared(columns: list[str], declared: Mapping[str, str]) -> None:
    """Fail when a declared timestamp column is absent; other declared columns
    may be absent and are then ignored."""
    missing = [c for c, t in declared.items() if t == TIMESTAMP and c not in columns]
    if missing:
        raise MissingColumnError(f"declared timestamp columns absent from source: {missing}")


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run jobs that parse many columns within this.

    Spark would put all their parsing into one method too long for the JVM to compile.
    Here it splits such a method, and typing takes about a quarter of the time.
    """
    before = spark.conf.get(METHOD_LIMIT)
    spark.conf.set(METHOD_LIMIT, str(min(int(before), COMPILED_METHOD_BYTES)))
    try:
        yield
    finally:
        spark.conf.set(METHOD_LIMIT, before)


def bad_count(df: DataFrame, declared: Mapping[str, str],
              tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """int column: how many of the row's declared fields fail their type."""
    key = (tuple(c for c in declared if c in df.columns), tuple(sorted(declared.items())),
           tuple(tokens))
    if key not in _BAD_COUNTS:
        flags = [is_bad(F.col(f"`{c}`"), declared[c], tokens).cast("int")
                 for c in key[0] if declared[c] != STRING]
        _BAD_COUNTS[key] = sum(flags[1:], flags[0]) if flags else F.lit(0)
    return _BAD_COUNTS[key]


_BAD_COUNTS: dict[tuple, Column] = {}


def apply_types(df: DataFrame, declared: Mapping[str, str],
                tokens: tuple[str, ...] = NULL_TOKENS,
                count_bad: bool = True,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Type the declared columns by name, in place; other columns become text
    with missing-value tokens nulled, except those in ``keep``, which pass
    through untouched.  A failing value becomes null; ``_n_bad`` (int) counts
    such values per row when ``count_bad``.

    Each field is parsed once: a first projection holds the parsed value and
    a missing flag per field, a second derives the typed value and the
    failure count from them.
    """
    check_declared(df.columns, declared)
    key = (tuple(df.columns), tuple(sorted(declared.items())), tuple(tokens), count_bad,
           tuple(keep))
    if key not in _PROJECTIONS:
        _PROJECTIONS[key] = _typing_projection(df.columns, declared, tokens, count_bad, keep)
    first, second = _PROJECTIONS[key]
    return (df.select(*[c.alias(n) for n, c in first])
            .select(*[c.alias(n) for n, c in second]))


# Built projections by input columns and declared types, as (name,
# unaliased expression) pairs.  Column expressions are unresolved until used,
# so one built list serves every DataFrame (every stream batch) with those
# columns instead of rebuilding hundreds of expression nodes each time; names
# are attached per use, so each DataFrame gets its own output attributes.
_PROJECTIONS: dict[tuple, tuple[list, list]] = {}


def _typing_projection(columns: list[str], declared: Mapping[str, str],
                       tokens: tuple[str, ...], count_bad: bool,
                       keep: tuple[str, ...]) -> tuple[list, list]:
    first, second, flags = [], [], []
    for i, c in enumerate(columns):
        if c in keep:
            first.append((c, F.col(f"`{c}`")))
            second.append((c, F.col(f"`{c}`")))
            continue
        t = declared.get(c, STRING)
        x = F.col(f"`{c}`")
        first.append((f"_m{i}", is_missing(x, tokens)))
        first.append((f"_p{i}", x if t == STRING else parse_as(x, t)))
        m, v = F.col(f"_m{i}"), F.col(f"_p{i}")
        second.append((c, F.when(~m, v).cast(t)))
        if t != STRING:
            flags.append((~m & v.isNull()).cast("int"))
    if count_bad:
        second.append((BAD, sum(flags[1:], flags[0]) if flags else F.lit(0)))
    return first, second
