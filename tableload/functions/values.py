"""Column expressions that turn raw field text into typed values.

Everything here builds plain Spark ``Column`` expressions, so typing runs
inside whole-stage code generation on the executors; no Python runs per row.

A raw field is *missing* when it is null or exactly one of the missing-value
tokens.  A field that is present but does not parse as its declared type is
*bad*.  Loaders decide what a bad field means: fail the load, null the value,
or divert the line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens a CSV field may hold; each, matched exactly, means
# "no value".  These are the default NA strings of the pandas CSV reader.
NULL_TOKENS: tuple[str, ...] = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN",
    "-1.#QNAN",
)

# Text shapes accepted for each declared type.
INTEGER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"
INTEGER_DIGITS = r"^([+-]?[0-9]+)"
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
BOOLEAN_PATTERN = r"^(?i)(true|false)\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Declared types a loader understands.
BIGINT, DOUBLE, STRING, TIMESTAMP = "bigint", "double", "string", "timestamp_ntz"

# SQL column types a table target gets for each Spark type.
SQL_TYPES: dict[str, str] = {
    "tinyint": "SMALLINT",
    "smallint": "SMALLINT",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "FLOAT(23)",
    "double": "FLOAT(53)",
    "boolean": "BOOLEAN",
    "string": "TEXT",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP WITHOUT TIME ZONE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
}

# SQL types reported for inferred CSV columns, which never carry times.
INFERRED_SQL_TYPES: dict[str, str] = {
    "bigint": "BIGINT",
    "double": "FLOAT(53)",
    "boolean": "BOOLEAN",
    "string": "TEXT",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the field is null or one of the missing-value tokens."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def normalize_nulls(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The field text, or null when it is a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_integer(c: Column | str) -> Column:
    """bigint from digits or a whole decimal such as ``1.0``; null otherwise.

    The value never passes through a double, so every 64-bit integer is exact.
    """
    c = _col(c)
    # Most fields are written as Spark writes the value, at most with ".0" after it.
    digits = F.when(c.endswith(".0"), c.substr(F.lit(1), F.length(c) - 2)).otherwise(c)
    value = digits.try_cast("bigint")
    number = F.when(value.cast("string") == digits, value).when(
        c.rlike(INTEGER_PATTERN),
        F.regexp_extract(c, INTEGER_DIGITS, 1).try_cast("bigint"),
    )
    # A cast that fails is slow, so text that starts with no sign or digit, as tokens do, isn't cast.
    return F.when((c >= "+") & (c < ":"), number)


def parse_double(c: Column | str) -> Column:
    """double from a decimal number with optional sign, fraction and exponent."""
    c = _col(c)
    # Between a sign or digit and a digit or point, a cast takes just such numbers and hexadecimal ones.
    last = F.substring(c, -1, 1)
    plain = (c >= "+") & (c < ":") & (last >= ".") & (last < ":") & ~c.contains("x") & ~c.contains("X")
    return F.when(plain | c.rlike(DOUBLE_PATTERN), c.try_cast("double"))


def parse_timestamp(c: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` from ``YYYY-MM-DD HH:MM:SS`` naming a real time.

    Zone-free on purpose: the value never depends on the session time zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_as(c: Column | str, type_name: str) -> Column:
    """Parse present text as ``type_name``; null when it does not fit."""
    if type_name == BIGINT:
        return parse_integer(c)
    if type_name == DOUBLE:
        return parse_double(c)
    if type_name == TIMESTAMP:
        return parse_timestamp(c)
    if type_name == STRING:
        return _col(c)
    raise ValueError(f"unsupported declared type {type_name!r}")


def typed_value(c: Column | str, type_name: str,
                tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """The typed value: null when missing or when it fails its type."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), parse_as(c, type_name)).cast(type_name)


def is_bad(c: Column | str, type_name: str,
           tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """True when the field is present but fails its declared type."""
    c = _col(c)
    if type_name == STRING:
        return F.lit(False)
    return ~is_missing(c, tokens) & parse_as(c, type_name).isNull()


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN replaced by null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def year_month(ts: Column | str) -> Column:
    """``YYYY-MM`` text of a timestamp; null for null."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_argument(text: Column | str) -> Column:
    """A month argument typed as text: the integer 1 to 12 after trimming
    spaces (``3`` and ``03`` are one month), else null."""
    t = F.trim(_col(text))
    v = F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))
    return F.when((v >= 1) & (v <= 12), v)


def parse_month_argument(text: str | int) -> int:
    """Driver-side check of one month argument with the same rule."""
    s = str(text).strip()
    if not s.isdigit() or not 1 <= int(s) <= 12:
        raise ValueError(f"month must be an integer 1 to 12, got {text!r}")
    return int(s)
