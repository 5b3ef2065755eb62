"""Data-quality operators over raw text columns and typed tables.

Per-field results are produced without multiplying every row by its field
count: each row carries an array of only the fields that qualify (a failing
value, a missing-value token) and only those are exploded.  Column profiles
are single aggregates whose partial results combine before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DecimalType, DoubleType, FloatType, IntegerType,
                               LongType, ShortType)

from tableload.functions.values import (BOOLEAN_PATTERN, DOUBLE_PATTERN, INFERRED_SQL_TYPES,
                                        NULL_TOKENS, PLAIN_INTEGER_PATTERN, SQL_TYPES, STRING,
                                        is_bad, is_missing)
from tableload.operators.joins import broadcast_if_small

NUMERIC = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def failing_values(df: DataFrame, declared: Mapping[str, str], id_cols: Sequence[str],
                   tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """One row per (row, field) whose present value fails its declared type:
    ``*id_cols, field, raw_value``."""
    checks = [(c, t) for c, t in declared.items() if t != STRING and c in df.columns]
    items = F.array(*[F.when(is_bad(_q(c), t, tokens),
                             F.struct(F.lit(c).alias("field"), _q(c).alias("raw_value")))
                      for c, t in checks])
    any_bad = F.greatest(*[is_bad(_q(c), t, tokens) for c, t in checks])
    return (df.where(any_bad)
            .select(*[_q(c) for c in id_cols],
                    F.explode(F.filter(items, lambda x: x.isNotNull())).alias("_b"))
            .select(*id_cols, "_b.field", "_b.raw_value"))


def lines_with_failures(df: DataFrame, declared: Mapping[str, str],
                        tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Rows, whole and raw, holding at least one failing value."""
    checks = [(c, t) for c, t in declared.items() if t != STRING and c in df.columns]
    return df.where(F.greatest(*[is_bad(_q(c), t, tokens) for c, t in checks]))


def token_profile(df: DataFrame, fields: Sequence[str], group_cols: Sequence[Column],
                  tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Occurrences of each missing-value token (or a true null) per group and
    field: ``*groups, field, token, n_lines``; token is null for a null field."""
    items = F.array(*[F.when(is_missing(_q(c), tokens),
                             F.struct(F.lit(c).alias("field"), _q(c).alias("token")))
                      for c in fields])
    exploded = df.select(*group_cols, F.explode(F.filter(items, lambda x: x.isNotNull())).alias("_t"))
    names = [c for c in exploded.columns if c != "_t"]
    return (exploded.groupBy(*names, "_t.field", "_t.token")
            .agg(F.count(F.lit(1)).alias("n_lines")))


#: Digests of repeated rows sent to every task, measured as text.
REPEATED_BYTES = 256 << 20


def _computed_once(df: DataFrame) -> DataFrame:
    """``df``, computed now and kept in the session's shared folder, so that it outlives
    the executors that computed it.  Without such a folder they keep it."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir() and (folder := spark.conf.get("spark.checkpoint.dir", None)):
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint() if spark.sparkContext.getCheckpointDir() else df.localCheckpoint()


def collapse_duplicates(df: DataFrame, keys: Sequence[str] | None = None,
                        count_col: str = "n_copies", first_of: str | None = None) -> DataFrame:
    """One row per distinct ``keys`` (default: all columns) with the number of
    copies; nulls equal nulls and NaN equals NaN.  With ``first_of``, also the
    smallest value of that column in the group, placed before the count.

    Digests of the keys are counted first.  A row whose digest occurs once has no
    copies and stays where it is, so whole rows are shuffled only where some may be
    equal."""
    keys = list(keys or df.columns)
    aggs = [F.count(F.lit(1)).alias(count_col)]
    if first_of:
        aggs.insert(0, F.min(first_of).alias(first_of))
    digest = F.xxhash64(*[_q(k) for k in keys]).alias("_digest")
    repeated = _computed_once(df.select(digest).repartition("_digest").groupBy("_digest").count()
                              .where("count > 1").select("_digest"))
    repeated = broadcast_if_small(repeated, REPEATED_BYTES)
    rows = df.select(*[_q(c) for c in dict.fromkeys([*keys, *([first_of] if first_of else [])])], digest)
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("float", "double")}
    # Grouping turns -0.0 into 0.0, so rows without copies get the same.
    single = [F.when(_q(k) == 0, F.abs(_q(k))).otherwise(_q(k)).alias(k) if k in floats else _q(k) for k in keys]
    if first_of:
        single.append(_q(first_of))
    return (rows.join(repeated, "_digest", "left_anti").select(*single, F.lit(1).cast("bigint").alias(count_col))
            .union(rows.join(repeated, "_digest", "left_semi").groupBy(*[_q(k) for k in keys]).agg(*aggs)))


def schema_report(df: DataFrame) -> DataFrame:
    """``position, name, spark_type, sql_type`` of every column, read from the schema only."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        t = f.dataType.simpleString()
        sql = t.replace("decimal", "NUMERIC") if t.startswith("decimal") else SQL_TYPES.get(t, "TEXT")
        rows.append((i, f.name, t, sql))
    return df.sparkSession.createDataFrame(
        rows, "position int, name string, spark_type string, sql_type string")


def infer_types(df: DataFrame, fields: Sequence[str],
                tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """``position, name, spark_type, sql_type`` of each field; see ``inferred_types``."""
    sql = F.create_map(*[v for k, s in INFERRED_SQL_TYPES.items() for v in (F.lit(k), F.lit(s))])
    return inferred_types(df, fields, (), tokens).select(
        "position", "name", "spark_type", sql[F.col("spark_type")].alias("sql_type"))


def inferred_types(df: DataFrame, fields: Sequence[str], by: Sequence[str] = (),
                   tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Dry run of CSV type inference over every row, in one aggregate, for each
    group ``by``: ``*by, position, name, spark_type, n_values``.

    After nulls and tokens are set aside: bigint when every value is a signed
    run of digits within 64 bits; else double when every value is a decimal
    number; else boolean when every value is true/false in any case; else
    string.  A field with no value left is string.
    """
    aggs = []
    for c in fields:
        x = _q(c)
        present = ~is_missing(x, tokens)
        is_int = x.rlike(PLAIN_INTEGER_PATTERN) & x.try_cast("bigint").isNotNull()
        aggs += [
            F.count(F.when(present, 1)).alias(f"{c}__n"),
            F.count(F.when(present & ~is_int, 1)).alias(f"{c}__not_int"),
            F.count(F.when(present & ~x.rlike(DOUBLE_PATTERN), 1)).alias(f"{c}__not_num"),
            F.count(F.when(present & ~x.rlike(BOOLEAN_PATTERN), 1)).alias(f"{c}__not_bool"),
        ]
    stats = df.groupBy(*by).agg(*aggs)

    def kind(c: str) -> Column:
        return (F.when(F.col(f"{c}__n") == 0, "string")
                .when(F.col(f"{c}__not_int") == 0, "bigint")
                .when(F.col(f"{c}__not_num") == 0, "double")
                .when(F.col(f"{c}__not_bool") == 0, "boolean")
                .otherwise("string"))

    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(c).alias("name"),
                              kind(c).alias("spark_type"),
                              F.col(f"{c}__n").alias("n_values")) for i, c in enumerate(fields)])
    return stats.select(*by, F.explode(rows).alias("r")).select(*by, "r.*")


def cast_inferred(df: DataFrame, types: Mapping[str, str],
                  tokens: tuple[str, ...] = NULL_TOKENS, keep: Sequence[str] = ()) -> DataFrame:
    """Apply inferred types: tokens become null, then each column is cast.
    Columns in ``keep`` pass through unchanged."""
    out = []
    for c in df.columns:
        if c in keep:
            out.append(_q(c))
            continue
        x = F.when(~is_missing(_q(c), tokens), _q(c))
        t = types.get(c, "string")
        if t == "boolean":
            x = F.lower(x).try_cast("boolean")
        elif t != "string":
            x = x.try_cast(t)
        out.append(x.alias(c))
    return df.select(*out)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column in stored order: ``position, name, n_rows, n_null, n_nan,
    n_distinct, min_value, max_value``; NaN counts only for floating columns,
    distinct values exclude null and NaN, min/max (as double) only for
    numeric columns.

    Distinct values are counted column by column, each from a scan of that column
    alone; in one aggregate Spark would copy every row once per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    fields, distinct = df.schema.fields, None
    for i, f in enumerate(fields):
        c = _q(f.name)
        floating = isinstance(f.dataType, (DoubleType, FloatType))
        value = F.when(~F.isnan(c), c) if floating else c
        numeric = isinstance(f.dataType, NUMERIC)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"n{i}"),
            (F.count(F.when(F.isnan(c), 1)) if floating else F.lit(0)).alias(f"a{i}"),
            (F.min(value).cast("double") if numeric else F.lit(None).cast("double")).alias(f"lo{i}"),
            (F.max(value).cast("double") if numeric else F.lit(None).cast("double")).alias(f"hi{i}"),
        ]
        one = df.select(value.alias("v")).agg(F.count_distinct("v").alias("n_distinct")) \
            .select(F.lit(i).alias("position"), "n_distinct")
        distinct = one if distinct is None else distinct.union(one)
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("name"),
                              F.col("__rows").alias("n_rows"),
                              F.col(f"n{i}").alias("n_null"),
                              F.col(f"a{i}").cast("bigint").alias("n_nan"),
                              F.col(f"lo{i}").alias("min_value"),
                              F.col(f"hi{i}").alias("max_value"))
                     for i, f in enumerate(fields)])
    return (stats.select(F.explode(rows).alias("r")).select("r.*").join(distinct, "position")
            .select("position", "name", "n_rows", "n_null", "n_nan", "n_distinct", "min_value", "max_value"))


# log2 of the HLL sketch size: 2**14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-null values of ``c`` (int, bigint, string or binary).

    A DataSketches HLL sketch per group: fixed size, merged across partitions
    before the final aggregate, so the estimate costs one pass and no shuffle
    of values.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))


def approx_text_profile(df: DataFrame, fields: Sequence[str], lg_k: int = HLL_LG_K,
                        tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """Per text field: exact null and token counts and an HLL estimate of the
    distinct other texts: ``name, n_null, n_token, approx_distinct``."""
    aggs = []
    for i, c in enumerate(fields):
        x = _q(c)
        aggs += [F.count(F.when(x.isNull(), 1)).alias(f"n{i}"),
                 F.count(F.when(x.isin(list(tokens)), 1)).alias(f"t{i}"),
                 F.hll_sketch_agg(F.when(~is_missing(x, tokens), x), lg_k).alias(f"d{i}")]
    rows = F.array(*[F.struct(F.lit(c).alias("name"), F.col(f"n{i}").alias("n_null"),
                              F.col(f"t{i}").alias("n_token"),
                              F.hll_sketch_estimate(F.col(f"d{i}")).cast("double")
                              .alias("approx_distinct"))
                     for i, c in enumerate(fields)])
    return df.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")
