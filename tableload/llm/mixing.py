"""Mixing text sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled into one stream of words and cut into
blocks of equal size.  A schedule of slots says which source gives the next
block: slot ``j`` falls on the point ``frac(j * golden ratio)``, and the source
is the one whose share of the line from 0 to 1 holds that point.  Such points
are spread so evenly that every stretch of the schedule keeps the target
weights closely.  A source's slots, ranked, take its blocks in turn; when its
stream ends it starts again, up to the repeats allowed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.common import read_table, saved, text_key

BLOCK_WORDS = 4096
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
#: Weights given to the sources in the order of their names, over and over.
WEIGHTS = (3, 1, 2)
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = (math.sqrt(5) - 1) / 2
#: Rows that a step ranks within one task; longer runs are ranked in parts.
PART = 1 << 16


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source") -> DataFrame:
    """``doc_id, text_key, source, size`` of each row; null texts have size 0."""
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")
    return docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"),
                       F.col(source).alias("source"), size.alias("size"))


def source_weights(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, weight``: ``weights`` dealt to the sources by name, null last."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.element_at(F.array(*map(F.lit, weights)), (nth % len(weights) + 1).cast("int"))
    return sizes.select("source").distinct().select("source", given.alias("weight"))


def plan_targets(sizes: DataFrame, weights: DataFrame, total_share: float = TOTAL_SHARE,
                 max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_no, source_size, target``: the words each source gives.

    The sources share ``total_share`` of all words by weight.  None gives more
    than ``max_repeats`` times its size; what is above is shared among the
    others by weight again.  With the sources sorted by size for their weight,
    the ones that reach their limit come first, so one pass settles it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_room = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_first())
    rest = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) * total_share
              - (F.sum("limit").over(by_room) - F.col("limit"))) / F.sum("weight").over(rest))
    w = weights.select(F.col("source").alias("_source"), "weight")
    return (totals.join(w, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("limit", F.col("source_size") * F.lit(max_repeats))
            .withColumn("level", level)
            .withColumn("open", F.col("limit") > F.col("level") * F.col("weight"))
            .withColumn("final", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
            .withColumn("target", F.when(F.col("open"), F.col("final") * F.col("weight"))
                        .otherwise(F.col("limit")).cast("double"))
            .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
            .select("source", "source_no", "source_size", "target"))


def _running(rows: DataFrame, keys: list[str], part: str, order: list[Column], value: Column,
             name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same
    ``keys``.  ``part`` splits a key's rows into consecutive ranges, so that no
    task sorts a whole key."""
    parts = rows.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(*keys, part, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*keys, part).orderBy(*order)
    return (rows.withColumn("_before", F.sum(value).over(
                within.rowsBetween(Window.unboundedPreceding, 0)) - value)
            .withColumn("nth", F.row_number().over(within))
            .join(starts, [*keys, part])
            .withColumn(name, F.col("_start") + F.col("_before")).drop("_start", "_before"))


def schedule(plan: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``slot, source_no, block, take``: the mix as a sequence of blocks, with
    the number of words taken from the start of each."""
    size, quota = F.col("source_size"), F.round("target").cast("bigint")
    blocks = F.ceil(size / block_words).cast("bigint")
    need = plan.where("source_size > 0").select("source_no", "source_size", quota.alias("quota"),
                                                blocks.alias("blocks")) \
        .withColumn("slots", F.expr("quota div source_size") * F.col("blocks")
                    + F.ceil((F.col("quota") % F.col("source_size")) / block_words).cast("bigint")) \
        .where("slots > 0")
    need = need.withColumn("first", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))
    need = saved(need, "quotas")
    total = need.agg(F.sum("slots")).first()[0] or 1
    step = max(1, round(total * GOLDEN))
    while math.gcd(step, total) > 1:
        step += 1
    # Slot j lies at point j * step / total.  Here each point looks up its slot.
    back = pow(step, -1, total) if total > 1 else 0
    chunks = need.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {PART})")))
    points = (chunks.repartition("source_no", "chunk")
              .withColumn("point", F.explode(F.expr(
                  f"sequence(first + chunk * {PART}, first + least(slots, (chunk + 1) * {PART}) - 1)"))))
    slot = (F.col("point").cast("decimal(19,0)") * F.lit(back).cast("decimal(19,0)")) % F.lit(total)
    slots = points.withColumn("slot", slot.cast("bigint")) \
        .withColumn("range", F.expr(f"slot div {PART}"))
    ranked = _running(slots, ["source_no"], "range", [F.col("slot")], F.lit(1), "turn")
    begin = F.expr(f"(turn div blocks) * source_size + (turn % blocks) * {block_words}")
    held = F.least(F.lit(block_words), F.expr(f"source_size - (turn % blocks) * {block_words}"))
    return ranked.select("slot", "source_no", F.expr("turn % blocks").alias("block"),
                         F.least(held, F.col("quota") - begin).alias("take"))


def mixed_documents(sizes: DataFrame, plan: DataFrame, block_words: int = BLOCK_WORDS,
                    seed: int = SEED) -> DataFrame:
    """One row per row of ``sizes`` with its source's size and target, and
    ``taken``, the words that the mix takes of it, repeats counted.

    Documents are shuffled by a hash, so runs over the same rows agree.  Rows
    that are equal in everything may swap their ``taken``.
    """
    p = plan.select(F.col("source").alias("_source"), "source_no", "source_size", "target")
    rows = (sizes.join(p, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .withColumn("mixed", F.xxhash64("doc_id", "text_key", F.lit(seed)))
            .withColumn("range", F.shiftrightunsigned("mixed", 52)))
    order = [F.col("mixed"), F.col("doc_id"), F.col("text_key"), F.col("size")]
    placed = _running(rows, ["source_no"], "range", order, F.col("size"), "start")
    last = F.expr(f"(start + greatest(size, 1L) - 1) div {block_words}")
    pieces = (placed.withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), last)))
              .withColumn("from", F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0)))
              .withColumn("to", F.least(F.expr(f"start + size - block * {block_words}"),
                                        F.lit(block_words))))
    used = pieces.join(schedule(plan, block_words), ["source_no", "block"], "left")
    words = F.greatest(F.least("take", "to") - F.col("from"), F.lit(0))
    return (used.groupBy("source_no", "range", "nth", "doc_id", "text_key", "size", "source_size", "target")
            .agg(F.sum(F.when(F.col("take").isNull(), 0).otherwise(words)).cast("bigint").alias("taken"))
            .drop("source_no", "range", "nth"))


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: DataFrame | None = None, total_share: float = TOTAL_SHARE,
                max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``doc_id, text_key, size, source_size, target, taken`` for each row of
    ``docs``; see ``plan_targets`` and ``mixed_documents``.

    ``weights (source, weight)`` defaults to ``WEIGHTS`` dealt by name.  Rows
    without a source form a source of their own; texts without words are never
    taken.
    """
    sizes = saved(document_sizes(docs, doc_id, text, source), "sizes")
    plan = saved(plan_targets(sizes, weights if weights is not None else source_weights(sizes),
                              total_share, max_repeats), "targets")
    return mixed_documents(sizes, plan, block_words)


def apply_mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
              **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes its text: 0, 1 or more
    times.  A part of a text counts as a whole one with that chance, decided by
    a hash, so sources keep their weights."""
    mix = mix_sources(docs, doc_id, text, source, **options)
    each = mix.groupBy("doc_id", "text_key").agg(
        (F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("times"))
    chance = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("copies")), F.lit(1 << 20)) / (1 << 20)
    copies = each.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"),
                         F.floor(F.col("times") + chance).cast("int").alias("copies")).where("copies > 0")
    rows = docs.alias("_docs").join(copies.alias("_mark"), F.col("_mark.id").eqNullSafe(F.col(f"_docs.{doc_id}"))
                                    & (F.col("_mark.key") == text_key(f"_docs.{text}")))
    return rows.select(F.explode(F.sequence(F.lit(1), F.col("_mark.copies"))), F.struct("_docs.*").alias("row")) \
        .select("row.*")


def mixed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents mixed by source: the words taken of each, with its source's
    size and target."""
    return mix_sources(read_table(spark, tables_dir, "documents")) \
        .select("doc_id", "size", "source_size", "target", "taken")
