"""Sampling the texts that most resemble a target corpus.

Two generative models, one of the target texts and one of all texts, give each
hashed word and word pair a probability.  The ratio of the two tells how much
more likely a passage is in the target than in the corpus at large.  Adding
Gumbel noise to the logarithm of that weight and taking the highest values
draws texts without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import LOWER_BYTES, read_table, saved, text_key

BUCKET_BITS = 14
#: Share of the texts that are drawn.
SHARE = 0.5
#: Words and pairs in a passage; a text's weight is that of its average passage,
#: so long texts are not favoured.
PASSAGE = 100
#: Target texts learned from, picked by a hash of their ids.
MAX_TARGET = 20_000
BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C15


def power_tables(size: int = BLOCK + 1) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    def powers(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return powers(BASE), powers(pow(BASE, -1, 1 << 64))


def gram_counts(text: bytes | None, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How often each bucket occurs among the words and word pairs of a UTF-8 text.

    Word hashes are differences of a running sum, so no word is handled alone.
    Long texts are cut between words; only a word longer than a block is cut itself.
    """
    counts, at, text = np.zeros(1 << BUCKET_BITS, np.int64), 0, text or b""
    powers, inverse = tables
    last = np.zeros(0, np.uint64)
    while at < len(text):
        end = min(at + BLOCK, len(text))
        if end < len(text) and len(gaps := np.flatnonzero(np.frombuffer(text, np.uint8, end - at, at) <= 32)):
            end = at + int(gaps[-1]) + 1
        codes = np.frombuffer(text[at:end].translate(LOWER_BYTES), np.uint8)
        in_word = np.concatenate([[False], codes > 32, [False]])
        edges = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, stops = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((codes + np.uint64(1)) * powers[:len(codes)],
                                                                 dtype=np.uint64)])
        words = (sums[stops] - sums[starts]) * inverse[starts]
        words ^= words >> np.uint64(29)
        row = np.concatenate([last, words])  # the pair over the cut counts too
        pairs, last = (row[:-1] * np.uint64(3) + row[1:]) ^ np.uint64(BASE), row[-1:]
        for hashes in (words, pairs):
            counts += np.bincount((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BUCKET_BITS),
                                  minlength=len(counts)).astype(np.int64)
        at = end
    return counts


def learn_weights(docs: DataFrame, target: str, text: str = "text") -> np.ndarray:
    """The logarithm of each bucket's probability among rows where the boolean
    column ``target`` is true over that among all rows.

    Every task adds up its own rows; only totals by bucket are exchanged.
    """
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, totals = power_tables(), np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for value, wanted in zip(*batch.columns):
                counts = gram_counts(value.as_py(), tables)
                totals[0] += counts
                if wanted.as_py():
                    totals[1] += counts
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[0, used]), pa.array(totals[1, used])],
                                         ["bucket", "all", "target"])

    rows = docs.select(F.col(text).cast("binary"), target) \
        .mapInArrow(added, "bucket long, all long, target long") \
        .groupBy("bucket").agg(F.sum("all"), F.sum("target")).collect()
    counts = np.ones((2, 1 << BUCKET_BITS))
    for bucket, everywhere, wanted in rows:
        counts[:, bucket] += everywhere, wanted
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def score_texts(docs: DataFrame, weights: np.ndarray, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_key, log_weight`` of each row; 0 for texts without words."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = power_tables()
        for batch in batches:
            out = []
            for value in batch.column(2):
                counts = gram_counts(value.as_py(), tables)
                out.append(float(counts @ weights) / max(int(counts.sum()), 1) * PASSAGE)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(out, pa.float64())], schema.names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_key(text).alias("text_key"), F.col(text).cast("binary"))
    schema = rows.select("doc_id", "text_key", F.lit(0.0).alias("log_weight")).schema
    return rows.mapInArrow(scored, schema)


def draw(scored: DataFrame, share: float = SHARE, seed: int = 11) -> DataFrame:
    """``scored`` with ``priority``, its weight with noise, and ``selected``, true
    for exactly the ``share`` of rows with the highest priority.

    The noise depends on id, text and seed only, so a rerun draws the same.
    """
    chance = (F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = saved(scored.withColumn("priority", F.col("log_weight") - F.log(-F.log(chance)))
                 .withColumn("_order", F.struct("priority", "doc_id", "text_key")), "priorities")
    n = rows.count()
    wanted = round(share * n)
    if not 0 < wanted < n:
        return rows.drop("_order").withColumn("selected", F.lit(wanted > 0))
    # Two quantiles enclose the last selected row; only rows between them are sorted.
    at = 1 - wanted / n
    low, high = rows.approxQuantile("priority", [max(0.0, at - 0.001), min(1.0, at + 0.001)], 0.0005)
    above = rows.where(F.col("priority") > high).count()
    between = rows.where(F.col("priority").between(low, high)).select("_order")
    last = between.orderBy(F.col("_order").desc()).limit(wanted - above).agg(F.min("_order").alias("last"))
    return rows.crossJoin(F.broadcast(last)) \
        .withColumn("selected", F.col("_order") >= F.col("last")).drop("_order", "last")


def sample_like(docs: DataFrame, target_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
                share: float = SHARE, max_target: int = MAX_TARGET) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, text_key, log_weight, priority,
    selected``.

    ``target_ids`` has the ids of target texts in one column; about
    ``max_target`` of them are learned from, the model of the corpus always
    learns from all rows.  Without target texts all weights are near 0 and the
    draw is uniform.
    """
    ids = target_ids.select(F.col(target_ids.columns[0]).alias("_target")).dropna().distinct()
    pick = F.pmod(F.xxhash64("_target"), F.lit(1 << 20)) < F.lit(min(1.0, max_target / max(ids.count(), 1)) * (1 << 20))
    known = saved(ids.where(pick), "target-ids")  # bounded by max_target
    rows = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")) \
        .join(F.broadcast(known), F.col("_id") == F.col("_target"), "left") \
        .select("_text", F.col("_target").isNotNull().alias("wanted"))
    return draw(score_texts(docs, learn_weights(rows, "wanted", "_text"), doc_id, text), share)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their weight towards texts labelled as good, and
    whether they are in the sample."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return sample_like(read_table(spark, tables_dir, "documents"), good).drop("text_key")
