"""Spelling variants of the words of a corpus, found over variable-length grams.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Each word is cut into grams, one from every place in it, that grow until
few words share them: a dictionary of gram counts says when to stop.  What a gram
is depends on its own letters alone, so an edit changes only the grams over the
edited place.  With ``b`` the most grams of a word over any one place, two near
words share a gram among the ``b + 1`` rarest of each.  Only those are joined, and
the pairs found are compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.common import LOWER, UPPER, saved

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
#: A word's form is at least this many times as frequent.
FORM_RATIO = 2
#: The shortest gram; words are padded with one mark at each end.
SHORTEST = 3
#: A gram grows while more than this many places in words hold it.
FREQUENT = 300
#: Gram counts are kept by hash in a table of fixed size, which every task gets.
#: Grams that share an entry look more frequent and grow longer; no pair is lost.
SLOTS = 1 << 20


def lower_ascii(text: str | Column) -> Column:
    """``text`` with only A-Z in lower case."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)) \
        .otherwise(F.translate(text, UPPER, LOWER))


def count_words(docs: DataFrame, text: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the words of all texts, A-Z in lower case, of ``min_letters``
    code points and ``min_count`` occurrences at least."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    return (runs.where(F.length("run") >= min_letters).select(lower_ascii("run").alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))


def _slot(gram: str) -> int:
    return zlib.crc32(gram.encode()) % SLOTS


def gram_counts(words: DataFrame) -> np.ndarray:
    """How many places of the words hold each gram that could be used, by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            slots = []
            for word in batch.column(0).to_pylist():
                marked = f"^{word}$"
                slots += [_slot(marked[at:at + size]) for size in range(SHORTEST, len(marked) // 2 + 1)
                          for at in range(len(marked) - size + 1)]
            counts += np.bincount(slots, minlength=SLOTS) if slots else 0
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["slot", "n"])

    total = words.select("word").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = total.toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[table["slot"].to_numpy()] = table["n"].to_numpy()
    return counts


def variable_grams(word: str, longest: int, counts: np.ndarray) -> list[tuple[int, str, int]]:
    """The grams of ``word`` that every near word must be looked up by, rarest
    first: ``(count, gram, place)``.

    From each place a gram grows to the right, and from the word's end on to the
    left, until it is rare or has ``longest`` letters.  At most half the word, so
    the first and the last gram never meet and no single edit changes all grams.
    """
    marked, grams = f"^{word}$", set()
    for start in range(len(marked) - SHORTEST + 1):
        stop = start + SHORTEST
        while (n := int(counts[_slot(marked[start:stop])])) > FREQUENT and stop - start < longest:
            if stop < len(marked):
                stop += 1
            else:
                start -= 1
        grams.add((n, marked[start:stop], start))
    over = [sum(start <= i < start + len(gram) for _, gram, start in grams) for i in range(len(marked))]
    return sorted(grams)[:max(over) + 1]


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n`` for every two near words, once in each order.

    ``words`` has ``word, n``, each word once and of ``MIN_LETTERS`` letters at
    least.  A word is compared with those of its length and of one letter more;
    grams are cut alike for both, by the shorter word's length.
    """
    sent = words.sparkSession.sparkContext.broadcast(gram_counts(words))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sent.value
        for batch in batches:
            rows = [(size, gram, place, word, n)
                    for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for size in (len(word) - 1, len(word))
                    for _, gram, place in variable_grams(word, (size + 2) // 2, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 5,
                    [pa.int32(), pa.string(), pa.int32(), pa.string(), pa.int64()])],
                ["size", "gram", "place", "word", "n"])

    grams = saved(words.select("word", "n").mapInArrow(
        cut, "size int, gram string, place int, word string, n long"), "grams")
    short = grams.where(F.length("word") == F.col("size"))
    other = grams.select("size", "gram", F.col("place").alias("other_place"), F.col("word").alias("other"),
                         F.col("n").alias("other_n"))
    same_length = F.length("other") == F.col("size")
    moved = F.col("other_place") - F.col("place")
    pairs = (short.join(other, ["size", "gram"])
             .where(F.when(same_length, (moved == 0) & (F.col("word") < F.col("other"))).otherwise(moved.isin(0, 1)))
             .where(F.levenshtein("word", "other", 1) == 1)
             .select("word", "n", "other", "other_n").distinct())
    pairs = saved(pairs, "near-words")
    return pairs.union(pairs.select("other", "other_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the steps from ``word`` to ``form`` end.  Each round
    doubles the steps taken."""
    now = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = saved(now.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "roots")
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def variant_forms(docs: DataFrame, text: str = "text", form_ratio: int = FORM_RATIO) -> DataFrame:
    """The words of ``docs`` with the form each is a variant of:
    ``word, form, root, n, n_near, form_n``.

    ``form`` is the most frequent near word (the first in code-point order, if
    several are), if ``form_ratio`` times as frequent as the word, else null;
    ``root`` is where a word's forms lead, the word itself if it has none; ``n``
    and ``form_n`` count occurrences and ``n_near`` near words.  Null and empty
    texts have no words, repeated rows count each time, no words give no rows.
    """
    words = saved(count_words(docs, text), "words")
    best = near_pairs(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    fits = -F.col("best.rank") >= form_ratio * F.col("n")
    found = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(fits, F.col("best.other")).alias("form"), F.when(fits, -F.col("best.rank")).alias("form_n")), "forms")
    return (found.join(_roots(found.where("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
