"""Benchmark passages found in training text, by winnowed fingerprints.

An item of a benchmark counts as found where a window of its words occurs in a
document.  Comparing every window of every text would move the whole corpus;
instead both sides hash their word k-grams and keep, of each window's grams,
only the lowest hash.  A window that occurs on both sides keeps the same gram
at the same place, so joining the kept hashes misses no shared window.  Every
hit is then extended to its whole window, and the words are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import LOWER, UPPER, read_table, saved, text_key

WINDOW_WORDS = 13
#: A document is contaminated when at least this share of its words is hit.
MIN_SHARE = 0.05
#: Windows sent to every executor at once, about 300 bytes each; a larger
#: benchmark is matched in several passes over the documents.
WINDOWS_PER_PASS = 200_000
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """Words of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BREAKS), "")


def _gram_words(length: int) -> int:
    return (length + 1) // 2


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _first_at(values: list[Column], lowest: Column) -> Column:
    """The position of the first of ``values`` that equals ``lowest``."""
    return F.coalesce(*(F.when(v == lowest, F.lit(i)) for i, v in enumerate(values)))


def _gram(words: Column, at, length: int) -> Column:
    return F.xxhash64(*(F.get(words, at + i) for i in range(_gram_words(length))))


def window_index(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Every distinct window of the items with its kept gram:
    ``length, window, gram, gram_at, items``.

    An item with fewer words than ``window``, but not none, is one window.
    """
    words = items.select(F.col(item_id).alias("item"), _words(text).alias("words")) \
        .withColumn("length", F.least(F.size("words"), F.lit(window))).where("length > 0")
    start = F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1))
    windows = (words.select("item", "words", "length", start.alias("start"))
               .select("item", "length", F.slice("words", F.col("start"), F.col("length")).alias("window"))
               .groupBy("length", "window").agg(F.collect_set("item").alias("items")))

    # The hash of an array is that of its elements in turn, so grams agree with _gram.
    k = F.floor((F.col("length") + 1) / 2).cast("int")
    grams = F.transform(F.sequence(F.lit(1), F.col("length") - k + 1),
                        lambda i: F.xxhash64(F.slice("window", i, k)))
    return (windows.select("*", grams.alias("grams"))
            .select("length", "window", "items", F.array_min("grams").alias("gram"),
                    (F.array_position("grams", F.array_min("grams")) - 1).cast("int").alias("gram_at")))


def _found_windows(words: DataFrame, index: DataFrame, length: int) -> DataFrame:
    """Where windows of ``length`` words occur: ``doc_id, text_key, start, items``."""
    k = _gram_words(length)
    span = length - k + 1  # grams in a window
    grams = words.where(F.size("words") >= length).withColumn(
        "grams", F.transform(F.sequence(F.lit(0), F.size("words") - k),
                             lambda i: _gram(F.col("words"), i, length)))
    each = grams.select("doc_id", "text_key", "words", "grams", F.posexplode_outer("grams").alias("at", "gram"))
    here = [F.get("grams", F.col("at") + i) for i in range(span)]
    before = F.get("grams", F.col("at") - 1)
    # A window keeps another gram than the one before it if that one's gram has
    # left the window or the newest gram is lower than all before.
    moved = F.lit(True) if span == 1 else ((F.col("at") == 0) | (before <= _least(here[:-1]))
                                           | (here[-1] < _least([before, *here[:-1]])))
    kept = each.where((F.col("at") <= F.size("grams") - span) & moved) \
        .withColumn("lowest", _least(here))
    # The join and what feeds it have no higher-order function, so Spark compiles
    # them into one loop that never copies a document's words.
    begin = F.col("at") + _first_at(here, F.col("lowest")) - F.col("gram_at") + 1
    whole = F.slice("words", F.greatest(begin, F.lit(1)), F.lit(length)) == F.col("window")
    return (kept.join(F.broadcast(index), (F.col("lowest") == index["gram"]) & whole)
            .select("doc_id", "text_key", begin.alias("start"), "items"))


def find_contamination(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                       text: str = "text", item_id: str = "item_id", item_text: str = "text",
                       window: int = WINDOW_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, text_key, n_words``, the words
    inside found windows ``n_hit``, the ``items`` found, and ``contaminated``.

    Null and empty texts have no words and are clean.  Repeated rows are
    returned as often as given.  Items without an id count in ``n_hit`` but are
    not listed; items without words are never found.
    """
    index = saved(window_index(items, item_id, item_text, window), "windows")
    sizes = {r["length"]: r["n"] for r in
             index.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       text_key(text).alias("text_key"))
    # As output of a generator, the words are computed once and not again for each use.
    cut = rows.select("doc_id", "text_key", F.explode(F.array(_words("text"))).alias("words"))
    found = None
    for length, n in sorted(sizes.items()):
        passes = -(-n // WINDOWS_PER_PASS)
        for i in range(passes):
            part = index.where((F.col("length") == length) & (F.pmod("gram", F.lit(passes)) == i))
            hits = _found_windows(cut, part, length).withColumn("stop", F.col("start") + (length - 1))
            found = hits if found is None else found.union(hits)
    counted = rows.select("doc_id", "text_key", F.coalesce(F.regexp_count("text", F.lit(WORD_ANY_CASE)),
                                                           F.lit(0)).cast("bigint").alias("n_words"))
    if found is None:
        none = F.array().cast(index.schema["items"].dataType)
        return counted.select("*", F.lit(0).cast("bigint").alias("n_hit"), none.alias("items"),
                              F.lit(False).alias("contaminated"))
    each = found.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    each = each.select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "items",
        F.size(F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.stop)))))
        .cast("bigint").alias("n_hit"))
    joined = counted.join(each, F.col("doc_id").eqNullSafe(F.col("_id"))
                          & (F.col("text_key") == F.col("_key")), "left")
    hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return joined.select("doc_id", "text_key", "n_words", hit.alias("n_hit"),
                         F.coalesce("items", F.array().cast(index.schema["items"].dataType)).alias("items"),
                         ((hit > 0) & (hit >= F.col("n_words") * min_share)).alias("contaminated"))


def drop_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id",
                      text: str = "text", **options) -> DataFrame:
    """``docs`` without the contaminated rows, all columns kept."""
    report = find_contamination(docs, items, doc_id, text, **options)
    bad = saved(report.where("contaminated")
                .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct(),
                "contaminated").alias("_mark")
    rows = docs.alias("_docs")
    return rows.join(bad, F.col("_mark.id").eqNullSafe(F.col(f"_docs.{doc_id}"))
                     & (F.col("_mark.key") == text_key(f"_docs.{text}")), "left_anti")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in all documents: per document its words, the words hit,
    the number of items found, a digest of their ids and whether it is contaminated."""
    report = find_contamination(read_table(spark, tables_dir, "documents"),
                                read_table(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                         F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), "contaminated")
