"""Near-duplicate groups by 64-bit fingerprints of word shingles.

A fingerprint's bit is set where more than half of the text's shingle hashes
have it set, so texts that share most shingles differ in few bits.

Finding all pairs within a few bits uses a bound that is cheap to join on.
Each fingerprint is mapped to the number of set bits in each of its 32
two-bit segments.  The Manhattan distance of two such count vectors never
exceeds the number of differing bits.  Split into two halves, vectors at most
3 apart are at most 1 apart in one half; so each fingerprint looks into its own
grid cell and the cells one step up in one count, per half.  Candidates are
then checked against the whole Manhattan distance and the exact bit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import LOWER_BYTES, read_table, saved, text_key
from tableload.llm.components import connected_components
from tableload.operators.joins import broadcast_if_small

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: Bytes of text cut into words at a time, so memory does not follow a text's length.
BLOCK = 1 << 20
#: Largest list of rows to leave out that is sent to every task, measured as text.
LISTED_BYTES = 256 << 20
EVEN_BITS = 0x5555555555555555
SPACE = b" \t\n\v\f\r"


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of ``text`` in order, in lists of bounded size."""
    at = 0
    while at < len(text):
        end = at + BLOCK
        while end < len(text) and text[end] not in SPACE:
            end += 1
        yield text[at:end].translate(LOWER_BYTES).split()
        at = end


def _set_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit ``hashes`` have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    for at in range(0, len(hashes), 255):  # 255 ones still fit in a byte
        part = hashes[at:at + 255]
        for bit in range(8):
            lanes = np.add.reduce((part >> np.uint64(bit)) & np.uint64(0x0101010101010101))
            counts[:, bit] += np.frombuffer(np.uint64(lanes).tobytes(), np.uint8)
    return counts.reshape(64)


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 without words."""
    counts, n, carried = np.zeros(64, np.int64), 0, []
    for words in _word_blocks(text or b""):
        words = carried + words
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
        counts += _set_counts(hashes)
        n += len(hashes)
        carried = words[-(shingle - 1):] if shingle > 1 else []
    if not n and carried:
        return xxhash.xxh64_intdigest(b" ".join(carried), SEED)
    return int.from_bytes(np.packbits(2 * counts > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS,
                      keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of each row with its text's ``fingerprint`` (bigint
    holding the 64 bits)."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(len(keep))),
                                 np.uint64, len(batch)).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(prints)],
                                             [*keep, "fingerprint"])

    rows = docs.select(*keep, F.col(text).cast("binary"))
    return rows.mapInArrow(hashed, docs.select(*keep, F.lit(0).cast("bigint").alias("fingerprint"))
                           .schema)


def _segment_counts(bits: Column) -> Column:
    """The set bits of each two-bit segment in unary (00, 01 or 11): two such
    values differ in as many bits as their Manhattan distance."""
    upper = F.shiftrightunsigned(bits, 1)
    either = bits.bitwiseOR(upper).bitwiseAND(F.lit(EVEN_BITS))
    both = bits.bitwiseAND(upper).bitwiseAND(F.lit(EVEN_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``left, right``: pairs of different fingerprints at most ``max_bits``
    (up to 3) apart; a pair may occur twice.  ``prints`` has the distinct
    fingerprints in one bigint column."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    own = prints.select(F.col(prints.columns[0]).alias("bits")) \
        .withColumn("counts", _segment_counts(F.col("bits")))
    low = F.col("counts").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("counts", 32)
    cells = own.select("bits", "counts", F.posexplode(F.array(low, high)).alias("half", "cell"))

    def one_up(segment: Column) -> Column:
        unit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (2 * segment).cast("int"))
        first = F.col("cell").bitwiseAND(unit) == 0
        second = F.col("cell").bitwiseAND(2 * unit) == 0
        return F.when(first, F.col("cell").bitwiseOR(unit)) \
            .when(second, F.col("cell").bitwiseOR(2 * unit))

    raised = F.transform(F.sequence(F.lit(0), F.lit(15)), one_up)
    looks = (cells.withColumn("look", F.explode(F.concat(F.array("cell"), F.array_compact(raised))))
             .select(F.col("bits").alias("left"), F.col("counts").alias("left_counts"), "half",
                     (F.col("look") == F.col("cell")).alias("same"), F.col("look").alias("cell")))
    found = looks.join(cells, ["half", "cell"])
    return (found.where(~F.col("same") | (F.col("left") < F.col("bits")))
            .where(F.bit_count(F.col("left_counts").bitwiseXOR(F.col("counts"))) <= max_bits)
            .where(F.bit_count(F.col("left").bitwiseXOR(F.col("bits"))) <= max_bits)
            .select("left", F.col("bits").alias("right")))


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each row's id with its ``fingerprint``, the ``text_key`` of its text, the
    ``group`` it belongs to and the smallest id there, ``component_id``.

    Rows are in one group when a chain of fingerprints, each at most
    ``max_bits`` from the next, joins them.  Texts that are null or have no
    words share the fingerprint 0 and are linked like any other.  Rows without
    an id are grouped too but never name a group; a group of only such rows has
    a null ``component_id``.  Repeated rows are returned as often as given.
    """
    rows = saved(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), text,
                                               text_key(text).alias("text_key")),
                                   text, shingle, ("doc_id", "text_key")), "fingerprints")
    # Copies meet here once, whatever their number.
    prints = saved(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    pairs = close_pairs(prints.select("fingerprint"), max_bits)
    groups = connected_components(pairs).withColumnRenamed("node", "fingerprint")
    linked = prints.join(groups, "fingerprint", "left") \
        .withColumn("group", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = linked.select("fingerprint", "group").join(smallest, "group")
    return rows.join(named, "fingerprint") \
        .select("doc_id", "text_key", "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                       shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with
    the smallest id, and of rows sharing that id the one with the lowest text key."""
    groups = saved(duplicate_groups(docs, doc_id, text, shingle, max_bits), "groups")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = groups.groupBy("group").agg(F.min(first).alias("first"))
    of = groups.join(kept, "group").select(
        "doc_id", "text_key", "group",
        (F.struct(F.col("doc_id").isNull(), "doc_id", "text_key") == F.col("first")).alias("stays"))
    of = saved(of, "kept")
    row = [F.col("_mark.id").eqNullSafe(F.col(f"_docs.{doc_id}")), F.col("_mark.key") == text_key(f"_docs.{text}")]
    gone = of.where(~F.col("stays")).select(F.col("doc_id").alias("id"),
                                           F.col("text_key").alias("key")).distinct()
    repeated = saved(of.where("stays").groupBy("doc_id", "text_key").count().where("count > 1")
                     .select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "repeated")
    # The lists hold no texts, so they go to the documents and the documents stay in place.
    gone = broadcast_if_small(saved(gone, "gone"), LISTED_BYTES).alias("_mark")
    left = docs.alias("_docs").join(gone, row[0] & row[1], "left_anti")
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated, LISTED_BYTES).alias("_mark")
    once = left.alias("_docs").join(repeated, row[0] & row[1], "left_semi") \
        .dropDuplicates([doc_id, text])
    return left.alias("_docs").join(repeated, row[0] & row[1], "left_anti").unionByName(once)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id``, its ``fingerprint`` as
    16 hexadecimal digits, and the smallest id in its group."""
    groups = duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")
