"""Documents packed into token sequences of one length: concatenate and cut.

All documents' tokens form one long row, cut every ``length`` tokens, so only the
last sequence can be short.  Where a document begins in that row is a prefix sum
in two passes: tasks count tokens within their own rows and the few totals of the
tasks are summed up; the windows then follow by division.  Each piece of a
document in a sequence is one record, which also marks the boundaries there.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.common import read_table, saved
from tableload.llm.token_store import SIGN, KnownWords, kept_by_worker

SEQUENCE_TOKENS = 2048
END_ID = 1
TOKENIZER = "byte_bpe_50k.json"
#: Bytes of text cut into tokens at once.
BATCH_BYTES = 1 << 22
MARK = "\x00"
#: A line break between words, where pieces part too.
LINE_BREAK = r"(\S)\n(\pL)"
#: A space that is no single space before a word, and the mark itself.
UNUSUAL_SPACE = r"\x00| [\s\x{0B}\x{1C}-\x{1F}\x{85}\pZ]| \z"


def tokenize_spaced(known: KnownWords, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts`` in a row and the number in each; null is empty.

    For tokenizers that join a single space to the word after it, keep words and
    signs apart and never look beyond: text cut there has the same tokens, and each
    different piece is encoded once.  Texts with other spaces, or with a special
    token spelled out, are encoded whole.
    """
    texts = pc.fill_null(texts, "")
    whole = pc.match_substring_regex(texts, UNUSUAL_SPACE)
    for token in known.tokenizer.get_added_tokens_decoder().values():
        whole = pc.or_(whole, pc.match_substring(texts, token.content))
    parted = pc.replace_substring(pc.if_else(whole, "", texts), " ", MARK + " ")
    parted = pc.replace_substring_regex(parted, LINE_BREAK, f"\\1{MARK}\n{MARK}\\2")
    cut = pc.split_pattern(pc.replace_substring_regex(parted, SIGN, f"\\1{MARK}\\2"), MARK)
    pieces = cut.flatten().dictionary_encode()
    ids, length = known.encode(pieces.dictionary.to_pylist(), pieces.indices.to_numpy())
    bounds = np.concatenate([[0], np.cumsum(length)])[cut.offsets.to_numpy() - cut.offsets[0].as_py()]
    at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
    if not len(at):
        return ids, np.diff(bounds)
    each = np.split(ids, bounds[1:-1])
    unusual = texts.take(pa.array(at)).to_pylist()
    for i, found in zip(at, known.tokenizer.encode_batch_fast(unusual, add_special_tokens=False)):
        each[i] = np.array(found.ids, np.uint32)
    return np.concatenate(each), np.array([len(e) for e in each], np.int64)


def token_rows(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text",
               end_id: int = END_ID) -> DataFrame:
    """Every document's tokens, written to the shared folder: ``doc_id, part, at,
    n_tokens, ids``.

    ``ids`` holds the ids, ``end_id`` last, as little-endian unsigned 32-bit numbers.
    ``at`` counts the tokens before the document among those of the task ``part``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        known = kept_by_worker(zlib.crc32(sent.value.encode()), lambda: KnownWords(Tokenizer.from_str(sent.value)))
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            cuts = np.unique(np.searchsorted(sizes, np.arange(BATCH_BYTES, sizes[-1], BATCH_BYTES))) + 1 \
                if len(sizes) else []
            for start, stop in zip([0, *cuts], [*cuts, len(sizes)]):
                if start == stop:
                    continue
                rows = batch.slice(start, stop - start)
                ids, n = tokenize_spaced(known, rows.column(1))
                whole = np.insert(ids, np.cumsum(n), end_id).astype("<u4")
                ends = np.cumsum(n + 1)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(np.full(len(n), part, np.int64)), pa.array(at + ends - n - 1),
                     pa.array(n + 1), pa.LargeBinaryArray.from_buffers(
                         pa.large_binary(), len(n), [None, pa.py_buffer(np.concatenate([[0], 4 * ends]).astype("<i8")),
                                                     pa.py_buffer(whole)]).cast(pa.binary())],
                    ["doc_id", "part", "at", "n_tokens", "ids"])
                at += int(ends[-1])

    return saved(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
                 .mapInArrow(encode, "doc_id long, part long, at long, n_tokens long, ids binary"), "token-rows")


def pack(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, **options) -> DataFrame:
    """One row for each piece of a document in a sequence: ``doc_id, start, length,
    doc_tokens, sequence_id, offset, ids``.

    ``start`` counts the document's tokens before the piece, ``offset`` those of the
    sequence.  Every sequence but the last holds ``length`` tokens.  A null or empty
    text is its end token alone; repeated rows are packed as often as given.
    """
    tokens = token_rows(docs, tokenizer_path, **options)
    # One row for each task of the first pass, so neither the sum nor the join is large.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")) \
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = tokens.join(F.broadcast(parts), "part").withColumn("first", F.col("base") + F.col("at"))
    end = F.col("first") + F.col("n_tokens")

    def piece(sequence):
        start = F.greatest(sequence * length, F.col("first"))
        n = F.least((sequence + 1) * length, end) - start
        at = start - F.col("first")
        return F.struct(at.alias("start"), n.alias("length"), sequence.alias("sequence_id"),
                        (start - sequence * length).alias("offset"),
                        F.substr("ids", (4 * at + 1).cast("int"), (4 * n).cast("int")).alias("ids"))

    sequences = F.sequence(F.floor(F.col("first") / length), F.floor((end - 1) / length))
    return (placed.select("doc_id", F.col("n_tokens").alias("doc_tokens"), F.inline(F.transform(sequences, piece)))
            .select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids, starts``: each whole sequence, with the offsets
    where its pieces begin, from what ``pack`` returned."""
    rows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda whole, p: F.concat(whole, p.ids))
    return rows.select("sequence_id", "n_tokens", joined.alias("ids"), F.col("pieces.offset").alias("starts"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens: each piece with a checksum of its ids."""
    pieces = pack(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
