"""Token ids of a corpus in files that give direct access to any token.

An id is split into chunks of a fixed number of bits, lowest first, and the
chunks are stored by level: level 0 has the first chunk of every id, level 1
the second chunk of the ids that need one, and so on.  A bitmap per level says
which chunks go on.  To find a chunk's place in the next level, count the set
bits before it; a directory of such counts, one per 512 bits, makes that a
constant number of steps.  So any token is read without decoding others.

File layout, little-endian: ``TOKDAC01``; a header of 64-bit numbers (documents,
tokens, levels, chunk bits, then the entries of each level); document ids and a
byte per document that is 1 if it has one; offsets of the documents' first
tokens and of the end; per level its chunks, bitmap and directory.
"""

from __future__ import annotations

import os
import sys
import types
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.common import open_for_read, publish, read_table, saved
from tableload.sinks.targets import new_folder

MAGIC = b"TOKDAC01"
CHUNK_BITS = 8
RANK_BITS = 512
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
#: Tokens after which a task starts its next file; a document is never split.
FILE_TOKENS = 1 << 22
#: Characters of text cut into tokens at once.
BATCH_CHARS = 1 << 21
WORDS_PER_CALL = 2000
#: Words whose token ids a Python worker remembers.
KNOWN_WORDS = 150_000
#: A sign after a letter or digit, which always begins a token.
SIGN = r"([\pL\pN])([!-/:-@\[-`{-~])"


def encode_file(doc_ids: Sequence[int | None], lengths: np.ndarray, tokens: np.ndarray) -> bytes:
    """One file's bytes: ``tokens`` (unsigned 32-bit) of documents of ``lengths``."""
    levels, rest = [], tokens.astype(np.uint32)
    while len(rest) or not levels:
        goes_on = rest >> np.uint32(CHUNK_BITS) > 0
        bits = np.packbits(goes_on, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (RANK_BITS // 8), np.uint8)])
        ones = np.bitwise_count(bits.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint64)
        directory = np.concatenate([[0], np.cumsum(ones)]).astype("<u8")
        levels.append((len(rest), (rest & np.uint32(255)).astype(np.uint8), bits, directory))
        rest = rest[goes_on] >> np.uint32(CHUNK_BITS)
    known = np.array([d is not None for d in doc_ids], np.uint8)
    ids = np.array([0 if d is None else d for d in doc_ids], "<i8")
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
    head = np.array([len(ids), len(tokens), len(levels), CHUNK_BITS, *(n for n, *_ in levels)], "<u8")
    return b"".join([MAGIC, head.tobytes(), ids.tobytes(), known.tobytes(), starts.tobytes(),
                     *(part.tobytes() for level in levels for part in level[1:])])


class TokenFile:
    """Reads the bytes of one file; see the module's description."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        docs, self.n_tokens, levels, bits = (int(x) for x in self._take("<u8", 4))
        if bits != CHUNK_BITS:
            raise ValueError(f"chunks of {bits} bits are not supported")
        sizes = [int(n) for n in self._take("<u8", levels)]
        ids, known = self._take("<i8", docs), self._take("u1", docs)
        self.doc_ids = [int(i) if k else None for i, k in zip(ids, known)]
        self.starts = self._take("<u8", docs + 1).astype(np.int64)
        self._levels = []
        for n in sizes:
            blocks = -(-n // RANK_BITS)
            self._levels.append((self._take("u1", n), self._take("u1", blocks * RANK_BITS // 8),
                                 self._take("<u8", blocks + 1)))

    def _take(self, kind: str, n: int) -> np.ndarray:
        part = np.frombuffer(self._data, kind, n, self._at)
        self._at += part.nbytes
        return part

    def token(self, i: int) -> int:
        """The ``i``-th token of the file, read alone."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        value, shift = 0, 0
        for chunks, bitmap, directory in self._levels:
            value |= int(chunks[i]) << shift
            shift += CHUNK_BITS
            byte, bit = divmod(i, 8)
            if not bitmap[byte] >> bit & 1:
                break
            block = i // RANK_BITS
            part = bitmap[block * RANK_BITS // 8:byte]
            i = int(directory[block]) + int(np.bitwise_count(part).sum()) \
                + (int(bitmap[byte]) & (1 << bit) - 1).bit_count()
        return value

    def tokens(self) -> np.ndarray:
        """All tokens in order, as unsigned 32-bit numbers."""
        below = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self._levels):
            here = chunks.astype(np.uint32)
            here[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)] \
                |= below << np.uint32(CHUNK_BITS)
            below = here
        return below


def _encode_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``words`` in a row and the number in each.

    Words are encoded many at a time, parted by one of the tokenizer's own
    special tokens, which is cheaper than one call's work for each.
    """
    marks = [(i, t.content) for i, t in tokenizer.get_added_tokens_decoder().items()
             if t.special and not (t.normalized or t.lstrip or t.rstrip or t.single_word)]
    if not marks or any(marks[0][1] in w for w in words):
        each = [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in each for i in ids], np.uint32), np.array([len(ids) for ids in each], np.int64)
    mark, text = marks[0]
    # One call after the other: what the tokenizer returns is far larger than its ids.
    found = np.concatenate([np.zeros(0, np.uint32), *(
        np.array(tokenizer.encode_batch_fast([text.join([*words[i:i + WORDS_PER_CALL], ""])],
                                             add_special_tokens=False)[0].ids, np.uint32)
        for i in range(0, len(words), WORDS_PER_CALL))])
    ends = np.flatnonzero(found == mark)
    return found[found != mark], np.diff(ends, prepend=-1) - 1


class KnownWords:
    """Encodes words with ``tokenizer`` and remembers the first ``limit`` of them;
    beyond the limit, words are encoded anew each time."""

    def __init__(self, tokenizer, limit: int = KNOWN_WORDS):
        self.tokenizer, self._limit, self._places = tokenizer, limit, {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def encode(self, words: list[str], order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``words[i]`` for each ``i`` in ``order``, in a row, and the
        number in each; ``words`` are all different."""
        place = np.fromiter((self._places.get(w, -1) for w in words), np.int64, len(words))
        new = np.flatnonzero(place < 0)
        fresh = [words[i] for i in new]
        ids, sizes = _encode_words(self.tokenizer, fresh)
        place[new] = np.arange(len(new)) + len(self._ends) - 1
        ids = np.concatenate([self._ids, ids])
        ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        room = self._limit - len(self._places)
        if room > 0 and fresh:
            self._places.update(zip(fresh[:room], place[new[:room]].tolist()))
            self._ends = ends[:len(self._places) + 1].copy()
            self._ids = ids[:self._ends[-1]].copy()
        place = place[order]
        length = ends[place + 1] - ends[place]
        stop = np.cumsum(length)
        return ids[np.arange(int(length.sum())) + np.repeat(ends[place] - (stop - length), length)], length


def kept_by_worker(key: int, make: Callable[[], KnownWords]) -> KnownWords:
    """What ``make`` returned when this Python worker was first asked for ``key``.

    A worker outlives its tasks, but functions sent to it by value do not share
    their module's variables; an entry among the loaded modules lasts.
    """
    kept = sys.modules.setdefault("_known_words", types.ModuleType("_known_words"))
    if getattr(kept, "key", None) != key:
        kept.value, kept.key = make(), key
    return kept.value


def tokenize(known: KnownWords, texts: pa.Array, any_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``texts`` in a row and the number in each; null is empty.

    Only for tokenizers that neither keep white space nor join what it parts, or
    words with signs: each distinct piece between is then encoded once.
    ``any_case`` says that the tokenizer itself puts text in lower case.
    """
    texts = pc.fill_null(texts, "")
    if any_case and not pc.any(pc.match_substring(texts, "<")).as_py():  # special tokens keep their case
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), SIGN, r"\1 \2")
    runs = pc.ascii_split_whitespace(texts)
    words = runs.flatten().dictionary_encode()
    ids, length = known.encode(words.dictionary.to_pylist(), words.indices.to_numpy())
    bounds = np.concatenate([[0], np.cumsum(length)])[runs.offsets.to_numpy() - runs.offsets[0].as_py()]
    return ids, np.diff(bounds)


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, doc_id: str = "doc_id",
                 text: str = "text", end_id: int = END_ID, partitions: int | None = None) -> DataFrame:
    """Write the tokens of ``docs`` in ascending order of id to files under
    ``folder``, and return the list of files: ``path, part, nth, n_docs, n_tokens``.

    Each text is followed by ``end_id``.  Null texts are empty; rows without an
    id come first; rows that share an id are ordered by a hash of their text.
    The returned list is the truth: a task that ran twice leaves a file more,
    which the list doesn't name.  Documents go to files by ranges of ids, and a
    task holds one file's tokens at a time.  The tokenizer's file is read where
    the program runs and sent along.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        settings = f.read()
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(settings)

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        settings = sent.value
        known = kept_by_worker(zlib.crc32(settings.encode()), lambda: KnownWords(Tokenizer.from_str(settings)))
        part, nth = TaskContext.get().partitionId(), 0
        ids, lengths, tokens, held = [], [], [], 0

        def flush():
            nonlocal ids, lengths, tokens, held, nth
            path = f"{folder}/tokens-{part:06d}-{nth:04d}-{uuid.uuid4().hex}.dac"
            row = [[path], [part], [nth], [len(ids)], [held]]
            whole, tokens = np.concatenate(tokens), []  # the parts are not held beside the whole
            publish(path, encode_file(ids, np.concatenate(lengths), whole))
            ids, lengths, held, nth = [], [], 0, nth + 1
            pa.default_memory_pool().release_unused()
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(row, [pa.string()] + [pa.int64()] * 4)],
                ["path", "part", "nth", "n_docs", "n_tokens"])

        for batch in batches:
            chars = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            cuts = np.searchsorted(chars, np.arange(BATCH_CHARS, chars[-1] + BATCH_CHARS, BATCH_CHARS)) \
                if len(chars) else []
            at = 0
            for cut in [*cuts, len(chars)]:
                rows = batch.slice(at, min(int(cut) + 1, len(chars)) - at)
                at += len(rows)
                if not len(rows):
                    continue
                found, n = tokenize(known, rows.column(1))
                whole = np.insert(found, np.cumsum(n), end_id)
                ids += rows.column(0).to_pylist()
                lengths.append(n + 1)
                tokens.append(whole)
                held += len(whole)
                if held >= FILE_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    spread = rows.repartitionByRange(partitions, *order) if partitions else rows.repartitionByRange(*order)
    listed = spread.sortWithinPartitions(*order).mapInArrow(
        files, "path string, part long, nth long, n_docs long, n_tokens long")
    return saved(listed, "token-files")


def read_documents(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of each document in the files that
    ``write_tokens`` listed: ``start`` counts the tokens of all documents before
    it, ``ids_crc32`` is the CRC-32 of its ids as little-endian 32-bit numbers."""
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = saved(files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first")),
                   "token-starts")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zlib

        for batch in batches:
            for path, first in zip(*(c.to_pylist() for c in batch.columns)):
                with open_for_read(path) as f:
                    file = TokenFile(f.read())
                raw, at = memoryview(file.tokens().astype("<u4").tobytes()), file.starts
                sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids, pa.int64()), pa.array(at[:-1] + first), pa.array(np.diff(at)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = files.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return placed.repartition(tasks, "path").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` written as tokens to the shared folder and read back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return read_documents(write_tokens(docs, path, new_folder(docs.sparkSession, "tokens")))


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids: where each starts, its length and a checksum,
    from the files written."""
    return tokenized(read_table(spark, tables_dir, "documents"))
