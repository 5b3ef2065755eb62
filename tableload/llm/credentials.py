"""Leaked credentials in text: fixed patterns, and a guess cost for the rest.

Fixed patterns find assigned secrets, cloud access keys and long hexadecimal
keys.  Other values that stand where a credential would, after words such as
"passphrase" or "login is", are ordinary words more often than not.  They count
only if they are costly to guess: the cheapest way to build the value from
known words, dates, repeats, keyboard walks and arbitrary characters must take
many guesses.  Known are the words that are widespread in the scanned documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import read_table, saved

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"""([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "guess")

CONTEXT_WORDS = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "credential",
                 "apikey", "api_key", "api-key", "access_key", "private_key", "login", "pass")
#: A value after a context word, there or on the next line; the separator may be a
#: sign such as = or =>, or the word "is".
CONTEXT = re.compile(r"(?<![a-z0-9])(?:" + "|".join(map(re.escape, CONTEXT_WORDS)) + r")s?[\"']?"
                     r"(?:[ \t]*(?::=|=>|==?|:)|[ \t]+is(?:[ \t]*:|(?=[ \t])))[ \t]*(?:\r?\n[ \t]*)?[\"']?"
                     r"([^\s\"'<>,;]{6,})", re.ASCII | re.IGNORECASE)
#: Guesses, as a power of ten, that a value in a credential's place must take.
MIN_GUESSES = 9.0

#: Words that people build passwords from, the commonest first.
COMMON_WORDS = ("password", "admin", "welcome", "login", "letmein", "master", "dragon", "monkey",
                "football", "baseball", "sunshine", "princess", "shadow", "superman", "secret", "summer",
                "winter", "spring", "autumn", "love", "hello", "user", "test", "guest", "root", "default",
                "changeme", "example", "sample", "token", "access", "public", "private", "server",
                "database", "company", "service", "system", "computer", "internet", "freedom", "forever",
                "the", "and", "your", "here", "name", "key", "value", "none", "null", "true", "false")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?", re.ASCII)
LETTERS = re.compile(r"[^\W\d_]{3,}")
#: Words taken from a corpus at most, the most widespread first, which is also
#: what one of them costs; their longest; and documents that must have one.
ANY_WORD, LONGEST_WORD, MIN_DOCUMENTS = 100_000, 32, 3
#: Ordinary words that follow a context word in prose, known without a corpus.
PROSE_WORDS = frozenset((
    "required", "needed", "necessary", "optional", "invalid", "incorrect", "correct", "wrong", "expired", "missing",
    "unknown", "accepted", "rejected", "protected", "encrypted", "disabled", "enabled", "forgotten", "changed",
    "stored", "hidden", "visible", "available", "unavailable", "successful", "failed", "possible", "impossible",
    "always", "never", "still", "already", "usually", "simply", "something", "anything", "nothing"))
PLAIN = str.maketrans("@430$5!17", "aaeossiit")  # signs that stand for letters


def _alphabet(char: str) -> int:
    return 10 if char.isdigit() else 26 if char.isalpha() else 33


def guess_cost(value: str, words: tuple[str, ...] = COMMON_WORDS, known: Set[str] = PROSE_WORDS) -> float:
    """The fewest guesses, as a power of ten, that build ``value`` from known parts.

    Works from left to right: the cost up to each character is the lowest over
    all parts that end there.  ``words`` are tried in their order, ``known``
    ones after them; letters that form no such word cost as much as any others.
    """
    n, low = len(value), value.lower()
    plain = low.translate(PLAIN)
    best = [0.0] + [math.inf] * n
    letters_end, same_end = [0] * n, [n] * n  # where the letters, and the repeats, from here on end
    for m in LETTERS.finditer(value):
        letters_end[m.start():m.end()] = [m.end()] * (m.end() - m.start())
    for i in range(n - 2, -1, -1):
        same_end[i] = same_end[i + 1] if value[i] == value[i + 1] else i + 1

    def offer(start: int, end: int, guesses: float) -> None:
        best[end] = min(best[end], best[start] + math.log10(guesses))

    for i in range(n):
        offer(i, i + 1, _alphabet(value[i]) if value[i].isascii() else 1000)
        for rank, word in enumerate(words, 2):
            for text, changed in ((low, 1), (plain, 4)):
                if text.startswith(word, i):
                    cased = 1 if value[i:i + len(word)].islower() else 3
                    offer(i, i + len(word), rank * changed * cased)
        for end in range(i + 3, min(letters_end[i], i + LONGEST_WORD) + 1):
            if low[i:end] in known:
                offer(i, end, ANY_WORD)
        if date := DATE.match(low, i):
            offer(i, date.end(), 120 if date.end() - i == 4 else 44_000)
        same = same_end[i]
        if same - i > 2:
            offer(i, same, _alphabet(value[i]) * (same - i))
        for row in KEY_ROWS:
            for keys in (row, row[::-1]):
                at, end = keys.find(low[i]), i
                while 0 <= at < len(keys) and end < n and low[end] == keys[at]:
                    at, end = at + 1, end + 1
                if end - i > 2:
                    offer(i, end, 2 * len(KEY_ROWS) * len(row) * (end - i))
    return best[n]


def document_words(text: str | None) -> set[str]:
    """The different words of ``text``, without what stands in a credential's
    place: a leaked value must not pass for a word."""
    text = text or ""
    if any(w in text.lower() for w in CONTEXT_WORDS):
        text = CONTEXT.sub(" ", text)
    return {w for w in LETTERS.findall(text.lower()) if len(w) <= LONGEST_WORD}


def known_words(docs: DataFrame, text: str = "text") -> frozenset[str]:
    """``PROSE_WORDS`` and up to ``ANY_WORD`` words that most of ``docs`` have;
    of the words with equally many documents all count or none."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs_with = Counter(w for t in batch.column(0) for w in document_words(t.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(docs_with.keys(), pa.string()),
                                              pa.array(docs_with.values(), pa.int64())], ["word", "n"])

    words = saved(docs.select(text).mapInArrow(counted, "word string, n long").groupBy("word")
                  .agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_DOCUMENTS), "words")
    least, total = math.inf, 0
    for n, same in sorted(map(tuple, words.groupBy("n").count().collect()), reverse=True):
        total += same
        if total > ANY_WORD:
            break
        least = n
    return PROSE_WORDS.union(r[0] for r in words.where(F.col("n") >= least).select("word").collect())


def find_credentials(text: str | None, min_guesses: float = MIN_GUESSES,
                     known: Set[str] = PROSE_WORDS) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the credentials in ``text``, in order; the end is
    exclusive.  A value that a fixed pattern covers only in part is judged as a
    whole, and its span stands beside the pattern's."""
    if not text:
        return []
    low = text.lower()  # only to tell quickly that no context word occurs
    found = [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if any(w in low for w in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if any(w in low for w in CONTEXT_WORDS):
        fixed = list(found)
        for m in CONTEXT.finditer(text):
            start, end = m.span(1)
            if not any(a <= start and end <= b for a, b, _ in fixed) and guess_cost(m[1], known=known) >= min_guesses:
                found.append((start, end, "guess"))
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2])))


def scan_credentials(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     min_guesses: float = MIN_GUESSES) -> DataFrame:
    """``doc_id`` and ``spans`` (an array of ``start, stop, kind``) of each row;
    null and empty texts have none.  Words that many of ``docs`` have are cheap
    to guess."""
    known = docs.sparkSession.sparkContext.broadcast(known_words(docs, text))
    schema = docs.select(F.col(doc_id).alias("doc_id"),
                         F.array().cast("array<struct<start:bigint,stop:bigint,kind:string>>")
                         .alias("spans")).schema
    kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"start": a, "stop": b, "kind": k} for a, b, k in find_credentials(t.as_py(), min_guesses, known.value)]
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], schema.names)

    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(scanned, schema)


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in all documents: how many of each fixed kind, a digest of
    their places, and all places found as ``kind:start:end``."""
    found = scan_credentials(read_table(spark, tables_dir, "documents"))

    def places(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s.kind, s.start.cast("string"), s.stop.cast("string"))))

    def number(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s.kind != "guess")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(places(fixed), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"))
