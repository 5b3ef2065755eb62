"""Language identification by averaged subword embeddings.

Each text is a bag of hashed subwords (one to three characters).  Their
embeddings are averaged and a linear softmax turns the average into
probabilities, fitted by stochastic gradient descent.  A temperature fitted on
examples kept aside makes the highest probability mean what it says.

Probabilities only weigh the known languages against each other.  Whether a text
is in any of them is told by how common its subwords are there.  How common they
must be follows from examples kept aside and the same with their characters
shuffled, so it holds for any number of languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import held_out, read_table

UNKNOWN = "und"
#: Labelled texts learned from for each language, and characters taken of each
#: from a place that a hash picks.
EXAMPLES_PER_LANGUAGE = 2000
EXAMPLE_CHARS = 300
BUCKET_BITS = 14
DIMENSIONS = 16
EPOCHS = 4
BATCH = 16
RATE = 4.0
#: Characters handled at once, so memory does not follow a text's length.
BLOCK = 1 << 20
FACTORS = (np.uint32(2654435761), np.uint32(2246822519), np.uint32(3266489917))


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def _subwords(text: str, letters: np.ndarray) -> Iterator[np.ndarray]:
    """Bucket numbers of the subwords of ``text``, block by block.  All that is
    not a letter counts as a word's edge."""
    text, ahead = f" {text.lower()} ", len(FACTORS) - 1
    for at in range(0, len(text), BLOCK):  # with what a subword that begins in the block needs of the next
        codes = np.frombuffer(text[at:at + BLOCK + ahead].encode("utf-32-le", "replace"), np.uint32)
        is_letter = letters[codes]
        codes = np.where(is_letter, codes, np.uint32(0))
        hashes = np.zeros(len(codes), np.uint32)
        any_letter = np.zeros(len(codes), bool)
        for n, factor in enumerate(FACTORS):
            size = max(min(BLOCK, len(codes) - n), 0)
            hashes = (hashes[:size] ^ (codes[n:n + size] + np.uint32(n + 1))) * factor
            hashes ^= hashes >> np.uint32(15)
            any_letter = any_letter[:size] | is_letter[n:n + size]
            yield (hashes[any_letter] * FACTORS[0]) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class Familiarity:
    """``table`` has the logarithm of each subword's share in the language that
    uses it most, ``usual`` its mean over texts."""

    table: np.ndarray
    usual: float = 0.0
    limit: float = -np.inf

    def distance(self, mean: float, size: float) -> float:
        """How far a text's mean is from the usual one.  Means of few subwords
        scatter more, up to the length of an example."""
        return (mean - self.usual) * min(size, len(FACTORS) * EXAMPLE_CHARS) ** 0.5

    def accepts(self, mean: float, size: float) -> bool:
        return self.distance(mean, size) >= self.limit


def _familiarity(train: list[tuple[np.ndarray, int]], aside: list[tuple[np.ndarray, str]], languages: int,
                 letters: np.ndarray, rng: np.random.Generator) -> Familiarity:
    """Learned from bags with languages; the limit is set by bags with texts.

    It is halfway between the typical text and the typical shuffled one, or
    lower if more than one text in a hundred would fail."""
    counts = np.zeros((languages, 1 << BUCKET_BITS))
    for bag, language in train:
        np.add.at(counts[language], bag, 1)
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    found = Familiarity(np.log(shares.max(axis=0)))
    bags = [bag for bag, _ in aside]
    found.usual = float(found.table[np.concatenate(bags)].mean())
    shuffled = (np.concatenate([*_subwords("".join(rng.permutation(list(text))), letters)]) for _, text in aside)
    real, noise = ([found.distance(found.table[b].mean(), len(b)) for b in some] for some in (bags, shuffled))
    found.limit = float(min((np.median(real) + np.median(noise)) / 2, np.quantile(real, 0.01))) - 1e-6
    return found


@dataclass
class LanguageModel:
    """``table`` has each subword's share in every language's score."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    familiarity: Familiarity | None = None

    def predict(self, text: str | None, letters: np.ndarray) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text is in a
        known language at all; ``und``, 0 and false for a text without letters."""
        counts = np.zeros(1 << BUCKET_BITS)
        for buckets in _subwords(text or "", letters):
            counts += np.bincount(buckets, minlength=len(counts))
        total = counts.sum()
        if not total or not self.languages:
            return UNKNOWN, 0.0, False
        logits = (counts @ self.table / total + self.bias) / self.temperature
        odds = np.exp(logits - logits.max())
        best = int(odds.argmax())
        known = self.familiarity is None or self.familiarity.accepts(counts @ self.familiarity.table / total, total)
        return self.languages[best], float(odds[best] / odds.sum()), bool(known)


def fit(examples: list[tuple[str, str]], seed: int = 1) -> LanguageModel:
    """A model from ``(text, language)`` pairs; every fifth one only sets the
    temperature and what counts as a known language."""
    letters, rng = letter_table(), np.random.default_rng(seed)
    languages = sorted({language for _, language in examples})
    bags = [(np.concatenate([*_subwords(text, letters), np.zeros(0, np.uint32)]), languages.index(language))
            for text, language in examples]
    texts = [text for (text, _), b in zip(examples, bags) if len(b[0])]
    bags = [b for b in bags if len(b[0])]
    train, aside = [b for i, b in enumerate(bags) if i % 5], bags[::5]
    embeddings = rng.normal(0, 0.01, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    steps, step = max(1, EPOCHS * -(-len(train) // BATCH)), 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(train))
        for at in range(0, len(order), BATCH):
            part = [train[i] for i in order[at:at + BATCH]]
            rate, step = RATE * (1 - step / steps), step + 1
            sizes = np.array([len(b) for b, _ in part])
            flat = np.concatenate([b for b, _ in part])
            mean = np.add.reduceat(embeddings[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
            logits = mean @ weights + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(part)), [y for _, y in part]] -= 1
            back = (error @ weights.T / sizes[:, None]).astype(np.float32)
            weights -= rate / len(part) * (mean.T @ error)
            bias -= rate / len(part) * error.sum(axis=0)
            np.subtract.at(embeddings, flat, rate * np.repeat(back, sizes, axis=0))
    model = LanguageModel(languages, (embeddings @ weights).astype(np.float64), bias.astype(np.float64))
    if aside and languages:
        logits = np.array([model.table[b].mean(axis=0) + model.bias for b, _ in aside])
        truth = [y for _, y in aside]

        def loss(t: float) -> float:
            scaled = logits / t
            top = scaled.max(axis=1)
            return float(np.mean(np.log(np.exp(scaled - top[:, None]).sum(axis=1)) + top
                                 - scaled[np.arange(len(truth)), truth]))

        model.temperature = min(np.geomspace(0.25, 8, 41), key=loss)
        model.familiarity = _familiarity(train, [(b, text) for (b, _), text in zip(aside, texts[::5])],
                                         len(languages), letters, rng)
    return model


def learn_languages(docs: DataFrame, text: str = "text", language: str = "lang",
                    order: Column | None = None,
                    per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on a bounded sample of ``docs``: about ``per_language`` rows of
    each language, picked by a hash of the text, ``EXAMPLE_CHARS`` of each."""
    known = docs.where(F.col(language).isNotNull() & (F.length(text) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(language).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    pick = F.pmod(F.xxhash64(text, F.lit("pick")), F.lit(1 << 20)) / (1 << 20)
    place = F.pmod(F.xxhash64(text, F.lit("place")), F.greatest(F.length(text) - EXAMPLE_CHARS, F.lit(1)))
    rows = known.where(pick < F.element_at(share, F.col(language))) \
        .select(F.substring(text, (place + 1).cast("int"), F.lit(EXAMPLE_CHARS)), language).distinct().collect()
    return fit(sorted((r[0], r[1]) for r in rows))


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``known``, whether the text is in
    a known language; all other columns are kept."""
    at = docs.columns.index(text)
    schema = docs.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"),
                         F.lit(False).alias("known")).schema

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found = [model.predict(t.as_py(), letters) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.bool_())],
                schema.names)

    return docs.mapInArrow(predicted, schema)


def keep_identified(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` without the rows whose language can't be told: null texts, texts
    without letters and those in no language that ``docs`` has labels for."""
    plain = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))  # no name can clash
    model = learn_languages(docs, text, language)
    scored = predict_languages(plain, model, f"c{docs.columns.index(text)}")
    return scored.where("known").drop("lang_pred", "score", "known").toDF(*docs.columns)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw one in five."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out("doc_id")))
    return predict_languages(docs.select("doc_id", held_out("doc_id").alias("held_out"), "text"), model) \
        .select("doc_id", "held_out", "lang_pred", "score")
