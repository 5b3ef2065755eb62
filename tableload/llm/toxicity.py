"""Toxic text by a string kernel that tolerates disguised insults.

Two words are similar if they share many subsequences of three characters,
where up to two characters may lie between one and the next; each one skipped
lowers the weight.  So "id-i0ot" stays close to "idiot".  Single characters that
stand apart ("i d i o t") are read as one word.

A support vector machine tells words that mark toxic texts from others.  It
works on the similarities to a few landmark words (the Nyström method), so the
kernel is never computed for all pairs.  As the kernel is a sum over
subsequences, a trained machine folds into one weight for each of them, and
scoring a text takes the same few steps per character whatever its length.
A text's probability follows from its worst word and from how many there are.

Some insults are made of ordinary words.  From toxic texts in which no word tells,
a second machine learns phrases of three words in the same way; its subsequences
run across the gaps between words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableload.llm.common import held_out, read_table, saved

#: Labelled texts learned from, and the longest that may be among them.
MAX_TOXIC, MAX_CLEAN, MAX_CHARS = 2000, 4000, 20_000
LANDMARKS = 500
DECAY = 0.6
STEPS = [(a, b, DECAY ** (a + b - 2)) for a in (1, 2, 3) for b in (1, 2, 3)]
BUCKET_BITS = 15
REGULARISER = 1e-4
MINING_ROUNDS = 2
DISGUISES = 3
#: A word marks toxic texts if so many hold it, and it is so many times as
#: frequent as in clean ones.
MIN_TEXTS, MIN_RATE, MARKS_PER_TEXT, MAX_MARKS = 3, 5.0, 6, 3000
#: Words in a phrase, and the least share of toxic texts that must hold one.
PHRASE, PHRASE_SHARE = 3, 0.02
#: Clean phrases learned from.
MAX_PHRASES = 200_000
#: Characters scored at once, so memory does not follow a text's length.
BLOCK = 1 << 18
WORD = re.compile(r"[^\s\x00-\x1F]+")
#: A gap between two words of which neither is a single character.
PLAIN_GAP = re.compile(r"(?<=[^\s\x00-\x1F]{2})\s(?=[^\s\x00-\x1F]{2})")


def _codes(text: str) -> np.ndarray:
    """Code points in lower case, 0 between words; characters that stand alone
    one after another are joined."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    codes = np.where((codes <= 32) | (codes == 160), np.uint32(0), codes)
    gap = codes == 0
    alone = np.zeros(len(codes), bool)
    alone[1:-1] = gap[:-2] & gap[2:] & ~gap[1:-1]
    join = np.zeros(len(codes), bool)
    join[1:-1] = gap[1:-1] & alone[:-2] & alone[2:]
    return codes[~join]


def _blocks(text: str) -> Iterator[np.ndarray]:
    """The codes of a text in pieces, cut where no spelled-out word can be."""
    at = 0
    while at < len(text):
        end = at + BLOCK
        if end < len(text):
            gap = PLAIN_GAP.search(text, end, end + BLOCK)
            end = gap.end() if gap else end
        yield _codes(text[at:end])
        at = end


def _hashed(codes: np.ndarray, at: np.ndarray, a: int, b: int) -> np.ndarray:
    """The buckets of the subsequences that start ``at`` and go on after ``a`` and
    then ``b`` characters."""
    mixed = codes[at] * np.uint32(0x9E3779B1)
    mixed = ((mixed ^ (mixed >> np.uint32(15))) + codes[at + a]) * np.uint32(0x85EBCA77)
    mixed = ((mixed ^ (mixed >> np.uint32(13))) + codes[at + a + b]) * np.uint32(0xC2B2AE3D)
    return mixed >> np.uint32(32 - BUCKET_BITS)


def _subsequences(codes: np.ndarray, gaps: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Per kind of gap: where such subsequences start, their buckets and weight.
    None reaches beyond the next of ``gaps``."""
    # The gap before a word counts as its first character, so beginnings tell more.
    ends = np.append(gaps, len(codes))
    left = ends[np.searchsorted(ends, np.arange(len(codes)), "right")] - np.arange(len(codes))
    left[ends[-2]:] = 0
    for a, b, weight in STEPS:
        at = np.flatnonzero(left > a + b)
        yield at, _hashed(codes, at, a, b), weight


def _norm(length: np.ndarray) -> np.ndarray:
    """The root of a word's similarity to itself, by its length."""
    return np.sqrt(sum(w * w * np.maximum(length + 1 - a - b, 0) for a, b, w in STEPS))


def _similarities(words: list[str], others: np.ndarray | None = None) -> np.ndarray:
    """Per word or phrase its normalised subsequences, one column per bucket, or their
    products with the columns of ``others`` (as many rows as buckets)."""
    columns = 1 << BUCKET_BITS if others is None else others.shape[1]
    out = np.zeros((len(words), columns), np.float32)
    codes = np.frombuffer("\0".join(["", *words, ""]).encode("utf-32-le", "replace"), np.uint32)
    gaps = codes == 0
    word = np.cumsum(gaps) - 1
    for at, buckets, weight in _subsequences(np.where(codes == 32, np.uint32(0), codes), np.flatnonzero(gaps)):
        rows = word[at]
        if others is None:
            np.add.at(out, (rows, buckets), weight)
        elif len(rows):
            first = np.flatnonzero(np.diff(rows, prepend=-1))
            out[rows[first]] += weight * np.add.reduceat(others[buckets], first)
    return out / np.maximum(_norm(np.array([len(w) for w in words])), 1e-9)[:, None].astype(np.float32)


def _marking_words(texts: list[set[str]], rate: dict[str, float]) -> list[str]:
    """Words that set the toxic ``texts`` apart: again and again the one that
    stands for most texts not yet having ``MARKS_PER_TEXT`` of them.

    ``rate`` tells how much more often a word is in toxic than in clean texts.
    """
    words = sorted(rate, key=lambda w: (-rate[w], w))[:MAX_MARKS]
    has = np.array([[w in t for w in words] for t in texts], np.float32).reshape(len(texts), len(words))
    value, missing, marks = np.log([rate[w] for w in words]), np.full(len(texts), MARKS_PER_TEXT), []
    while len(marks) < len(words):
        gain = (missing > 0).astype(np.float32) @ has
        best = int(np.argmax(np.where(gain >= MIN_TEXTS, gain * value, -1)))
        if gain[best] < MIN_TEXTS:
            break
        marks.append(words[best])
        missing -= has[:, best].astype(int)
        has[:, best] = 0
    return marks


@dataclass
class ToxicityModel:
    """``weights`` of subsequences and ``bias`` score words, ``phrase_weights`` and
    ``phrase_bias`` phrases, if any are known; ``logistic`` turns a text's summary
    into a probability."""

    weights: np.ndarray
    bias: float
    logistic: np.ndarray
    phrase_weights: np.ndarray | None = None
    phrase_bias: float = 0.0

    def words(self, text: str) -> np.ndarray:
        """The score of each word, positive for toxic ones; words under three
        characters have none."""
        scores = []
        for codes in _blocks(text):
            total, ends = np.zeros(len(codes)), np.flatnonzero(codes == 0)
            for where, buckets, weight in _subsequences(codes, ends):
                total[where] += weight * self.weights[buckets]
            length = np.diff(ends) - 1
            sums = np.add.reduceat(total, ends)[:-1]
            long = length > 2
            scores.append(sums[long] / _norm(length[long]) + self.bias)
        return np.concatenate(scores) if scores else np.zeros(0)

    def phrases(self, text: str) -> np.ndarray:
        """The score of every ``PHRASE`` words in a row, positive for toxic ones."""
        scores, carried = [], np.zeros(0, np.uint32)
        for codes in _blocks(text):
            codes = np.concatenate([carried, codes])
            codes = codes[(codes != 0) | (np.append(codes[1:], 1) != 0)]  # one gap between words
            gaps = np.flatnonzero(codes == 0)
            start, end = gaps[:-PHRASE], gaps[PHRASE:]
            sums = np.zeros(len(start))
            for a, b, weight in STEPS if len(start) else []:
                values = self.phrase_weights[_hashed(codes, np.arange(len(codes) - a - b), a, b)]
                upto = np.append(0.0, np.cumsum(values))
                sums += weight * (upto[end - a - b] - upto[start])
            scores.append(sums / np.maximum(_norm(end - start - 1), 1e-9) + self.phrase_bias)
            carried = codes[gaps[-PHRASE:][0]:-1]  # phrases go on over the cut
        return np.concatenate(scores) if scores else np.zeros(0)

    def summary(self, text: str | None) -> np.ndarray:
        """The worst word, the number of toxic words and their share, 1, and the
        worst phrase and the number of toxic phrases."""
        scores, out = self.words(text or ""), np.array([-1.0, 0, 0, 1, 0, 0])
        if len(scores):
            bad = np.clip(scores, 0, 1).sum()
            out[:3] = np.clip(scores.max(), -1, 2), np.log1p(bad), np.log1p(1000 * bad / len(scores))
        if self.phrase_weights is not None and len(scores := self.phrases(text or "")):
            out[4:] = np.clip(scores.max(), -1, 2) + 1, np.log1p(np.clip(scores, 0, 1).sum())
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.summary(text) @ self.logistic, -30, 30))))


def _machine(words: list[str], toxic: np.ndarray, cost: np.ndarray, landmarks: np.ndarray,
             rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """A linear support vector machine on the similarities to ``landmarks``."""
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-4 * values.max()
    to_features = vectors[:, kept] / np.sqrt(values[kept])
    x = _similarities(words, landmarks.T.copy()) @ to_features
    x, y = np.column_stack([x, np.ones(len(x))]), np.where(toxic, 1.0, -1.0)
    w, mean = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    chance, epochs = cost / cost.sum(), 400
    for step in range(1, epochs + 1):
        part = rng.choice(len(x), 512, p=chance)
        wrong = y[part] * (x[part] @ w) < 1
        w -= (REGULARISER * w - (y[part] * wrong) @ x[part] / len(part)) * (8 / np.sqrt(step))
        if step > epochs // 2:
            mean += w / (epochs - epochs // 2)
    return ((to_features @ mean[:-1]) @ landmarks).astype(np.float64), float(mean[-1])


def _rates(bad: Counter, good: Counter, toxic: int, clean: int, least: float) -> dict[str, float]:
    """How much more often the words in ``least`` toxic texts or more are in toxic
    than in clean ones, for those that tell."""
    rate = {w: n / toxic / ((good[w] + 0.5) / (clean + 1)) * (1 - 2 / (n + 1)) for w, n in bad.items() if n >= least}
    return {w: r for w, r in rate.items() if r > MIN_RATE}


def _learned(marks: list[str], bad: Counter, ordinary: list[str], score: Callable[[np.ndarray, float, list[str]], np.ndarray],
             rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Weights and bias that tell ``marks`` from ``ordinary`` words or phrases.

    The machine first sees some ordinary ones.  Others that it takes for toxic,
    as ``score`` tells, are then added and it is trained again.
    """
    pick = [ordinary[i] for i in rng.permutation(len(ordinary))[:6000]]
    landmarks = _similarities(marks[:LANDMARKS // 2] + pick[:LANDMARKS // 2])
    # The same words with a character slipped in, as people disguise them.
    disguised = [w[:i] + "*-._0x"[rng.integers(6)] + w[i:]
                 for w in marks for i in rng.integers(1, len(w), DISGUISES)]
    for _ in range(MINING_ROUNDS):
        words = marks + disguised + pick
        is_bad = np.arange(len(words)) < len(marks) + len(disguised)
        weight = np.array([bad[w] ** 0.5 for w in marks]
                          + [bad[w] ** 0.5 / DISGUISES for w in marks for _ in range(DISGUISES)]
                          + [1.0] * len(pick))
        weight[is_bad] *= len(pick) / weight[is_bad].sum() / 2
        weights, bias = _machine(words, is_bad, weight, landmarks, rng)
        known = set(pick)
        others = [w for w in ordinary if w not in known]
        scores = score(weights, bias, others)
        pick += [others[i] for i in np.argsort(-scores)[:1500] if scores[i] > -0.5]
    return weights, bias


def _phrases(text: str) -> set[str]:
    """Every ``PHRASE`` words in a row, one space apart."""
    words = WORD.findall(text.lower())
    return {" ".join(w) for w in zip(*(words[i:] for i in range(PHRASE))) if max(map(len, w)) <= 64}


def _learn_phrases(model: ToxicityModel, toxic: list[str], clean: list[str], rng: np.random.Generator) -> None:
    """Teach ``model`` the phrases that mark toxic texts without a toxic word."""
    missed = [_phrases(t) for t in toxic if model.words(t).max(initial=-1) <= 0]
    bad = Counter(p for t in missed for p in t)
    least = max(MIN_TEXTS, PHRASE_SHARE * len(toxic))
    bad = Counter({p: n for p, n in bad.items() if n >= least})
    if not bad:
        return
    good, ordinary = Counter(), set()
    for i in rng.permutation(len(clean)):
        found = _phrases(clean[i])
        good.update(p for p in found if p in bad)
        if len(ordinary) < MAX_PHRASES:
            ordinary |= found
    marks = _marking_words(missed, _rates(bad, good, len(toxic), len(clean), least))
    ordinary = sorted(ordinary - set(marks))
    if marks and ordinary:
        def score(weights: np.ndarray, bias: float, phrases: list[str]) -> np.ndarray:
            return np.concatenate([np.zeros(0), *(_similarities(phrases[at:at + 20_000], weights[:, None])[:, 0] + bias
                                                  for at in range(0, len(phrases), 20_000))])

        model.phrase_weights, model.phrase_bias = _learned(marks, bad, ordinary, score, rng)


def fit(toxic: list[str], clean: list[str], odds: float, seed: int = 3) -> ToxicityModel:
    """A model from toxic and clean texts; ``odds`` is how many times as many
    toxic texts there are, for each clean one, where the model will be used.

    Labels are of whole texts, so the words to learn from are found first:
    those in several toxic texts and hardly any clean ones.  Toxic texts without
    such words are searched for phrases.
    """
    rng = np.random.default_rng(seed)

    def cut(text: str) -> set[str]:
        return {w[:64] for w in WORD.findall(text.lower()) if len(w) > 2}

    sets = [cut(t) for t in toxic]
    bad, good = Counter(w for t in sets for w in t), Counter(w for t in clean for w in cut(t))
    marks = _marking_words(sets, _rates(bad, good, len(toxic), len(clean), MIN_TEXTS))
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS), -1.0, np.array([0, 0, 0, -5.0, 0, 0]))
    if marks and good:
        model.weights, model.bias = _learned(
            marks, bad, sorted(good), lambda weights, bias, words:
            ToxicityModel(weights, bias, model.logistic).words(" ".join(words)), rng)
    if clean:
        _learn_phrases(model, toxic, clean, rng)
    if not model.weights.any() and model.phrase_weights is None:
        return model
    model.logistic = np.zeros(6)
    x = np.array([model.summary(t) for t in toxic + clean])
    y = np.arange(len(x)) < len(toxic)
    weight = np.where(y, odds * len(clean) / max(len(toxic), 1), 1.0)
    for _ in range(30):  # Newton's method for the logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ model.logistic, -30, 30)))
        slope = x.T @ (weight * (p - y)) + 0.1 * model.logistic
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(6)
        model.logistic = model.logistic - np.linalg.solve(curve, slope)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic") -> ToxicityModel:
    """Fit a model on at most about ``MAX_TOXIC`` toxic and ``MAX_CLEAN`` clean
    texts of ``docs``, picked by a hash of their ids; ``labels`` has the id and
    1 or 0.  Texts over ``MAX_CHARS`` characters are scored but not learned from."""
    known = labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic")).dropna().distinct()
    counts = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    share = F.when(F.col("toxic") == 1, MAX_TOXIC / max(counts.get(1, 0), 1)) \
        .otherwise(MAX_CLEAN / max(counts.get(0, 0), 1))
    picked = saved(known.where(chance < share), "labelled")  # bounded by the two limits
    texts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
             .where(F.length("text").between(1, MAX_CHARS))
             .join(F.broadcast(picked), "id").select("text", "toxic").distinct().collect())
    by = {k: sorted(r["text"] for r in texts if r["toxic"] == k) for k in (0, 1)}
    return fit(by[1], by[0], counts.get(1, 0) / max(counts.get(0, 0), 1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id", text: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``keep`` columns and ``score`` (0 to 1) of each row; null
    and empty texts get the score of a text without toxic words."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), *keep, text)
    schema = rows.drop(text).select("*", F.lit(0.0).alias("score")).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([model.score(t.as_py()) for t in batch.column(len(keep) + 1)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], scores], schema.names)

    return rows.mapInArrow(scored, schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw one in five."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out("doc_id"))
    model = learn_toxicity(docs.where(~F.col("held_out")), read_table(spark, tables_dir, "labels")
                           .where(~held_out("doc_id")))
    return score_toxicity(docs, model, keep=("held_out",)) \
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
