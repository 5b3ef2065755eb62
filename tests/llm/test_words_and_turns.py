"""Spelling variants, packed sequences and repaired conversations against plain
versions, on small rows made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from tableload.llm import conversations, packing, spelling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts):
    counts = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    around = {w: [o for o in counts if near(w, o)] for w in counts}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        if best and counts[best] >= 2 * counts[w]:
            form[w] = best
    out = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(around[w]), counts.get(form.get(w))))
    return out


@pytest.mark.parametrize("frequent", [300, 0])
def test_spelling_variants_equal_comparing_all_words(spark, monkeypatch, frequent):
    monkeypatch.setattr(spelling, "FREQUENT", frequent)  # at 0 every gram grows to half the word
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(120)]
    texts = [None, "", "...", "house House HOUSE houses houses houses hause hause hause ÉTUDE étude " * 3]
    texts += [" ".join(rng.choices(words, [1 / (i + 1) for i in range(120)], k=60)) for _ in range(40)]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    found = {tuple(r) for r in spelling.variant_forms(docs).collect()}
    assert found == plain_variants(texts) and any(r[1] for r in found)


def test_no_words_give_no_variants(spark):
    assert spelling.variant_forms(spark.createDataFrame([(None,)], "text string")).count() == 0


def test_every_single_edit_leaves_a_gram_to_look_up():
    rng = random.Random(1)
    counts = np.array([rng.choice([0, 10**6]) for _ in range(spelling.SLOTS)])
    for size in range(5, 14):
        word = "".join(rng.choice("abcd") for _ in range(size))
        edits = {word[:i] + c + word[i + gone:] for i in range(size + 1) for c in ("x", "a", "") for gone in (0, 1)}
        for other in edits:
            if near(word, other) and min(size, len(other)) >= 5:
                longest = (min(size, len(other)) + 2) // 2
                a, b = ({g for _, g, _ in spelling.variable_grams(w, longest, counts)} for w in (word, other))
                assert a & b, (word, other)


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_packed_pieces_hold_every_token_once(spark, tokenizer):
    from tokenizers import Tokenizer
    texts = [None, "", "a", "a", "one  two", " lead", "tail ", "tab\t x \n y\n\n z", "nul\x00 l", "don't  stop  now",
             "<|endoftext|> x", "word " * 3000, "  é  ", "x" * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    pieces = packing.pack(docs, tokenizer, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    at = 0
    for r in rows:  # no gap, no overlap, all but the last sequence full
        assert (r.sequence_id, r.offset) == divmod(at, 64) and 0 < r.length <= 64 - r.offset
        assert len(r.ids) == 4 * r.length
        at += r.length
    plain = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in mine), "<u4").tolist()
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], text
        assert all(r.doc_tokens == len(ids) for r in mine)
    whole = packing.sequences(pieces).orderBy("sequence_id").collect()
    assert b"".join(r.ids for r in whole) == b"".join(r.ids for r in rows)
    assert {r.n_tokens for r in whole[:-1]} == {64}


def test_no_documents_pack_to_nothing(spark, tokenizer):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def faults(rows):
    seen, out = set(), []
    for _, role, text in rows:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen
                   else "truncated" if bare[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def plain_repair(rows):
    """The cheapest edits by trying all, shortest conversations only."""
    marks, best = faults(rows), None
    for edits in itertools.product("KRD", repeat=len(rows)):
        for places in itertools.product(range(3), repeat=len(rows) + 1):
            cost, audit, out, ok = 2 * sum(places), "", [], True
            for i, n in enumerate(places):
                for _ in range(n):
                    out.append(("assistant" if out and out[-1][0][:1] == "u" else "user", ""))
                audit += "I" * n
                if i == len(rows):
                    break
                audit += edits[i]
                if edits[i] == "D":
                    cost += 3
                    continue
                ok &= marks[i] not in ("blank", "duplicate")
                cost += (marks[i] == "truncated") + 2 * (edits[i] == "R")
                turn = "assistant" if out and out[-1][0][:1] == "u" else "user"
                out.append((rows[i][1] or "" if edits[i] == "K" else turn, rows[i][2]))
            if ok and re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)) \
                    and (best is None or (cost, audit) < best[:2]):
                best = (cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())
    return best


@pytest.mark.parametrize("bits", [12, 0])
def test_repair_equals_trying_all_edits(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)  # at 0 every row is a block of its own
    rng = random.Random(3)
    # Made-up turns: right, cut off, blank and repeated ones, and roles that nobody has.
    talks = {None: [(None, "user", "Hi."), (0, "user", "Hi."), (2, None, None)], 0: [(1, "", "Odd.")]}
    for conv in range(1, 40):
        talks[conv] = [(turn, rng.choice(["user", "user", "assistant", "system", "tool"]),
                        rng.choice(["Yes.", "No!", "cut", " ", f"Line {turn}?"])) for turn in range(rng.randint(1, 4))]
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    report = {r.conv_id: r for r in conversations.repair_report(table).collect()}
    assert set(report) == set(talks)
    for conv, talk in talks.items():
        r, marks = report[conv], faults(talk)
        assert (r.cost, r.audit, r.repaired_sha256) == plain_repair(talk), talk
        assert [r.blank, r.duplicate, r.truncated] == [marks.count(f) for f in ("blank", "duplicate", "truncated")]
        pairs = [(a[1] or "")[:1] + (b[1] or "")[:1] for a, b in zip(talk, talk[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
    assert report[None].gaps == 1


def test_no_conversations_give_no_report(spark):
    assert conversations.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
