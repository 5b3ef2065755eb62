"""Conversations repaired at the least cost, so that roles take turns.

A repaired conversation has at most one system turn, first, and then users and
assistants in turn, an assistant last.  Rows are kept, given another role, deleted
or inserted.  Which edits are cheapest is a path problem over four states, and a
row's share of it is a small matrix of costs that depends only on its role and
fault.  Matrices of rows in a row multiply (add costs, take the least), so frequent
pairs of neighbours are replaced by symbols, again and again (Re-Pair), and every
symbol's matrix is worked out once for all conversations.  An entry also says which
edits it stands for, as a rope: two parts by reference, spelled out only at the end.

Rows are sorted once over the cluster and cut into blocks.  Blocks with the same
symbols share their result, and a conversation of many blocks needs only their
matrices in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.llm.common import saved

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: Added for a truncated row that stays.
TRUNCATED_COST = 1
#: After the beginning, a system turn, a user, an assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Who speaks in a state that only a user or an assistant can follow.
SPEAKER = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
#: Inserts that end a conversation in each state.
TO_END = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}
MUST_GO = "d"
SYMBOLS = "suaxSUAX" + MUST_GO  # capitals are truncated rows, x is any other role
#: Rows of a conversation worked on together: a power of two.
BLOCK_BITS = 12
#: A pair of symbols becomes one while it makes up this share of all pairs.
PAIR_SHARE = 0.03
FIRST_RULE = 0xE000
SPACE = r"\x20\x09-\x0D"

Rope = str | tuple
Matrix = list[tuple[int, Rope] | None]


def letters(rope: Rope) -> Iterator[str]:
    """The edits a rope stands for, one by one."""
    left = [rope]
    while left:
        part = left.pop()
        if isinstance(part, str):
            yield from part
        else:
            left += reversed(part)


def _before(a: Rope, b: Rope) -> bool:
    return a is not b and next((x < y for x, y in zip(letters(a), letters(b)) if x != y), False)


def row_matrix(symbol: str) -> Matrix:
    """The cheapest edits for one row, from each state to each; ties go to the first
    in ASCII order.  Inserts come before the row's own edit."""
    role, extra = symbol.lower(), TRUNCATED_COST if symbol.isupper() else 0
    out: Matrix = [None] * 16
    for begin in STATES:
        state, inserts = begin, ""
        for _ in range(3):
            edits = [(COST[DELETE], DELETE, state)]
            if symbol != MUST_GO:
                edits.append((COST[REROLE] + extra, REROLE, NEXT[SPEAKER[state][0]][state]))
                if state in NEXT.get(role, {}):
                    edits.append((COST[KEEP] + extra, KEEP, NEXT[role][state]))
            for cost, edit, end in edits:
                entry = (cost + COST[INSERT] * len(inserts), inserts + edit)
                if out[4 * begin + end] is None or entry < out[4 * begin + end]:
                    out[4 * begin + end] = entry
            state, inserts = NEXT[SPEAKER[state][0]][state], inserts + INSERT
    return out


def joined(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of what ``a`` stands for followed by what ``b`` stands for.

    Where two ways cost the same, their parts in ``a`` differ before either ends:
    both end with the edit of the same row, and equal edits lead to one state.
    """
    out: Matrix = [None] * 16
    for begin in STATES:
        for end in STATES:
            best = None
            for middle in STATES:
                one, two = a[4 * begin + middle], b[4 * middle + end]
                if one and two and (best is None or (cost := one[0] + two[0]) < best[0]
                                    or (cost == best[0] and _before(one[1], best[1]))):
                    best = (one[0] + two[0], one[1], two[1])
            out[4 * begin + end] = best and (best[0], (best[1], best[2]))
    return out


def pair_rules(texts: DataFrame) -> tuple[DataFrame, dict[str, Matrix]]:
    """Replace frequent pairs of neighbours in ``texts (symbols, n)`` by new symbols.

    Returns the texts with ``short``, the shortened form, and every symbol's matrix.
    Pairs are counted over all texts, each ``n`` times.  In each round the pairs
    that share no symbol with a more frequent one are replaced, so their order
    does not matter.  A share bounds the rules of a round, not the data.
    """
    matrices = {s: row_matrix(s) for s in SYMBOLS}
    texts = texts.withColumn("short", F.col("symbols"))
    while True:
        places = F.sequence(F.lit(1), F.length("short") - 1)
        pairs = (texts.where(F.length("short") > 1)
                 .select("n", F.explode(F.transform(places, lambda i: F.substr("short", i, F.lit(2)))).alias("pair"))
                 .groupBy("pair").agg(F.sum("n").alias("n")))
        total = pairs.agg(F.sum("n")).first()[0] or 0
        frequent = pairs.where(F.col("n") >= max(2, PAIR_SHARE * total)).orderBy(F.desc("n"), "pair").collect()
        used: set[str] = set()
        for pair, _ in frequent:
            if not used & set(pair):
                used |= set(pair)
                rule = chr(FIRST_RULE + len(matrices) - len(SYMBOLS))
                matrices[rule] = joined(matrices[pair[0]], matrices[pair[1]])
                texts = texts.withColumn("short", F.replace("short", F.lit(pair), F.lit(rule)))
        if not frequent:
            return texts, matrices
        texts = saved(texts, "rules")


def _evaluated(texts: DataFrame) -> DataFrame:
    """``symbols, costs, ranks, edits``: per text and way from state to state its
    cost (-1: none), its place among the ways from that state, and its edits."""
    short, matrices = pair_rules(texts)
    sent = texts.sparkSession.sparkContext.broadcast(matrices)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            costs, ranks, edits = [], [], []
            for text in batch.column(1).to_pylist():
                whole = reduce(joined, (sent.value[s] for s in text))
                spelled = ["".join(letters(e[1])) if e else None for e in whole]
                costs.append([e[0] if e else -1 for e in whole])
                ranks.append([sum(o is not None and s is not None and o < s for o in spelled[i // 4 * 4:i // 4 * 4 + 4])
                              for i, s in enumerate(spelled)])
                edits.append(spelled)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(costs, pa.list_(pa.int64())), pa.array(ranks, pa.list_(pa.int64())),
                 pa.array(edits, pa.list_(pa.string()))], ["symbols", "costs", "ranks", "edits"])

    return saved(short.select("symbols", "short").mapInArrow(
        evaluate, "symbols string, costs array<long>, ranks array<long>, edits array<string>"), "block-edits")


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each conversation's blocks in order, the way taken through each."""
    for batch in batches:
        out = []
        for blocks in batch.column(0).to_pylist():
            rest, ways = [COST[INSERT] * TO_END[s] for s in STATES], []
            for block in reversed(blocks):
                best = []
                for begin in STATES:
                    options = [(block["costs"][i] + rest[i % 4], block["ranks"][i], i)
                               for i in range(4 * begin, 4 * begin + 4) if block["costs"][i] >= 0]
                    best.append(min(options))
                rest = [b[0] for b in best]
                ways.append([b[2] for b in best])
            state = START
            for block, way in zip(blocks, reversed(ways)):
                out.append([block["first"], way[state], 0])
                state = way[state] % 4
            out[-1][2] = TO_END[state]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 3)],
                                         ["first", "way", "inserts"])


def _spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit of a block: the row ``at`` it, the edits' order, and
    the role it gives.  Inserts stand at the row after them, the last at the last row."""
    for batch in batches:
        for first, symbols, way, inserts, edits in zip(*(c.to_pylist() for c in batch.columns)):
            row, state, out = 0, way // 4, []
            for nth, edit in enumerate(edits + INSERT * inserts):
                role = SPEAKER[state] if edit in (REROLE, INSERT) else None
                out.append((first + min(row, len(symbols) - 1), nth, edit, role))
                if edit != DELETE:
                    state = NEXT[role[0] if role else symbols[row].lower()][state]
                row += edit != INSERT
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.int64(), pa.string(), pa.string()])],
                ["at", "nth", "edit", "new_role"])


def _role_letter(role: str) -> Column:
    letter = F.left(F.coalesce(role, F.lit("")), F.lit(1))
    return F.when(letter.isin("s", "u", "a"), letter).otherwise("x")


def marked_rows(rows: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """``conv_id, turn, role, text, at, fault``: all rows in order, ``at`` ascending,
    written to the shared folder, with each row's first fault.

    ``blank`` has nothing but white space, ``duplicate`` has the role and text of an
    earlier row, ``truncated`` does not end a sentence.  Rows without a turn come
    first; rows of one turn are ordered by role and text.  A null text is blank.
    """
    ordered = saved(rows.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                                F.col(role).alias("role"), F.col(text).alias("text"))
                    .orderBy(F.col("conv_id"), F.col("turn").asc_nulls_first(), "role", "text")
                    .withColumn("at", F.monotonically_increasing_id()), "conversation-rows")
    first = (ordered.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest"))
             .agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first")))
    fault = (F.when(~F.coalesce(F.col("text").rlike(f"[^{SPACE}]"), F.lit(False)), "blank")
             .when(F.col("first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated"))
    return saved(ordered.join(first, "at", "left").withColumn("fault", fault)
                 .select("conv_id", "turn", "role", "text", "at", "fault"), "marked-rows")


def cheapest_edits(marked: DataFrame) -> DataFrame:
    """``at, nth, edit, new_role``: the edits that repair the conversations of
    ``marked``, in order; ``new_role`` is null for rows kept or deleted."""
    letter = _role_letter("role")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO) \
        .when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    blocks = saved(marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.min("at").alias("first"), F.array_sort(F.collect_list(F.struct("at", symbol.alias("symbol")))).alias("rows"))
        .select("conv_id", "first", F.array_join("rows.symbol", "").alias("symbols")), "blocks")
    found = blocks.join(_evaluated(blocks.groupBy("symbols").agg(F.count(F.lit(1)).alias("n"))), "symbols")
    ways = (found.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "costs", "ranks"))).alias("blocks"))
            .select("blocks").mapInArrow(_chosen, "first long, way long, inserts long"))
    return (found.join(ways, "first")
            .select("first", "symbols", "way", "inserts", F.element_at("edits", (F.col("way") + 1).cast("int")))
            .mapInArrow(_spelled, "at long, nth long, edit string, new_role string"))


def repair(rows: DataFrame, **columns) -> DataFrame:
    """Every row of the conversations with its edit, and the rows to insert:
    ``conv_id, at, nth, edit, turn, role, text, fault, cost``.

    The repaired conversation is what is not deleted, in order of ``at, nth``, with
    ``role`` as repaired.  ``edit`` is K(eep), R(erole), D(elete) or I(nsert); of
    equally cheap repairs the first in ASCII order is taken.  Blank and duplicate
    rows always go.  Inserted rows have an empty text and no turn.  Names of the
    columns can be given as for ``marked_rows``.
    """
    return edited_rows(marked_rows(rows, **columns))


def edited_rows(marked: DataFrame) -> DataFrame:
    """``repair`` for rows that ``marked_rows`` returned."""
    inserted = F.col("edit") == INSERT
    cost = F.create_map(*(F.lit(x) for pair in COST.items() for x in pair))[F.col("edit")]
    stays = (F.col("fault") == "truncated") & F.col("edit").isin(KEEP, REROLE)
    return cheapest_edits(marked).join(marked, "at").select(
        "conv_id", "at", "nth", "edit", F.when(~inserted, F.col("turn")).alias("turn"),
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"),
        F.when(~inserted, F.col("fault")).alias("fault"),
        (cost + F.when(stays, TRUNCATED_COST).otherwise(0)).cast("bigint").alias("cost"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation its edits and the SHA-256 of what they leave, from rows in order."""
    now, audit, sha, lines = None, [], None, 0

    def row():
        return pa.RecordBatch.from_arrays(
            [pa.array([now[0]], pa.int64()), pa.array(["".join(audit)]), pa.array([sha.hexdigest()])],
            ["conv_id", "audit", "repaired_sha256"])

    for batch in batches:
        for conv, edit, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if now != (conv,):
                if now:
                    yield row()
                now, audit, sha, lines = (conv,), [], hashlib.sha256(), 0
            audit.append(edit)
            if edit != DELETE:
                sha.update(f"{chr(10) if lines else ''}{role or ''}:{text or ''}".encode())
                lines += 1
    if now:
        yield row()


def repair_report(rows: DataFrame, **columns) -> DataFrame:
    """One row for each conversation of ``rows``: ``conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit, repaired_sha256``.

    ``gaps`` counts turns missing between the first and the last, the next three
    faulty rows, ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has the letters of all edits in order.  The hash covers the repaired
    ``role:text`` lines; it is streamed, so no conversation is held in memory.
    """
    marked = marked_rows(rows, **columns)
    edited = saved(edited_rows(marked), "edited-rows")
    streams = edited.select("conv_id", "edit", "role", F.when(F.col("edit") != DELETE, F.col("text")).alias("text"),
                            "at", "nth")
    digests = (streams.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth")
               .select("conv_id", "edit", "role", "text")
               .mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string"))
    costs = edited.groupBy("conv_id").agg(F.sum("cost").alias("cost"))
    count = lambda fault: F.count(F.when(F.col("fault") == fault, 1)).alias(fault)
    turns = marked.groupBy("conv_id", "turn").agg(count("blank"), count("duplicate"), count("truncated"))
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"),
        *(F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")))
    blocks = (marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("at", _role_letter("role").alias("letter")))).alias("rows"))
              .select("conv_id", "block", F.array_join("rows.letter", "").alias("roles")))
    inside = F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    ends = F.array_sort(F.collect_list(F.struct("block", F.left("roles", F.lit(1)).alias("first"),
                                                F.right("roles", F.lit(1)).alias("last"))))
    between = F.zip_with(F.slice("ends", F.lit(1), F.size("ends") - 1), F.slice("ends", F.lit(2), F.size("ends") - 1),
                         lambda a, b: F.concat(a.last, b.first))
    illegal = (blocks.groupBy("conv_id").agg(F.sum(inside).alias("inside"), ends.alias("ends"))
               .select("conv_id", (F.col("inside") + F.size(F.filter(between, lambda p: ~p.isin("su", "ua", "au"))))
                       .alias("illegal")))
    out = digests
    for part in (faults, costs, illegal):
        part = part.withColumnRenamed("conv_id", "same")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("same"))).drop("same")
    return out.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                      "repaired_sha256")
