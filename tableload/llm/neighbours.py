"""Approximate nearest neighbours by largest inner product, over a graph.

The graph links every vector to the nearest ones known.  It starts from
groups of vectors that lie on the same side of random planes.  Then neighbours
of neighbours are joined, again and again: every vector introduces those linked
to it to each other, and each keeps the nearest.  Two that have met are not
introduced again by the same links, and it ends when few links are new.  A
search walks the graph greedily, opening the most promising vectors first.

While the graph is built, vectors are rounded to one byte per component, each
on a scale of its own, so a long vector costs the others no precision; results
are ranked by exact products of the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableload.llm.common import folders_made, read_table, saved
from tableload.sinks.targets import remove_own_folder

DEGREE = 32
#: Ways to split the vectors into first groups, and the most vectors in a group.
SPLITS, GROUP = 8, 2048
#: The graph is done when no more than this share of its links is new.
SETTLED = 0.15
#: Vectors opened per query in each round of a search.
BEAM = (32, 128, 128)
#: Queries that meet a vector they all open in one place.
MEETING = 1024
#: Vectors that planes are fitted on.
SAMPLE = 4096
LISTS = "id long, found array<long>, scores array<float>"
#: Lists that also tell which of their links are new.
GRAPH = LISTS + ", fresh array<boolean>"


def distinct_vectors(vectors: DataFrame, vec_id: str, embedding: str, keep: int) -> DataFrame:
    """``id, same, vector``: each different vector once, with up to ``keep`` of
    the smallest ids that have it, the first naming it.

    Vectors that are null, zero, or hold null or non-finite components are left
    out, as are rows without an id.  Of an id with several vectors the first in
    order counts.
    """
    v = F.col(embedding).cast("array<double>")
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("id"), v.alias("vector")).where(
        F.col("id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    one = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    # Ids are cut to the smallest few per part before a vector's parts meet.
    part = F.pmod("id", F.lit(64))
    some = (one.groupBy("vector", part.alias("part")).agg(F.slice(F.array_sort(F.collect_set("id")), 1, keep).alias("ids"))
            .groupBy("vector").agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, keep).alias("same")))
    return some.select(F.col("same")[0].alias("id"), "same", "vector")


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _pack(x: np.ndarray, largest: float) -> list[bytes]:
    """Each row as its scale, a float32, and one byte per component.  Scales are
    relative to ``largest``, the largest component of all rows."""
    own = np.abs(x).max(axis=1, keepdims=True)
    scales = np.maximum(own / largest, np.finfo(np.float32).tiny).astype(np.float32)
    whole = np.rint(x / own * 127).astype(np.int8)
    return [s.tobytes() + r.tobytes() for s, r in zip(scales, whole)]


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers and the scales that ``_pack`` made.

    A score is the product of the whole numbers times the scale of the vector
    found.  The other one's scale is the same for all that it is compared with.
    The type holds products exactly, so a pair always gets the same score.
    """
    raw = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1)
    exact = np.float32 if (raw.shape[1] - 4) * 127 ** 2 <= 1 << 24 else np.float64
    return raw[:, 4:].astype(exact), raw[:, :4].copy().view(np.float32)[:, 0]


def _top(rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the ``k`` best of their row, best first, repeated
    ids counting once; entries come out grouped by row."""
    order = np.lexsort((ids, -scores, rows))
    r, i = rows[order], ids[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (r[1:] != r[:-1]) | (i[1:] != i[:-1])  # equal ids have equal scores
    order = order[fresh]
    r = rows[order]
    return order[np.arange(len(r)) - np.searchsorted(r, r) < k]


def _lists(names: np.ndarray, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int,
           fresh: np.ndarray | None = None) -> pa.RecordBatch:
    """One list of the ``k`` best per row that has any; ``rows`` index ``names``.
    Of an id that a row has twice the first entry counts."""
    best = _top(rows, ids, scores, k)
    r = rows[best]
    first = np.flatnonzero(np.diff(r, prepend=-1))
    offsets = pa.array(np.append(first, len(r)), pa.int32())
    columns = [ids[best], scores[best].astype(np.float32)] + ([] if fresh is None else [fresh[best]])
    return pa.RecordBatch.from_arrays(
        [pa.array(names[r[first]]), *(pa.ListArray.from_arrays(offsets, pa.array(c)) for c in columns)],
        ["id", "found", "scores", "fresh"][:1 + len(columns)])


def _merged(known: DataFrame | None, new: DataFrame, k: int) -> DataFrame:
    """``known`` and ``new`` lists of the same id joined into one of the ``k``
    best, with ``fresh`` true for links that only the new ones have."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lists = pc.list_flatten(b.column(1))
            sizes = pc.list_value_length(lists).to_numpy()
            of = pc.list_parent_indices(b.column(1)).to_numpy().repeat(sizes)
            fresh = pc.list_flatten(b.column(3)).to_numpy(zero_copy_only=False).repeat(sizes)
            ids, scores = pc.list_flatten(lists).to_numpy(), pc.list_flatten(pc.list_flatten(b.column(2))).to_numpy()
            first = np.argsort(fresh, kind="stable")  # a known link stays known
            yield _lists(b.column(0).to_numpy(), of[first], ids[first], scores[first], k, fresh[first])

    lists = new.select("id", "found", "scores", F.lit(True).alias("fresh"))
    if known is not None:
        lists = known.select("id", "found", "scores", F.lit(False).alias("fresh")).union(lists)
    both = lists.groupBy("id").agg(F.collect_list(F.struct("found", "scores", "fresh")).alias("all"))
    return both.select("id", "all.found", "all.scores", "all.fresh").mapInArrow(merge, GRAPH)


def _first_lists(vectors: DataFrame, n: int, degree: int, splits: int, group: int, seed: int) -> DataFrame:
    """Neighbours within groups of vectors that lie on the same side of planes."""
    sample = np.array([r[0] for r in vectors.orderBy(F.xxhash64("id")).select("vector").limit(SAMPLE).collect()])
    rng, depth = np.random.default_rng(seed), max(0, int(np.ceil(np.log2(max(n, 1) / group))))
    planes = rng.normal(size=(splits, depth, sample.shape[1]))
    middles = np.median(np.einsum("sdv,nv->sdn", planes, sample), axis=2) if depth else np.zeros((splits, 0))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column(1))
            for s in range(splits):
                bits = x @ planes[s].T > middles[s]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(x), s)), pa.array(bits @ (1 << np.arange(depth, dtype=np.int64))),
                     b.column(0), b.column(2)], ["split", "side", "id", "bytes"])

    placed = saved(vectors.select("id", "vector", "bytes").mapInArrow(
        sides, "split long, side long, id long, bytes binary"), "sides")
    # A side with many vectors is dealt out at random, so a group stays small.
    parts = placed.groupBy("split", "side").agg(F.ceil(F.count(F.lit(1)) / group).alias("parts"))
    dealt = placed.join(parts, ["split", "side"]) \
        .withColumn("part", F.pmod(F.xxhash64("id", "split"), F.col("parts")))

    def within(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, (x, scales) = table["id"].to_numpy(), _unpack(table["bytes"].combine_chunks())
        k, out = min(degree, len(ids) - 1), []
        for at in range(0, len(ids) if k > 0 else 0, 512):
            scores = x[at:at + 512] @ x.T * scales
            scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            out.append(_lists(ids, np.repeat(np.arange(at, at + len(scores)), k), ids[best.ravel()],
                              np.take_along_axis(scores, best, 1).ravel(), k))
        kinds = pa.schema([("id", pa.int64()), ("found", pa.list_(pa.int64())), ("scores", pa.list_(pa.float32()))])
        return pa.Table.from_batches([b.cast(kinds) for b in out], kinds)

    return dealt.select("split", "side", "part", "id", "bytes").groupBy("split", "side", "part") \
        .applyInArrow(within, LISTS)


def _introduced(graph: DataFrame, vectors: DataFrame, degree: int) -> DataFrame:
    """Lists of what vectors linked to the same one are to each other, where
    better than the worst that they have and at least one of the links is new."""
    links = graph.select("id", F.explode(F.arrays_zip("found", "fresh")).alias("link")) \
        .select("id", F.col("link.found").alias("other"), F.col("link.fresh").alias("fresh"))
    # Any number may point to one vector.  They are dealt out to parts of bounded
    # size, and its own neighbours take part in each.
    popular = links.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / (2 * degree)).alias("parts")) \
        .where("parts > 1").withColumnRenamed("other", "host")
    parts = F.coalesce("parts", F.lit(1))
    own = graph.withColumnRenamed("id", "host").join(popular, "host", "left") \
        .select("host", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), "found", "fresh") \
        .select("host", "part", F.explode(F.arrays_zip("found", "fresh")).alias("link")) \
        .select("host", "part", F.col("link.found").alias("guest"), F.col("link.fresh").alias("fresh"))
    back = links.withColumnRenamed("other", "host").join(popular, "host", "left") \
        .select("host", F.pmod(F.xxhash64("id", "host"), parts).alias("part"), F.col("id").alias("guest"), "fresh")
    guests = own.union(back).groupBy("host", "part", "guest").agg(F.max("fresh").alias("fresh"))
    worst = graph.select(F.col("id").alias("guest"),
                         F.when(F.size("scores") >= degree, F.array_min("scores"))
                         .otherwise(float("-inf")).cast("float").alias("worst"))
    known = vectors.select(F.col("id").alias("guest"), "bytes").join(worst, "guest", "left") \
        .fillna(float("-inf"), ["worst"])
    met = guests.join(known, "guest").groupBy("host", "part").agg(
        F.collect_list("guest").alias("guest"), F.collect_list("bytes").alias("bytes"),
        F.collect_list("worst").alias("worst"), F.collect_list("fresh").alias("fresh")) \
        .where(F.array_contains("fresh", True)).select("guest", "bytes", "worst", "fresh")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (batch.slice(at, 1024) for batch in batches for at in range(0, len(batch), 1024)):
            ids, worst, fresh = (pc.list_flatten(b.column(i)).to_numpy(zero_copy_only=False) for i in (0, 2, 3))
            x, scales = _unpack(pc.list_flatten(b.column(1)))
            ends = np.cumsum(pc.list_value_length(b.column(0)).to_numpy())
            rows, others, scores = [], [], []
            for start, end in zip([0, *ends], ends):
                products = (x[start:end] @ x[start:end].T * scales[start:end]).astype(np.float32)
                np.fill_diagonal(products, -np.inf)
                new = fresh[start:end]
                a, c = np.nonzero((products > worst[start:end, None]) & (new[:, None] | new))
                rows.append(a + start), others.append(c + start), scores.append(products[a, c])
            names, rows = np.unique(ids[np.concatenate(rows)], return_inverse=True)
            yield _lists(names, rows, ids[np.concatenate(others)], np.concatenate(scores), degree)

    return met.mapInArrow(meet, LISTS)


def build_graph(vectors: DataFrame, degree: int = DEGREE, splits: int = SPLITS, group: int = GROUP,
                settled: float = SETTLED, seed: int = 5) -> DataFrame:
    """``id, found, scores, fresh``: up to ``degree`` near neighbours of every
    vector.  ``vectors`` has ``id``, ``vector`` and ``bytes``.

    Links only ever change for better ones, so the rounds come to an end.
    """
    spark, n = vectors.sparkSession, vectors.count()
    if not n:
        return spark.createDataFrame([], GRAPH)
    # Fewer vectors start from smaller groups, down to a few times a list's length.
    group = min(group, max(4 * degree, n // 8))
    with folders_made() as made:
        graph = saved(_merged(None, _first_lists(vectors, n, degree, splits, group, seed), degree), "graph")
        new = links = 1
        while new > settled * links:
            graph = saved(_merged(graph, _introduced(graph, vectors, degree), degree), "graph")
            _keep_last(spark, made)
            new, links = graph.select(F.explode("fresh").alias("fresh")) \
                .agg(F.count_if("fresh"), F.count(F.lit(1))).first()
    return graph


def _keep_last(spark: SparkSession, made: list[str]) -> None:
    """Delete all folders of ``made`` but the last, which was written from them."""
    for folder in made[:-1]:
        remove_own_folder(spark, folder)
    del made[:-1]


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, k: int,
           beam: tuple[int, ...] = BEAM) -> DataFrame:
    """``id, found, scores``: about the ``k`` best for each of ``queries``, which
    are ids of vectors of the graph, by rounded products.

    Every round opens each query's best vectors not opened yet and looks at
    their neighbours.  Queries that open the same vector meet it together, so its
    neighbours are sent once for all of them.
    """
    width = max(k, *beam)
    parts = vectors.select(F.col("id").alias("other"), "bytes")
    near = (graph.select("id", F.explode("found").alias("other")).join(parts, "other")
            .groupBy("id").agg(F.collect_list("other").alias("near"), F.collect_list("bytes").alias("near_bytes")))
    near = saved(near.withColumnRenamed("id", "opened"), "near")
    asked = saved(queries.select("id").join(vectors.select("id", "bytes"), "id"), "asked")
    found = saved(queries.select("id").join(graph, "id").drop("fresh"), "found")
    done = asked.select("id", F.array().cast("array<long>").alias("done"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (batch.slice(at, 2048) for batch in batches for at in range(0, len(batch), 2048)):
            ids, worst, near = (pc.list_flatten(b.column(i)).to_numpy() for i in (0, 2, 3))
            query, (other, scales) = _unpack(pc.list_flatten(b.column(1)))[0], _unpack(pc.list_flatten(b.column(4)))
            ends, near_ends = (np.cumsum(pc.list_value_length(b.column(i)).to_numpy()) for i in (0, 3))
            rows, others, scores = [], [], []
            for start, end, first, last in zip([0, *ends], ends, [0, *near_ends], near_ends):
                products = (query[start:end] @ other[first:last].T * scales[first:last]).astype(np.float32)
                a, c = np.nonzero((products >= worst[start:end, None]) & (ids[start:end, None] != near[first:last]))
                rows.append(a + start), others.append(c + first), scores.append(products[a, c])
            names, rows = np.unique(ids[np.concatenate(rows)], return_inverse=True)
            yield _lists(names, rows, near[np.concatenate(others)], np.concatenate(scores), width)

    worst = F.when(F.size("scores") >= width, F.array_min("scores")).otherwise(float("-inf")).cast("float")
    for size in beam:
        opening = saved(found.join(done, "id").select(
            "id", "done", F.slice(F.array_except("found", "done"), 1, size).alias("opening"), worst.alias("worst")), "opening")
        steps = opening.select("id", "worst", F.explode("opening").alias("opened"))
        # Any number of queries may open one vector; they are dealt out to parts of bounded size.
        popular = steps.groupBy("opened").agg(F.ceil(F.count(F.lit(1)) / MEETING).alias("parts")).where("parts > 1")
        met = (steps.join(popular, "opened", "left").join(asked, "id")
               .groupBy("opened", F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).alias("part"))
               .agg(F.collect_list("id").alias("ids"), F.collect_list("bytes").alias("bytes"),
                    F.collect_list("worst").alias("worst")))
        looked = met.join(near, "opened").select("ids", "bytes", "worst", "near", "near_bytes").mapInArrow(look, LISTS)
        found = saved(_merged(found, looked, width).drop("fresh"), "found")
        done = opening.select("id", F.concat("done", "opening").alias("done"))
    return found


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id",
            embedding: str = "embedding", splits: int = SPLITS, group: int = GROUP) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest rows of ``vectors``
    for each id in ``queries``, itself left out, equal scores by smaller id.

    Equal vectors are one node of the graph, so any number of copies is found
    at once.  See ``distinct_vectors`` for rows that take no part.
    """
    nodes = distinct_vectors(vectors, vec_id, embedding, k + 1)
    largest = F.array_max(F.transform("vector", F.abs))
    nodes = saved(nodes.withColumn("largest", largest), "vectors")
    longest = nodes.agg(F.max("largest")).first()[0]

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            packed = _pack(_matrix(b.column(2)), longest) if len(b) else []
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(packed, pa.binary())],
                                             ["id", "same", "vector", "bytes"])

    nodes = saved(nodes.drop("largest").mapInArrow(
        rounded, "id long, same array<long>, vector array<double>, bytes binary"), "nodes")
    valid = vectors.select(F.col(vec_id).cast("bigint").alias("asked"), F.col(embedding).cast("array<double>").alias("v")) \
        .groupBy("asked").agg(F.min("v").alias("v")) \
        .join(queries.select(F.col(queries.columns[0]).alias("asked")).distinct(), "asked")
    asked = saved(valid.join(nodes.select("id", "vector"), F.col("v") == F.col("vector"))
                  .select("asked", "id", "vector"), "queries")
    with folders_made() as made:
        found = search(build_graph(nodes, splits=splits, group=group), nodes,
                       asked.select("id").distinct(), 2 * k)
        _keep_last(vectors.sparkSession, made)
    # Rank by rounding, then exactly: twice as many as asked for leave room for its errors.
    near = found.select("id", F.explode(F.slice("found", 1, 2 * k)).alias("other")) \
        .union(asked.select("id", F.col("id").alias("other")).distinct())
    rows = (near.join(asked, "id").join(nodes.select(F.col("id").alias("other"), "same", F.col("vector").alias("theirs")), "other")
            .select("asked", "vector", "theirs", "same"))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            scores = np.einsum("ij,ij->i", _matrix(b.column(1)), _matrix(b.column(2)))
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(scores), b.column(3)], ["query_id", "score", "same"])

    scored = rows.mapInArrow(exact, "query_id long, score double, same array<long>")
    each = scored.select("query_id", "score", F.explode("same").alias("vec_id")).where("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0").select("vec_id"))
