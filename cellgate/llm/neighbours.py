"""Approximate nearest neighbours by a neighbour graph.

Equal vectors count as one, so the graph holds each only once.  It starts from
small groups of close vectors: random hyperplanes, fitted on a bounded sample,
sort all vectors into leaves, and each leaf is compared within.  NN-descent
then improves it: in every round each vector introduces its neighbours to each
other, and all keep the best they have met.  Two that met at the same vector
before are not introduced again, and the rounds go on until hardly any link is
new.  A search walks the graph greedily, from a query's own vector to its
neighbours and theirs, always on from the best not yet visited.

A vector and all its links are one row, and close vectors share a block.  So a
vector travels once to each block that knows it, and every task sends only the
best links that it found.  Scores are inner products, of the graph in single
and of the search in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellgate.llm.columns import read_table
from cellgate.llm.graph import saved

#: Neighbours kept for each vector.
DEGREE = 48
#: Vectors that the hyperplanes are fitted on, at most.
SAMPLE = 20_000
#: Vectors compared with each other in one leaf, at most about.
LEAF = 1000
TREES = 4
#: Vectors whose links are handled together in one task, at most about.
BLOCK = 6000
#: NN-descent ends with the round in which a smaller share of all links is new.
SETTLED = 0.02
#: Rounds of the search, and the vectors visited in each.
STEPS, VISITS = 3, 24


def valid_vectors(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``(id, v)`` of the vectors that take part, ``v`` as doubles in bytes.

    Those that are NULL, empty, zero, hold NULL or non-finite components, or
    do not have the most frequent length take no part.  An id counts once.
    """
    doubles = F.col(vector).cast("array<double>")
    whole = ~F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = df.select(F.col(id_column).cast("bigint").alias("id"), doubles.alias("x")).where(
        F.col(id_column).isNotNull() & F.col(vector).isNotNull() & whole & F.exists(doubles, lambda x: x != 0))
    sizes = kept.groupBy(F.size("x").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    kept = kept.where(F.size("x") == (sizes[0]["n"] if sizes else 0)).groupBy("id").agg(F.max("x").alias("x"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                rows = b.column(1).flatten().to_numpy().reshape(b.num_rows, -1)
                yield pa.RecordBatch.from_arrays([b.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], ["id", "v"])

    return kept.mapInArrow(packed, "id bigint, v binary")


def _matrix(values) -> np.ndarray:
    return np.frombuffer(b"".join(values), "float64").reshape(len(values), -1)


def fit_planes(sample: np.ndarray, leaf: int, seed: int) -> list[tuple[np.ndarray, float]]:
    """A tree of hyperplanes, each halfway between two random vectors of its node; node i has children 2i+1 and 2i+2.

    A node of fewer than ``leaf`` sampled vectors is not split further.
    """
    random, planes, groups = np.random.default_rng(seed), {}, {0: np.arange(len(sample))}
    while groups:
        node, own = groups.popitem()
        if len(own) < max(leaf, 2):
            continue
        a, b = sample[random.choice(own, 2, replace=False)]
        side = sample[own] @ (a - b)
        cut = float(np.median(side))
        if (side > cut).any():
            planes[node] = (a - b, cut)
            groups[2 * node + 1], groups[2 * node + 2] = own[side <= cut], own[side > cut]
    return planes


def leaf_of(vectors: np.ndarray, planes: dict[int, tuple[np.ndarray, float]]) -> np.ndarray:
    node = np.zeros(len(vectors), "int64")
    open_nodes = [0]
    while open_nodes:
        at = open_nodes.pop()
        if at in planes:
            own = np.flatnonzero(node == at)
            normal, cut = planes[at]
            node[own] = 2 * at + 1 + (vectors[own] @ normal > cut)
            open_nodes += [2 * at + 1, 2 * at + 2]
    return node


_LINKS = "home bigint, id bigint, v binary, near array<bigint>, score array<float>, fresh array<boolean>"


def _lists(flat: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(flat))


def best_links(row: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray, keep: int) -> np.ndarray:
    """Index of the ``keep`` best distinct links of each row, best first; of equal links one that is not fresh is kept."""
    # One whole number holds all sort keys, which sorts many times faster than several.
    mixed = (other.astype("uint64") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(31)
    order = np.argsort((row.astype("uint64") << np.uint64(34)) | (mixed << np.uint64(1)) | fresh)
    first = np.ones(len(order), bool)
    first[1:] = (row[order][1:] != row[order][:-1]) | (other[order][1:] != other[order][:-1])
    order = order[first]
    bits = (-score[order]).astype("float32").view("int32")
    rising = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype("int64") + 2**31
    order = order[np.argsort((row[order].astype("int64") << 32) | rising)]
    rows = row[order]
    return order[np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < keep]


def _packed(home: np.ndarray, ids: np.ndarray, v: pa.Array, row: np.ndarray, other: np.ndarray, score: np.ndarray, fresh: np.ndarray) -> pa.Table:
    """One row for each of ``ids``, with its links, which are sorted by ``row``."""
    counts = np.bincount(row, minlength=len(ids))
    return pa.table({"home": pa.array(home, pa.int64()), "id": pa.array(ids, pa.int64()), "v": v, "near": _lists(other, counts),
                     "score": _lists(score.astype("float32"), counts), "fresh": _lists(fresh.astype(bool), counts)})


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _sizes(table: pa.Table, column: str = "near") -> np.ndarray:
    return table[column].combine_chunks().value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype("int64")


def _singles(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["v"].to_pylist()), "float32").reshape(table.num_rows, -1)


def _merged(links: DataFrame, degree: int) -> DataFrame:
    """One row for each vector with its best links; ``links`` holds several, of which one has the vector itself."""
    def merge(rows: pa.Table) -> pa.Table:
        ids, at = np.unique(rows["id"].to_numpy(), return_inverse=True)
        row, other, score, fresh = np.repeat(at, _sizes(rows)), _flat(rows, "near"), _flat(rows, "score"), _flat(rows, "fresh")
        best = best_links(row, other, score, fresh, degree)
        whole = np.flatnonzero(rows["v"].is_valid().to_numpy())
        holder = np.zeros(len(ids), "int64")
        holder[at[whole]] = whole
        home = rows["home"].to_numpy()[holder]
        return _packed(home, ids, rows["v"].take(pa.array(holder)), row[best], other[best], score[best], fresh[best])

    return links.groupBy("home").applyInArrow(merge, _LINKS)


def _dealt(vectors: DataFrame, trees: list[dict], size: int) -> DataFrame:
    """``vectors`` once for each tree, with the ``leaf`` and, where that is overfull, the ``part`` of it."""
    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column(1).to_pylist())
                short = pa.array([r.tobytes() for r in x.astype("float32")], pa.binary())
                for tree, planes in enumerate(trees):
                    yield pa.RecordBatch.from_arrays([pa.array(leaf_of(x, planes) * len(trees) + tree), b.column(0), short], ["leaf", "id", "v"])

    dealt = vectors.select("id", "v").mapInArrow(leaves, "leaf bigint, id bigint, v binary")
    # A leaf may hold many more vectors than its sample told.
    full = dealt.groupBy("leaf").agg(F.ceil(F.count("*") / (2 * size)).alias("parts"))
    return dealt.join(full, "leaf").withColumn("part", F.pmod(F.xxhash64("id", "leaf"), F.col("parts"))).drop("parts")


def neighbour_graph(vectors: DataFrame, degree: int = DEGREE, settled: float = SETTLED) -> DataFrame:
    """About ``degree`` nearest others of each of the distinct ``vectors(id, v)``.

    One row for each vector: ``id``, ``near`` and ``score`` (lists, nearest
    first), and ``home``, the block of close vectors that it belongs to.
    """
    count = vectors.count()
    sample = _matrix([r["v"] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]) if count else np.zeros((0, 1))

    def planes(size: int, seed: int) -> dict:
        return fit_planes(sample, int(size / count * len(sample)), seed) if count > size else {}

    homes = _dealt(vectors, [planes(BLOCK, TREES)], BLOCK).select(F.xxhash64("leaf", "part").alias("home"), "id", "v")
    graph = saved(homes, "homes")
    parts = _dealt(vectors, [planes(LEAF, seed) for seed in range(TREES if count > LEAF else 1)], LEAF)

    def within(rows: pa.Table) -> pa.Table:
        ids, x = rows["id"].to_numpy(), _singles(rows)
        keep = min(degree, len(ids) - 1)
        others, scores = [np.zeros((0, keep), "int64")], [np.zeros((0, keep), "float32")]
        for low in range(0, len(ids) if keep else 0, 1000):
            found = x[low:low + 1000] @ x.T
            found[np.arange(len(found)), low + np.arange(len(found))] = -np.inf
            best = np.argpartition(-found, keep - 1, axis=1)[:, :keep]
            others.append(ids[best])
            scores.append(np.take_along_axis(found, best, axis=1))
        row = np.repeat(np.arange(len(ids)), keep)
        return _packed(np.zeros(len(ids)), ids, pa.nulls(len(ids), pa.binary()), row, np.concatenate(others).ravel(),
                       np.concatenate(scores).ravel(), np.ones(len(row))).drop(["home", "v"])

    first = parts.groupBy("leaf", "part").applyInArrow(within, "id bigint, near array<bigint>, score array<float>, fresh array<boolean>")
    empty = [F.array().cast(t).alias(c) for c, t in (("near", "array<bigint>"), ("score", "array<float>"), ("fresh", "array<boolean>"))]
    links = first.join(graph.select("id", "home"), "id").select("home", "id", F.lit(None).cast("binary").alias("v"), "near", "score", "fresh")
    graph = saved(_merged(graph.select("home", "id", "v", *empty).union(links), degree), "graph")
    while True:
        known = graph.withColumn("fresh", F.transform("fresh", lambda _: F.lit(False)))
        graph = saved(_merged(known.union(_introductions(graph, degree)), degree), "graph")
        new, links = graph.agg(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size("fresh"))).first()
        if not links or new < settled * links:
            return graph


def _visited(graph: DataFrame) -> DataFrame:
    """``(block, id)``: which vectors the links of each block lead to."""
    def led_to(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            table = pa.Table.from_batches([b])
            home = np.repeat(table["home"].to_numpy(), _sizes(table))
            near = _flat(table, "near")
            for block in np.unique(home):
                ids = np.unique(near[home == block])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), block)), pa.array(ids, pa.int64())], ["block", "id"])

    return graph.select("home", "near").mapInArrow(led_to, "block bigint, id bigint").distinct()


def _introductions(graph: DataFrame, degree: int) -> DataFrame:
    """New links from one round in which each vector's neighbours, and it itself, meet each other."""
    # A vector with room for more neighbours takes any.
    worst = F.when(F.size("score") < degree, F.lit(float("-inf"))).otherwise(F.array_min("score")).cast("float").alias("worst")
    known = graph.select("id", "home", "v", worst)
    own = graph.select(F.col("home").alias("block"), "id", "home", "v", worst, "near", "fresh")
    guests = _visited(graph).join(known, "id").where("block <> home").select(
        "block", "id", "home", "v", "worst", F.lit(None).cast("array<bigint>").alias("near"), F.lit(None).cast("array<boolean>").alias("fresh"))

    def meet(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, x, worst_ = rows["id"].to_numpy(), _singles(rows), rows["worst"].to_numpy()
        # What is better by rounding alone is no better.
        enough = np.where(np.isfinite(worst_), worst_ + 1e-6 * np.abs(np.nan_to_num(worst_)), worst_)
        sizes = _sizes(rows)
        at, fresh, starts = np.searchsorted(ids, _flat(rows, "near")), _flat(rows, "fresh").astype(bool), np.cumsum(sizes) - sizes
        best, room = [(np.zeros(0, "int64"), np.zeros(0, "int64"), np.zeros(0, "float32"))], 2_000_000
        for size in np.unique(sizes[sizes > 0]):
            hosts = np.flatnonzero(sizes == size)
            for host in np.array_split(hosts, -(-len(hosts) // 250)):
                index = starts[host][:, None] + np.arange(size)
                who = np.concatenate([at[index], host[:, None]], axis=1)
                new = np.concatenate([fresh[index], np.zeros((len(host), 1), bool)], axis=1)
                scores = x[who] @ x[who].transpose(0, 2, 1)
                # Only offers that beat what a vector already has are worth sending.
                offered = (scores > enough[who][:, :, None]) & (new[:, :, None] | new[:, None, :]) & ~np.eye(size + 1, dtype=bool)
                group, a, b = np.nonzero(offered)
                best.append((who[group, a], who[group, b], scores[group, a, b]))
                room -= len(group)
                if room < 0:
                    best = [_reduced(best, degree)]
                    room = max(2_000_000, len(best[0][0]))
        row, other, score = _reduced(best, degree)
        used, place = np.unique(row, return_inverse=True)
        return _packed(rows["home"].to_numpy()[used], ids[used], pa.nulls(len(used), pa.binary()), place, ids[other], score, np.ones(len(row)))

    return own.union(guests).groupBy("block").applyInArrow(meet, _LINKS)


def _reduced(offers: list[tuple[np.ndarray, np.ndarray, np.ndarray]], keep: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, other, score = (np.concatenate(part) for part in zip(*offers))
    best = best_links(row, other, score, np.ones(len(row), bool), keep)
    return row[best], other[best], score[best]


_FOUND = "query_id bigint, near array<bigint>, score array<double>, visited array<boolean>"


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, count: int, steps: int = STEPS, visits: int = VISITS) -> DataFrame:
    """``(query_id, near, score)``: about the ``count`` nearest others of each of the vectors ``queries(id)``, nearest first.

    Every step visits the best ``visits`` vectors that a query has found and
    not yet visited, and scores their neighbours.
    """
    there = _visited(graph).union(graph.select("home", "id")).distinct().join(vectors, "id").join(
        graph.select(F.col("id").alias("own"), "home", "near"), (F.col("id") == F.col("own")) & (F.col("block") == F.col("home")), "left")
    stored = saved(there.select("block", "id", "v", "near"), "blocks")
    asked = queries.join(vectors, "id").select(F.col("id").alias("query_id"), F.col("v").alias("q"))
    keep = 2 * max(count, visits)

    def score(_: tuple, there: pa.Table, visitors: pa.Table) -> pa.Table:
        none = pa.table({"query_id": pa.array([], pa.int64()), "near": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.list_(pa.float64())),
                         "visited": pa.array([], pa.list_(pa.bool_()))})
        if not there.num_rows or not visitors.num_rows:
            return none
        there = there.sort_by("id")
        ids, x, sizes = there["id"].to_numpy(), _matrix(there["v"].to_pylist()), _sizes(there)
        near, ends = np.searchsorted(ids, _flat(there, "near")), np.cumsum(sizes)
        found, scores = [], []
        for own, q, nodes in zip(visitors["query_id"].to_pylist(), visitors["q"].to_pylist(), visitors["nodes"].to_pylist()):
            at = np.unique(np.concatenate([near[ends[n] - sizes[n]:ends[n]] for n in np.searchsorted(ids, nodes)]))
            at = at[ids[at] != own]
            # einsum adds in the same order whatever else is scored, so equal pairs have equal scores.
            values = np.einsum("ij,j->i", x[at], np.frombuffer(q, "float64"))
            best = np.lexsort((ids[at], -values))[:keep]
            found.append(ids[at[best]])
            scores.append(values[best])
        counts = np.array([len(f) for f in found])
        flat = np.concatenate(found)
        return pa.table({"query_id": visitors["query_id"], "near": _lists(flat, counts), "score": _lists(np.concatenate(scores), counts),
                         "visited": _lists(np.zeros(len(flat), bool), counts)})

    def best(rows: DataFrame) -> DataFrame:
        # A query has found at most `keep` vectors in each block, so few rows meet here.
        each = rows.select("query_id", F.explode(F.arrays_zip("near", "score", "visited")).alias("f"))
        once = each.groupBy("query_id", F.col("f.near").alias("id")).agg(F.max("f.score").alias("score"), F.max("f.visited").alias("visited"))
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        top = once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
        all_ = F.array_sort(F.collect_list(F.struct("rank", "id", "score", "visited")))
        return top.groupBy("query_id").agg(all_.alias("f")).select("query_id", F.col("f.id").alias("near"), F.col("f.score").alias("score"), F.col("f.visited").alias("visited"))

    found, now = None, asked.select("query_id", F.col("query_id").alias("node"))
    for step in range(steps):
        where = now.join(graph.select(F.col("id").alias("node"), "home"), "node").groupBy("query_id", "home").agg(F.collect_list("node").alias("nodes"))
        scored = stored.groupBy("block").cogroup(where.join(asked, "query_id").groupBy("home")).applyInArrow(score, _FOUND)
        found = saved(best(scored if found is None else found.union(scored)), "found")
        if step < steps - 1:
            open_ = F.slice(F.filter(F.arrays_zip("near", "visited"), lambda f: ~f["visited"]), 1, visits)["near"]
            marked = found.withColumn("now", open_)
            now = marked.select("query_id", F.explode("now").alias("node"))
            found = marked.withColumn("visited", F.zip_with("near", "visited", lambda n, v: v | F.array_contains("now", n))).drop("now")
    return found.select("query_id", F.slice("near", 1, count).alias("near"), F.slice("score", 1, count).alias("score"))


def distinct_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """``(id, v, ids)``: each distinct vector once, with the ``count`` least ids that have it, the least as its own."""
    # Each task passes on only the first ids of a vector, however many have it.
    first = vectors.withColumn("rank", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("rank") <= count)
    return first.groupBy("v").agg(F.array_sort(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "v", "ids")


def nearest(vectors: DataFrame, is_query: str, count: int) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` nearest found for each query among the other ``vectors(id, v)``.

    ``is_query`` is a condition on ``id``.  Ties go to the smaller id; with
    fewer candidates than ``count``, all that were found are returned.
    """
    classes = saved(distinct_vectors(vectors, count + 1), "classes")
    asked = saved(vectors.where(is_query).select(F.col("id").alias("query_id"), "v").join(classes.select("id", "v"), "v").select("query_id", "id"), "asked")
    only = classes.select("id", "v")
    found = search(neighbour_graph(only), only, asked.select("id").distinct(), count)

    def squared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                x = _matrix(b.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([b.column(0), b.column(0), pa.array([np.einsum("ij,j->i", r[None], r)[0] for r in x])], ["query", "id", "score"])

    # Copies of a query's own vector are candidates like any other.
    itself = only.join(asked.select("id").distinct(), "id").select("id", "v").mapInArrow(squared, "query bigint, id bigint, score double")
    others = found.select(F.col("query_id").alias("query"), F.explode(F.arrays_zip("near", "score")).alias("f")).select("query", "f.near", "f.score")
    each = itself.union(others).join(classes.select("id", "ids"), "id").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    top = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count + 1)
    answers = top.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("all"))
    given = F.slice(F.filter("all", lambda a: a["vec_id"] != F.col("query_id")), 1, count)
    return (asked.join(answers, F.col("id") == F.col("query")).select("query_id", F.posexplode(given).alias("place", "a"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "a.vec_id", "a.score"))


def nearest_vectors(spark: SparkSession, folder: str, count: int = 20, every: int = 20) -> DataFrame:
    """The nearest others of each vector whose id is divisible by ``every``."""
    return nearest(saved(valid_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding"), "vectors"), f"id % {every} = 0", count)
