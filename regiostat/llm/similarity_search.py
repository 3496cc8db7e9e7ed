"""Exact search for the rows with the largest inner products, by a dual-tree search.

Queries and candidates share one cover tree.  Its centres are rows of the
table: each level halves the distance up to which a centre stands for others,
and every row belongs to the nearest centre of the lowest level, its *leaf*.
A node's rows lie within its radius of its centre, which bounds the inner
product of any query in one node with any row in another.

The search runs twice over the leaves.  First each leaf's queries are compared
with the rows of the same leaf; the worst k-th score among them is what
another node has to beat.  Then pairs of nodes are followed down the tree,
dropping those whose bound is lower, and only the pairs of leaves that are
left are compared.  The tree has at most :data:`LEAVES` leaves, so this descent
needs no data; leaves are cut into blocks of bounded size, so no task gets more
than two blocks, however many rows are alike.

Equal vectors are one row with their smallest ids.  Nothing is approximated:
where vectors have no structure the bounds drop nothing, and every query is
compared with every row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiostat.session import materialize

#: Leaves of the tree at most; their centres are chosen from as many rows times four.
LEAVES = 1024
#: Rows that a leaf should have, and the rows of a block, about.
BLOCK_ROWS = 8192
#: Vectors whose squared length reaches this take no part: a score might not fit a long.
_LONGEST = float(2 ** 61)


def scaled(vector: Column, scale: float) -> Column:
    """Components times ``scale``, rounded down; null if a component is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double") * scale)
    length = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    # NaN counts as larger than any number, so only finite vectors pass.
    return F.when(length < _LONGEST, F.transform(values, lambda x: F.floor(x)))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows, padded with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Tree:
    """Centres of nested levels, from the root to the leaves, and each centre's parent."""

    def __init__(self, rows: np.ndarray, leaves: int):
        rows = rows.astype(np.float64)
        gap = np.linalg.norm(rows - rows[0], axis=1)
        chosen, reach = [0], [np.inf]
        while len(chosen) < leaves and gap.max() > 0:
            chosen.append(int(gap.argmax()))
            reach.append(float(gap.max()))
            gap = np.minimum(gap, np.linalg.norm(rows - rows[chosen[-1]], axis=1))
        self.centres = rows[chosen]
        # A level holds the centres further than its distance from all before them.
        self.levels, distance = [1], (reach + [0.0])[1]
        while self.levels[-1] < len(chosen):
            distance /= 2
            self.levels.append(max(self.levels[-1], sum(r > distance for r in reach)))
        self.parents = [self.nearest(self.centres[:n], upto=m)
                        for m, n in zip(self.levels, self.levels[1:])]

    def nearest(self, rows: np.ndarray, upto: int | None = None) -> np.ndarray:
        centres = self.centres[:upto]
        return ((centres ** 2).sum(1) - 2 * rows.astype(np.float64) @ centres.T).argmin(axis=1)

    def pairs(self, radius: np.ndarray, query_radius: np.ndarray, worst: np.ndarray) -> np.ndarray:
        """Pairs (leaf of queries, leaf of rows) that may hold a score of at least ``worst``.

        A leaf without queries (or rows) has a negative query radius (radius);
        ``worst`` is the least k-th score found for a leaf's queries so far.
        """
        radii, worsts = [(query_radius, radius)], [worst]
        for parent, upper in zip(reversed(self.parents), reversed(self.levels[:-1])):
            far = np.linalg.norm(self.centres[:len(parent)] - self.centres[parent], axis=1)
            above = []
            for own in radii[0]:
                out = np.full(upper, -1.0)
                np.maximum.at(out, parent, np.where(own < 0, -1.0, own + far))
                above.append(out)
            least = np.full(upper, np.inf)
            np.minimum.at(least, parent, np.where(radii[0][0] < 0, np.inf, worsts[0]))
            radii.insert(0, tuple(above))
            worsts.insert(0, least)
        length = np.linalg.norm(self.centres, axis=1)
        left = np.zeros((1, 2), np.int64)
        for level, ((of_queries, of_rows), least) in enumerate(zip(radii, worsts)):
            if level:
                parent = self.parents[level - 1]
                order = np.argsort(parent, kind="stable")
                start = np.searchsorted(parent[order], np.arange(self.levels[level - 1] + 1))
                for side in (0, 1):  # each pair gives way to the pairs of its children
                    first, n = start[left[:, side]], np.diff(start)[left[:, side]]
                    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
                    left = np.repeat(left, n, axis=0)
                    left[:, side] = order[at]
            q, r = left.T
            bound = (np.einsum("ij,ij->i", self.centres[q], self.centres[r])
                     + of_queries[q] * length[r] + of_rows[r] * length[q] + of_queries[q] * of_rows[r])
            slack = 1 + 1e-9 * (length[q] + of_queries[q]) * (length[r] + of_rows[r])
            left = left[(of_queries[q] >= 0) & (of_rows[r] >= 0) & (bound + slack >= least[q])]
        return left


def _deal(points: DataFrame, tree: Tree, width: int, label: str) -> tuple[DataFrame, np.ndarray]:
    """Points with their leaf and a number, and per leaf: points and largest distance."""
    kept = [f"{c} {t}" for c, t in points.dtypes]

    def read(batches):
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            leaf = tree.nearest(rows)
            gap = np.linalg.norm(rows - tree.centres[leaf], axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(leaf), pa.array(gap)],
                [*batch.schema.names, "leaf", "gap"])

    # Leaves are longs in every table: Spark would deal an int and a long to different tasks.
    dealt = materialize(points.mapInArrow(read, ", ".join([*kept, "leaf long", "gap double"]))
                        .withColumn("point", F.monotonically_increasing_id()), label)
    leaves = np.stack([np.zeros(len(tree.centres)), np.full(len(tree.centres), -1.0)])
    for r in dealt.groupBy("leaf").agg(F.count(F.lit(1)).alias("n"), F.max("gap").alias("gap")).collect():
        leaves[:, r["leaf"]] = r["n"], r["gap"]
    return dealt, leaves


def _compare(asked: DataFrame, held: DataFrame, pairs: np.ndarray, sizes: tuple, k: int, width: int
             ) -> DataFrame:
    """The ``k`` best rows for each asked vector in every block of the leaves paired with its own.

    ``pairs`` holds (leaf of asked, leaf of held); ``sizes`` the points per leaf
    of either table.  Returns ``point``, ``leaf`` (of held), ``score`` and ``id``.
    """
    # Two blocks meet in a task: one of a leaf's rows, one of all the queries that it is paired with.
    meets = np.bincount(pairs[:, 1], weights=sizes[0][pairs[:, 0]], minlength=len(sizes[1]))
    blocks = np.stack([-(-sizes[1] // BLOCK_ROWS), -(-meets // BLOCK_ROWS)], axis=1).astype(int)
    spark = asked.sparkSession
    links = spark.createDataFrame(
        pa.table([pa.array(x) for x in (*pairs.T, *blocks[pairs[:, 1]].T)],
                 names=["own", "leaf", "row_blocks", "query_blocks"]))
    met = np.unique(pairs[:, 1])
    leaves = spark.createDataFrame(
        pa.table([pa.array(x) for x in (met, *blocks[met].T)],
                 names=["leaf", "row_blocks", "query_blocks"]))
    block = lambda n: F.pmod(F.xxhash64("vector"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    cell = ["leaf", "row_block", "query_block"]
    queries = (asked.withColumnRenamed("leaf", "own").join(links, "own")
               .select("leaf", every("row_blocks").alias("row_block"),
                       block("query_blocks").alias("query_block"), "vector", "point"))
    rows = (held.join(leaves, "leaf")
            .select("leaf", block("row_blocks").alias("row_block"),
                    every("query_blocks").alias("query_block"), "vector", "ids"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        points, scores, found = [], [], []
        if len(asked) and len(held):
            own, other = (_matrix(x.column("vector"), width) for x in (asked, held))
            ids = held.column("ids").combine_chunks()
            at, ids = ids.offsets.to_numpy() - ids.offsets[0].as_py(), ids.flatten().to_numpy()
            vector_of = np.repeat(np.arange(len(other)), np.diff(at))
            for first in range(0, len(own), 256):
                products = _products(own[first:first + 256], other)
                n = min(k, len(other))
                least = np.partition(products, len(other) - n, axis=1)[:, -n]
                for i, (row, enough) in enumerate(zip(products, least), first):
                    near = np.flatnonzero((row >= enough)[vector_of])
                    score = row[vector_of[near]]
                    best = np.lexsort((ids[near], -score))[:k]
                    points.append(np.full(len(best), i))
                    scores.append(score[best])
                    found.append(ids[near[best]])
        points, scores, found = (np.concatenate([np.zeros(0, np.int64), *x]) for x in
                                 (points, scores, found))
        leaf = held.column("leaf")[0].as_py() if len(held) else None
        return pa.table([asked.column("point").take(pa.array(points)),
                         pa.array([leaf] * len(points), pa.int64()), pa.array(scores),
                         pa.array(found)], names=["point", "leaf", "score", "id"])

    return (queries.groupBy(cell).cogroup(rows.groupBy(cell))
            .applyInArrow(search, "point long, leaf long, score long, id long"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("point").orderBy(F.desc("score"), "id")
    return (found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k))


def largest_products(rows: DataFrame, is_query: Column, k: int, scale: float = 1.0,
                     id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` other rows with the largest products.

    Components are multiplied by ``scale`` and rounded down; scores are inner
    products of these integers.  Returns ``query_id``, ``rank`` (from 1),
    ``id`` and ``score``; equal scores rank by id.  ``id_col`` holds integers.

    A query leaves out its own row only, so a copy of it ranks first.  Rows
    without an id, or whose vector is null, holds a null or non-finite
    component or is longer than 2**30 after scaling, take no part.  Missing
    components of shorter vectors count as 0.  With fewer than ``k`` other rows
    a query gets them all; a table without queries gives an empty result.
    """
    points = materialize(
        rows.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), scale)
                    .alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .where("id is not null and vector is not null"), "vectors")
    # One row more than asked for, since a query's own is among them.
    first = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    held = materialize(points.select("vector", "id").withColumn("place", first).where(F.col("place") <= k + 1)
                       .groupBy("vector").agg(F.collect_list("id").alias("ids")), "distinct-vectors")
    asked = points.where("asks").select("vector").distinct()
    number, width = held.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    leaves = min(LEAVES, -(-number // BLOCK_ROWS)) or 1
    width = max(width or 0, 1)
    sample = held.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(4 * leaves).toArrow()
    tree = Tree(_matrix(sample.column("vector"), width) if number else np.zeros((1, width)), leaves)
    held, (held_sizes, radius) = _deal(held, tree, width, "dealt-vectors")
    asked, (asked_sizes, query_radius) = _deal(asked, tree, width, "dealt-queries")
    sizes = asked_sizes, held_sizes

    own = np.flatnonzero((asked_sizes > 0) & (held_sizes > 0))
    near = materialize(_compare(asked, held, np.stack([own, own], axis=1), sizes, k + 1, width),
                       "near-products")
    near_best = _best(near, k + 1)
    last = near_best.where(F.col("place") == k + 1).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n"), F.min("score").alias("score"))
    worst = np.full(len(sizes[0]), -np.inf)
    for r in last.collect():
        if r["n"] == asked_sizes[r["leaf"]]:
            worst[r["leaf"]] = r["score"]
    pairs = tree.pairs(radius, query_radius, worst)
    far = _compare(asked, held, pairs[pairs[:, 0] != pairs[:, 1]], sizes, k + 1, width)
    best = (_best(near.union(far), k + 1).groupBy("point")
            .agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("best")))
    answers = asked.select("vector", "point").join(best, "point").select("vector", "best")
    queries = points.where("asks").select(F.col("id").alias("query_id"), "vector").join(answers, "vector")
    # The own row: an entry with the query's id and the product of its vector with itself.
    square = F.aggregate(F.transform("vector", lambda x: x * x), F.lit(0).cast("long"), lambda a, b: a + b)
    own = F.filter("best", lambda x: (x["id"] == F.col("query_id")) & (x["score"] == F.col("square")))
    skipped = F.coalesce(F.get(own, F.lit(0))["place"], F.lit(k + 1))
    others = F.filter("best", lambda x: x["place"] != F.col("skipped"))
    return (queries.withColumn("square", square).withColumn("skipped", skipped)
            .select("query_id", F.posexplode(others).alias("at", "found"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("id"),
                    F.col("found.score").alias("score")))
