"""Nearest neighbours by cosine through a forest of random-projection trees.

Trees are fitted on a bounded sample; every vector then goes to one leaf of each
tree.  A query visits leaves of all trees in one order, those first whose
dividing planes it is least beyond, as a shared priority queue would hand them
out.  What the visited leaves hold is ranked by exact cosine.

Leaves and queries meet by (tree, leaf, part).  A leaf with many vectors, for
example copies of one, is dealt over several parts, and each part returns only
its best few, so no task holds a whole leaf and no pairs are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citylens.llm.columns import read_table

RESULT = "query_id long, vec_id long, score double"


@dataclass
class Forest:
    """Dividing planes of complete trees, numbered like a heap: ``normals[tree, node]`` and ``offsets``."""

    normals: np.ndarray
    offsets: np.ndarray

    @property
    def leaves(self) -> int:
        return self.offsets.shape[1] + 1

    def leaf_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree: vectors by trees."""
        out = np.zeros((len(x), len(self.offsets)), np.int64)
        for tree in range(len(self.offsets)):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < self.leaves - 1:
                side = np.einsum("ij,ij->i", x, self.normals[tree][node]) > self.offsets[tree][node]
                node = 2 * node + 1 + side
            out[:, tree] = node - (self.leaves - 1)
        return out

    def visit(self, x: np.ndarray, share: float) -> np.ndarray:
        """For each vector the first ``share`` of all leaves, by how far it is beyond their planes."""
        beyond = np.zeros((len(x), len(self.offsets), 2 * self.leaves - 1))
        for node in range(self.leaves - 1):
            side = x @ self.normals[:, node].T - self.offsets[:, node]
            beyond[:, :, 2 * node + 1] = np.maximum(beyond[:, :, node], side)
            beyond[:, :, 2 * node + 2] = np.maximum(beyond[:, :, node], -side)
        queue = beyond[:, :, self.leaves - 1:].reshape(len(x), -1)
        return np.argsort(queue, axis=1, kind="stable")[:, :max(1, round(share * queue.shape[1]))]


def plant_forest(sample: np.ndarray, trees: int = 4, depth: int = 6, seed: int = 1) -> Forest:
    """A forest over unit vectors: planes lie between two random vectors of a node, at the median of its vectors."""
    rng = np.random.default_rng(seed)
    normals = np.zeros((trees, 2**depth - 1, sample.shape[1]))
    offsets = np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        held = {0: sample}
        for node in range(2**depth - 1):
            own = held.pop(node)
            pair = own[rng.choice(len(own), 2)] if len(own) else np.zeros((2, sample.shape[1]))
            normal = pair[0] - pair[1]
            if not normal.any():
                normal = rng.normal(size=sample.shape[1])
            normals[tree, node] = normal / np.linalg.norm(normal)
            side = own @ normals[tree, node]
            offsets[tree, node] = np.median(side) if len(own) else 0.0
            held[2 * node + 1], held[2 * node + 2] = own[side <= offsets[tree, node]], own[side > offsets[tree, node]]
    return Forest(normals, offsets)


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, and one that is not 0."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, max_sample: int = 10_000, trees: int = 4, depth: int = 6,
            share: float = 0.3, part_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``, and ``is_query`` picks the queries.
    ``score`` is the cosine; ties go to the smaller ``vec_id``.  NULL, zero and not
    finite vectors and rows without an id take no part, and vectors are compared
    with those of their own length.  Of rows that share an id one is kept.

    ``max_sample`` bounds the rows that the trees are fitted on.  ``share`` is the
    part of all leaves that a query visits; more finds more.
    """
    rows = (vectors.select("vec_id", "embedding", is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks")))
    rows = rows.withColumn("size", F.size("embedding")).checkpoint()
    found = None
    for size, n in sorted((r["size"], r["n"]) for r in rows.groupBy("size").agg(F.count("*").alias("n")).collect()):
        own = rows.where(F.col("size") == size)
        picked = own.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= F.lit((1 << 20) * max_sample / n)).limit(2 * max_sample)
        sample = _unit(picked.select("embedding").toPandas()["embedding"]) if n > 0 else np.zeros((0, size))
        small = n <= 50 * k
        forest = plant_forest(sample, trees, 0 if small else depth)
        part = _search(own, forest, k, 1.0 if small else share, part_rows)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_set(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "b"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.s")).alias("score")))


def _search(rows: DataFrame, forest: Forest, k: int, share: float, part_rows: int) -> DataFrame:
    """The best ``k`` of each visited part of a leaf for each query."""
    shared = rows.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def leaves(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        f = shared.value
        for b in batches:
            yield pd.Series(list(f.leaf_of(_unit(b)) + np.arange(len(f.offsets)) * f.leaves), dtype=object)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def visits(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for b in batches:
            x = _unit(b)
            yield pd.Series([v for i in range(0, len(x), 1000) for v in shared.value.visit(x[i:i + 1000], share)], dtype=object)

    def best(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(stored) and len(asked):
            stored = stored.sort_values("vec_id")
            ids, x = stored["vec_id"].to_numpy(), _unit(stored["embedding"])
            for i in range(0, len(asked), 500):
                block = asked.iloc[i:i + 500]
                queries = block["vec_id"].to_numpy()
                score = _unit(block["embedding"]) @ x.T
                score[queries[:, None] == ids] = -np.inf
                # All that reach the k-th best score stay, so that ties can go by id.
                least = np.partition(score, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
                for q, s, low in zip(queries, score, least, strict=True):
                    at = np.flatnonzero((s >= low - 1e-12) & np.isfinite(s))
                    exact = np.round(s[at], 14)
                    at = at[np.lexsort((ids[at], -exact))[:k]]
                    out.append(pd.DataFrame({"query_id": q, "vec_id": ids[at], "score": np.round(s[at], 14)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    placed = rows.select("vec_id", "embedding", "asks", leaves("embedding").alias("leaves")).checkpoint()
    each = placed.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    held = {r["leaf"]: r["n"] for r in each.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    parts = F.element_at(F.array(*[F.lit(-(-held.get(i, 1) // part_rows)) for i in range(forest.leaves * len(forest.offsets))]),
                         (F.col("leaf") + 1).cast("int"))
    stored = each.withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
    asked = (placed.where("asks").select("vec_id", "embedding", F.explode(visits("embedding")).alias("leaf"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))))
    return stored.groupBy("leaf", "part").cogroup(asked.groupBy("leaf", "part")).applyInPandas(best, RESULT)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)
