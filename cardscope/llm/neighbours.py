"""Approximate nearest neighbours by learned partitions.

A neighbour graph over a bounded sample of vectors is cut into balanced parts:
each cut halves a part at the median of its second spectral direction, which
keeps neighbours together.  A small neural classifier then learns which parts
hold a vector's neighbours.  Every vector is indexed under its most probable
part, and a query is compared exactly with all vectors of its several most
probable parts.  Parts are stored as blocks of bounded size, however many
vectors, or copies of one vector, fall into them.

Nearness is the inner product in double precision.  Defined results: vectors
that are NULL, zero, or hold NULL or non-finite components take no part, neither
as queries nor as candidates.  Equal products rank by the smaller id.  A query
is never its own neighbour.  With fewer candidates than asked for, all found are
returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import materialise, read_table

SAMPLE_VECTORS = 4096    # vectors that the partition and the classifier are fitted on
LEVELS = 4               # halvings of the graph, so 2 ** LEVELS parts
GRAPH_NEIGHBOURS = 12
HIDDEN_UNITS = 64
PROBES = 14              # parts that each query is compared with; clustered vectors need far fewer
TOP = 20
BLOCK_VECTORS = 2048     # vectors of a block, which bounds the memory of a comparison
PAIRS = 1 << 18          # products added up at a time


def nearest_in_sample(x: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` nearest other vectors of each vector."""
    products = x @ x.T
    np.fill_diagonal(products, -np.inf)
    return np.argpartition(-products, k - 1, axis=1)[:, :k]


def balanced_parts(near: np.ndarray, levels: int, seed: int = 0) -> np.ndarray:
    """A part for each node of a neighbour graph; all parts have the same size, give or take one."""
    n = len(near)
    links = np.zeros((n, n), np.float32)
    links[np.arange(n)[:, None], near] = 1
    links = np.maximum(links, links.T)
    parts, rng = np.zeros(n, int), np.random.default_rng(seed)
    for _ in range(levels):
        halves = np.zeros(n, int)
        for part in np.unique(parts):
            own = np.nonzero(parts == part)[0]
            inner = links[np.ix_(own, own)]
            degree = np.sqrt(inner.sum(axis=1) + 1)
            inner = (inner + np.eye(len(own), dtype=np.float32)) / degree[:, None] / degree[None, :]
            main, v = degree / np.linalg.norm(degree), rng.normal(size=len(own))
            for _ in range(60):                  # power iteration beside the main direction
                v -= main * (main @ v)
                v = inner @ v + v
                v /= np.linalg.norm(v) or 1
            halves[own[np.argsort(v / degree, kind="stable")[len(own) // 2:]]] = 1
        parts = 2 * parts + halves
    return parts


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that says which parts hold a vector's neighbours."""

    layers: tuple[np.ndarray, ...]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = x / np.linalg.norm(x, axis=1, keepdims=True)
        z = np.maximum(x @ w1 + b1, 0) @ w2 + b2
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_router(x: np.ndarray, levels: int = LEVELS, seed: int = 0, steps: int = 600) -> Router:
    """Partition the sample's neighbour graph and fit the classifier with Adam."""
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = nearest_in_sample(x, min(GRAPH_NEIGHBOURS, len(x) - 1))
    parts = balanced_parts(near, levels, seed)
    wanted = (np.eye(2 ** levels)[parts] + np.eye(2 ** levels)[parts[near]].sum(axis=1)) / (near.shape[1] + 1)
    rng, sizes = np.random.default_rng(seed), (x.shape[1], HIDDEN_UNITS, 2 ** levels)
    w = [rng.normal(size=sizes[:2]) * 2 / np.sqrt(sizes[0]), np.zeros(sizes[1]),
         rng.normal(size=sizes[1:]) / np.sqrt(sizes[1]), np.zeros(sizes[2])]
    m, v = [np.zeros_like(a) for a in w], [np.zeros_like(a) for a in w]
    for step in range(1, steps + 1):
        some = rng.integers(0, len(x), min(len(x), 512))
        hidden = np.maximum(x[some] @ w[0] + w[1], 0)
        z = hidden @ w[2] + w[3]
        e = np.exp(z - z.max(axis=1, keepdims=True))
        miss = (e / e.sum(axis=1, keepdims=True) - wanted[some]) / len(some)
        back = miss @ w[2].T * (hidden > 0)
        for i, g in enumerate((x[some].T @ back, back.sum(axis=0), hidden.T @ miss, miss.sum(axis=0))):
            m[i] += 0.1 * (g - m[i])
            v[i] += 0.001 * (g * g - v[i])
            w[i] -= 0.01 * (m[i] / (1 - 0.9 ** step)) / (np.sqrt(v[i] / (1 - 0.999 ** step)) + 1e-8)
    return Router(tuple(w))


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    nonzero = F.exists(vector, lambda x: x != 0)
    return vectors.where(finite & nonzero).select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _routed(usable: DataFrame, router: Router, probes: int) -> DataFrame:
    """Each vector with its ``probes`` most probable parts, one row for each."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best = np.argsort(-router.probabilities(_matrix(batch.column(1))), axis=1)[:, :probes]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best.tolist(), pa.list_(pa.int32()))],
                                                 names=["id", "vector", "parts"])

    return (usable.mapInArrow(each, "id bigint, vector array<double>, parts array<int>")
            .select("id", "vector", F.explode("parts").alias("part")))


def _blocks(routed: DataFrame) -> DataFrame:
    """Vectors of a part gathered into blocks of about BLOCK_VECTORS; there are few parts to count."""
    slices = routed.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("slices"))
    return (routed.join(F.broadcast(slices), "part")
            .groupBy("part", F.pmod(F.xxhash64("id"), "slices").alias("slice"))
            .agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("vector")).alias("values")))


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each query and its ``top`` best other vectors, and their products; ties go to smaller ids.

    A matrix product may round equal vectors differently.  It only selects what can
    be among the best; those products are added up again in the order of the components.
    """
    rough = queries @ vectors.T
    own = query_ids[:, None] == ids[None, :]
    rough[own] = -np.inf
    last = np.partition(rough, -top, axis=1)[:, -top] if len(ids) > top else np.full(len(queries), -np.inf)
    error = (4 * vectors.shape[1] * np.finfo(float).eps * np.linalg.norm(queries, axis=1)
             * np.linalg.norm(vectors, axis=1).max(initial=0))
    i, j = np.nonzero(~(rough < (last - error)[:, None]) & ~own)
    scores = np.zeros(len(i))
    for start in range(0, len(i), PAIRS):
        some = slice(start, start + PAIRS)
        for q, v in zip(queries.T, vectors.T):
            scores[some] += q[i[some]] * v[j[some]]
    order = np.lexsort((ids[j], -scores, i))
    i, j, scores = i[order], j[order], scores[order]
    kept = np.arange(len(i)) - np.searchsorted(i, i) < top
    return i[kept], j[kept], scores[kept]


def nearest(vectors: DataFrame, queries: DataFrame, top: int = TOP, probes: int = PROBES,
            id_col: str = "vec_id", vector_col: str = "embedding",
            sample_vectors: int = SAMPLE_VECTORS, levels: int = LEVELS) -> DataFrame:
    """The ``top`` nearest ``vectors`` found for each of ``queries``: ``query_id``, ``rank``, ``id``, ``score``."""
    usable = materialise(usable_vectors(vectors, id_col, vector_col))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(sample_vectors).select("vector").toArrow()
    x = _matrix(sample.column(0).combine_chunks()) if sample.num_rows else np.ones((2, 1))
    levels = min(levels, int(np.log2(len(x))))
    router = fit_router(x if len(x) > 1 else np.repeat(x, 2, axis=0), levels)
    index = _blocks(_routed(usable, router, 1))
    asked = _blocks(_routed(usable_vectors(queries, id_col, vector_col), router, probes))
    pairs = asked.select("part", F.col("ids").alias("q"), F.col("values").alias("qv")).join(index, "part").select(
        "q", "qv", "ids", "values")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                q, qv, ids, values = (c[row].values.to_numpy(zero_copy_only=False) for c in batch.columns)
                i, j, scores = best_products(q, qv.reshape(len(q), -1), ids, values.reshape(len(ids), -1), top)
                yield pa.RecordBatch.from_arrays([pa.array(q[i]), pa.array(ids[j]), pa.array(scores)],
                                                 names=["query_id", "id", "score"])

    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (pairs.mapInArrow(each, "query_id bigint, id bigint, score double").distinct()
            .withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= top)
            .select("query_id", "rank", "id", "score"))


def neighbour_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest stored vectors of every twentieth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.withColumnRenamed("id", "vec_id").select("query_id", "rank", "vec_id", "score")
