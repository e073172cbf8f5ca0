"""Recall against brute force, and exact products and ranks."""

from __future__ import annotations

import numpy as np

from cardscope.llm import neighbours


def test_recall_on_stored_vectors(spark, data_folder, odd_dir):
    for folder in (data_folder("sf0.1"), odd_dir):
        rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
        rows = [(i, v) for i, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)]
        ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
        found: dict = {}
        for r in neighbours.neighbour_report(spark, folder).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
        asked = [i for i in ids if i % 20 == 0]
        assert sorted(found) == sorted(asked)
        hits = 0
        for q in asked:
            scores = x @ x[ids == q][0]
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:20]
            mine = found[q]
            assert [r for r, _, _ in mine] == list(range(1, 21))
            assert all(abs(scores[ids == v][0] - s) < 1e-12 for _, v, s in mine)
            assert mine == sorted(mine, key=lambda m: (-m[2], m[1]))
            hits += len({ids[j] for j in order} & {v for _, v, _ in mine})
        assert hits / (20 * len(asked)) > 0.9


def test_odd_vectors_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [0.5, 1.0]), (20, [2.0, 1.0]), (40, None),
            (60, [0.0, 0.0]), (80, [nan, 1.0]), (100, [float("inf"), 1.0]), (120, [None, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "'x' AS id", "1 AS part")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), probes=4, levels=1).collect()
    assert sorted((r.query_id, r["rank"], r.id) for r in found) == [
        (0, 1, 20), (0, 2, 1), (0, 3, 2), (0, 4, 3), (20, 1, 0), (20, 2, 1), (20, 3, 2), (20, 4, 3)]
    assert neighbours.nearest(vectors.limit(0), vectors.limit(0)).count() == 0
    assert neighbours.nearest(vectors.limit(1), vectors.limit(1)).count() == 0


def test_parts_are_balanced():
    rng = np.random.default_rng(1)
    parts = neighbours.balanced_parts(neighbours.nearest_in_sample(rng.normal(size=(1003, 8)), 10), 3)
    assert np.ptp(np.bincount(parts)) <= 3


def test_equal_vectors_rank_by_id(spark):
    rng = np.random.default_rng(3)
    hot, others = rng.normal(size=48), rng.normal(size=(300, 48))
    rows = [(i, (hot if i % 4 else others[i // 4]).tolist()) for i in range(1200)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found: dict = {}
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 21 = 0"), probes=4, levels=2).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.id))
    assert len(found) == 58 and all(len(f) == 20 and f == sorted(f) for f in found.values())
    copies = [i for i in range(1200) if i % 4]
    for q in (q for q in found if q % 4):
        assert [i for _, i in found[q]] == [i for i in copies if i != q][:20]
