"""Exact copies and near copies, on small rows and against brute force."""

from __future__ import annotations

import duckdb
import numpy as np
import xxhash
from pyspark.sql import functions as F

from cardscope.llm import components, exact_dedup, simhash

DOCS = "doc_id bigint, text string, digest string"


def test_exact_copies_match_sql(spark, small_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{small_dir}/documents.parquet')")
    expected = sorted(con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall())
    assert sorted(map(tuple, exact_dedup.exact_copy_report(spark, small_dir).collect())) == expected


def test_exact_copies_of_odd_rows(spark):
    rows = [(i, "hot", "x") for i in range(50)] + [
        (60, None, "x"), (61, "", None), (62, " ", None), (63, "a\x00b", None), (63, "a\x00b", None),
        (None, "solo", None), (None, "hot", None), (64, "long " * 50_000, None)]
    docs = spark.createDataFrame(rows, DOCS)
    for share in (0.2, 0.001):          # "hot" by broadcast only, and everything by broadcast
        found = {(r.id, bytes(r.digest)): r for r in exact_dedup.exact_copies(docs, heavy_share=share).collect()}
        by_id = {k[0]: r for k, r in found.items()}
        assert (by_id[3].keep_id, by_id[3].group_size, by_id[3].kept) == (49, 51, False)
        assert by_id[49].kept and by_id[60].keep_id == 61 and by_id[62].group_size == 1
        kept = exact_dedup.drop_exact_copies(docs, heavy_share=share)
        assert kept.columns == docs.columns
        assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 49, 61, 62, 63, 64]


def test_exact_copies_of_nothing(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_copies(docs).count() == 0
    assert exact_dedup.drop_exact_copies(docs).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)]
    links += [(7, 7), (3, 2), (None, 5), (200, 150), (150, 201), (200, 150)]
    roots = {r.node: r.root for r in components.component_roots(
        spark.createDataFrame(links, "x bigint, y bigint")).collect()}
    expected = {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {200: 150, 201: 150}
    assert roots == expected


def _plain_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text)
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components_match_brute_force(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        texts = [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]
        prints = np.array([_plain_fingerprint(t) for _, t in texts], np.uint64)
        ids = np.array([i for i, _ in texts])
        component = ids.copy()
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2
        while True:
            new = np.where(near, component[None, :], ids.max()).min(axis=1)
            if (new == component).all():
                break
            component = new
        expected = sorted(zip(ids.tolist(), [f"{p:016x}" for p in prints.tolist()], component.tolist()))
        assert sorted(map(tuple, simhash.near_duplicate_report(spark, folder).collect())) == expected


def test_near_duplicates_at_every_bit_distance(spark):
    """Pairs that differ in chosen bits: linked up to the radius, whichever words the bits fall in."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    flips = [rng.choice(64, size=k % 4, replace=False) for k in range(60)]
    other = np.array([b ^ np.uint64(sum(1 << int(i) for i in f)) for b, f in zip(base, flips)], np.uint64)
    rows = [(int(p.view(np.int64)), i) for i, p in enumerate(np.concatenate([base, other]))]
    distinct = spark.createDataFrame(rows, "fingerprint bigint, first_id bigint")
    distinct = distinct.groupBy("fingerprint").agg(F.min("first_id").alias("first_id"))
    found = {tuple(sorted(r)) for r in simhash._links(distinct, 2).collect()}
    assert found == {(i, 60 + i) for i in range(60) if i % 4 in (1, 2)}


def test_near_duplicates_of_odd_rows(spark):
    text = "one two three four five six seven eight nine ten " * 30
    rows = [(5, None, ""), (4, " \n", ""), (9, text, ""), (8, text.upper(), ""), (8, text, ""),
            (None, text, ""), (7, "word", "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    found = {(r.id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {(5, 4), (4, 4), (9, 8), (8, 8), (None, 8), (7, 7)}
    assert sorted(r.doc_id or -1 for r in simhash.drop_near_duplicates(docs).collect()) == [4, 7, 8]
    rows = [(None, text, "a"), (None, text + "end", "b"), (None, "other", "c"), (3, "same", "d"), (3, "same", "d")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, docs.schema)).collect()
    assert sorted(r.fingerprint.replace("b", "a") for r in kept) == ["a", "c", "d"]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
