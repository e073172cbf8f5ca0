"""Repeated and similar lines against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from cardscope.llm import lines
from cardscope.llm.words import words_of


def _plain(rows: list[tuple]) -> dict:
    all_lines = [((i, n), frozenset(words_of(line.encode()))) for i, t in rows for n, line in enumerate((t or "").split("\n"))]
    near = lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    sets = {s for _, s in all_lines if s}
    links = {s: sum(near(s, o) for o in sets) - 1 for s in sets}
    out = {i: [0, []] for i, _ in rows}
    for place, s in all_lines:
        if s:
            out[place[0]][0] += links[s]
            if any(near(s, o) for p, o in all_lines if o and p < place):
                out[place[0]][1].append(place[1])
    return {i: (n, removed) for i, (n, removed) in out.items()}


def _rows() -> list[tuple]:
    rng = random.Random(2)
    common, rare = [f"c{i}" for i in range(12)], [f"r{i}" for i in range(4000)]
    base = [[rng.choice(rare if rng.random() < 0.5 else common) for _ in range(rng.randrange(1, 30))] for _ in range(60)]
    def changed(words):
        words = list(words)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(common + rare)
        return rng.choice([" ", ", "]).join(words)
    rows = [(i, "\n".join(changed(rng.choice(base)) for _ in range(rng.randrange(1, 8)))) for i in range(80)]
    return rows + [(100, None), (101, ""), (102, "\n\n ... \n"), (103, "c0 c1\nC1, c0!\nc0 c1 c2")]


def test_lines_match_all_pairs(spark):
    rows = _rows()
    found = {r.doc: (r.n_links, r.removed) for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    expected = _plain(rows)
    assert {i: found.get(i, (0, [])) for i, _ in rows} == expected
    assert sum(len(r) for _, r in expected.values()) > 50


def test_parts_and_small_tiles_find_the_same_lines(spark, monkeypatch):
    line_sets = lines.line_sets
    monkeypatch.setattr(lines, "line_sets", lambda *a: line_sets(*a).withColumn("rare", F.lit(0)))   # any word may need more tiles
    monkeypatch.setattr(lines, "TILE_SETS", 6)
    monkeypatch.setattr(lines, "PART_SETS", 100)
    rng = random.Random(5)
    rows = _rows() + [(200 + i, " ".join(f"w{k}" for k in range(90) if k != i and rng.random() > 0.05)) for i in range(20)]
    found = {r.doc: (r.n_links, r.removed) for r in lines.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found.get(i, (0, [])) for i, _ in rows} == _plain(rows)


def test_only_sets_of_similar_size_are_paired():
    sizes = np.array([10, 20, 40, 11, 80, 160])
    tile = pa.array([[{"set_name": k} for k in range(len(sizes))]], pa.list_(pa.struct([("set_name", pa.int64())])))
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([True]), tile, tile], names=["word", "same", "a", "b"])
    pairs = [(i, j) for _, a, b in lines._index_pairs(batch, sizes, np.zeros(6, int), sizes, (4, 5)) for i, j in zip(a.tolist(), b.tolist())]
    assert pairs == [(0, 3)]


def test_text_without_repeated_lines(spark):
    rows = [(2, "same line here\nown words", "a"), (1, "Same line, here!", "b"), (3, None, "c"), (None, "own words\nx", "d"),
            (4, "plain", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns
    assert {r.removed: r.text for r in out.collect()} == {
        "a": "own words", "b": "Same line, here!", "c": None, "d": "x", "e": "plain"}
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0


def test_rows_without_an_id_keep_their_own_lines(spark, tmp_path):
    rows = [(1, "shared words here", "a"), (None, "first own line\nshared words here", "b"),
            (None, "second own text\nquite another thing", "c"), (None, "twice the same\n", "d"), (None, "twice the same\n", "d"),
            (7, "some seventh\nshared words here", "e"), (7, "other seventh\nunlike all else", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string")
    out = sorted((r.name, r.text) for r in lines.without_repeated_lines(docs).collect())
    assert out == [("a", "shared words here"), ("b", "first own line"), ("c", rows[2][1]), ("d", ""), ("d", "twice the same\n"),
                   ("e", "some seventh"), ("f", rows[6][1])]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = lines.line_report(spark, str(tmp_path)).collect()
    assert len(found) == 7 and sorted(r.n_removed for r in found) == [0, 0, 0, 0, 1, 1, 1]


def test_report_covers_stored_documents(spark, odd_dir):
    found = lines.line_report(spark, odd_dir)
    stored = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()}
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == set(stored)
    assert all(rows[i].n_lines == (t or "").count("\n") + 1 for i, t in stored.items())


def test_long_texts_are_cut_between_lines(monkeypatch):
    monkeypatch.setattr(lines, "CHUNK", 10)
    texts = [b"one two three four five\nsix\n\nseven eight\nnine\n", b"", b"\n" * 25, b"short"]
    found = {}
    for text, rows, numbers, before in lines._chunks(texts):
        starts = list(before) + [text.count(b"\n") + 1]
        for row, number, a, b in zip(rows, numbers, starts, starts[1:]):
            found.update({(row, number + k): line for k, line in enumerate(text.split(b"\n")[a:b])})
    assert found == {(i, n): line for i, t in enumerate(texts) for n, line in enumerate(t.split(b"\n"))}
