"""Repeated passages against a brute-force search of every window."""

from __future__ import annotations

import hashlib
import random

from cardscope.llm import repeats


def _plain(rows: list[tuple]) -> list[tuple]:
    """(id, bytes, removed, spans, digest of the rest), by a dictionary of all windows."""
    first: dict[bytes, int] = {}
    texts = [(i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for s in range(len(t) - 49 if i is not None else 0):
            w = t[s:s + 50]
            first[w] = min(i, first.get(w, i))
    out = []
    for i, t in texts:
        gone = bytearray(len(t))
        for s in range(len(t) - 49 if i is not None else 0):
            if first[t[s:s + 50]] < i:
                gone[s:s + 50] = b"\x01" * 50
        spans = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def _found(spark, rows, schema="doc_id bigint, text string") -> list[tuple]:
    docs = spark.createDataFrame(rows, schema).selectExpr("*", "1 AS doc", "2 AS runs").repartition(3)
    return sorted(((r.doc, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256)
                   for r in repeats.without_repeats(docs).collect()), key=str)


def test_stored_documents_match_brute_force(spark, data_folder):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet").collect()]
    found = repeats.repeat_report(spark, data_folder("sf0.001")).collect()
    assert sorted(map(tuple, found), key=str) == _plain(rows)


def test_passages_of_every_length_near_the_window(spark):
    rng = random.Random(4)
    text = lambda n, letters="abcdefgh é": "".join(rng.choice(letters) for _ in range(n))
    shared = [text(n) for n in range(40, 120, 4)]
    rows = [(i, text(rng.randrange(90)) + rng.choice(shared) + text(rng.randrange(90)) + rng.choice(shared))
            for i in range(150)]
    rows += [(200 + i, text(rng.randrange(40, 300), "ab")) for i in range(20)]
    rows += [(300, "a" * 400), (301, "a" * 130), (302, "xy" * 200), (303, "y" + "xy" * 60), (304, None), (305, ""),
             (306, "b" * 49), (306, "b" * 49), (307, text(3000)), (None, "a" * 90), (299, "a" * 60)]
    assert _found(spark, rows) == _plain(rows)


def test_long_texts_are_cut_into_overlapping_chunks(spark, monkeypatch):
    rng = random.Random(9)
    long = "".join(rng.choice("abcdefghij") for _ in range(5000))
    rows = [(1, long), (2, "zz" + long[700:4100] + "q"), (3, long[:60] + "--" + long[-70:])]
    monkeypatch.setattr(repeats, "CHUNK", 1000)
    texts = [(i, t.encode()) for i, t in rows]
    runs = [repeats.text_runs(*c) for c in repeats._chunks(*map(list, zip(*texts)))]
    covered = {(d, s + k) for r in runs for d, s, n in zip(r["doc"], r["start"], r["windows"]) for k in range(n)}
    assert covered == {(i, s) for i, t in texts for s in range(len(t) - 49)}
    assert _found(spark, rows) == _plain(rows)


def test_no_documents(spark):
    assert _found(spark, []) == []
