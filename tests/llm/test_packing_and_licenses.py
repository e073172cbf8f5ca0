"""Packing keeps every token; licence notices are found with and without errors."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from cardscope.llm import licenses, packing


def test_packing_keeps_every_token(spark, odd_dir):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = [(-1, None, "x"), (-2, "", "x"), (-3, "don't STOP now  \x1fÀÉ é İ ΣΑΣ <|endoftext|> a1b2 ''s !!. 'll", "x"),
            (-4, "word " * 9000, "x"), (-4, "word " * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string").unionByName(
        spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text"), allowMissingColumns=True)
    expected = sorted((r.doc_id, at // 4096, at, zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes()))
                      for r in docs.collect()
                      for ids in [tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]]
                      for at in range(0, len(ids), 4096))
    placed = packing.packed_documents(docs).toPandas()
    assert sorted(zip(placed.doc_id, placed.piece, placed.start, placed.ids_crc32)) == expected
    placed = placed.sort_values(["sequence_id", "offset"])
    ends = placed.groupby("sequence_id").length.cumsum()
    assert (placed.offset == ends - placed.length).all() and ends.max() <= 4096
    fewest = -(-placed.length.sum() // 4096)
    assert placed.sequence_id.nunique() <= 1.02 * fewest + 1


def test_packed_sequences_hold_the_ids_in_order(spark):
    docs = spark.createDataFrame([(i, "to be or not " * (i % 40)) for i in range(200)], "doc_id long, text string")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    seen = 0
    for r in packing.packed_sequences(docs, sequence_tokens=256).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) <= 256
        for d in r.documents:
            whole = tokenizer.encode("to be or not " * (d.doc_id % 40), add_special_tokens=False).ids + [1]
            assert ids[d.offset:d.offset + d.length].tolist() == whole
            seen += 1
    assert seen == 200


def test_packing_plan_near_the_bound():
    rng = np.random.default_rng(3)
    for most in (1, 50, 4000):
        lengths = np.sort(rng.choice(np.arange(1, 4097), 600, replace=False))
        counts = rng.integers(1, most + 1, 600)
        plan = packing.packing_plan(lengths, counts, 4096)
        used = (plan.sequence + (plan["beyond"] - plan["first"]) // plan["repeats"]).max()
        # Pieces above half the length can never share a sequence.
        bound = max(-(-(lengths * counts).sum() // 4096), counts[lengths > 2048].sum())
        assert used <= 1.02 * bound + 2


def test_program_covers_every_piece():
    rng = np.random.default_rng(5)
    for pieces in (rng.lognormal(6, 1, 3000), rng.normal(1500, 300, 3000), np.full(9, 7.0)):
        lengths, counts = np.unique(np.clip(pieces, 1, 4096).astype(int), return_counts=True)
        covered = np.zeros_like(counts)
        for chosen, uses in packing.cover_histogram(lengths, counts, 4096):
            assert sum(m * lengths[k] for k, m in chosen.items()) <= 4096
            for k, m in chosen.items():
                covered[k] += m * uses
        assert (covered == counts).all()


def test_packing_of_nothing(spark):
    assert packing.packed_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def _plain_report(text: str | None) -> tuple:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_license_phrases_match_brute_force(spark, odd_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = licenses.license_report(spark, odd_dir).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == _plain_report(texts[r.doc_id])
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1


def test_license_notices_with_errors(spark):
    rows = [(1, "x Permision is hereby granted, fre of charge,\n to any persons obtaining a copy y"),
            (2, "MIT License MIT licenSe; general public license"), (3, None), (4, " ... "),
            (5, "permission is granted to park here free of charge"), (6, "licensed under CC-BY-NC 4.0."),
            (7, "Lizensed under the Apatche Licence, version 2.0"), (8, "a " * 100_000 + "mit license")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "'a' AS matches")
    found = {r.id: r for r in licenses.license_matches(docs).collect()}
    one = found[1].matches[0]
    assert (one.label, one.exact, one.first_word, one.last_word, one.errors) == ("mit", False, 1, 13, 3)
    assert [(m.label, m.first_word) for m in found[2].matches] == [("mit", 0), ("mit", 2), ("gpl", 4)]
    assert [found[i].n_words for i in (3, 4)] == [0, 0]
    assert not found[3].matches and not found[5].matches
    assert {m.label for m in found[6].matches} == {"cc-by-nc"}
    assert {m.label for m in found[7].matches} == {"apache"}
    assert found[8].matches[0].first_word == 100_000


def test_adjacent_notices_and_long_texts_full_of_phrases(spark):
    notice = "licensed under the apache license version 2 0 "
    docs = spark.createDataFrame([(1, notice.replace("apache", "apche") + notice)], "doc_id bigint, text string")
    spans = [(m.first_word, m.last_word, m.errors) for m in licenses.license_matches(docs).first().matches if not m.exact]
    assert spans == [(0, 7, 1), (8, 15, 0)]
    joined = b" " + b"mit license or " * 300_000        # 4.5 MB; counting from the start each time would take hours
    assert licenses.phrase_places(joined, b" mit license ") == list(range(0, 900_000, 3))
