"""Benchmark passages, spelling variants and ranked search against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from cardscope.llm import contamination, ranking, spelling
from cardscope.llm.words import words_of

WORDS = ["The", "sun", "ist", "Über", "rot", "4", "x-ray", "naïve", "café", "o'clock", "blue", "tree"]


def _text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", ".\n"]) for _ in range(n))


def _items(rng: random.Random) -> list[tuple]:
    return [(i, _text(rng, n)) for i, n in enumerate([30, 14, 10, 9, 3, 1])] + [(6, None), (7, " ... "), (1, _text(rng, 12))]


def _hits(words: list[bytes], items: list[tuple]) -> tuple[list[int], set]:
    hit, found = set(), set()
    for item, text in items:
        own = words_of((text or "").encode())
        size = min(len(own), 10)
        windows = {tuple(own[k:k + size]) for k in range(len(own) - size + 1)} if own else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k:k + size]) in windows:
                hit |= set(range(k, k + size))
                found.add(str(item))
    return sorted(hit), found


def test_contamination_matches_a_plain_search(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    items = _items(rng)
    passages = [t for _, t in items if t and len(words_of(t.encode())) > 3]
    docs = [(i, _text(rng, rng.randrange(40)) + rng.choice(["", *passages]).upper() + _text(rng, rng.randrange(30)) + rng.choice(passages))
            for i in range(40)] + [(40, None), (41, ""), (42, "...!"), (40, None), (None, passages[0]), (None, "no hit"), (3, passages[1])]
    docs += [docs[0], (99, " ".join(docs[k][1] for k in range(30)))]
    items = [i for i in items if i[0] not in (4, 5)] + [(4, "x-ray naïve sun café"), (None, "Tree tree tree")]
    monkeypatch.setattr(contamination, "PART_WORDS", 17)
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = []
    for doc, text in docs:
        words = words_of((text or "").encode())
        hit, found = _hits(words, items)
        found.discard("None")
        expected.append((doc or -1, len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)))
    got = contamination.contamination_report(spark, str(tmp_path)).collect()
    assert sorted((-1 if r[0] is None else r[0] or -1, *r[1:6]) for r in got) == sorted(expected)
    assert 10 < sum(e[5] for e in expected) < len(expected)
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", 0)
    again = contamination.contamination_report(spark, str(tmp_path)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_contaminated_spans_and_documents_go(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    rows = [(1, f"Keep this, {passage.upper()}! And this.", "a"), (2, "clean text", "b"), (None, f"{passage} x {passage}", "c"), (3, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    out = contamination.without_contaminated_spans(docs, benchmark)
    assert out.columns == docs.columns
    assert {r.spans: r.text for r in out.collect()} == {"a": "Keep this! And this.", "b": "clean text", "c": " x", "d": None}
    assert {r.spans for r in contamination.without_contaminated_documents(docs, benchmark).collect()} == {"b", "d"}
    assert contamination.without_contaminated_documents(docs, benchmark.limit(0)).count() == 4
    assert contamination.without_contaminated_spans(docs.limit(0), benchmark).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_variants_match_all_pairs(spark):
    rng = random.Random(5)
    base = ["station", "façades", "running", "straßen", "kitchen", "élégant", "chicken"]
    letters = "abcdeéß"

    def misspelt(word: str) -> str:
        for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 2])):
            k = rng.randrange(len(word) + 1)
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + rng.choice(letters) + word[k:], word[:k] + rng.choice(letters) + word[k + 1:]])
        return word

    rows = [(i, " ".join(rng.choice([str.upper, str])(misspelt(rng.choices(base, [9, 5, 5, 2, 2, 1, 1])[0])) for _ in range(40)) + "-7 ")
            for i in range(150)] + [(None, None), (1, ""), (2, "123 ,"), (3, "kitchen " * 30)]
    counts = Counter()
    for _, text in rows:
        run = ""
        for c in (text or "") + " ":
            c = c.lower() if c.isascii() else c
            if "a" <= c <= "z" or "À" <= c <= "ÿ":
                run += c
            else:
                counts[run] += 1
                run = ""
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-words[o], o) for o in words if _one_edit(w, o)) for w in words}
    form = {w: o[0][1] if o and -o[0][0] >= 5 * words[w] else None for w, o in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {w: (form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    docs = spark.createDataFrame(rows, "word long, text string")
    assert {r.word: tuple(r)[1:] for r in spelling.variant_groups(docs).collect()} == expected
    assert sum(f is not None for f in form.values()) > 20
    assert spelling.variant_groups(docs.limit(0)).count() == 0


def test_variants_form_chains(spark):
    text = "abcdefg " * 700 + "abcdefgh " * 130 + "abcdefghi " * 25 + "abcdefghij " * 5
    found = {r.word: (r.form, r.root) for r in spelling.variant_groups(spark.createDataFrame([(text,)], "text string")).collect()}
    assert found == {"abcdefg": (None, "abcdefg"), "abcdefgh": ("abcdefg", "abcdefg"), "abcdefghi": ("abcdefgh", "abcdefg"),
                     "abcdefghij": ("abcdefghi", "abcdefg")}


def _ranked(docs: list[tuple], items: dict, top: int) -> dict:
    held = [(i, Counter(words_of((t or "").encode()))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(w for _, c in held for w in c)
    out = {}
    for item, words in items.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in words if c[w])
            if score:
                scores.append((-score, i is None, i))
        out[item] = [(k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top])]
    return {i: r for i, r in out.items() if r}


@pytest.mark.parametrize("size", ["small", "usual"])
def test_search_matches_exhaustive_scoring(spark, monkeypatch, size):
    if size == "small":          # many segments, strides and blocks
        for name, value in (("BLOCK", 4), ("STRIDE", 16), ("SEGMENT_BYTES", 40_000), ("PIECE", 50), ("QUERIES", 3)):
            monkeypatch.setattr(ranking, name, value)
    rng = random.Random(7)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(300)]
    draw = lambda n: " ".join(vocabulary[min(int(rng.paretovariate(0.5)) - 1, 299)] for _ in range(n))
    docs = [(i, draw(rng.randrange(1, 80))) for i in range(500)]
    docs += [(i + 500, docs[i][1]) for i in range(40)] + [(600, None), (601, " . "), (7, docs[3][1]), (None, docs[4][1]), (602, draw(3000))]
    rng.shuffle(docs)
    items = [(i, draw(rng.randrange(1, 25))) for i in range(12)] + [(12, None), (13, "!"), (14, "unknown"), (3, "w250 w251 W250"), (15, docs[9][1])]
    terms: dict[int, set] = {}
    for i, text in items:
        terms.setdefault(i, set()).update(words_of((text or "").encode()))
    index, n_docs = ranking.build_index(spark.createDataFrame(docs, "doc_id long, text string").repartition(3))
    found: dict[int, list] = {}
    for r in ranking.search(index, n_docs, spark.createDataFrame(items, "item_id long, text string")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.id, r.score))
    assert {i: sorted(r) for i, r in found.items()} == _ranked(docs, terms, 10)


def test_search_of_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    for d, q in ((docs.limit(0), items), (docs, items.limit(0))):
        index, n_docs = ranking.build_index(d)
        assert ranking.search(index, n_docs, q).count() == 0
