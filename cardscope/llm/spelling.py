"""Grouping of spelling variants: words one edit away from a much more frequent one.

Comparing all words by their spelling is quadratic, so words are first reduced:
each letter becomes one of a few symbols.  Words one edit apart have reduced
forms that are equal or one edit apart.  For every distinct reduced form all
strings within one edit are generated and joined with the reduced vocabulary,
and the words behind the forms that meet are compared as they are.

The number of symbols grows with the vocabulary, so that a reduced form stands
for about one word at any size.  A word's form is its most frequent near word if
that is ``DOMINANCE`` times as frequent, and following forms leads to its root.

Defined results: NULL and wordless texts add nothing.  Words are runs of Latin
letters (A-Z, a-z, U+00C0 to U+00FF); only A-Z are lower-cased.  Repeated rows
count as often as they occur.  Ties in frequency go to the smallest word in
code-point order.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.llm.corpus import stored

LEAST_LETTERS = 6
LEAST_COUNT = 5
DOMINANCE = 5            # how many times as frequent a form is
HELD_WORDS = 300_000     # distinct words that a task counts before it passes them on

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts; added up inside each task before the shuffle."""
    run = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())],
                                                  names=["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(run.findall((text.as_py() or b"").lower().decode()))     # bytes: only A-Z change
                if len(counts) > HELD_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    return (docs.select(F.col(text_col).cast("binary")).mapInArrow(each, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def within_one_edit(form: str, symbols: str) -> set[str]:
    """All strings over ``symbols`` that differ from ``form`` by one edit at most."""
    cuts = [(form[:k], form[k:]) for k in range(len(form) + 1)]
    return ({form} | {a + b[1:] for a, b in cuts if b} | {a + s + b[1:] for a, b in cuts if b for s in symbols}
            | {a + s + b for a, b in cuts for s in symbols})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word``, ``n``) one edit apart, in both directions: ``word``, ``near``, ``near_n``."""
    symbols = "".join(chr(ord("0") + k) for k in range(max(3, round(words.count() ** (1 / 8)))))
    reduced = words.withColumn("form", F.translate("word", LETTERS, "".join(symbols[ord(c) % len(symbols)] for c in LETTERS)))
    forms = reduced.select("form").distinct()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.column(0).slice(at, 1000).to_pylist()
                around = [[s for s in within_one_edit(form, symbols) if s >= form] for form in some]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(around, pa.list_(pa.string()))], names=["form", "around"])

    # Each pair of forms is found from its smaller one.
    met = (forms.mapInArrow(each, "form string, around array<string>").select("form", F.explode("around").alias("other"))
           .join(forms.withColumnRenamed("form", "other"), "other"))
    a, b = (reduced.select(F.col("form").alias(form), F.col("word").alias(x), F.col("n").alias(f"{x}_n"))
            for form, x in (("form", "x"), ("other", "y")))
    pairs = (met.join(a, "form").join(b, "other").where((F.levenshtein("x", "y", 1) == 1)
                                                        & ((F.col("form") != F.col("other")) | (F.col("x") < F.col("y")))))
    both = F.array(F.struct(F.col("x").alias("word"), F.col("y").alias("near"), F.col("y_n").alias("near_n")),
                   F.struct(F.col("y").alias("word"), F.col("x").alias("near"), F.col("x_n").alias("near_n")))
    return pairs.select(F.inline(both))


def variant_groups(docs: DataFrame, text_col: str = "text", least_letters: int = LEAST_LETTERS,
                   least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word that is long and frequent enough."""
    words = stored(count_words(docs, text_col, least_letters, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    found = words.join(near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best), "word", "left")
    taken = -F.col("best.order") >= dominance * F.col("n")
    formed = stored(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(taken, F.col("best.near")).alias("form"),
                                 F.when(taken, -F.col("best.order")).alias("form_n")))
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Frequencies grow by the dominance with each step, which bounds a chain; a join doubles the steps taken.
    most = formed.agg(F.max("n")).first()[0] or least_count
    steps = math.log(max(most / least_count, 1)) / math.log(dominance)
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
