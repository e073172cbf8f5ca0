"""Held-out accuracy of the toxicity grades, and mixtures that meet their targets."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cardscope.llm import mixing, toxicity


def test_toxicity_on_held_out_documents(spark, data_folder):
    docs = spark.read.parquet(f"{data_folder('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_folder('sf0.1')}/labels.parquet")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit("test")), F.lit(4)) == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    found = toxicity.toxicity(docs, model).join(labels.where(held_out), F.col("id") == F.col("doc_id")).toPandas()
    rejected, toxic = found.expected_severity >= toxicity.TOXIC_SEVERITY, found.toxic == 1
    assert rejected[toxic].mean() > 0.85
    assert rejected[~toxic].mean() < 0.03
    assert (np.diff(model.thresholds) >= 0).all()


def test_toxicity_of_odd_rows(spark):
    # Invented insults, so that the test needs no real ones.
    rows = [(i, f"plain words number {i} about the weather" + " zorkish flumph" * (i % 5 == 0)) for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [(999_999, 1), (7, None)]
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (None, "zorkish flumph"), (0, rows[0][1])],
                                 "doc_id bigint, text string").withColumn("toxic", F.lit("x"))
    model = toxicity.fit_toxicity(docs.drop("toxic"), spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    left = toxicity.drop_toxic(docs, model)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in range(300) if i % 5} | {1000, 1001}
    none = toxicity.fit_toxicity(docs.drop("toxic"), spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int"))
    assert none is None
    assert toxicity.toxicity(docs, None).agg(F.max("expected_severity")).first()[0] < 1e-9
    assert toxicity.toxicity(docs.limit(0), model).count() == 0


def test_ordinal_regression_orders_grades():
    rng = np.random.default_rng(0)
    grades = rng.integers(0, 4, 2000)
    rows = np.concatenate([np.repeat(np.arange(2000), grades), np.arange(2000)])
    columns = np.concatenate([np.arange(g) for g in grades] + [rng.integers(3, 9, 2000)]).astype(int)
    weights, thresholds = toxicity.fit_ordinal(rows, columns, grades, 9)
    model = toxicity.OrdinalModel({}, thresholds)
    expected, _ = model.grades(np.bincount(rows, weights[columns]))
    means = [expected[grades == g].mean() for g in range(4)]
    assert all(b - a > 0.5 for a, b in zip(means, means[1:]))


TWO = {"warm": 0.5, "cold": 0.5}


def _weather(spark):
    rows = [(i, "sun heat summer " * 5 if i % 4 else "ice frost winter " * 5) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("id", F.col("text"))
    labelled = docs.where("doc_id < 100").select(
        "text", F.when(F.col("doc_id") % 4 == 0, "cold").otherwise("warm").alias("domain"))
    return docs, labelled


def test_mixture_meets_its_targets(spark):
    docs, labelled = _weather(spark)
    for least, passes in ((0.0, 1.0), (1.0, 1.6)):
        rates = mixing.mixing_rates(docs, labelled, TWO, min_rate=least, passes=passes)
        held = rates.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("p")[d]) for d in TWO],
                         F.sum("tokens"), F.min("rate")).first()
        assert abs(held[0] / (held[2] * passes) - 0.5) < 1e-3 and abs(held[1] / (held[2] * passes) - 0.5) < 1e-3
        assert held[3] >= least
        out = mixing.mixed(docs, rates)
        assert out.columns == docs.columns
        share = out.where("doc_id % 4 = 0").count() / out.count()
        assert 0.42 < share < 0.58
        assert least == 0 or out.select("doc_id").distinct().count() == 400


def test_mixture_of_odd_rows(spark):
    docs, labelled = _weather(spark)
    odd = docs.unionByName(spark.createDataFrame(
        [(None, None, "y"), (5, None, None), (6, "", None), (6, "", None)], docs.schema))
    rates = mixing.mixing_rates(odd, labelled, TWO)
    assert rates.count() == 404 and rates.where("rate IS NULL OR copies < 0").isEmpty()
    assert mixing.mixing_rates(docs, labelled.limit(0), TWO).count() == 400
    empty = mixing.mixing_rates(docs.limit(0), labelled, TWO)
    assert empty.count() == 0 and mixing.mixed(docs.limit(0), empty).count() == 0


def test_mixture_of_stored_documents(spark, odd_dir):
    rates = mixing.mixing_report(spark, odd_dir)
    held = rates.agg(F.sum("tokens"), *[F.sum(F.col("rate") * F.col("tokens") * F.col("p")[d])
                                        for d in mixing.TARGETS]).first()
    for got, wanted in zip(held[1:], mixing.TARGETS.values()):
        assert abs(got / held[0] - wanted) < 0.01


def test_columns_with_clashing_names_pass_through_mixing(spark):
    docs, labelled = _weather(spark)
    docs = docs.withColumns({"copies": F.lit("a"), "quality": F.lit("b"), "row": F.lit("c"), "lang": F.lit("en")})
    rates = mixing.mixing_rates(docs, labelled, TWO)
    out = mixing.mixed(docs, rates)
    assert out.columns == docs.columns and out.select("copies", "quality", "row").distinct().collect() == [("a", "b", "c")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None)], "doc_id bigint, quality int")
    assert sorted(r.domain for r in mixing.labelled_domains(docs, labels).collect()) == ["en 0", "en 1"]


def test_rates_equal_a_plain_solution(spark):
    """Projected gradient steps with numpy over the same memberships reach the same totals."""
    docs, labelled = _weather(spark)
    wanted = {"warm": 0.3, "cold": 0.7}
    rates = mixing.mixing_rates(docs, labelled, wanted, max_rate=2.0)
    rows = rates.select("tokens", "p", "rate").collect()
    p = np.array([[r.p[d] for d in wanted] for r in rows])
    tokens, found = np.array([r.tokens for r in rows], float), np.array([r.rate for r in rows])
    goal, rate = np.array(list(wanted.values())) * tokens.sum(), np.ones(len(rows))
    inverse = np.linalg.inv((p * tokens[:, None]).T @ p)
    for _ in range(2000):
        rate = np.clip(rate - p @ (inverse @ ((rate * tokens) @ p - goal)), 0, 2)
    assert np.abs((found * tokens) @ p - (rate * tokens) @ p).max() < 0.005 * tokens.sum()
    missed = {r.domain: r.missed for r in mixing.missed_targets(rates, wanted).collect()}
    assert np.allclose([missed[d] for d in wanted], (goal - (found * tokens) @ p) / tokens.sum())


def test_texts_without_words_hold_no_tokens(spark):
    docs, labelled = _weather(spark)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "  "), (4, "a  b")], "doc_id bigint, text string")
    assert {r.id: r.tokens for r in mixing.mixing_rates(odd, labelled, TWO).collect()} == {1: 0, 2: 0, 3: 0, 4: 2}
