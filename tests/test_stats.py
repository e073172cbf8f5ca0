"""Statistics without a SQL form, against NumPy or brute-force calculations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardscope import jobs
from cardscope.operators import isolation, ranks, stats


def _values(spark, tables, col="amount_usd"):
    return np.array([r[0] for r in jobs.notebook_frame(spark, tables).select(col).collect()
                     if r[0] is not None], dtype=float)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(-5, 5)), min_size=1, max_size=60))
def test_percentiles_match_numpy_with_ties_and_null_groups(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.p10, r.p50, r.p95)
           for r in ranks.exact_percentiles(df, "v", {"p10": .1, "p50": .5, "p95": .95}, by=["g"]).collect()}
    for g in {r[0] for r in rows}:
        x = np.array([v for k, v in rows if k == g], dtype=float)
        n, p10, p50, p95 = got[g]
        assert n == len(x)
        assert np.allclose([p10, p50, p95], np.percentile(x, [10, 50, 95]), rtol=0, atol=1e-12)


def test_percentiles_do_not_gather_a_group_in_one_task(spark, capsys):
    df = spark.range(1000).selectExpr("'all' AS g", "double(id) AS v").localCheckpoint()
    ranks.stored_percentiles(df, "v", {"p50": .5}, by=["g"]).explain()
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_box_whiskers_do_not_gather_a_group_in_one_task(spark, capsys):
    df = spark.range(1000).selectExpr("'all' AS group_name", "double(id) AS value")
    stats.box_stats(df).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") <= 1          # of two tables with one row per group


def test_value_ranks_are_exact_across_partitions(spark):
    # A hot group spanning many range partitions.
    rows = [("hot", i % 97) for i in range(3000)] + [("cold", i) for i in range(10)]
    df = spark.createDataFrame(rows, "g string, v int")
    r = ranks.value_ranks(df, "v", by=["g"], partitions=16).where("g = 'hot'").orderBy("v").collect()
    counts = np.bincount([v for _, v in rows[:3000]])
    assert [x.before for x in r] == list(np.concatenate([[0], np.cumsum(counts)[:-1]]))
    assert all(x.n == 3000 for x in r)


# Serum cholesterol of 62 patients, the example in D'Agostino, Belanger and D'Agostino (1990),
# which gives a skewness of 1.02, a kurtosis of 4.58 and K2 = 14.75.
CHOLESTEROL = [
    167, 184, 192, 198, 200, 202, 210, 211, 212, 215, 216, 217, 218, 220, 225, 225, 226, 230, 230, 230, 230,
    231, 232, 232, 232, 234, 234, 236, 236, 238, 240, 243, 246, 247, 248, 254, 254, 254, 256, 256, 258, 263,
    264, 267, 267, 267, 268, 270, 270, 272, 278, 278, 283, 285, 300, 300, 308, 327, 334, 336, 353, 393]


def test_normality_test_of_published_example(spark):
    df = spark.createDataFrame([(float(v),) for v in CHOLESTEROL], "v double")
    r = stats.normality_test(df, "v").first()
    assert r.n == 62
    assert abs(r.statistic - 14.75) < 0.005 and abs(r.p_value - 0.0006) < 5e-5


def test_normality_test_of_symmetric_sample(spark):
    """Without skewness only the kurtosis counts, whose statistic here is 3.14."""
    df = spark.createDataFrame([(float(v),) for v in range(-10, 11)], "v double")
    assert abs(stats.normality_test(df, "v").first().statistic - 3.14) < 0.005


def test_mann_whitney_without_a_second_sample_or_spread(spark):
    for rows in ([(1.0, False), (2.0, False)], [(1.0, True), (1.0, False)], [(1.0, True)]):
        r = stats.mann_whitney_test(spark.createDataFrame(rows, "v double, f boolean"), "v", "f").first()
        assert r.n_chargeback + r.n_other == len(rows) and r.p_value is None


def test_percentiles_of_skewed_and_tied_values(spark):
    rng = np.random.default_rng(11)
    groups = {"wide": rng.lognormal(3, 4, 30_000), "tied": np.repeat([1.0, 2.0, 7.0], [5000, 1, 4999]),
              "one": np.array([3.0]), "two": np.array([1.0, 4.0]), "ten": rng.normal(size=10), None: np.arange(7.0)}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("none", None)]
    ps = {"p0": 0.0, "p5": 0.05, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for r in ranks.exact_percentiles(df, "v", ps, by=["g"]).collect():
        expected = np.percentile(groups[r.g], [100 * p for p in ps.values()])
        assert r.n == len(groups[r.g]) and np.allclose([r[name] for name in ps], expected, rtol=1e-12)


def test_percentiles_of_cells_that_are_cut_repeatedly(spark, monkeypatch):
    monkeypatch.setattr(ranks, "CELL_VALUES", 20)
    monkeypatch.setattr(ranks, "CELL_PARTS", 4)
    rng = np.random.default_rng(12)
    groups = {"wide": rng.normal(size=900) * 10.0 ** rng.integers(-8, 12, 900), "tied": np.repeat([-2.0, 0.0, 5.0], [300, 1, 299]), None: np.arange(3.0)}
    df = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "g string, v double")
    ps = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p99": 0.99}
    for r in ranks.exact_percentiles(df, "v", ps, by=["g"]).collect():
        assert np.allclose([r[name] for name in ps], np.percentile(groups[r.g], [100 * p for p in ps.values()]), rtol=1e-12)
    whole = np.concatenate(list(groups.values()))
    assert math.isclose(ranks.exact_percentiles(df, "v", {"p90": 0.9}).first().p90, np.percentile(whole, 90), rel_tol=1e-12)


def test_percentiles_of_weighted_values(spark):
    df = spark.createDataFrame([(1.0, 3), (2.0, 1), (9.0, 4)], "v double, times int")
    r = ranks.stored_percentiles(df, "v", {"median": 0.5, "p90": 0.9}, weight="times").first()
    assert (r.n, r.median, r.p90) == (8, 5.5, 9.0)


def test_chi_square_matches_numpy(spark, small_dir):
    raw = jobs.reports(spark, small_dir).acceptance.where("date_time IS NOT NULL AND state IS NOT NULL")
    pdf = raw.select(F.hour("date_time").alias("h"), "state").toPandas()
    table = pdf.groupby(["h", "state"]).size().unstack(fill_value=0).to_numpy(dtype=float)
    e = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    chi = ((table - e) ** 2 / e).sum()
    r = jobs.hour_state_chi_square(spark, small_dir).first()
    assert r.dof == (table.shape[0] - 1) * (table.shape[1] - 1)
    assert math.isclose(r.statistic, chi, rel_tol=1e-9)
    assert 0.0 <= r.p_value <= 1.0


def test_chi_square_yates_with_one_degree_of_freedom(spark):
    rows = [(a, b) for a, b, n in [(True, "X", 30), (True, "Y", 10), (False, "X", 20), (False, "Y", 25)]
            for _ in range(n)]
    r = stats.chi_square_test(spark.createDataFrame(rows, "a boolean, b string"), "a", "b").first()
    t = np.array([[30, 10], [20, 25]], dtype=float)
    e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    chi = (np.maximum(np.abs(t - e) - 0.5, 0) ** 2 / e).sum()
    assert r.dof == 1 and math.isclose(r.statistic, chi, rel_tol=1e-12)
    assert math.isclose(r.p_value, math.erfc(math.sqrt(chi / 2)), rel_tol=1e-9)


def test_mann_whitney_matches_pair_counting(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.exponential(10, 60), 0)
    b = np.round(rng.exponential(12, 80), 0)
    rows = [(float(v), True) for v in a] + [(float(v), False) for v in b]
    r = stats.mann_whitney_test(spark.createDataFrame(rows, "v double, f boolean"), "v", "f").first()
    u = sum((x > y) + 0.5 * (x == y) for x in a for y in b)
    n1, n2 = len(a), len(b)
    n = n1 + n2
    _, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    sigma = math.sqrt(n1 * n2 / 12 * (n + 1 - (counts ** 3 - counts).sum() / (n * (n - 1))))
    z = (abs(u - n1 * n2 / 2) - 0.5) / sigma
    assert (r.n_chargeback, r.n_other) == (n1, n2)
    assert math.isclose(r.u_statistic, u, rel_tol=1e-12)
    assert math.isclose(r.p_value, min(1.0, math.erfc(z / math.sqrt(2))), rel_tol=1e-9)


def test_kernel_density_matches_numpy(spark, small_dir):
    x = _values(spark, small_dir)
    got = jobs.kernel_density(spark, small_dir).orderBy("point").collect()
    h = x.std(ddof=1) * len(x) ** -0.2
    grid = x.min() + np.arange(200) * (x.max() - x.min()) / 199
    dens = np.exp(-((grid[:, None] - x[None, :]) / h) ** 2 / 2).sum(1) / (len(x) * h * math.sqrt(2 * math.pi))
    assert len(got) == 200
    assert np.allclose([r.x for r in got], grid, rtol=1e-12)
    assert np.allclose([r.density for r in got], dens, rtol=1e-7, atol=1e-15)


def test_qq_points_match_numpy(spark, small_dir):
    from statistics import NormalDist
    x = np.sort(_values(spark, small_dir))
    got = jobs.qq_points(spark, small_dir).where("series = 'amount_usd'").orderBy("position").collect()
    n = len(x)
    m = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
    m[-1] = 0.5 ** (1 / n)
    m[0] = 1 - m[-1]
    q = np.array([NormalDist().inv_cdf(p) for p in m])
    slope, intercept = np.polyfit(q, x, 1)
    assert len(got) == n
    assert np.array_equal([r.value for r in got], x)
    assert np.allclose([r.theoretical for r in got], q, rtol=1e-9, atol=1e-9)
    assert math.isclose(got[0].slope, slope, rel_tol=1e-7) and math.isclose(got[0].intercept, intercept, rel_tol=1e-7)


def test_histogram_matches_numpy(spark, small_dir):
    x = _values(spark, small_dir, "amount")
    counts, edges = np.histogram(x, bins=50)
    got = jobs.amount_histogram(spark, small_dir).where("series = 'amount'").orderBy("bin").collect()
    assert [r.row_count for r in got] == list(counts)
    assert np.allclose([r.lower for r in got], edges[:-1], rtol=1e-12)


def test_isolation_forest_laws(spark, small_dir):
    out = jobs.isolation_outliers(spark, small_dir).toPandas()
    again = jobs.isolation_outliers(spark, small_dir).toPandas()
    n = len(out)
    assert n == len(_values(spark, small_dir, "amount"))
    share = out.is_outlier.mean()
    assert 0.09 <= share <= 0.11
    assert out.loc[out.is_outlier, "anomaly_score"].min() >= out.loc[~out.is_outlier, "anomaly_score"].max()
    assert out.groupby("amount").anomaly_score.nunique().max() == 1
    top = out.nlargest(max(1, n // 1000), "amount")
    assert top.is_outlier.all()
    assert ((out.anomaly_score > 0) & (out.anomaly_score <= 1)).all()
    merged = out.sort_values(["external_ref", "amount"]).reset_index(drop=True)
    merged2 = again.sort_values(["external_ref", "amount"]).reset_index(drop=True)
    assert np.array_equal(merged.anomaly_score.to_numpy(), merged2.anomaly_score.to_numpy())


def test_isolation_planted_outliers(spark):
    rng = np.random.default_rng(11)
    normal = rng.normal(100, 10, 2000)
    planted = [5000.0, 7000.0, -3000.0]
    rows = [(f"r{i}", float(v)) for i, v in enumerate(np.concatenate([normal, planted]))]
    df = spark.createDataFrame(rows, "external_ref string, amount double")
    out = isolation.isolation_outliers(df, "amount", "external_ref").toPandas()
    assert out[out.amount.isin(planted)].is_outlier.all()


@pytest.mark.parametrize("name", ["column_cardinality_approx", "usd_amount_percentiles_approx"])
def test_approximate_queries_within_bounds(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    if name == "column_cardinality_approx":
        exact = {r.column_name: r.distinct_count for r in jobs.column_cardinality(spark, small_dir).collect()}
        for r in df.collect():
            assert abs(r.distinct_count - exact[r.column_name]) <= 0.05 * exact[r.column_name]
    else:
        pdf = jobs.notebook_frame(spark, small_dir).select("country", "amount_usd").toPandas().dropna(
            subset=["amount_usd"])
        for r in df.collect():
            x = np.sort(pdf[pdf.country.isna()].amount_usd if r.country is None
                        else pdf[pdf.country == r.country].amount_usd)
            assert r.usd_count == len(x)
            for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                lo = np.searchsorted(x, v, "left") + 1
                hi = np.searchsorted(x, v, "right")
                assert v in x
                assert lo - 0.01 * len(x) - 1 <= p * len(x) <= hi + 0.01 * len(x) + 1


def test_missing_correlation_matches_numpy(spark, odd_dir):
    raw = jobs.reports(spark, odd_dir).acceptance
    pdf = raw.toPandas().isna().astype(float)
    got = {(r.column_a, r.column_b): r.correlation for r in jobs.missing_correlation(spark, odd_dir).collect()}
    cols = list(pdf.columns)
    assert len(got) == len(cols) * (len(cols) - 1) // 2
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            x, y = pdf[a].to_numpy(), pdf[b].to_numpy()
            expected = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
            if expected is None:
                assert got[(a, b)] is None
            else:
                assert math.isclose(got[(a, b)], expected, rel_tol=1e-9, abs_tol=1e-12)
