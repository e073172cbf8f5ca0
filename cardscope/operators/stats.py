"""Statistics over whole tables as distributed jobs.

Moments come from Spark's built-in aggregates, percentiles and ranks from
:mod:`cardscope.operators.ranks`, and special functions from
:mod:`cardscope.functions.numeric`.  Nothing is collected to the driver
except one-row results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope.functions.numeric import chi2_sf, erfc, norm_ppf
from cardscope.operators.aggregates import safe_corr, zero_filled_grid
from cardscope.operators.joins import attach_scalars
from cardscope.operators.ranks import positions, stored_percentiles, value_ranks
from cardscope.session import computed_once

SUMMARY_PERCENTILES = {"p1": 0.01, "p5": 0.05, "p10": 0.10, "p25": 0.25, "p50": 0.50,
                       "p75": 0.75, "p90": 0.90, "p95": 0.95, "p99": 0.99}


def distribution_summary(df: DataFrame, col: str) -> DataFrame:
    """Count, mean, median, sample std, cv, population skewness and excess kurtosis, percentiles."""
    x = F.col(col)
    values = computed_once(df.select(col).where(x.isNotNull()))
    moments = values.agg(
        F.count(x).alias("count"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.when(F.var_pop(x) > 0, F.skewness(x)).alias("skewness"),
        F.when(F.var_pop(x) > 0, F.kurtosis(x)).alias("kurtosis"),
    )
    pct = stored_percentiles(values, col, SUMMARY_PERCENTILES).drop("n")
    joined = attach_scalars(moments, pct)
    return joined.select(
        F.col("count").cast("bigint").alias("count"), "mean",
        F.col("p50").alias("median"), "std",
        F.try_divide(F.col("std"), F.col("mean")).alias("cv"),
        "skewness", "kurtosis", *SUMMARY_PERCENTILES.keys(),
    )


def histogram(series: DataFrame, bins: int = 50, density: bool = False) -> DataFrame:
    """Equal-width histogram per series over its own range, empty bins included.

    ``series`` has columns ``series`` and ``value``.  Bin edges are
    ``lo + i * w``; a value belongs to the bin with lower <= value < upper and
    the maximum to the last bin.  With a zero range everything is in bin 0.
    With ``density``, a column of that name is the share of values per unit of
    width (NULL for a zero range).
    """
    data = series.where(F.col("value").isNotNull())
    ranges = data.groupBy("series").agg(F.min("value").alias("lo"), F.max("value").alias("hi"),
                                        F.count("value").alias("n"))
    ranges = ranges.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    v, lo, w = F.col("value"), F.col("lo"), F.col("w")
    guess = F.least(F.floor((v - lo) / w), F.lit(bins - 1))
    # Correct the float guess against the edges themselves, as edges define bins.
    adjusted = (F.when(v < lo + guess * w, guess - 1)
                .when((v >= lo + (guess + 1) * w) & (guess < bins - 1), guess + 1)
                .otherwise(guess))
    binned = (data.join(F.broadcast(ranges.drop("n")), "series")
              .withColumn("bin", F.when(w > 0, adjusted).otherwise(F.lit(0)).cast("int"))
              .groupBy("series", "bin").agg(F.count(F.lit(1)).alias("row_count")))
    grid = ranges.select("series", "lo", "w", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    share = F.try_divide(F.coalesce("row_count", F.lit(0)).cast("double"), F.col("n") * F.col("w")).alias("density")
    return (grid.join(binned, ["series", "bin"], "left")
            .select("series", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                    *([share] if density else [])))


KERNEL_VALUES = 4096     # values compared with all grid points at a time


def kernel_density(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density (Scott's bandwidth) on an even grid from min to max.

    Each task adds up the kernels of its own values at every grid point, so only
    one number per task and point is shuffled.  Densities are NULL without a
    spread of values.
    """
    values = computed_once(df.select(F.col(col).cast("double").alias("v")).where("v IS NOT NULL"))
    n, low, high, spread = values.agg(F.count("v"), F.min("v"), F.max("v"), F.stddev_samp("v")).first()
    if not n:
        return values.sparkSession.createDataFrame([], "point int, x double, density double")
    x, width = low + np.arange(points) * ((high - low) / (points - 1)), (spread or 0.0) * n ** -0.2

    def kernels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(points)
        for batch in batches:
            v = batch.column(0).to_numpy()
            for at in range(0, len(v), KERNEL_VALUES):
                sums += np.exp(-((x[:, None] - v[at:at + KERNEL_VALUES]) / width) ** 2 / 2).sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(range(points), pa.int32()), pa.array(x), pa.array(sums)],
                                         names=["point", "x", "sum"])

    if not width:
        return values.sparkSession.createDataFrame([(k, float(p), None) for k, p in enumerate(x)], "point int, x double, density double")
    return (values.mapInArrow(kernels, "point int, x double, sum double").groupBy("point", "x")
            .agg((F.sum("sum") / (n * width * math.sqrt(2 * math.pi))).alias("density")))


def normality_test(df: DataFrame, col: str) -> DataFrame:
    """D'Agostino-Pearson K^2 test from population skewness and excess kurtosis.

    The one-row result is computed in steps so each intermediate is an
    attribute, keeping the generated code small.
    """
    x = F.col(col)
    c = F.col
    m = df.where(x.isNotNull()).agg(
        F.count(x).alias("n_rows"), F.skewness(x).alias("g1"), F.kurtosis(x).alias("g2"))
    n = c("n")
    step1 = m.select("n_rows", "g1", "g2", F.col("n_rows").cast("double").alias("n"))
    step2 = step1.select(
        "*",
        (c("g1") * F.sqrt((n + 1) * (n + 3) / (6.0 * (n - 2)))).alias("y"),
        (3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3)
         / ((n - 2) * (n + 5) * (n + 7) * (n + 9))).alias("beta2"),
        ((c("g2") + 3.0 - 3.0 * (n - 1) / (n + 1))
         / F.sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5)))).alias("xk"),
        (6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9))
         * F.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))).alias("sb1"),
    )
    step3 = step2.select(
        "*",
        (F.sqrt(2.0 * (c("beta2") - 1)) - 1).alias("w2"),
        (6.0 + 8.0 / c("sb1") * (2.0 / c("sb1") + F.sqrt(1 + 4.0 / (c("sb1") * c("sb1"))))).alias("a"),
    )
    step4 = step3.select(
        "*",
        (1.0 / F.sqrt(F.log(F.sqrt(c("w2"))))).alias("delta"),
        F.sqrt(2.0 / (c("w2") - 1)).alias("alpha"),
        ((1 - 2.0 / c("a")) / (1 + c("xk") * F.sqrt(2.0 / (c("a") - 4.0)))).alias("ratio"),
    )
    step5 = step4.select(
        "*",
        (c("y") / c("alpha")).alias("ya"),
        (F.signum(c("ratio")) * F.pow(F.abs(c("ratio")), 1.0 / 3.0)).alias("term2"),
    )
    step6 = step5.select(
        "*",
        (c("delta") * F.log(c("ya") + F.sqrt(c("ya") * c("ya") + 1))).alias("z1"),
        ((1 - 2.0 / (9.0 * c("a")) - c("term2")) / F.sqrt(2.0 / (9.0 * c("a")))).alias("z2"),
    )
    stat = c("z1") * c("z1") + c("z2") * c("z2")
    return step6.select(F.col("n_rows").cast("bigint").alias("n"),
                        F.when(n >= 8, stat).alias("statistic"),
                        F.when(n >= 8, F.exp(-stat / 2.0)).alias("p_value"))


def qq_points(series: DataFrame) -> DataFrame:
    """Normal Q-Q points per series (Filliben positions) with the least-squares line.

    ``series`` has columns ``series`` and ``value``; output has one row per
    value with its sorted ``position``.
    """
    ranks = value_ranks(series, "value", by=["series"])
    pts = positions(ranks, "value", by=["series"])
    n = F.col("n").cast("double")
    i = F.col("position").cast("double")
    m_last = F.pow(F.lit(0.5), 1.0 / n)
    m = (F.when(F.col("position") == F.col("n"), m_last)
         .when(F.col("position") == 1, 1 - m_last)
         .otherwise((i - 0.3175) / (n + 0.365)))
    pts = pts.withColumn("theoretical", norm_ppf(m))
    line = pts.groupBy("series").agg(
        F.regr_slope(F.col("value"), F.col("theoretical")).alias("slope"),
        F.regr_intercept(F.col("value"), F.col("theoretical")).alias("intercept"))
    return pts.join(F.broadcast(line), "series").select(
        "series", F.col("position").cast("bigint").alias("position"),
        F.col("value").cast("double").alias("value"), "theoretical", "slope", "intercept")


def box_stats(groups: DataFrame) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and outliers per group.

    ``groups`` has columns ``group_name`` and ``value``.
    """
    groups = computed_once(groups.where(F.col("value").isNotNull()))
    q = stored_percentiles(groups, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, by=["group_name"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo_fence = F.col("q1") - 1.5 * F.col("iqr")
    hi_fence = F.col("q3") + 1.5 * F.col("iqr")
    v = F.col("value").cast("double")
    # One row per group goes to the values; a shuffle on the group would gather a large group in one task.
    whiskers = groups.join(F.broadcast(q), "group_name").groupBy("group_name").agg(
        F.min(F.when(v >= lo_fence, v)).alias("lower_whisker"),
        F.max(F.when(v <= hi_fence, v)).alias("upper_whisker"),
        F.count_if((v < lo_fence) | (v > hi_fence)).alias("outlier_count"),
    )
    return q.join(whiskers, "group_name").select(
        "group_name", F.col("n").cast("bigint").alias("count"), "q1", "median", "q3", "iqr",
        "lower_whisker", "upper_whisker", F.col("outlier_count").cast("bigint").alias("outlier_count"))


def correlation_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in one aggregation.

    Each pair uses the rows where both are present; NULL when either is
    constant there.  The diagonal is 1 where defined.
    """
    pairs = [(a, b) for a in columns for b in columns]
    unique = {tuple(sorted((a, b), key=columns.index)) for a, b in pairs}
    exprs = {}
    for a, b in unique:
        key = f"{columns.index(a)}_{columns.index(b)}"
        if a == b:
            exprs[key] = F.when(F.stddev_samp(F.col(a).cast("double")) > 0, F.lit(1.0))
        else:
            exprs[key] = safe_corr(F.col(a), F.col(b))
    agg = df.agg(*[e.alias(f"c_{k}") for k, e in exprs.items()])
    entries = []
    for a, b in pairs:
        i, j = sorted((columns.index(a), columns.index(b)))
        entries.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                F.col(f"c_{i}_{j}").alias("correlation")))
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def chi_square_test(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson chi-square test of independence of two categorical columns.

    Counts per cell come from one grouping; empty cells are restored from the
    margins.  With one degree of freedom Yates' correction is applied.
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("o"))
    grid = zero_filled_grid(cells, a, b, {"o": 0})
    with_margins = grid.select(
        a, b, "o",
        F.sum("o").over(Window.partitionBy(a)).alias("row_total"),
        F.sum("o").over(Window.partitionBy(b)).alias("col_total"),
    )
    stats = with_margins.agg(
        F.sum("o").alias("n"),
        F.count_distinct(a).alias("r"),
        F.count_distinct(b).alias("c"),
    )
    e = F.col("row_total").cast("double") * F.col("col_total") / F.col("n")
    dof = (F.col("r") - 1) * (F.col("c") - 1)
    diff = F.abs(F.col("o") - e)
    adj = F.when(dof == 1, F.greatest(diff - 0.5, F.lit(0.0))).otherwise(diff)
    summed = attach_scalars(with_margins, stats).agg(
        F.sum(adj * adj / e).alias("statistic"), F.first(dof).alias("dof"))
    return summed.select(
        F.when(F.col("dof") > 0, F.col("statistic")).otherwise(F.lit(0.0)).alias("statistic"),
        F.col("dof").cast("bigint").alias("dof"),
        F.when(F.col("dof") > 0, chi2_sf(F.col("statistic"), F.col("dof"))).otherwise(F.lit(1.0))
        .alias("p_value"))


def mann_whitney_test(df: DataFrame, value: str, flag: str) -> DataFrame:
    """Two-sided Mann-Whitney U test (normal approximation, tie and continuity corrections).

    Group 1 is ``flag`` true.  Tie-averaged ranks come from the per-value rank
    table, so the test needs no sort of all rows into one task.
    """
    ranks = value_ranks(df.where(F.col(flag).isNotNull()), value,
                        extra={"cnt1": F.count_if(F.col(flag))})
    cnt = F.col("cnt").cast("double")
    avg_rank = F.col("before").cast("double") + (cnt + 1) / 2.0
    totals = ranks.agg(
        F.sum(F.col("cnt1").cast("double") * avg_rank).alias("r1"),
        F.sum("cnt1").cast("bigint").alias("n1"),
        F.sum("cnt").cast("bigint").alias("n"),
        F.sum(cnt * cnt * cnt - cnt).alias("ties"),
    )
    n1, n = F.col("n1").cast("double"), F.col("n").cast("double")
    n2 = n - n1
    u = F.col("r1") - n1 * (n1 + 1) / 2.0
    sigma = F.sqrt(n1 * n2 / 12.0 * (n + 1 - F.try_divide("ties", n * (n - 1))))
    # NULL where a sample is empty or all values are equal.
    z = F.try_divide(F.abs(u - n1 * n2 / 2.0) - 0.5, sigma)
    return totals.select(
        F.col("n1").alias("n_chargeback"),
        (F.col("n") - F.col("n1")).cast("bigint").alias("n_other"),
        u.alias("u_statistic"),
        F.when(z.isNotNull(), F.least(F.lit(1.0), erfc(z / math.sqrt(2.0)))).alias("p_value"),
    )


def linear_fit(x: Column, y: Column) -> list[Column]:
    """Least-squares slope and intercept of y on x, as aggregate expressions."""
    return [F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept")]
