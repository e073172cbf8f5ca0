"""Outlier rules on one numeric column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.operators.joins import attach_scalars
from cardscope.operators.ranks import exact_percentiles


def iqr_fences(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """One row: q1, q3, iqr and the fences q1 - k*iqr and q3 + k*iqr."""
    q = exact_percentiles(df, col, {"q1": 0.25, "q3": 0.75})
    return q.select(
        "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower_bound"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper_bound"),
    )


def flag_iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows with a non-NULL value plus the fences and ``is_outlier`` (strictly outside)."""
    x = F.col(col)
    flagged = attach_scalars(df.where(x.isNotNull()), iqr_fences(df, col, k))
    return flagged.withColumn(
        "is_outlier", (x < F.col("lower_bound")) | (x > F.col("upper_bound")))


def iqr_outliers(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows strictly outside the interquartile fences, with the fences."""
    return flag_iqr_outliers(df, col, k).where(F.col("is_outlier")).drop("is_outlier")


def zscore_outliers(df: DataFrame, col: str, threshold: float = 3.0) -> DataFrame:
    """Rows whose z-score (population deviation) exceeds ``threshold`` in absolute value."""
    x = F.col(col)
    stats = df.where(x.isNotNull()).agg(F.avg(x).alias("__mean"), F.stddev_pop(x).alias("__sd"))
    scored = attach_scalars(df.where(x.isNotNull()), stats).where(F.col("__sd") > 0)
    scored = scored.withColumn("z", (x - F.col("__mean")) / F.col("__sd"))
    return scored.where(F.abs(F.col("z")) > threshold).drop("__mean", "__sd")


def outlier_impact(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """How IQR outliers shift the mean and sample deviation of a column."""
    flagged = flag_iqr_outliers(df, col, k)
    x, out = F.col(col), F.col("is_outlier")
    stats = flagged.agg(
        F.count_if(out).cast("bigint").alias("outlier_count"),
        F.min(F.when(out, x)).alias("outlier_min"),
        F.max(F.when(out, x)).alias("outlier_max"),
        F.avg(F.when(out, x)).alias("outlier_mean"),
        F.avg(x).alias("mean_all"),
        F.stddev_samp(x).alias("std_all"),
        F.avg(F.when(~out, x)).alias("mean_without"),
        F.stddev_samp(F.when(~out, x)).alias("std_without"),
    )
    median = exact_percentiles(flagged.where(out), col, {"outlier_median": 0.5}).drop("n")
    joined = attach_scalars(stats, median)
    return joined.select(
        "outlier_count", "outlier_min", "outlier_max", "outlier_mean", "outlier_median",
        "mean_all", "std_all", "mean_without", "std_without",
        (F.col("mean_all") - F.col("mean_without")).alias("mean_shift"))
