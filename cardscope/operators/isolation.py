"""Isolation forest on one numeric column, trained and applied on executors.

1. Sampling: one hash per row picks a random sample of at most ``trees * psi``
   rows in one pass, and each tree draws ``psi`` rows of it.
2. Training: ``groupBy("tree").applyInPandas`` grows each tree on its
   sample.  On one feature a tree is a partition of the number line into
   intervals, each with a path length (depth plus the usual correction for
   the rows left in the leaf).
3. Scoring: the forest is at most ``trees * psi`` intervals whatever the
   data size; it is merged into one step function of the mean path length,
   broadcast, and applied to all rows with ``mapInPandas``.
4. Flagging: rows whose score exceeds the ``1 - contamination`` percentile of
   all scores, computed with the exact distributed percentile.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscope.operators.joins import attach_scalars
from cardscope.operators.ranks import stored_percentiles
from cardscope.session import computed_once

EULER_GAMMA = 0.5772156649015329


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """c(m): expected path length of an unsuccessful search in a binary tree of m points."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    out[m == 2] = 1.0
    return out


LEAF_SCHEMA = T.StructType([
    T.StructField("tree", T.IntegerType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("path", T.DoubleType()),
])


def _fit_factory(seed: int, max_depth: int):
    """The per-tree training function.

    It is self-contained (only NumPy and pandas) so executors can run it
    without importing this package.
    """
    gamma = EULER_GAMMA

    def fit(pdf):
        import numpy as np
        import pandas as pd

        def c(m):
            if m > 2:
                return 2.0 * (np.log(m - 1.0) + gamma) - 2.0 * (m - 1.0) / m
            return 1.0 if m == 2 else 0.0

        tree = int(pdf["tree"].iloc[0])
        values = np.sort(pdf["value"].to_numpy(dtype=float))
        rng = np.random.default_rng([seed, tree])
        leaves = []
        stack = [(values, -np.inf, np.inf, 0)]
        while stack:
            data, lo, hi, depth = stack.pop()
            if depth >= max_depth or len(data) <= 1 or data[0] == data[-1]:
                leaves.append((lo, hi, depth + c(len(data))))
                continue
            split = rng.uniform(data[0], data[-1])
            cut = np.searchsorted(data, split, side="left")
            if cut == 0 or cut == len(data):
                # A split on an end point isolates nothing: split just above the minimum.
                split = data[np.searchsorted(data, data[0], side="right")]
                cut = np.searchsorted(data, split, side="left")
            stack.append((data[:cut], lo, split, depth + 1))
            stack.append((data[cut:], split, hi, depth + 1))
        return pd.DataFrame({
            "tree": tree,
            "lower": [leaf[0] for leaf in leaves],
            "upper": [leaf[1] for leaf in leaves],
            "path": [leaf[2] for leaf in leaves],
        })
    return fit


def fit_forest(df: DataFrame, col: str, trees: int = 100, max_samples: int = 256, seed: int = 42) -> DataFrame:
    """Leaves of every tree as a DataFrame (``tree, lower, upper, path``).

    The rows with the smallest hashes are a random sample of bounded size, from
    which each tree draws its own.
    """
    drawn = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]).alias("row")
    sample = computed_once(df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("value"), drawn)
                           .orderBy("row", "value").limit(trees * max_samples))
    dealt = sample.select("*", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    order = Window.partitionBy("tree").orderBy(F.xxhash64("tree", "row"), "row")
    own = dealt.withColumn("place", F.row_number().over(order)).where(F.col("place") <= max_samples)
    depth = max(1, math.ceil(math.log2(max_samples)))
    return own.select("tree", "value").groupBy("tree").applyInPandas(_fit_factory(seed, depth), LEAF_SCHEMA)


def forest_step_function(leaves: pd.DataFrame, trees: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge tree leaves into breakpoints and the mean path length of each interval."""
    points = np.unique(np.concatenate([leaves["lower"].to_numpy(), leaves["upper"].to_numpy()]))
    points = points[np.isfinite(points)]
    # Interval i is [points[i-1], points[i]); probe each with a representative value.
    probes = np.concatenate([[points[0] - 1.0] if len(points) else [0.0],
                             points])
    total = np.zeros(len(probes))
    for _, leaf in leaves.groupby("tree"):
        lo = leaf["lower"].to_numpy()
        order = np.argsort(lo)
        lo, path = lo[order], leaf["path"].to_numpy()[order]
        idx = np.searchsorted(lo, probes, side="right") - 1
        total += path[np.clip(idx, 0, len(path) - 1)]
    return points, total / trees


def isolation_outliers(df: DataFrame, col: str, key: str, trees: int = 100,
                       max_samples: int = 256, contamination: float = 0.1,
                       seed: int = 42) -> DataFrame:
    """Score every row and flag the ``contamination`` share with the highest scores."""
    spark = df.sparkSession
    rows = computed_once(df.where(F.col(col).isNotNull()).select(key, F.col(col).cast("double").alias(col)))
    n = rows.count()
    psi = min(max_samples, n)
    leaves = fit_forest(rows, col, trees, max_samples, seed)
    # The model is bounded by trees * psi leaves, independent of the data size.
    points, mean_path = forest_step_function(leaves.toPandas(), trees)
    norm = float(average_path_length(psi)) if psi > 1 else 1.0
    model = spark.sparkContext.broadcast((points, mean_path, norm))

    def score(batches):
        import numpy as np
        pts, paths, c = model.value
        for pdf in batches:
            x = pdf[col].to_numpy(dtype=float)
            idx = np.searchsorted(pts, x, side="right")
            pdf["anomaly_score"] = np.power(2.0, -paths[idx] / c)
            yield pdf

    schema = T.StructType([*rows.schema.fields, T.StructField("anomaly_score", T.DoubleType())])
    scored = computed_once(rows.mapInPandas(score, schema))
    cut = stored_percentiles(scored, "anomaly_score", {"__cut": 1.0 - contamination}).drop("n")
    return attach_scalars(scored, cut).select(
        key, col, "anomaly_score", (F.col("anomaly_score") > F.col("__cut")).alias("is_outlier"))
