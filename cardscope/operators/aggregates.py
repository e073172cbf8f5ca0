"""Grouping helpers: zero-filled grids, shares, rolling means, safe correlation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope.operators.joins import attach_scalars


def zero_filled_grid(measures: DataFrame, row_key: str, col_key: str,
                     fill: Mapping[str, object]) -> DataFrame:
    """Every (row_key, col_key) combination present in the margins, zero-filled.

    ``measures`` holds one row per observed combination.  The column values
    are gathered into one sorted array (bounded by the number of distinct
    column values) and exploded against the distinct row values, so only the
    margins are combined, never the underlying rows.
    """
    col_values = measures.agg(F.array_sort(F.collect_set(col_key)).alias("__values"))
    rows = measures.select(row_key).distinct()
    grid = attach_scalars(rows, col_values).select(row_key, F.explode("__values").alias(col_key))
    return (grid.join(measures, [row_key, col_key], "left")
            .fillna(dict(fill)))


def flag_share(cond: Column) -> Column:
    """Share of rows where ``cond`` holds; NULL counts as not holding."""
    return F.avg(F.when(cond, 1.0).otherwise(0.0))


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are present; NULL if either is constant."""
    both = x.isNotNull() & y.isNotNull()
    xm, ym = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    sx, sy = F.stddev_samp(xm), F.stddev_samp(ym)
    return F.when((sx > 0) & (sy > 0), F.try_divide(F.covar_samp(xm, ym), sx * sy))


def rolling_mean(col: str, order: str, rows: int = 7, by: Sequence[str] = ()) -> Column:
    """Mean over this row and the ``rows - 1`` preceding rows; NULL until the window is full.

    Meant for aggregated series (one row per date or group), where the
    ordering window runs over a small table.
    """
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(F.col(col)).over(w) == rows, F.avg(F.col(col)).over(w))


def rank_within(order: Sequence[Column], by: Sequence[str] = ()) -> Column:
    """1-based position under ``order`` (for small result tables)."""
    return F.row_number().over(Window.partitionBy(*by).orderBy(*order))
