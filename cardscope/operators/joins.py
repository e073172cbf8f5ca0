"""Join helpers that keep plans shuffle-aware and skew-safe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate to every row.

    ``one_row`` must be an ungrouped aggregate (exactly one row).  It becomes a
    scalar subquery holding one struct: Spark evaluates it once and adds its
    value to each row, with no join.
    """
    value = "__scalars"
    return (df.withColumn(value, one_row.select(F.struct("*")).scalar())
            .select("*", f"{value}.*").drop(value))


def left_join_null_safe_skew(left: DataFrame, right: DataFrame, left_key: str,
                             right_key: str, salt_buckets: int = 256) -> DataFrame:
    """Left equi-join where NULL left keys never match and never pile up.

    Rows with a NULL key would all hash to one shuffle partition.  They are
    given a salted stand-in key that no right row can carry (the right side
    is filtered to non-NULL keys and the join also requires the left key to
    be non-NULL), so they spread over ``salt_buckets`` partitions.  Hot
    non-NULL keys are split by adaptive execution's skew-join handling.
    """
    join_key = "__join_key"
    salted = left.withColumn(
        join_key,
        F.coalesce(
            F.col(left_key),
            F.concat(F.lit("\u0000null-"),
                     F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salt_buckets))
                     .cast("string")),
        ),
    )
    rhs = right.where(F.col(right_key).isNotNull())
    cond = (salted[join_key] == rhs[right_key]) & salted[left_key].isNotNull()
    return salted.join(rhs, cond, "left").drop(join_key)
