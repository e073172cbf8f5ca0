"""Exact ranks and percentiles without collecting a group into one task.

Spark's exact ``percentile`` aggregate merges every distinct value of a group
in one task, which breaks when one group (or the whole table) holds billions
of distinct values.  These operators rank values instead:

1. count rows per (group, value), with map-side combining;
2. range-partition the distinct values by (group, value), so a hot group is
   split across many partitions, and checkpoint that table once;
3. add up counts per (partition, group) -- a table with at most
   partitions + groups rows -- and turn them into offsets;
4. within each partition chunk, a running sum gives each value's local rank.

The result tells, for each distinct value, how many values of its group are
smaller (``before``), how many equal it (``cnt``) and the group size (``n``).
Tie-averaged ranks and quantile plots read from it.  Percentiles need no full
ranking: they count values per cell of a grid and refine only the cells in which
a percentile lies.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope.session import computed_once


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def value_ranks(df: DataFrame, value: str, by: Sequence[str] = (),
                extra: Mapping[str, Column] | None = None,
                partitions: int | None = None) -> DataFrame:
    """Distinct non-NULL values per group with ``cnt``, ``before`` and ``n``.

    ``extra`` adds per-value aggregates (for example the count of rows of one
    sample) computed in the same grouping.
    """
    keys = list(by)
    extra = dict(extra or {})
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("cnt"), *[expr.alias(name) for name, expr in extra.items()])
    )
    # Range bounds come from sampling, so two evaluations of the range
    # partitioning could disagree.  The partitioned distinct values are
    # therefore checkpointed (reliably, in the shared checkpoint folder) once,
    # and both the subtotals and the local running sums read that copy.
    ranged = computed_once(counted.repartitionByRange(_partitions(df, partitions), *keys, value)
                           .withColumn("_pid", F.spark_partition_id()))

    subtotals = ranged.groupBy("_pid", *keys).agg(F.sum("cnt").alias("_sub"))
    by_group = Window.partitionBy(*keys)
    offsets = subtotals.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(k).alias(f"_o_{k}") for k in keys],
        F.coalesce(
            F.sum("_sub").over(by_group.orderBy("_pid")
                               .rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
        F.sum("_sub").over(by_group).alias("n"),
    )

    local = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("_local", F.coalesce(F.sum("cnt").over(local), F.lit(0)))
    cond = ranked["_pid"] == offsets["_o_pid"]
    for k in keys:
        cond = cond & ranked[k].eqNullSafe(offsets[f"_o_{k}"])
    joined = ranked.join(offsets, cond, "inner")
    return joined.select(
        *keys, value, "cnt", *extra.keys(),
        (F.col("_local") + F.col("_offset")).cast("bigint").alias("before"),
        F.col("n").cast("bigint").alias("n"),
    )


def _lerp(lo: Column, hi: Column, t: Column) -> Column:
    """Linear interpolation the way NumPy evaluates it (stable near both ends)."""
    diff = hi - lo
    return F.when(t >= 0.5, hi - diff * (F.lit(1.0) - t)).otherwise(lo + diff * t)


CELL_VALUES = 1_000_000      # values that may be sorted in one task
CELL_PARTS = 4096            # parts into which a larger cell is cut
SENT_CELLS = 500_000         # cells that are sent to the rows; with more, rows and cells meet by group


def exact_percentiles(df: DataFrame, value: str, ps: Mapping[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact linearly interpolated percentiles per group (position p * (n - 1), NULL values ignored).

    Returns the group keys, ``n`` (non-NULL values) and one column per entry
    of ``ps`` (name -> fraction).  Groups with no value do not appear.  ``df`` is
    computed once, down to the columns needed.
    """
    return stored_percentiles(computed_once(df.where(F.col(value).isNotNull()).select(*by, value)), value, ps, by)


def stored_percentiles(df: DataFrame, value: str, ps: Mapping[str, float], by: Sequence[str] = (),
                       weight: str | None = None) -> DataFrame:
    """:func:`exact_percentiles` of rows that are cheap to read several times.

    A group starts as one cell.  Cells with more than ``CELL_VALUES`` values are
    cut into parts, of which only those with a wanted position stay, until all
    cells are small enough to sort.  ``weight`` names a column that says how often a
    row counts.
    """
    keys, v = list(by), F.col(value).cast("double")
    # Ascends with the value and spreads values of all magnitudes over the grid.
    place = F.signum(v) * F.log1p(F.abs(v))
    rows = df.where(v.isNotNull()).select(
        *keys, v.alias("_v"), place.alias("_s"), (F.col(weight) if weight else F.lit(1)).cast("bigint").alias("_w"))
    size = [F.sum("_w").alias("size"), F.min("_s").alias("low"), F.max("_s").alias("high")]
    cells = computed_once(rows.groupBy(*keys).agg(*size).where("size > 0")
                          .select("*", F.col("size").alias("n"), F.lit(0).cast("bigint").alias("before")))
    position = lambda p: F.lit(float(p)) * (F.col("n") - 1)
    wanted = F.array(*[edge(position(p)) for p in ps.values() for edge in (F.floor, F.ceil)])

    def inside() -> DataFrame:
        """The rows of the cells, with each one's ``n`` and ``before``."""
        own = cells.drop("size").withColumnsRenamed({k: f"_of_{k}" for k in keys})
        # A shuffle on the group would gather the rows of a large group in one task.
        own = F.broadcast(own) if found["cells"] <= SENT_CELLS else own
        held = (rows["_s"] >= own["low"]) & (rows["_s"] <= own["high"])
        for k in keys:
            held &= rows[k].eqNullSafe(own[f"_of_{k}"])
        return rows.join(own, held)

    def from_before(order: str, count: str) -> Column:
        """Values of the group in front of a row, for rows sorted within their cell."""
        earlier = Window.partitionBy(*keys, "before").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.col("before") + F.coalesce(F.sum(count).over(earlier), F.lit(0))

    large = (F.col("size") > CELL_VALUES) & (F.col("low") < F.col("high"))
    state = [F.count(F.lit(1)).alias("cells"), F.count_if(large).alias("large")]
    while (found := cells.agg(*state).first())["large"]:
        share = F.try_divide(F.col("_s") - F.col("low"), F.col("high") - F.col("low"))
        part = F.coalesce(F.least(F.floor(share * CELL_PARTS), F.lit(CELL_PARTS - 1)), F.lit(0))
        parts = (inside().groupBy(*keys, "n", "before", part.alias("part")).agg(*size)
                 .withColumn("before", from_before("part", "size")))
        holds = F.exists(wanted, lambda at: (at >= F.col("before")) & (at < F.col("before") + F.col("size")))
        cells = computed_once(parts.where(holds).select(*keys, "size", "low", "high", "n", "before"))

    ranked = (inside().groupBy(*keys, "n", "before", "_v").agg(F.sum("_w").alias("count"))
              .withColumn("before", from_before("_v", "count")))
    at = lambda place: F.max(F.when((place >= F.col("before")) & (place < F.col("before") + F.col("count")), F.col("_v")))
    ends = ranked.groupBy(*keys, "n").agg(*[
        at(edge(position(p))).alias(f"_{name}_{end}") for name, p in ps.items() for end, edge in (("lo", F.floor), ("hi", F.ceil))])
    return ends.select(*keys, "n", *[
        _lerp(F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), position(p) - F.floor(position(p))).alias(name)
        for name, p in ps.items()])


def positions(ranks: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per original value with its 1-based sorted position in the group."""
    return ranks.select(
        *by, value, "n",
        F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("cnt"))).alias("position"),
    )


def dense_codes(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Number the distinct non-NULL labels of each column from 0 in sorted order: ``column_name``, ``label``, ``code``.

    One scan serves all columns, and distinct labels are few.
    """
    labels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns])
    distinct = df.select(F.inline(labels)).where("label IS NOT NULL").distinct()
    order = Window.partitionBy("column_name").orderBy("label")
    return distinct.withColumn("code", (F.row_number().over(order) - 1).cast("bigint"))


def sorted_array_percentile(sorted_values: Column, p: float) -> Column:
    """Linearly interpolated percentile of an ascending array (for small tables).

    Used on per-country or per-currency result tables, whose size is bounded
    by the number of groups, after ``array_sort(collect_list(...))``.
    """
    n = F.size(sorted_values)
    pos = F.lit(float(p)) * (n - 1)
    lo = F.element_at(sorted_values, (F.floor(pos) + 1).cast("int")).cast("double")
    hi = F.element_at(sorted_values, (F.ceil(pos) + 1).cast("int")).cast("double")
    return F.when(n > 0, _lerp(lo, hi, pos - F.floor(pos)))
