"""Profiling of raw tables: sizes, types, missing values, cardinality, frequencies.

Per-column statistics are computed in one aggregation over the table and
then unpivoted, so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscope.operators.joins import attach_scalars
from cardscope.operators.ranks import exact_percentiles, stored_percentiles
from cardscope.session import computed_once

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                 T.DoubleType, T.DecimalType)
TIMESTAMP_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _unpivot_row(one_row: DataFrame, name_col: str, names: Sequence[str],
                 value_cols: dict[str, list[str]]) -> DataFrame:
    """Turn a one-row aggregate with per-column fields into one row per column name."""
    entries = []
    for i, column in enumerate(names):
        fields = [F.lit(column).alias(name_col)]
        for out_name, sources in value_cols.items():
            fields.append(F.col(sources[i]).alias(out_name))
        entries.append(F.struct(*fields))
    return one_row.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def table_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column counts by stored type, per table."""
    parts = []
    for name, df in tables.items():
        types = [f.dataType for f in df.schema.fields]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(types)).alias("column_count"),
            F.lit(sum(isinstance(t, T.StringType) for t in types)).alias("string_columns"),
            F.lit(sum(isinstance(t, NUMERIC_TYPES) for t in types)).alias("numeric_columns"),
            F.lit(sum(isinstance(t, (T.TimestampType, T.TimestampNTZType)) for t in types))
            .alias("timestamp_columns"),
            F.lit(sum(isinstance(t, T.BooleanType) for t in types)).alias("boolean_columns"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_values(df: DataFrame) -> DataFrame:
    """NULL and non-NULL counts and NULL percentage per column."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)])
    long = _unpivot_row(agg, "column_name", cols,
                        {"null_count": [f"__null_{i}" for i in range(len(cols))],
                         "rows": ["__rows"] * len(cols)})
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("rows") - F.col("null_count")).cast("bigint").alias("non_null_count"),
        F.try_divide(F.col("null_count") * 100.0, F.col("rows")).alias("null_pct"),
    )


def completeness_summary(df: DataFrame) -> DataFrame:
    """Rows, missing cells, and number and percentage of rows without any."""
    missing = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    rows, complete = F.count(F.lit(1)), F.count_if(missing == 0)
    return df.agg(rows.alias("row_count"), F.coalesce(F.sum(missing), F.lit(0)).alias("missing_cells"),
                  complete.alias("complete_rows"),
                  F.try_divide(complete * 100.0, rows).alias("complete_rows_pct"))


def missing_patterns(df: DataFrame) -> DataFrame:
    """Row count per combination of NULL columns (listed in table order)."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in df.columns])
    pattern = F.filter(names, lambda x: x.isNotNull())
    return (df.groupBy(pattern.alias("missing_columns"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def missing_correlation(df: DataFrame) -> DataFrame:
    """Pearson correlation of the NULL indicators of every pair of columns.

    Indicators are 0/1, so the correlation follows exactly from integer
    counts: n, the NULL count of each column and the joint NULL count of each
    pair.  Each row contributes only the pairs of its own NULL columns (at most
    columns^2, none for a complete row), counted map-side.
    """
    cols = df.columns
    spark = df.sparkSession
    positions = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(i)) for i, c in enumerate(cols)]),
                         lambda x: x.isNotNull())
    joint = (df.select(positions.alias("ns")).where(F.size("ns") > 0)
             .select(F.explode("ns").alias("a"), "ns").select("a", F.explode("ns").alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("ab")))
    singles = joint.where(F.col("a") == F.col("b")).select(F.col("a").alias("i"), F.col("ab").alias("s"))
    pairs = spark.createDataFrame(
        [(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols) if i < j],
        "i int, j int, column_a string, column_b string")
    total = df.agg(F.count(F.lit(1)).alias("n"))
    counted = (pairs
               .join(singles.select(F.col("i"), F.col("s").alias("sa")), "i", "left")
               .join(singles.select(F.col("i").alias("j"), F.col("s").alias("sb")), "j", "left")
               .join(joint.select(F.col("a").alias("i"), F.col("b").alias("j"), "ab"), ["i", "j"], "left"))
    counted = attach_scalars(counted, total)
    n = F.col("n").cast("double")
    sa = F.coalesce(F.col("sa"), F.lit(0)).cast("double")
    sb = F.coalesce(F.col("sb"), F.lit(0)).cast("double")
    sab = F.coalesce(F.col("ab"), F.lit(0)).cast("double")
    va, vb = n * sa - sa * sa, n * sb - sb * sb
    return counted.select(
        "column_a", "column_b",
        F.when((va > 0) & (vb > 0), (n * sab - sa * sb) / F.sqrt(va * vb)).alias("correlation"))


def missing_by_group(df: DataFrame, key: str) -> DataFrame:
    """NULL cells over all columns per group (non-NULL keys), for groups with any."""
    cells = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(cells).cast("bigint").alias("null_cells"))
            .where(F.col("null_cells") > 0))


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column."""
    long = computed_once(df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("e")).select("e.*").where("value IS NOT NULL"))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quartiles = stored_percentiles(long, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                                  by=["column_name"]).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(moments, "column_name", "left").join(quartiles, "column_name", "left")
            .select("column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    "mean", "std", "min", "p25", "p50", "p75", "max"))


def describe_timestamp(df: DataFrame, column: str) -> DataFrame:
    """count, mean, range and quartiles of a timestamp column without zone."""
    when = F.col(column).cast("timestamp_ntz")
    micros = df.select(when.alias("at"), F.unix_micros(when.cast("timestamp")).alias("us"))
    moment = lambda c: F.timestamp_micros(F.round(c).cast("bigint")).cast("timestamp_ntz")
    # A decimal mean is exact; a double sum of microseconds would not be.
    overall = micros.agg(F.count("us").alias("count"), F.avg(F.col("us").cast("decimal(20,0)")).alias("mean"),
                         F.min("at").alias("min"), F.max("at").alias("max"))
    quartiles = exact_percentiles(micros, "us", {"p25": 0.25, "p50": 0.5, "p75": 0.75}).drop("n")
    return attach_scalars(overall, quartiles).select(
        F.lit(column).alias("column_name"), "count", moment("mean").alias("mean"), "min",
        *[moment(p).alias(p) for p in ("p25", "p50", "p75")], "max")


def _text_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("e")).select("e.*").where(F.col("value").isNotNull())


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, non-NULL value), compared exactly, with the value's share."""
    counts = _text_long(df, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count"))
    return counts.withColumn(
        "share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy("column_name")))


def _digest_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column and distinct non-NULL value, with values as digests of 16 bytes, however long they are."""
    return (_text_long(df, columns).groupBy("column_name", _digest("value").alias("digest"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _digest(value: str) -> Column:
    return F.unhex(F.md5(value))


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its frequency.

    Digests are counted, and the most frequent ones looked up in a second scan.
    In a column without any repeated value all are equally frequent.
    """
    counts = computed_once(_digest_counts(df, columns))
    per_col = counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("distinct_count"), F.max("cnt").alias("freq"))
    most = (counts.join(per_col, "column_name").where((F.col("cnt") == F.col("freq")) & (F.col("freq") > 1))
            .select("column_name", "digest", F.lit(True).alias("is_most")))
    values = _text_long(df, columns).withColumn("digest", _digest("value"))
    tops = values.join(most, ["column_name", "digest"], "left").groupBy("column_name").agg(
        F.coalesce(F.min(F.when(F.col("is_most"), F.col("value"))), F.min("value")).alias("top"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return names.join(per_col, "column_name", "left").join(tops, "column_name", "left").select(
        "column_name", number("count"), number("distinct_count"), "top", number("freq"))


def column_cardinality(df: DataFrame, columns: Sequence[str], approximate: bool = False,
                       rsd: float = 0.01) -> DataFrame:
    """Distinct non-NULL values per column, exact or with HyperLogLog++."""
    if approximate:
        # One sketch per column name in long form: a single aggregate keeps
        # the generated code small even with many columns.
        counts = (_text_long(df, columns).groupBy("column_name")
                  .agg(F.approx_count_distinct("value", rsd).alias("distinct_count")))
    else:
        counts = _digest_counts(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"))


TEXT_TYPES = (T.StringType, T.VarcharType, T.CharType)


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keep the text columns (``kind="text"``) or the numeric columns (``"numeric"``).

    Booleans, dates and timestamps are neither.
    """
    wanted = {"text": TEXT_TYPES, "numeric": NUMERIC_TYPES}[kind]
    return df.select([f.name for f in df.schema.fields if isinstance(f.dataType, wanted)])


def drop_all_null_columns(df: DataFrame) -> DataFrame:
    """Remove the columns that hold no value at all (one aggregation over the table)."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)]).first()
    return df.select([c for i, c in enumerate(df.columns) if counts[f"c{i}"] > 0])


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a sample)."""
    return df.orderBy(*order).limit(n)
