"""Data-quality checks.  Each check returns its violating rows: empty means pass.

A predicate that evaluates to NULL is not a violation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardscope.functions.money import rate_pct


ROWS_PER_TASK = 1 << 18      # rows that one task compares for duplicates


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: Sequence[str] | str) -> DataFrame:
    """Non-NULL values occurring more than once, with their counts."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the accepted list (compared exactly), with counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_records")))


def duplicate_rows(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Rows beyond the first of each group of identical rows (NULL equals NULL).

    All texts of a row are compared by one SHA-256 digest of 32 bytes, so that
    memory and shuffles do not grow with their length.  Each text is preceded by its
    length in bytes, which tells ("ab", "c") from ("a", "bc").  Rows are dealt out by
    digest over as many tasks as their number needs, which bounds the groups of a task.
    """
    fields = [f for f in df.schema.fields if f.name not in set(ignore)]
    texts = [F.col(f"`{f.name}`") for f in fields if f.dataType == T.StringType()]
    others = [F.col(f"`{f.name}`") for f in fields if f.dataType != T.StringType()]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    digest = [F.unhex(F.sha2(F.concat(*marked), 256)).alias("__texts")] if texts else []
    rows = df.select(*digest, *others)
    if texts:
        rows = rows.repartition(df.count() // ROWS_PER_TASK + 1, "__texts")
    return (rows.groupBy(*[c.alias(f"__{k}") for k, c in enumerate(others)], *["__texts"] * len(digest)).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")))


def conflicting_values(df: DataFrame, key: str, value: str, out: str = "distinct_states") -> DataFrame:
    """Non-NULL keys carrying more than one distinct non-NULL value."""
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct(value).alias(out))
            .where(F.col(out) > 1))


DEFAULT_AS_OF = dt.datetime(2024, 11, 1)


def value_anomalies(frame: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Negative and zero amounts, event times after ``as_of`` and failed conversions."""
    return frame.agg(
        F.count_if(F.col("amount") < 0).cast("bigint").alias("negative_amounts"),
        F.count_if(F.col("amount") == 0).cast("bigint").alias("zero_amounts"),
        F.count_if(F.col("date_time") > F.lit(as_of).cast("timestamp_ntz")).cast("bigint")
        .alias("future_timestamps"),
        F.count_if(F.col("amount_usd").isNull()).cast("bigint").alias("failed_conversions"),
    )


def invalid_codes(df: DataFrame, col: str, length: int = 3) -> DataFrame:
    """Non-NULL values whose length in characters differs from ``length``, with counts."""
    return (df.where(F.col(col).isNotNull() & (F.length(col) != length))
            .groupBy(col).agg(F.count(F.lit(1)).alias("row_count")))


# ------------------------------------------------- checks on reporting tables

def rate_bounds(perf: DataFrame, lo: float = 0, hi: float = 100) -> DataFrame:
    """Performance rows whose acceptance rate lies outside [lo, hi]."""
    return perf.where(~F.col("acceptance_rate_pct").between(lo, hi))


def rates_sum_to_100(perf: DataFrame, tol: float = 0.1) -> DataFrame:
    """Rows where rounded acceptance and decline rates miss 100 by more than ``tol``."""
    acc, dec = (rate_pct(c, "total_transactions").cast("decimal(12,4)")      # exact sums at the limit
                for c in ("accepted_transactions", "declined_transactions"))
    return perf.where(F.abs(acc + dec - 100) > F.lit(Decimal(str(tol))))


def count_consistency(perf: DataFrame) -> DataFrame:
    """Rows whose total differs from accepted + declined."""
    return perf.where(F.col("total_transactions")
                      != F.col("accepted_transactions") + F.col("declined_transactions"))


def volume_consistency(perf: DataFrame, tol: float = 0.01) -> DataFrame:
    """Rows whose total USD differs from accepted + declined USD by more than ``tol``."""
    diff = F.col("total_volume_usd") - (F.col("accepted_volume_usd") + F.col("declined_volume_usd"))
    return perf.where(F.abs(diff) > F.lit(tol))


def chargeback_rate_reasonable(dash: DataFrame, max_pct: float = 5, min_count: int = 10) -> DataFrame:
    """Dashboard groups with a chargeback rate over ``max_pct`` and more than ``min_count`` chargebacks."""
    return dash.where((F.col("chargeback_rate_pct") > max_pct)
                      & (F.col("chargeback_transactions") > min_count))


def weekend_calendar_consistency(dash: DataFrame, calendar: DataFrame) -> DataFrame:
    """Dates where the dashboard's weekend counts disagree with the calendar.

    A weekend date with payments must have weekend payments, and a weekday
    must have none.
    """
    per_date = dash.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.sum("total_transactions").alias("total_transactions"),
        F.sum("weekend_transactions").alias("weekend_transactions"),
    )
    cal = calendar.select(F.col("date").alias("transaction_date"), "weekend")
    joined = per_date.join(cal, "transaction_date", "inner")
    return joined.where(
        (F.col("weekend") & (F.col("total_transactions") > 0) & (F.col("weekend_transactions") == 0))
        | (~F.col("weekend") & (F.col("weekend_transactions") > 0)))


def freshness(latest: dict[str, DataFrame], as_of: dt.date, max_days: int = 3650) -> DataFrame:
    """One row per model whose latest date is more than ``max_days`` before ``as_of``.

    ``latest`` maps a model name to a one-column DataFrame of its dates.
    """
    parts = []
    for name, dates in latest.items():
        col = dates.columns[0]
        parts.append(dates.agg(F.max(col).alias("latest_date")).select(
            F.lit(name).alias("model_name"), "latest_date",
            F.datediff(F.lit(as_of), F.col("latest_date")).alias("days_since_latest")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("days_since_latest") > max_days)
