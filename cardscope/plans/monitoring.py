"""Watching acceptance and chargeback risk: what changed, where it drops, which payments are at risk.

Payments are summed up before any window or model sees them, so the tables
behind these results are bounded by days, months, countries and segments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardscope.functions.money import to_usd
from cardscope.plans.marts import risk_factors

SEGMENTS = ["card_country", "transaction_currency", "transaction_source", "transaction_amount_usd_bucket"]


def acceptance_change_drivers(txns: DataFrame, dimensions: list[str] = SEGMENTS) -> DataFrame:
    """Each month's change in acceptance rate split into a changed mix of payments and changed rates, per segment.

    The effects of all segments of a dimension add up to the month's change.
    """
    segments = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment")) for d in dimensions])
    counts = (txns.where("transaction_date IS NOT NULL")
              .select(F.trunc("transaction_date", "month").alias("month"), "is_accepted", F.inline(segments))
              .groupBy("month", "dimension", "segment").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_accepted").alias("accepted")))
    # Each count belongs to its own month and, as the one before, to the next.
    none = F.lit(0).cast("bigint")
    own = counts.withColumns({"n_before": none, "accepted_before": none})
    before = counts.select(F.add_months("month", 1).alias("month"), "dimension", "segment", none.alias("n"), none.alias("accepted"),
                           F.col("n").alias("n_before"), F.col("accepted").alias("accepted_before"))
    sums = own.unionByName(before).groupBy("month", "dimension", "segment").agg(
        *[F.sum(c).alias(c) for c in ("n", "accepted", "n_before", "accepted_before")])
    whole = lambda c: F.sum(c).over(Window.partitionBy("month", "dimension"))
    rates = sums.select(
        "month", "dimension", "segment",
        F.try_divide(F.col("n").cast("double"), whole("n")).alias("share"),
        F.try_divide(F.col("n_before").cast("double"), whole("n_before")).alias("previous_share"),
        F.try_divide(F.col("accepted").cast("double"), F.col("n")).alias("acceptance_rate"),
        F.try_divide(F.col("accepted_before").cast("double"), F.col("n_before")).alias("previous_rate"),
        F.try_divide(whole("accepted_before").cast("double"), whole("n_before")).alias("overall"))
    earlier = F.coalesce("previous_rate", "overall")
    return (rates.where("share IS NOT NULL AND previous_share IS NOT NULL")       # both months have payments
            .withColumn("mix_effect", (F.col("share") - F.col("previous_share")) * (earlier - F.col("overall")))
            .withColumn("rate_effect", F.coalesce(F.col("share") * (F.col("acceptance_rate") - earlier), F.lit(0.0)))
            .drop("overall"))


def acceptance_drop_alerts(staged: DataFrame, days: int = 7, z_limit: float = -3.0, least_payments: int = 100) -> DataFrame:
    """Each country's daily acceptance rate against its own ``days`` before, with an alert where it drops sharply."""
    daily = (staged.where("txn_date IS NOT NULL AND card_country IS NOT NULL").groupBy("card_country", "txn_date")
             .agg(F.count(F.lit(1)).alias("transactions"), F.count_if(F.col("transaction_state") == "ACCEPTED").alias("accepted")))
    week = Window.partitionBy("card_country").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    compared = daily.select(
        "card_country", "txn_date", "transactions", (F.col("accepted") / F.col("transactions")).alias("acceptance_rate"),
        F.coalesce(F.sum("transactions").over(week), F.lit(0)).alias("baseline_transactions"),
        (F.sum("accepted").over(week) / F.sum("transactions").over(week)).alias("baseline_rate"))
    b = F.col("baseline_rate")
    z = F.when((b > 0) & (b < 1), (F.col("acceptance_rate") - b) / F.sqrt(b * (1 - b) / F.col("transactions")))
    alert = (F.round("z_score", 6) < z_limit) & (F.col("baseline_transactions") >= least_payments)
    return compared.withColumn("z_score", z).withColumn("is_alert", F.coalesce(alert, F.lit(False)))


def misconverted_payments(staged: DataFrame, rates: DataFrame, max_deviation: float = 0.1) -> DataFrame:
    """Payments whose own exchange rate strays from their day's rate, with the USD amount they should have."""
    rates = rates.withColumnsRenamed({"txn_date": "rate_date", "currency": "rate_currency"})
    same = (staged["txn_date"] == rates["rate_date"]) & (staged["transaction_currency"] == rates["rate_currency"])
    deviation = F.col("transaction_fx_rate").cast("double") / F.col("daily_rate") - 1
    return (staged.where("transaction_amount_usd IS NOT NULL").join(rates, same).withColumn("deviation", deviation)
            .where(F.abs("deviation") > max_deviation)
            .select("transaction_ref", "txn_date", "transaction_currency", "transaction_amount", "transaction_fx_rate",
                    "transaction_amount_usd", "daily_rate", "deviation",
                    to_usd("transaction_amount", "daily_rate").alias("corrected_amount_usd")))


def _flags() -> dict[str, Column]:
    return {name: F.coalesce(flag, F.lit(False)).cast("int") for name, flag in risk_factors().items()}


def fit_chargeback_risk(txns: DataFrame, maturity_days: int = 120, oldest_days: int = 999) -> dict[str, float]:
    """Intercept and coefficients of a ridge logistic regression of chargebacks on the risk factors of mature payments.

    Payments with the same factors are counted first, so the fit sees one row for
    each of at most 32 combinations, however many payments there are.
    """
    flags = _flags()
    mature = txns.where(F.col("is_accepted") & (F.col("transaction_age_days") > maturity_days)
                        & (F.col("transaction_age_days") <= oldest_days))
    rows = mature.groupBy(*[flag.alias(name) for name, flag in flags.items()]).agg(
        F.count(F.lit(1)), F.count_if("is_chargeback")).collect()
    seen = np.array([tuple(r) for r in rows], float).reshape(-1, len(flags) + 2)
    x, n, back = np.column_stack([np.ones(len(seen)), seen[:, :-2]]), seen[:, -2], seen[:, -1]
    w = np.zeros(len(flags) + 1)
    loss = lambda w: n @ np.logaddexp(0, x @ w) - back @ (x @ w) + w @ w / 2
    for _ in range(100):                                  # Newton steps, halved until they gain
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (n * p - back) + w
        step = np.linalg.solve((x.T * (n * p * (1 - p))) @ x + np.eye(len(w)), gradient)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-12:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-12:
            break
    return dict(zip(["intercept", *flags], map(float, w)))


def chargeback_risk_scores(txns: DataFrame, model: dict[str, float], maturity_days: int = 120) -> DataFrame:
    """Young accepted payments with the probability of a chargeback by :func:`fit_chargeback_risk`."""
    z = sum((flag * model[name] for name, flag in _flags().items()), F.lit(model["intercept"]))
    return txns.where(F.col("is_accepted") & (F.col("transaction_age_days") < maturity_days)).select(
        "transaction_ref", "card_country", "transaction_amount_usd", (1 / (1 + F.exp(-z))).alias("chargeback_probability"))
