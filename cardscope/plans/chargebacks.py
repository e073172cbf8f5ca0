"""Chargeback analyses over the chargeback frame.

Rates divide by different populations, as each analysis states: the
overview divides true chargebacks by accepted payments, the cohort, country,
currency and trend analyses by all payments.  Payment age is whole 24-hour
spans from a payment's event time to the latest event time of the frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscope.functions.buckets import COHORT_EDGES, COHORT_LABELS, cut_bins
from cardscope.functions.dates import elapsed_days
from cardscope.functions.numeric import round_half_even
from cardscope.operators.aggregates import flag_share, rolling_mean, safe_corr
from cardscope.operators.joins import attach_scalars
from cardscope.operators.ranks import exact_percentiles, stored_percentiles
from cardscope.operators.stats import linear_fit
from cardscope.plans.frames import CHARGEBACK_FRAME_SQL, NOTEBOOK_FRAME_SQL
from cardscope.session import computed_once



def _cb() -> F.Column:
    return F.col("has_chargeback")


MATURE_BINS = ["120-150d", "150-180d", "180-210d", "210d+"]
MATURITY_DAYS = 120


def with_age(cb_frame: DataFrame, frame: DataFrame | None = None) -> DataFrame:
    """Add ``age``: whole days from ``date_time`` to the latest ``date_time`` of the frame.

    ``frame``, the payments that ``cb_frame`` was joined from, has the same
    latest time and gives it without the join.
    """
    latest = (cb_frame if frame is None else frame).agg(F.max("date_time").alias("__latest"))
    return (attach_scalars(cb_frame, latest)
            .withColumn("age", elapsed_days("date_time", "__latest").cast("bigint")))


def chargeback_overview(acceptance: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Records, true chargebacks, accepted payments and chargebacks per accepted payment."""
    records = chargebacks.agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.lower(F.trim("chargeback")) == "true").cast("bigint").alias("true_chargebacks"))
    accepted = acceptance.agg(F.count_if(F.col("state") == "ACCEPTED").cast("bigint")
                              .alias("accepted_payments"))
    return attach_scalars(records, accepted).select(
        "record_count", "true_chargebacks", "accepted_payments",
        F.coalesce(F.try_divide(F.col("true_chargebacks").cast("double"), F.col("accepted_payments")),
                   F.lit(0.0)).alias("chargeback_rate"))


def chargeback_age_profile(aged: DataFrame) -> DataFrame:
    """Age range of all payments and the age distribution of charged-back payments."""
    age = F.col("age")
    overall = aged.agg(F.min(age).alias("min_age_all"), F.max(age).alias("max_age_all"),
                       F.count(F.when(_cb(), age)).alias("cb_count"),
                       F.avg(F.when(_cb(), age)).alias("cb_mean"),
                       F.min(F.when(_cb(), age)).alias("cb_min"),
                       F.max(F.when(_cb(), age)).alias("cb_max"))
    quart = exact_percentiles(aged.where(_cb()), "age", {"cb_q1": 0.25, "cb_median": 0.5, "cb_q3": 0.75})
    return attach_scalars(overall, quart.drop("n")).select(
        "min_age_all", "max_age_all", F.col("cb_count").cast("bigint").alias("cb_count"), "cb_mean",
        "cb_min", "cb_q1", "cb_median", "cb_q3", "cb_max")


def counts_by_age(aged: DataFrame) -> DataFrame:
    """Payments, accepted payments and chargebacks per date and age.

    The trends and the projection all derive from this small table, so payments
    and chargeback records are joined once.
    """
    return aged.groupBy(F.to_date("date_time").alias("date"), "age").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("state") == "ACCEPTED").alias("accepted"),
        F.count_if(_cb()).alias("chargebacks"),
        F.max("date_time").alias("latest"))


def chargeback_age_cohorts(aged: DataFrame) -> DataFrame:
    """Chargebacks, payments and rate per right-closed age bin; empty bins left out."""
    binned = aged.withColumn("age_bin", cut_bins(F.col("age"), COHORT_EDGES, COHORT_LABELS))
    return (binned.where(F.col("age_bin").isNotNull()).groupBy("age_bin")
            .agg(F.count_if(_cb()).cast("bigint").alias("chargebacks"),
                 F.count(F.lit(1)).alias("payments"))
            .withColumn("rate", F.col("chargebacks") / F.col("payments")))


def chargeback_projection(counts: DataFrame, overview: DataFrame,
                          maturity_days: int = MATURITY_DAYS) -> DataFrame:
    """Chargebacks still to come on young payments, projected from mature cohorts.

    ``counts`` comes from :func:`counts_by_age`.  ``projected_rate`` is the
    chargeback rate over the mature bins that hold a chargeback; young payments
    (age below ``maturity_days``) are assumed to end at that rate.  NULL
    projections when no mature bin exists.
    """
    young = F.col("age") < maturity_days
    bins = counts.groupBy(cut_bins(F.col("age"), COHORT_EDGES, COHORT_LABELS).alias("age_bin")).agg(
        F.sum("chargebacks").alias("chargebacks"), F.sum("payments").alias("payments"),
        *[F.sum(F.when(young, F.col(c))).alias(f"young_{c}") for c in ("chargebacks", "payments", "accepted")])
    mature = F.col("age_bin").isin(MATURE_BINS) & (F.col("chargebacks") > 0)
    rates = bins.agg(
        F.try_divide(F.sum(F.when(mature, F.col("chargebacks"))).cast("double"),
                     F.sum(F.when(mature, F.col("payments")))).alias("projected_rate"),
        F.try_divide(F.sum("young_chargebacks").cast("double"), F.sum("young_payments")).alias("young_rate"),
        F.coalesce(F.sum("young_accepted"), F.lit(0)).cast("bigint").alias("young_accepted"))
    joined = attach_scalars(rates, overview)
    additional = F.col("young_accepted") * (F.col("projected_rate") - F.col("young_rate"))
    return joined.select(
        "projected_rate", "young_rate", "young_accepted",
        additional.alias("additional"),
        F.col("chargeback_rate").alias("current_rate"),
        F.try_divide(F.col("true_chargebacks") + additional, F.col("accepted_payments").cast("double"))
        .alias("projected_total_rate"))


def chargeback_by_key(cb_frame: DataFrame, key: str, min_count: int = 50, k: int = 10) -> DataFrame:
    """Groups with at least ``min_count`` payments ranked by chargeback rate over all payments."""
    per = (cb_frame.where(F.col(key).isNotNull()).groupBy(key)
           .agg(F.count_if(_cb()).cast("bigint").alias("chargebacks"),
                F.count(F.lit(1)).alias("payments"))
           .where(F.col("payments") >= min_count)
           .withColumn("rate", round_half_even(F.col("chargebacks") / F.col("payments"), 4)))
    return per.orderBy(F.desc("rate"), F.asc(key)).limit(k).select(key, "chargebacks", "payments", "rate")


def chargeback_amounts(cb_frame: DataFrame) -> DataFrame:
    """USD mean and median with and without a chargeback, and the overall 95th percentile."""
    rows = computed_once(cb_frame.where(F.col("amount_usd").isNotNull()).select("has_chargeback", "amount_usd"))
    per = rows.groupBy("has_chargeback").agg(F.avg("amount_usd").alias("mean_usd"))
    # Each amount counts in its own group and in the whole, whose flag is NULL.
    both = F.explode(F.array("has_chargeback", F.lit(None))).alias("has_chargeback")
    found = computed_once(stored_percentiles(rows.select(both, "amount_usd"), "amount_usd", {"median_usd": 0.5, "p95_all": 0.95},
                                             by=["has_chargeback"]))
    overall = found.where("has_chargeback IS NULL").agg(F.first("p95_all").alias("p95_all"))
    return attach_scalars(per.join(found.drop("p95_all"), "has_chargeback"), overall).select(
        "has_chargeback", F.col("n").alias("row_count"), "mean_usd", "median_usd", "p95_all")


def daily_chargeback_trend(counts: DataFrame, projection: DataFrame,
                           maturity_days: int = MATURITY_DAYS) -> DataFrame:
    """Daily chargeback rate with a 7-row moving average; recent days carry the projected rate."""
    daily = (counts.where(F.col("date").isNotNull()).groupBy("date")
             .agg(F.sum("chargebacks").cast("bigint").alias("chargebacks"),
                  F.sum("payments").cast("bigint").alias("payments"), F.max("latest").alias("latest"))
             .withColumn("rate", F.col("chargebacks") / F.col("payments"))
             .withColumn("ma7_rate", rolling_mean("rate", "date"))
             .withColumn("latest", F.max("latest").over(Window.partitionBy())))
    cut = F.col("latest") - F.expr(f"INTERVAL {int(maturity_days)} DAYS")
    joined = attach_scalars(daily, projection.select("projected_rate"))
    recent = F.col("date").cast("timestamp_ntz") >= cut
    return joined.select("date", "chargebacks", "payments", "rate", "ma7_rate",
                         F.when(recent, F.col("projected_rate")).alias("projected_rate"))


def monthly_chargeback_trend(counts: DataFrame, projection: DataFrame,
                             maturity_days: int = MATURITY_DAYS) -> DataFrame:
    """Per calendar month: chargebacks, payments, rate and mean age; young months get the projection."""
    monthly = (counts.where(F.col("date").isNotNull())
               .groupBy(F.trunc("date", "month").alias("month"))
               .agg(F.sum("chargebacks").cast("bigint").alias("chargebacks"),
                    F.sum("payments").cast("bigint").alias("payments"),
                    (F.sum(F.col("age") * F.col("payments")) / F.sum("payments")).alias("mean_age"))
               .withColumn("rate", F.col("chargebacks") / F.col("payments")))
    joined = attach_scalars(monthly, projection.select("projected_rate"))
    return joined.select("month", "chargebacks", "payments", "rate", "mean_age",
                         F.when(F.col("mean_age") < maturity_days, F.col("projected_rate"))
                         .alias("projected_rate"))


def acceptance_chargeback_correlation(frame: DataFrame, cb_frame: DataFrame,
                                      metrics: DataFrame) -> DataFrame:
    """Acceptance and chargeback rates per significant country, their correlation and a line."""
    significant = F.broadcast(metrics.select("country"))
    acc = (frame.join(significant, "country", "left_semi").groupBy("country")
           .agg(round_half_even(flag_share(F.col("state") == "ACCEPTED"), 4).alias("acceptance_rate")))
    cbr = (cb_frame.join(significant, "country", "left_semi").groupBy("country")
           .agg(round_half_even(flag_share(_cb()), 4).alias("chargeback_rate")))
    rates = acc.join(cbr, "country")
    fit = rates.agg(
        safe_corr(F.col("acceptance_rate"), F.col("chargeback_rate")).alias("correlation"),
        *linear_fit(F.col("acceptance_rate") * 100, F.col("chargeback_rate") * 100))
    return attach_scalars(rates, fit).select("country", "acceptance_rate", "chargeback_rate",
                                             "correlation", "slope", "intercept")


def chargeback_key_duplicates(staged_chargebacks: DataFrame) -> DataFrame:
    """Keys with more than one chargeback record and how many distinct flags they carry."""
    return (staged_chargebacks.groupBy("transaction_ref")
            .agg(F.count(F.lit(1)).alias("record_count"),
                 F.count_distinct("chargeback").alias("distinct_flags"))
            .where(F.col("record_count") > 1))


# DuckDB statements of the chargeback analyses over the raw tables, used to test them.
_AGED = f"""WITH cbf AS ({CHARGEBACK_FRAME_SQL}),
aged AS (SELECT *, CAST(floor(epoch_us(CAST((SELECT max(date_time) FROM cbf) AS TIMESTAMP)
                                        - CAST(date_time AS TIMESTAMP)) / 86400000000) AS BIGINT) AS age
         FROM cbf)"""

CHARGEBACK_OVERVIEW_SQL = """
SELECT record_count, true_chargebacks, accepted_payments,
       COALESCE(true_chargebacks / NULLIF(accepted_payments, 0), 0) AS chargeback_rate
FROM (SELECT COUNT(*) AS record_count,
             COUNT(*) FILTER (WHERE lower(trim(chargeback)) = 'true') AS true_chargebacks
      FROM chargeback_report),
     (SELECT COUNT(*) FILTER (WHERE state = 'ACCEPTED') AS accepted_payments FROM acceptance_report)
"""

CHARGEBACK_AGE_COHORTS_SQL = _AGED + """
, binned AS (SELECT *, CASE WHEN age > 0 AND age <= 30 THEN '0-30d' WHEN age > 30 AND age <= 60 THEN '30-60d'
                            WHEN age > 60 AND age <= 90 THEN '60-90d' WHEN age > 90 AND age <= 120 THEN '90-120d'
                            WHEN age > 120 AND age <= 150 THEN '120-150d' WHEN age > 150 AND age <= 180 THEN '150-180d'
                            WHEN age > 180 AND age <= 210 THEN '180-210d' WHEN age > 210 AND age <= 999 THEN '210d+'
                       END AS age_bin FROM aged)
SELECT age_bin, COUNT(*) FILTER (WHERE has_chargeback) AS chargebacks, COUNT(*) AS payments,
       COUNT(*) FILTER (WHERE has_chargeback) / COUNT(*) AS rate
FROM binned WHERE age_bin IS NOT NULL GROUP BY 1
"""

CHARGEBACK_AGE_PROFILE_SQL = _AGED + """
SELECT MIN(age) AS min_age_all, MAX(age) AS max_age_all,
       COUNT(age) FILTER (WHERE has_chargeback) AS cb_count, AVG(age) FILTER (WHERE has_chargeback) AS cb_mean,
       MIN(age) FILTER (WHERE has_chargeback) AS cb_min,
       quantile_cont(age, 0.25) FILTER (WHERE has_chargeback) AS cb_q1,
       quantile_cont(age, 0.5) FILTER (WHERE has_chargeback) AS cb_median,
       quantile_cont(age, 0.75) FILTER (WHERE has_chargeback) AS cb_q3,
       MAX(age) FILTER (WHERE has_chargeback) AS cb_max
FROM aged
"""

CHARGEBACK_PROJECTION_SQL = f"""
WITH cohorts AS ({CHARGEBACK_AGE_COHORTS_SQL}),
overview AS ({CHARGEBACK_OVERVIEW_SQL}),
{_AGED[len("WITH "):]},
mature AS (SELECT SUM(chargebacks) / SUM(payments) AS projected_rate FROM cohorts
           WHERE age_bin IN ('120-150d', '150-180d', '180-210d', '210d+') AND chargebacks > 0),
young AS (SELECT COUNT(*) FILTER (WHERE has_chargeback) / NULLIF(COUNT(*), 0) AS young_rate,
                 COUNT(*) FILTER (WHERE state = 'ACCEPTED') AS young_accepted FROM aged WHERE age < 120)
SELECT projected_rate, young_rate, young_accepted,
       young_accepted * (projected_rate - young_rate) AS additional,
       chargeback_rate AS current_rate,
       (true_chargebacks + young_accepted * (projected_rate - young_rate)) / NULLIF(accepted_payments, 0)
           AS projected_total_rate
FROM mature, young, overview
"""

CHARGEBACK_BY_COUNTRY_SQL = f"""
WITH cbf AS ({CHARGEBACK_FRAME_SQL})
SELECT country, COUNT(*) FILTER (WHERE has_chargeback) AS chargebacks, COUNT(*) AS payments,
       round_even(COUNT(*) FILTER (WHERE has_chargeback) / COUNT(*), 4) AS rate
FROM cbf WHERE country IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 50
ORDER BY rate DESC, country LIMIT 10
"""

CHARGEBACK_BY_CURRENCY_SQL = f"""
WITH cbf AS ({CHARGEBACK_FRAME_SQL})
SELECT currency, COUNT(*) FILTER (WHERE has_chargeback) AS chargebacks, COUNT(*) AS payments,
       round_even(COUNT(*) FILTER (WHERE has_chargeback) / COUNT(*), 4) AS rate
FROM cbf WHERE currency IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 50
ORDER BY rate DESC, currency LIMIT 8
"""

CHARGEBACK_AMOUNTS_SQL = f"""
WITH cbf AS ({CHARGEBACK_FRAME_SQL}), rows AS (SELECT * FROM cbf WHERE amount_usd IS NOT NULL)
SELECT has_chargeback, COUNT(*) AS row_count, AVG(amount_usd) AS mean_usd,
       quantile_cont(amount_usd, 0.5) AS median_usd,
       (SELECT quantile_cont(amount_usd, 0.95) FROM rows) AS p95_all
FROM rows GROUP BY 1
"""

DAILY_CHARGEBACK_TREND_SQL = f"""
WITH proj AS ({CHARGEBACK_PROJECTION_SQL}),
cbf AS ({CHARGEBACK_FRAME_SQL}),
daily AS (SELECT CAST(date_time AS DATE) AS date, COUNT(*) FILTER (WHERE has_chargeback) AS chargebacks,
                 COUNT(*) AS payments, COUNT(*) FILTER (WHERE has_chargeback) / COUNT(*) AS rate
          FROM cbf WHERE date_time IS NOT NULL GROUP BY 1)
SELECT date, chargebacks, payments, rate,
       CASE WHEN COUNT(*) OVER w = 7 THEN AVG(rate) OVER w END AS ma7_rate,
       CASE WHEN CAST(date AS TIMESTAMP) >= (SELECT max(date_time) FROM cbf) - INTERVAL 120 DAY
            THEN (SELECT projected_rate FROM proj) END AS projected_rate
FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

MONTHLY_CHARGEBACK_TREND_SQL = f"""
WITH proj AS ({CHARGEBACK_PROJECTION_SQL}),
{_AGED[len("WITH "):]}
SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, COUNT(*) FILTER (WHERE has_chargeback) AS chargebacks,
       COUNT(*) AS payments, COUNT(*) FILTER (WHERE has_chargeback) / COUNT(*) AS rate, AVG(age) AS mean_age,
       CASE WHEN AVG(age) < 120 THEN (SELECT projected_rate FROM proj) END AS projected_rate
FROM aged WHERE date_time IS NOT NULL GROUP BY 1
"""

ACCEPTANCE_CHARGEBACK_CORRELATION_SQL = f"""
WITH cbf AS ({CHARGEBACK_FRAME_SQL}),
frame AS ({NOTEBOOK_FRAME_SQL}),
sig AS (SELECT country FROM frame WHERE country IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 100),
acc AS (SELECT country, round_even(AVG(CASE WHEN state = 'ACCEPTED' THEN 1.0 ELSE 0.0 END), 4) AS acceptance_rate
        FROM frame WHERE country IN (SELECT country FROM sig) GROUP BY 1),
cb AS (SELECT country, round_even(AVG(CASE WHEN has_chargeback THEN 1.0 ELSE 0.0 END), 4) AS chargeback_rate
       FROM cbf WHERE country IN (SELECT country FROM sig) GROUP BY 1),
rates AS (SELECT * FROM acc JOIN cb USING (country)),
fit AS (SELECT CASE WHEN stddev_samp(acceptance_rate) > 0 AND stddev_samp(chargeback_rate) > 0
                    THEN corr(acceptance_rate, chargeback_rate) END AS correlation,
               regr_slope(chargeback_rate * 100, acceptance_rate * 100) AS slope,
               regr_intercept(chargeback_rate * 100, acceptance_rate * 100) AS intercept FROM rates)
SELECT country, acceptance_rate, chargeback_rate, correlation, slope, intercept FROM rates, fit
"""

CHARGEBACK_KEY_DUPLICATES_SQL = """
SELECT trim(external_ref) AS transaction_ref, COUNT(*) AS record_count,
       COUNT(DISTINCT lower(trim(chargeback)) = 'true') AS distinct_flags
FROM chargeback_report WHERE trim(external_ref) IS NOT NULL
GROUP BY 1 HAVING COUNT(*) > 1
"""
