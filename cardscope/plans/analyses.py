"""Exploratory analyses of acceptance by time, country and currency.

They run on the raw report or on the analysis frame (raw columns plus an
unrounded ``amount_usd``), compare text exactly as stored and treat only
``_accepted()`` / ``_declined()`` as those states.  Fact rows are only ever
aggregated; windows and rankings run on the aggregated tables (one row per
day, hour, country or currency).  Rounded outputs round like NumPy (halves to
even) unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardscope.functions.dates import period_start, weekday_abbreviation
from cardscope.functions.money import rate_value
from cardscope.functions.numeric import round_half_even
from cardscope.operators.aggregates import flag_share, rolling_mean, safe_corr, zero_filled_grid
from cardscope.operators.joins import attach_scalars
from cardscope.operators.ranks import sorted_array_percentile, stored_percentiles
from cardscope.plans.frames import NOTEBOOK_FRAME_SQL
from cardscope.session import computed_once



def _accepted() -> F.Column:
    return F.col("state") == "ACCEPTED"


def _declined() -> F.Column:
    return F.col("state") == "DECLINED"


def _r3(col) -> F.Column:
    return round_half_even(col, 3)


# ------------------------------------------------------------------ time

def acceptance_trend(raw: DataFrame) -> DataFrame:
    """Accepted, declined and total rows and the acceptance rate per day, week and month."""
    rows = raw.where(F.col("date_time").isNotNull() & F.col("state").isNotNull()).select(
        "state",
        period_start("date_time", "day").alias("d"),
        period_start("date_time", "week").alias("w"),
        period_start("date_time", "month").alias("m"),
    )
    grouped = rows.groupingSets([["d"], ["w"], ["m"]], "d", "w", "m").agg(
        F.grouping_id().alias("gid"),
        F.count_if(_accepted()).cast("bigint").alias("accepted"),
        F.count_if(_declined()).cast("bigint").alias("declined"),
        F.count(F.lit(1)).alias("total"),
    )
    gid = F.col("gid")
    return grouped.select(
        F.when(gid == 3, "day").when(gid == 5, "week").otherwise("month").alias("grain"),
        F.when(gid == 3, F.col("d")).when(gid == 5, F.col("w")).otherwise(F.col("m")).alias("period"),
        "accepted", "declined", "total",
        (F.col("accepted") / F.col("total")).alias("acceptance_rate"),
    )


def acceptance_trend_stats(trend: DataFrame) -> DataFrame:
    """Number of periods and mean, min, max and sample deviation of the rate per grain."""
    return trend.groupBy("grain").agg(
        F.count(F.lit(1)).alias("periods"),
        F.avg("acceptance_rate").alias("mean_rate"),
        F.min("acceptance_rate").alias("min_rate"),
        F.max("acceptance_rate").alias("max_rate"),
        F.stddev_samp("acceptance_rate").alias("std_rate"),
    )


def hourly_pattern(raw: DataFrame) -> DataFrame:
    """Rows and acceptance rate per hour of day."""
    return (raw.where(F.col("date_time").isNotNull())
            .groupBy(F.hour("date_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("txn_count"), flag_share(_accepted()).alias("acceptance_rate")))


def weekday_pattern(raw: DataFrame) -> DataFrame:
    """Rows and acceptance rate per weekday (Monday = 0)."""
    grouped = (raw.where(F.col("date_time").isNotNull())
               .groupBy(F.weekday("date_time").alias("weekday_number"))
               .agg(F.count(F.lit(1)).alias("txn_count"), flag_share(_accepted()).alias("acceptance_rate")))
    return grouped.select("weekday_number", weekday_abbreviation("weekday_number").alias("weekday"),
                          "txn_count", "acceptance_rate")


def weekend_split(raw: DataFrame) -> DataFrame:
    """Rows per (weekend, state), every combination present in the margins."""
    cells = (raw.where(F.col("date_time").isNotNull() & F.col("state").isNotNull())
             .groupBy((F.weekday("date_time") >= 5).alias("is_weekend"), "state")
             .agg(F.count(F.lit(1)).alias("row_count")))
    return zero_filled_grid(cells, "is_weekend", "state", {"row_count": 0})


def hour_state_crosstab(raw: DataFrame) -> DataFrame:
    """Rows per (hour, state), zero-filled."""
    cells = (raw.where(F.col("date_time").isNotNull() & F.col("state").isNotNull())
             .groupBy(F.hour("date_time").alias("hour"), "state")
             .agg(F.count(F.lit(1)).alias("row_count")))
    return zero_filled_grid(cells, "hour", "state", {"row_count": 0})


def monthly_pattern(frame: DataFrame) -> DataFrame:
    """Per month number (years merged): acceptance rate and USD count, mean and sum."""
    usd = F.col("amount_usd")
    grouped = (frame.where(F.col("date_time").isNotNull())
               .groupBy(F.month("date_time").alias("month"))
               .agg(flag_share(_accepted()).alias("acceptance_rate"),
                    F.count(usd).alias("txn_count"),
                    F.avg(usd).alias("mean_usd"),
                    F.coalesce(F.sum(usd), F.lit(0.0)).alias("total_usd")))
    return grouped.select("month", _r3("acceptance_rate").alias("acceptance_rate"), "txn_count",
                          _r3("mean_usd").alias("mean_usd"), _r3("total_usd").alias("total_usd"))


def _daily(frame: DataFrame) -> DataFrame:
    return frame.where(F.col("date_time").isNotNull()).groupBy(F.to_date("date_time").alias("date"))


def daily_moving_average(frame: DataFrame) -> DataFrame:
    """Daily rows, rounded acceptance rate and USD sum, with 7-row moving averages."""
    daily = _daily(frame).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _r3(flag_share(_accepted())).alias("acceptance_rate"),
        _r3(F.coalesce(F.sum("amount_usd"), F.lit(0.0))).alias("total_usd"),
    )
    return daily.select("date", "txn_count", "acceptance_rate", "total_usd",
                        rolling_mean("txn_count", "date").alias("ma7_count"),
                        rolling_mean("acceptance_rate", "date").alias("ma7_rate"))


def daily_volume_correlation(frame: DataFrame) -> DataFrame:
    """Daily USD count, mean and sum, and the correlation of count with mean across days."""
    usd = F.col("amount_usd")
    daily = _daily(frame).agg(F.count(usd).alias("txn_count"), F.avg(usd).alias("mean_usd"),
                              F.coalesce(F.sum(usd), F.lit(0.0)).alias("total_usd"))
    corr = daily.where(F.col("mean_usd").isNotNull()).agg(
        safe_corr(F.col("txn_count"), F.col("mean_usd")).alias("count_mean_correlation"))
    return attach_scalars(daily, corr)


def peak_hours(hourly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest and quietest hours (ties by the smaller hour)."""
    busiest = F.row_number().over(Window.orderBy(F.desc("txn_count"), F.asc("hour")))
    quietest = F.row_number().over(Window.orderBy(F.asc("txn_count"), F.asc("hour")))
    ranked = hourly.select("*", busiest.alias("b"), quietest.alias("q"))
    peak = ranked.where(F.col("b") <= k).select(F.lit("peak").alias("kind"), "hour", "txn_count",
                                                "acceptance_rate")
    quiet = ranked.where(F.col("q") <= k).select(F.lit("quiet").alias("kind"), "hour", "txn_count",
                                                 "acceptance_rate")
    return peak.unionByName(quiet)


# ------------------------------------------------------------------ country

def country_rankings(metrics: DataFrame) -> DataFrame:
    """Countries of :func:`country_metrics` ranked by USD volume, decline rate and mean amount, largest first.

    Ties go to the larger volume, then to the country first in order.  The
    table has one row for each country, so one task can rank it.
    """
    place = lambda by: F.row_number().over(Window.orderBy(F.desc_nulls_last(by), F.desc("usd_sum"), "country"))
    return metrics.select(
        "country", "usd_sum", "decline_rate", "usd_mean", place("usd_sum").alias("volume_rank"),
        place("decline_rate").alias("decline_rank"),
        F.when(F.col("usd_mean").isNotNull(), place("usd_mean")).alias("amount_rank"))


def country_rates(frame: DataFrame, min_count: int = 100) -> DataFrame:
    """Per country with at least ``min_count`` rows: rates and USD sum and mean."""
    usd = F.col("amount_usd")
    grouped = frame.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.count(F.lit(1)).alias("txn_count"),
        flag_share(_accepted()).alias("acceptance_rate"),
        flag_share(_declined()).alias("decline_rate"),
        F.coalesce(F.sum(usd), F.lit(0.0)).alias("usd_sum"),
        F.avg(usd).alias("usd_mean"),
    ).where(F.col("txn_count") >= min_count)
    return grouped.select("country", "txn_count",
                          *[_r3(c).alias(c) for c in ("acceptance_rate", "decline_rate", "usd_sum", "usd_mean")])


def country_metrics(frame: DataFrame, min_count: int = 100) -> DataFrame:
    """:func:`country_rates` with the median USD amount."""
    rows = computed_once(frame.where(F.col("country").isNotNull()).select("country", "state", "amount_usd"))
    medians = stored_percentiles(rows, "amount_usd", {"usd_median": 0.5}, by=["country"])
    return country_rates(rows, min_count).join(medians, "country", "left").select(
        "country", "txn_count", "acceptance_rate", "decline_rate", "usd_sum", "usd_mean", _r3("usd_median").alias("usd_median"))


def high_risk_countries(metrics: DataFrame, volume_q: float = 0.6, rate_q: float = 0.4) -> DataFrame:
    """Countries with volume at or above the ``volume_q`` quantile and acceptance at or below ``rate_q``."""
    cuts = metrics.agg(
        sorted_array_percentile(F.array_sort(F.collect_list("txn_count")), volume_q).alias("v_cut"),
        sorted_array_percentile(F.array_sort(F.collect_list("acceptance_rate")), rate_q).alias("a_cut"),
    )
    return (attach_scalars(metrics, cuts)
            .where((F.col("txn_count") >= F.col("v_cut")) & (F.col("acceptance_rate") <= F.col("a_cut")))
            .select("country", "txn_count", "acceptance_rate"))


def multi_currency_countries(raw: DataFrame) -> DataFrame:
    """(country, currency) counts for countries using more than one currency."""
    pairs = (raw.where(F.col("country").isNotNull() & F.col("currency").isNotNull())
             .groupBy("country", "currency").agg(F.count(F.lit(1)).alias("row_count")))
    n_cur = F.count(F.lit(1)).over(Window.partitionBy("country"))
    return pairs.withColumn("__n", n_cur).where(F.col("__n") > 1).drop("__n")


def revenue_loss(frame: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` countries with most declined USD, with accepted USD and the loss share."""
    usd = F.col("amount_usd")
    per = (frame.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.coalesce(F.sum(F.when(_accepted(), usd)), F.lit(0.0)).alias("accepted_usd"),
        F.coalesce(F.sum(F.when(_declined(), usd)), F.lit(0.0)).alias("declined_usd")))
    per = per.withColumn("total_usd", F.col("accepted_usd") + F.col("declined_usd")).withColumn(
        "loss_pct", F.coalesce(F.try_divide(F.col("declined_usd") * 100.0, F.col("total_usd")),
                               F.lit(0.0)))
    return per.orderBy(F.desc("declined_usd"), F.asc("country")).limit(k)


def country_summary(raw: DataFrame, metrics: DataFrame) -> DataFrame:
    """Number of countries and significant ones; spread, best and worst acceptance."""
    countries = raw.agg(F.count_distinct("country").alias("country_count"))
    best = F.array_sort(F.collect_list(F.struct((-F.col("acceptance_rate")).alias("k"),
                                                F.col("country").alias("c"))))
    worst = F.array_sort(F.collect_list(F.struct(F.col("acceptance_rate").alias("k"),
                                                 F.col("country").alias("c"))))
    summary = metrics.agg(
        F.count(F.lit(1)).alias("significant_count"),
        F.avg("acceptance_rate").alias("mean_rate"),
        F.stddev_samp("acceptance_rate").alias("std_rate"),
        F.element_at(best, 1).alias("b"),
        F.element_at(worst, 1).alias("w"),
    )
    return attach_scalars(countries, summary).select(
        "country_count", "significant_count", "mean_rate", "std_rate",
        F.col("b.c").alias("best_country"), (-F.col("b.k")).alias("best_rate"),
        F.col("w.c").alias("worst_country"), F.col("w.k").alias("worst_rate"))


def declined_ranking(frame: DataFrame, k: int = 10, threshold: float = 25e6) -> DataFrame:
    """Declined USD per country, ranked, with top-``k`` and threshold marks."""
    per = (frame.where(_declined() & F.col("amount_usd").isNotNull() & F.col("country").isNotNull())
           .groupBy("country").agg(F.sum("amount_usd").alias("declined_usd")))
    rank = F.row_number().over(Window.orderBy(F.desc("declined_usd"), F.asc("country")))
    return per.select(
        "country", "declined_usd", rank.alias("rank"),
        (rank <= k).alias("is_top10"),
        (F.col("declined_usd") > threshold).alias("over_threshold"),
        F.concat(F.lit("$"), F.format_string("%.2f", F.col("declined_usd") / 1e6), F.lit("M"))
        .alias("formatted_amount"))


def country_state_pivot(frame: DataFrame) -> DataFrame:
    """USD sum, mean and count by country and state, every combination, zero-filled."""
    usd = F.col("amount_usd")
    cells = (frame.where(F.col("country").isNotNull() & F.col("state").isNotNull())
             .groupBy("country", "state")
             .agg(F.coalesce(F.sum(usd), F.lit(0.0)).alias("usd_sum"), F.count(usd).alias("usd_count")))
    grid = zero_filled_grid(cells, "country", "state", {"usd_sum": 0.0, "usd_count": 0})
    return grid.select("country", "state", "usd_sum",
                       F.when(F.col("usd_count") > 0, F.col("usd_sum") / F.col("usd_count"))
                       .otherwise(F.lit(0.0)).alias("usd_mean"),
                       F.col("usd_count").cast("bigint").alias("usd_count"))


def usd_percentiles_approx(frame: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of USD per country (mergeable sketches)."""
    grouped = (frame.where(F.col("amount_usd").isNotNull()).groupBy("country")
               .agg(F.count(F.lit(1)).alias("usd_count"),
                    F.percentile_approx("amount_usd", [0.5, 0.9, 0.99], accuracy).alias("p")))
    return grouped.select("country", "usd_count", F.col("p")[0].alias("p50"),
                          F.col("p")[1].alias("p90"), F.col("p")[2].alias("p99"))


# ------------------------------------------------------------------ currency

def currency_counts(raw: DataFrame) -> DataFrame:
    """Rows per non-NULL currency with its share of all non-NULL currency rows."""
    counts = (raw.where(F.col("currency").isNotNull()).groupBy("currency")
              .agg(F.count(F.lit(1)).alias("row_count")))
    return counts.withColumn("share", F.col("row_count") / F.sum("row_count").over(Window.partitionBy()))


def currency_cumulative_share(raw: DataFrame) -> DataFrame:
    """Share of all rows, in percent, that the most used currencies hold together, currency by currency.

    Rows without a currency count in the total only.
    """
    counts = raw.groupBy("currency").agg(F.count(F.lit(1)).alias("row_count"))
    counts = counts.withColumn("total", F.sum("row_count").over(Window.partitionBy()))
    order = Window.orderBy(F.desc("row_count"), "currency")
    return counts.where(F.col("currency").isNotNull()).select(
        "currency", "row_count", F.row_number().over(order).alias("rank"),
        (F.sum("row_count").over(order) * 100.0 / F.col("total")).alias("cumulative_share_pct"))


def currency_performance(frame: DataFrame, min_count: int = 50, k: int = 3) -> DataFrame:
    """Per currency with at least ``min_count`` rows: acceptance, USD sum and mean; best and worst ``k``."""
    usd = F.col("amount_usd")
    per = (frame.where(F.col("currency").isNotNull()).groupBy("currency").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _r3(flag_share(_accepted())).alias("acceptance_rate"),
        _r3(F.coalesce(F.sum(usd), F.lit(0.0))).alias("usd_sum"),
        _r3(F.avg(usd)).alias("usd_mean"),
    ).where(F.col("txn_count") >= min_count))
    best = F.row_number().over(Window.orderBy(F.desc("acceptance_rate"), F.asc("currency")))
    worst = F.row_number().over(Window.orderBy(F.asc("acceptance_rate"), F.asc("currency")))
    ranked = per.select("*", best.alias("b"), worst.alias("w"))
    return ranked.select("currency", "txn_count", "acceptance_rate", "usd_sum", "usd_mean",
                         F.when(F.col("b") <= k, F.col("b")).cast("int").alias("best_rank"),
                         F.when(F.col("w") <= k, F.col("w")).cast("int").alias("worst_rank"))


def fx_rate_stability(raw: DataFrame, top: int = 5) -> DataFrame:
    """Variation of each payment's own rate for the ``top`` most used currencies."""
    top_cur = (currency_counts(raw).orderBy(F.desc("row_count"), F.asc("currency")).limit(top)
               .select("currency"))
    rates = computed_once(raw.join(F.broadcast(top_cur), "currency", "left_semi")
                          .select("currency", rate_value("rates", "currency").alias("r"))
                          .where(F.col("r").isNotNull()))
    stats = rates.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rate_count"),
        F.avg("r").alias("mean_rate"),
        F.stddev_samp("r").alias("std_rate"),
        F.count_distinct("r").alias("distinct_rates"),
    )
    med = stored_percentiles(rates, "r", {"median_rate": 0.5}, by=["currency"]).drop("n")
    out = top_cur.join(stats, "currency", "left").join(med, "currency", "left")
    return out.select(
        "currency", F.coalesce("rate_count", F.lit(0)).cast("bigint").alias("rate_count"),
        "mean_rate", "median_rate", "std_rate",
        F.try_divide(F.col("std_rate"), F.col("mean_rate")).alias("cv"),
        F.coalesce("distinct_rates", F.lit(0)).cast("bigint").alias("distinct_rates"),
        (F.coalesce("distinct_rates", F.lit(0)) == 1).alias("is_fixed"))


def currency_concentration(raw: DataFrame) -> DataFrame:
    """Number of currencies, top-5 and top-10 shares in percent, and the Herfindahl index."""
    shares = currency_counts(raw)
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("currency")))
    ranked = shares.withColumn("rank", rank)
    return ranked.agg(
        F.count(F.lit(1)).cast("bigint").alias("currency_count"),
        (F.coalesce(F.sum(F.when(F.col("rank") <= 5, F.col("share"))), F.lit(0.0)) * 100)
        .alias("top5_share_pct"),
        (F.coalesce(F.sum(F.when(F.col("rank") <= 10, F.col("share"))), F.lit(0.0)) * 100)
        .alias("top10_share_pct"),
        F.sum(F.col("share") * F.col("share")).alias("hhi"),
    )


def currency_share_top(raw: DataFrame, n: int = 8) -> DataFrame:
    """The ``n`` most used currencies with their shares, the rest as ``Others``."""
    shares = currency_counts(raw)
    rank = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("currency")))
    ranked = shares.withColumn("rank", rank)
    total = F.sum("row_count").over(Window.partitionBy())
    labelled = ranked.select(
        F.when(F.col("rank") <= n, F.col("currency")).otherwise(F.lit("Others")).alias("currency"),
        "row_count", total.alias("total"))
    return labelled.groupBy("currency").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        (F.sum("row_count") * 100.0 / F.first("total")).alias("share_pct"))


# DuckDB statements of the analyses over the raw tables, used to test them.
_FRAME = f"WITH frame AS ({NOTEBOOK_FRAME_SQL})"
_ACC = "CASE WHEN state = 'ACCEPTED' THEN 1.0 ELSE 0.0 END"
_DEC = "CASE WHEN state = 'DECLINED' THEN 1.0 ELSE 0.0 END"

HOURLY_PATTERN_SQL = f"""
SELECT CAST(hour(date_time) AS INTEGER) AS hour, COUNT(*) AS txn_count, AVG({_ACC}) AS acceptance_rate
FROM acceptance_report WHERE date_time IS NOT NULL GROUP BY 1
"""

WEEKDAY_PATTERN_SQL = f"""
SELECT CAST(isodow(date_time) - 1 AS INTEGER) AS weekday_number,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(date_time)] AS weekday,
       COUNT(*) AS txn_count, AVG({_ACC}) AS acceptance_rate
FROM acceptance_report WHERE date_time IS NOT NULL GROUP BY 1, 2
"""

ACCEPTANCE_TREND_SQL = """
WITH rows AS (SELECT state, CAST(date_time AS DATE) AS d FROM acceptance_report
              WHERE date_time IS NOT NULL AND state IS NOT NULL),
grains AS (
    SELECT 'day' AS grain, d AS period, state FROM rows
    UNION ALL SELECT 'week', CAST(date_trunc('week', d) AS DATE), state FROM rows
    UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), state FROM rows)
SELECT grain, period, COUNT(*) FILTER (WHERE state = 'ACCEPTED') AS accepted,
       COUNT(*) FILTER (WHERE state = 'DECLINED') AS declined, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE state = 'ACCEPTED') / COUNT(*) AS acceptance_rate
FROM grains GROUP BY 1, 2
"""

ACCEPTANCE_TREND_STATS_SQL = f"""
SELECT grain, COUNT(*) AS periods, AVG(acceptance_rate) AS mean_rate, MIN(acceptance_rate) AS min_rate,
       MAX(acceptance_rate) AS max_rate, STDDEV_SAMP(acceptance_rate) AS std_rate
FROM ({ACCEPTANCE_TREND_SQL}) GROUP BY grain
"""

WEEKEND_SPLIT_SQL = """
WITH rows AS (SELECT isodow(date_time) >= 6 AS is_weekend, state FROM acceptance_report
              WHERE date_time IS NOT NULL AND state IS NOT NULL)
SELECT w.is_weekend, s.state, COUNT(r.state) AS row_count
FROM (SELECT DISTINCT is_weekend FROM rows) w CROSS JOIN (SELECT DISTINCT state FROM rows) s
LEFT JOIN rows r ON r.is_weekend = w.is_weekend AND r.state = s.state
GROUP BY 1, 2
"""

HOUR_STATE_CROSSTAB_SQL = """
WITH rows AS (SELECT CAST(hour(date_time) AS INTEGER) AS hour, state FROM acceptance_report
              WHERE date_time IS NOT NULL AND state IS NOT NULL)
SELECT h.hour, s.state, COUNT(r.state) AS row_count
FROM (SELECT DISTINCT hour FROM rows) h CROSS JOIN (SELECT DISTINCT state FROM rows) s
LEFT JOIN rows r ON r.hour = h.hour AND r.state = s.state
GROUP BY 1, 2
"""

MONTHLY_PATTERN_SQL = _FRAME + f"""
SELECT CAST(month(date_time) AS INTEGER) AS month, round_even(AVG({_ACC}), 3) AS acceptance_rate,
       COUNT(amount_usd) AS txn_count, round_even(AVG(amount_usd), 3) AS mean_usd,
       round_even(COALESCE(SUM(amount_usd), 0), 3) AS total_usd
FROM frame WHERE date_time IS NOT NULL GROUP BY 1
"""

DAILY_MOVING_AVERAGE_SQL = _FRAME + f"""
, daily AS (
    SELECT CAST(date_time AS DATE) AS date, COUNT(*) AS txn_count,
           round_even(AVG({_ACC}), 3) AS acceptance_rate,
           round_even(COALESCE(SUM(amount_usd), 0), 3) AS total_usd
    FROM frame WHERE date_time IS NOT NULL GROUP BY 1)
SELECT date, txn_count, acceptance_rate, total_usd,
       CASE WHEN COUNT(*) OVER w = 7 THEN AVG(txn_count) OVER w END AS ma7_count,
       CASE WHEN COUNT(*) OVER w = 7 THEN AVG(acceptance_rate) OVER w END AS ma7_rate
FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_VOLUME_CORRELATION_SQL = _FRAME + """
, daily AS (
    SELECT CAST(date_time AS DATE) AS date, COUNT(amount_usd) AS txn_count, AVG(amount_usd) AS mean_usd,
           COALESCE(SUM(amount_usd), 0) AS total_usd
    FROM frame WHERE date_time IS NOT NULL GROUP BY 1)
SELECT daily.*, (SELECT CASE WHEN stddev_samp(txn_count) > 0 AND stddev_samp(mean_usd) > 0
                             THEN corr(txn_count, mean_usd) END
                 FROM daily WHERE mean_usd IS NOT NULL) AS count_mean_correlation
FROM daily
"""

PEAK_HOURS_SQL = f"""
WITH hourly AS ({HOURLY_PATTERN_SQL}),
ranked AS (SELECT *, row_number() OVER (ORDER BY txn_count DESC, hour) AS b,
                     row_number() OVER (ORDER BY txn_count, hour) AS q FROM hourly)
SELECT 'peak' AS kind, hour, txn_count, acceptance_rate FROM ranked WHERE b <= 3
UNION ALL
SELECT 'quiet', hour, txn_count, acceptance_rate FROM ranked WHERE q <= 3
"""

COUNTRY_METRICS_SQL = _FRAME + f"""
SELECT country, COUNT(*) AS txn_count, round_even(AVG({_ACC}), 3) AS acceptance_rate,
       round_even(AVG({_DEC}), 3) AS decline_rate, round_even(COALESCE(SUM(amount_usd), 0), 3) AS usd_sum,
       round_even(AVG(amount_usd), 3) AS usd_mean, round_even(quantile_cont(amount_usd, 0.5), 3) AS usd_median
FROM frame WHERE country IS NOT NULL GROUP BY country HAVING COUNT(*) >= 100
"""

HIGH_RISK_COUNTRIES_SQL = f"""
WITH m AS ({COUNTRY_METRICS_SQL}),
cut AS (SELECT quantile_cont(txn_count, 0.6) AS v, quantile_cont(acceptance_rate, 0.4) AS a FROM m)
SELECT country, txn_count, acceptance_rate FROM m, cut WHERE txn_count >= v AND acceptance_rate <= a
"""

MULTI_CURRENCY_COUNTRIES_SQL = """
WITH pairs AS (SELECT country, currency, COUNT(*) AS row_count FROM acceptance_report
               WHERE country IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2)
SELECT * FROM pairs WHERE country IN (SELECT country FROM pairs GROUP BY country HAVING COUNT(*) > 1)
"""

REVENUE_LOSS_SQL = _FRAME + """
, per AS (SELECT country,
                 COALESCE(SUM(amount_usd) FILTER (WHERE state = 'ACCEPTED'), 0) AS accepted_usd,
                 COALESCE(SUM(amount_usd) FILTER (WHERE state = 'DECLINED'), 0) AS declined_usd
          FROM frame WHERE country IS NOT NULL GROUP BY 1)
SELECT country, accepted_usd, declined_usd, accepted_usd + declined_usd AS total_usd,
       COALESCE(declined_usd * 100 / NULLIF(accepted_usd + declined_usd, 0), 0) AS loss_pct
FROM per ORDER BY declined_usd DESC, country LIMIT 10
"""

COUNTRY_SUMMARY_SQL = f"""
WITH m AS ({COUNTRY_METRICS_SQL})
SELECT (SELECT COUNT(DISTINCT country) FROM acceptance_report) AS country_count,
       COUNT(*) AS significant_count, AVG(acceptance_rate) AS mean_rate, STDDEV_SAMP(acceptance_rate) AS std_rate,
       arg_min(country, (-acceptance_rate, country)) AS best_country, MAX(acceptance_rate) AS best_rate,
       arg_min(country, (acceptance_rate, country)) AS worst_country, MIN(acceptance_rate) AS worst_rate
FROM m
"""

DECLINED_RANKING_SQL = _FRAME + """
, per AS (SELECT country, SUM(amount_usd) AS declined_usd FROM frame
          WHERE state = 'DECLINED' AND amount_usd IS NOT NULL AND country IS NOT NULL GROUP BY 1)
SELECT country, declined_usd, CAST(row_number() OVER (ORDER BY declined_usd DESC, country) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY declined_usd DESC, country) <= 10 AS is_top10,
       declined_usd > 25000000 AS over_threshold,
       '$' || printf('%.2f', declined_usd / 1e6) || 'M' AS formatted_amount
FROM per
"""

COUNTRY_STATE_PIVOT_SQL = _FRAME + """
, rows AS (SELECT country, state, amount_usd FROM frame WHERE country IS NOT NULL AND state IS NOT NULL)
SELECT c.country, s.state, COALESCE(SUM(r.amount_usd), 0) AS usd_sum,
       COALESCE(AVG(r.amount_usd), 0) AS usd_mean, COUNT(r.amount_usd) AS usd_count
FROM (SELECT DISTINCT country FROM rows) c CROSS JOIN (SELECT DISTINCT state FROM rows) s
LEFT JOIN rows r ON r.country = c.country AND r.state = s.state
GROUP BY 1, 2
"""

CURRENCY_PERFORMANCE_SQL = _FRAME + f"""
, per AS (SELECT currency, COUNT(*) AS txn_count, round_even(AVG({_ACC}), 3) AS acceptance_rate,
                 round_even(COALESCE(SUM(amount_usd), 0), 3) AS usd_sum, round_even(AVG(amount_usd), 3) AS usd_mean
          FROM frame WHERE currency IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 50),
ranked AS (SELECT *, row_number() OVER (ORDER BY acceptance_rate DESC, currency) AS b,
                     row_number() OVER (ORDER BY acceptance_rate, currency) AS w FROM per)
SELECT currency, txn_count, acceptance_rate, usd_sum, usd_mean,
       CAST(CASE WHEN b <= 3 THEN b END AS INTEGER) AS best_rank,
       CAST(CASE WHEN w <= 3 THEN w END AS INTEGER) AS worst_rank
FROM ranked
"""

CURRENCY_CONCENTRATION_SQL = """
WITH c AS (SELECT currency, COUNT(*) AS n FROM acceptance_report WHERE currency IS NOT NULL GROUP BY 1),
s AS (SELECT currency, n / SUM(n) OVER () AS share,
             row_number() OVER (ORDER BY n DESC, currency) AS rk FROM c)
SELECT COUNT(*) AS currency_count, 100 * COALESCE(SUM(share) FILTER (WHERE rk <= 5), 0) AS top5_share_pct,
       100 * COALESCE(SUM(share) FILTER (WHERE rk <= 10), 0) AS top10_share_pct, SUM(share * share) AS hhi
FROM s
"""

CURRENCY_SHARE_TOP8_SQL = """
WITH c AS (SELECT currency, COUNT(*) AS n FROM acceptance_report WHERE currency IS NOT NULL GROUP BY 1),
r AS (SELECT CASE WHEN row_number() OVER (ORDER BY n DESC, currency) <= 8 THEN currency ELSE 'Others' END AS cur,
             n, SUM(n) OVER () AS total FROM c)
SELECT cur AS currency, SUM(n) AS row_count, SUM(n) * 100.0 / ANY_VALUE(total) AS share_pct FROM r GROUP BY 1
"""

FX_RATE_STABILITY_SQL = """
WITH top AS (SELECT currency FROM acceptance_report WHERE currency IS NOT NULL
             GROUP BY 1 ORDER BY COUNT(*) DESC, currency LIMIT 5),
raw AS (SELECT a.*, CASE WHEN json_valid(rates) THEN json_type(rates) = 'OBJECT' ELSE false END AS ok
        FROM acceptance_report a WHERE currency IN (SELECT currency FROM top)),
r AS (SELECT currency, TRY_CAST((SELECT arg_max(json_extract_string(j.value, '$'), j.id)
                                   FROM json_each(CASE WHEN ok THEN rates ELSE '{}' END) AS j
                                  WHERE j.key = currency) AS DOUBLE) AS r FROM raw),
s AS (SELECT currency, COUNT(r) AS rate_count, AVG(r) AS mean_rate, quantile_cont(r, 0.5) AS median_rate,
             STDDEV_SAMP(r) AS std_rate, COUNT(DISTINCT r) AS distinct_rates FROM r GROUP BY 1)
SELECT top.currency, COALESCE(rate_count, 0) AS rate_count, mean_rate, median_rate, std_rate,
       std_rate / mean_rate AS cv, COALESCE(distinct_rates, 0) AS distinct_rates,
       COALESCE(distinct_rates, 0) = 1 AS is_fixed
FROM top LEFT JOIN s USING (currency)
"""
