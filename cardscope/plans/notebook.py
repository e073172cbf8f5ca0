"""The exploratory analyses as a registry over shared inputs.

Every analysis is a function of :class:`Inputs` (the raw reports and the two
analysis frames).  Standalone jobs build the inputs from the report tables;
:func:`run_notebook_analyses` materializes the frames once, runs every
analysis over the stored frames and stores each result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.operators import isolation, outliers, profiling, quality, stats
from cardscope.operators.ranks import dense_codes
from cardscope.plans import analyses, chargebacks, frames, staging
from cardscope.session import computed_once
from cardscope.sources.schemas import ACCEPTANCE_COLUMNS
from cardscope.sources.store import TableStore

TEXT_COLUMNS = ["external_ref", "status", "source", "ref", "state", "cvv_provided",
                "country", "currency", "rates"]
CORRELATION_VARIABLES = ["amount", "amount_usd", "state_encoded", "country_encoded", "currency_encoded"]


@dataclass
class Inputs:
    """Raw reports and the analysis frames derived from them."""

    acceptance: DataFrame
    chargebacks: DataFrame
    stored_frame: DataFrame | None = None
    stored_cb_frame: DataFrame | None = None

    @cached_property
    def frame(self) -> DataFrame:
        return self.stored_frame if self.stored_frame is not None else frames.notebook_frame(self.acceptance)

    @cached_property
    def cb_frame(self) -> DataFrame:
        if self.stored_cb_frame is not None:
            return self.stored_cb_frame
        return frames.chargeback_frame(self.frame, self.chargebacks)

    @cached_property
    def aged(self) -> DataFrame:
        return chargebacks.with_age(self.cb_frame, self.frame)

    @cached_property
    def age_counts(self) -> DataFrame:
        return chargebacks.counts_by_age(self.aged)

    @cached_property
    def rates(self) -> DataFrame:
        return analyses.country_rates(self.frame)

    @cached_property
    def projection(self) -> DataFrame:
        return chargebacks.chargeback_projection(
            self.age_counts, chargebacks.chargeback_overview(self.acceptance, self.chargebacks))


def usd_series(frame: DataFrame) -> DataFrame:
    """USD and log USD amounts as (series, value) rows."""
    usd = F.col("amount_usd")
    entries = F.array(
        F.struct(F.lit("amount_usd").alias("series"), usd.alias("value")),
        F.struct(F.lit("log_amount_usd").alias("series"),
                 F.when(usd > -1, F.log1p(usd)).alias("value")),
    )
    return frame.select(F.explode(entries).alias("e")).select("e.*").where("value IS NOT NULL")


def amount_series(frame: DataFrame) -> DataFrame:
    """Local, USD and log USD amounts as (series, value) rows."""
    usd = F.col("amount_usd")
    return frame.select(F.explode(F.array(
        F.struct(F.lit("amount").alias("series"), F.col("amount").alias("value")),
        F.struct(F.lit("amount_usd").alias("series"), usd.alias("value")),
        F.struct(F.lit("log_amount_usd").alias("series"), F.when(usd > -1, F.log1p(usd)).alias("value")),
    )).alias("e")).select("e.*")


def amount_distributions(i: Inputs) -> DataFrame:
    """USD histograms with density per payment state, and with and without a chargeback."""
    def grouped(rows: DataFrame, key: str, bins: int) -> DataFrame:
        series = rows.where(F.col(key).isNotNull()).select(
            F.col(key).cast("string").alias("series"), F.col("amount_usd").alias("value"))
        return stats.histogram(series, bins, density=True).select(
            F.lit(key).alias("grouping"), F.col("series").alias("group_value"), "bin", "lower", "upper", "row_count", "density")
    return grouped(i.frame, "state", 30).unionByName(grouped(i.cb_frame, "has_chargeback", 50))


def encoded_frame(frame: DataFrame) -> DataFrame:
    """The frame with state, country and currency label-encoded (NULL as ``Unknown``)."""
    names = ["state", "country", "currency"]
    encoded = frame.withColumns({name: F.coalesce(F.col(name), F.lit("Unknown")) for name in names})
    codes = computed_once(dense_codes(encoded, names))
    for name in names:
        own = codes.where(F.col("column_name") == name).select(F.col("label").alias(name), F.col("code").alias(f"{name}_encoded"))
        encoded = encoded.join(own, name, "left")
    return encoded


def correlation_matrix(i: Inputs) -> DataFrame:
    return stats.correlation_long(encoded_frame(i.frame), CORRELATION_VARIABLES)


def strong_correlations(i: Inputs, threshold: float = 0.5) -> DataFrame:
    order = F.create_map(*[x for k, v in enumerate(CORRELATION_VARIABLES) for x in (F.lit(v), F.lit(k))])
    m = correlation_matrix(i)
    return m.where((order[F.col("column_a")] < order[F.col("column_b")])
                   & (F.abs(F.col("correlation")) > threshold))


def _state_rows(acceptance: DataFrame) -> DataFrame:
    return acceptance.where(F.col("date_time").isNotNull() & F.col("state").isNotNull())


def box_stats(i: Inputs) -> DataFrame:
    rows = i.frame.where(F.col("amount_usd").isNotNull())
    groups = F.filter(F.array(F.lit("ALL"), F.col("state")), lambda g: g.isNotNull())
    return stats.box_stats(rows.select(F.explode(groups).alias("group_name"),
                                       F.col("amount_usd").alias("value")))


def outliers_by_country(i: Inputs, k: int = 10) -> DataFrame:
    flagged = outliers.iqr_outliers(i.frame, "amount")
    return (flagged.where(F.col("country").isNotNull()).groupBy("country")
            .agg(F.count(F.lit(1)).alias("outlier_count"))
            .orderBy(F.desc("outlier_count"), F.asc("country")).limit(k))


def categorical_frequencies(i: Inputs) -> DataFrame:
    freq = profiling.value_frequencies(i.acceptance, ["state", "currency", "country"])
    return freq.select("column_name", "value", F.col("row_count").cast("bigint"), "share")


ANALYSES: dict[str, Callable[[Inputs], DataFrame]] = {
    # profiling and quality
    "table_profile": lambda i: profiling.table_profile(
        i.acceptance.sparkSession, {"acceptance_report": i.acceptance, "chargeback_report": i.chargebacks}),
    "missing_values": lambda i: profiling.missing_values(i.acceptance),
    "completeness_summary": lambda i: profiling.completeness_summary(i.acceptance),
    "country_rankings": lambda i: analyses.country_rankings(i.rates),
    "currency_cumulative_share": lambda i: analyses.currency_cumulative_share(i.acceptance),
    "missing_patterns": lambda i: profiling.missing_patterns(i.acceptance),
    "missing_correlation": lambda i: profiling.missing_correlation(i.acceptance),
    "missing_by_country": lambda i: profiling.missing_by_group(i.acceptance, "country"),
    "describe_numeric_columns": lambda i: profiling.describe_numeric(i.frame, ["amount", "amount_usd"]),
    "describe_timestamp_column": lambda i: profiling.describe_timestamp(i.acceptance, "date_time"),
    "describe_text_columns": lambda i: profiling.describe_text(i.acceptance, TEXT_COLUMNS),
    "column_cardinality": lambda i: profiling.column_cardinality(i.acceptance, TEXT_COLUMNS),
    "column_cardinality_approx": lambda i: profiling.column_cardinality(
        i.acceptance, TEXT_COLUMNS, approximate=True),
    "categorical_frequencies": categorical_frequencies,
    "exact_duplicates": lambda i: quality.duplicate_rows(i.acceptance),
    "business_duplicates": lambda i: quality.duplicate_rows(i.acceptance, ignore=["external_ref"]),
    "conflicting_states": lambda i: quality.conflicting_values(i.acceptance, "external_ref", "state"),
    "value_anomalies": lambda i: quality.value_anomalies(i.frame),
    "invalid_currency_codes": lambda i: quality.invalid_codes(i.acceptance, "currency"),
    "payments_without_chargeback_record": lambda i: frames.payments_without_record(
        i.acceptance, i.chargebacks),
    "chargeback_key_duplicates": lambda i: chargebacks.chargeback_key_duplicates(
        staging.stage_chargebacks(i.chargebacks)),
    "conversion_failure_reasons": lambda i: staging.conversion_failure_reasons(i.acceptance),
    # distributions, outliers, correlation and tests
    "distribution_summary": lambda i: stats.distribution_summary(i.frame, "amount_usd"),
    "amount_histogram": lambda i: stats.histogram(amount_series(i.frame), bins=50),
    "amount_distributions": amount_distributions,
    "kernel_density": lambda i: stats.kernel_density(i.frame, "amount_usd"),
    "normality_test": lambda i: stats.normality_test(i.frame, "amount_usd"),
    "qq_points": lambda i: stats.qq_points(usd_series(i.frame)),
    "box_stats": box_stats,
    "iqr_outliers": lambda i: outliers.iqr_outliers(i.frame, "amount").select(
        "external_ref", "amount", "lower_bound", "upper_bound"),
    "zscore_outliers": lambda i: outliers.zscore_outliers(i.frame, "amount").select(
        "external_ref", "amount", "z"),
    "outliers_by_country": outliers_by_country,
    "outlier_impact": lambda i: outliers.outlier_impact(i.frame, "amount"),
    "isolation_outliers": lambda i: isolation.isolation_outliers(i.frame, "amount", "external_ref"),
    "correlation_matrix": correlation_matrix,
    "strong_correlations": strong_correlations,
    "weekend_state_chi_square": lambda i: stats.chi_square_test(
        _state_rows(i.acceptance).select((F.weekday("date_time") >= 5).alias("weekend"), "state"),
        "weekend", "state"),
    "hour_state_chi_square": lambda i: stats.chi_square_test(
        _state_rows(i.acceptance).select(F.hour("date_time").alias("hour"), "state"), "hour", "state"),
    "chargeback_amount_mann_whitney": lambda i: stats.mann_whitney_test(
        i.cb_frame.where(F.col("amount_usd").isNotNull()), "amount_usd", "has_chargeback"),
    # frequencies and time
    "hour_state_crosstab": lambda i: analyses.hour_state_crosstab(i.acceptance),
    "country_state_pivot": lambda i: analyses.country_state_pivot(i.frame),
    "currency_share_top8": lambda i: analyses.currency_share_top(i.acceptance, 8),
    "usd_amount_percentiles_approx": lambda i: analyses.usd_percentiles_approx(i.frame),
    "acceptance_trend": lambda i: analyses.acceptance_trend(i.acceptance),
    "acceptance_trend_stats": lambda i: analyses.acceptance_trend_stats(analyses.acceptance_trend(i.acceptance)),
    "declined_ranking": lambda i: analyses.declined_ranking(i.frame),
    "daily_volume_correlation": lambda i: analyses.daily_volume_correlation(i.frame),
    "hourly_pattern": lambda i: analyses.hourly_pattern(i.acceptance),
    "weekday_pattern": lambda i: analyses.weekday_pattern(i.acceptance),
    "weekend_split": lambda i: analyses.weekend_split(i.acceptance),
    "monthly_pattern": lambda i: analyses.monthly_pattern(i.frame),
    "daily_moving_average": lambda i: analyses.daily_moving_average(i.frame),
    "peak_hours": lambda i: analyses.peak_hours(analyses.hourly_pattern(i.acceptance)),
    # countries and currencies
    "country_metrics": lambda i: analyses.country_metrics(i.frame),
    "high_risk_countries": lambda i: analyses.high_risk_countries(i.rates),
    "multi_currency_countries": lambda i: analyses.multi_currency_countries(i.acceptance),
    "revenue_loss": lambda i: analyses.revenue_loss(i.frame),
    "country_summary": lambda i: analyses.country_summary(i.acceptance, i.rates),
    "currency_performance": lambda i: analyses.currency_performance(i.frame),
    "fx_rate_stability": lambda i: analyses.fx_rate_stability(i.acceptance),
    "currency_concentration": lambda i: analyses.currency_concentration(i.acceptance),
    # chargebacks
    "chargeback_overview": lambda i: chargebacks.chargeback_overview(i.acceptance, i.chargebacks),
    "chargeback_age_profile": lambda i: chargebacks.chargeback_age_profile(i.aged),
    "chargeback_age_cohorts": lambda i: chargebacks.chargeback_age_cohorts(i.aged),
    "chargeback_projection": lambda i: i.projection,
    "chargeback_by_country": lambda i: chargebacks.chargeback_by_key(i.cb_frame, "country", 50, 10),
    "chargeback_by_currency": lambda i: chargebacks.chargeback_by_key(i.cb_frame, "currency", 50, 8),
    "chargeback_amounts": lambda i: chargebacks.chargeback_amounts(i.cb_frame),
    "daily_chargeback_trend": lambda i: chargebacks.daily_chargeback_trend(i.age_counts, i.projection),
    "monthly_chargeback_trend": lambda i: chargebacks.monthly_chargeback_trend(i.age_counts, i.projection),
    "acceptance_chargeback_correlation": lambda i: chargebacks.acceptance_chargeback_correlation(
        i.frame, i.cb_frame, i.rates),
}


def run_analysis(name: str, inputs: Inputs) -> DataFrame:
    return ANALYSES[name](inputs)


def run_notebook_analyses(spark: SparkSession, acceptance: DataFrame, chargebacks_raw: DataFrame,
                          store: TableStore, names: list[str] | None = None) -> DataFrame:
    """Build both frames once, run every analysis over them and store each result.

    The frames are written to the store and read back, which cuts their
    lineage: each analysis scans the stored frame instead of re-deriving it
    from the raw reports.  Returns one row per analysis with the stored row count.
    """
    frame = store.publish(frames.notebook_frame(acceptance), "analysis", "notebook_frame")
    cb_frame = store.publish(frames.chargeback_frame(frame, chargebacks_raw), "analysis", "chargeback_frame")
    inputs = Inputs(acceptance=frame.select(*ACCEPTANCE_COLUMNS), chargebacks=chargebacks_raw,
                    stored_frame=frame, stored_cb_frame=cb_frame)
    results = []
    for name in names or list(ANALYSES):
        stored = store.publish(run_analysis(name, inputs), "analysis", name)
        results.append((name, stored.count()))
    return spark.createDataFrame(results, "analysis_name string, row_count bigint")


# DuckDB statements of the profiling, quality and distribution analyses over the
# raw tables, used to test them.
_COLS = ["external_ref", "status", "source", "ref", "date_time", "state", "cvv_provided", "amount",
         "country", "currency", "rates"]
_TEXT = [c for c in _COLS if c not in ("date_time", "amount")]

MISSING_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"COUNT({c}) AS non_null_count, 100.0 * COUNT(*) FILTER (WHERE {c} IS NULL) / COUNT(*) AS null_pct "
    f"FROM acceptance_report" for c in _COLS)

MISSING_PATTERNS_SQL = (
    "SELECT list_filter([" + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _COLS)
    + "], lambda x: x IS NOT NULL) AS missing_columns, COUNT(*) AS row_count FROM acceptance_report GROUP BY 1")

MISSING_BY_COUNTRY_SQL = (
    "SELECT country, SUM(" + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _COLS)
    + ") AS null_cells FROM acceptance_report WHERE country IS NOT NULL GROUP BY 1 HAVING null_cells > 0")

EXACT_DUPLICATES_SQL = ("SELECT COALESCE(SUM(n - 1), 0) AS duplicate_rows FROM (SELECT COUNT(*) AS n "
                        "FROM acceptance_report GROUP BY ALL_COLUMNS)").replace(
    "ALL_COLUMNS", ", ".join(_COLS))

BUSINESS_DUPLICATES_SQL = ("SELECT COALESCE(SUM(n - 1), 0) AS duplicate_rows FROM (SELECT COUNT(*) AS n "
                           "FROM acceptance_report GROUP BY ALL_COLUMNS)").replace(
    "ALL_COLUMNS", ", ".join(c for c in _COLS if c != "external_ref"))

CONFLICTING_STATES_SQL = """
SELECT external_ref, COUNT(DISTINCT state) AS distinct_states FROM acceptance_report
WHERE external_ref IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT state) > 1
"""

INVALID_CURRENCY_CODES_SQL = """
SELECT currency, COUNT(*) AS row_count FROM acceptance_report
WHERE currency IS NOT NULL AND length(currency) <> 3 GROUP BY 1
"""

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) AS distinct_count FROM acceptance_report" for c in _TEXT)

DESCRIBE_TEXT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (SELECT COUNT({c}) FROM acceptance_report) AS count, "
    f"(SELECT COUNT(DISTINCT {c}) FROM acceptance_report) AS distinct_count, "
    f"(SELECT {c} FROM acceptance_report WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY COUNT(*) DESC, 1 LIMIT 1) AS top, "
    f"COALESCE((SELECT COUNT(*) FROM acceptance_report WHERE {c} IS NOT NULL GROUP BY {c} "
    f"ORDER BY 1 DESC LIMIT 1), 0) AS freq" for c in _TEXT)

CATEGORICAL_FREQUENCIES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS row_count, "
    f"COUNT(*) / SUM(COUNT(*)) OVER () AS share FROM acceptance_report WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in ("state", "currency", "country"))

_FRAME = f"WITH frame AS ({frames.NOTEBOOK_FRAME_SQL})"

VALUE_ANOMALIES_SQL = _FRAME + """
SELECT COUNT(*) FILTER (WHERE amount < 0) AS negative_amounts, COUNT(*) FILTER (WHERE amount = 0) AS zero_amounts,
       COUNT(*) FILTER (WHERE date_time > TIMESTAMP '2024-11-01 00:00:00') AS future_timestamps,
       COUNT(*) FILTER (WHERE amount_usd IS NULL) AS failed_conversions
FROM frame
"""

DESCRIBE_NUMERIC_COLUMNS_SQL = _FRAME + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
    f"MIN({c}) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
    f"quantile_cont({c}, 0.75) AS p75, MAX({c}) AS max FROM frame" for c in ("amount", "amount_usd"))

DISTRIBUTION_SUMMARY_SQL = _FRAME + """
, x AS (SELECT amount_usd AS v FROM frame WHERE amount_usd IS NOT NULL),
m AS (SELECT COUNT(*) AS n, AVG(v) AS mean FROM x),
c AS (SELECT AVG(POWER(v - mean, 2)) AS m2, AVG(POWER(v - mean, 3)) AS m3, AVG(POWER(v - mean, 4)) AS m4
      FROM x, m)
SELECT n AS count, mean, (SELECT median(v) FROM x) AS median, (SELECT stddev_samp(v) FROM x) AS std,
       (SELECT stddev_samp(v) FROM x) / mean AS cv,
       CASE WHEN m2 > 0 THEN m3 / POWER(m2, 1.5) END AS skewness,
       CASE WHEN m2 > 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis,
       q[1] AS p1, q[2] AS p5, q[3] AS p10, q[4] AS p25, q[5] AS p50, q[6] AS p75, q[7] AS p90,
       q[8] AS p95, q[9] AS p99
FROM m, c, (SELECT quantile_cont(v, [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS q FROM x)
"""

IQR_OUTLIERS_SQL = _FRAME + """
, f AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM frame)
SELECT external_ref, amount, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM frame, f WHERE amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1)
"""

OUTLIERS_BY_COUNTRY_SQL = f"""
WITH o AS ({IQR_OUTLIERS_SQL.replace("SELECT external_ref, amount,", "SELECT external_ref, country, amount,")})
SELECT country, COUNT(*) AS outlier_count FROM o WHERE country IS NOT NULL GROUP BY 1
ORDER BY 2 DESC, 1 LIMIT 10
"""

ZSCORE_OUTLIERS_SQL = _FRAME + """
, s AS (SELECT AVG(amount) AS mu, STDDEV_POP(amount) AS sd FROM frame WHERE amount IS NOT NULL)
SELECT external_ref, amount, (amount - mu) / sd AS z FROM frame, s
WHERE amount IS NOT NULL AND sd > 0 AND abs((amount - mu) / sd) > 3
"""

OUTLIER_IMPACT_SQL = _FRAME + """
, f AS (SELECT quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM frame),
x AS (SELECT amount, amount < q1 - 1.5 * (q3 - q1) OR amount > q3 + 1.5 * (q3 - q1) AS o
      FROM frame, f WHERE amount IS NOT NULL)
SELECT COUNT(*) FILTER (WHERE o) AS outlier_count, MIN(amount) FILTER (WHERE o) AS outlier_min,
       MAX(amount) FILTER (WHERE o) AS outlier_max, AVG(amount) FILTER (WHERE o) AS outlier_mean,
       quantile_cont(amount, 0.5) FILTER (WHERE o) AS outlier_median, AVG(amount) AS mean_all,
       STDDEV_SAMP(amount) AS std_all, AVG(amount) FILTER (WHERE NOT o) AS mean_without,
       STDDEV_SAMP(amount) FILTER (WHERE NOT o) AS std_without,
       AVG(amount) - AVG(amount) FILTER (WHERE NOT o) AS mean_shift
FROM x
"""

BOX_STATS_SQL = _FRAME + """
, g AS (SELECT 'ALL' AS group_name, amount_usd AS v FROM frame WHERE amount_usd IS NOT NULL
        UNION ALL SELECT state, amount_usd FROM frame WHERE amount_usd IS NOT NULL AND state IS NOT NULL),
q AS (SELECT group_name, COUNT(*) AS count, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM g GROUP BY 1)
SELECT q.group_name, ANY_VALUE(count) AS count, ANY_VALUE(q1) AS q1, ANY_VALUE(median) AS median,
       ANY_VALUE(q3) AS q3, ANY_VALUE(q3 - q1) AS iqr,
       MIN(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       MAX(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       COUNT(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM q JOIN g USING (group_name) GROUP BY 1
"""

CORRELATION_MATRIX_SQL = _FRAME + """
, enc AS (
    SELECT amount, amount_usd,
           dense_rank() OVER (ORDER BY COALESCE(state, 'Unknown')) - 1 AS state_encoded,
           dense_rank() OVER (ORDER BY COALESCE(country, 'Unknown')) - 1 AS country_encoded,
           dense_rank() OVER (ORDER BY COALESCE(currency, 'Unknown')) - 1 AS currency_encoded
    FROM frame),
long AS (UNPIVOT (SELECT row_number() OVER () AS rid, * FROM enc)
         ON amount, amount_usd, state_encoded, country_encoded, currency_encoded
         INTO NAME variable VALUE value)
SELECT a.variable AS column_a, b.variable AS column_b,
       CASE WHEN stddev_samp(a.value) > 0 AND stddev_samp(b.value) > 0
            THEN CASE WHEN a.variable = b.variable THEN 1.0 ELSE corr(a.value, b.value) END END AS correlation
FROM long a JOIN long b USING (rid)
GROUP BY 1, 2
"""

AMOUNT_HISTOGRAM_SQL = _FRAME + """
, s AS (SELECT 'amount' AS series, amount AS v FROM frame WHERE amount IS NOT NULL
        UNION ALL SELECT 'amount_usd', amount_usd FROM frame WHERE amount_usd IS NOT NULL
        UNION ALL SELECT 'log_amount_usd', ln(1 + amount_usd) FROM frame WHERE amount_usd > -1),
r AS (SELECT series, MIN(v) AS lo, MAX(v) AS hi, (MAX(v) - MIN(v)) / 50 AS w FROM s GROUP BY 1),
b AS (SELECT s.series, CASE WHEN w = 0 THEN 0 ELSE LEAST(CAST(floor((v - lo) / w) AS INTEGER), 49) END AS g,
             v, lo, w FROM s JOIN r USING (series)),
fixed AS (SELECT series, CASE WHEN w > 0 AND v < lo + g * w THEN g - 1
                              WHEN w > 0 AND g < 49 AND v >= lo + (g + 1) * w THEN g + 1 ELSE g END AS bin
          FROM b)
SELECT r.series, CAST(i AS INTEGER) AS bin, lo + i * w AS lower, lo + (i + 1) * w AS upper,
       (SELECT COUNT(*) FROM fixed f WHERE f.series = r.series AND f.bin = i) AS row_count
FROM r, range(50) t(i)
"""
