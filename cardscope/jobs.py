"""Runnable jobs: one per published table or analysis result.

Every job takes a session and the folder holding the report tables
(``acceptance_report``, ``chargeback_report`` and ``calendar`` as Parquet)
and returns its result as a DataFrame.  Jobs that maintain a table (the
models) publish it to the table store first and return the stored copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardscope.plans import data_tests, enrichment, frames, marts, models, monitoring, notebook, reviews, staging
from cardscope.session import configure, stored
from cardscope.sources.calendar import validate_calendar
from cardscope.sources.store import TableStore
from cardscope.sources.tables import Reports, load_reports


def reports(spark: SparkSession, tables_dir: str) -> Reports:
    configure(spark)
    return load_reports(spark, tables_dir)


# ---------------------------------------------------------------- models

def load_calendar(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validate the calendar and publish it as the date dimension."""
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(validate_calendar(r.calendar), "seed", "calendar")


def stage_acceptance_report(spark: SparkSession, tables_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Publish the staged payments table."""
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        staging.stage_acceptance(r.acceptance), "staging", "stg_acceptance_report")


def stage_chargeback_report(spark: SparkSession, tables_dir: str,
                            store: TableStore | None = None) -> DataFrame:
    """Publish the staged chargebacks table."""
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        staging.stage_chargebacks(r.chargebacks), "staging", "stg_chargeback_report")


def enriched_plan(r: Reports) -> DataFrame:
    return enrichment.enrich_transactions(
        staging.stage_acceptance(r.acceptance), staging.stage_chargebacks(r.chargebacks), r.calendar)


def enrich_transactions(spark: SparkSession, tables_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Publish the intermediate enriched transactions table."""
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        enriched_plan(r), "intermediate", "int_transactions_with_chargeback")


def acceptance_performance(spark: SparkSession, tables_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        marts.acceptance_performance(enriched_plan(r)), "curated", "fct_acceptance_performance")


def declined_volume_by_country(spark: SparkSession, tables_dir: str,
                               store: TableStore | None = None,
                               threshold: float = marts.DECLINED_THRESHOLD_USD) -> DataFrame:
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        marts.declined_volume_by_country(enriched_plan(r), threshold),
        "curated", "fct_declined_volume_by_country")


def unrealized_chargebacks(spark: SparkSession, tables_dir: str,
                           store: TableStore | None = None) -> DataFrame:
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        marts.unrealized_chargebacks(enriched_plan(r)), "curated", "fct_unrealized_chargebacks")


def dashboard_master(spark: SparkSession, tables_dir: str,
                     store: TableStore | None = None) -> DataFrame:
    r = reports(spark, tables_dir)
    return (store or TableStore(spark)).publish(
        marts.dashboard_master(enriched_plan(r)), "curated", "fct_tableau_dashboard_master")


def dashboard_core_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.dashboard_core_measures(enriched_plan(reports(spark, tables_dir)))


def chargeback_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.chargeback_by_source(enriched_plan(reports(spark, tables_dir)))


def risk_factor_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.risk_factor_rates(enriched_plan(reports(spark, tables_dir)))


def unrealized_chargeback_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.unrealized_chargeback_exposure(enriched_plan(reports(spark, tables_dir)))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What both reports say together about each payment key."""
    r = reports(spark, tables_dir)
    return reviews.report_reconciliation(staging.stage_acceptance(r.acceptance), staging.stage_chargebacks(r.chargebacks))


def validated_payments(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the payments that pass every column test, and the rejected ones with their reasons."""
    store = store or TableStore(spark)
    judged = store.publish(reviews.judged_payments(staging.stage_acceptance(reports(spark, tables_dir).acceptance)),
                           "staging", "judged_payments")
    store.publish(judged.where("size(reasons) > 0"), "quarantine", "rejected_payments")
    return store.publish(judged.where("size(reasons) = 0").drop("reasons"), "staging", "validated_payments")


def publish_daily_rates(raw: DataFrame, store: TableStore) -> DataFrame:
    return store.publish(reviews.daily_rates(staging.rate_snapshots(raw)), "staging", "daily_exchange_rates")


def complete_usd_amounts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the daily exchange rates and fill in the USD amounts that staging could not convert."""
    raw = reports(spark, tables_dir).acceptance
    staged, rates = staging.stage_acceptance(raw), publish_daily_rates(raw, store or TableStore(spark))
    return reviews.complete_usd_amounts(staged, rates)


def misconverted_payments(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Payments whose own exchange rate strays from the published rate of their day."""
    raw = reports(spark, tables_dir).acceptance
    staged, rates = staging.stage_acceptance(raw), publish_daily_rates(raw, store or TableStore(spark))
    return monitoring.misconverted_payments(staged, rates)


def acceptance_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.acceptance_change_drivers(enriched_plan(reports(spark, tables_dir)))


def acceptance_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.acceptance_drop_alerts(staging.stage_acceptance(reports(spark, tables_dir).acceptance))


def chargeback_risk_scores(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the risk model learned from mature payments, and score the young ones with it."""
    txns = enriched_plan(reports(spark, tables_dir))
    model = monitoring.fit_chargeback_risk(txns)
    (store or TableStore(spark)).publish(
        spark.createDataFrame(list(model.items()), "factor string, coefficient double"), "analysis", "chargeback_risk_model")
    return monitoring.chargeback_risk_scores(txns, model)


def conversion_failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.conversion_failure_reasons(reports(spark, tables_dir).acceptance)


def conversion_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the staged and analysis USD conversions disagree, per currency."""
    return staging.conversion_differences(reports(spark, tables_dir).acceptance)


# ---------------------------------------------------------------- frames

def notebook_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return frames.notebook_frame(reports(spark, tables_dir).acceptance)


def chargeback_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reports(spark, tables_dir)
    return frames.chargeback_frame(frames.notebook_frame(r.acceptance), r.chargebacks)


def payments_without_chargeback_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = reports(spark, tables_dir)
    return frames.payments_without_record(r.acceptance, r.chargebacks)




# ---------------------------------------------------------------- analyses

def analysis_inputs(spark: SparkSession, tables_dir: str) -> notebook.Inputs:
    r = reports(spark, tables_dir)
    return notebook.Inputs(acceptance=r.acceptance, chargebacks=r.chargebacks)


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("table_profile", analysis_inputs(spark, tables_dir))

def amount_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("amount_distributions", analysis_inputs(spark, tables_dir))

def describe_timestamp_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("describe_timestamp_column", analysis_inputs(spark, tables_dir))

def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("missing_values", analysis_inputs(spark, tables_dir))

def completeness_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("completeness_summary", analysis_inputs(spark, tables_dir))

def country_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("country_rankings", analysis_inputs(spark, tables_dir))

def currency_cumulative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("currency_cumulative_share", analysis_inputs(spark, tables_dir))

def missing_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("missing_patterns", analysis_inputs(spark, tables_dir))

def missing_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("missing_correlation", analysis_inputs(spark, tables_dir))

def missing_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("missing_by_country", analysis_inputs(spark, tables_dir))

def describe_numeric_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("describe_numeric_columns", analysis_inputs(spark, tables_dir))

def describe_text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("describe_text_columns", analysis_inputs(spark, tables_dir))

def column_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("column_cardinality", analysis_inputs(spark, tables_dir))

def column_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("column_cardinality_approx", analysis_inputs(spark, tables_dir))

def categorical_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("categorical_frequencies", analysis_inputs(spark, tables_dir))

def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("exact_duplicates", analysis_inputs(spark, tables_dir))

def business_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("business_duplicates", analysis_inputs(spark, tables_dir))

def conflicting_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("conflicting_states", analysis_inputs(spark, tables_dir))

def value_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("value_anomalies", analysis_inputs(spark, tables_dir))

def invalid_currency_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("invalid_currency_codes", analysis_inputs(spark, tables_dir))

def chargeback_key_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_key_duplicates", analysis_inputs(spark, tables_dir))

def distribution_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("distribution_summary", analysis_inputs(spark, tables_dir))

def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("amount_histogram", analysis_inputs(spark, tables_dir))

def kernel_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("kernel_density", analysis_inputs(spark, tables_dir))

def normality_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("normality_test", analysis_inputs(spark, tables_dir))

def qq_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("qq_points", analysis_inputs(spark, tables_dir))

def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("box_stats", analysis_inputs(spark, tables_dir))

def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("iqr_outliers", analysis_inputs(spark, tables_dir))

def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("zscore_outliers", analysis_inputs(spark, tables_dir))

def outliers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("outliers_by_country", analysis_inputs(spark, tables_dir))

def outlier_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("outlier_impact", analysis_inputs(spark, tables_dir))

def isolation_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("isolation_outliers", analysis_inputs(spark, tables_dir))

def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("correlation_matrix", analysis_inputs(spark, tables_dir))

def strong_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("strong_correlations", analysis_inputs(spark, tables_dir))

def weekend_state_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("weekend_state_chi_square", analysis_inputs(spark, tables_dir))

def hour_state_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("hour_state_chi_square", analysis_inputs(spark, tables_dir))

def chargeback_amount_mann_whitney(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_amount_mann_whitney", analysis_inputs(spark, tables_dir))

def hour_state_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("hour_state_crosstab", analysis_inputs(spark, tables_dir))

def country_state_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("country_state_pivot", analysis_inputs(spark, tables_dir))

def currency_share_top8(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("currency_share_top8", analysis_inputs(spark, tables_dir))

def usd_amount_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("usd_amount_percentiles_approx", analysis_inputs(spark, tables_dir))

def acceptance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("acceptance_trend", analysis_inputs(spark, tables_dir))

def acceptance_trend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("acceptance_trend_stats", analysis_inputs(spark, tables_dir))

def declined_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("declined_ranking", analysis_inputs(spark, tables_dir))

def daily_volume_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("daily_volume_correlation", analysis_inputs(spark, tables_dir))

def hourly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("hourly_pattern", analysis_inputs(spark, tables_dir))

def weekday_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("weekday_pattern", analysis_inputs(spark, tables_dir))

def weekend_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("weekend_split", analysis_inputs(spark, tables_dir))

def monthly_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("monthly_pattern", analysis_inputs(spark, tables_dir))

def daily_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("daily_moving_average", analysis_inputs(spark, tables_dir))

def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("peak_hours", analysis_inputs(spark, tables_dir))

def country_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("country_metrics", analysis_inputs(spark, tables_dir))

def high_risk_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("high_risk_countries", analysis_inputs(spark, tables_dir))

def multi_currency_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("multi_currency_countries", analysis_inputs(spark, tables_dir))

def revenue_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("revenue_loss", analysis_inputs(spark, tables_dir))

def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("country_summary", analysis_inputs(spark, tables_dir))

def currency_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("currency_performance", analysis_inputs(spark, tables_dir))

def fx_rate_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("fx_rate_stability", analysis_inputs(spark, tables_dir))

def currency_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("currency_concentration", analysis_inputs(spark, tables_dir))

def chargeback_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_overview", analysis_inputs(spark, tables_dir))

def chargeback_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_age_profile", analysis_inputs(spark, tables_dir))

def chargeback_age_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_age_cohorts", analysis_inputs(spark, tables_dir))

def chargeback_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_projection", analysis_inputs(spark, tables_dir))

def chargeback_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_by_country", analysis_inputs(spark, tables_dir))

def chargeback_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_by_currency", analysis_inputs(spark, tables_dir))

def chargeback_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("chargeback_amounts", analysis_inputs(spark, tables_dir))

def daily_chargeback_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("daily_chargeback_trend", analysis_inputs(spark, tables_dir))

def monthly_chargeback_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("monthly_chargeback_trend", analysis_inputs(spark, tables_dir))

def acceptance_chargeback_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notebook.run_analysis("acceptance_chargeback_correlation", analysis_inputs(spark, tables_dir))


# ---------------------------------------------------------------- model runs and tests

def run_models(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build and publish every model in dependency order; one row per model."""
    return models.run_models(spark, reports(spark, tables_dir), store or TableStore(spark))


def source_column_tests(spark: SparkSession, tables_dir: str,
                        store: TableStore | None = None) -> DataFrame:
    """Column tests of the raw reports, storing each test's failing rows."""
    r = reports(spark, tables_dir)
    return data_tests.run_tests(spark, data_tests.source_tests(r.acceptance, r.chargebacks),
                                store or TableStore(spark))


def performance_consistency_tests(spark: SparkSession, tables_dir: str,
                                  store: TableStore | None = None) -> DataFrame:
    """Violations of the four consistency tests on the performance table."""
    store = store or TableStore(spark)
    # Stored, so that the reports are joined once and not again for each test.
    perf = stored(marts.acceptance_performance(enriched_plan(reports(spark, tables_dir))))
    tests = data_tests.performance_tests(perf)
    data_tests.run_tests(spark, tests, store)
    failing = [data_tests.DataTest(t.name, t.layer, t.table, store.read("test_failures", t.name))
               for t in tests]
    return data_tests.violations(failing)


def run_data_tests(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                   as_of: dt.date | None = None) -> DataFrame:
    """Build the models, then run all 30 data tests over every layer."""
    store = store or TableStore(spark)
    r = reports(spark, tables_dir)
    models.run_models(spark, r, store)
    tables = {model: store.read(*where) for model, where in models.MODEL_TABLES.items()}
    perf, dash = tables["acceptance_performance"], tables["dashboard_master"]
    tests = (data_tests.source_tests(r.acceptance, r.chargebacks)
             + data_tests.model_column_tests(tables["stage_acceptance_report"],
                                             tables["stage_chargeback_report"],
                                             tables["enrich_transactions"])
             + data_tests.performance_tests(perf)
             + data_tests.dashboard_tests(dash, tables["load_calendar"])
             + [data_tests.freshness_test(perf, dash, as_of or dt.date.today())])
    return data_tests.run_tests(spark, tests, store, detail=True)


def run_notebook_analyses(spark: SparkSession, tables_dir: str,
                          store: TableStore | None = None) -> DataFrame:
    """Run every exploratory analysis over frames built once; one row per stored result."""
    r = reports(spark, tables_dir)
    return notebook.run_notebook_analyses(spark, r.acceptance, r.chargebacks, store or TableStore(spark))
