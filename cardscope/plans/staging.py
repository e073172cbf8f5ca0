"""Staging models: clean, type and convert the raw reports.

Both are narrow transformations (no shuffle): every raw row maps to at most
one staged row, so they stream through the Parquet scan in one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.functions.money import lookup_rate, parse_rates, rate_text, to_usd, to_usd_unrounded
from cardscope.functions.text import normalize_text, parse_flag

STAGED_ACCEPTANCE_COLUMNS = [
    "transaction_ref", "processor_ref", "transaction_datetime", "txn_date",
    "transaction_source", "transaction_state", "transaction_amount", "transaction_currency",
    "card_country", "cvv_provided", "status", "fx_rates", "transaction_fx_rate",
    "transaction_amount_usd",
]


def stage_acceptance(raw: DataFrame) -> DataFrame:
    """Staged payments: one row per raw row whose trimmed key is not NULL.

    Repeated rows and keys stay.  Text is trimmed (spaces only) and cased,
    flags are parsed, the amount passes through a 32-bit float, the rates JSON
    becomes a map with the last value of a repeated currency, and the amount
    is converted to USD with the row's own rate (NULL when the rate is
    missing, non-numeric or not positive, or the result overflows cents).
    """
    staged = (
        raw.where(normalize_text("external_ref").isNotNull())
        .select(
            normalize_text("external_ref").alias("transaction_ref"),
            normalize_text("ref").alias("processor_ref"),
            F.col("date_time").cast("timestamp_ntz").alias("transaction_datetime"),
            F.to_date("date_time").alias("txn_date"),
            normalize_text("source", "lower").alias("transaction_source"),
            normalize_text("state", "upper").alias("transaction_state"),
            F.col("amount").cast("float").alias("transaction_amount"),
            normalize_text("currency", "upper").alias("transaction_currency"),
            normalize_text("country", "upper").alias("card_country"),
            parse_flag("cvv_provided").alias("cvv_provided"),
            parse_flag("status").alias("status"),
            parse_rates("rates").alias("fx_rates"),
        )
        .withColumn("transaction_fx_rate", lookup_rate("fx_rates", "transaction_currency"))
        .withColumn("transaction_amount_usd", to_usd("transaction_amount", "transaction_fx_rate"))
    )
    return staged.select(STAGED_ACCEPTANCE_COLUMNS)


def rate_snapshots(raw: DataFrame) -> DataFrame:
    """The exchange rates that staged payments carry: ``txn_date``, ``fx_rates`` and the number of ``payments``.

    Many payments carry the same rates, so equal texts are counted before they are parsed.
    """
    texts = (raw.where(normalize_text("external_ref").isNotNull() & F.col("rates").isNotNull())
             .groupBy(F.to_date("date_time").alias("txn_date"), "rates").agg(F.count(F.lit(1)).alias("payments")))
    return texts.select("txn_date", parse_rates("rates").alias("fx_rates"), "payments")


def stage_chargebacks(raw: DataFrame) -> DataFrame:
    """Staged chargeback records: one row per raw row whose trimmed key is not NULL."""
    return (
        raw.where(normalize_text("external_ref").isNotNull())
        .select(
            normalize_text("external_ref").alias("transaction_ref"),
            normalize_text("source", "lower").alias("transaction_source"),
            parse_flag("chargeback").alias("chargeback"),
            parse_flag("status").alias("status"),
        )
    )


# Conversion failure reasons, in the order they are tested.
FAILURE_REASONS = [
    "null_amount", "null_currency", "null_rates", "invalid_rates",
    "currency_not_in_rates", "non_numeric_rate", "non_positive_rate", "usd_overflow",
]


def conversion_failure_reasons(raw: DataFrame) -> DataFrame:
    """Count staged payments without a USD amount by the first failure reason.

    Works on the raw report so the reason can tell a NULL rates text from a
    malformed one; the staging filter and expressions are the same as
    :func:`stage_acceptance`.
    """
    staged = raw.where(normalize_text("external_ref").isNotNull()).select(
        F.col("amount").cast("float").alias("amount"),
        normalize_text("currency", "upper").alias("currency"),
        F.col("rates"),
        parse_rates("rates").alias("fx_rates"),
    ).withColumns({
        "rate_text": rate_text("fx_rates", "currency"),
        "rate": lookup_rate("fx_rates", "currency"),
    }).withColumn("usd", to_usd("amount", "rate"))
    reason = (
        F.when(F.col("amount").isNull(), "null_amount")
        .when(F.col("currency").isNull(), "null_currency")
        .when(F.col("rates").isNull(), "null_rates")
        .when(F.col("fx_rates").isNull(), "invalid_rates")
        .when(~F.map_contains_key("fx_rates", F.col("currency")), "currency_not_in_rates")
        .when(F.col("rate").isNull(), "non_numeric_rate")
        .when(F.col("rate") <= 0, "non_positive_rate")
        .otherwise("usd_overflow")
    )
    return (staged.where(F.col("usd").isNull())
            .groupBy(reason.alias("reason"))
            .agg(F.count(F.lit(1)).alias("row_count")))


# Staged rows in DuckDB SQL over the raw ``acceptance_report`` table: an
# independent statement of the staging rules, used to test the job.  The rate
# is the last value under the currency key of a valid JSON object.
STAGED_ACCEPTANCE_SQL = """
WITH raw AS (
    SELECT *,
           CASE WHEN json_valid(rates) THEN json_type(rates) = 'OBJECT' ELSE false END AS rates_ok
    FROM acceptance_report
    WHERE trim(external_ref) IS NOT NULL
), cleaned AS (
    SELECT trim(external_ref) AS transaction_ref,
           trim(ref) AS processor_ref,
           date_time AS transaction_datetime,
           CAST(date_time AS DATE) AS txn_date,
           lower(trim(source)) AS transaction_source,
           upper(trim(state)) AS transaction_state,
           CAST(amount AS FLOAT) AS transaction_amount,
           upper(trim(currency)) AS transaction_currency,
           upper(trim(country)) AS card_country,
           lower(trim(cvv_provided)) = 'true' AS cvv_provided,
           lower(trim(status)) = 'true' AS status,
           rates, rates_ok,
           (SELECT arg_max(json_extract_string(j.value, '$'), j.id)
              FROM json_each(CASE WHEN rates_ok THEN rates ELSE '{}' END) AS j
             WHERE j.key = upper(trim(currency))) AS rate_text
    FROM raw
), rated AS (
    SELECT *, COALESCE(TRY_CAST(rate_text AS DECIMAL(28,18)),
                       TRY_CAST(TRY_CAST(rate_text AS DOUBLE) AS DECIMAL(28,18))) AS transaction_fx_rate
    FROM cleaned
)
SELECT transaction_ref, processor_ref, transaction_datetime, txn_date, transaction_source,
       transaction_state, transaction_amount, transaction_currency, card_country, cvv_provided,
       status, transaction_fx_rate,
       CASE WHEN transaction_fx_rate > 0 THEN
            TRY_CAST(ROUND(CAST(CAST(transaction_amount AS DOUBLE) / CAST(transaction_fx_rate AS DOUBLE)
                                 AS DECIMAL(38,10)), 2) AS DECIMAL(10,2))
       END AS transaction_amount_usd,
       rates, rates_ok, rate_text
FROM rated
"""

# Staged chargeback records in DuckDB SQL over the raw ``chargeback_report`` table.
STAGED_CHARGEBACKS_SQL = """
SELECT trim(external_ref) AS transaction_ref,
       lower(trim(source)) AS transaction_source,
       lower(trim(chargeback)) = 'true' AS chargeback,
       lower(trim(status)) = 'true' AS status
FROM chargeback_report
WHERE trim(external_ref) IS NOT NULL
"""

# Counts of staged payments without a USD amount per first failure reason (DuckDB SQL).
CONVERSION_FAILURE_REASONS_SQL = f"""
WITH staged AS ({STAGED_ACCEPTANCE_SQL})
SELECT CASE
         WHEN transaction_amount IS NULL THEN 'null_amount'
         WHEN transaction_currency IS NULL THEN 'null_currency'
         WHEN rates IS NULL THEN 'null_rates'
         WHEN NOT rates_ok THEN 'invalid_rates'
         WHEN NOT EXISTS (SELECT 1 FROM json_each(CASE WHEN rates_ok THEN rates ELSE '{{}}' END) AS j
                          WHERE j.key = transaction_currency)
              THEN 'currency_not_in_rates'
         WHEN transaction_fx_rate IS NULL THEN 'non_numeric_rate'
         WHEN transaction_fx_rate <= 0 THEN 'non_positive_rate'
         ELSE 'usd_overflow'
       END AS reason,
       COUNT(*) AS row_count
FROM staged
WHERE transaction_amount_usd IS NULL
GROUP BY 1
"""


def conversion_differences(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per staged currency, where the two USD conversions of the same payments disagree.

    Staging looks the rate up under the trimmed, upper-cased currency, needs
    a positive rate and rounds to cents; the analysis frame uses the currency
    text as delivered, any non-zero rate and no rounding.  Over the rows
    staging keeps: ``rows``; ``both`` where both give an amount; ``differ``
    where both do and they differ by more than rounding (``tolerance``);
    ``staged_only`` and ``analysis_only`` where just one does.  Pure
    per-row expressions and one aggregation.
    """
    kept = raw.where(normalize_text("external_ref").isNotNull())
    currency = normalize_text("currency", "upper")
    staged_usd = to_usd(F.col("amount").cast("float"), lookup_rate(parse_rates("rates"), currency))
    both = kept.select(
        currency.alias("currency"),
        staged_usd.cast("double").alias("staged"),
        to_usd_unrounded("amount", "rates", "currency").alias("analysis"),
    )
    s, a = F.col("staged"), F.col("analysis")
    return both.groupBy("currency").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(s.isNotNull() & a.isNotNull()).cast("bigint").alias("both"),
        F.count_if(s.isNotNull() & a.isNotNull() & (F.abs(s - a) > tolerance)).cast("bigint").alias("differ"),
        F.count_if(s.isNotNull() & a.isNull()).cast("bigint").alias("staged_only"),
        F.count_if(s.isNull() & a.isNotNull()).cast("bigint").alias("analysis_only"),
    )


# Per staged currency, agreement of the staged and analysis USD conversions
# (DuckDB SQL over the raw ``acceptance_report`` table).
CONVERSION_DIFFERENCES_SQL = """
WITH raw AS (
    SELECT *, CASE WHEN json_valid(rates) THEN json_type(rates) = 'OBJECT' ELSE false END AS ok
    FROM acceptance_report WHERE trim(external_ref) IS NOT NULL
), rated AS (
    SELECT upper(trim(currency)) AS cur, amount,
           (SELECT arg_max(json_extract_string(j.value, '$'), j.id)
              FROM json_each(CASE WHEN ok THEN rates ELSE '{}' END) AS j
             WHERE j.key = upper(trim(currency))) AS staged_text,
           TRY_CAST((SELECT arg_max(json_extract_string(j.value, '$'), j.id)
                       FROM json_each(CASE WHEN ok THEN rates ELSE '{}' END) AS j
                      WHERE j.key = currency) AS DOUBLE) AS analysis_rate
    FROM raw
), converted AS (
    SELECT cur, analysis_rate, amount,
           COALESCE(TRY_CAST(staged_text AS DECIMAL(28,18)),
                    TRY_CAST(TRY_CAST(staged_text AS DOUBLE) AS DECIMAL(28,18))) AS staged_rate
    FROM rated
), both_usd AS (
    SELECT cur,
           CAST(CASE WHEN staged_rate > 0 THEN
                TRY_CAST(ROUND(CAST(CAST(CAST(amount AS FLOAT) AS DOUBLE) / CAST(staged_rate AS DOUBLE)
                                    AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END AS DOUBLE) AS s,
           CASE WHEN analysis_rate <> 0 THEN amount / analysis_rate END AS a
    FROM converted
)
SELECT cur AS currency, COUNT(*) AS "rows",
       COUNT(*) FILTER (WHERE s IS NOT NULL AND a IS NOT NULL) AS "both",
       COUNT(*) FILTER (WHERE s IS NOT NULL AND a IS NOT NULL AND abs(s - a) > 0.005) AS differ,
       COUNT(*) FILTER (WHERE s IS NOT NULL AND a IS NULL) AS staged_only,
       COUNT(*) FILTER (WHERE s IS NULL AND a IS NOT NULL) AS analysis_only
FROM both_usd GROUP BY cur
"""
