"""The analysis frames used by the exploratory analyses.

The frame keeps the raw report as delivered (no trimming or casing) and adds
an unrounded USD amount; the chargeback frame adds the matching chargeback
records.  Analyses compare text exactly as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscope.functions.money import to_usd_unrounded
from cardscope.operators.joins import left_join_null_safe_skew
from cardscope.sources.schemas import ACCEPTANCE_COLUMNS


def notebook_frame(acceptance: DataFrame) -> DataFrame:
    """Raw acceptance rows plus ``amount_usd`` = amount / the row's own rate."""
    return acceptance.select(
        *ACCEPTANCE_COLUMNS,
        to_usd_unrounded("amount", "rates", "currency").alias("amount_usd"),
    )


def chargeback_frame(frame: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """The frame left-joined to chargeback records on the exact key.

    One row per frame row per matching record (repeated records repeat the
    payment); unmatched rows appear once.  ``has_record`` tells whether a
    record matched; ``has_chargeback`` is true only when the record's flag,
    trimmed and lower-cased, is ``true``.
    """
    records = chargebacks.select(
        F.col("external_ref").alias("cb_ref"),
        F.lit(True).alias("cb_present"),
        (F.lower(F.trim("chargeback")) == "true").alias("cb_flag"),
    )
    joined = left_join_null_safe_skew(frame, records, "external_ref", "cb_ref")
    return joined.select(
        *frame.columns,
        F.coalesce("cb_present", F.lit(False)).alias("has_record"),
        F.coalesce("cb_flag", F.lit(False)).alias("has_chargeback"),
    )


def payments_without_record(acceptance: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Payments whose exact key has no chargeback record at all."""
    keys = chargebacks.select("external_ref").where(F.col("external_ref").isNotNull())
    return (acceptance.where(F.col("external_ref").isNotNull())
            .join(keys, "external_ref", "left_anti")
            .select("external_ref", "date_time", "state", "amount", "currency", "country"))


# DuckDB statements of the frames over the raw tables, used to test the jobs.
# The rate is the last value under the exact currency key of a valid JSON object.
NOTEBOOK_FRAME_SQL = """
WITH raw AS (
    SELECT *, CASE WHEN json_valid(rates) THEN json_type(rates) = 'OBJECT' ELSE false END AS rates_ok
    FROM acceptance_report
), rated AS (
    SELECT *, TRY_CAST((SELECT arg_max(json_extract_string(j.value, '$'), j.id)
                          FROM json_each(CASE WHEN rates_ok THEN rates ELSE '{}' END) AS j
                         WHERE j.key = currency) AS DOUBLE) AS r
    FROM raw
)
SELECT external_ref, status, source, ref, date_time, state, cvv_provided, amount, country, currency, rates,
       CASE WHEN r <> 0 THEN amount / r END AS amount_usd
FROM rated
"""

CHARGEBACK_FRAME_SQL = f"""
WITH frame AS ({NOTEBOOK_FRAME_SQL}),
cb AS (SELECT external_ref AS cb_ref, lower(trim(chargeback)) = 'true' AS flag
       FROM chargeback_report WHERE external_ref IS NOT NULL)
SELECT frame.*, cb.cb_ref IS NOT NULL AS has_record, COALESCE(cb.flag, false) AS has_chargeback
FROM frame LEFT JOIN cb ON frame.external_ref = cb.cb_ref
"""

PAYMENTS_WITHOUT_RECORD_SQL = """
SELECT external_ref, date_time, state, amount, currency, country
FROM acceptance_report a
WHERE external_ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM chargeback_report c WHERE c.external_ref = a.external_ref)
"""
