"""Reading the reports as delivered by the processor: CSV files with a header.

The acceptance report is ``;``-delimited, the chargeback report
``,``-delimited.  Every column is read as nullable text so that nothing is
lost or altered before staging: quotes are doubled inside quoted fields,
leading and trailing spaces are kept, an empty unquoted field is NULL and a
quoted empty field is the empty string.  Fields may contain line breaks,
which needs multi-line parsing (a file is then read by one task, so large
deliveries should arrive as many files).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.session import stored
from cardscope.sources.schemas import ACCEPTANCE_COLUMNS, CHARGEBACK_COLUMNS, all_text

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # The parser hands back this marker for an empty unquoted field, which is
    # then read as NULL; a quoted empty field stays the empty string.  The
    # marker contains a NUL character, which report text never holds.
    "nullValue": "\u0000NULL\u0000",
    "emptyValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str], sep: str) -> DataFrame:
    """Read CSV files with a header, every listed column as nullable text."""
    return spark.read.schema(all_text(columns)).options(**CSV_OPTIONS).option("sep", sep).csv(path)


def read_acceptance_csv(spark: SparkSession, path: str) -> DataFrame:
    """The acceptance report as delivered: ``;``-delimited, 11 text columns."""
    return read_text_csv(spark, path, ACCEPTANCE_COLUMNS, ";")


def read_chargeback_csv(spark: SparkSession, path: str) -> DataFrame:
    """The chargeback report as delivered: ``,``-delimited, 4 text columns."""
    return read_text_csv(spark, path, CHARGEBACK_COLUMNS, ",")


#: Column types by preference, each with the text its values must have.  A value must also survive the cast.
VALUE_PATTERNS = {
    "boolean": r"(?i)\A(true|false)\z",
    "bigint": r"\A[+-]?[0-9]+\z",
    "double": r"(?i)\A([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?)\z",
    "timestamp_ntz": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z",
}


def infer_column_types(texts: DataFrame) -> dict[str, str]:
    """The first type of VALUE_PATTERNS that all values of a text column fit, else ``string``.

    One aggregation over all rows decides; a column without values is text.
    """
    def fits(name: str, kind: str) -> Column:
        value = F.col(f"`{name}`")
        return F.bool_and(F.when(value.isNotNull(), value.rlike(VALUE_PATTERNS[kind]) & value.try_cast(kind).isNotNull()))

    fitting = texts.agg(*[F.array(*[fits(name, kind) for kind in VALUE_PATTERNS]) for name in texts.columns]).first()
    return {name: next((kind for kind, fit in zip(VALUE_PATTERNS, fits_kind) if fit), "string")
            for name, fits_kind in zip(texts.columns, fitting)}


def read_csv_inferred(spark: SparkSession, path: str, sep: str,
                      timestamp_columns: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with a header, each column with the type that all of its values fit.

    The exploratory read path, for files whose types nobody has declared.  Empty
    fields are NULL, quoted or not.  The files are parsed once, into a compressed
    table in the shared folder.  Values of ``timestamp_columns`` that are no timestamps
    become NULL; in all other columns no value is lost.
    """
    texts = spark.read.options(**CSV_OPTIONS).option("sep", sep).csv(path)
    numbered = texts.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(f"c{i}") for i, c in enumerate(texts.columns)])
    texts = stored(numbered).toDF(*texts.columns)
    types = infer_column_types(texts) | dict.fromkeys(timestamp_columns, "timestamp_ntz")
    return texts.select(*[F.col(f"`{c}`").try_cast(types[c]).alias(c) for c in texts.columns])
