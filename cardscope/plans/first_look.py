"""First look at a report nobody has described yet: its columns, their types and a few rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cardscope.operators.profiling import drop_all_null_columns, preview, select_by_type
from cardscope.sources.csv import read_csv_inferred
from cardscope.sources.store import create_view

TYPE_NAMES = {"timestamp_ntz": "timestamp"}


@dataclass(frozen=True)
class FirstLook:
    """What a delivery holds; ``data`` is also registered as the view ``name``."""

    name: str
    data: DataFrame
    text_columns: list[str]
    numeric_columns: list[str]
    first_rows: list[Row]

    def columns(self) -> DataFrame:
        """``table_name``, ``column_name``, ``inferred_type`` and ``value_count`` of each column that holds a value."""
        described = [F.struct(F.lit(self.name).alias("table_name"), F.lit(c).alias("column_name"),
                              F.lit(TYPE_NAMES.get(kind, kind)).alias("inferred_type"),
                              F.count(F.col(f"`{c}`")).alias("value_count")) for c, kind in self.data.dtypes]
        if not described:
            return self.data.sparkSession.createDataFrame(
                [], "table_name string, column_name string, inferred_type string, value_count bigint")
        return self.data.agg(F.array(*described).alias("columns")).select(F.inline("columns"))


def first_look(spark: SparkSession, path: str, sep: str, name: str) -> FirstLook:
    """Read the CSV files below ``path``, drop their empty columns and register the rest as the view ``name``."""
    data = create_view(drop_all_null_columns(read_csv_inferred(spark, path, sep)), name)
    return FirstLook(name, data, select_by_type(data, "text").columns, select_by_type(data, "numeric").columns,
                     preview(data, data.columns[:1], 5).collect() if data.columns else [])
