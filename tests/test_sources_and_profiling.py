"""Inferred CSV reading and column-selection helpers on small made-up rows."""

from __future__ import annotations

import datetime as dt

from cardscope.operators import profiling
from cardscope.sources import csv as csv_source


def test_read_csv_inferred(spark, tmp_path):
    path = tmp_path / "report"
    path.mkdir()
    (path / "part.csv").write_text(
        "ref;amount;flag;date_time;note\n"
        "a;1.5;true;2024-01-02 03:04:05;x\n"
        "b;;false;2024-01-03 00:00:00;\n")
    df = csv_source.read_csv_inferred(spark, str(path), ";", ["date_time"])
    types = dict(df.dtypes)
    assert types["amount"] == "double" and types["flag"] == "boolean"
    assert types["date_time"] == "timestamp_ntz"
    rows = df.orderBy("ref").collect()
    assert rows[0].date_time == dt.datetime(2024, 1, 2, 3, 4, 5) and rows[1].amount is None


def test_select_by_type_and_drop_all_null_columns(spark):
    df = spark.createDataFrame([("a", 1.0, True, None), ("b", None, False, None)],
                               "t string, x double, f boolean, empty string")
    assert profiling.select_by_type(df, "text").columns == ["t", "empty"]
    assert profiling.select_by_type(df, "numeric").columns == ["x"]
    assert profiling.drop_all_null_columns(df).columns == ["t", "x", "f"]
    assert [r.t for r in profiling.preview(df, ["t"], 1).collect()] == ["a"]
