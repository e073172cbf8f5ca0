"""Column types found from all values of undeclared CSV files."""

from __future__ import annotations

from cardscope.plans.first_look import first_look
from cardscope.sources.csv import read_csv_inferred

HEADER = "flag;whole;large;number;moment;padded;late;none;quoted"
ROWS = ["true;1;9223372036854775807;1.5;2024-01-02 03:04:05; True ;1;;",
        "FALSE;-20;9223372036854775808;-2e3;2024-02-29 23:59:59.123456;true;2;;\"\"",
        ";+3;1;NaN;;false;x;;",
        "True;;;Infinity;2024-12-31 00:00:00.5;;3;;\"\""]


def test_one_value_decides_the_type_of_its_column(spark, tmp_path):
    for n, part in enumerate((ROWS[:2], ROWS[2:])):
        (tmp_path / f"{n}.csv").write_text("\n".join([HEADER, *part]) + "\n")
    look = first_look(spark, str(tmp_path), ";", "first_look_test")
    found = {r.column_name: (r.inferred_type, r.value_count) for r in look.columns().collect()}
    assert found == {"flag": ("boolean", 3), "whole": ("bigint", 3), "large": ("double", 3), "number": ("double", 4),
                     "moment": ("timestamp", 3), "padded": ("string", 3), "late": ("string", 4)}
    assert look.text_columns == ["padded", "late"] and look.numeric_columns == ["whole", "large", "number"]
    assert len(look.first_rows) == 4
    view = spark.table("first_look_test")
    assert view.columns == list(found) and view.selectExpr("sum(whole)").first()[0] == -16


def test_parsed_files_are_kept_as_a_compressed_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x y,X Z\n1,\n2,b\n")
    read = read_csv_inferred(spark, str(tmp_path), ",")
    assert sorted(tuple(r) for r in read.collect()) == [(1, None), (2, "b")] and read.columns == ["x y", "X Z"]
    assert all(f.endswith(".parquet") for f in read.inputFiles()) and read.inputFiles()


def test_files_without_rows(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "\n")
    look = first_look(spark, str(tmp_path), ";", "first_look_empty")
    assert look.columns().count() == 0 and look.first_rows == []
