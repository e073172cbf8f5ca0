"""All stages on a small table, with a stop before the last one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_a_stopped_run_goes_on_from_its_last_complete_stage(spark, data_folder, tmp_path, monkeypatch):
    tables, ran = data_folder("sf0.001"), []

    def watched(name, stage, fails=False):
        def each(*args):
            ran.append(name)
            if fails:
                raise RuntimeError("stopped")
            return stage(*args)
        return name, each

    stages = corpus_pipeline.STAGES
    last = stages[-1][0]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s, n == last) for n, s in stages])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, tables, str(tmp_path / "run"))
    assert ran == [n for n, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(n, s) for n, s in stages])
    packed = corpus_pipeline.run(spark, tables, str(tmp_path / "run"))
    assert ran == [n for n, _ in stages] + [last]

    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = [spark.read.parquet(str(next((tmp_path / "run").glob(f"{k}-*")))) for k in range(4)]
    assert all(k.columns == docs.columns for k in kept)
    sizes = [docs.count()] + [k.select("doc_id").distinct().count() for k in kept]
    assert sizes == sorted(sizes, reverse=True) and sizes[4] == sizes[3] > sizes[0] / 2
    assert kept[1].groupBy("text").count().where("count > 1").isEmpty()
    assert packed.select("doc_id").distinct().count() == sizes[4]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
