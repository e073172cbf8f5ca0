"""Model runs, the table store, CSV delivery and the streaming jobs."""

from __future__ import annotations

import os

from pyspark import TaskContext
from pyspark.sql import functions as F

from cardscope import jobs
from cardscope.plans import data_tests, staging
from cardscope.sources import csv as csv_source
from cardscope.sources.schemas import ACCEPTANCE_COLUMNS
from cardscope.streaming import acceptance as streams
from oracle import assert_rows_match


def test_store_versions_and_ignores_incomplete(spark, store):
    a = store.publish(spark.range(3), "staging", "t")
    b = store.publish(spark.range(5), "staging", "t")
    assert a.count() == 3 and b.count() == 5 and store.read("staging", "t").count() == 5
    # A version without a commit marker (a stopped write) is not current.
    os.makedirs(os.path.join(store.table_path("staging", "t"), "v99999999999999999999-dead"))
    assert store.read("staging", "t").count() == 5


def test_run_models_counts_and_rerun(spark, small_dir, store):
    first = {r.model_name: (r.layer, r.row_count) for r in jobs.run_models(spark, small_dir, store).collect()}
    assert len(first) == 8
    assert first["load_calendar"] == ("seed", 731)
    assert first["enrich_transactions"][0] == "intermediate"
    assert first["acceptance_performance"][1] == jobs.acceptance_performance(spark, small_dir, store).count()
    second = {r.model_name: (r.layer, r.row_count) for r in jobs.run_models(spark, small_dir, store).collect()}
    assert first == second


def test_run_notebook_analyses_subset(spark, small_dir, store):
    from cardscope.plans import notebook
    r = jobs.reports(spark, small_dir)
    names = ["missing_values", "country_metrics", "chargeback_overview", "qq_points"]
    out = {x.analysis_name: x.row_count for x in
           notebook.run_notebook_analyses(spark, r.acceptance, r.chargebacks, store, names).collect()}
    assert out == {n: getattr(jobs, n)(spark, small_dir).count() for n in names}


def _write_csv(df, path, sep):
    # The delivery format: header, quotes doubled, spaces kept, NULL as an empty unquoted field.
    (df.coalesce(2).write.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))


def test_csv_round_trip_keeps_text(spark, odd_dir, tmp_path):
    raw = jobs.reports(spark, odd_dir).acceptance
    text = raw.select(*[F.col(c).cast("string").alias(c) if c not in ("date_time", "amount") else
                        (F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS") if c == "date_time"
                         else F.col(c).cast("string")).alias(c) for c in ACCEPTANCE_COLUMNS])
    # Made-up awkward values: separators, quotes, line breaks, padding and an empty string.
    extra = spark.createDataFrame([('a;b', ' "q" ', 'line\nbreak', '  ', None, '', 't', '1.5', 'X', 'Y', '{"A":"1"}')],
                                  text.schema)
    text = text.unionByName(extra)
    path = str(tmp_path / "acc")
    _write_csv(text, path, ";")
    back = csv_source.read_acceptance_csv(spark, path)
    assert_rows_match([tuple(r) for r in back.collect()], [tuple(r) for r in text.collect()])
    assert back.select(F.to_timestamp("date_time")).where("date_time IS NOT NULL").count() == \
        raw.where("date_time IS NOT NULL").count()


def test_chargeback_csv_round_trip(spark, odd_dir, tmp_path):
    raw = jobs.reports(spark, odd_dir).chargebacks
    path = str(tmp_path / "cb")
    _write_csv(raw, path, ",")
    back = csv_source.read_chargeback_csv(spark, path)
    assert_rows_match([tuple(r) for r in back.collect()], [tuple(r) for r in raw.collect()])


def _deliver(spark, raw, landing, parts):
    """Write the rows in ``parts`` files, one call per arriving file."""
    ordered = raw.withColumn("__p", F.pmod(F.xxhash64(*raw.columns), F.lit(parts)))
    for k in range(parts):
        yield lambda k=k: ordered.where(F.col("__p") == k).drop("__p").coalesce(1).write.mode("append").parquet(landing)


def test_streams_match_batch_across_restart(spark, odd_dir, tmp_path):
    raw = jobs.reports(spark, odd_dir).acceptance
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    daily_out, daily_ckpt = str(tmp_path / "daily"), str(tmp_path / "daily_ckpt")
    deliveries = list(_deliver(spark, raw, landing, 4))
    for step in (deliveries[:2], deliveries[2:]):
        for deliver in step:
            deliver()
        streams.start_staging_stream(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
        streams.start_daily_stream(spark, landing, daily_out, daily_ckpt, files_per_batch=1).awaitTermination()
    # A restart with nothing new adds nothing.
    streams.start_staging_stream(spark, landing, out, ckpt).awaitTermination()
    cols = [c for c in staging.STAGED_ACCEPTANCE_COLUMNS if c != "fx_rates"]
    got = streams.read_staged_table(spark, out).select(*cols).collect()
    expected = staging.stage_acceptance(raw).select(*cols).collect()
    assert_rows_match([tuple(r) for r in got], [tuple(r) for r in expected])
    daily = streams.read_daily_table(spark, daily_out)
    batch = streams.daily_totals(staging.stage_acceptance(raw))
    assert_rows_match([tuple(r) for r in daily.select(*streams.DAILY_COLUMNS).collect()],
                      [tuple(r) for r in batch.select(*streams.DAILY_COLUMNS).collect()])


def test_table_versions_are_computed_in_parallel(spark, tmp_path):
    task = F.udf(lambda: TaskContext.get().taskAttemptId(), "bigint").asNondeterministic()
    days = spark.range(0, 8, numPartitions=4).select("id", task().alias("task"))
    written = spark.read.parquet(streams.write_version(days, str(tmp_path), 0))
    assert written.select("task").distinct().count() == 4 and len(written.inputFiles()) == 1


def test_performance_tests_join_the_reports_once(spark, small_dir, store, monkeypatch):
    seen = []
    run = data_tests.run_tests
    monkeypatch.setattr(data_tests, "run_tests", lambda s, tests, *rest: seen.extend(tests) or run(s, tests, *rest))
    jobs.performance_consistency_tests(spark, small_dir, store)
    assert len(seen) == 4
    assert not any("Join" in t.failing_rows._jdf.queryExecution().optimizedPlan().toString() for t in seen)
