"""Chargeback figures per day are the same whichever report arrives first, and across restarts."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from cardscope.plans.staging import stage_acceptance, stage_chargebacks
from cardscope.sources.schemas import ACCEPTANCE_SCHEMA, CHARGEBACK_SCHEMA
from cardscope.sources.tables import read_acceptance_report, read_chargeback_report
from cardscope.streaming import matching


def _expected(payments, records):
    """The figures by a plain loop over all staged rows."""
    outcomes = defaultdict(set)
    for r in stage_chargebacks(records).collect():
        outcomes[r.transaction_ref].add(r.chargeback)
    days = defaultdict(lambda: [0, 0, 0, Decimal(0)])
    for p in stage_acceptance(payments).collect():
        day = days[p.txn_date]
        if p.transaction_state == "ACCEPTED":
            found = outcomes.get(p.transaction_ref, set())
            day[0] += 1
            day[1] += not found
            day[2] += True in found
            day[3] += (p.transaction_amount_usd or 0) if True in found else 0
    return {day: tuple(figures) for day, figures in days.items()}


def _run(spark, folder, steps):
    """Deliver each step's rows, then run the stream until it has read them; it restarts for each step."""
    dirs = [str(folder / name) for name in ("payments", "records", "table", "checkpoint")]
    for payments, records in steps:
        for rows, path in ((payments, dirs[0]), (records, dirs[1])):
            rows.repartition(2).write.mode("append").parquet(path)
        matching.start_matching_stream(spark, *dirs, files_per_batch=1).awaitTermination()
    found = matching.read_matching_table(spark, dirs[2]).collect()
    assert len({r.txn_date for r in found}) == len(found)
    return {r.txn_date: tuple(r)[1:] for r in found}


def test_either_report_may_come_first(spark, odd_dir, tmp_path):
    payments, records = read_acceptance_report(spark, odd_dir), read_chargeback_report(spark, odd_dir)
    # Made-up rows: blank keys on both sides, and one payment delivered twice with three records.
    payments = payments.unionByName(spark.createDataFrame(
        [(ref, "t", "s", f"evt_{i}", None, state, "t", 2.0, "US", "USD", '{"USD":1}')
         for i, (ref, state) in enumerate([(" ", "ACCEPTED"), ("", "accepted"), ("", "DECLINED"), ("twice", "ACCEPTED"),
                                           ("twice", "ACCEPTED"), ("alone", "ACCEPTED"), (None, "ACCEPTED")])],
        ACCEPTANCE_SCHEMA))
    records = records.unionByName(spark.createDataFrame(
        [("  ", "t", "s", "true"), ("twice", "t", "s", "false"), ("twice", "t", "s", "true"), ("twice", "t", "s", "true"),
         (None, "t", "s", "true")], CHARGEBACK_SCHEMA))
    expected = _expected(payments, records)
    assert expected[None][2] >= 4
    nothing = payments.limit(0), records.limit(0)
    assert _run(spark, tmp_path / "a", [(payments, nothing[1]), (nothing[0], records)]) == expected
    assert _run(spark, tmp_path / "b", [(nothing[0], records), (payments, nothing[1]), nothing]) == expected
