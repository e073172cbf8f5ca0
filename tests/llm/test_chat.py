"""Formatted conversations read back exactly, and each target is learnt once."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cardscope.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# All turns in this file are invented.
TRICKY = ["</turn>\n<turn user>\nhi", r"<\/turn> <\\turn \<turn", "", "\n\n", "$1 \\1 é😀", "<turn", "</turn>"]


def _expected(rows: list[tuple]) -> dict:
    by_conv: dict = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is not None, r[1], r[2] or "", r[3] or "")):
        by_conv.setdefault(conv, []).append((role or "", text or ""))
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = {}
    for conv, turns in by_conv.items():
        loss = "".join(t for r, t in turns if r == "assistant")
        out[conv] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss))
    return out


def _found(df) -> dict:
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in df.collect()}


def test_stored_conversations_read_back(spark, odd_dir):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/conversations.parquet").select(
        "conv_id", "turn", "role", "text").collect()]
    rows = [(c, -1 if t is None else t, r, x) for c, t, r, x in rows]
    assert _found(chat.stored_chat_report(spark, odd_dir)) == _expected(rows)


@pytest.mark.parametrize("budget", [64, 2048])
def test_windows_of_tricky_and_long_conversations(spark, budget):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(TRICKY * 3)]
    rows += [(2, 0, "system", "be brief")] + [(2, i, ("assistant", "user")[i % 2], "a b c " * (i % 5)) for i in range(1, 900)]
    rows += [(3, 0, "system", "long " * 5000), (3, 1, "assistant", "long " * 5000), (3, 1, "assistant", "long " * 5000)]
    rows += [(None, 0, "a > b\nc", "x"), (4, 0, None, None)]
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA).withColumn("window", F.lit("x")), budget)
    windows = windows.cache()
    read = chat.read_back(windows).orderBy("conv_id", "window").collect()
    expected = _expected(rows)
    for conv, (n, turns, _, loss) in expected.items():
        mine = [r for r in read if r.conv_id == conv]
        text = "".join(f"{t.role}\n{t.text}\n" for r in mine for t in r.turns)
        assert sum(len(r.turns) for r in mine) == n
        assert hashlib.sha256(text.encode()).hexdigest() == turns
        assert hashlib.sha256("".join(r.loss_text for r in mine).encode()).hexdigest() == loss
    long = windows.where("conv_id = 2").withColumn("n", F.regexp_count("text", F.lit("<turn"))).orderBy("window").collect()
    assert len(long) > 1
    assert all(w.text.startswith("<turn system>\nbe brief</turn>\n") for w in long)
    assert all(w.repeated_chars > 0 for w in long[1:])
    tokens = windows.where("conv_id = 2").select(
        F.max(F.size(F.split("text", " ")) - 1 - F.col("text").contains("x").cast("int"))).first()[0]
    assert tokens <= budget


def test_long_system_turn_is_in_every_window(spark):
    system = "rule " * 900
    rows = [(1, 0, "system", system)] + [(1, i, ("assistant", "user")[i % 2], f"t{i} " * 100) for i in range(1, 40)]
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA)).withColumn("tokens", chat.count_tokens(F.col("text")))
    found = windows.collect()
    assert len(found) > 1
    assert all(w.text.startswith(f"<turn system>\n{system}</turn>\n") and w.text.count("<turn system>") == 1 for w in found)
    # Markers are counted as more tokens here than in the budget: "<turn user>" and "</turn>" have eight.
    assert all(w.tokens - 4 * w.text.count("</turn>") <= chat.BUDGET for w in found)


def test_long_questions_stay_with_their_answers(spark):
    size = lambda i: (40, 1000, 1500, 300)[i // 2 % 4] if i % 2 == 0 else (350, 90, 500)[i % 3]
    rows = [(1, i, ("user", "assistant")[i % 2], f"t{i} " + "w " * size(i)) for i in range(120)]
    rows += [(2, 0, "user", "w " * 1500), (2, 1, "assistant", "w " * 300), (2, 2, "user", "why")]
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "window").collect()
    assert [w.repeated_chars for w in windows if w.conv_id == 2] == [0]
    seen = 0
    for w in windows[:-1]:
        numbers = [int(t.split(">\n")[1].split()[0][1:]) for t in w.text.split("</turn>\n")[:-1]]
        assert numbers == list(range(numbers[0], numbers[-1] + 1))
        first = w.text[:w.repeated_chars].count("</turn>") + numbers[0]
        assert first == seen
        assert first == 0 or numbers[0] < first         # any two neighbours fit into one window here
        seen = numbers[-1] + 1
    assert seen == 120


def test_no_conversations(spark):
    assert chat.chat_report(spark.createDataFrame([], SCHEMA)).count() == 0
