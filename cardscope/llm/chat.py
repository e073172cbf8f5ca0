"""Chat conversations formatted into training windows of bounded length.

Each turn is wrapped in markers; marker text inside a turn is escaped, so that
the format reads back exactly.  A window holds the conversation's system turn,
as many earlier turns as still fit as history, and its new turns.  Loss applies
to new assistant turns only, so that a target repeated as history is learnt once.

Windows are filled turn by turn while the system turn, a share of history and
the new turns stay within the token budget.  The system turn counts with its
real length and is always repeated.  The turn before the first new one is
repeated wherever both fit, also a long one, so that an answer comes with its
question.  No text is cut: a window exceeds the budget
only where one turn, together with the system turn, does.

A turn's place is the number of the conversation's tokens before it.  These sums
run within blocks of turn numbers and then over the blocks' sums, and windows are
filled within stretches of a fixed number of tokens, so that a conversation with
very many turns is shared between tasks.

Defined results: NULL roles and texts are empty.  Turns are ordered by turn
number, then role, then text, NULL numbers first.  Repeated rows are repeated
turns.  Rows without a conversation id form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import read_table

BUDGET = 2048            # tokens in a window
HISTORY_SHARE = 0.25     # of the budget, kept free for repeated turns
MARKER_TOKENS = 4        # tokens of the markers around each turn
BLOCK_TURNS = 256        # turn numbers whose prefix sums are taken in one task
STRETCH = 8              # budgets of tokens that are cut into windows in one task

START, BREAK, END = "<turn ", ">\n", "</turn>\n"
ORDER = ("turn", "role", "text")


def escape(text: Column) -> Column:
    """Put one more backslash into everything that looks like a marker."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def count_tokens(text: Column) -> Column:
    """Words and single punctuation marks, an estimate that needs no vocabulary."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]"))


def _join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join in which NULL keys match each other; ``right`` keeps only its other columns."""
    renamed = right.select(*[F.col(k).alias(f"_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    same = [left[k].eqNullSafe(renamed[f"_{k}"]) for k in keys]
    return left.join(renamed, same, how).drop(*[f"_{k}" for k in keys])


def _places(turns: DataFrame) -> DataFrame:
    """Add ``at``, the tokens of the conversation before each turn."""
    turns = turns.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    before = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("block")).rowsBetween(
        Window.unboundedPreceding, -1)
    sums = (turns.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
            .select("conv_id", "block", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before")))
    inside = Window.partitionBy("conv_id", "block").orderBy(*[F.asc_nulls_first(c) for c in ORDER]).rowsBetween(
        Window.unboundedPreceding, 0)
    turns = turns.withColumn("inside", F.sum("tokens").over(inside) - F.col("tokens"))
    return _join(turns, sums, ["conv_id", "block"]).withColumn("at", F.col("before") + F.col("inside"))


def _oldest(end: Column, budget: int) -> Column:
    """The first place from which all turns up to ``end`` fit into a window with the ``system`` turn."""
    return end - budget + F.when(F.col("system.at") < end - budget, F.col("system.tokens")).otherwise(0)


def _cut(turns: DataFrame, systems: DataFrame, budget: int) -> DataFrame:
    """Windows (``begin`` of the history, ``window`` where new turns start, ``last`` new turn, ``end``)."""
    # The last turn of a stretch also goes to the next one, which starts where that turn ends.
    length, end = STRETCH * budget, F.col("at") + F.col("tokens")
    stretches = (turns.select("conv_id", F.struct("at", end.alias("end")).alias("place"), F.explode(F.array_distinct(
        F.array(F.floor(F.col("at") / length), F.floor(end / length)))).alias("stretch"))
        .groupBy("conv_id", "stretch").agg(F.array_sort(F.collect_list("place")).alias("places")))
    fields = ("window", "last", "end")
    closed = lambda s: F.concat(s["done"], F.array(F.struct(*[s[f].alias(f) for f in fields])))

    def add(s: Column, t: Column) -> Column:
        oldest = _oldest(t["end"], budget)
        history = F.least(s["last"], F.greatest(oldest, t["at"] - int(budget * HISTORY_SHARE)))
        begin = F.when(s["last"] >= oldest, history).otherwise(t["at"])
        state = lambda begin, window, done: F.struct(
            begin.alias("begin"), window.alias("window"), t["at"].alias("last"), t["end"].alias("end"), done.alias("done"))
        before = F.struct(s["begin"], s["window"], t["at"].alias("last"), t["end"].alias("end"), s["done"])
        return (F.when(t["at"] < F.col("stretch") * length, before)
                .when(s["begin"] >= oldest, state(s["begin"], s["window"], s["done"]))
                .otherwise(state(begin, t["at"], F.when(s["window"].isNull(), s["done"]).otherwise(closed(s)))))

    start = F.struct(*[F.lit(None).cast("bigint").alias(f) for f in ("begin", *fields)],
                     F.array().cast("array<struct<window:bigint,last:bigint,end:bigint>>").alias("done"))
    return (_join(stretches, systems, ["conv_id"])
            .select("conv_id", "system", F.explode(F.aggregate("places", start, add, closed)).alias("cut"))
            .select("conv_id", "system", "cut.*").where("window IS NOT NULL")
            .withColumn("begin", F.greatest(F.lit(0), F.least("window", _oldest(F.col("end"), budget)))))


def chat_windows(conversations: DataFrame, budget: int = BUDGET) -> DataFrame:
    """Windows of each conversation (``conv_id``, ``turn``, ``role``, ``text``).

    ``text`` is the formatted window; its first ``repeated_chars`` code points
    repeat earlier turns.  ``loss`` lists the code points to learn, as ``start``
    and ``length`` from 0.  ``window`` numbers ascend along a conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = _places(turns.withColumn("tokens", count_tokens(F.col("text")) + MARKER_TOKENS)).select(
        "conv_id", "at", "tokens", "role", F.concat(F.lit(START), F.url_encode("role"), F.lit(BREAK)).alias("head"),
        escape(F.col("text")).alias("body"), F.floor(F.col("at") / budget).alias("part"))
    systems = (turns.where("role = 'system'").groupBy("conv_id")
               .agg(F.min(F.struct("at", "tokens", "role", "head", "body")).alias("system")))
    cut = _cut(turns, systems, budget)

    item = ("at", "role", "head", "body")
    parts = F.sequence(F.floor(F.col("begin") / budget), F.floor(F.col("last") / budget))
    placed = (_join(turns, cut.select("conv_id", "window", "begin", "end", F.explode(parts).alias("part")),
                    ["conv_id", "part"], "inner")
              .where("at >= begin AND at < end").select("conv_id", "window", F.struct(*item).alias("item")))
    kept = cut.where("system.at < begin").select(
        "conv_id", "window", F.struct(*[F.col(f"system.{c}") for c in item]).alias("item"))
    windows = placed.unionByName(kept).groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list("item")).alias("turns"))
    whole = lambda t: F.concat(t["head"], t["body"], F.lit(END))
    joined = lambda ts: F.array_join(F.transform(ts, whole), "")
    windows = windows.withColumn("repeated_chars", F.length(joined(F.filter("turns", lambda t: t["at"] < F.col("window")))))
    # Running positions of the turns, and the bodies of new assistant turns at them.
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))

    def advance(state: Column, t: Column) -> Column:
        target = (t["at"] >= F.col("window")) & (t["role"] == "assistant")
        body = F.struct((state["at"] + F.length(t["head"])).alias("start"),
                        F.length(t["body"]).alias("length"))
        return F.struct((state["at"] + F.length(whole(t))).alias("at"),
                        F.when(target, F.concat(state["loss"], F.array(body))).otherwise(state["loss"]).alias("loss"))

    return windows.select("conv_id", "window", joined(F.col("turns")).alias("text"), "repeated_chars",
                          F.aggregate("turns", start, advance)["loss"].alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Each window's new turns (``role``, ``text``) and the text under its loss mask, from the formatted text."""
    new = F.col("text").substr(F.col("repeated_chars") + 1, F.length("text"))
    pieces = F.filter(F.split(new, END), lambda t: t != "")
    turn = lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<turn ([^>]*)>\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<turn [^>]*>\n", "")).alias("text"))
    under_mask = F.transform("loss", lambda s: unescape(F.col("text").substr(s["start"] + 1, s["length"])))
    return windows.select("conv_id", "window", F.transform(pieces, turn).alias("turns"),
                          F.array_join(under_mask, "").alias("loss_text"), F.length("text").alias("chars"))


def chat_report(conversations: DataFrame) -> DataFrame:
    """Digests of what each conversation's windows hold, read back from the formatted text."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    parts = read_back(chat_windows(conversations)).select(
        "conv_id", F.struct("window", lines.alias("turns"), "loss_text").alias("part"),
        F.size("turns").alias("n"), "chars")
    whole = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"),
        F.sum("chars").alias("formatted_chars"), F.count(F.lit(1)).alias("n_windows"))
    text = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(text("turns"), 256).alias("turns_sha256"),
        F.length(text("loss_text")).cast("bigint").alias("loss_chars"), F.sha2(text("loss_text"), 256).alias("loss_sha256"),
        "formatted_chars", "n_windows")


def stored_chat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`chat_report` of the stored conversations."""
    return chat_report(read_table(spark, tables_dir, "conversations"))
