"""Removal of benchmark passages from training documents.

Benchmark items are cut into windows of consecutive words, and their distinct
texts form a hash set that is broadcast to the scan of the documents.  Every
window of a document is looked up by its whole normalised text, so a hit is a
verified occurrence.  Only hits leave the scan, and those of one document are
merged into spans of words.

A benchmark whose windows exceed ``BROADCAST_BYTES`` is joined by a shuffle
instead.  Long texts are cut into overlapping parts, which bounds the memory of
a row's windows.

Words are runs of ASCII letters, digits and any non-ASCII characters; only A-Z
are lower-cased.  Defined results: NULL and wordless texts have no words and no
hits.  An item shorter than a window is a window of its own length.  Items with
the same id count once, and those without an id hit but are not listed.
Repeated rows give equal results, also without an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import read_table, stored
from cardscope.llm.words import BREAKS, WORD, lower_ascii

WINDOW_WORDS = 10
PART_WORDS = 4096               # words of a document whose windows are listed in one row
BROADCAST_BYTES = 64 << 20      # largest set of windows that is broadcast


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(lower_ascii(text), F.lit("")), F.lit(WORD), F.lit(0))


def _numbers(count: Column) -> Column:
    """The numbers from 0 to below ``count``, none if it is not positive."""
    return F.slice(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), F.lit(1), F.greatest(count, F.lit(0)))


def _windows(words: str, length: Column | int, most: Column | int | None = None) -> Column:
    """Place and text of each window of ``length`` words that starts among the first ``most`` words."""
    length = F.lit(length) if isinstance(length, int) else length
    count = F.size(words) - length + 1
    return F.transform(_numbers(count if most is None else F.least(count, F.lit(most))), lambda at: F.struct(
        at.alias("at"), F.array_join(F.slice(words, at + 1, length), " ").alias("window")))


def _parts(text: str, overlap: int) -> Column:
    """The words of a text in parts of PART_WORDS, each with the ``overlap`` words that follow it."""
    cut = lambda words: F.transform(_numbers(F.ceil(F.size(words) / PART_WORDS).cast("int")), lambda k: F.slice(
        words, k * PART_WORDS + 1, F.lit(PART_WORDS + overlap)))
    return F.transform(F.array(_words(text)), cut)[0]


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                      window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window``, its ``length`` in words, and the sorted ids of the ``items`` that hold it."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.explode(F.array(_words(text_col))).alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    return (items.where(F.size("words") > 0)
            .select("item", length.alias("length"), F.inline(_windows("words", length)))
            .groupBy("window", "length").agg(F.sort_array(F.collect_set("item")).alias("items")))


def _key(id_col: str, text_col: str) -> list[Column]:
    """``_id`` and ``_hash``, which rows of equal id and text share."""
    return [F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_hash")]


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       window_words: int = WINDOW_WORDS) -> DataFrame:
    """``_id``, ``_hash``, ``spans`` (first word and the one behind the last), ``n_hit`` and ``items`` of hit documents."""
    windows = stored(benchmark_windows(benchmark, window_words=window_words))
    lengths = [r[0] for r in windows.select("length").distinct().collect()]         # window_words numbers at most
    size = windows.agg(F.sum(F.octet_length("window") + 100 + 20 * F.size("items"))).first()[0] or 0
    known = F.broadcast(windows) if size <= BROADCAST_BYTES else windows
    parts = docs.select(*_key(id_col, text_col), F.posexplode(_parts(text_col, window_words - 1)).alias("part", "words"))
    listed = F.concat(*[_windows("words", n, PART_WORDS) for n in lengths]) if lengths else _windows("words", window_words)
    hits = (parts.select("_id", "_hash", "part", F.inline(listed)).join(known, "window")
            .withColumn("start", F.col("part") * PART_WORDS + F.col("at"))
            .select("_id", "_hash", "start", (F.col("start") + F.col("length")).alias("end"), "items"))
    row = Window.partitionBy("_id", "_hash")
    before = F.coalesce(F.max("end").over(row.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    spans = (hits.withColumn("before", before)
             .withColumn("span", F.sum((F.col("start") > F.col("before")).cast("int")).over(row.orderBy("start", "end")))
             .groupBy("_id", "_hash", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                  F.collect_set("items").alias("items")))
    return spans.groupBy("_id", "_hash").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
        F.sum(F.col("end") - F.col("start")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.flatten(F.collect_set("items"))))).alias("items"))


def _same(id_col: str, text_col: str) -> Column:
    return F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_hash"))


def without_contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                                   window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` that share no window with the benchmark."""
    found = contaminated_spans(docs, benchmark, id_col, text_col, window_words).select("_id", "_hash")
    return docs.join(found, _same(id_col, text_col), "left_anti")


def without_contaminated_spans(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                               window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the hit words, and the characters that lead up to them, taken out of their texts."""
    found = contaminated_spans(docs, benchmark, id_col, text_col, window_words).select("_id", "_hash", "spans")
    # Each piece is a word with the characters before it; the last one is what follows the last word.
    pieces = F.regexp_extract_all(text_col, F.lit(f"[{BREAKS}]*{WORD}|[{BREAKS}]+$"), F.lit(0))
    ends = F.concat(F.array(F.lit(0).cast("bigint")), F.transform("spans", lambda s: s["end"].cast("bigint")))
    starts = lambda p: F.concat(F.transform("spans", lambda s: s["start"].cast("bigint")), F.array(F.size(p).cast("bigint")))
    kept = lambda p: F.array_join(F.zip_with(ends, starts(p), lambda a, b: F.array_join(
        F.slice(p, (a + 1).cast("int"), (b - a).cast("int")), "")), "")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    text = F.when(F.col("spans").isNull(), F.col(text_col)).otherwise(F.transform(F.array(pieces), kept)[0])
    joined = docs.select(row, F.col(id_col), F.col(text_col)).join(found, _same(id_col, text_col), "left")
    return joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored documents hold passages of which benchmark items."""
    docs, benchmark = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    n_words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = docs.select("doc_id", F.xxhash64("text").alias("hash"), n_words.alias("n_words"))
    found = contaminated_spans(docs, benchmark)
    listed = F.coalesce(F.col("items"), F.array().cast("array<string>"))
    return (rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["hash"] == found["_hash"]), "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.size(listed).cast("bigint").alias("n_items"), F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), listed.alias("items"), "spans"))
