"""Exact document deduplication that splits off heavy hitters.

Texts are compared by their SHA-256 digest.  A Misra-Gries pass over the
digests (``DataFrame.freqItems``) names every text that may make up more than
``heavy_share`` of all rows.  These few digests are counted exactly, and their
winners are broadcast: copies of a frequent text are settled inside the scan
and never meet in one task.  All other digests are grouped by an ordinary
shuffle, in which no group can exceed ``heavy_share`` of the rows.

Defined results: a NULL text equals an empty one.  Of equal texts the row with
the largest id stays.  Rows without an id lose against rows with one.  Rows
that repeat both id and text are all marked as kept, because an id cannot tell
them apart; :func:`drop_exact_copies` keeps one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import materialise, read_table

# A text above this share of all rows is settled by broadcast.  It also bounds
# the broadcast: at most 1 / HEAVY_SHARE digests can be that frequent.
HEAVY_SHARE = 0.001


def text_digest(text: str | Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes; NULL counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(column, F.lit("")), 256))


def heavy_winners(digests: DataFrame, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Exact size and winner of each frequent digest (``digest``, ``keep_id``, ``group_size``).

    Misra-Gries misses no digest above ``heavy_share`` but may name rarer ones;
    the exact count drops those that stand alone.
    """
    keyed = digests.withColumn("digest_key", F.xxhash64("digest"))
    frequent = (keyed.freqItems(["digest_key"], heavy_share)
                .select(F.explode("digest_key_freqItems").alias("digest_key")))
    return (keyed.join(F.broadcast(frequent), "digest_key", "left_semi")
            .groupBy("digest")
            .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .where("group_size > 1"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """One row per document: ``id``, ``digest``, ``keep_id``, ``group_size`` and ``kept``."""
    digests = materialise(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")))
    winners = F.broadcast(materialise(heavy_winners(digests, heavy_share)))
    heavy = digests.join(winners, "digest")
    group = Window.partitionBy("digest")
    rest = (digests.join(winners, "digest", "left_anti")
            .withColumn("keep_id", F.max("id").over(group))
            .withColumn("group_size", F.count(F.lit(1)).over(group)))
    return heavy.unionByName(rest).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """``docs`` with one row per distinct text, in the given columns.

    Copies of frequent texts go before the shuffle, so neither their text nor
    their number reaches it.
    """
    digests = materialise(docs.select(F.col(id_col).alias("id"), text_digest(text_col).alias("digest")))
    winners = F.broadcast(materialise(heavy_winners(digests, heavy_share)).select("digest", "keep_id"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("id"), text_digest(text_col).alias("digest"))
    candidates = (rows.join(winners, "digest", "left")
                  .where("keep_id IS NULL OR id = keep_id"))
    newest = Window.partitionBy("digest").orderBy(F.desc_nulls_last("id"))
    return (candidates.withColumn("place", F.row_number().over(newest))
            .where("place = 1").select("row.*"))


def exact_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact deduplication decides about each stored document."""
    found = exact_copies(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


# The same decisions in SQL, for comparison.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
