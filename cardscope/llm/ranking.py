"""Ranked lexical search over compressed posting lists with Block-Max MaxScore.

Each task turns the documents it reads into segments of bounded size: for every
term the documents that hold it, in blocks of ``BLOCK`` postings stored as gaps,
with the highest contribution to a score of the whole list and of each block.
A search sends each segment the lists of the queries' terms.  There a query's
lists are ordered by their bounds.  Lists that together cannot lift a document
into the best found so far are not essential: they are only looked up for
documents of the essential lists, and only where the block's own maximum still
leaves the document a chance, so other blocks are never unpacked.  The best of
all segments are merged in the end.

A term adds ``weight * (10**9 * tf div (1000 * tf + 8 * m))`` to a score, with
``weight = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` and
``m = 10 + 90 * n * N div L``: ``tf`` occurrences in a document of ``n`` terms, ``df`` of
``N`` documents with terms, ``L`` terms in all.  Equal scores rank by id.

Terms are runs of ASCII letters, digits and any non-ASCII characters; only A-Z
are lower-cased.  Defined results: NULL and wordless texts are never found, and
find nothing.  Queries with the same id are one query with all their terms.
Documents with the same id are ranked one by one.  Those without an id come
last among equal scores.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import read_table, stored
from cardscope.llm.words import WORD, WORD_BYTES, lower_ascii, words_of

TOP = 10
BLOCK = 128                 # postings in a block
SEGMENT_DOCS = 1 << 15      # documents of a segment, at most
SEGMENT_BYTES = 24 << 20    # text of a segment, unless one document is longer
STRIDE = 1 << 13            # documents scored at a time, after which the bar is raised
QUERIES = 1000              # queries that one task answers for a segment
PIECE = 1 << 20             # bytes of text split into words at a time
NO_ID = (1 << 63) - 1

#: A row for each term of a segment, and one with a NULL term that holds the documents' ids (``gaps``) and m (``tfs``).
INDEX = ("segment bigint, term binary, df bigint, most bigint, "
         "firsts array<int>, block_most array<bigint>, gaps binary, tfs binary")
NAMES = [column.split()[0] for column in INDEX.split(", ")]


def contributions(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What postings add to a score for each unit of their term's weight."""
    tf = tf.astype(np.int64)
    return 10 ** 9 * tf // (1000 * tf + 8 * m)


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a long text piece by piece."""
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and WORD_BYTES[text[end]] != 32:
            end += 1
        yield words_of(text[at:end])
        at = end


def segment_rows(segment: int, docs: list[tuple[int, bytes]], n_docs: int, n_terms: int) -> Iterator[pa.RecordBatch]:
    """The index rows of a segment of ``docs`` (id, text), given the corpus's documents and terms."""
    docs = sorted(docs, key=lambda d: d[0])
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    found, sizes = [np.zeros(0, np.int64)], np.zeros(len(docs), np.int64)
    for k, (_, text) in enumerate(docs):
        for words in _word_pieces(text):
            found.append(np.array(list(map(numbers.__getitem__, words)), np.int64) * SEGMENT_DOCS + k)
            sizes[k] += len(words)
    m = 10 + 90 * sizes * n_docs // max(n_terms, 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array([segment]), pa.array([None], pa.binary()), pa.array([len(docs)]), pa.array([0]),
         pa.array([[]], pa.list_(pa.int32())), pa.array([[]], pa.list_(pa.int64())),
         pa.array([np.array([i for i, _ in docs], np.int64).tobytes()]), pa.array([m.tobytes()])], names=NAMES)
    if not numbers:
        return
    posted, tf = np.unique(np.concatenate(found), return_counts=True)
    doc = posted % SEGMENT_DOCS
    df = np.bincount(posted // SEGMENT_DOCS)                          # every number has a posting
    first = np.cumsum(df) - df
    blocks = -(-df // BLOCK)
    block_at = np.cumsum(blocks) - blocks
    start = np.repeat(first - BLOCK * block_at, blocks) + BLOCK * np.arange(blocks.sum())
    gain = contributions(tf, m[doc])
    block_most = np.maximum.reduceat(gain, start)
    gaps = np.diff(doc, prepend=0)
    gaps[start] = 0
    edges = np.append(first, len(doc))
    lists = lambda values: pa.ListArray.from_arrays(pa.array(np.append(block_at, len(start)).astype(np.int32)), pa.array(values))
    packed = lambda values: pa.Array.from_buffers(
        pa.binary(), len(df), [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(df), segment)), pa.array(list(numbers), pa.binary()), pa.array(df),
         pa.array(np.maximum.reduceat(gain, first)), lists(doc[start].astype(np.int32)), lists(block_most),
         packed(gaps.astype(np.uint16)), packed(tf.astype(np.uint32))], names=NAMES)


def corpus_size(docs: DataFrame, text_col: str = "text") -> tuple[int, int]:
    """The number of documents with terms, and of all their terms."""
    n = F.regexp_count(text_col, F.lit(WORD)).cast("bigint")
    found = docs.select(n.alias("n")).where("n > 0").agg(F.count("n"), F.sum("n")).first()
    return found[0], found[1] or 0


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, int]:
    """The stored index of all ``docs``, and the number of documents with terms."""
    n_docs, n_terms = corpus_size(docs, text_col)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or b""
                if held and (len(held) == SEGMENT_DOCS or size + len(text) > SEGMENT_BYTES):
                    yield from segment_rows(segment, held, n_docs, n_terms)
                    segment, held, size = segment + 1, [], 0
                held.append((NO_ID if i is None else i, text))
                size += len(text)
        if held:
            yield from segment_rows(segment, held, n_docs, n_terms)

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("binary"))
    return stored(rows.mapInArrow(each, INDEX)), n_docs


@dataclass
class Postings:
    """A query term's list in a segment; bounds and scores include the term's weight."""

    weight: int
    most: int
    firsts: np.ndarray
    block_most: np.ndarray
    gaps: np.ndarray
    tfs: np.ndarray
    m: np.ndarray

    def unpacked(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the postings of some blocks, in order."""
        at = blocks[:, None] * BLOCK + np.arange(BLOCK)
        inside = at < len(self.gaps)
        at = np.minimum(at, len(self.gaps) - 1)
        docs = (self.firsts[blocks][:, None] + np.cumsum(self.gaps[at], axis=1, dtype=np.int64))[inside]
        return docs, self.weight * contributions(self.tfs[at[inside]], self.m[docs])


def best_documents(lists: list[Postings], n_docs: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of the ``top`` documents of a segment, best first; documents are numbered by id."""
    lists = sorted(lists, key=lambda p: p.most)
    reach = np.cumsum([p.most for p in lists])             # what all lists up to each can add together
    best, bar = (np.zeros(0, np.int64), np.zeros(0, np.int64)), 0
    for start in range(0, n_docs, STRIDE):
        essential = int(np.searchsorted(reach, bar, "right"))
        if essential == len(lists):
            break
        scores = np.zeros(STRIDE, np.int64)
        for p in lists[essential:]:
            a, b = np.searchsorted(p.firsts, (start, start + STRIDE))
            if b:
                docs, gained = p.unpacked(np.arange(max(a - 1, 0), b))
                inside = (docs >= start) & (docs < start + STRIDE)
                scores[docs[inside] - start] += gained[inside]
        docs = np.nonzero(scores)[0]
        docs, scores = docs + start, scores[docs]
        for k in range(essential - 1, -1, -1):
            p, below = lists[k], reach[k - 1] if k else 0
            block = np.searchsorted(p.firsts, docs, "right") - 1
            chance = scores + np.where(block < 0, 0, p.block_most[block]) + below > bar
            docs, scores, block = docs[chance], scores[chance], block[chance]
            if (block >= 0).any():
                held, gained = p.unpacked(np.unique(block[block >= 0]))
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                scores = scores + np.where(held[at] == docs, gained[at], 0)
        docs, scores = np.append(best[0], docs), np.append(best[1], scores)
        order = np.lexsort((docs, -scores))[:top]
        best = docs[order], scores[order]
        if len(order) == top:
            bar = int(best[1][-1])      # later documents have larger ids, so an equal score is not enough
    return best


def search(index: DataFrame, n_docs: int, queries: DataFrame, top: int = TOP, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``top`` documents for each of ``queries``: ``query_id``, ``rank``, ``id``, ``score``."""
    words = F.array_distinct(F.regexp_extract_all(F.col(text_col), F.lit(WORD), F.lit(0)))
    terms = stored(queries.select(F.col(id_col).alias("query_id"), F.explode(words).alias("word"))
                   .select("query_id", F.encode(lower_ascii("word"), "UTF-8").alias("term")).distinct())
    groups = -(-terms.select("query_id").distinct().count() // QUERIES) or 1
    asked = terms.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(groups)).alias("part"), "term").agg(
        F.collect_list("query_id").alias("asked"))
    lists = index.where("term IS NOT NULL")
    df = lists.join(terms.select("term").distinct(), "term").groupBy("term").agg(F.sum("df").alias("total"))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("total") + 1))).alias("weight")
    weighted = stored(asked.join(df.select("term", weight), "term").where("weight > 0"))
    rows = lists.join(weighted, "term").select("segment", "part", "asked", "weight", *NAMES[3:])
    heads = index.where("term IS NULL").select(
        "segment", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint"))).alias("part"),
        F.lit(None).cast(weighted.schema["asked"].dataType).alias("asked"), F.lit(0).cast("bigint").alias("weight"), *NAMES[3:])
    kind = pa.string() if dict(terms.dtypes)["query_id"] == "string" else pa.int64()

    def each(table: pa.Table) -> pa.Table:
        held, queries = table.to_pylist(), defaultdict(list)
        head = next((r for r in held if r["asked"] is None), None)
        ids, m = np.frombuffer(head["gaps"], np.int64), np.frombuffer(head["tfs"], np.int64)
        for r in held:
            if r["asked"]:
                weight = r["weight"]
                postings = Postings(weight, weight * r["most"], np.array(r["firsts"]), weight * np.array(r["block_most"]),
                                    np.frombuffer(r["gaps"], np.uint16), np.frombuffer(r["tfs"], np.uint32), m)
                for query in r["asked"]:
                    queries[query].append(postings)
        found = {query: best_documents(own, len(ids), top) for query, own in queries.items()}
        return pa.table({
            "query_id": pa.array([q for q, (docs, _) in found.items() for _ in docs], kind),
            "id": pa.array(np.concatenate([ids[:0], *(ids[docs] for docs, _ in found.values())])),
            "score": pa.array(np.concatenate([ids[:0], *(scores for _, scores in found.values())]))})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (rows.unionByName(heads).groupBy("segment", "part")
            .applyInArrow(each, f"query_id {'string' if kind == pa.string() else 'bigint'}, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", F.when(F.col("id") < NO_ID, F.col("id")).alias("id"), "score"))


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored documents that rank highest for each benchmark item."""
    index, n_docs = build_index(read_table(spark, tables_dir, "documents"))
    found = search(index, n_docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
