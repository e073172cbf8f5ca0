"""Removal of passages that already occur in an earlier document, to the byte.

Two suffixes share a bucket while they agree on their first bytes.  Buckets
start as 24-byte grams, and are refined by the bucket names at later offsets:
a gram's name is made from the names of its halves, down to exact 8-byte grams,
so one set of names serves all depths and needs no exchange between documents.

Every repeated window of ``WINDOW`` bytes contains the same smallest 24-byte
gram wherever it occurs.  Consecutive windows with the same smallest gram form a
run, and runs meet in the bucket of that gram.  A run whose whole text occurs in
an earlier document is settled there.  Only runs that share the gram but not
the whole text are refined window by window.

Texts are UTF-8 bytes.  Defined results: NULL texts are empty.  Texts shorter
than a window never match.  Copies within one document, or in rows with the
same id, do not count.  Rows without an id neither lose bytes nor count as
earlier.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import read_table, stored

WINDOW = 50
GRAM = 24
LONGEST_RUN = 32         # windows; below WINDOW, so that a run's two ends cover its text
PLACE = 2 * LONGEST_RUN  # a run's place is start * PLACE + 2 * (windows - 1) + whether it is known
CHUNK = 1 << 21          # bytes whose names are held at once

_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))


def joined_name(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The name of a longer gram from the names of two parts that cover it."""
    x = (a * _ODD[0]) ^ (b * _ODD[1] + (a >> np.uint64(31)))
    x = (x ^ (x >> np.uint64(32))) * _ODD[1]
    x = (x ^ (x >> np.uint64(29))) * _ODD[0]
    return x ^ (x >> np.uint64(32))


def bucket_names(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Names of the 24-byte gram and of the 50-byte window at each position of ``text``."""
    names = np.frombuffer(text, np.uint8).astype(np.uint64)
    for k in (1, 2, 4):                              # exact 8-byte grams
        names = names[:-k] | (names[k:] << np.uint64(8 * k))
    gram16 = joined_name(names[:-8], names[8:])
    gram24 = joined_name(gram16[:-8], names[16:])
    gram48 = joined_name(gram24[:-24], gram24[24:])
    return gram24, joined_name(gram48[:-2], gram24[WINDOW - GRAM:])


def smallest_within(names: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the ``width`` names from each position on."""
    low, reach = names, 1
    while 2 * reach <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), 2 * reach
    rest = width - reach
    return np.minimum(low[:-rest], low[rest:]) if rest else low


def _chunks(ids: list[int], texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into chunks: bytes, and per part its document, its place in the document, and its length.

    A long text is cut into parts that overlap by all but one byte of a window.
    """
    parts: list[tuple[int, int, bytes]] = []
    held = 0
    for doc, text in zip(ids, texts):
        for at in range(0, max(len(text) - WINDOW + 1, 0), CHUNK):
            piece = text[at:at + CHUNK + WINDOW - 1]
            if held + len(piece) > 2 * CHUNK and parts:
                yield _joined(parts)
                parts, held = [], 0
            parts.append((doc, at, piece))
            held += len(piece)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    docs, places, pieces = zip(*parts)
    return b"".join(pieces), np.array(docs), np.array(places), np.array([len(p) for p in pieces])


def text_runs(text: bytes, docs: np.ndarray, places: np.ndarray, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with the same smallest gram in a chunk of texts."""
    grams, windows = bucket_names(text)
    low = smallest_within(grams, WINDOW - GRAM + 1)
    first = np.cumsum(sizes) - sizes
    at = np.arange(len(windows))
    part = np.searchsorted(first, at, "right") - 1
    inside = at + WINDOW <= (first + sizes)[part]
    at, part = at[inside], part[inside]
    change = np.ones(len(at), bool)
    change[1:] = (low[at[1:]] != low[at[:-1]]) | (part[1:] != part[:-1])
    since = at - at[np.maximum.accumulate(np.where(change, np.arange(len(at)), 0))]
    start = np.nonzero(change | (since % LONGEST_RUN == 0))[0]
    last = np.append(start[1:], len(at)) - 1
    a, b = at[start], at[last]
    length = (b - a + 1).astype(np.uint64)
    return {"doc": docs[part[start]], "start": places[part[start]] + a - first[part[start]],
            "windows": length.astype(np.int64), "bucket": low[a],
            "context": joined_name(windows[a], windows[b] + length)}


def settle_here(runs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Mark runs whose text an earlier document of the same chunk holds as ``known``.

    They need no comparison elsewhere, so their bucket becomes an arbitrary one.
    A passage that very many documents share thus sends one run for each chunk.
    """
    order = np.lexsort((runs["doc"], runs["context"], runs["bucket"]))
    runs = {k: v[order] for k, v in runs.items()}
    new = np.ones(len(order), bool)
    new[1:] = (runs["bucket"][1:] != runs["bucket"][:-1]) | (runs["context"][1:] != runs["context"][:-1])
    earliest = runs["doc"][np.nonzero(new)[0]][np.cumsum(new) - 1]
    runs["known"] = earliest < runs["doc"]
    alone = joined_name(runs["doc"].astype(np.uint64), runs["start"].astype(np.uint64))
    runs["bucket"] = np.where(runs["known"], alone, runs["bucket"])
    return runs


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).cast("binary").alias("text"))


def _runs(texts: DataFrame) -> DataFrame:
    names = ["doc", "place", "bucket", "context"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [t.as_py() or b"" for t in batch.column(1)]
            for chunk in _chunks(batch.column(0).to_pylist(), whole):
                runs = settle_here(text_runs(*chunk))
                runs["place"] = runs["start"] * PLACE + 2 * (runs["windows"] - 1) + runs["known"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[n].view(np.int64) if runs[n].dtype == np.uint64 else runs[n]) for n in names],
                    names=names)

    return texts.where("doc IS NOT NULL").mapInArrow(
        each, "doc bigint, place bigint, bucket bigint, context bigint")


def run_windows(places: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """First window and number of windows of the runs at ``places``."""
    at = np.array(places, np.int64)
    return at // PLACE, at % PLACE // 2 + 1


def _settled(texts: DataFrame) -> DataFrame:
    """``doc``, ``covered`` and ``places`` of the runs found in earlier documents, and of those still open.

    A run is open if other documents share its bucket with another text.
    """
    same, bucket = Window.partitionBy("bucket", "context").orderBy("doc"), Window.partitionBy("bucket")
    differ = lambda c: F.min(c).over(bucket) != F.max(c).over(bucket)
    return (_runs(texts)
            .withColumn("covered", (F.col("place") % 2 == 1) | (F.first("doc").over(same) < F.col("doc")))
            .withColumn("mixed", differ("context") & differ("doc"))
            .where("covered OR mixed").groupBy("doc", "covered").agg(F.collect_list("place").alias("places")))


def _refined(texts: DataFrame, open_runs: DataFrame) -> DataFrame:
    """``doc`` and ``places`` of the windows of ``open_runs`` whose text occurs in an earlier document."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                first, windows = run_windows(places)
                starts = np.repeat(first - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                for at in range(0, len(text), CHUNK):
                    some = starts[(starts >= at) & (starts < at + CHUNK)]
                    if len(some):
                        _, names = bucket_names(text[at:at + CHUNK + WINDOW - 1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), doc)), pa.array(some), pa.array(names[some - at].view(np.int64))],
                            names=["doc", "start", "name"])

    windows = texts.join(open_runs, "doc").select("doc", "text", "places").mapInArrow(
        each, "doc bigint, start bigint, name bigint")
    return (windows.withColumn("first_doc", F.min("doc").over(Window.partitionBy("name")))
            .where("first_doc < doc").groupBy("doc").agg(F.collect_list(F.col("start") * PLACE).alias("places")))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc`` and ``places`` of the runs of windows that occur in earlier documents."""
    texts = _texts(docs, id_col, text_col)
    found = stored(_settled(texts))
    refined = stored(_refined(texts, found.where("NOT covered")))
    return (found.where("covered").select("doc", "places").unionByName(refined)
            .groupBy("doc").agg(F.flatten(F.collect_list("places")).alias("places")))


def removed_spans(places: list[int] | None) -> np.ndarray:
    """Maximal spans (start, end) of bytes that the windows of the runs at ``places`` cover."""
    if not places:
        return np.zeros((0, 2), int)
    start, windows = run_windows(sorted(places))
    reach = np.maximum.accumulate(start + windows + WINDOW - 1)
    new = np.append(True, start[1:] > reach[:-1])
    return np.column_stack([start[new], reach[np.append(np.nonzero(new)[0][1:] - 1, len(start) - 1)]])


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep_text: bool = True) -> DataFrame:
    """``doc``, ``n_bytes``, ``spans`` removed, ``kept_sha256`` and, if wanted, the ``kept`` bytes."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, places in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                text = text.as_py() or b""
                spans = removed_spans(places).tolist()
                cuts = [0, *(x for span in spans for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                rows.append((doc, len(text), [{"start": a, "end": b} for a, b in spans],
                             hashlib.sha256(kept).hexdigest(), *([kept] if keep_text else [])))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
                         pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc", "n_bytes", "spans", "kept_sha256", "kept"][:len(rows[0])])

    joined = _texts(docs, id_col, text_col).join(repeated_windows(docs, id_col, text_col), "doc", "left")
    return joined.select("doc", "text", "places").mapInArrow(
        each, "doc bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept_sha256 string"
        + ", kept binary" * keep_text)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each stored document earlier documents already hold."""
    found = without_repeats(read_table(spark, tables_dir, "documents"), keep_text=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("doc").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
