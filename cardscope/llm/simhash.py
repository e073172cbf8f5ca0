"""Near-duplicate documents by exact comparison of SimHash fingerprints in tiles.

A fingerprint sums up the word shingles of a text in 64 bits; near copies differ
in few of them.  Documents with equal fingerprints are linked as they are, and
the distinct fingerprints are compared tile against tile with XOR and bit counts.
A tile holds fingerprints with equal population counts in each of their four
16-bit words.  Fingerprints that differ in ``d`` bits have counts that differ by
``d`` at most over the four words together, so pairs of tiles whose counts lie
farther apart than the radius are skipped without losing a link.

Defined results: NULL, empty and blank texts have fingerprint zero and are
linked like any other.  Texts with fewer words than a shingle count as one
shingle.  Repeated rows and equal texts share a component.  Rows without an id
get the component of their fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.components import component_roots
from cardscope.llm.corpus import materialise, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
TILE_ROWS = 2048     # fingerprints in a tile; a comparison holds TILE_ROWS squared numbers
BLOCK = 1 << 16      # shingles hashed at a time, which bounds memory for very long texts
# Population counts of the four words share one integer, five bits each.
COUNT_BITS = 5


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text as a signed number."""
    words = text.lower().split()         # bytes: only A-Z change, only ASCII blanks separate
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    total, ones = len(words) - shingle + 1, np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for at in range(0, total, BLOCK):
        parts = [words[at + k: min(at + BLOCK, total) + k] for k in range(shingle)]
        hashes = b"".join([digest(s, HASH_SEED) for s in map(b" ".join, zip(*parts))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``id``, ``text_hash`` and ``fingerprint`` of each document."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py() or b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(values, pa.int64())],
                                             names=["id", "text_hash", "fingerprint"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"),
                        F.xxhash64(text_col).alias("text_hash"))
            .mapInArrow(each, "id bigint, text_hash bigint, fingerprint bigint"))


def _cell() -> F.Column:
    """The population counts of a fingerprint's four words as one number."""
    counts = [F.bit_count(F.shiftrightunsigned("fingerprint", 16 * k).bitwiseAND(F.lit(0xFFFF)))
              for k in range(4)]
    return sum((c * (1 << COUNT_BITS * k) for k, c in enumerate(counts)), F.lit(0)).cast("int")


def neighbour_steps(max_bits: int) -> list[int]:
    """What to add to a cell to reach each cell within the radius; one of each pair of directions."""
    near = range(-max_bits, max_bits + 1)
    steps = (sum(d << COUNT_BITS * k for k, d in enumerate(s)) for s in product(near, repeat=4)
             if sum(map(abs, s)) <= max_bits)
    return sorted({s for s in steps if s >= 0})


def linked_pairs(a: np.ndarray, b: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two tiles whose fingerprints differ in at most ``max_bits`` bits."""
    return np.nonzero(np.bitwise_count(a[:, None] ^ b[None, :]) <= max_bits)


def spanning_links(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links between the same ids that connect the same of them.

    Each id is linked to the smallest one it reaches, so a dense group of
    near copies leaves one link for each member instead of one for each pair.
    """
    ids, at = np.unique(np.concatenate([x, y]), return_inverse=True)
    i, j = at[:len(x)], at[len(x):]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = np.nonzero(root != np.arange(len(ids)))[0]
    return ids[moved], ids[root[moved]]


def _tiles(distinct: DataFrame) -> DataFrame:
    """Tiles of at most about TILE_ROWS fingerprints: ``cell``, ``slice`` and ``rows``.

    There are at most 17 ** 4 cells, so the table of their sizes stays small
    enough to broadcast at any size of the corpus.
    """
    placed = distinct.withColumn("cell", _cell())
    slices = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("slices"))
    return (placed.join(F.broadcast(slices), "cell")
            .groupBy("cell", F.pmod(F.xxhash64("fingerprint"), "slices").alias("slice"))
            .agg(F.collect_list(F.struct("fingerprint", "first_id")).alias("rows")))


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links between the first ids of distinct fingerprints within the radius."""
    tiles = _tiles(distinct)
    left = tiles.select(F.col("cell").alias("own"), F.col("slice").alias("i"), F.col("rows").alias("a"),
                        F.explode(F.array([F.lit(s) for s in neighbour_steps(max_bits)])).alias("step"))
    left = left.withColumn("cell", F.col("own") + F.col("step"))
    pairs = (left.join(tiles.withColumnRenamed("rows", "b"), "cell")
             .where("step > 0 OR i <= slice").select("a", "b"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = []
            for column in batch.columns:
                rows = column.values
                sides.append((column.offsets.to_numpy(), rows.field(0).to_numpy().view(np.uint64),
                              rows.field(1).to_numpy()))
            (p, fa, ia), (q, fb, ib) = sides
            for k in range(batch.num_rows):
                a, b = slice(p[k], p[k + 1]), slice(q[k], q[k + 1])
                i, j = linked_pairs(fa[a], fb[b], max_bits)
                x, y = ia[a][i], ib[b][j]
                other = x != y
                if other.any():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) for c in spanning_links(x[other], y[other])], names=["x", "y"])

    return pairs.mapInArrow(each, "x bigint, y bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` (smallest id reachable) of each document."""
    prints = materialise(fingerprints(docs, id_col, text_col, shingle).select("id", "fingerprint"))
    distinct = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = component_roots(_links(distinct.where("first_id IS NOT NULL"), max_bits))
    components = (distinct.join(roots, distinct["first_id"] == roots["node"], "left")
                  .select("fingerprint", F.coalesce("root", "first_id").alias("component_id")))
    return prints.join(components, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each group of near copies.

    The smallest id stays, and among rows that share it or have none the smallest
    hash of the text.  Fingerprints are linked themselves, so rows without an id
    belong to groups like any other.
    """
    prints = materialise(fingerprints(docs, id_col, text_col, shingle))
    nodes = materialise(prints.select("fingerprint", F.col("fingerprint").alias("first_id")).distinct())
    roots = component_roots(_links(nodes, max_bits))
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    grouped = (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
               .select(F.coalesce("root", "fingerprint").alias("root"), key.alias("key")))
    first = grouped.groupBy("root").agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = materialise(grouped.join(first, "root").groupBy("key").agg(
        F.first(F.col("key") == F.col("first")).alias("stays"), F.count(F.lit(1)).alias("n"))
        .where("NOT stays OR n > 1").select(F.col("key.id").alias("_id"), F.col("key.text_hash").alias("_hash"), "stays"))
    same = lambda keys: docs[id_col].eqNullSafe(keys["_id"]) & (F.xxhash64(docs[text_col]) == keys["_hash"])
    kept = docs.join(found, same(found), "left_anti")
    equal = found.where("stays")            # rows equal in id and text, of which one stays
    if equal.isEmpty():
        return kept
    return kept.unionByName(docs.join(equal, same(equal), "left_semi").dropDuplicates([id_col, text_col]))


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and component of each stored document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")
