"""Packing tokenised documents into training sequences of fixed length.

Only the histogram of piece lengths reaches the driver, which has at most one
entry for each length up to the sequence length.  A configuration is a set of
lengths that fits a sequence.  The linear program that covers the histogram
with as few configurations as possible is solved in whole numbers by
multiplicative weights: scarcely covered lengths weigh more, and a knapsack
program finds the heaviest configurations for the current weights, until every
piece is covered.  Where the last configurations waste room, their pieces go to
the tightest sequence that still holds them instead.  The resulting plan
says which ranks of each length go to which sequences, and every piece looks up
its own place in parallel.

Defined results: a NULL or empty text is one piece that holds the end token
alone.  Only documents longer than a sequence are cut.  Repeated rows are
packed as often as they occur.  An empty table gives no sequences.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardscope.llm.corpus import materialise, read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 1
TOKENIZER = "word_bpe_49k.json"
LONG_PIECES = 1.2        # above 1, one long piece is dearer than short ones of the same size, which fit anywhere later
SCARCITY = 0.1           # how much dearer a length is while none of its pieces is covered
NEARLY_HEAVIEST = 0.9    # configurations of at least this share of the greatest weight are used
KEPT_PARTS = 8           # the plan keeps so many eighths of the program as serve it best
RANK_SALTS = 32          # a length that many documents share is numbered in so many parts
CACHED_WORDS = 600_000   # bounds the memory of a worker's word cache


# Byte-level vocabularies spell each byte as one character: printable Latin-1 characters
# stand for themselves, the other bytes for the characters from 256 on, in order.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SPELLING = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordTokens:
    """Token ids of whole texts by looking up their words.

    The tokenizer never joins text across white space, nor letters with
    punctuation, so a text's ids are those of its words in order, and those of a
    word are its letters' and its closing punctuation's.  Words of Latin letters
    go straight to the model; all others go through the whole tokenizer.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenize = self.tokenizer.model.tokenize
        self.words: dict[bytes, bytes] = {}
        self.letters: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {"": b""}

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        letters = text.rstrip(string.punctuation)
        tail = text[len(letters):]
        letters = letters.lower()
        ids = self.letters.get(letters)
        if ids is None:
            if not letters.isalpha() or letters > "\u0100" or max(letters) > "\u00ff":
                return self._encode(text)
            spelt = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_SPELLING)
            ids = self.letters[letters] = array("I", [t.id for t in self.tokenize(spelt)]).tobytes()
        if tail not in self.tails:
            self.tails[tail] = self._encode(tail)
        return ids + self.tails[tail]

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
            self.letters.clear()
        split, known = [t.split() for t in texts], self.words       # at ASCII white space
        for word in set().union(*split):
            if word not in known:
                known[word] = self._word(word)
        return [b"".join(map(known.__getitem__, words)) for words in split]


def tokenised_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tokenizer_file: str | None = None, sequence_tokens: int = SEQUENCE_TOKENS,
                     end_token: int = END_TOKEN, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``sequence_tokens`` ids: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    ``tokenizer_file`` is a path every executor can read; by default the
    standard vocabulary in the folder that TOKENIZER_DIR names.  ``keep_ids``
    adds the ids themselves as binary ``ids``.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = WordTokens(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        end, size = np.array([end_token], "<u4").tobytes(), 4 * sequence_tokens
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows = []
                texts = [t.as_py() or b"" for t in batch.column(1)]
                for doc, ids in zip(batch.column(0).to_pylist(), tokens.ids(texts)):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), size)):
                        part = ids[start:start + size]
                        rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part),
                                     *([part] if keep_ids else [])))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["id", "piece", "start", "length", "ids_crc32", "ids"][:len(rows[0])])

    schema = "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(each, schema + ", ids binary" * keep_ids))


def heaviest_configurations(lengths: np.ndarray, weights: np.ndarray, left: np.ndarray,
                            capacity: int) -> list[tuple[float, dict[int, int]]]:
    """The knapsack program: for each length as the longest piece, the heaviest configuration and its weight.

    Configurations map length indexes to multiplicities, which never exceed ``left``.  Longest first.
    """
    items: list[tuple[int, int]] = []        # length index and number of pieces taken together
    longest: list[tuple[int, int]] = []      # length index and the items that may lie beside its piece
    for k in np.flatnonzero(left).tolist():
        more, together = min(int(left[k]), capacity // int(lengths[k])) - 1, 1
        while more > 0:
            items.append((k, min(together, more)))
            more, together = more - together, 2 * together
        longest.append((k, len(items)))
        items.append((k, 1))
    best = np.zeros(capacity + 1)
    # The last item taken for each capacity, from the first items only; row 0 is for none.
    last = np.full((len(items) + 1, capacity + 1), -1, np.min_scalar_type(-len(items) - 1))
    for i, (k, n) in enumerate(items):
        size, taken = n * int(lengths[k]), last[i + 1]
        taken[:] = last[i]
        totals = best[:capacity + 1 - size] + n * weights[k]
        np.putmask(taken[size:], totals > best[size:], i)
        np.maximum(best[size:], totals, out=best[size:])
    found = []
    for k, i in reversed(longest):
        chosen, room = {k: 1}, capacity - int(lengths[k])
        while (i := int(last[i, room])) >= 0:
            other, n = items[i]
            chosen[other] = chosen.get(other, 0) + n
            room -= n * int(lengths[other])
        found.append((sum(m * weights[j] for j, m in chosen.items()), chosen))
    return found


def cover_histogram(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[dict[int, int], int]]:
    """Configurations (length index to multiplicity) and how often each is used; together they cover ``counts``."""
    left, uses = counts.copy(), []
    # First prices: the room a piece takes, more for long ones, and a surcharge where two never share a sequence.
    prices = (lengths / capacity) ** LONG_PIECES + (2 * lengths > capacity)
    while left.any():
        found = heaviest_configurations(lengths, prices * np.exp(SCARCITY * left / counts), left, capacity)
        enough = NEARLY_HEAVIEST * max(weight for weight, _ in found)
        for weight, chosen in found:
            if weight >= enough and (n := min(int(left[k]) // m for k, m in chosen.items())):
                uses.append((chosen, n))
                for k, m in chosen.items():
                    left[k] -= n * m
    return uses


def packing_plan(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """The plan with the fewest sequences that keeps most of the program.

    The last configurations are made of what the others left over.  Where they need more
    sequences than best fit does, their pieces go by best fit.
    """
    uses = cover_histogram(lengths, counts, capacity)
    plans = (best_fit(lengths, counts, capacity, uses[:len(uses) * kept // KEPT_PARTS])
             for kept in range(KEPT_PARTS, -1, -1))
    return min(plans, key=lambda plan: (plan["sequence"] + (plan["beyond"] - plan["first"]) // plan["repeats"]).max())


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int,
             start: list[tuple[dict[int, int], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: ``start`` first, the rest wherever it fits most tightly.

    A row places ``uses * repeats`` pieces of one length, from rank ``first``
    on: ``repeats`` side by side from ``position`` in each of the ``uses``
    sequences numbered from ``sequence``.  Sequences with equal contents are
    handled together, so the plan grows with the number of lengths only.
    """
    left = counts.copy()
    # Groups of equal sequences by free room: (contents as linked pairs, number of sequences).
    groups: dict[int, list[tuple[tuple, int]]] = {}
    for chosen, n in start:
        contents = reduce(lambda inner, item: (inner, *item), sorted(chosen.items()), ())
        groups.setdefault(capacity - int(sum(lengths[k] * m for k, m in chosen.items())), []).append((contents, n))
        for k, m in chosen.items():
            left[k] -= n * m
    for k in range(len(lengths) - 1, -1, -1):           # longest first, each to the tightest room
        size, n = int(lengths[k]), int(left[k])
        while n:
            room = min((r for r in groups if r >= size), default=None)
            if room is None:
                room, contents, number = capacity, (), -(-n // (capacity // size))
            else:
                contents, number = groups[room].pop()
                if not groups[room]:
                    del groups[room]
            fit = room // size
            full = min(number, n // fit)
            if full:
                groups.setdefault(room - fit * size, []).append(((contents, k, fit), full))
                n -= full * fit
            if full < number:
                if n:
                    groups.setdefault(room - n * size, []).append(((contents, k, n), 1))
                    full, n = full + 1, 0
                if contents and full < number:
                    groups.setdefault(room, []).append((contents, number - full))
    rows, sequence, placed = [], 0, np.zeros(len(lengths), np.int64)
    for same in groups.values():
        for contents, number in same:
            position = 0
            while contents:
                contents, k, repeats = contents
                rows.append((int(lengths[k]), int(placed[k]), int(placed[k]) + number * repeats, repeats,
                             sequence, position))
                placed[k] += number * repeats
                position += repeats * int(lengths[k])
            sequence += number
    assert (placed == counts).all()
    return pd.DataFrame(rows, columns=["length", "first", "beyond", "repeats", "sequence", "position"])


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (materialised, with ``length``) plus ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("id", "piece"), F.lit(RANK_SALTS)))
    parts = salted.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n")).toPandas()
    parts = parts.sort_values(["length", "salt"], ignore_index=True)
    if parts.empty:
        return pieces.withColumns({"sequence_id": F.lit(0).cast("bigint"), "offset": F.lit(0).cast("bigint")})
    parts["before"] = parts.groupby("length")["n"].cumsum() - parts["n"]
    histogram = parts.groupby("length")["n"].sum()
    plan = packing_plan(histogram.index.to_numpy(np.int64), histogram.to_numpy(np.int64), sequence_tokens)
    # Both tables have a bounded number of rows: lengths x salts, and configurations of the plan.
    before = F.broadcast(spark.createDataFrame(parts[["length", "salt", "before"]]))
    places = F.broadcast(spark.createDataFrame(plan))
    order = Window.partitionBy("length", "salt").orderBy("id", "piece")
    ranked = (salted.withColumn("rank", F.row_number().over(order) - 1)
              .join(before, ["length", "salt"]).withColumn("rank", F.col("rank") + F.col("before")))
    nth = F.col("rank") - F.col("first")
    return (ranked.join(places, (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("beyond")))
            .select(*[ranked[c] for c in pieces.columns],
                    (F.col("sequence") + F.floor(nth / F.col("repeats"))).alias("sequence_id"),
                    (F.col("position") + nth % F.col("repeats") * ranked["length"]).alias("offset")))


def packed_documents(docs: DataFrame, tokenizer_file: str | None = None,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The place of every piece of every document (``doc_id``, ``text``)."""
    pieces = materialise(tokenised_pieces(docs, tokenizer_file=tokenizer_file, sequence_tokens=sequence_tokens))
    return pack(pieces, sequence_tokens).withColumnRenamed("id", "doc_id")


def packed_sequences(docs: DataFrame, tokenizer_file: str | None = None,
                     sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` (32-bit little-endian) and each document's share."""
    pieces = materialise(tokenised_pieces(docs, tokenizer_file=tokenizer_file, sequence_tokens=sequence_tokens,
                                          keep_ids=True))
    placed = pack(pieces, sequence_tokens).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "length", "id", "ids"))).alias("parts"))
    return placed.select(
        "sequence_id",
        F.aggregate("parts", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["id"].alias("doc_id"), p["offset"], p["length"])).alias("documents"))


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of the stored documents."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
