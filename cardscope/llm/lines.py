"""Removal of lines that repeat or closely resemble an earlier line.

Lines are compared as sets of words by Jaccard similarity, exactly.  Each set's
words are ordered from rare to common.  Two similar sets must share a word in
their prefixes, the few rarest words of each, so only sets that meet in such a
word are looked at.  The sets of a word are compared in tiles of bounded size, each only with
those of similar length.  Position filters drop pairs that cannot reach the similarity, and
so does the parity of each set's words over 64 bits, or more for long lines: every differing
bit stands for at least one word that only one of the sets holds.  Lines with any pair left
are read from the texts again and compared in tiles once more, word by word.

Each of these steps handles a part of the words or texts at a time, so that only that
part's shuffle files take up disk space.

A group of near copies has very many similar pairs, so pairs are never listed:
tasks pass on how many each set has, and the earliest line among them.  A pair
that meets in several words counts at the first word that both sets share.  The
rarest words of each set go along with the first comparison, so that sets are read
and compared again only under words where a pair may count.

Frequencies are counted over all texts, in a table of fixed size shared by words
with equal hashes.  Its counts are never too low, so a word counted once needs no
comparison, and any error in the order costs time but no match.

Defined results: a line without words is never removed.  Lines with equal sets
of words match.  Order is by document id, then a hash of the text, then line
number; of matching lines the later one goes, judged on the input.  NULL texts
have one empty line.  Rows without an id take part after all others.  Of rows
equal in id and text one counts as the first, and the others lose every line
that has words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardscope.llm.corpus import read_table, stored
from cardscope.llm.words import WORD_BYTES

SIMILARITY = (4, 5)      # Jaccard similarity of at least 4/5
COUNTED = 1 << 20        # entries of the frequency table
SLICES = 32              # parts in which the table is summed
CHUNK = 1 << 19          # bytes of text handled at once, unless one line is longer
TILE_SETS = 1024         # sets of a tile
TILE_WORDS = 1 << 17     # words of a tile, unless one set has more
PAIRS = 1 << 20          # pairs, or words of pairs, compared at a time
HELD_ROWS = 1 << 20      # results that a task adds up before it passes them on
HEADS = 4                # rarest words that tell whether two sets meet in an earlier word already
LONG = 64                # words from which on a set's parity has three further numbers
PART_SETS = 1 << 20      # sets handled at a time, as long as that takes at most PARTS parts
PARTS = 6
NO_ID = (1 << 63) - 1

_LINE_BYTES = bytes(10 if b == 10 else WORD_BYTES[b] for b in range(256))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x100000001B3
_HALF = np.uint64(32)


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def line_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Line number and 64-bit hash of each word of ``text``, in order.

    A word's hash is a difference of running polynomial sums, so all words of a
    chunk are hashed together.
    """
    data = np.frombuffer(text.translate(_LINE_BYTES), np.uint8)
    edge = np.diff(np.concatenate([[0], (data > 32).astype(np.int8), [0]]))
    start, end = np.nonzero(edge == 1)[0], np.nonzero(edge == -1)[0]
    room = 1 << max(len(data), CHUNK).bit_length()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * _powers(room, _BASE)[:len(data)], out=sums[1:])
    words = (sums[end] - sums[start]) * _powers(room, pow(_BASE, -1, 1 << 64))[start]
    words = (words ^ (words >> _HALF)) * _ODD
    words ^= words >> np.uint64(29)
    return np.searchsorted(np.nonzero(data == 10)[0], start), words * _ODD


def word_sets(text: bytes, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words, where each one's set starts, its name, and the sets' words from rare to common.

    Words rank by ``rarity`` (0 to 255) and then by the upper half of their hash.
    """
    line, words = line_words(text)
    upper = words >> _HALF
    key = (line.astype(np.uint64) << np.uint64(40)) | (rarity[upper % np.uint64(COUNTED)].astype(np.uint64) << _HALF) | upper
    order = np.argsort(key)
    sorted_key, sorted_words = key[order], words[order]
    if ((sorted_key[1:] == sorted_key[:-1]) & (sorted_words[1:] != sorted_words[:-1])).any():
        order = np.lexsort((words, key))             # different words with equal upper halves
        sorted_words = words[order]
    line = line[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (sorted_words[1:] != sorted_words[:-1])
    line, words = line[new], sorted_words[new]
    first = np.nonzero(np.diff(line, prepend=-1))[0]
    names = np.add.reduceat((words ^ (words >> np.uint64(31))) * _ODD, first) if len(first) else words
    return line[first], first, names, words


def _pieces(texts: list[bytes]) -> Iterator[tuple[int, int, bytes]]:
    """Row, number of the first line, and bytes of each text, long texts cut between lines."""
    for row, text in enumerate(texts):
        at = line = 0
        while at <= len(text):
            end = text.find(b"\n", at + CHUNK) if len(text) - at > CHUNK else -1
            piece = text[at:end] if end >= 0 else text[at:]
            yield row, line, piece
            if end < 0:
                break
            at, line = end + 1, line + piece.count(b"\n") + 1


def _chunks(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined pieces of texts, and for each piece its row, its first line in the text and in the chunk."""
    held, size = [], 0
    for piece in _pieces(texts):
        if held and size + len(piece[2]) > CHUNK:
            yield _joined(held)
            held, size = [], 0
        held.append(piece)
        size += len(piece[2]) + 1
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, bytes]]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    rows, lines, pieces = zip(*held)
    return (b"\n".join(pieces), np.array(rows), np.array(lines),
            np.cumsum([0] + [p.count(b"\n") + 1 for p in pieces[:-1]]))


def _bytes(column: pa.Array) -> list[bytes]:
    return [t or b"" for t in column.to_pylist()]


def word_rarity(texts: DataFrame) -> np.ndarray:
    """How common the words of each table entry are in all ``texts``: 0 for one occurrence, to 255."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTED, np.uint32)
        waiting, n = [], 0
        for batch in batches:
            for text, *_ in _chunks(_bytes(batch.column(0))):
                waiting.append((line_words(text)[1] >> _HALF) % np.uint64(COUNTED))
                n += len(waiting[-1])
                if n > COUNTED:
                    counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTED).astype(np.uint32)
                    waiting, n = [], 0
        if n:
            counts += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTED).astype(np.uint32)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(SLICES), pa.int32()), pa.array([c.tobytes() for c in np.split(counts, SLICES)])],
                names=["slice", "counts"])

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in tables:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_py(), np.uint32).astype(np.int64)
        ranks = [np.minimum(np.ceil(8 * np.log2(np.maximum(s, 1))), 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(ranks, pa.binary())],
                                         names=["slice", "counts"])

    schema = "slice int, counts binary"
    parts = texts.select("text").mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    ranks = np.zeros((SLICES, COUNTED // SLICES), np.uint8)
    for part in parts:
        ranks[part["slice"]] = np.frombuffer(part["counts"], np.uint8)
    return ranks.reshape(-1)


def line_sets(texts: DataFrame, rarity: np.ndarray, similarity: tuple[int, int]) -> DataFrame:
    """Each line with words: ``doc``, ``home``, ``line``, ``size``, ``set_name``, ``parity``, ``wide``, ``prefix`` and ``rare``.

    ``wide`` is the parity of a long line over three times as many bits, else NULL.
    ``prefix`` holds NULL in place of words that no other line has, and starts with
    ``rare`` words that all lines together have less than TILE_SETS times.
    """
    num, den = similarity
    shared_rarity = texts.sparkSession.sparkContext.broadcast(rarity)
    names = ["doc", "home", "line", "size", "set_name", "parity", "wide", "prefix", "rare"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared_rarity.value
        for batch in batches:
            docs, homes = (batch.column(k).to_numpy() for k in (0, 1))
            for text, rows, lines, before in _chunks(_bytes(batch.column(2))):
                line, first, set_names, words = word_sets(text, table)
                if not len(line):
                    continue
                size = np.diff(np.append(first, len(words)))
                bits, lane = np.uint64(1) << (words & np.uint64(63)), (words >> np.uint64(6)) & np.uint64(3)
                parity = np.bitwise_xor.reduceat(bits, first)
                wide = np.stack([np.bitwise_xor.reduceat(np.where(lane == k, bits, np.uint64(0)), first) for k in range(3)], axis=1)
                wide = pa.array([w.tobytes() if n >= LONG else None for w, n in zip(wide, size.tolist())], pa.binary())
                length = size + -(num * size // den) - (num * size % den > 0) + 1
                place = np.arange(len(words)) - np.repeat(first, size)
                inside = place < np.repeat(length, size)
                upper = (words >> _HALF)[inside]
                alone = table[upper % np.uint64(COUNTED)] == 0
                alone[1:] |= (upper[1:] == upper[:-1]) & (place[inside][1:] > 0)
                prefix = pa.ListArray.from_arrays(
                    pa.array(np.append(0, np.cumsum(length)).astype(np.int32)),
                    pa.array(upper.astype(np.uint32).view(np.int32), mask=alone))
                rare = np.add.reduceat(table[upper % np.uint64(COUNTED)] < 8 * np.log2(TILE_SETS),
                                       np.cumsum(length) - length, dtype=np.int32)
                piece = np.searchsorted(before, line, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[rows[piece]]), pa.array(homes[rows[piece]]), pa.array(line - before[piece] + lines[piece]),
                     pa.array(size.astype(np.int32)), pa.array(set_names.view(np.int64)), pa.array(parity.view(np.int64)),
                     wide, prefix, pa.array(rare)], names=names)

    return texts.select("doc", "home", "text").mapInArrow(
        each, "doc bigint, home bigint, line bigint, size int, set_name bigint, parity bigint, wide binary, prefix array<int>, rare int")


def _cut_words(posted: DataFrame) -> DataFrame:
    """Words of the rows ``posted`` that need more than one tile, and into how many ``parts`` their rows go.

    A row's ``size`` is its number of words and bounds the memory of a tile.
    """
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / TILE_SETS, F.sum("size") / TILE_WORDS))
    return stored(posted.groupBy("word").agg(parts.alias("parts")).where("parts > 1"))


def _tile_pairs(posted: DataFrame, fields: list[str], cut: DataFrame) -> DataFrame:
    """Pairs of tiles of the rows ``posted`` under the same word: ``word``, ``same``, and the ``fields`` of both as ``a`` and ``b``."""
    tiles = lambda rows, part: (rows.repartition("word", part).groupBy("word", part.alias("part"))
                                .agg(F.collect_list(F.struct(*fields)).alias("a")))
    whole = lambda rows: (tiles(rows, F.pmod("word", F.lit(1))).where("size(a) > 1")
                          .select("word", F.lit(True).alias("same"), "a", F.col("a").alias("b")))
    if cut.isEmpty():
        return whole(posted)
    some = tiles(posted.join(cut, "word"), F.pmod(F.xxhash64("set_name"), "parts"))
    other = some.select("word", F.col("part").alias("other"), F.col("a").alias("b"))
    return whole(posted.join(cut, "word", "left_anti")).unionByName(some.join(other, "word").where("part <= other").select(
        "word", (F.col("part") == F.col("other")).alias("same"), "a", "b"))


def _index_pairs(batch: pa.RecordBatch, size: np.ndarray, place: np.ndarray, other_size: np.ndarray,
                 similarity: tuple[int, int]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For pairs of rows in the tiles of a batch: the pair of tiles, and the places of both rows among all of ``a`` and of ``b``.

    Only pairs of similar ``size`` are made, and only if enough words follow the common
    word, at ``place``, where the row of ``a`` is the shorter one.  The first field of
    a row is its name.
    """
    num, den = similarity
    same = batch.column(1).to_numpy(zero_copy_only=False)
    tile, other_tile = (np.repeat(np.arange(len(c)), np.diff(c.offsets.to_numpy())) for c in batch.columns[2:])
    names, other_names = (c.flatten().flatten()[0].to_numpy() for c in batch.columns[2:])
    size, other_size = size.astype(np.int64), other_size.astype(np.int64)
    width = int(other_size.max(initial=0)) + 2
    order = np.argsort(other_tile * width + other_size)
    keys = (other_tile * width + other_size)[order]
    least = np.where(same[tile], size, -(-size * num // den))        # within a tile the shorter row comes first
    most = np.where((size - place) * (num + den) >= 2 * num * size, size * den // num, size - 1)
    first = np.searchsorted(keys, tile * width + np.minimum(least, width - 1))
    n = np.maximum(np.searchsorted(keys, tile * width + np.minimum(most, width - 1), "right") - first, 0)
    ends, start = np.cumsum(n), 0
    while start < len(n):
        before = ends[start - 1] if start else 0
        end = max(int(np.searchsorted(ends, before + PAIRS, "right")), start + 1)
        i = np.repeat(np.arange(start, end), n[start:end])
        j = order[np.arange(len(i)) + before + (first - ends + n)[i]]
        once = ~same[tile[i]] | (size[i] < other_size[j]) | (names[i] < other_names[j])
        yield tile[i[once]], i[once], j[once]
        start = end


def _distinct(columns: np.ndarray) -> np.ndarray:
    """The distinct columns of two rows of numbers."""
    columns = columns[:, np.lexsort(columns)]
    new = np.ones(columns.shape[1], bool)
    new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return columns[:, new]


def _near(a: list[np.ndarray], b: list[np.ndarray], similarity: tuple[int, int]) -> np.ndarray:
    """Whether sets may be similar by their ``size``, ``place`` of the common word, and ``parity``."""
    num, den = similarity
    (size, place, parity), (other_size, other_place, other_parity) = a, b
    both = size.astype(np.int64) + other_size
    return ((np.minimum(size, other_size) * den >= np.maximum(size, other_size) * num)
            & (np.minimum(size - place, other_size - other_place) * (num + den) >= both * num)
            & (np.bitwise_count((parity ^ other_parity).view(np.uint64)) * np.int64(num + den) <= both * (den - num)))


def _postings(sets: DataFrame, part: int, parts: int) -> DataFrame:
    """A row for each word of a prefix, of the given part of all words.

    ``spot`` holds the size of the set and the place of the word in it, ``heads`` and
    ``more_heads`` the set's rarest shared words before this one, two in each number.
    """
    names = ["word", "set_name", "spot", "parity", "wide", "heads", "more_heads"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_names, size, parity = (batch.column(k).to_numpy() for k in range(3))
            wide, prefix = batch.columns[3:]
            n, words = np.diff(prefix.offsets.to_numpy()), prefix.flatten()
            shared, words = words.is_valid().to_numpy(zero_copy_only=False), words.fill_null(0).to_numpy()
            row, place = np.repeat(np.arange(len(n)), n), np.arange(len(words)) - np.repeat(np.cumsum(n) - n, n)
            row, place, words = row[shared], place[shared], words[shared]
            nth = np.arange(len(row)) - np.searchsorted(row, row)
            heads = np.zeros((len(n), HEADS), np.int32)
            heads[row[nth < HEADS], nth[nth < HEADS]] = words[nth < HEADS]
            wanted = words % parts == part
            row, place, words, nth = row[wanted], place[wanted], words[wanted], nth[wanted]
            own = np.where(np.arange(HEADS) < nth[:, None], heads[row], 0).astype(np.int32).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words), pa.array(set_names[row]), pa.array((size[row].astype(np.int64) << 32) | place),
                 pa.array(parity[row]), wide.take(pa.array(row)), pa.array(own[:, 0]), pa.array(own[:, 1])], names=names)

    return sets.select("set_name", "size", "parity", "wide", "prefix").mapInArrow(
        each, "word int, set_name bigint, spot bigint, parity bigint, wide binary, heads bigint, more_heads bigint")


def _parity_differs(a: pa.Array, b: pa.Array, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """In how many bits the parities of long sets differ; 0 if one of the two sets is short."""
    numbers = lambda wide: np.frombuffer(b"".join(w or bytes(24) for w in wide.to_pylist()), np.uint64).reshape(-1, 3)
    x, y = numbers(a.take(pa.array(i))), numbers(b.take(pa.array(j)))
    return np.where(x.any(axis=1) & y.any(axis=1), np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64), 0)


def meeting_sets(sets: DataFrame, similarity: tuple[int, int], parts: int = 1) -> DataFrame:
    """``word`` and ``set_name`` of the ``sets`` that may be similar to another one and may share no rarer word with it.

    Near copies nearly always share one of their rarest words, so most sets are
    named under few words, whatever the length of their prefixes.
    """
    num, den = similarity

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [np.zeros((2, 0), np.int64)], 0
        for batch in batches:
            words = batch.column(0).to_numpy().astype(np.int64)
            (names, spot, parity, wide, *own), (other_names, other_spot, other_parity, other_wide, *other) = (
                c.flatten().flatten() for c in batch.columns[2:])
            names, other_names = names.to_numpy(), other_names.to_numpy()
            a, b = ([s.to_numpy() >> 32, s.to_numpy() & 0xFFFFFFFF, p.to_numpy()] for s, p in ((spot, parity), (other_spot, other_parity)))
            own, other = ([h for c in heads for h in c.to_numpy().view(np.int32).reshape(-1, 2).T] for heads in (own, other))
            for k, i, j in _index_pairs(batch, a[0], a[1], b[0], similarity):
                near = _near([c[i] for c in a], [c[j] for c in b], similarity)
                k, i, j = k[near], i[near], j[near]
                for x in own:                        # pairs that share a rarer word meet there
                    for y in other:
                        new = (x[i] != y[j]) | (x[i] == 0)
                        k, i, j = k[new], i[new], j[new]
                near = _parity_differs(wide, other_wide, i, j) * (num + den) <= (a[0][i] + b[0][j]) * (den - num)
                k, i, j = k[near], i[near], j[near]
                found.append(_distinct(np.stack([np.append(words[k], words[k]), np.append(names[i], other_names[j])])))
                held += found[-1].shape[1]
            if held > HELD_ROWS:
                found = [_distinct(np.concatenate(found, axis=1))]
                held = found[0].shape[1]
                if held > HELD_ROWS // 2:
                    yield rows(found[0])
                    found, held = [found[0][:, :0]], 0
        yield rows(_distinct(np.concatenate(found, axis=1)))

    rows = lambda found: pa.RecordBatch.from_arrays([pa.array(found[0].astype(np.int32)), pa.array(found[1])], names=["word", "set_name"])
    fields = ["set_name", "spot", "parity", "wide", "heads", "more_heads"]
    common = sets.select("size", "rare", F.posexplode("prefix").alias("place", "word")).where("word IS NOT NULL AND place >= rare")
    cut = _cut_words(common)
    return _union(stored(_tile_pairs(_postings(sets, part, parts), fields, cut)
                         .mapInArrow(each, "word int, set_name bigint").distinct()) for part in range(parts))


def _union(tables: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, tables)


def words_of_sets(texts: DataFrame, wanted: DataFrame, rarity: np.ndarray) -> DataFrame:
    """``set_name`` and ``words``, from rare to common, of the ``wanted`` sets (``doc``, ``home`` and ``line`` of a place that has it)."""
    shared_rarity = texts.sparkSession.sparkContext.broadcast(rarity)

    def chosen(text: bytes, numbers: list[int]) -> bytes:
        lines = text.split(b"\n")
        return b"\n".join([lines[n] for n in numbers])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, *_ in _chunks([chosen(*row) for row in zip(_bytes(batch.column(0)), batch.column(1).to_pylist())]):
                _, first, found, words = word_sets(text, shared_rarity.value)
                lists = pa.ListArray.from_arrays(pa.array(np.append(first, len(words)).astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), lists], names=["set_name", "words"])

    by_text = wanted.groupBy("doc", "home").agg(F.collect_list("line").alias("lines"))
    return (texts.join(by_text, ["doc", "home"]).select("text", "lines")
            .mapInArrow(each, "set_name bigint, words array<bigint>")
            .groupBy("set_name").agg(F.first("words").alias("words")))


def _places(words: pa.ListArray, uppers: np.ndarray) -> np.ndarray:
    """Where in each set of ``words`` the first word with a given upper half stands."""
    sizes = np.diff(words.offsets.to_numpy())
    first = np.cumsum(sizes) - sizes
    at = np.arange(sizes.sum()) - np.repeat(first, sizes)
    found = (words.flatten().to_numpy().view(np.uint64) >> _HALF).astype(np.uint32).view(np.int32) == np.repeat(uppers, sizes)
    return np.minimum.reduceat(np.where(found, at, len(at)), first)


def _parity(words: pa.ListArray) -> np.ndarray:
    sizes = np.diff(words.offsets.to_numpy())
    bits = np.uint64(1) << (words.flatten().to_numpy().view(np.uint64) & np.uint64(63))
    return np.bitwise_xor.reduceat(bits, np.cumsum(sizes) - sizes).view(np.int64)


class _SharedWords:
    """The words that sets of ``a`` share with sets of ``b``."""

    def __init__(self, a: pa.ListArray, b: pa.ListArray):
        self.edges, self.sizes = a.offsets.to_numpy() - a.offsets[0].as_py(), np.diff(a.offsets.to_numpy())
        words, numbers = np.unique(np.concatenate([a.flatten().to_numpy(), b.flatten().to_numpy()]), return_inverse=True)
        self.uppers = (words.view(np.uint64) >> _HALF).astype(np.uint32).view(np.int32)
        self.n, self.numbers = len(words), numbers[:self.edges[-1]]
        self.held = np.sort(np.repeat(np.arange(len(b)), np.diff(b.offsets.to_numpy())) * self.n + numbers[self.edges[-1]:])
        # Words with equal upper halves are neighbours, so numbers of upper halves keep the order.
        of_upper = np.cumsum(np.diff(self.uppers, prepend=self.uppers[:1]) != 0)
        self.upper_numbers = of_upper[self.numbers]
        self.upper_held = self.held // self.n * self.n + of_upper[self.held % self.n]

    def count(self, i: np.ndarray, j: np.ndarray, size: np.ndarray, upper: bool = False) -> np.ndarray:
        """For each pair (``i``, ``j``), how many of the ``size`` rarest words of ``a[i]``, or their upper halves, are in ``b[j]``."""
        numbers, held = (self.upper_numbers, self.upper_held) if upper else (self.numbers, self.held)
        counts, ends, start = np.zeros(len(i), np.int64), np.cumsum(size), 0
        while start < len(i):
            before = ends[start - 1] if start else 0
            end = max(int(np.searchsorted(ends, before + PAIRS, "right")), start + 1)
            n = size[start:end]
            first = np.cumsum(n) - n
            number = numbers[np.repeat(self.edges[i[start:end]] - first, n) + np.arange(n.sum())]
            wanted = np.repeat(j[start:end], n) * self.n + number
            common = held[np.minimum(np.searchsorted(held, wanted), len(held) - 1)] == wanted
            counts[start:end] = np.add.reduceat(common.astype(np.int64), first)
            start = end
        return counts


def similar_sets(texts: DataFrame, sets: DataFrame, rarity: np.ndarray, similarity: tuple[int, int]) -> DataFrame:
    """``set_name``, its number of similar other ``sets`` (``links``) and their earliest place (``other``), if it has any."""
    num, den = similarity
    parts = min(1 + sets.count() // PART_SETS, PARTS)
    met = meeting_sets(sets, similarity, parts)
    first = stored(sets.join(met.select("set_name").distinct(), "set_name").select("set_name", "size", "first.*"))
    of_part = lambda rows, column, part: rows.where(F.pmod(F.col(column), F.lit(parts)) == part)
    words = _union(stored(words_of_sets(of_part(texts, "home", part), of_part(first, "home", part), rarity)) for part in range(parts))
    cut = _cut_words(met.join(first, "set_name"))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((5, 0), np.int64)
        for whole in batches:
            for row in range(0, whole.num_rows, 64):
                batch = whole.slice(row, 64)
                word = batch.column(0).to_numpy()
                (*a, words), (*b, other_words) = (c.flatten().flatten() for c in batch.columns[2:])
                a, b = np.stack([c.to_numpy() for c in a]), np.stack([c.to_numpy() for c in b])
                shared, other_size = _SharedWords(words, other_words), np.diff(other_words.offsets.to_numpy())
                size = shared.sizes
                place, other_place = (_places(w, np.repeat(word, np.diff(c.offsets.to_numpy())))
                                      for w, c in zip((words, other_words), batch.columns[2:]))
                own, other = [size, place, _parity(words)], [other_size, other_place, _parity(other_words)]
                for _, i, j in _index_pairs(batch, size, place, other_size, similarity):
                    near = _near([c[i] for c in own], [c[j] for c in other], similarity)
                    i, j = i[near], j[near]
                    first = place[i] == 0
                    later = np.nonzero(~first)[0]       # pairs that share a rarer word meet there
                    first[later] = shared.count(i[later], j[later], place[i[later]], upper=True) == 0
                    i, j = i[first], j[first]
                    common = shared.count(i, j, size[i])
                    similar = common * (num + den) >= (size[i].astype(np.int64) + other_size[j]) * num
                    x, y = a[:, i[similar]], b[:, j[similar]]
                    one = np.ones((1, x.shape[1]), np.int64)
                    held = _summed(np.concatenate([held, np.concatenate([x[:1], one, y[1:]]), np.concatenate([y[:1], one, x[1:]])], axis=1))
                if held.shape[1] > HELD_ROWS:
                    yield rows(held)
                    held = held[:, :0]
        yield rows(held)

    names = ["set_name", "links", "doc", "home", "line"]
    rows = lambda held: pa.RecordBatch.from_arrays([pa.array(c) for c in held], names=names)
    posted = lambda part: of_part(met, "word", part).join(first, "set_name").join(words, "set_name")
    return (_union(stored(_tile_pairs(posted(part), ["set_name", "doc", "home", "line", "words"], cut)
                          .mapInArrow(each, ", ".join(f"{n} bigint" for n in names))) for part in range(parts))
            .groupBy("set_name").agg(F.sum("links").alias("links"), F.min(F.struct("doc", "home", "line")).alias("other")))


def _summed(held: np.ndarray) -> np.ndarray:
    """One column for each set name in the first row: the sum of its second row and the smallest place in the others."""
    if not held.shape[1]:
        return held
    held = held[:, np.lexsort((held[4], held[3], held[2], held[0]))]
    first = np.nonzero(np.diff(held[0], prepend=held[0, 0] - 1))[0]
    return np.concatenate([held[:1, first], np.add.reduceat(held[1:2], first, axis=1), held[2:, first]])


def _row_key(id_col: str, text_col: str) -> list[Column]:
    """``doc`` and ``home``: the id and a hash of the text, which tell rows apart and are never NULL."""
    return [F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text_col).alias("home")]


def _found_lines(docs: DataFrame, id_col: str, text_col: str, similarity: tuple[int, int]) -> DataFrame:
    """``n_links``, the ``removed`` lines and all ``matched`` lines by row key.

    Rows equal in id and text share a key.  All their lines with words are matched.
    """
    texts = docs.select(*_row_key(id_col, text_col), F.col(text_col).cast("binary").alias("text"))
    rarity = word_rarity(texts)
    lines = stored(line_sets(texts, rarity, similarity))
    place = F.struct("doc", "home", "line")
    sets = stored(lines.groupBy("set_name", "size", "parity").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.first("wide").alias("wide"),
        F.first("prefix").alias("prefix"), F.first("rare").alias("rare")))
    places = sets.select("set_name", "n", "first")
    linked = similar_sets(texts, sets, rarity, similarity)
    settled = (places.join(linked, "set_name", "left").where("n > 1 OR links > 0")
               .select("set_name", F.least("first", "other").alias("earliest"), F.coalesce("links", F.lit(0)).alias("links")))
    found = (lines.select("doc", "home", "line", "set_name").join(settled, "set_name")
             .groupBy("doc", "home").agg(
                 F.sum("links").alias("n_links"), F.count(F.lit(1)).alias("n"),
                 F.array_sort(F.collect_set(F.when(place > F.col("earliest"), F.col("line")))).alias("removed"),
                 F.array_sort(F.collect_set("line")).alias("matched")))
    copies = F.col("n") / F.size("matched")
    return found.select("doc", "home", (F.col("n_links") / copies).cast("bigint").alias("n_links"), "removed", "matched")


def _with_found(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``removed`` to ``rows`` with row keys; of rows with equal keys all but one lose every line."""
    copy = F.row_number().over(Window.partitionBy("doc", "home").orderBy(F.lit(0)))
    return (rows.join(found, ["doc", "home"], "left").withColumn("copy", copy)
            .withColumn("removed", F.when(F.col("copy") > 1, F.col("matched")).otherwise(F.col("removed"))))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``doc``, ``n_links`` and the numbers of ``removed`` lines of each row that has any.

    ``n_links`` adds up, over the row's lines, the other distinct sets of words
    that each is similar to.
    """
    found = _found_lines(docs, id_col, text_col, similarity)
    return (_with_found(docs.select(*_row_key(id_col, text_col)), found).where("removed IS NOT NULL")
            .select(F.when(F.col("doc") < NO_ID, F.col("doc")).alias("doc"), "n_links", "removed"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """``docs`` with the removed lines taken out of their texts."""
    rows = docs.select(*_row_key(id_col, text_col), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = _with_found(rows, _found_lines(docs, id_col, text_col, similarity))
    old = F.col("row")[text_col]
    lines = F.filter(F.split(old, "\n"), lambda line, n: ~F.array_contains("removed", n.cast("bigint")))
    text = F.when(F.size("removed") > 0, F.array_join(lines, "\n")).otherwise(old)
    return joined.select(*[(text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns])


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removed lines and similar lines of each stored document."""
    docs = read_table(spark, tables_dir, "documents")
    count = F.length("text") - F.length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    rows = docs.select(*_row_key("doc_id", "text"), "doc_id", F.coalesce(count, F.lit(1)).alias("n_lines"))
    return _with_found(rows, _found_lines(docs, "doc_id", "text", SIMILARITY)).select(
        "doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("removed", F.array().cast("array<bigint>")).alias("removed_lines"))
