"""Licence notices in documents: exact phrases and short notices with small errors.

A notice that occurs with at most ``k`` edits contains at least one of its
``k + 1`` pieces unchanged.  The pieces are looked up exactly, and only around
their occurrences is the whole notice matched with bounded errors, which gives
the span and the number of edits.

Texts are compared as words joined by single spaces, so line breaks, case and
punctuation between words do not matter.  Defined results: NULL, empty and
wordless texts have no words and no matches; repeated rows give equal results.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.corpus import read_table
from cardscope.llm.words import words_of

#: Phrases that name a licence wherever their words stand side by side.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


@dataclass(frozen=True)
class Notice:
    """A short licence notice, as words joined by spaces, that may occur with up to ``errors`` edits."""

    label: str
    text: str
    errors: int
    pieces: list[tuple[int, bytes]] = field(init=False, compare=False)

    def __post_init__(self):
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        object.__setattr__(self, "pieces",
                           [(a, self.text[a:b].encode()) for a, b in zip(cuts, cuts[1:])])


NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("mit", "released under the mit license", 2),
    Notice("apache", "licensed under the apache license version 2 0", 4),
    Notice("gpl", "this program is free software you can redistribute it and or modify it", 6),
    Notice("gpl", "licensed under the gnu general public license", 4),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 7),
    Notice("mpl", "subject to the terms of the mozilla public license", 4),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", 1),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", 1),
)

MATCHES = ("id bigint, n_words bigint, matches array<struct<label:string,exact:boolean,"
           "first_word:bigint,last_word:bigint,errors:int,similarity:double>>")


def spaces_before(joined: bytes, places: Iterable[int]) -> Iterator[int]:
    """How many spaces stand before each of the ascending ``places``, counted on from one to the next."""
    spaces = last = 0
    for place in places:
        spaces += joined.count(b" ", last, place)
        last = place
        yield spaces


def phrase_places(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which a phrase starts; ``joined`` has a space before and after each word."""
    found, at = [], joined.find(phrase)
    while at >= 0:
        found.append(at)
        at = joined.find(phrase, at + 1)
    return list(spaces_before(joined, found))


def notice_spans(joined: bytes, notice: Notice, pattern: regex.Pattern) -> Iterator[tuple[int, int, int]]:
    """(start, end, edits) of each occurrence of a notice within its error bound."""
    windows = []
    for offset, piece in notice.pieces:
        at = joined.find(piece)
        while at >= 0:
            start = at - offset - notice.errors
            windows.append((max(0, start), start + len(notice.text) + 2 * notice.errors))
            at = joined.find(piece, at + 1)
    merged: list[list[int]] = []
    for start, end in sorted(windows):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    for start, end in merged:
        for m in pattern.finditer(joined, start, end):
            yield m.start(), m.end(), sum(m.fuzzy_counts)


def license_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    phrases: dict[str, str] = PHRASES, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """``id``, ``n_words`` and every licence match of each document.

    ``first_word`` and ``last_word`` number the words of the span from 0;
    ``similarity`` is 1 for exact phrases and falls with each edit of a notice.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        exact = [(b" %s " % p.encode(), label, p.count(" ")) for p, label in phrases.items()]
        fuzzy = [(n, regex.compile(b"(?:%s){e<=%d}" % (n.text.encode(), n.errors), regex.ENHANCEMATCH))
                 for n in notices]
        for batch in batches:
            counts, matches = [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                joined = b" %s " % b" ".join(words)
                found = [(label, True, w, w + more, 0, 1.0)
                         for p, label, more in exact for w in phrase_places(joined, p)]
                for notice, pattern in fuzzy:
                    spans = list(notice_spans(joined, notice, pattern))
                    first = spaces_before(joined, [start + 1 for start, _, _ in spans])
                    last = spaces_before(joined, [end - 1 for _, end, _ in spans])
                    found += [(notice.label, False, max(a - 1, 0), b - 1, edits, 1 - edits / len(notice.text))
                              for a, b, (_, _, edits) in zip(first, last, spans)]
                counts.append(len(words))
                matches.append([dict(zip(("label", "exact", "first_word", "last_word", "errors", "similarity"), m))
                                for m in found])
            struct = pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("first_word", pa.int64()),
                                ("last_word", pa.int64()), ("errors", pa.int32()), ("similarity", pa.float64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(matches, pa.list_(struct))],
                names=["id", "n_words", "matches"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(each, MATCHES))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in each stored document, with the places of the exact phrases."""
    found = license_matches(read_table(spark, tables_dir, "documents"))
    exact = F.filter("matches", lambda m: m["exact"])
    labels = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    starts = F.transform(exact, lambda m: m["first_word"])
    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size(exact).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
        "matches")
