"""Toxicity grades by cumulative-link ordinal regression on sparse text features.

A document's grade ``y`` in 0..K-1 follows P(y <= k) = sigmoid(t_k - w.x): one
weight for each feature, shared by all thresholds ``t``.  Features say which
words, and which beginnings of words, a text contains, so unseen inflections of
a known term still count.  Most weights are exactly zero (L1 penalty).

The model is fitted on a bounded sample of labelled documents (``SAMPLE_ROWS``
for each label, chosen by a hash of the id) and then grades every document's
whole text.  Where labels only say toxic or not, toxic documents are split into
two grades by how many clearly toxic terms they hold.

Defined results: NULL and empty texts have no features and get the grade of
such a text, which is 0 unless most labelled documents are toxic.  Without
labels of both kinds every document has severity 0.  Repeated labels count
repeatedly; labels without a document are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.corpus import materialise, read_table
from cardscope.llm.words import words_of

SAMPLE_ROWS = 4000       # labelled documents of each label that the model is fitted on
PREFIXES = (4, 5, 7)     # bytes at the start of a word that are features as well
HASH_BITS = 22
ASSOCIATION = 5.0        # standard errors by which a feature's share must differ between labels
PENALTY = 1e-3
STEPS = 400
TOXIC_SEVERITY = 0.5     # expected severity from which a document is rejected
CACHED_WORDS = 400_000


def word_features(word: bytes) -> tuple[int, ...]:
    """Hashed features of a word: the word itself and its beginnings."""
    parts = [word + b"$", *(word[:n] for n in PREFIXES if len(word) >= n)]
    return tuple({zlib.crc32(p) & ((1 << HASH_BITS) - 1) for p in parts})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights of features and the ascending thresholds between grades."""

    weights: dict[int, float]
    thresholds: np.ndarray

    def grades(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected severity and most probable grade for each score ``w.x``."""
        above = _sigmoid(scores[:, None] - self.thresholds[None, :])
        edges = np.hstack([np.ones((len(scores), 1)), above, np.zeros((len(scores), 1))])
        return above.sum(axis=1), (edges[:, :-1] - edges[:, 1:]).argmax(axis=1)


def fit_ordinal(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray,
                n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds by accelerated proximal gradient steps.

    ``rows`` and ``columns`` list the features present in each document.  Rare
    grades count more per document, by the root of their rarity.
    """
    n, top = len(grades), int(grades.max())
    share = 1 / np.sqrt(np.bincount(grades)[grades])
    share /= share.sum()
    # A separable bound on the curvature gives each weight its own safe step.
    present = np.bincount(rows, minlength=n) + 1
    curve = np.bincount(columns, (share * present)[rows], minlength=n_columns) / 2 + 1e-9
    w, last = np.zeros(n_columns), np.zeros(n_columns)
    t = np.arange(top) + 0.5
    for step in range(STEPS):
        v = w + step / (step + 3) * (w - last)
        edges = np.concatenate([[-np.inf], t, [np.inf]])
        s = np.bincount(rows, v[columns], minlength=n)
        up, low = _sigmoid(edges[grades + 1] - s), _sigmoid(edges[grades] - s)
        slope = np.bincount(columns, (share * (1 - up - low))[rows], minlength=n_columns)
        new = v - slope / curve
        last, w = w, np.sign(new) * np.maximum(np.abs(new) - PENALTY / curve, 0)
        p = np.maximum(up - low, 1e-9)
        pull = (np.bincount(grades, share * up * (1 - up) / p, minlength=top + 1)[:-1]
                - np.bincount(grades, share * low * (1 - low) / p, minlength=top + 1)[1:])
        t = np.maximum.accumulate(t + np.clip(2 * pull, -0.5, 0.5))
    return w, t


def severity_grades(toxic: np.ndarray, rows: np.ndarray, clearly_toxic: np.ndarray) -> np.ndarray:
    """0 for clean documents, 1 for toxic ones, 2 for those with more clearly toxic terms than most."""
    hits = np.bincount(rows, clearly_toxic, minlength=len(toxic))
    return np.where(toxic, 1 + (hits > np.median(hits[toxic])), 0)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> OrdinalModel | None:
    """Fit on labelled documents (``labels``: ``doc_id``, ``toxic`` 0/1); None without both labels."""
    drawn = [labels.where(F.col("toxic") == flag).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for flag in (0, 1)]
    sample = F.broadcast(materialise(drawn[0].unionByName(drawn[1])))       # at most 2 x sample_rows ids

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted({f for w in set(words_of(t.as_py())) for f in word_features(w)})
                     for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))],
                                             names=["toxic", "features"])

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(sample, "doc_id")
    table = (texts.select(F.col("toxic").cast("int").alias("toxic"), "text")
             .mapInArrow(each, "toxic int, features array<int>").toArrow().combine_chunks())
    lists = table.column("features").combine_chunks()
    return model_of_features(table.column("toxic").to_numpy().astype(bool),
                             lists.value_lengths().to_numpy(), lists.flatten().to_numpy())


def model_of_features(toxic: np.ndarray, sizes: np.ndarray, hashed: np.ndarray) -> OrdinalModel | None:
    """Select features and fit; ``hashed`` lists ``sizes[i]`` features of each document in turn."""
    if toxic.all() or not toxic.any():
        return None
    rows = np.repeat(np.arange(len(toxic)), sizes)
    # Keep features whose share of documents differs clearly between the labels.
    n, total = toxic.sum(), len(toxic)
    known, columns = np.unique(hashed, return_inverse=True)
    count = np.bincount(columns)
    in_toxic = np.bincount(columns, toxic[rows])
    share = count / total
    spread = np.sqrt(share * (1 - share) * (1 / n + 1 / (total - n))) + 1e-12
    association = (in_toxic / n - (count - in_toxic) / (total - n)) / spread
    kept = (np.abs(association) > ASSOCIATION) & (count > 2)
    if not kept.any():
        return None
    use, place = kept[columns], np.cumsum(kept) - 1
    rows, columns = rows[use], columns[use]
    grades = severity_grades(toxic, rows, ((in_toxic == count) & (association > 0))[columns])
    weights, thresholds = fit_ordinal(rows, place[columns], grades, int(kept.sum()))
    return OrdinalModel({int(f): float(w) for f, w in zip(known[kept], weights) if w}, thresholds)


def _grader(model: OrdinalModel | None) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """A function that gives the expected severity and most probable grade of each text (as bytes)."""
    model = model or OrdinalModel({}, np.array([np.inf]))
    known: dict[bytes, tuple[int, ...]] = {}       # weighted features of each word met so far

    def grade(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = []
        for text in texts:
            words = set(words_of(text.as_py()))
            if len(known) > CACHED_WORDS:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = tuple(f for f in word_features(word) if f in model.weights)
            present = set().union(*filter(None, map(known.__getitem__, words)))
            scores.append(sum(map(model.weights.__getitem__, sorted(present))))
        return model.grades(np.array(scores, float))

    return grade


def toxicity(docs: DataFrame, model: OrdinalModel | None, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """``id``, ``expected_severity`` and most probable ``grade`` of each document's whole text."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = _grader(model)
        for batch in batches:
            expected, grade = grades(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(expected), pa.array(grade, pa.int32())],
                                             names=["id", "expected_severity", "grade"])

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(each, "id bigint, expected_severity double, grade int"))


def drop_toxic(docs: DataFrame, model: OrdinalModel | None, text_col: str = "text",
               limit: float = TOXIC_SEVERITY) -> DataFrame:
    """``docs`` without those whose expected severity reaches ``limit``, each judged by its own text."""
    at = docs.columns.index(text_col)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grades = _grader(model)
        for batch in batches:
            expected, _ = grades(batch.column(at).cast(pa.binary()))
            yield batch.filter(pa.array(expected < limit))

    return docs.mapInArrow(each, docs.schema)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Severity of each stored document, and whether it is rejected as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return toxicity(docs, model).select(F.col("id").alias("doc_id"), "expected_severity", "grade",
                                        (F.col("expected_severity") >= TOXIC_SEVERITY).alias("toxic"))
