"""Mixing documents to target weights over domains that each document belongs to in part.

A classifier fitted on a labelled table predicts how probably each document
belongs to each domain.  Each document then gets a nonnegative rate, the number
of times it is read in one pass of training, such that the expected tokens of
every domain match the targets.  The rates solve a least-squares problem by
projected gradient steps: a step sums residuals over all documents, moves every
rate along its document's probabilities, and projects it onto the allowed range.
Residuals are weighted by the inverse of the domains' overlap, for which a step
of length one is safe and few steps suffice.

Only DataFrame operations run over the documents; the driver holds a vector
with one number for each domain.

Defined results: a NULL text is empty, holds no tokens and is read ``min_rate``
to ``max_rate`` times like any other.  Labelled rows of domains without a target
are ignored.  Without labelled rows every domain is equally probable.  Targets
that the range of rates cannot reach are approached as closely as it allows.
Repeated rows get equal rates.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.llm.corpus import materialise, read_table

SAMPLE_ROWS = 8000       # labelled documents that the classifier is fitted on
FEATURES = 1 << 14
MAX_STEPS = 40
STORED_STEPS = 6
TOLERANCE = 1e-4         # of all tokens, by which a domain may miss its target
LEAST_GAIN = 1e-3        # steps also end when they lower the whole weighted squared miss by less than this share

#: Language and quality label of the tokens to train on.
TARGETS = {"en 1": 0.38, "de 1": 0.14, "fr 1": 0.14, "es 1": 0.14,
           "en 0": 0.08, "de 0": 0.04, "fr 0": 0.04, "es 0": 0.04}


def _words(text: str = "text") -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), " "), "")


def domain_probabilities(docs: DataFrame, labelled: DataFrame, domains: list[str],
                         sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` (``id``, ``text``) to ``id``, ``tokens`` and ``p``, the probability of each domain.

    ``labelled`` holds ``text`` and ``domain``; its first ``sample_rows`` rows in
    hash order are used.
    """
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    place = F.array_position(F.array([F.lit(d) for d in domains]), F.col("domain")) - 1
    sample = materialise(labelled.withColumn("label", place.cast("double")).where("label >= 0")
                         .orderBy(F.xxhash64("text", "domain")).limit(sample_rows)
                         .select("label", _words().alias("words")))
    counted = docs.select("id", _words().alias("words")).withColumn("tokens", F.size("words").cast("double"))
    if sample.isEmpty():
        return counted.select("id", "tokens", F.array([F.lit(1 / len(domains))] * len(domains)).alias("p"))
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=0.002, standardization=False,
                               maxBlockSizeInMB=1).fit(hashing.transform(sample))
    known = model.numClasses
    return (model.transform(hashing.transform(counted))
            .withColumn("q", vector_to_array("probability"))
            .select("id", "tokens", F.array([F.col("q")[k] if k < known else F.lit(0.0)
                                             for k in range(len(domains))]).alias("p")))


def domain_rates(members: DataFrame, targets: np.ndarray, min_rate: float, max_rate: float,
                 passes: float) -> DataFrame:
    """``members`` (``tokens``, ``p``) with the ``rate`` of each row.

    Rates are stored every STORED_STEPS steps, so that their expression, which the
    driver compiles for each step, doesn't grow with the number of steps.
    """
    n = len(targets)
    p = [F.col("p")[k] for k in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    sums = members.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * p[i] * p[j]) for i, j in pairs]).first()
    rate = F.least(F.greatest(F.lit(float(passes)), F.lit(float(min_rate))), F.lit(float(max_rate)))
    total = sums[0] or 0.0
    if not total:
        return members.withColumn("rate", rate)
    overlap = np.zeros((n, n))
    for (i, j), value in zip(pairs, sums[1:]):
        overlap[i, j] = overlap[j, i] = value
    inverse = np.linalg.pinv(overlap, rcond=1e-9)
    wanted = targets / targets.sum() * total * passes
    squared = np.inf
    for step in range(MAX_STEPS):
        if step and step % STORED_STEPS == 0:
            members, rate = materialise(members.withColumn("rate", rate)), F.col("rate")
        held = np.array(members.agg(*[F.sum(rate * F.col("tokens") * q) for q in p]).first(), float)
        move = inverse @ (held - wanted)
        last, squared = squared, (held - wanted) @ move
        if np.abs(held - wanted).max() <= TOLERANCE * total or squared > (1 - LEAST_GAIN) * last:
            break
        along = sum((q * float(m) for q, m in zip(p, move)), F.lit(0.0))
        rate = F.least(F.greatest(rate - along, F.lit(float(min_rate))), F.lit(float(max_rate)))
    return members.withColumn("rate", rate)


def mixing_rates(docs: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS,
                 id_col: str = "doc_id", text_col: str = "text", min_rate: float = 0.0,
                 max_rate: float = float("inf"), passes: float = 1.0) -> DataFrame:
    """``id``, ``tokens``, ``domain`` (most probable), ``p`` by domain, ``rate`` and ``copies`` of each document.

    ``passes`` is the size of the mixture in units of the corpus.  Rates have no
    upper limit unless ``max_rate`` sets one, which may leave rare domains below
    their targets.  ``copies``
    rounds the rate up or down by a hash of the id, so that it equals the rate
    on average.
    """
    domains = sorted(targets)
    members = materialise(domain_probabilities(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), labelled, domains))
    rated = domain_rates(members, np.array([targets[d] for d in domains], float), min_rate, max_rate, passes)
    names = F.array([F.lit(d) for d in domains])
    chance = F.pmod(F.xxhash64("id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rated.select(
        "id", F.col("tokens").cast("bigint").alias("tokens"),
        names[(F.array_position("p", F.array_max("p")) - 1).cast("int")].alias("domain"),
        F.map_from_arrays(names, "p").alias("p"), "rate",
    ).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mixed(docs: DataFrame, rates: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with each document repeated as often as its rate says.

    Rows that share an id follow the highest rate among them; rows without one stay once.
    """
    counts = rates.groupBy("id").agg(F.max("copies").alias("copies")).where("copies <> 1")
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    times = F.coalesce(F.col("copies"), F.lit(1))
    return (rows.join(counts, "id", "left").select("row", F.explode(F.array_repeat(F.lit(True), times)))
            .select("row.*"))


def missed_targets(rates: DataFrame, targets: Mapping[str, float] = TARGETS, passes: float = 1.0) -> DataFrame:
    """``domain``, its expected ``share`` of the mixture, its ``target``, and what it ``missed`` (above zero: too little)."""
    size = rates.agg((F.sum("tokens") * passes).alias("size"))
    whole = sum(targets.values())
    target = F.element_at(F.create_map(*[F.lit(x) for d, t in targets.items() for x in (d, t / whole)]), F.col("domain"))
    return (rates.select(F.explode("p").alias("domain", "part"), (F.col("rate") * F.col("tokens")).alias("read"))
            .groupBy("domain").agg(F.sum(F.col("part") * F.col("read")).alias("held"))
            .join(F.broadcast(size)).select("domain", (F.col("held") / F.col("size")).alias("share"), target.alias("target"))
            .withColumn("missed", F.col("target") - F.col("share")))


def labelled_domains(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Text and domain (language and quality) of up to ``sample_rows`` labelled documents.

    The sample of ids is drawn before their texts are looked up, so it is small enough to broadcast.
    """
    known = materialise(labels.where("quality IS NOT NULL").select("doc_id", "quality")
                        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    return docs.select("doc_id", "text", "lang").join(F.broadcast(known), "doc_id").select("text", F.concat_ws(" ", "lang", "quality").alias("domain"))


def mixing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each stored document is read so that languages and qualities meet their targets."""
    docs = read_table(spark, tables_dir, "documents")
    labelled = labelled_domains(docs, read_table(spark, tables_dir, "labels"))
    return mixing_rates(docs, labelled).withColumnRenamed("id", "doc_id")
