"""Preparation of a document corpus for training, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last one returns their places in training
sequences.  Stages are written to shared storage and read again, so a run that
was given a folder goes on from its last complete stage after a failure.  The
folders of finished runs stay until their owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardscope.llm import exact_dedup, mixing, packing, simhash, toxicity
from cardscope.llm.corpus import read_table
from cardscope.session import shared_dir
from cardscope.sources.store import list_dir, path_exists


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the severity that counts as toxic."""
    model = toxicity.fit_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated until languages and qualities meet their target weights.

    Every document stays at least once: the mixture is larger than the corpus,
    and domains below their weight are repeated.
    """
    labelled = mixing.labelled_domains(docs, read_table(spark, sf_dir, "labels"))
    return mixing.mixed(docs, mixing.mixing_rates(docs, labelled, min_rate=1.0, passes=1.5))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each document, or piece of a long one, in sequences of fixed length."""
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_exact_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the stored documents.

    Stages that an earlier run over the same documents completed in ``folder`` are
    read instead of computed.  Without a folder, a new one is taken and all stages run.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = folder or f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    tried = list_dir(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        complete = [name for name in tried
                    if name.startswith(f"{number}-") and path_exists(spark, f"{folder}/{name}/_SUCCESS")]
        name = complete[0] if complete else f"{number}-{uuid.uuid4().hex}"
        if not complete:
            stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
