"""Prepare a corpus for language-model training, from documents to piece ids.

    from corpus_pipeline import run
    run(spark, "/data/corpus")     # the folder holds documents.parquet and labels.parquet

Each stage takes the rows that the stage before it kept. Its result is written as
Parquet to the shared work folder and read again, so a lost executor repeats
one stage at most. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from licita.llm import mixing, near_duplicates, pieces, quality, substrings
from licita.llm.tables import read, staged

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def _send_small_batches(spark: SparkSession) -> None:
    """Let Python workers get texts 4 MB at a time, unless the session says otherwise.

    The usual batch of 10,000 rows takes as much memory as the texts are long, several times over.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(4 << 20))


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    _send_small_batches(spark)
    return quality.good_documents(docs, read(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _send_small_batches(spark)
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has."""
    _send_small_batches(spark)
    return substrings.without_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents until every source has its target share."""
    return mixing.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn texts into piece ids."""
    _send_small_batches(spark)
    return pieces.encoded(docs, pieces.default_model())


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return what the last one gives."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
