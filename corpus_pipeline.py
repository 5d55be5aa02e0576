"""From raw documents to packed training sequences, one stage after the other.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is written as Parquet
and read again before the next one.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chanlens.llm import near, packing, private, quality, queries, repeats
from chanlens.session import checkpoint_root


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    return quality.accepted(docs, quality.train(docs, queries.table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave every long passage in one of the documents that hold it."""
    return repeats.cut_passages(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return private.masked(docs, private.train(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return packing.pack(docs, **queries.vocabulary())


STAGES = [
    ("drop_low_quality", drop_low_quality),
    ("drop_near_duplicates", drop_near_duplicates),
    ("cut_repeated_passages", cut_repeated_passages),
    ("mask_personal_data", mask_personal_data),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result stays in a new folder of this run."""
    docs = queries.table(spark, folder, "documents")
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
