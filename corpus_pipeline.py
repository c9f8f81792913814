"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the other tables.  The result of each is written as Parquet
before the next one reads it.

Null and empty texts are documents like any other: the classifier judges them,
and of all of them one stays.  Repeated rows count as copies.  Of equal texts and
of similar ones the smallest id stays; a null id comes last among copies and is
similar to nothing.  Texts are read whole at any length.  Without documents there
are no sequences.  Other columns are kept until the texts are packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import contamination, exact, packing, quality, similarity
from silverline.llm.queries import RANKS
from silverline.llm.texts import table
from silverline.sources.workspace import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, quality.fit(docs, table(spark, sf_dir, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_copies(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return similarity.drop_similar(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages; where there is a column ``n_chars``, it follows the text."""
    cleaned = contamination.remove_leaks(docs, table(spark, sf_dir, "benchmark"))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens, one row per piece."""
    return packing.pack_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("quality classifier", keep_good),
    ("exact deduplication", keep_one_copy),
    ("near-duplicate removal", keep_one_version),
    ("benchmark decontamination", remove_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the documents of a folder, after all stages."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
