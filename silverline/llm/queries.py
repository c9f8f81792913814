"""The text operators applied to the tables of a folder, with compact results.

Every function takes a session and the folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import contamination, exact, infill, language, negatives, packing, passages, privacy, quality, sharding, similarity, toxicity, urls
from silverline.llm.texts import held_out, table

#: The rank file of the vocabulary that documents are packed with, in the folder named by TOKENIZER_DIR.
RANKS = "byte_bpe_50k.tiktoken"

#: Hosts and path prefixes of URLs to accept and to reject.
ALLOWED = ["com/", "www.example.com/en/"]
BLOCKED = ["example.com/en/", "net/es/", "net/fr/"]


def _joined(ids: Column) -> Column:
    """SHA-256 of ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(ids.cast("array<string>")), ","), 256)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_sequences(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are at least 85 % similar."""
    return similarity.similar_groups(table(spark, folder, "documents"), words=4, percent=85)


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and a digest of which."""
    found = contamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), _joined(F.col("item_ids")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the document of the same text that stays."""
    found = exact.copy_groups(table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from the table of labels."""
    documents = table(spark, folder, "documents")
    found = quality.scored(documents, quality.fit(documents, table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the languages given for the others."""
    documents = table(spark, folder, "documents")
    found = documents.select("doc_id", language.predicted_language(documents, language.fit(documents)).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that an earlier document has too."""
    return passages.repeated_passages(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, none above 128 MiB of text."""
    return sharding.assign_shards(table(spark, folder, "documents"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to accept the URL of each page, and the rule that says so."""
    found = urls.judge_urls(table(spark, folder, "pages").select("page_id", "url"), ALLOWED, BLOCKED)
    return found.select("row.page_id", "judged.*")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document, and a digest of the base spans."""
    found = privacy.find_personal_data(table(spark, folder, "documents"))
    counts = [privacy.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in privacy.BASE]
    digest = F.sha2(privacy.as_text(F.col("base")), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), privacy.as_text(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def infilling_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    found = infill.fill_in_middle(table(spark, folder, "documents"))
    digests = [F.sha2(x, 256) for x in (F.col("output"), infill.restored(F.col("output"), F.col("form")))]
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digests[0].alias("output_sha256"), digests[1].alias("restored_sha256"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, learnt from the table of labels."""
    documents = table(spark, folder, "documents")
    found = toxicity.scored(documents, toxicity.fit(documents, table(spark, folder, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one counts as of the next label."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
