"""The corpus jobs with their production settings: functions of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pluvio.llm.decontamination import contaminated_documents
from pluvio.llm.language_id import identify_language, train_language_model
from pluvio.llm.merkle_manifest import merkle_manifest, row_digest
from pluvio.llm.mixing import mix_sources
from pluvio.llm.ngram_lm import score_texts
from pluvio.llm.page_text import extract_text
from pluvio.llm.passage_dedup import repeated_passages as find_repeated_passages
from pluvio.llm.secret_scan import scan_secrets, span_digests
from pluvio.llm.simhash import simhash_components
from pluvio.llm.source_divergence import source_divergence
from pluvio.llm.token_counts import token_counts
from pluvio.llm.vector_dedup import vector_components

SHINGLE_WORDS = 3
MAX_BITS = 3
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_col: str, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, with each document's fingerprint in hexadecimal."""
    classes = simhash_components(read_table(spark, folder, "documents"), shingle_words=SHINGLE_WORDS, max_bits=MAX_BITS)
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context of a model."""
    counts = token_counts(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, predicted by a model that has not seen those held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    predicted = identify_language(docs, train_language_model(docs.where(~held_out)))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, digest and places."""
    return span_digests(scan_secrets(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return vector_components(read_table(spark, folder, "embeddings"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model that has not seen those held out."""
    held_out = F.coalesce(fold("doc_id", 7) == 2, F.lit(False))
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.withColumn("held_out", held_out)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark questions in all documents."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all documents that an earlier document holds, too."""
    return find_repeated_passages(read_table(spark, folder, "documents"))


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, and which of them it still verifies after a delivery that lost line breaks.

    Half of the documents, chosen by CRC-32 of the id, are delivered without their line breaks.
    """
    def leaf(text):
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    text, joined = F.col("text"), F.replace("text", F.lit("\n"), F.lit(""))
    damaged = (fold("doc_id", 2) == 0) & F.contains("text", F.lit("\n"))
    leaves = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "source", leaf(text).alias("leaf"),
                                                           F.when(damaged, leaf(joined)).alias("changed"))
    proofs = merkle_manifest(leaves.withColumn("delivered", F.coalesce("changed", "leaf")))
    return proofs.withColumnRenamed("id", "doc_id")


def vocabulary_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of all documents depart from each other, and by which terms."""
    return source_divergence(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
