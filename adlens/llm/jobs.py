"""Corpus jobs over a table folder: each takes (spark, folder) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.languages import identify_languages
from adlens.llm.lexical_search import search
from adlens.llm.licenses import scan_licenses
from adlens.llm.mixing import mix_to_weights
from adlens.llm.near_duplicates import near_duplicates
from adlens.llm.packing import pack
from adlens.llm.quality import quality
from adlens.llm.repeated_text import remove_repeated_text
from adlens.llm.search import top_products
from adlens.llm.tables import documents
from adlens.llm.token_counts import count_tokens
from adlens.llm.token_ids import decode, encode
from adlens.llm.whitening import whiten
from adlens.sources.tables import read_table

#: Shares of all words that each kind of document gets in a training mix.
MIX_WEIGHTS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document before and after personal data is masked."""
    return count_tokens(documents(spark, folder))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and the checksum of what is left."""
    cut = remove_repeated_text(documents(spark, folder).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document."""
    return identify_languages(documents(spark, folder))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of each document and whether it is good enough to train on."""
    judged = quality(documents(spark, folder).select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("_row.doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document, or each piece of a long one, in the training sequences."""
    return pack(documents(spark, folder))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings most similar to every twentieth one."""
    return top_products(read_table(spark, folder, "embeddings"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licenses(documents(spark, folder))


def labelled_domains(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, domain`` of the labelled documents: toxic, poor or good."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.expr("CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'poor' WHEN quality = 1 THEN 'good' END").alias("domain"))


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often to train on each document to reach ``MIX_WEIGHTS``."""
    return mix_to_weights(documents(spark, folder), labelled_domains(spark, folder), MIX_WEIGHTS)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding in the 32 uncorrelated components that vary most, one row per component."""
    white = whiten(read_table(spark, folder, "embeddings"))
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "identity_error", parts).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def document_token_ids(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Checksums of each document's token ids, and of the bytes that they stand for, in a vocabulary for many languages."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    told = decode(encode(documents(spark, folder), vocabulary), vocabulary)
    return told.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents whose words match each benchmark item best, to find leaked test questions."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"))
