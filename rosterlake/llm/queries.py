"""Queries that run the corpus operators on full tables in a data directory with production settings."""

from __future__ import annotations

import os
import warnings
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, size

from rosterlake.llm import (
    bpe,
    language_id,
    language_model,
    mixing,
    quality,
    token_counts,
)
from rosterlake.llm.embedding_dedup import find_near_duplicate_vectors
from rosterlake.llm.frames import read_table
from rosterlake.llm.jaccard import find_similar_documents
from rosterlake.llm.neighbours import find_nearest_neighbours
from rosterlake.llm.pii import with_surrogates
from rosterlake.session import materialize

PII_SECRET_SETTING = "spark.rosterlake.pii.secret"
SOURCE_WEIGHTS = (1, 2, 3)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings per label at cosine similarity 0.93, marking each cluster's first `kept`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    clusters = find_near_duplicate_vectors(embeddings, threshold=0.93, within="label")
    return clusters.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document, using the 32k SentencePiece vocabulary as a unigram model."""
    path = resolve_tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(path)
    documents = read_table(spark, data_dir, "documents")
    return token_counts.with_token_counts(documents, vocabulary).select(
        "doc_id", "n_tokens"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. One third of the labels are `held_out` for evaluation."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, of=3)
    model = quality.train_quality_model(documents, labels.filter(~held_out))
    return quality.with_quality_score(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("quality_score").alias("score"),
        (col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded text."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_dir)


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with surrogates, returning the new text and surrogate spans."""
    rewritten = with_surrogates(
        read_table(spark, data_dir, "documents"), get_pii_secret(spark)
    )
    entity_count = size("pii_spans").cast("long").alias("n_entities")
    return rewritten.select("doc_id", "text", entity_count, "pii_spans")


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the word count `taken` from each document, with source weights cycling 1, 2, 3."""
    documents = read_table(spark, data_dir, "documents")
    weights = mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    plan = mixing.plan_mix(documents, weights, seed=seed, carry=["doc_id"])
    return plan.select("document.doc_id", "size", "source_size", "target", "taken")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on the corpus, with a tenth `held_out`."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, of=10)
    model = language_model.train_language_model(documents.filter(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shingle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), 20
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the labels are `held_out` for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, of=4)
    identifier = language_id.train_language_identifier(documents.filter(~held_out))
    return language_id.with_language(documents, identifier).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.code").alias("lang_pred"),
        "language.score",
    )


def encode_and_decode(
    documents: DataFrame, tokenizer_dir: str | None = None, keep_ids: bool = False
) -> DataFrame:
    """Round-trip documents through the 50k byte-level BPE tokenizer.

    Returns `doc_id`, `n_tokens`, and SHA-256 digests of the token ids and decoded text. With
    `keep_ids`, `token_ids` is also returned, and is materialized first and decoded from storage.
    """
    tokenizer = bpe.ByteLevelBpe.load(
        resolve_tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    encoded = bpe.encode(documents, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("token_bytes", 256).alias("ids_sha256"),
        "token_ids",
    )
    if keep_ids:
        encoded = materialize(encoded).withColumn("kept", col("token_ids"))
    token_id_cols = [col("kept").alias("token_ids")] if keep_ids else []
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        sha2("text", 256).alias("decoded_sha256"),
        *token_id_cols,
    )


def in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, given `of` folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` env variable."""
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))


def get_pii_secret(spark: SparkSession) -> bytes:
    """Return the session's PII secret. If unset, warn and use a publicly known key for testing."""
    secret = spark.conf.get(PII_SECRET_SETTING, None)
    if not secret:
        message = f"{PII_SECRET_SETTING} is unset, so surrogates can be traced back by guessing"
        warnings.warn(message, stacklevel=2)
    return (secret or "public key for trials").encode()
