"""Corpus preprocessing: language filtering, deduplication, pseudonymisation, mixing and encoding.

Each stage is a function of `(spark, docs, sf_dir)`. Every stage except the last preserves its input
columns, including any beyond `doc_id`, `text`, `lang`, `source` and `n_chars`. Every stage returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rosterlake.llm import jaccard, language_id, mixing, pii, queries
from rosterlake.llm.frames import CORPUS_SETTINGS, read_table
from rosterlake.session import apply_plan_settings, intermediate_tables, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on rows with a `lang`, and drop texts that match no language.

    Texts that are null, empty or contain no letters are dropped. Rows are not dropped for being
    duplicates or having a null `lang`, but if every `lang` is null the result is empty.
    """
    apply_plan_settings(spark, CORPUS_SETTINGS)
    return language_id.filter_by_language_score(
        docs, language_id.train_language_identifier(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, from each connected component of near-duplicates.

    Documents are linked when the Jaccard similarity of their five-word shingles is at least 0.8.
    Texts without words and rows with a null id are never treated as duplicates.
    """
    apply_plan_settings(spark, CORPUS_SETTINGS)
    return jaccard.drop_near_duplicates(docs, width=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are kept, and null text stays null."""
    apply_plan_settings(spark, CORPUS_SETTINGS)
    return _with_lengths(
        pii.with_surrogates(docs, queries.get_pii_secret(spark), spans=None)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    A document appears up to three times under the same `doc_id`, and is dropped if it has no words.
    A document that crosses the start or end of its shard's quota is trimmed to the selected words.
    """
    apply_plan_settings(spark, CORPUS_SETTINGS)
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    return _with_lengths(mixing.apply_mix_plan(plan))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `token_ids` per row, with hashes of the ids and decoded text. Null text has no ids."""
    apply_plan_settings(spark, CORPUS_SETTINGS)
    return queries.encode_and_decode(docs, keep_ids=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage reads the previous stage's Parquet output."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with intermediate_tables(spark) as write_intermediate:
        for _, stage in cleaning_stages:
            docs = write_intermediate(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
