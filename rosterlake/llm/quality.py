"""A fastText-style quality classifier over learned subword embeddings (Joulin et al., 2017).

Features are words, word bigrams and character n-grams within words. They are hashed into buckets,
each with a learned embedding. The mean embedding feeds a softmax over the labels 0 and 1.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, size, xxhash64

from rosterlake.llm.texts import (
    TokenizedTexts,
    as_bytes,
    code_points,
    apply_text_udf,
    splitmix64_mix,
)
from rosterlake.session import intermediate_tables

_BUCKET_BITS = 18
_NGRAM_LENGTHS = range(3, 5)
# All repeated-word bigrams share one bucket, so repetition is detected regardless of the word.
_REPEAT_BUCKET = 0

_FEATURE_BAG_SCHEMA = "buckets array<int>, shares array<float>"


@dataclass(frozen=True)
class QualityModel:
    """Bucket embeddings and the output layer that maps their mean to the two class logits."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_rows: int = 4000,
    sample_features: int = 10_000_000,
    dimensions: int = 8,
    steps: int = 20_000,
    seed: int = 0,
) -> QualityModel:
    """Fit the model on a bounded sample of the documents whose `key` has a `label` of 0 or 1.

    The sample is the first `sample_rows` labelled keys in seeded hash order, truncated if the
    distinct feature counts of their full texts sum to more than `sample_features`. Null and other
    labels are ignored, and a key with both labels counts as 0. With no valid labels, every score
    is 0.5.
    """
    texts = documents.select(col(key).alias("id"), col(text).alias("text"))
    sample = (
        labels.select(col(key).alias("id"), col(label).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
        .join(texts, "id", "left_semi")
        .withColumn("lot", xxhash64("id", lit(seed)))
        .orderBy("lot")
        .limit(sample_rows)
    )
    with intermediate_tables(documents.sparkSession) as store:
        bags = store(
            texts.join(broadcast(sample), "id")
            .select(
                "lot",
                "label",
                apply_text_udf(_build_feature_bags, _FEATURE_BAG_SCHEMA, "text").alias(
                    "bag"
                ),
            )
            .select(
                "lot", "label", "bag.*", (size("bag.buckets") + 1).alias("features")
            )
        )
        within_budget = (
            bags.groupBy("lot")
            .agg(F.sum("features").alias("features"))
            .select(
                "lot", F.sum("features").over(Window.orderBy("lot")).alias("so_far")
            )
            .filter(col("so_far") <= sample_features)
        )
        examples = bags.join(broadcast(within_budget), "lot", "left_semi").toArrow()
    return _fit_sgd(examples, dimensions, steps, np.random.default_rng(seed))


def with_quality_score(
    documents: DataFrame, model: QualityModel, text: str = "text"
) -> DataFrame:
    """Add `quality_score`, the predicted probability of label 1 for each full text.

    Null or blank texts have no features and are scored from the bias alone. All rows and columns
    are preserved, but an existing `quality_score` is replaced. No shuffle is required.
    """
    # The layers are linear, so tasks only need each bucket's contribution to the log-odds.
    logit_contrast = np.array([-1, 1], np.float32)
    bucket_log_odds = model.embeddings @ (model.output @ logit_contrast)
    prior = model.bias @ logit_contrast
    score = apply_text_udf(
        partial(_predict_scores, bucket_log_odds, prior), "double", text
    )
    return documents.withColumn("quality_score", score)


def _fit_sgd(
    examples: pa.Table, dimensions: int, steps: int, rng: np.random.Generator
) -> QualityModel:
    """Fit with SGD, one example per step, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << _BUCKET_BITS, dimensions), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    columns = [examples[name] for name in ("lot", "label", "buckets", "shares")]
    bags = [
        (label.as_py(), buckets.values.to_numpy(), frequencies.values.to_numpy())
        for _, label, buckets, frequencies in sorted(
            zip(*columns), key=lambda row: row[0].as_py()
        )
    ]
    for step in range(steps if bags else 0):
        if step % len(bags) == 0:
            rng.shuffle(bags)
        label, buckets, frequencies = bags[step % len(bags)]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        error *= 1 - step / steps
        # Bucket frequencies are tiny, so embeddings need a far higher learning rate than the output.
        embeddings[buckets] = vectors - np.outer(
            frequencies, 30 * (output_weights @ error)
        )
        output_weights -= np.outer(mean, 0.02 * error)
        bias -= 0.02 * error
    return QualityModel(embeddings, output_weights, bias)


def _predict_scores(evidence: np.ndarray, prior: float, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts, fold_case=False)
    word_ids, buckets, bigram_buckets = _extract_features(words)
    token_scores = (
        np.bincount(word_ids, evidence[buckets])[words.slots] + evidence[bigram_buckets]
    )
    feature_counts = words.sum_by_text(np.bincount(word_ids)[words.slots] + 1)
    log_odds = prior + words.sum_by_text(token_scores) / np.maximum(feature_counts, 1)
    return pa.array(0.5 + 0.5 * np.tanh(log_odds / 2))


def _build_feature_bags(texts: pa.Array) -> pa.Array:
    """Return each text's distinct feature buckets and their relative frequencies."""
    bags = []
    for i in range(len(texts)):
        words = TokenizedTexts.of(texts[i : i + 1], fold_case=False)
        word_ids, buckets, bigram_buckets = _extract_features(words)
        unique_buckets, inverse = np.unique(
            np.concatenate([buckets, bigram_buckets]), return_inverse=True
        )
        counts = np.concatenate(
            [np.bincount(words.slots)[word_ids], np.ones(len(bigram_buckets))]
        )
        frequencies = np.bincount(inverse, counts) / max(counts.sum(), 1)
        bags.append(
            {"buckets": unique_buckets, "shares": frequencies.astype(np.float32)}
        )
    fields = {"buckets": pa.list_(pa.int32()), "shares": pa.list_(pa.float32())}
    return pa.array(bags, pa.struct(fields))


def _extract_features(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word ids and buckets for the distinct words' features, and each token's bigram bucket."""
    hashes = words.hashes()
    word_ids = [np.arange(len(hashes))]
    features = [hashes]
    # Words contain no spaces, so a space on each side marks the word boundaries.
    padded = pc.binary_join_element_wise(" ", words.distinct.cast(pa.string()), " ", "")
    chars = code_points(b"".join(as_bytes(padded)).decode(errors="replace"))
    char_word_ids = (np.cumsum(chars == ord(" ")) - 1) // 2
    ngrams = chars.astype(np.uint64)
    for length in range(2, _NGRAM_LENGTHS.stop):
        ngrams = ngrams[:-1] * np.uint64(0x110001) + chars[length - 1 :]
        if length in _NGRAM_LENGTHS:
            within_word = np.flatnonzero(
                char_word_ids[: len(ngrams)] == char_word_ids[length - 1 :]
            )
            word_ids.append(char_word_ids[within_word])
            features.append(ngrams[within_word])

    token_hashes = hashes[words.slots]
    previous_hashes = np.roll(token_hashes, 1) * (words.positions() > 0)
    bigram_buckets = np.where(
        token_hashes == previous_hashes,
        _REPEAT_BUCKET,
        _hash_to_bucket(splitmix64_mix(previous_hashes) + ~token_hashes),
    )
    return (
        np.concatenate(word_ids),
        _hash_to_bucket(np.concatenate(features)),
        bigram_buckets,
    )


def _hash_to_bucket(features: np.ndarray) -> np.ndarray:
    golden_ratio = np.uint64(0x9E3779B97F4A7C15)
    return (features * golden_ratio >> np.uint64(64 - _BUCKET_BITS)).astype(np.int32)
