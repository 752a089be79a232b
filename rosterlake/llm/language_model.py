"""Train a log-bilinear language model on a full corpus and use it to score texts.

The full word counts stay in a Spark table. Tasks hold only the network and the most frequent
words; counts for rarer words are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    pmod,
    substring,
    xxhash64,
)

from rosterlake.functions.amounts import coalesce_zero
from rosterlake.llm.frames import select_most_frequent
from rosterlake.llm.log_bilinear import (
    SMOOTHING,
    STEM_LENGTH,
    Lexicon,
    LogBilinearNetwork,
    lookup_stem_indices,
    tokenize_texts,
)
from rosterlake.llm.texts import (
    TokenizedTexts,
    offsets,
    apply_text_udf,
    iter_text_chunks,
)
from rosterlake.session import materialize

# (hash buckets out of 16, learning rate) per phase. Each phase ends by averaging the task weights.
# The short early phases align the embedding dimensions across tasks, so later averaging is valid.
_TRAINING_PHASES = [(range(0, 1), 0.3), (range(1, 4), 0.2), (range(4, 16), 0.1)]
# A corpus with fewer tokens than this gets multiple training passes.
_TARGET_TRAINING_TOKENS = 2_000_000
_MAX_PASSES = 4
# Rarer words would overfit if given their own context vector.
_MIN_CONTEXT_COUNT = 50
_CHUNK_BYTES = 4 << 20

_TOKEN_STATS_SCHEMA = (
    "tokens long, known long, log_counts double, log_classes double, rare array<string>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its corpus's word `counts`, total `tokens` and `distinct` word count."""

    counts: DataFrame
    tokens: int
    distinct: int
    network: LogBilinearNetwork


def train_language_model(
    documents: DataFrame,
    text_col: str = "text",
    context_size: int = 3,
    embedding_dim: int = 16,
    classes: int = 160,
    context_words: int = 8192,
    lexicon_words: int = 250_000,
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens, then train on all of them using noise-contrastive estimation.

    Tokens are ASCII-lowercased words plus one end token per text. Null texts are treated as empty,
    and rows are not deduplicated. Each task trains on its own partition, and Spark averages the
    weights. On empty input, the model assigns probability 1 to the unknown word.
    """
    texts_df = documents.select(col(text_col).cast("string").alias("text"))
    partial_counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    counts_df = materialize(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    num_tokens, vocab_size = counts_df.agg(
        coalesce_zero(F.sum("count")), count("*")
    ).first()
    total_mass = num_tokens + SMOOTHING * vocab_size
    lexicon = _build_lexicon(
        counts_df, total_mass, classes, context_words, lexicon_words
    )
    network = LogBilinearNetwork.untrained(lexicon, context_size, embedding_dim, seed)

    passes = min(math.ceil(_TARGET_TRAINING_TOKENS / max(num_tokens, 1)), _MAX_PASSES)
    for phase, (buckets, rate) in enumerate(_TRAINING_PHASES):
        phase_df = texts_df.filter(pmod(xxhash64("text"), 16).isin(*buckets))
        train_fn = partial(_train_partition, network, rate, passes, (seed, phase))
        updates_df = phase_df.mapInArrow(
            train_fn, "row long, steps long, weights array<float>"
        )
        network = _average_weights(network, updates_df)
    return LanguageModel(counts_df, num_tokens, vocab_size, network)


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each full text's log10 probability: model `score` and unigram `base_score`.

    Returns one row per input row, including duplicates, with `key_col` unchanged, `n_tokens` and
    `n_known` (the number of tokens seen in training). A null or empty text has only the end token.
    Out-of-vocabulary words are treated as one extra word: per class in the model, and overall in
    the unigram baseline. Other columns are dropped.
    """
    token_stats = apply_text_udf(
        partial(_compute_token_stats, model.network),
        _TOKEN_STATS_SCHEMA,
        text_col,
        _CHUNK_BYTES,
    ).alias("sums")
    stats_df = materialize(
        documents.select(col(key_col).alias("id"), token_stats).select(
            monotonically_increasing_id().alias("row"), "id", "sums.*"
        )
    )
    rare_stats_df = (
        stats_df.select("row", explode("rare").alias("word"))
        .join(model.counts, "word", "left")
        .groupBy("row")
        .agg(
            count("count").alias("rare_known"),
            F.sum(log10(coalesce_zero("count") + SMOOTHING)).alias("rare_log_counts"),
        )
    )
    log_counts = col("log_counts") + coalesce_zero("rare_log_counts")
    log_mass = math.log10(model.tokens + SMOOTHING * (model.distinct + 1))
    return stats_df.join(rare_stats_df, "row", "left").select(
        col("id").alias(key_col),
        col("tokens").alias("n_tokens"),
        (col("known") + coalesce_zero("rare_known")).alias("n_known"),
        (log_counts - col("tokens") * log_mass).alias("base_score"),
        (log_counts + col("log_classes")).alias("score"),
    )


def _build_lexicon(
    counts_df: DataFrame,
    total_mass: float,
    classes: int,
    context_words: int,
    lexicon_words: int,
) -> Lexicon:
    top_words = select_most_frequent(counts_df, lexicon_words).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    words = top_words["word"].combine_chunks()
    word_counts = top_words["count"].to_numpy()
    class_words = min(classes // 2, len(words))
    top_stems = (
        counts_df.groupBy(substring("word", 1, STEM_LENGTH).alias("stem"))
        .agg((F.sum("count") + SMOOTHING * count("*")).alias("mass"))
        .orderBy(desc("mass"), "stem")
        .limit(classes - class_words - 1)
        .toArrow()
    )
    stems = top_stems["stem"].combine_chunks()
    stem_masses = top_stems["mass"].to_numpy()
    word_masses = word_counts[:class_words] + SMOOTHING
    # Each stem class includes the unknown word's mass and excludes words that have their own class.
    stem_class_masses = (
        np.append(stem_masses, total_mass - stem_masses.sum()) + SMOOTHING
    )
    np.subtract.at(
        stem_class_masses, lookup_stem_indices(words[:class_words], stems), word_masses
    )
    masses = np.concatenate([word_masses, np.maximum(stem_class_masses, SMOOTHING)])
    context_words = min(context_words, int((word_counts >= _MIN_CONTEXT_COUNT).sum()))
    return Lexicon(words, word_counts, class_words, context_words, stems, masses)


def _average_weights(
    network: LogBilinearNetwork, updates_df: DataFrame
) -> LogBilinearNetwork:
    """Average each weight row across tasks, weighted by each task's update count for that row."""
    weights = network.weights.copy()
    weighted_means = [
        (F.sum(col("steps") * col("weights")[dim]) / F.sum("steps")).alias(
            f"mean_{dim}"
        )
        for dim in range(weights.shape[1])
    ]
    rows, *columns = updates_df.groupBy("row").agg(*weighted_means).toArrow().columns
    weights[rows.to_numpy()] = np.stack(
        [column.to_numpy() for column in columns], axis=1
    )
    return replace(network, weights=weights)


def _iter_token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for batch in batches:
        for chunk_slice in iter_text_chunks(batch["text"], _CHUNK_BYTES):
            yield tokenize_texts(batch["text"][chunk_slice])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_chunks(batches):
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.slots)}
        )


def _train_partition(
    network: LogBilinearNetwork,
    rate: float,
    passes: int,
    seed: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    examples = (
        network.examples(tokens, network.lexicon.ranks(tokens.distinct))
        for tokens in _iter_token_chunks(batches)
    )
    rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
    weights, update_counts = network.trained_on(examples, rate, passes, rng)
    rows = np.flatnonzero(update_counts)
    list_offsets = np.arange(len(rows) + 1) * weights.shape[1]
    updated_weights = pa.ListArray.from_arrays(list_offsets, weights[rows].ravel())
    yield pa.record_batch(
        {"row": rows, "steps": update_counts[rows], "weights": updated_weights}
    )


def _compute_token_stats(network: LogBilinearNetwork, texts: pa.Array) -> pa.Array:
    """Return a `_TOKEN_STATS_SCHEMA` struct for each text.

    Words outside the lexicon are listed in `rare` and excluded from `known` and `log_counts`.
    """
    tokens = tokenize_texts(texts)
    lexicon = network.lexicon
    ranks = lexicon.ranks(tokens.distinct)
    contexts, classes = network.examples(tokens, ranks)
    log_probs_per_count = (
        network.log_probabilities(contexts, classes) - np.log(lexicon.masses)[classes]
    )
    log_counts = np.append(np.log10(lexicon.counts + SMOOTHING), 0)[ranks]
    is_rare = (ranks == len(lexicon.words))[tokens.slots]
    rare_lengths = tokens.sum_by_text(is_rare).astype(np.int64)
    rare_words = tokens.distinct.take(tokens.slots[is_rare])
    stats = {
        "tokens": tokens.lengths,
        "known": tokens.lengths - rare_lengths,
        "log_counts": tokens.sum_by_text(log_counts[tokens.slots]),
        "log_classes": tokens.sum_by_text(log_probs_per_count) / np.log(10),
        "rare": pa.ListArray.from_arrays(offsets(rare_lengths), rare_words),
    }
    return pa.record_batch(stats).to_struct_array()
