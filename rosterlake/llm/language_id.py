"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs) over hashed character
n-grams. A second-stage SVM is trained on only two related languages, so it learns the features
that distinguish them rather than those common to their family.
"""

from __future__ import annotations

import itertools
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rosterlake.llm.texts import as_strings, code_points, offsets, apply_text_udf
from rosterlake.operators.joins import prepare_for_skew_join

UNDETERMINED = "und"

# Related languages by ISO 639-1 code. An unlisted language is treated as its own family.
FAMILIES = {
    "Arabic script": "ar fa ps ur",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Germanic": "af da de en fy is lb nb nl nn no sv",
    "Han script": "ja zh",
    "Indo-Aryan": "bn gu hi mr ne pa",
    "Malayo-Polynesian": "id jv ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tr tt uz",
    "Uralic": "et fi hu",
}

_FEATURE_BITS = 12
# An odd hash multiplier for each n-gram length from one to three.
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_WINDOW_CHARACTERS = 1 << 18
_SVM_PENALTY = 10.0
_EPOCHS = 10
# Sigmoid slope chosen so that a text on the SVM margin gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class _OneVsOneClassifier:
    """One linear SVM per pair of `classes`; a positive margin predicts the first of the pair."""

    classes: np.ndarray
    machines: np.ndarray

    @classmethod
    def fit(
        cls, features: list[np.ndarray], labels: np.ndarray, indices: np.ndarray
    ) -> _OneVsOneClassifier:
        classes = np.unique(labels[indices])
        svm_weights = []
        for first, second in itertools.combinations(classes, 2):
            pair_indices = indices[
                (labels[indices] == first) | (labels[indices] == second)
            ]
            svm_weights.append(
                _fit_linear_svm(
                    features,
                    pair_indices,
                    np.where(labels[pair_indices] == first, 1, -1),
                )
            )
        return cls(
            classes, np.array(svm_weights, np.float32).reshape(-1, 1 << _FEATURE_BITS)
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most votes for each row, and its lowest pairwise confidence.

        Ties are broken by that confidence (highest first), then by class order.
        """
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        first, second = np.triu_indices(len(self.classes), 1)
        margins[:, first, second] = features @ self.machines.T
        margins[:, second, first] = -margins[:, first, second]
        confidence = 0.5 + 0.5 * np.tanh(_CONFIDENCE_SLOPE / 2 * margins.min(axis=2))
        best_indices = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return (
            self.classes[best_indices],
            confidence[np.arange(len(features)), best_indices],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    families: _OneVsOneClassifier
    languages: Mapping[str, _OneVsOneClassifier]

    def identify(self, texts: pa.Array) -> pa.Array:
        features, has_letters = _extract_features(texts)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            families, confidence = self.families.decide(features)
            for family, classifier in self.languages.items():
                indices = np.flatnonzero(has_letters & (families == family))
                predictions[indices], scores[indices] = classifier.decide(
                    features[indices]
                )
            scores *= confidence
        fields = {"code": pa.array(predictions, pa.string()), "score": scores}
        return pa.record_batch(fields).to_struct_array()


def train_language_identifier(
    documents: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    families: Mapping[str, str] = FAMILIES,
    sample_rows: int = 6000,
    seed: int = 0,
) -> LanguageIdentifier:
    """Fit the classifiers on a label-balanced sample of at most `sample_rows` full texts.

    Rows are sampled by a seeded hash of their key. Rows with a null label or no letters are
    ignored. If no rows remain, the identifier predicts `UNDETERMINED` for every text.
    """
    labelled_df = documents.select(
        xxhash64(key_col, lit(seed)).alias("lot"),
        col(label_col).cast("string").alias("label"),
        col(text_col).alias("text"),
    ).filter(col("label").isNotNull())
    # Approximate each row's rank within its label: the hash scaled to [0, 1] times the label count.
    approx_rank = (col("lot") / 2.0**64 + 0.5) * col("count")
    sampled_keys_df = (
        labelled_df.join(
            prepare_for_skew_join(labelled_df.groupBy("label").count()), "label"
        )
        .orderBy(approx_rank, "label")
        .limit(sample_rows)
        .select("lot", "label")
    )
    sample = (
        labelled_df.join(broadcast(sampled_keys_df), ["lot", "label"], "left_semi")
        .select(
            "lot",
            "label",
            apply_text_udf(_serialize_features, "binary", "text").alias("features"),
        )
        .groupBy("lot", "label")
        .agg(F.max("features").alias("features"))
        .dropna()
        .toArrow()
    )
    order = np.argsort(sample["lot"].to_numpy(), kind="stable")
    features = [
        np.frombuffer(serialized.as_buffer(), np.float16)
        for serialized in sample["features"]
    ]

    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages = sample["label"].to_numpy()
    family_labels = np.array(
        [family_by_code.get(code, code) for code in languages], object
    )
    return LanguageIdentifier(
        _OneVsOneClassifier.fit(features, family_labels, order),
        {
            name: _OneVsOneClassifier.fit(
                features, languages, order[family_labels[order] == name]
            )
            for name in {*family_labels}
        },
    )


def with_language(
    documents: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add a `language` struct with the `code` predicted from the full text and a 0-1 `score`.

    Null texts and texts without letters get `UNDETERMINED` with a score of 0. All rows and columns
    are preserved, except that an existing `language` column is replaced. Requires no shuffle.
    """
    return documents.withColumn("language", _predict_language(identifier, text_col))


def filter_by_language_score(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    threshold: float = 0.3,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, whose text has letters and a language score above `threshold`.

    A confidence of 0.5 at both stages scores 0.25, so the default rejects only very ambiguous texts.
    """
    return documents.filter(
        _predict_language(identifier, text_col)["score"] > threshold
    )


def _predict_language(identifier: LanguageIdentifier, text_col: str) -> Column:
    return apply_text_udf(identifier.identify, "code string, score double", text_col)


def _fit_linear_svm(
    features: list[np.ndarray], indices: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = np.zeros(len(indices))
    ridge = 0.5 / _SVM_PENALTY
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(indices)):
            feature_vector = features[indices[i]].astype(np.float32)
            gradient = labels[i] * (feature_vector @ weights) - 1 + ridge * duals[i]
            step = max(-duals[i], -gradient / (1 + ridge))
            if step:
                duals[i] += step
                weights += np.float32(step * labels[i]) * feature_vector
    return weights


def _serialize_features(texts: pa.Array) -> pa.Array:
    features, has_letters = _extract_features(texts)
    return pa.array(
        map(bytes, features.astype(np.float16)), pa.binary(), mask=~has_letters
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of each text's n-gram frequencies and a mask of texts with letters.

    Texts are lowercased, and all characters except letters and combining marks map to one blank.
    """
    padding = " " * (len(_MULTIPLIERS) - 1)
    padded = [padding + text + padding for text in as_strings(texts)]
    joined = "".join(padded) + padding
    bounds = offsets([*map(len, padded)])
    counts = np.zeros(len(padded) << _FEATURE_BITS, np.float32)
    for start in range(0, bounds[-1], _WINDOW_CHARACTERS):
        symbols = _normalize_code_points(
            joined[start : start + _WINDOW_CHARACTERS + len(padding)]
        )
        size = len(symbols) - len(padding)
        lengths = np.diff(bounds.clip(start, start + size))
        first_row = np.flatnonzero(lengths)[0]
        row_offsets = np.repeat(
            np.arange(len(padded) - first_row) << _FEATURE_BITS, lengths[first_row:]
        )
        ngram_hashes = np.zeros(size, np.uint32)
        for shift, multiplier in enumerate(_MULTIPLIERS):
            ngram_hashes = (ngram_hashes + symbols[shift : shift + size]) * multiplier
            bucket_counts = np.bincount(
                row_offsets + (ngram_hashes >> (32 - _FEATURE_BITS))
            )
            counts[first_row << _FEATURE_BITS :][: len(bucket_counts)] += bucket_counts
    counts = counts.reshape(len(padded), -1)
    # Discard all-blank n-grams, which hash to bucket zero.
    counts[:, 0] = 0
    has_letters = np.array([any(map(str.isalpha, text)) for text in padded])
    return (
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)),
        has_letters,
    )


def _normalize_code_points(text: str) -> np.ndarray:
    codes = code_points(text).astype(np.intp)
    lookup = np.zeros(codes.max() + 1, np.uint32)
    for code in np.flatnonzero(np.bincount(codes)).tolist():
        if unicodedata.category(chr(code))[0] in "LM":
            lookup[code] = ord(chr(code).lower()[0])
    return lookup.take(codes)
