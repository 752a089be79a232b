"""NumPy implementation of a class-factored log-bilinear language model (Mnih and Teh, 2012).

The predicted vector is a position-weighted sum of the preceding tokens' embeddings. A class's logit
is its log prior plus the dot product of its output embedding with that vector. The most frequent
words each have their own class, and the rest are grouped by prefix (stem). A word's probability
within its class comes from the corpus counts, so an exact softmax over a few hundred classes
normalises the model over a vocabulary of any size.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterlake.llm.texts import TokenizedTexts

# Words are never empty, so the empty string is a safe end-of-text sentinel.
END_TOKEN = ""
STEM_LENGTH = 2
SMOOTHING = 0.1

_TRAINING_BATCH_SIZE = 4096
_SCORING_BATCH_SIZE = 256
_NOISE_SAMPLES = 16


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split each text into lowercased words and append `END_TOKEN`."""
    words = TokenizedTexts.of(texts, fold_case=True)
    vocab = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    token_ids = np.insert(words.slots, np.cumsum(words.lengths), len(words.distinct))
    return TokenizedTexts(vocab, token_ids, words.lengths + 1)


@dataclass(frozen=True)
class Lexicon:
    """A bounded subset of the vocabulary, held in memory by every task.

    `words` and `counts` are sorted by descending frequency. The classes are the top `class_words`
    words, then the `stems`, then a catch-all; `masses` holds each class's smoothed count. The top
    `context_words` words have their own context embedding; the rest use their class's embedding.
    """

    words: pa.Array
    counts: np.ndarray
    class_words: int
    context_words: int
    stems: pa.Array
    masses: np.ndarray

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if not found."""
        return pc.index_in(words, self.words).fill_null(len(self.words)).to_numpy()

    def classes(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        stem_classes = self.class_words + lookup_stem_indices(words, self.stems)
        return np.where(ranks < self.class_words, ranks, stem_classes)


def lookup_stem_indices(words: pa.Array, stems: pa.Array) -> np.ndarray:
    """Return the index of each word's prefix in `stems`, or `len(stems)` if not found."""
    prefixes = pc.utf8_slice_codeunits(words, 0, STEM_LENGTH)
    return pc.index_in(prefixes, stems).fill_null(len(stems)).to_numpy()


@dataclass(frozen=True)
class LogBilinearNetwork:
    """A network that stores all parameters in `weights`, so Spark can average them row by row.

    Row layout: one output embedding per class, weights for each of the `context` positions, a bias,
    then context embeddings for the start-of-text token, each class and each context word.
    """

    lexicon: Lexicon
    context: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, lexicon: Lexicon, context_size: int, embedding_dim: int, seed: int
    ) -> LogBilinearNetwork:
        """Initialise a network with zero output embeddings, equivalent to the unigram model."""
        num_classes = len(lexicon.masses)
        num_rows = 2 * num_classes + context_size + 2 + lexicon.context_words
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, (num_rows, embedding_dim))
            .astype(np.float32)
        )
        weights[:num_classes] = 0
        weights[num_classes : num_classes + context_size] = 1
        return cls(lexicon, context_size, weights)

    def examples(
        self, tokens: TokenizedTexts, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `weights` row index per context position and token, and each token's class."""
        lexicon = self.lexicon
        classes = lexicon.classes(tokens.distinct, ranks)
        start_token_row = len(lexicon.masses) + self.context + 1
        embedding_ids = np.where(
            ranks < lexicon.context_words, len(lexicon.masses) + ranks, classes
        )
        rows = (start_token_row + 1 + embedding_ids).astype(np.int32)[tokens.slots]
        positions = tokens.positions()
        contexts = [
            np.where(positions >= lag, np.roll(rows, lag), start_token_row)
            for lag in range(1, self.context + 1)
        ]
        return np.stack(contexts), classes[tokens.slots]

    def log_probabilities(
        self, contexts: np.ndarray, classes: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each class given its context.

        The logits are a sum over context positions, so their exponentials factor into a product.
        One matrix multiplication precomputes the factor for every embedding at every position. Each
        batch then multiplies its factors and sums over classes to get the softmax denominators.
        """
        outputs, position_weights, bias = self._layers(self.weights)
        logits = (self.weights * position_weights[:, None]) @ outputs.T
        logits[0] += outputs @ bias + np.log(self._prior())
        logits -= logits.max(axis=2, keepdims=True)
        factors = np.exp(logits)
        ones = np.ones(len(outputs), np.float32)
        denominators = np.empty(len(classes))
        for start in range(0, len(classes), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            batch_factors = (
                pos_factors.take(rows, axis=0)
                for pos_factors, rows in zip(factors, contexts[:, batch])
            )
            denominators[batch] = reduce(operator.imul, batch_factors) @ ones
        return sum(
            pos_logits[rows, classes] for pos_logits, rows in zip(logits, contexts)
        ) - np.log(denominators)

    def trained_on(
        self,
        examples: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rate: float,
        passes: int,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run AdaGrad on a copy of the weights and return it with the per-row update counts."""
        weights = self.weights.copy()
        squared_grad_sums = np.full_like(weights, 100)
        update_counts = np.zeros(len(weights), np.int64)
        for contexts, classes in examples:
            for _ in range(passes):
                order = rng.permutation(len(classes))
                for batch in np.array_split(
                    order, -(-len(order) // _TRAINING_BATCH_SIZE)
                ):
                    batch_contexts = contexts.take(batch, axis=1)
                    rows, grads = self._gradient(
                        weights, batch_contexts, classes[batch], rng
                    )
                    squared_grad_sums[rows] = updated_sums = (
                        squared_grad_sums.take(rows, axis=0) + grads**2
                    )
                    weights[rows] = weights.take(
                        rows, axis=0
                    ) - learning_rate * grads / np.sqrt(updated_sums)
                    update_counts[rows] += 1
        return weights, update_counts

    def _gradient(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        classes: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight row indices a batch uses and their noise-contrastive loss gradients.

        Noise is sampled from the prior, so the prior cancels out of the logits. The whole batch
        shares one set of noise samples, stratified over the prior to reduce variance.
        """
        outputs, position_weights, _ = self._layers(weights)
        predicted, inputs = self._predict(weights, contexts)
        quantiles = (
            np.arange(_NOISE_SAMPLES) + rng.random(_NOISE_SAMPLES)
        ) / _NOISE_SAMPLES
        noise_classes = np.searchsorted(np.cumsum(self._prior())[:-1], quantiles)

        def compute_data_probability(logits: np.ndarray) -> np.ndarray:
            return 0.5 + 0.5 * np.tanh(
                0.5 * (logits - np.float32(np.log(_NOISE_SAMPLES)))
            )

        targets = outputs.take(classes, axis=0)
        data_error = (
            compute_data_probability(np.einsum("td,td->t", predicted, targets))[:, None]
            - 1
        )
        noise_error = compute_data_probability(predicted @ outputs[noise_classes].T)
        predicted_grad = data_error * targets + noise_error @ outputs[noise_classes]
        grad_terms = [
            (classes, data_error * predicted),
            (noise_classes, noise_error.T @ predicted),
            (
                len(outputs) + np.arange(self.context),
                np.einsum("ptd,td->pd", inputs, predicted_grad),
            ),
            ([len(outputs) + self.context], predicted_grad.sum(axis=0, keepdims=True)),
            *[
                (rows, predicted_grad * scale)
                for rows, scale in zip(contexts, position_weights)
            ],
        ]
        rows, grads = map(np.concatenate, zip(*grad_terms))
        active_rows = np.flatnonzero(np.bincount(rows))
        grad_sums = [np.bincount(rows, dim_grads)[active_rows] for dim_grads in grads.T]
        return active_rows, np.stack(grad_sums, axis=1, dtype=np.float32)

    def _predict(
        self, weights: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, position_weights, bias = self._layers(weights)
        inputs = weights.take(contexts, axis=0)
        return bias + (inputs * position_weights[:, None]).sum(axis=0), inputs

    def _layers(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        num_classes = len(self.lexicon.masses)
        bias_row = num_classes + self.context
        return weights[:num_classes], weights[num_classes:bias_row], weights[bias_row]

    def _prior(self) -> np.ndarray:
        return self.lexicon.masses / self.lexicon.masses.sum()
