import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rosterlake.llm.language_model import score_texts, train_language_model
from rosterlake.llm.log_bilinear import SMOOTHING, tokenize_texts
from tests.helpers import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, make_texts_df, word, tokenize_words


def generate_markov_text(rng, length):
    """Generate Markov chain text in which each common word is usually followed by its successor."""
    words, state = [], 0
    for _ in range(length):
        state = (state + 1) % 20 if rng.random() < 0.9 else rng.randrange(20)
        words.append(f"W{state}" if rng.random() < 0.9 else word(rng))
    return " ".join(words)


_RNG = random.Random(1)
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    *(generate_markov_text(_RNG, 200) for _ in range(600)),
]


@pytest.fixture(scope="module")
def model():
    return train_language_model(
        make_texts_df(enumerate(TRAINING_TEXTS)), classes=48, lexicon_words=100
    )


def test_counts_and_base_scores_are_exact_when_vocabulary_exceeds_lexicon(model):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*tokenize_words(text), None]
    )
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    assert len(model.network.lexicon.words) <= 100 < len(counts)

    texts = [
        *EDGE_CASE_TEXTS,
        generate_markov_text(random.Random(2), 100_000),
        "never seen",
        TRAINING_TEXTS[-1],
    ]
    rows = [*enumerate(texts), (None, "no id"), (len(texts) - 1, texts[-1])]
    scored_rows = score_texts(make_texts_df(rows), model).collect()
    assert bag((row.doc_id,) for row in scored_rows) == bag(
        (doc_id,) for doc_id, _ in rows
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in scored_rows:
        frequencies = [
            counts[token] for token in [*tokenize_words(dict(rows)[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in frequencies)
        )
        assert -math.inf < row.score < 0


def test_model_learns_word_order(model):
    rng = random.Random(3)
    text = generate_markov_text(rng, 2000)
    shuffled_text = " ".join(rng.sample(text.split(), 2000))
    df = make_texts_df(enumerate([text, shuffled_text]))
    ordered, shuffled = sorted(score_texts(df, model).collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score - 0.3 * ordered.n_tokens


def test_score_is_log_likelihood_of_normalized_token_probabilities(model):
    network, text = model.network, TRAINING_TEXTS[-1]
    lexicon = network.lexicon
    tokens = tokenize_texts(pa.array([text]))
    token_contexts, _ = network.examples(tokens, lexicon.ranks(tokens.distinct))
    all_classes = np.arange(len(lexicon.masses))
    counts = model.counts.toArrow()
    words = counts["word"].combine_chunks()
    classes = lexicon.classes(words, lexicon.ranks(words))
    word_to_index = {
        vocab_word: index for index, vocab_word in enumerate(words.to_pylist())
    }

    expected_score = 0
    for context, token in zip(token_contexts.T, [*tokenize_words(text), ""]):
        contexts = context[:, None].repeat(len(all_classes), axis=1)
        prob_per_count = (
            np.exp(network.log_probabilities(contexts, all_classes)) / lexicon.masses
        )
        known_probs = prob_per_count[classes] * (counts["count"].to_numpy() + SMOOTHING)
        unknown_probs = prob_per_count[lexicon.class_words :] * SMOOTHING
        assert known_probs.sum() + unknown_probs.sum() == pytest.approx(1, abs=1e-5)
        expected_score += math.log10(known_probs[word_to_index[token]])
    assert score_texts(
        make_texts_df([(1, text)]), model
    ).first().score == pytest.approx(expected_score)


def test_handles_empty_training_and_scoring_inputs():
    model = train_language_model(make_texts_df([]))
    (scored_row,) = score_texts(make_texts_df([(1, "two words")]), model).collect()
    assert tuple(scored_row) == pytest.approx((1, 3, 0, 0, 0), abs=1e-9)
    assert score_texts(make_texts_df([]), model).isEmpty()
