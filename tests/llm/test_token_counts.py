import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from rosterlake.llm.queries import resolve_tokenizer_file
from rosterlake.llm.token_counts import (
    TokenCounter,
    UnigramVocabulary,
    with_token_counts,
)
from tests.helpers import bag
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, make_texts_df


def reference_token_count(vocabulary: UnigramVocabulary):
    """Return a token counter that tokenizes the full text with the `tokenizers` library."""
    max_score = max(vocabulary.scores.values())
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    pieces = [
        *((piece, max_score) for piece in special_tokens),
        *vocabulary.scores.items(),
    ]
    model = Unigram(pieces, 0, vocabulary.byte_fallback)
    return lambda text: len(model.tokenize(vocabulary.normalize(text or "")))


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=3),
        st.sampled_from([-1.0, -2.0, -3.0]),
        min_size=1,
    ),
    st.booleans(),
    st.text("aab  é", max_size=24),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, byte_fallback, text
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert TokenCounter(vocabulary).count(text) == reference_token_count(vocabulary)(
        text
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"▁": -1.0, "a": -1.0, "bcd": -1.0, "▁abc": -2.0, "d": -1.0}
    assert TokenCounter(UnigramVocabulary(scores)).count("abcd") == 3


def test_edge_case_and_long_texts_with_real_vocabulary():
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_file("piece_bpe_32k.model")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(1), 30_000, "fr"),
        "ab" * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "x")]
    result_df = with_token_counts(make_texts_df(rows), vocabulary)
    count_tokens = reference_token_count(vocabulary)
    assert result_df.columns == [*make_texts_df([]).columns, "n_tokens"]
    assert bag(result_df.select("doc_id", "n_tokens")) == bag(
        (doc_id, count_tokens(text)) for doc_id, text in rows
    )


def test_accepts_empty_input_and_rejects_empty_vocabulary():
    assert (
        with_token_counts(make_texts_df([]), UnigramVocabulary({"a": -1.0})).collect()
        == []
    )
    with pytest.raises(ValueError, match="no pieces"):
        with_token_counts(make_texts_df([]), UnigramVocabulary({}))
