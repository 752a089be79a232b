"""Count the tokens of a unigram tokenizer without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a word. The Viterbi recursion over these
matches tracks only the best score and its token count, so there is no lattice to backtrack.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from rosterlake.llm.texts import as_strings

SPACE = "▁"

# Subtracted from the lowest piece score to get the score of an unknown character.
_UNKNOWN_PENALTY = 10.0
# Limits for the per-task LRU cache of token counts by word.
_WORD_CACHE_SIZE = 400_000
_MAX_CACHED_WORD_LENGTH = 40


def mark_spaces(text: str) -> str:
    """Apply default normalisation: replace spaces with `SPACE`, and prepend one if non-empty."""
    return text and SPACE + text.replace(" ", SPACE)


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces and their `scores`, matched against text after applying `normalize`.

    With `byte_fallback`, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Otherwise, consecutive out-of-vocabulary characters count as a single unknown token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(cls, path: str) -> UnigramVocabulary:
        """Load the non-special pieces, scores and normalisation from a SentencePiece model file."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        return cls(scores, any(map(model.is_byte, piece_ids)), model.normalize)


def with_token_counts(
    documents: DataFrame, vocabulary: UnigramVocabulary, text: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text's best segmentation (0 if null or empty).

    Preserves all rows and columns, but overwrites an existing `n_tokens`. Requires no shuffle.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary)
        for texts in batches:
            yield pa.array(map(counter.count, as_strings(texts)), pa.int64())

    return documents.withColumn(
        "n_tokens", count_tokens.asNondeterministic()(col(text).cast("string"))
    )


class TokenCounter:
    def __init__(self, vocabulary: UnigramVocabulary):
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._remembered = lru_cache(_WORD_CACHE_SIZE)(self._viterbi)
        # Count words independently unless a piece or unknown token can span a word boundary.
        can_split = SPACE in vocabulary.scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in vocabulary.scores
        )
        self._words = re.compile(
            f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+" if can_split else "(?s).+"
        )

    def count(self, text: str) -> int:
        words = self._words.findall(self._vocabulary.normalize(text))
        if max(map(len, words), default=0) <= _MAX_CACHED_WORD_LENGTH:
            return sum(map(self._remembered, words))
        return sum(
            (
                self._remembered(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else self._viterbi(word)
            )
            for word in words
        )

    def _viterbi(self, word: str) -> int:
        """Return the token count of the best segmentation, breaking ties as the tokenizer does.

        A later path wins only with a strictly higher score. At each end position, candidates are
        tried in the tokenizer's order: longest piece first and the unknown character last.
        """
        known_pieces = self._vocabulary.scores
        byte_fallback = self._vocabulary.byte_fallback
        scores = [0.0]
        counts = [0]
        prev_is_unknown = False
        matches = self._pieces.iter(word)
        match = next(matches, None)
        for position, char in enumerate(word):
            best_score, count = -math.inf, 0
            while match and match[0] == position:
                length, score = match[1]
                score += scores[-length]
                if score > best_score:
                    best_score, count = score, counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                char not in known_pieces
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                added_tokens = (
                    len(char.encode()) if byte_fallback else int(not prev_is_unknown)
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + added_tokens
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]
