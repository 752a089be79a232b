"""Array views of a batch of texts, for use inside tasks."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 20
# Every text counts as this much longer, which bounds the rows of a run of short texts as well.
_ROW_BYTES = 1 << 10


def iter_text_chunks(texts: pa.Array, run_bytes: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of whole texts, so that the arrays derived from them stay small."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, run_bytes
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices, each of which holds at most `limit` besides its last item."""
    cuts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit)) + 1
    return itertools.starmap(slice, itertools.pairwise([0, *cuts.tolist(), len(sizes)]))


def apply_text_udf(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    text: str,
    run_bytes: int = _CHUNK_BYTES,
) -> Column:
    """A column whose values `compute` gives for one run of texts at a time."""

    @arrow_udf(returns)
    def over_runs(texts: pa.Array) -> pa.Array:
        values = pa.concat_arrays(
            [compute(texts[run]) for run in iter_text_chunks(texts, run_bytes)]
        )
        release_memory()
        return values

    # Otherwise a filter on the result is pushed down, and has every text processed twice.
    return over_runs.asNondeterministic()(col(text).cast("string"))


def release_memory() -> None:
    """A worker outlives its task, and its allocators would keep the most that it ever needed.

    Arrow's own gives back only part of that, so the worker goes on with the system's.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """One `bytes` object per text; null is empty."""
    return texts.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def as_strings(texts: pa.Array) -> list[str]:
    """One `str` per text; null is empty, and bytes that aren't UTF-8 become U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices `start, start + 1, ...` of every range, one range after the other."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser, which makes related 64-bit values look independent."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts: `slots` point into `distinct`, and text i has `lengths[i]` slots."""

    distinct: pa.Array
    slots: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, fold_case: bool) -> TokenizedTexts:
        """Split at ASCII white space, after lower-casing A-Z if asked. Null has no words."""
        texts = texts.fill_null("")
        pieces = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if fold_case else texts
        )
        filled = pc.binary_length(pieces.values).to_numpy() > 0
        coded = pieces.values.filter(filled).dictionary_encode()
        lengths = np.diff(offsets(filled)[pieces.offsets.to_numpy()])
        return cls(coded.dictionary, coded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct)), np.uint64
        )

    def owners(self) -> np.ndarray:
        """For each slot, the number of its text."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def positions(self) -> np.ndarray:
        """For each slot, the number of words before it in its text."""
        return concat_ranges(np.zeros_like(self.lengths), self.lengths)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Add up one value per slot."""
        return np.bincount(self.owners(), values, len(self.lengths)).astype(np.float64)
