"""Build shingle sets and their prefixes for prefix filtering, with frequent shingles ordered last.

A shingle is represented by a 64-bit hash of its words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from rosterlake.llm.texts import TokenizedTexts, offsets, splitmix64_mix

# Each shingle in a set flips one bit of these columns, so the Hamming distance of two bitmaps is a
# lower bound on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020).
BITMAP_COLUMNS = [f"bits_{i}" for i in range(4)]
SIGNATURE_SCHEMA = "size long, content binary, prefix_digest binary, prefix array<long>"
SIGNATURE_SCHEMA += "".join(f", {column} long" for column in BITMAP_COLUMNS)

# Extend the standard prefix length, and hence the required overlap, by this many shingles. This
# prunes the many pairs that share only one boilerplate phrase.
SPARE = 3

_SAMPLING_MODULUS = np.uint64(16)


@dataclass(frozen=True)
class ShingleOrder:
    """A total order on shingles. Those in the sorted `common` array come last, ranked by `levels`."""

    common: np.ndarray
    levels: np.ndarray

    def first(self, shingles: np.ndarray, count: int) -> np.ndarray:
        if not len(self.common):
            return shingles[:count]
        indices = np.searchsorted(self.common[:-1], shingles)
        levels = np.where(self.common[indices] == shingles, self.levels[indices], 0)
        return shingles[np.argsort(levels, kind="stable")[:count]]


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct `width`-word shingles. A shorter text is one shingle."""
    words = TokenizedTexts.of(texts, fold_case=True)
    hashes = words.hashes()[words.slots]
    remaining_words = np.repeat(words.lengths, words.lengths) - words.positions()
    shingles = np.zeros_like(hashes)
    for shift in range(width):
        shingles = splitmix64_mix(
            shingles + np.roll(hashes, -shift) * (remaining_words > shift)
        )
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    for start, count in zip(offsets(words.lengths).tolist(), counts.tolist()):
        sorted_shingles = np.sort(shingles[start : start + count].view(np.int64))
        yield np.concatenate(
            [
                sorted_shingles[:1],
                sorted_shingles[1:][sorted_shingles[1:] != sorted_shingles[:-1]],
            ]
        )


def whole_sets(texts: pa.Array, width: int) -> pa.Array:
    return _to_list_array(list(iter_shingle_sets(texts, width)))


def drawn_shingles(texts: pa.Array, width: int) -> pa.Array:
    """Sample about 1/16 of each text's shingles, independently for different texts."""
    samples = []
    for shingles in iter_shingle_sets(texts, width):
        sampling_hashes = splitmix64_mix((shingles + shingles.sum()).view(np.uint64))
        samples.append(shingles[sampling_hashes % _SAMPLING_MODULUS == 0])
    return _to_list_array(samples)


def signatures(
    texts: pa.Array, width: int, threshold: Fraction, order: ShingleOrder
) -> pa.Array:
    """Return a `SIGNATURE_SCHEMA` struct per text. Sets meeting `threshold` overlap in prefix."""
    shingle_sets = list(iter_shingle_sets(texts, width))
    prefixes = [
        order.first(
            shingles, len(shingles) - math.ceil(threshold * len(shingles)) + 1 + SPARE
        )
        for shingles in shingle_sets
    ]
    fields = {
        "size": pa.array(map(len, shingle_sets), pa.int64()),
        "content": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "prefix_digest": pa.array(map(xxhash.xxh3_128_digest, prefixes), pa.binary()),
        "prefix": _to_list_array(prefixes),
    }
    bitmaps = np.stack([*map(_build_bitmap, shingle_sets)], axis=1)
    return pa.record_batch(
        fields | dict(zip(BITMAP_COLUMNS, bitmaps))
    ).to_struct_array()


def _build_bitmap(shingles: np.ndarray) -> np.ndarray:
    num_bits = 64 * len(BITMAP_COLUMNS)
    return np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
        np.int64
    )


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        offsets([*map(len, arrays)]), np.concatenate(arrays)
    )
