"""Build word shingle sets and partition their universe into segments.

Two sets with Jaccard similarity of at least ``t`` have a symmetric difference of at most ``(1 - t) / t`` times the
smaller set's size. If the universe is hashed into more segments than that, at least one segment matches exactly (Deng,
Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyband.llm.batches import hash_words, counts_to_offsets

# Minimum ratio between the upper bounds of consecutive size bands.
BAND_RATIO = Fraction(3, 2)

# Extra segments beyond the required minimum, so that a set can skip its most frequent ones.
SPARE_SHARE, SPARE_SEGMENTS = 0.15, 2


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _dense_encode(values: np.ndarray) -> np.ndarray:
    """Dictionary-encode values into the high 32 bits, leaving the low 32 bits for the next word."""
    return (
        pa.array(values).dictionary_encode().indices.to_numpy().astype(np.uint64) << 32
    )


def shingle_sets(texts: pa.Array, width: int, exact: bool = False) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted integers; a shorter text is a single shingle.

    Texts are split on ASCII whitespace, with A-Z lowercased. Shingles are 64-bit hashes that are stable across tasks.
    With ``exact``, they are collision-free codes that are only comparable within this call.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    words = word_lists.flatten().dictionary_encode()
    codes = (
        np.arange(1, len(words.dictionary) + 1, dtype=np.uint64)
        if exact
        else hash_words(words.dictionary)
    )
    # Zero-pad each text so that no shingle crosses into the next one.
    starts = counts_to_offsets(counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[
        np.arange(len(words)) + width * np.repeat(np.arange(len(counts)), counts)
    ] = codes[words.indices.to_numpy()]
    shingles = padded
    for shift in range(1, width):
        shingles = (_dense_encode if exact else _splitmix64)(shingles[:-1]) + padded[
            shift:
        ]
    shingles = shingles if exact else _splitmix64(shingles)
    sets = []
    for start, count in zip(
        starts.tolist(), np.maximum(counts - width + 1, counts > 0).tolist()
    ):
        ordered = np.sort(shingles[start : start + count])
        sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return sets


class Segments(NamedTuple):
    """Subsets as parallel arrays: source set index (``row``), ``segment`` index and content hash (``key``)."""

    row: np.ndarray
    segment: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class SegmentScheme:
    """Partitioning scheme for sets of ``width``-word shingles at a given Jaccard ``threshold``.

    Sets are grouped into size bands, each with its own segments. A set is assigned to its own band and replicated to
    the band below if it could match a set there, so every similar pair shares a band.
    """

    width: int
    threshold: Fraction

    def are_similar(
        self, overlap: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold from the intersection and set sizes, using integer arithmetic."""
        return (
            overlap * self.threshold.denominator
            >= (left_sizes + right_sizes - overlap) * self.threshold.numerator
        )

    def _most_different(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def band_tops(self, sizes: np.ndarray, is_replica: bool) -> np.ndarray:
        """Return the upper bound of each set's band, or of the band below if ``is_replica``; 0 if not assigned there."""
        upper_bounds = [0, 8]
        while upper_bounds[-1] < sizes.max(initial=0):
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_RATIO, 1 / self.threshold))
            )
        upper_bound = np.array(upper_bounds)[
            np.maximum(np.searchsorted(upper_bounds, sizes) - is_replica, 0)
        ]
        return np.where(
            sizes * self.threshold.numerator
            <= upper_bound * self.threshold.denominator,
            upper_bound,
            0,
        )

    def allowances(self, sizes: np.ndarray, upper_bounds: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between each set and a similar set it must match in this band."""
        return self._most_different(np.minimum(sizes, upper_bounds))

    def segment_counts(self, upper_bounds: np.ndarray) -> np.ndarray:
        """Return the number of segments in each band."""
        min_count = self._most_different(upper_bounds) + 1
        return np.where(
            upper_bounds > 0,
            min_count + (min_count * SPARE_SHARE).astype(np.int64) + SPARE_SEGMENTS,
            0,
        )

    def split(
        self, sets: list[np.ndarray], upper_bounds: np.ndarray
    ) -> tuple[Segments, Segments, np.ndarray]:
        """Return each set's per-segment subsets, their single-deletion variants, and the subset sizes.

        A key is the sum of the subset's shingle hashes and a per-segment hash, so deleting a shingle takes a single
        subtraction.
        """
        counts = self.segment_counts(upper_bounds)
        offsets = counts_to_offsets(counts)
        row = np.repeat(np.arange(len(sets)), counts)
        segment = np.arange(len(row)) - offsets[row]
        assigned_sets = [
            shingles if bound else shingles[:0]
            for shingles, bound in zip(sets, upper_bounds.tolist())
        ]
        shingles = np.concatenate(assigned_sets)
        sizes = list(map(len, assigned_sets))
        subset_idx = np.repeat(offsets[:-1], sizes) + (
            (shingles >> 33).view(np.int64) * np.repeat(counts, sizes) >> 31
        )
        keys = _splitmix64((upper_bounds[row] << 32 | segment).view(np.uint64))
        hashes = _splitmix64(shingles)
        np.add.at(keys, subset_idx, hashes)
        subsets = Segments(row, segment, keys.view(np.int64))
        deletions = Segments(
            row[subset_idx],
            segment[subset_idx],
            (keys[subset_idx] - hashes).view(np.int64),
        )
        return subsets, deletions, np.bincount(subset_idx, minlength=len(keys))


def count_common_shingles(
    left: list[np.ndarray], right: list[np.ndarray], block_size: int = 2048
) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying indicator matrices."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sides = []
    for sets in (left, right):
        shingles = np.concatenate(sets)
        row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        is_shared = np.isin(shingles, shared)
        sides.append(
            (
                len(sets),
                row[is_shared],
                *np.divmod(np.searchsorted(shared, shingles[is_shared]), block_size),
            )
        )
    overlap = np.zeros((len(left), len(right)), np.int64)
    for block in range(math.ceil(len(shared) / block_size)):
        indicators = []
        for num_sets, row, blocks, column in sides:
            indicators.append(
                np.zeros((num_sets, min(block_size, len(shared))), np.float32)
            )
            indicators[-1][row[blocks == block], column[blocks == block]] = 1
        overlap += (indicators[0] @ indicators[1].T).astype(np.int64)
    return overlap
