"""HyperMinHash sketches of word shingle sets.

A sketch partitions hashes into buckets and stores each bucket's minimum hash as a 16-bit
floating-point number: its leading zero count and the bits that follow its first set bit. See Yu and
Weber, "HyperMinHash: MinHash in LogLog space" (2017).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    segment_ids,
    segment_sums,
)
from tillroll.llm.words import (
    mix64,
    row_hashes,
    split_words,
    window_hashes,
    window_starts,
)

NUM_BUCKETS = 256
_VALUE_BITS = 56
_MANTISSA_BITS = 10

# Maximum probability that a pair at the similarity threshold shares no LSH band.
_FALSE_NEGATIVE_RATE = 1e-6

# A pair is verified unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of several texts, concatenated into one flat array."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class Sketches:
    """One row of registers per set, plus each set's cardinality. Empty buckets have register 0."""

    registers: np.ndarray
    sizes: np.ndarray

    def __getitem__(self, rows) -> "Sketches":
        return Sketches(self.registers[rows], self.sizes[rows])


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> ShingleSets:
    """Build the set of lower-cased word shingles for each text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it is empty.
    """
    words = split_words(texts, lower=True)
    word_hashes = words.hashes()
    word_counts = words.counts
    bounds = lengths_to_bounds(
        np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    )
    shingles = np.empty(bounds[-1], np.uint64)
    is_full_size = np.repeat(word_counts >= shingle_size, np.diff(bounds))
    shingles[is_full_size] = window_hashes(word_hashes, shingle_size)[
        window_starts(words.bounds, shingle_size)
    ]
    for count in np.unique(
        word_counts[(word_counts > 0) & (word_counts < shingle_size)]
    ):
        short_rows = np.flatnonzero(word_counts == count)
        columns = (
            word_hashes[words.bounds[short_rows] + offset] for offset in range(count)
        )
        shingles[bounds[short_rows]] = row_hashes(*columns)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_distinct = run_start_mask(shingles)
    is_distinct[bounds[:-1][word_counts > 0]] = True
    return ShingleSets(
        shingles[is_distinct],
        lengths_to_bounds(segment_sums(is_distinct, bounds, np.int64)),
    )


def set_digests(sets: ShingleSets) -> np.ndarray:
    """Return a 128-bit digest of each set. Equal sets have equal digests."""
    return np.column_stack(
        [segment_sums(h, sets.bounds) for h in (sets.hashes, mix64(sets.hashes))]
    )


def build_sketches(sets: ShingleSets) -> Sketches:
    """Build a HyperMinHash sketch of each set."""
    empty_sentinel = 2**_VALUE_BITS
    buckets = (sets.hashes >> np.uint64(_VALUE_BITS)).view(np.int64)
    min_hashes = np.full(len(sets.sizes) * NUM_BUCKETS, empty_sentinel)
    values = sets.hashes.view(np.int64) & (empty_sentinel - 1)
    np.minimum.at(min_hashes, segment_ids(sets.sizes) * NUM_BUCKETS + buckets, values)
    fraction, exponent = np.frexp(min_hashes)
    mantissa = (fraction * 2 ** (_MANTISSA_BITS + 1)).astype(
        np.int32
    ) % 2**_MANTISSA_BITS
    leading_zeros = _VALUE_BITS - exponent
    registers = np.where(
        min_hashes == empty_sentinel,
        0,
        (leading_zeros + 1) << _MANTISSA_BITS | mantissa,
    )
    return Sketches(registers.astype("<u2").reshape(-1, NUM_BUCKETS), sets.sizes)


def choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the band count and the largest band width that meet the target false negative rate."""
    for band_width in range(16, 0, -1):
        match_probability = min(threshold**band_width, 1 - _FALSE_NEGATIVE_RATE)
        num_bands = math.ceil(
            math.log(_FALSE_NEGATIVE_RATE) / math.log1p(-match_probability)
        )
        if num_bands * band_width <= NUM_BUCKETS:
            return num_bands, band_width
    raise ValueError(
        f"a threshold of {threshold} is too low for {NUM_BUCKETS} registers"
    )


def band_hashes(registers: np.ndarray, num_bands: int, band_width: int) -> np.ndarray:
    """Hash each LSH band of each sketch. The sketched sets must be non-empty.

    Sketches are densified first: an empty bucket copies the first non-empty register in its own
    fixed probe order, so registers match about as often for small sets as for large ones.
    """
    bucket_ids = np.arange(NUM_BUCKETS)
    probe_order = row_hashes(bucket_ids[:, None], bucket_ids[None, :]).argsort(axis=1)
    dense = registers.astype(np.int64) * NUM_BUCKETS + bucket_ids
    row, bucket = np.nonzero(registers[:, : num_bands * band_width] == 0)
    for attempt in range(NUM_BUCKETS):
        source_bucket = probe_order[bucket, attempt]
        filled = registers[row, source_bucket] != 0
        dense[row[filled], bucket[filled]] = dense[row[filled], source_bucket[filled]]
        row, bucket = row[~filled], bucket[~filled]
        if not len(row):
            break
    bands = dense[:, : num_bands * band_width].reshape(
        len(dense), num_bands, band_width
    )
    return row_hashes(np.arange(num_bands), *np.moveaxis(bands, 2, 0))


def estimate_jaccard(left: Sketches, right: Sketches) -> tuple[np.ndarray, np.ndarray]:
    """Return row-wise Jaccard estimates and the number of buckets each is based on.

    Different hashes can round to the same register, so the expected number of chance collisions
    for sets of these sizes is subtracted.
    """
    matches = np.count_nonzero(
        (left.registers == right.registers) & (left.registers != 0), -1
    )
    used_buckets = np.maximum(np.count_nonzero(left.registers | right.registers, -1), 1)
    return (
        matches - expected_collisions(left.sizes, right.sizes)
    ) / used_buckets, used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers in the sketches of disjoint sets."""
    joint_probabilities = _leading_zero_probabilities(
        left_sizes
    ) * _leading_zero_probabilities(right_sizes)
    return NUM_BUCKETS * joint_probabilities.sum(axis=-1) / 2**_MANTISSA_BITS


def may_reach_threshold(
    left: Sketches, right: Sketches, threshold: float
) -> np.ndarray:
    """Return a mask of the pairs whose sizes and sketches allow a similarity of ``threshold``."""
    smaller = np.minimum(left.sizes, right.sizes)
    larger = np.maximum(left.sizes, right.sizes)
    similarity, used_buckets = estimate_jaccard(left, right)
    margin = (
        _STANDARD_ERRORS * np.sqrt(threshold * (1 - threshold) / used_buckets)
        + 1 / used_buckets
    )
    return (smaller + 1 > threshold * larger) & (similarity >= threshold - margin)


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading zero count for a bucket's minimum hash."""
    upper_bounds = 0.5 ** np.arange(32) / NUM_BUCKETS
    return np.diff(np.exp(np.multiply.outer(sizes, np.log1p(-upper_bounds))), axis=-1)
