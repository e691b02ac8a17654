"""Vectorized whitespace tokenization, and hashing of words and sliding windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm.arrays import to_binary_array, flatten_bytes, concat_ranges

_SPACE = 0x20
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15

# Words longer than this are hashed individually instead of in vectorized eight-byte chunks.
_LONG_WORD_BYTES = 48


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized on ASCII whitespace (space and 0x09 to 0x0D).

    Attributes:
        data: The concatenated bytes of the texts, each padded with spaces.
        edges: The interleaved start and end offsets of each word in ``data``.
        bounds: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return self.edges[0::2]

    @property
    def ends(self) -> np.ndarray:
        return self.edges[1::2]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        return to_binary_array(self.data, np.append(self.edges, len(self.data))).take(
            2 * indices
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        chunks = sliding_int64_view(self.data)
        starts = self.starts
        lengths = self.ends - self.starts
        seeds = lengths.view(np.uint64) * np.uint64(_GOLDEN_RATIO)
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)] ^ seeds)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                chunks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[starts[i] : self.ends[i]].data
            )
        return hashes


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split each text into words, optionally lowercasing ASCII letters first."""
    return split_words_from_bytes(*flatten_bytes(texts), lower)


def split_words_from_bytes(
    data: np.ndarray, bounds: np.ndarray, lower: bool = False
) -> Words:
    """Like ``split_words``, but for texts concatenated into a single byte array."""
    data = np.insert(data, np.append(bounds, [bounds[-1]] * 8), _SPACE)
    if lower:
        data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
    is_whitespace = (data == _SPACE) | (data - np.uint8(0x09) < 5)
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    return Words(
        data, edges, np.searchsorted(edges[0::2], bounds + np.arange(len(bounds)))
    )


def sliding_int64_view(data: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Return a strided view that reads a 64-bit integer at every byte offset."""
    return np.ndarray(len(data) - 7, dtype, data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixer, to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def row_hashes(*columns: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of the given integer columns."""
    hashes = np.uint64(_GOLDEN_RATIO)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def window_hashes(hashes: np.ndarray, length: int, width: int = 1) -> np.ndarray:
    """Hash all sliding windows of size ``length``, given the hashes of those of size ``width``.

    Each step combines the hashes of two smaller windows, at most doubling the window size.
    """
    while width < length:
        step = min(width, length - width)
        multiplier = np.uint64(xxhash.xxh3_64_intdigest(b"", seed=width) | 3)
        hashes = hashes[:-step] * multiplier + hashes[step:]
        width += step
    return mix64(hashes)


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start index of each window of size ``length`` that fits within a single text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))


def sliding_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``length`` hashes.

    The choice depends only on the window's content, so identical windows select the same offset.
    """
    index_mask = np.uint64(2**32 - 1)
    minima = (hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)).view(
        np.int64
    )
    width = 1
    while width < length:
        step = min(width, length - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    return minima & int(index_mask)
