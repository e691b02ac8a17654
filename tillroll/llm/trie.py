"""A read-only, Elias-Fano encoded trie that is queried in place from a single buffer.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets"
(2017). Each level consists of two monotone sequences: first-child pointers for the nodes of the
previous level, and word IDs offset by the last value of the preceding sibling range. A child
lookup is therefore a successor search relative to its context.
"""

from collections.abc import Sequence

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_bounds,
    run_start_mask,
    find_runs,
    radix_argsort,
)

NOT_FOUND = -1

# Number of high bits covered by each entry of the select directory.
_PAGE_BITS = 2048


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(max_value / count)`` bits per value.

    Low bits are bit-packed. High bits are unary-coded: a zero starts each bucket, followed by a one
    for each value in it. A stored directory holds the number of ones before each page of high bits,
    so loading requires no decoding and a search unpacks only the pages it needs.
    """

    def __init__(self, data: np.ndarray):
        self.count, self._bits, self._parts, num_pages = data[:32].view("<i8").tolist()
        sizes = [32, 4 * (num_pages + 1), num_pages * _PAGE_BITS // 8]
        _, directory, self._highs, lows = np.split(data, np.cumsum(sizes))
        self._directory = directory.view("<u4")
        self._lows = np.ndarray(len(lows) - 7, "<i8", lows, strides=(1,))

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Serialize a non-decreasing sequence of non-negative integers."""
        values = np.ascontiguousarray(values, "<i8")
        max_value = int(values.max(initial=0))
        low_width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
        num_buckets = (max_value >> low_width) + 1
        num_pages = -(-(len(values) + num_buckets + 2) // _PAGE_BITS)
        set_bits = (values >> low_width) + np.arange(1, len(values) + 1)
        unary = np.zeros(num_pages * _PAGE_BITS, bool)
        unary[set_bits] = True
        directory = np.searchsorted(
            set_bits, np.arange(num_pages + 1) * _PAGE_BITS
        ).astype("<u4")
        value_bytes = values.view(np.uint8).reshape(-1, 8)
        lows = np.unpackbits(value_bytes, axis=1, count=low_width, bitorder="little")
        packed = (np.packbits(bits, bitorder="little") for bits in (unary, lows))
        header = np.array([len(values), low_width, num_buckets, num_pages], "<i8")
        return b"".join([header, directory, *packed, bytes(8)])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(True, indices) - indices - 1 << self._bits | self._low(
            indices
        )

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each value's first occurrence, or ``NOT_FOUND`` if it is absent."""
        indices = self.successor(values)
        bit_pos = self._high_part(values) + indices + 1
        same_high = (
            self._highs[bit_pos >> 3] >> (bit_pos.astype(np.uint8) & 7) & 1
        ).view(bool)
        same_low = self._low(indices) == values & (2**self._bits - 1)
        return np.where(same_high & same_low, indices, NOT_FOUND)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Return the index of the first element >= each value, or ``count`` if there is none."""
        high = self._high_part(values)
        low = values & (2**self._bits - 1)
        run_starts, run_lengths = find_runs(high)
        buckets = high[run_starts] + np.array([[0], [1]])
        start, end = np.repeat(
            self._select(False, buckets) - buckets, run_lengths, axis=1
        )
        active = np.flatnonzero(start < end)
        while len(active):
            left, right = start[active], end[active]
            middle = (left + right) >> 1
            is_below = self._low(middle) < low[active]
            start[active] = left = np.where(is_below, middle + 1, left)
            end[active] = right = np.where(is_below, right, middle)
            active = active[left < right]
        return start

    def _high_part(self, values: np.ndarray) -> np.ndarray:
        return np.minimum(values >> self._bits, self._parts)

    def _select(self, select_ones: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the high-bit position for each rank: select1 if ``select_ones``, else select0."""
        page_ranks = self._directory.astype(np.int64)
        if not select_ones:
            page_ranks = np.arange(len(page_ranks)) * _PAGE_BITS - page_ranks
        page = np.searchsorted(page_ranks[1:], ranks, "right")
        skipped = np.ones(len(page_ranks) - 1, bool)
        skipped[page] = False
        selected = self._highs.reshape(len(skipped), -1)[~skipped]
        bits = np.unpackbits(
            selected if select_ones else ~selected, bitorder="little"
        ).view(bool)
        local_ranks = ranks - np.cumsum(np.diff(page_ranks) * skipped)[page]
        return np.flatnonzero(bits)[local_ranks] + np.cumsum(skipped * _PAGE_BITS)[page]

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_pos = indices * self._bits
        return self._lows[bit_pos >> 3] >> (bit_pos & 7) & (2**self._bits - 1)


class Trie:
    """A trie of fixed-length sequences of positive integers, with associated value arrays."""

    def __init__(self, buffer):
        data = np.frombuffer(buffer, np.uint8)
        depth, num_sections = data[:16].view(np.int64).tolist()
        sizes = data[16 : 16 + 8 * num_sections].view(np.int64)
        starts = 16 + 8 * num_sections + lengths_to_bounds(sizes + -sizes % 8)
        sections = [data[start : start + size] for start, size in zip(starts, sizes)]
        self._levels = [
            (EliasFano(sections[2 * level]), EliasFano(sections[2 * level + 1]))
            for level in range(depth)
        ]
        self.values = sections[2 * depth :]

    @staticmethod
    def encode(columns: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> bytes:
        """Serialize distinct, sorted rows as a trie. Each level's nodes are numbered in order."""
        sections, parents = [], np.zeros(1, np.int64)
        for level in range(1, len(columns) + 1):
            nodes = np.flatnonzero(run_start_mask(*columns[:level]))
            pointers = np.append(np.searchsorted(nodes, parents), len(nodes))
            words = columns[level - 1][nodes]
            child_counts = np.diff(pointers)
            last_words = np.append(0, words)[pointers[1:]] * (child_counts > 0)
            offset_words = words + np.repeat(
                lengths_to_bounds(last_words)[:-1], child_counts
            )
            sections += [EliasFano.encode(pointers), EliasFano.encode(offset_words)]
            parents = nodes
        sections += [array.tobytes() for array in values]
        header = np.array([len(columns), len(sections), *map(len, sections)], "<i8")
        return b"".join(
            [header, *(section + bytes(-len(section) % 8) for section in sections)]
        )

    def walk(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return, for each level, the node matching each row's prefix, or ``NOT_FOUND``.

        Rows are sorted first, so each distinct prefix is looked up only once.
        """
        rows = radix_argsort(*columns)
        nodes = np.zeros(len(rows), np.int64)
        nodes_by_level = []
        for level, column in zip(self._levels, columns):
            words = column.take(rows)
            starts, run_lengths = find_runs(nodes, words)
            nodes = np.repeat(
                _find_children(*level, nodes[starts], words[starts]), run_lengths
            )
            rows = rows[nodes != NOT_FOUND]
            nodes = nodes[nodes != NOT_FOUND]
            nodes_by_level.append(np.full(len(column), NOT_FOUND))
            nodes_by_level[-1][rows] = nodes
        return nodes_by_level


def _find_children(
    pointers: EliasFano, offset_words: EliasFano, parents: np.ndarray, words: np.ndarray
) -> np.ndarray:
    """Look up each (parent, word) child by a successor search relative to its sibling range."""
    if not offset_words.count:
        return np.full(len(parents), NOT_FOUND)
    run_starts, counts = find_runs(parents)
    start, end = pointers[parents[run_starts] + np.array([[0], [1]])]
    keys = words + np.repeat(
        np.where(start > 0, offset_words[np.maximum(start - 1, 0)], 0), counts
    )
    nodes = offset_words.find(keys)
    is_child = (np.repeat(start, counts) <= nodes) & (nodes < np.repeat(end, counts))
    return np.where(is_child, nodes, NOT_FOUND)
