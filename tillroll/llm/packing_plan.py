"""Bin packing of pieces into fixed-capacity sequences, planned from a histogram of piece lengths.

This is the linear grouping scheme of Fernandez de la Vega and Lueker, "Bin packing can be solved
within 1 + epsilon in linear time" (1981). Sequences with identical layouts are handled as one run,
so time and memory depend on the capacity and not on the number of pieces.
"""

import warnings
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_PIVOTS_PER_SIZE = 30


class Placement(NamedTuple):
    """Consecutive equal-length pieces assigned to consecutive sequences, ``per_sequence`` in each.

    ``first_rank`` is the first piece's rank among all pieces, ordered by descending length.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


class _SequenceRun(NamedTuple):
    free: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    large_share: float = 1 / 3,
    groups: int = 100,
) -> list[Placement]:
    """Return placements that assign every piece to a sequence.

    Large lengths are rounded up within groups of equal cardinality, a linear program (LP) finds
    the best mix of configurations for these few sizes, and actual pieces are substituted for the
    rounded ones. Small pieces, and the few left over from rounding down the LP solution, are then
    packed with best-fit decreasing.

    Args:
        counts: The number of pieces of each length.
        large_share: A piece is large if it fills more than this fraction of a sequence.
        groups: The number of groups to divide the large pieces into.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    large = {
        n: count for n, count in counts.items() if large_share * capacity < n < capacity
    }
    sizes, demands = _linear_groups(large, groups)
    configurations = [
        (np.repeat(sizes, column)[::-1].tolist(), repeats)
        for column, repeats in _solve_configuration_lp(sizes, demands, capacity)
    ]
    packer = _Packer(counts, capacity)
    for slots, repeats in sorted(configurations, reverse=True):
        packer.substitute(slots, repeats)
    for length in sorted(counts, reverse=True):
        packer.best_fit(length)
    return packer.placements


def _linear_groups(
    counts: Mapping[int, int], groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Round lengths up within equal-sized groups and return the rounded sizes and their counts."""
    lengths = np.array(sorted(counts, reverse=True), np.int64)
    ends = np.cumsum([counts[length] for length in lengths], dtype=np.int64)
    total = sum(counts.values())
    starts = np.arange(0, total, max(-(-total // groups), 1))
    sizes, group = np.unique(
        lengths[np.searchsorted(ends, starts, "right")], return_inverse=True
    )
    demands = np.zeros(len(sizes), np.int64)
    np.add.at(demands, group, np.diff(starts, append=total))
    return sizes, demands


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Minimize the sequences needed to cover the demands, and round the solution down.

    Uses the simplex method with column generation. The basis inverse is updated in place instead
    of factorizing the basis: OpenBLAS's threaded factorization can hang in a process that has
    forked, which happens when launching Spark.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands, because ties could make the simplex method cycle.
    perturbed = demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        value, column = _solve_knapsack(sizes, inverse.sum(axis=0), capacity)
        if value <= 1 + _TOLERANCE:
            break
        direction = inverse @ column
        eligible = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible[
            np.argmin((inverse @ perturbed)[eligible] / direction[eligible])
        ]
        basis[:, leaving] = column
        pivot = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot)
        inverse[leaving] = pivot
    else:
        warnings.warn(
            "the configurations may not be optimal; every piece is placed all the same"
        )
    # One step of iterative refinement removes the rounding errors accumulated by the updates.
    solution = inverse @ demands
    solution += inverse @ (demands - basis @ solution)
    configurations, unmet = [], demands.copy()
    for column, count in zip(basis.T, solution):
        count = min(
            int(count + _TOLERANCE),
            int((unmet[column > 0] // column[column > 0]).min()),
        )
        if count > 0:
            configurations.append((column, count))
            unmet -= column * count
    return configurations


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Return the best value and configuration of an unbounded knapsack, adding a piece per step."""
    # Skip dominated sizes, for which a smaller size has at least the same price.
    order = np.argsort(sizes, kind="stable")
    prefix_max = np.maximum.accumulate(np.append(0, prices[order]))[:-1]
    candidates = order[prices[order] > prefix_max]
    loads = np.zeros(1, np.int64)
    values = np.zeros(1)
    counts = np.zeros((1, len(sizes)), np.int64)
    for _ in range(capacity // sizes.min()):
        new_loads = np.append(loads, loads[:, None] + sizes[candidates])
        new_values = np.append(values, values[:, None] + prices[candidates])
        fits = np.flatnonzero(new_loads <= capacity)
        fits = fits[np.argsort(new_loads[fits], kind="stable")]
        front = fits[
            new_values[fits]
            > np.maximum.accumulate(np.append(-1, new_values[fits]))[:-1]
        ]
        extended = np.flatnonzero(front >= len(loads))
        source, added = np.divmod(front[extended] - len(loads), max(len(candidates), 1))
        parents = front.copy()
        parents[extended] = source
        counts = counts[parents]
        counts[extended, candidates[added]] += 1
        loads = new_loads[front]
        values = new_values[front]
    return values[-1], counts[-1]


class _Packer:
    """Tracks placements and the runs of sequences with free capacity, ordered fullest first."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._capacity = capacity
        self._left = dict(counts)
        self._sequences = 0
        self._lengths = sorted(length for length, count in counts.items() if count)
        self._open: list[_SequenceRun] = []
        self._ranks, rank = {}, 0
        for length in sorted(counts, reverse=True):
            self._ranks[length], rank = rank, rank + counts[length]

    def substitute(self, slots: list[int], repeats: int) -> None:
        """Fill sequences of one configuration, using the longest pieces that fit each slot.

        The last slot also gets the capacity left unused in the other slots by rounding up.
        """
        while repeats and (length := self._longest_left(slots[0])):
            count = min(repeats, self._left[length])
            runs, repeats = [
                self._place(self._new_run(count), length, 1)
            ], repeats - count
            for slot_number, size in enumerate(slots[1:], 2):
                limit = size if slot_number < len(slots) else self._capacity
                runs = [
                    part
                    for run in runs
                    for part in self._fill(run, min(limit, run.free))
                ]
            for run in runs:
                self._reopen(run)

    def best_fit(self, length: int) -> None:
        """Place all remaining pieces of the given length using best fit.

        A sequence remains the best fit until no further piece fits, so it can be filled in bulk.
        """
        while remaining := self._left[length]:
            index = bisect_left(self._open, (length,))
            if index < len(self._open):
                run = self._open.pop(index)
            else:
                run = self._new_run(-(-remaining // (self._capacity // length)))
            per_sequence = min(run.free // length, remaining)
            run, rest = _split_run(run, remaining // per_sequence)
            self._reopen(self._place(run, length, per_sequence))
            self._reopen(rest)

    def _fill(self, run: _SequenceRun, limit: int) -> Iterator[_SequenceRun]:
        """Add one piece no longer than ``limit`` to each sequence of a run, while any remain."""
        while run.count and (length := self._longest_left(limit)):
            part, run = _split_run(run, self._left[length])
            yield self._place(part, length, 1)
        if run.count:
            yield run

    def _longest_left(self, limit: int) -> int:
        index = bisect_right(self._lengths, limit)
        return self._lengths[index - 1] if index else 0

    def _new_run(self, count: int) -> _SequenceRun:
        self._sequences += count
        return _SequenceRun(self._capacity, self._sequences - count, count)

    def _place(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        n_pieces = run.count * per_sequence
        offset = self._capacity - run.free
        self.placements.append(
            Placement(
                length, self._ranks[length], n_pieces, run.first, per_sequence, offset
            )
        )
        self._ranks[length] += n_pieces
        self._left[length] -= n_pieces
        if not self._left[length]:
            self._lengths.remove(length)
        return run._replace(free=run.free - length * per_sequence)

    def _reopen(self, run: _SequenceRun) -> None:
        if run.count and run.free:
            insort(self._open, run)


def _split_run(run: _SequenceRun, count: int) -> tuple[_SequenceRun, _SequenceRun]:
    """Split a run into its first ``count`` sequences and the remainder."""
    count = min(count, run.count)
    return run._replace(count=count), _SequenceRun(
        run.free, run.first + count, run.count - count
    )
