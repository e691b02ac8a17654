"""An adaptive, context-mixing range coder for one block of token ids.

The probability of the next id is a weighted sum of three predictions:

* order 0 uses the frequency of each id in the block so far;
* order 1 predicts the id that has usually followed the previous id;
* order 2 predicts the id that has usually followed the previous two ids.

The mixing weights are also learned, separately for each confidence state of orders 1 and 2. The
model is reset for every block, so it is never stored and blocks can be decoded independently.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep and update one shared model, so a step is a few vectorized operations. Only
integer arithmetic is used, which makes the output identical on every machine.
"""

import numpy as np

from tillroll.llm.arrays import lengths_to_bounds

MAX_VOCABULARY = 2**19

_IDS_PER_LANE = 512

# Order-0 frequencies are normalized to sum to 2**20, and the mixing weights to 2**8.
_COUNT_BITS, _WEIGHT_BITS = 20, 8
_TOTAL_BITS = _COUNT_BITS + _WEIGHT_BITS

# A range that falls below the minimum is renormalized by shifting it left by one word.
_WORD_BITS = 32
_WORD_MASK = 2**_WORD_BITS - 1
_FULL_RANGE, _LEAST_RANGE = 2**63 - 1, 2**31

# A context entry packs the predicted id above its confidence bits; 0 marks an unseen context.
_CONFIDENCE_BITS = 3
_CONFIDENCE_LEVELS = 2**_CONFIDENCE_BITS
_PAIR_HASH_BITS = 20
_PAIR_HASH_MULTIPLIER = 0x9E3779B1


class _MixtureModel:
    """Adaptive model built identically by encoder and decoder. Rows 0 and 1 hold orders 1 and 2."""

    def __init__(self, vocab_size: int, n_lanes: int):
        self._entries = np.zeros(2**_PAIR_HASH_BITS + vocab_size, np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._slots[0] = 2**_PAIR_HASH_BITS
        self._scrambled = np.zeros(n_lanes, np.intp)
        self._id_counts = np.zeros(vocab_size, np.int64)
        self._outcome_counts = np.ones((2 * _CONFIDENCE_LEVELS**2, 4), np.int64)
        self._recent_ids, self._recent_outcomes = [], []
        self._steps = 0
        self._sum_up()

    def predict(self) -> None:
        """Look up each lane's order-1 and order-2 predictions and their mixing weights."""
        self._found = self._entries.take(self._slots)
        self._guesses = self._found >> _CONFIDENCE_BITS
        self._confidence = self._found & (_CONFIDENCE_LEVELS - 1)
        agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidence[0] * _CONFIDENCE_LEVELS + self._confidence[1]
        ) * 2 + agree
        weights = self._weights.take(self._state, axis=1)
        self._scale, self._peaks = weights[0], weights[1:]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of the interval of each lane's id in the mixed distribution."""
        self._hits = self._guesses == ids
        mass_below = self._peaks * (self._guesses < ids)
        hit_mass = self._peaks * self._hits
        start = self._scale * self._starts.take(ids) + mass_below[0] + mass_below[1]
        return start, self._scale * self._sizes.take(ids) + hit_mass[0] + hit_mass[1]

    def id_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain ``targets``.

        Subtracting the mass of the two predictions reduces this to an order-0 table lookup.
        """
        if self._owners is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes) - 1)
            )
            self._owners = np.repeat(ids, self._sizes)
        offsets = targets - self._scale * self._starts.take(self._guesses)
        ascending = self._guesses[0] <= self._guesses[1]
        offsets[1] -= self._peaks[0] * ascending
        offsets[0] -= self._peaks[1] * ~ascending
        mass_below = np.minimum(np.maximum(offsets, 0), self._peaks)
        indices = (targets - mass_below[0] - mass_below[1]) // self._scale
        return self._owners.take(indices, mode="clip").astype(np.int32)

    def learn(self, ids: np.ndarray) -> None:
        """Update the model with the observed ids.

        A hit increments the prediction's confidence. A miss decrements it, or replaces the
        prediction if its confidence is at most 1.
        """
        hits, confidence = self._hits, self._confidence
        updated = self._found + (hits & (confidence < _CONFIDENCE_LEVELS - 1)) - ~hits
        initial = ids << _CONFIDENCE_BITS | 1
        self._entries.put(
            self._slots, initial + (updated - initial) * (hits | (confidence > 1))
        )

        indices = ids.astype(np.intp)
        np.add(indices, 2**_PAIR_HASH_BITS, out=self._slots[0])
        np.bitwise_xor(indices, self._scrambled, out=self._slots[1])
        self._scrambled = (indices * _PAIR_HASH_MULTIPLIER >> 32 - _PAIR_HASH_BITS) & (
            2**_PAIR_HASH_BITS - 1
        )

        self._recent_ids.append(indices)
        self._recent_outcomes.append((self._state * 2 + hits[1]) * 2 + hits[0])
        self._steps += 1
        if self._steps.bit_count() == 1 and self._steps < _IDS_PER_LANE:
            self._sum_up()

    def _sum_up(self) -> None:
        """Recompute order-0 frequencies and mixing weights. Runs whenever the ids seen double."""
        for counts, pending in (
            (self._id_counts, self._recent_ids),
            (self._outcome_counts.ravel(), self._recent_outcomes),
        ):
            if pending:
                counts += np.bincount(np.concatenate(pending), minlength=len(counts))
                pending.clear()
        self._sizes = _normalize_counts(16 * self._id_counts + 1, 2**_COUNT_BITS)
        self._starts, self._owners = (
            lengths_to_bounds(self._sizes).astype(np.int32),
            None,
        )
        neither, order1, order2, both = self._outcome_counts.T
        self._weights = _normalize_counts(
            np.stack([neither + 8, order1, order2 + both]), 2**_WEIGHT_BITS
        )
        self._weights[1:] <<= _COUNT_BITS


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode token ids as a header of per-lane word counts, followed by the coded words."""
    if not 0 < vocab_size <= MAX_VOCABULARY:
        raise ValueError(f"a vocabulary has between 1 and {MAX_VOCABULARY} ids")
    if not len(ids):
        return b""
    if ids.min() < 0 or ids.max() >= vocab_size:
        raise ValueError(f"ids must lie between 0 and {vocab_size - 1}")
    n_lanes, n_steps = _lane_shape(len(ids))
    padded = np.pad(ids.astype(np.int32), (0, n_lanes * n_steps - len(ids)))
    model = _MixtureModel(vocab_size, n_lanes)
    # Increase in each lane's lower bound between renormalizations; carries are resolved at the end.
    low_deltas = np.zeros((n_steps + 2, n_lanes), np.int64)
    positions = np.arange(n_lanes) + n_lanes
    low_delta = np.zeros(n_lanes, np.int64)
    range_size = np.full(n_lanes, _FULL_RANGE)
    for step_ids in np.ascontiguousarray(padded.reshape(n_lanes, n_steps).T):
        model.predict()
        start, size = model.interval(step_ids)
        model.learn(step_ids)
        unit = range_size >> _TOTAL_BITS
        low_delta += unit * start
        range_size = unit * size
        renorm_lanes = np.flatnonzero(range_size < _LEAST_RANGE)
        write_pos = positions[renorm_lanes]
        low_deltas.put(write_pos, low_delta[renorm_lanes])
        positions[renorm_lanes], low_delta[renorm_lanes] = write_pos + n_lanes, 0
        range_size[renorm_lanes] <<= _WORD_BITS
    low_deltas.put(positions, low_delta)
    lengths = positions // n_lanes + 1
    words = _propagate_carries(low_deltas[: lengths.max()]).T
    used_mask = np.arange(words.shape[1]) < lengths[:, None]
    return lengths.astype("<u2").tobytes() + words[used_mask].tobytes()


def decode(data: bytes, count: int, vocab_size: int) -> np.ndarray:
    """Decode ``count`` token ids from the output of ``encode``."""
    if not count:
        return np.empty(0, "<u4")
    n_lanes, n_steps = _lane_shape(count)
    positions = lengths_to_bounds(np.frombuffer(data, "<u2", n_lanes))[:-1] + 1
    words = np.frombuffer(data, "<u4", offset=2 * n_lanes).astype(np.int64)
    model = _MixtureModel(vocab_size, n_lanes)
    code = words[positions - 1] << _WORD_BITS | words[positions]
    range_size = np.full(n_lanes, _FULL_RANGE)
    ids = np.empty((n_steps, n_lanes), "<u4")
    for step in range(n_steps):
        model.predict()
        unit = range_size >> _TOTAL_BITS
        ids[step] = step_ids = model.id_at((code // unit).astype(np.int32))
        start, size = model.interval(step_ids)
        model.learn(step_ids)
        code -= unit * start
        range_size = unit * size
        renorm_lanes = np.flatnonzero(range_size < _LEAST_RANGE)
        positions[renorm_lanes] = read_pos = positions[renorm_lanes] + 1
        code[renorm_lanes] = code[renorm_lanes] << _WORD_BITS | words[read_pos]
        range_size[renorm_lanes] <<= _WORD_BITS
    return ids.T.ravel()[:count]


def _lane_shape(count: int) -> tuple[int, int]:
    n_lanes = -(-count // _IDS_PER_LANE)
    return n_lanes, -(-count // n_lanes)


def _normalize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale counts to positive integer frequencies that sum to ``total`` along the first axis."""
    frequencies = counts * (total - len(counts)) // counts.sum(axis=0) + 1
    frequencies[0] += total - frequencies.sum(axis=0)
    return frequencies.astype(np.int32)


def _propagate_carries(digits: np.ndarray) -> np.ndarray:
    """Carry each word's overflow into the preceding word."""
    for i in range(len(digits) - 1, 0, -1):
        digits[i - 1] += digits[i] >> _WORD_BITS
    return (digits & _WORD_MASK).astype("<u4")
