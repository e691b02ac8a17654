"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def radix_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by columns of non-negative 64-bit integers.

    Sorting values is several times faster than argsort, so this uses a radix sort in which each
    pass sorts keys that pack a wide digit into the high bits and the row index into the low bits.
    """
    indices = np.arange(len(columns[0]))
    index_bits = len(indices).bit_length()
    order = None
    for digits in _radix_digits(columns, 63 - index_bits):
        keys = digits if order is None else digits.take(order)
        keys <<= index_bits
        keys |= indices
        keys.sort()
        keys &= 2**index_bits - 1
        order = keys if order is None else order.take(keys)
    return order


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation: each element's position in ``order``."""
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions in any range. Ranges may overlap."""
    if not len(starts):
        return np.zeros(size, bool)
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    starts = np.maximum(starts, np.concatenate([[0], ends[:-1]]))
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_consecutive_ranges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first value and length of each run of consecutive integers in a sorted array."""
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[starts], lengths


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of an Arrow array and the offsets that delimit its values."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from consecutive segments of a byte array."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from arbitrary slices of a byte array."""
    slices = [
        data[start:end].data for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return to_binary_array(
        np.frombuffer(b"".join(slices), np.uint8), lengths_to_bounds(ends - starts)
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list column into parent row indices and values. Null lists are treated as empty."""
    return (
        segment_ids(pc.list_value_length(lists).fill_null(0).to_numpy()),
        lists.flatten(),
    )


def split_batch(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``size`` bytes of ``text``."""
    lengths = pc.binary_length(batch["text"]).to_numpy()
    for start, length in zip(*find_runs(lengths_to_bounds(lengths + 1)[:-1] // size)):
        yield batch.slice(start, length)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Yield a task's rows in slices of about ``size`` bytes to keep intermediate arrays small."""
    for batch in batches:
        yield from split_batch(batch, size)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time because each can hold megabytes of data."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def make_record_batch(**columns) -> pa.RecordBatch:
    """Build an Arrow record batch from named arrays to return to Spark."""
    return pa.record_batch(columns)


def _radix_digits(columns: Sequence[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Pack the columns' significant bits into ``size``-bit digits, least significant first."""
    digits, used_bits = 0, 0
    for column in reversed(columns):
        remaining_bits = int(column.max(initial=0)).bit_length()
        while used_bits + remaining_bits > size:
            free_bits = size - used_bits
            yield (column & (2**free_bits - 1)) << used_bits | digits
            column = column >> free_bits
            remaining_bits = remaining_bits - free_bits
            digits = 0
            used_bits = 0
        digits = column << used_bits | digits
        used_bits = used_bits + remaining_bits
    yield digits
