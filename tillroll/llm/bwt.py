"""Build Burrows-Wheeler transforms (BWTs) of passage collections and merge them without re-sorting.

Each byte is encoded as the symbol ``byte + 1``, which cannot overflow because UTF-8 never uses
0xFF. Symbol 0 is the passage terminator. Terminators are treated as distinct and sort by passage
index, so a match never crosses a passage boundary.

The merge follows Holt and McMillan, "Merging of multi-string BWTs with applications" (2014).
Longest common prefix (LCP) computation follows Egidi and Manzini, "Lightweight BWT and LCP merging
via the Gap algorithm" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import lengths_to_bounds, run_start_mask, concat_ranges
from tillroll.llm.words import sliding_int64_view

_HIGH_BYTE_MASKS = np.array(
    [2**64 - 2 ** (64 - 8 * count) for count in range(9)], np.uint64
)


@dataclass(frozen=True)
class MergedBwt:
    """The suffixes of all passages across shards, sorted up to the merge depth.

    Attributes:
        symbols: The merged BWT, i.e. the symbol preceding each suffix.
        passage: The passage index of each suffix, numbered consecutively across shards.
        offset: The start offset of each suffix within its passage.
        common: The LCP length in bytes of each suffix and the previous one, capped at the depth.
    """

    symbols: np.ndarray
    passage: np.ndarray
    offset: np.ndarray
    common: np.ndarray


def transform(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute the BWT of the passages in a byte array. This is the only suffix-sorting step."""
    text = np.insert(data + np.uint8(1), bounds[1:], 0)
    sizes = np.diff(bounds) + 1
    suffix_lengths = np.repeat(np.cumsum(sizes) - 1, sizes) - np.arange(len(text))
    return text[_build_suffix_array(text, suffix_lengths) - 1]


def merge(shards: Sequence[np.ndarray], depth: int, exact_from: int = 0) -> MergedBwt:
    """Merge per-shard BWTs so that suffixes are sorted by their first ``depth`` bytes.

    The interleave starts as the concatenation of the shards. Each pass scans the symbols in that
    order and stably moves each suffix's predecessor into the bucket for its symbols, extending the
    sorted prefix. Adjacent suffixes stay in the same block while their sorted prefixes are equal.

    A block ID identifies that prefix, so later passes use it as the sort key instead of the bytes.
    Passes therefore double in width (prefix doubling), and the pass count is logarithmic in depth.

    LCP values below ``exact_from`` may be rounded down.
    """
    symbols = np.concatenate(shards)
    shard_starts = lengths_to_bounds([len(shard) for shard in shards])[:-1]
    lf_mapping = np.concatenate(
        [start + _last_to_first(s) for start, s in zip(shard_starts, shards)]
    )
    terminator_rows = concat_ranges(
        shard_starts, np.array([np.count_nonzero(shard == 0) for shard in shards])
    )
    first_pass, interleave, same_block = _first_pass(symbols, lf_mapping)

    passes, current_pass, sorted_depth, min_exact_lcp = [first_pass], first_pass, 0, 0
    lcp = np.zeros(len(symbols), np.min_scalar_type(2 * depth + first_pass.width))
    while same_block.any():
        sorted_depth += current_pass.width
        lcp += same_block.view(np.uint8) * lcp.dtype.type(current_pass.width)
        if sorted_depth <= exact_from:
            min_exact_lcp = sorted_depth
        if sorted_depth >= depth:
            break
        block_ids = np.cumsum(~same_block, dtype=np.int32)
        if (
            sorted_depth == 2 * current_pass.width
            and current_pass.width < depth - sorted_depth
        ):
            passes.append(current_pass.doubled(interleave, block_ids))
        current_pass = next(
            (p for p in passes if p.width >= depth - sorted_depth), passes[-1]
        )
        interleave, same_block = current_pass.refine(interleave, block_ids)
    passage, offset = _locate_suffixes(symbols, lf_mapping, terminator_rows)
    positions = lengths_to_bounds(offset[terminator_rows] + 1).take(passage) + offset
    inexact_rows = np.flatnonzero((lcp[1:] >= min_exact_lcp) & (lcp[1:] < depth)) + 1
    pair_positions = [
        positions.take(interleave.take(inexact_rows - lag)) for lag in (0, 1)
    ]
    lcp[inexact_rows] = _common_prefix_lengths(
        passes, positions, pair_positions, lcp.take(inexact_rows)
    )
    sorted_columns = (column.take(interleave) for column in (symbols, passage, offset))
    return MergedBwt(*sorted_columns, np.minimum(lcp, depth))


class _Pass:
    """A merge pass that extends the sorted prefix of every suffix by ``width`` bytes.

    Args:
        prefix_keys: For each row, a sort key for the first ``width`` bytes of its suffix.
        target_rows: For each row, the row of the suffix that is ``width`` bytes longer.
        same_prefix: Mask, in sorted order, of suffixes that share that prefix with the previous one.
        short_suffixes: The final positions and rows of suffixes that their prefix key cannot order.
    """

    def __init__(
        self,
        width: int,
        prefix_keys: np.ndarray,
        target_rows: np.ndarray,
        same_prefix: np.ndarray,
        short_suffixes: tuple[Sequence[int], Sequence[int]] = ([], []),
    ):
        self.width, self.heads = width, prefix_keys
        self._reached = target_rows
        self._same_head = same_prefix
        self._short, self._short_rows = short_suffixes
        row_bits = len(prefix_keys).bit_length()
        self._mask = 2**row_bits - 1
        self._steps = prefix_keys.take(target_rows, mode="wrap").astype(
            np.int64, copy=False
        )
        self._steps <<= row_bits
        self._steps |= target_rows

    def doubled(self, interleave: np.ndarray, block_ids: np.ndarray) -> "_Pass":
        """Build a pass of twice the width from an interleave sorted by exactly that many bytes.

        A suffix that ends within those bytes forms its own block, so it keeps its position.
        """
        prefix_keys = np.empty_like(block_ids)
        prefix_keys[interleave] = block_ids
        target_rows = self._reached.take(self._reached, mode="wrap")
        return _Pass(
            2 * self.width, prefix_keys, target_rows, ~run_start_mask(block_ids)
        )

    def refine(
        self, interleave: np.ndarray, block_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the next interleave and a mask of rows still in the previous row's block."""
        packed_targets = self._steps.take(interleave, mode="wrap")
        order = packed_targets & ~self._mask
        order |= np.arange(len(order))
        order.sort()
        order &= self._mask
        refined = packed_targets.take(order, mode="wrap")
        refined &= self._mask
        refined[self._short] = self._short_rows
        return refined, self._same_head & ~run_start_mask(
            block_ids.take(order, mode="wrap")
        )


def _first_pass(
    symbols: np.ndarray, lf_mapping: np.ndarray
) -> tuple[_Pass, np.ndarray, np.ndarray]:
    """Build the first pass and return it with its interleave and same-block mask.

    Its width is the number of symbols that can be packed into an int64 alongside a row index.
    """
    row_bits = len(symbols).bit_length()
    width = (63 - row_bits) // 8
    packed_symbols = symbols.astype(np.int64)
    target_rows = lf_mapping
    for i in range(1, width):
        symbol = symbols.take(target_rows, mode="wrap")
        packed_symbols |= symbol.astype(np.int64) << 8 * i
        # Symbols after a terminator belong to another passage.
        packed_symbols[symbol == 0] = 0
        target_rows = lf_mapping.take(target_rows, mode="wrap")
    prefix_keys = np.empty_like(packed_symbols)
    prefix_keys[target_rows] = packed_symbols
    sorted_keys = np.sort(packed_symbols << row_bits | target_rows)
    interleave = sorted_keys & 2**row_bits - 1
    sorted_keys >>= row_bits
    # A suffix that ends within the packed symbols is already in its final position.
    short_positions = np.flatnonzero(sorted_keys & 0xFF == 0)
    same_block = ~run_start_mask(sorted_keys)
    same_block[short_positions] = False
    return (
        _Pass(
            width,
            prefix_keys,
            target_rows,
            same_block,
            (short_positions, interleave[short_positions]),
        ),
        interleave,
        same_block,
    )


def _common_prefix_lengths(
    passes: list[_Pass],
    positions: np.ndarray,
    pair_positions: list[np.ndarray],
    lower_bounds: np.ndarray,
) -> np.ndarray:
    """Compute the exact LCP of suffix pairs from the lower bounds known when their blocks split."""
    rows = np.empty_like(positions)
    rows[positions] = np.arange(len(positions))
    lcp = lower_bounds.astype(np.int64)
    for merge_pass in reversed(passes):
        # A pass is never wider than the prefix that was already sorted before it ran.
        active = np.flatnonzero(lower_bounds > merge_pass.width)
        offsets = lcp.take(active)
        left, right = (
            merge_pass.heads.take(rows.take(side.take(active) + offsets))
            for side in pair_positions
        )
        is_match = left == right
        if merge_pass is passes[0]:
            is_match &= left & 0xFF != 0
        lcp[active[is_match]] += merge_pass.width
    prefix_keys = (
        passes[0].heads.take(rows.take(side + lcp)) for side in pair_positions
    )
    left, right = (key.astype("<i8", copy=False).view(np.uint8) for key in prefix_keys)
    bytes_equal = (left == right) & (left != 0)
    matched_bytes = np.zeros(len(lcp), np.uint8)
    is_match = True
    for byte in reversed(range(passes[0].width)):
        is_match &= bytes_equal[byte::8]
        matched_bytes += is_match
    return lcp + matched_bytes


def _build_suffix_array(text: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes by their first eight symbols, then break ties by the ranks of later suffixes."""
    size, width = len(text), 8
    ranks_per_key = 63 // size.bit_length()
    padded = np.concatenate([text, np.zeros(7, np.uint8)])
    keys = (
        sliding_int64_view(padded, ">u8")
        & _HIGH_BYTE_MASKS[np.minimum(suffix_lengths, 8)]
    )
    suffix_array = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = keys.argsort()
        suffix_array[slots] = suffixes = suffixes[key_order]
        is_run_start = run_start_mask(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = ~(is_run_start & np.append(is_run_start[1:], True))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = rank[suffixes]
        remaining = suffix_lengths[suffixes]
        for offset in range(width, min(ranks_per_key * width, size + width), width):
            next_rank = rank.take(suffixes + offset, mode="clip")
            keys = keys * size + np.where(remaining < offset, suffixes, next_rank)
        width *= ranks_per_key
    return suffix_array


def _last_to_first(symbols: np.ndarray) -> np.ndarray:
    """Compute the LF mapping from each BWT row to the row of the suffix one symbol longer."""
    rows = np.empty(len(symbols), np.int64)
    rows[symbols.argsort(kind="stable")] = np.arange(len(symbols))
    return rows


def _locate_suffixes(
    symbols: np.ndarray, lf_mapping: np.ndarray, terminator_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find each row's passage index and offset by pointer jumping to the start of the passage."""
    has_predecessor = symbols != 0
    row_bits = len(symbols).bit_length()
    target_rows = np.where(has_predecessor, lf_mapping, np.arange(len(symbols)))
    # Pack the jump distance into the bits above the target row so one lookup returns both.
    jumps = has_predecessor.astype(np.int64) << row_bits | target_rows
    while symbols[target_rows[terminator_rows]].any():
        jumps += jumps.take(target_rows, mode="wrap")
        jumps -= target_rows
        target_rows = jumps & 2**row_bits - 1
    passage = np.empty(len(symbols), np.int64)
    passage[target_rows[terminator_rows]] = np.arange(len(terminator_rows))
    return passage.take(target_rows), jumps >> row_bits
