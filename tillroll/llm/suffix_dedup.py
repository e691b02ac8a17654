"""Byte-level substring deduplication using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would shuffle every byte on every merge pass. The corpus is
therefore first partitioned in a way that always keeps equal strings together:

1. Each string of the minimum length has an anchor (minimizer), its short substring with the
   smallest fingerprint. Adjacent strings with the same anchor form a passage. Equal strings have
   equal anchors, so passages are only compared within their anchor's group.
2. A passage with a unique anchor contains no duplicates. Every other group is assigned to a bucket
   (the ``home`` column), one of the text ranges that contain its anchor. Passages of a copied text
   mostly land in the same bucket and are coalesced before being shuffled to it.
3. Only oversized groups are deduplicated up front, to keep thousands of copies out of any one
   task. The earliest of each set of equal passages is retained, and the rest are removed by
   fingerprint. A group that is still oversized is split on more of the bytes around its anchor.
4. Buckets are hash-partitioned into merge units, and their passages into shards. One stage sorts
   each shard's suffixes and emits only its BWT. The next merges each unit's BWTs and derives the
   intervals of equal strings from the longest common prefix (LCP) values produced by the merge.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tillroll.llm import bwt
from tillroll.llm.arrays import (
    make_record_batch,
    to_binary_array,
    lengths_to_bounds,
    byte_slices,
    run_start_mask,
    range_coverage_mask,
    flatten_bytes,
    flatten_lists,
    segment_sums,
    find_runs,
    split_batch,
    find_consecutive_ranges,
    iter_text_batches,
)
from tillroll.llm.keyed import KeyedRows, add_unique_key
from tillroll.llm.packets import Columns, filter_by_fingerprint_frequency
from tillroll.llm.steps import Store, passing_steps, store, task_count
from tillroll.llm.words import (
    sliding_int64_view,
    mix64,
    sliding_argmin,
    window_hashes,
    window_starts,
)
from tillroll.operators.joins import skew_safe_join

# A passage or run of repeats covers `strings` strings at consecutive byte offsets from `start`.
_POSITION_COLUMNS = ("key", "start", "strings")
_SHARDS_SCHEMA = "unit long, keys array<long>, starts array<long>, bwt binary"

# A unit's arrays should fit in a core's cache, since the merge makes many passes over them.
_UNIT_BYTES = 32_000
_UNITS_PER_TASK = 128
_SHARDS_PER_UNIT = 4

# Each bucket corresponds to a text range of 2**10 bytes.
_BUCKET_BITS = 10

# Maximum number of strings per passage in each round of splitting oversized groups.
_SPLIT_WIDTHS = (8, 1)


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, crowd: int = 500
) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document;
    overlapping occurrences count. Strings are matched against the original input and never span
    documents. The first occurrence is kept, as is any text shorter than ``length``. Texts are
    never split, so a task needs memory of up to 50 times its longest text.

    Args:
        crowd: Maximum number of passages in a group before it is deduplicated and split. Affects
            performance only, not the result.

    Returns:
        The documents with ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
        ``kept_bytes`` and ``kept_text``. A span boundary can fall inside a multi-byte character:
        ``kept_bytes`` is exact, while ``kept_text`` also drops the rest of that character.
    """
    if length < 8 or crowd < 1:
        raise ValueError("length must be at least 8 and crowd at least 1")
    corpus = add_unique_key(docs)
    with passing_steps(docs.sparkSession) as materialize:
        spans_col = collect_list(struct("start", "strings")).alias("spans")
        repeats_df = store(
            _find_repeats(corpus, length, crowd, materialize)
            .groupBy("key")
            .agg(spans_col)
        )

    @arrow_udf("n_removed long, n_spans long, kept binary, mended binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _remove_spans(texts, spans, length)

    # Prevent Spark from re-evaluating the UDF in another Python worker for a filter on its result.
    remove_spans_udf = remove_spans.asNondeterministic()
    result_df = corpus.rows.join(repeats_df, "key", "left").withColumn(
        "cut", remove_spans_udf(corpus.text, "spans")
    )
    return corpus.output(
        result_df,
        n_bytes=octet_length(corpus.text).cast("long"),
        n_removed=col("cut.n_removed"),
        n_spans=col("cut.n_spans"),
        kept_bytes=col("cut.kept"),
        kept_text=coalesce("cut.mended", "cut.kept").cast("string"),
    )


def _find_repeats(
    corpus: KeyedRows, length: int, max_group_size: int, keep: Store
) -> DataFrame:
    """Return the positions of all strings that also occur earlier."""
    anchor_length = max(8, length // 3)
    candidates = filter_by_fingerprint_frequency(
        corpus.texts,
        partial(_build_passage_records, length=length, anchor=anchor_length),
        ["group", "content", *_POSITION_COLUMNS, "anchor"],
        expected=3 * corpus.size // (length - anchor_length + 2),
        repeated=True,
    )
    regular, oversized = _assign_buckets(keep(candidates), max_group_size, keep)
    duplicates, passages = _deduplicate_passages(oversized, keep)
    repeat_dfs, bwt_inputs = [duplicates], []
    passages = keep(_with_text(passages.unionByName(regular), corpus, length))
    for split_width in _SPLIT_WIDTHS:
        bwt_inputs.append(passages.filter(col("variants") <= max_group_size))
        oversized = passages.filter(col("variants") > max_group_size)
        if oversized.isEmpty():
            break
        duplicates, passages = _deduplicate_passages(
            keep(_split_by_anchor_offset(oversized, split_width, length)), keep
        )
        passages = keep(passages)
        repeat_dfs.append(duplicates)
    repeat_dfs.append(_repeats_among(reduce(DataFrame.unionByName, bwt_inputs), length))
    return reduce(DataFrame.unionByName, repeat_dfs)


def _build_passage_records(rows: pa.RecordBatch, length: int, anchor: int) -> Columns:
    """Return each passage's anchor and content fingerprints, position and anchor offset."""
    data, bounds = flatten_bytes(rows["text"])
    chunk_hashes = mix64(
        sliding_int64_view(np.concatenate([data, np.zeros(7, np.uint8)]))
    )
    anchor_hashes = window_hashes(chunk_hashes, anchor, width=8)
    starts = window_starts(bounds, length)
    minimizers = sliding_argmin(anchor_hashes, length - anchor + 1)[starts]
    run_starts, string_counts = find_runs(minimizers)
    starts = starts[run_starts]
    minimizers = minimizers[run_starts]
    # A passage is identified by its first string, its last string and the distance between them.
    string_hashes = window_hashes(anchor_hashes, length, width=anchor)
    content_hashes = (
        mix64(string_hashes[starts] + string_counts.view(np.uint64))
        + string_hashes[starts + string_counts - 1]
    )
    row_idx = np.searchsorted(bounds, starts, "right") - 1
    keys = rows["key"].to_numpy()[row_idx]
    # Minimizer fingerprints are biased toward small values, so rehash them to avoid skew.
    return [
        mix64(anchor_hashes[minimizers]),
        content_hashes,
        keys,
        starts - bounds[row_idx],
        string_counts,
        minimizers - starts,
    ]


def _assign_buckets(
    passages: DataFrame, max_group_size: int, keep: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the passages of regular groups, coalesced by bucket, and those of oversized groups."""
    range_hash = xxhash64("key", shiftright(col("start") + col("anchor"), _BUCKET_BITS))
    bucket_col = when(count("*") <= max_group_size, F.min(range_hash)).alias("home")
    group_buckets = passages.groupBy("group").agg(bucket_col)

    def coalesce_adjacent(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["home"].is_null())
            batch = batch.drop_null()
            keys, starts, string_counts = (
                batch[name].to_numpy() for name in _POSITION_COLUMNS
            )
            run_starts, _ = find_runs(
                keys,
                batch["home"].to_numpy(),
                starts - lengths_to_bounds(string_counts)[:-1],
            )
            merged_counts = pa.array(
                segment_sums(string_counts, np.append(run_starts, len(batch)))
            )
            yield batch.take(run_starts).set_column(
                batch.column_names.index("strings"), "strings", merged_counts
            )

    sorted_df = (
        skew_safe_join(passages, group_buckets, "group")
        .repartition("key")
        .sortWithinPartitions(*_POSITION_COLUMNS)
    )
    bucketed_df = keep(sorted_df.mapInArrow(coalesce_adjacent, sorted_df.schema))
    # Shard by position rather than content, so duplicates are brought together by the merge.
    overrides = {
        "group": xxhash64("home"),
        "content": xxhash64(*_POSITION_COLUMNS),
        "variants": lit(1),
    }
    is_oversized = col("home").isNull()
    regular = bucketed_df.filter(~is_oversized).withColumns(overrides)
    return regular.drop("home"), bucketed_df.filter(is_oversized).drop("home")


def _deduplicate_passages(
    passages: DataFrame, keep: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the positions of later duplicates, and the earliest passages of multi-variant groups."""
    dedup_keys = ["group", "content"]
    other_cols = [
        name
        for name in passages.columns
        if name not in (*dedup_keys, *_POSITION_COLUMNS)
    ]
    earliest = F.min(struct(*_POSITION_COLUMNS, *other_cols)).alias("earliest")
    deduped = passages.groupBy(*dedup_keys).agg(earliest, count("*").alias("copies"))
    deduped = keep(deduped.select(*dedup_keys, "earliest.*", "copies"))
    originals = deduped.filter(col("copies") > 1).select(
        *dedup_keys, struct("key", "start").alias("original")
    )
    duplicates = skew_safe_join(
        passages.select(*dedup_keys, *_POSITION_COLUMNS), originals, dedup_keys
    ).filter(struct("key", "start") != col("original"))
    variant_counts = deduped.groupBy("group").agg(count("*").alias("variants"))
    multi_variant = skew_safe_join(
        deduped.drop("copies"), variant_counts.filter(col("variants") > 1), "group"
    )
    return keep(duplicates.select(*_POSITION_COLUMNS)), multi_variant


def _with_text(passages: DataFrame, corpus: KeyedRows, length: int) -> DataFrame:
    column_names = passages.columns

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            data, bounds = flatten_bytes(batch["text"])
            row_idx, flat_passages = flatten_lists(batch["passages"])
            starts = bounds[row_idx] + flat_passages.field("start").to_numpy()
            ends = starts + flat_passages.field("strings").to_numpy() + length - 1
            fields = {name: flat_passages.field(name) for name in column_names}
            yield make_record_batch(**fields, text=byte_slices(data, starts, ends))

    passages_by_doc = passages.groupBy("key").agg(
        collect_list(struct(*column_names)).alias("passages")
    )
    schema = ", ".join(f"{name} long" for name in column_names)
    return corpus.texts.join(passages_by_doc, "key").mapInArrow(
        extract_text, f"{schema}, text binary"
    )


def _split_by_anchor_offset(
    passages: DataFrame, strings: int, length: int
) -> DataFrame:
    """Split passages by the anchor's offset within each string, with ``strings`` offsets per cell.

    All strings in a cell cover the same bytes around the anchor, which form their new group key.
    """
    anchor, cell = col("anchor"), col("cell")
    min_cell = floor((anchor - col("strings") + 1) / strings)
    cells = explode(sequence(min_cell, floor(anchor / strings)))
    shared_offset = anchor - cell * strings
    first_offset = greatest(shared_offset - strings + 1, lit(0))
    string_count = least(shared_offset, col("strings") - 1) - first_offset + 1
    text = substring("text", first_offset + 1, string_count + length - 1)
    return passages.withColumn("cell", cells).select(
        xxhash64(
            cell, substring("text", shared_offset + 1, length - strings + 1)
        ).alias("group"),
        xxhash64(text).alias("content"),
        "key",
        (col("start") + first_offset).alias("start"),
        string_count.alias("strings"),
        (anchor - first_offset).alias("anchor"),
        text.alias("text"),
    )


def _repeats_among(passages: DataFrame, length: int) -> DataFrame:
    """Find repeats by computing a BWT per shard and merging the shards of each unit."""
    total_bytes = passages.agg(F.sum(col("strings") + length)).first()[0] or 0
    num_units = total_bytes // _UNIT_BYTES + 1
    num_partitions = task_count(passages.sparkSession, num_units, _UNITS_PER_TASK)
    sharded_df = passages.withColumns(
        {
            "unit": pmod("group", lit(num_units)),
            "shard": pmod("content", lit(_SHARDS_PER_UNIT)),
        }
    )
    shard_bwts = (
        sharded_df.repartition(num_partitions, "unit", "shard")
        .groupBy("unit", "shard")
        .agg(collect_list(struct("key", "start", "text")).alias("passages"))
        .mapInArrow(_compute_shard_bwts, _SHARDS_SCHEMA)
    )
    return (
        shard_bwts.repartition(num_partitions, "unit")
        .groupBy("unit")
        .agg(collect_list(struct("keys", "starts", "bwt")).alias("shards"))
        .mapInArrow(
            partial(_merge_units, length=length), "key long, start long, strings long"
        )
    )


def _compute_shard_bwts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards = [shard.values for shard in batch["passages"]]
        transforms = [
            bwt.transform(*flatten_bytes(shard.field("text"))).tobytes()
            for shard in shards
        ]
        bounds = lengths_to_bounds([len(shard) for shard in shards]).astype(np.int32)
        passages = batch["passages"].flatten()
        yield make_record_batch(
            unit=batch["unit"],
            keys=pa.ListArray.from_arrays(bounds, passages.field("key")),
            starts=pa.ListArray.from_arrays(bounds, passages.field("start")),
            bwt=pa.array(transforms, pa.binary()),
        )


def _merge_units(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for unit in batch["shards"]:
            shards = unit.values
            transforms = [
                np.frombuffer(data, np.uint8)
                for data in shards.field("bwt").to_pylist()
            ]
            keys, starts = (
                shards.field(name).flatten().to_numpy() for name in ("keys", "starts")
            )
            merged = bwt.merge(transforms, length, exact_from=length)
            yield _find_duplicate_positions(merged, keys, starts, length)


def _find_duplicate_positions(
    merged: bwt.MergedBwt, keys: np.ndarray, starts: np.ndarray, length: int
) -> pa.RecordBatch:
    """Return the positions of all but the earliest string in each interval of equal strings."""
    matches_previous = merged.common == length
    match_idx = np.flatnonzero(
        matches_previous | np.append(matches_previous[1:], False)
    )
    # No string belongs to two passages, so sorting passages by position also sorts their strings.
    sort_order = np.lexsort((starts, keys))
    bounds = lengths_to_bounds(np.bincount(merged.passage)[sort_order])
    passage_offsets = np.empty(len(keys), np.int64)
    passage_offsets[sort_order] = bounds[:-1]
    positions = passage_offsets.take(
        merged.passage.take(match_idx)
    ) + merged.offset.take(match_idx)
    is_duplicate = np.zeros(bounds[-1], bool)
    is_duplicate[positions] = True
    is_duplicate[
        np.minimum.reduceat(positions, np.flatnonzero(~matches_previous[match_idx]))
    ] = False
    run_starts, run_lengths = find_consecutive_ranges(np.flatnonzero(is_duplicate))
    passage_idx = sort_order[np.searchsorted(bounds, run_starts, "right") - 1]
    doc_offsets = starts[passage_idx] + run_starts - passage_offsets[passage_idx]
    return make_record_batch(
        key=keys[passage_idx], start=doc_offsets, strings=run_lengths
    )


def _remove_spans(texts: pa.Array, spans: pa.Array, length: int) -> pa.Array:
    """Remove spans from texts. If partial characters remain, ``mended`` is the text without them."""
    results = []
    for batch in split_batch(make_record_batch(text=texts, spans=spans), 2**21):
        data, bounds = flatten_bytes(batch["text"])
        row_idx, flat_spans = flatten_lists(batch["spans"])
        starts = bounds[row_idx] + flat_spans.field("start").to_numpy()
        is_removed = range_coverage_mask(
            starts,
            starts + flat_spans.field("strings").to_numpy() + length - 1,
            len(data),
        )
        is_run_start = run_start_mask(is_removed)
        is_run_start[bounds[:-1][np.diff(bounds) > 0]] = True
        removed_counts = segment_sums(is_removed, bounds, np.int64)
        kept_bounds = lengths_to_bounds(np.diff(bounds) - removed_counts)
        kept_bytes = data[~is_removed]
        invalid_idx = np.flatnonzero(
            _partial_character_mask(data, is_removed, np.flatnonzero(is_run_start))[
                ~is_removed
            ]
        )
        invalid_bounds = np.searchsorted(invalid_idx, kept_bounds)
        valid_texts = to_binary_array(
            np.delete(kept_bytes, invalid_idx), kept_bounds - invalid_bounds
        )
        result = make_record_batch(
            n_removed=removed_counts,
            n_spans=segment_sums(is_removed & is_run_start, bounds, np.int64),
            kept=to_binary_array(kept_bytes, kept_bounds),
            mended=valid_texts.take(
                pa.array(np.arange(len(valid_texts)), mask=np.diff(invalid_bounds) == 0)
            ),
        )
        results.append(result.to_struct_array())
    return pa.concat_arrays(results)


def _partial_character_mask(
    data: np.ndarray, is_removed: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    is_continuation = np.append(data & 0xC0 == 0x80, False)
    starts = boundaries[is_continuation[boundaries]]
    ends = starts.copy()
    for _ in range(3):
        starts = starts - is_continuation[starts]
        ends = ends + is_continuation[ends]
    return range_coverage_mask(starts, ends, len(is_removed))
