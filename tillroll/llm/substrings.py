"""Word-level substring deduplication using progressively doubled window lengths.

A long window can only repeat if the shorter windows inside it do. The search therefore starts with
short windows, and each level passes only the remaining candidate runs to the next, which compares
them at twice the length. Most text is pruned at the first level.

Each candidate is tested only by its minimizer, the sub-window with the smallest fingerprint. Equal
candidates have the same minimizer, so no duplicate is missed, and adjacent candidates usually
share one, so the first level shuffles about one record per fifteen words.

The texts are shuffled once, into buckets. A run stores only its position and is joined to the
bucketed text whenever its words are needed.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    struct,
    substring,
)

from tillroll.llm.arrays import (
    make_record_batch,
    lengths_to_bounds,
    run_start_mask,
    range_coverage_mask,
    flatten_lists,
    segment_sums,
    split_batch,
    find_consecutive_ranges,
    iter_text_batches,
)
from tillroll.llm.keyed import add_unique_key
from tillroll.llm.packets import Columns, filter_by_fingerprint_frequency
from tillroll.llm.steps import passing_steps, store, materialize_bucketed, task_count
from tillroll.llm.words import (
    Words,
    mix64,
    sliding_argmin,
    split_words,
    window_hashes,
    window_starts,
)

_RUNS_SCHEMA = "key long, start long, words long, offset long, size long"
_BYTES_PER_WORD = 6
_BUCKET_BYTES = 32 * 2**20
_FULL_TEXT_RUN = {"start": 0, "words": 0, "offset": 0, "size": 2**31 - 1}


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, first_level: int = 8
) -> DataFrame:
    """Remove every word covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared byte for byte. All occurrences are removed,
    including the first, and repeats within a document count. Windows are matched against the
    original input. Texts shorter than the window lose no words; duplicate rows count as copies of
    each other. Texts are never split, so a task needs memory of up to 50 times its longest text.

    Args:
        window: Minimum length, in words, of a repeat to remove.
        first_level: Window length at the first level. Affects performance only, not the result.

    Returns:
        The documents with ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words
        joined by single spaces).
    """
    if min(window, first_level) < 1:
        raise ValueError("window and first_level must be positive")
    corpus = add_unique_key(docs)
    num_buckets = task_count(docs.sparkSession, corpus.size, _BUCKET_BYTES)
    bucketed_df = materialize_bucketed(corpus.rows, "key", num_buckets)

    def group_by_document(runs: DataFrame) -> DataFrame:
        spans_col = collect_list(struct(*runs.drop("key").columns)).alias("spans")
        return (
            runs.repartition(num_buckets, "key")
            .groupBy("key")
            .agg(spans_col)
            .hint("shuffle_hash")
        )

    def with_text(runs: DataFrame) -> DataFrame:
        texts = bucketed_df.select("key", corpus.text.alias("text")).join(
            group_by_document(runs), "key"
        )
        run_text = substring(
            "text", col("offset").cast("int") + 1, col("size").cast("int")
        )
        return texts.select("key", "text", inline("spans")).withColumn("text", run_text)

    full_text_cols = (
        lit(value).cast("long").alias(name) for name, value in _FULL_TEXT_RUN.items()
    )
    candidates = bucketed_df.select("key", *full_text_cols)
    num_words = corpus.size // _BYTES_PER_WORD
    with passing_steps(docs.sparkSession) as materialize:
        for length in get_level_lengths(window, first_level):
            candidates = materialize(
                _filter_candidate_runs(candidates, with_text, num_words, window, length)
            )
            num_words = candidates.agg(F.sum("words")).first()[0]
            if not num_words:
                break
        repeats_df = group_by_document(
            store(candidates.select("key", "start", "words"))
        )
    remove_spans_udf = arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept binary"
    )
    result_df = bucketed_df.join(repeats_df, "key", "left").withColumn(
        "cut", remove_spans_udf(corpus.text, "spans")
    )
    return corpus.output(
        result_df,
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        kept_text=col("cut.kept").cast("string"),
    )


def get_level_lengths(window: int, first_level: int) -> list[int]:
    """Return the window length for each level, doubling from ``first_level`` up to ``window``."""
    lengths = [min(first_level, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))
    return lengths


def _filter_candidate_runs(
    candidates: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    num_words: int,
    window: int,
    length: int,
) -> DataFrame:
    """Return the runs of candidate windows whose minimizer of ``length`` words is repeated."""
    unique_minimizers = filter_by_fingerprint_frequency(
        with_text(candidates),
        partial(_build_minimizer_records, window=window, length=length),
        ["print", "key", "start", "place"],
        expected=2 * num_words // (window - length + 2),
        repeated=False,
    )
    unique_positions = unique_minimizers.groupBy("key", "start").agg(
        collect_list("place").alias("unique")
    )
    return with_text(
        candidates.join(unique_positions, ["key", "start"], "left")
    ).mapInArrow(
        partial(_build_candidate_runs, window=window, length=length), _RUNS_SCHEMA
    )


def _select_minimizers(
    words: Words, window: int, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate start positions, their minimizer positions and all sub-window fingerprints."""
    hashes = window_hashes(words.hashes(), length)
    starts = window_starts(words.bounds, window)
    return starts, sliding_argmin(hashes, window - length + 1)[starts], hashes


def _build_minimizer_records(rows: pa.RecordBatch, window: int, length: int) -> Columns:
    words = split_words(rows["text"])
    _, minimizers, hashes = _select_minimizers(words, window, length)
    minimizers = minimizers[run_start_mask(minimizers)]
    row_idx = np.searchsorted(words.bounds, minimizers, "right") - 1
    keys = rows["key"].to_numpy()
    starts = rows["start"].to_numpy()
    # Minimizer fingerprints are biased toward small values, so rehash them to avoid skew.
    return [
        mix64(hashes[minimizers]),
        keys[row_idx],
        starts[row_idx],
        minimizers - words.bounds[row_idx],
    ]


def _build_candidate_runs(
    batches: Iterator[pa.RecordBatch], window: int, length: int
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        words = split_words(batch["text"])
        starts, minimizers, hashes = _select_minimizers(words, window, length)
        row_idx, positions = flatten_lists(batch["unique"])
        is_unique = np.zeros(len(hashes), bool)
        is_unique[words.bounds[row_idx] + positions.to_numpy()] = True
        candidate_starts = starts[~is_unique[minimizers]]
        # Add the row index so that windows from adjacent rows do not merge into one run.
        row_idx = np.searchsorted(words.bounds, candidate_starts, "right") - 1
        run_starts, run_lengths = find_consecutive_ranges(candidate_starts + row_idx)
        row_idx = row_idx[lengths_to_bounds(run_lengths)[:-1]]
        run_starts = run_starts - row_idx
        run_lengths = run_lengths + window - 1
        # Account for the space that precedes each row's text in the word buffer.
        text_offsets = (
            lengths_to_bounds(pc.binary_length(batch["text"]).to_numpy())[row_idx]
            + row_idx
            + 1
        )
        yield make_record_batch(
            key=batch["key"].to_numpy()[row_idx],
            start=batch["start"].to_numpy()[row_idx]
            + run_starts
            - words.bounds[row_idx],
            words=run_lengths,
            offset=batch["offset"].to_numpy()[row_idx]
            + words.starts[run_starts]
            - text_offsets,
            size=words.ends[run_starts + run_lengths - 1] - words.starts[run_starts],
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for batch in split_batch(make_record_batch(text=texts, spans=spans), 2**20):
        words = split_words(batch["text"])
        row_idx, flat_spans = flatten_lists(batch["spans"])
        starts = words.bounds[row_idx] + flat_spans.field("start").to_numpy()
        is_removed = range_coverage_mask(
            starts, starts + flat_spans.field("words").to_numpy(), words.bounds[-1]
        )
        removed_counts = segment_sums(is_removed, words.bounds, np.int64)
        kept_words = pa.ListArray.from_arrays(
            lengths_to_bounds(words.counts - removed_counts).astype(np.int32),
            words.take(np.flatnonzero(~is_removed)),
        )
        result = make_record_batch(
            n_words=words.counts,
            n_removed=removed_counts,
            kept=pc.binary_join(kept_words, b" "),
        )
        results.append(result.to_struct_array())
    return pa.concat_arrays(results)
