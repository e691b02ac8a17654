"""Test BWT merging against a full suffix sort and deduplication against a set-based reference."""

import os
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tillroll.llm import bwt, suffix_dedup
from tillroll.llm.arrays import flatten_bytes
from tillroll.llm.suffix_dedup import remove_repeated_bytes

PASSAGES = st.lists(
    st.text("ab\0é", max_size=30).map(str.encode), min_size=1, max_size=5
)


def reference_suffix_dedup(rows, length):
    seen = set()
    for doc_id, text in corpora.sort_rows(rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                removed_mask[i : i + length] = b"\1" * length
            seen.add(data[i : i + length])
        kept_bytes = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        spans = groupby(zip(data, removed_mask), lambda pair: pair[1])
        spans = [(removed, bytes(byte for byte, _ in span)) for removed, span in spans]
        kept_text = "".join(
            span.decode(errors="ignore") for removed, span in spans if not removed
        )
        yield doc_id, len(data), sum(removed_mask), sum(
            removed for removed, _ in spans
        ), kept_bytes, kept_text


def collect_results(deduped_df):
    result_df = deduped_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_text"
    )
    return Counter((*row[:4], bytes(row[4]), row[5]) for row in result_df.collect())


@settings(max_examples=200, deadline=None)
@given(st.lists(PASSAGES, min_size=1, max_size=4), st.sampled_from([3, 100]))
def test_merged_shards_match_full_suffix_sort(shards, depth):
    passages = [passage for shard in shards for passage in shard]
    transforms = [
        bwt.transform(*flatten_bytes(pa.array(shard, pa.binary()))) for shard in shards
    ]
    merged = bwt.merge(transforms, depth)
    suffixes = sorted(
        (passage[offset:], index, offset)
        for index, passage in enumerate(passages)
        for offset in range(len(passage) + 1)
    )
    actual = [
        passages[index][offset:] for index, offset in zip(merged.passage, merged.offset)
    ]
    assert [suffix[:depth] for suffix in actual] == [
        suffix[:depth] for suffix, _, _ in suffixes
    ]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), depth) for pair in zip(actual, actual[1:])
    ]
    assert merged.common.tolist() == [0, *expected_lcp]
    if depth == 100:
        unsharded_bwt = bwt.transform(*flatten_bytes(pa.array(passages, pa.binary())))
        assert np.array_equal(merged.symbols, unsharded_bwt)


@pytest.mark.parametrize("depth", [8, 37, 100, 127, 300])
def test_long_matches_are_merged_exactly_in_logarithmic_passes(depth, monkeypatch):
    text = bytes(np.random.default_rng(depth).integers(97, 100, 400, np.uint8))
    passages = [
        text,
        text,
        *(text[:size] + b"z" * (size % 2) for size in range(1, 400, 7)),
    ]
    shards = [pa.array(passages[start::3], pa.binary()) for start in range(3)]
    transforms = [bwt.transform(*flatten_bytes(shard)) for shard in shards]
    widths, original_refine = [], bwt._Pass.refine
    monkeypatch.setattr(
        bwt._Pass,
        "refine",
        lambda self, *args: widths.append(self.width) or original_refine(self, *args),
    )
    merged = bwt.merge(transforms, depth)
    assert len(widths) <= np.log2(depth)
    sharded_passages = [passage for shard in shards for passage in shard.to_pylist()]
    actual = [
        sharded_passages[index][offset : offset + depth]
        for index, offset in zip(merged.passage, merged.offset)
    ]
    assert actual == sorted(
        passage[i : i + depth]
        for passage in sharded_passages
        for i in range(len(passage) + 1)
    )
    expected_lcp = np.array(
        [0, *(len(os.path.commonprefix(pair)) for pair in zip(actual, actual[1:]))]
    )
    assert np.array_equal(merged.common, expected_lcp)
    for threshold in (depth // 2, depth):
        approx_lcp = bwt.merge(transforms, depth, exact_from=threshold).common
        assert np.all(
            np.where(
                expected_lcp >= threshold,
                approx_lcp == expected_lcp,
                approx_lcp <= expected_lcp,
            )
        )


@pytest.mark.parametrize(
    ("length", "crowd"), [(100, 500), (100, 2), (12, 3), (300, 500)]
)
def test_matches_brute_force_reference(spark, length, crowd):
    rows = corpora.make_duplicate_rows(length + crowd)
    deduped_df = remove_repeated_bytes(
        corpora.make_documents_df(spark, rows), length, crowd
    )
    assert collect_results(deduped_df) == Counter(reference_suffix_dedup(rows, length))


def test_ordinary_repeats_are_detected_only_by_merge_step(spark, monkeypatch):
    def stub_no_repeats(passages, length):
        return passages.select("key", "start", "strings").limit(0)

    monkeypatch.setattr(suffix_dedup, "_repeats_among", stub_no_repeats)
    deduped_df = remove_repeated_bytes(
        corpora.make_documents_df(spark, corpora.make_duplicate_rows(600))
    )
    assert deduped_df.filter("n_removed > 0").isEmpty()


def test_periodic_text_keeps_only_first_period(spark):
    deduped_df = remove_repeated_bytes(
        corpora.make_documents_df(spark, [(1, "abc" * 100)])
    )
    assert collect_results(deduped_df) == {(1, 300, 297, 1, b"abc", "abc"): 1}


def test_handles_null_ids_duplicate_rows_long_texts_and_clashing_columns(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, rows), "n_spans", "group"
    )
    assert collect_results(remove_repeated_bytes(docs)) == Counter(
        reference_suffix_dedup(rows, 100)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(corpora.make_documents_df(spark, [])).collect() == []
