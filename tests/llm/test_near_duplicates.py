"""Tests for near-duplicate grouping against brute force, and for HyperMinHash sketch statistics."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm import hyperminhash, near_duplicates
from tillroll.llm.arrays import lengths_to_bounds
from tillroll.llm.near_duplicates import near_duplicate_groups

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_groups(rows, threshold):
    rows = corpora.sort_rows(rows)
    word_lists = [corpora.split_words(text, lower=True) for _, text in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}
        for w in word_lists
    ]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        shared = len(shingle_sets[a] & shingle_sets[b])
        if shared and shared >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - shared
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    for index, (doc_id, _) in enumerate(rows):
        yield doc_id, len(shingle_sets[index]), rows[labels[index]][0], labels[
            index
        ] == index


def make_near_duplicate_rows(seed):
    """Build copies above and below the threshold, a long transitive chain, and templated texts."""
    rng = random.Random(seed)
    texts = [text for _, text in corpora.make_duplicate_rows(seed)]
    for size in (12, 40, 150, 400):
        base_text = corpora.random_text(rng, size)
        texts += [
            corpora.replace_random_words(rng, base_text, rng.randint(0, 1 + size // 40))
            for _ in range(25)
        ]
        texts += [base_text.upper(), f"{base_text} more", base_text.rpartition(" ")[0]]
    chain_words = corpora.random_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += ["a b c", "A  b\nC", "a b c d", "É", "é"]
    texts += ["a b c d e f g h i j", "a b c d e f g h i j k"]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("threshold", [0.85, 0.8, 1])
def test_groups_match_brute_force(spark, threshold):
    rows = make_near_duplicate_rows(1)
    groups_df = near_duplicate_groups(corpora.make_documents_df(spark, rows), threshold)
    assert count_by_value(groups_df, *RESULT_COLUMNS) == Counter(
        brute_force_groups(rows, threshold)
    )


def test_no_edges_are_lost_when_buckets_and_candidate_groups_exceed_tile_size(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_CHUNK_SKETCHES", 3)
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 2)
    rows = make_near_duplicate_rows(2)
    groups_df = near_duplicate_groups(corpora.make_documents_df(spark, rows), 0.85)
    assert count_by_value(groups_df, *RESULT_COLUMNS) == Counter(
        brute_force_groups(rows, 0.85)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))]
    groups_df = near_duplicate_groups(corpora.make_documents_df(spark, rows), 0.85)
    assert count_by_value(groups_df, *RESULT_COLUMNS) == Counter(
        [(1, 20, 1, True), (2, 17, 1, False), (3, 16, 3, True)]
    )


def test_handles_null_ids_duplicate_rows_long_texts_and_column_collisions(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, rows), "kept", "size", "root"
    )
    assert count_by_value(near_duplicate_groups(docs), *RESULT_COLUMNS) == Counter(
        brute_force_groups(rows, 0.8)
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpora.make_documents_df(spark, [])).collect() == []


def make_sketch_pairs(size, shared, num_pairs):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (num_pairs, 2 * size - shared), np.uint64
    )
    bounds = lengths_to_bounds(np.full(num_pairs, size))
    sides = (hashes[:, :size].ravel(), hashes[:, -size:].ravel())
    return [
        hyperminhash.build_sketches(hyperminhash.ShingleSets(side, bounds))
        for side in sides
    ]


@pytest.mark.parametrize(
    ("size", "shared"), [(13, 12), (37, 34), (370, 340), (3700, 3400)]
)
def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(size, shared):
    left, right = make_sketch_pairs(size, shared, 1000)
    lsh_params = hyperminhash.choose_lsh_bands(0.85)
    bands = [
        hyperminhash.band_hashes(side.registers, *lsh_params) for side in (left, right)
    ]
    assert (bands[0] == bands[1]).any(axis=1).all()
    assert hyperminhash.may_reach_threshold(left, right, 0.85).all()
    similarity, _ = hyperminhash.estimate_jaccard(left, right)
    assert similarity.mean() == pytest.approx(shared / (2 * size - shared), abs=0.01)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left, right = make_sketch_pairs(1000, 0, 5000)
    observed = (
        ((left.registers == right.registers) & (left.registers != 0)).sum(axis=1).mean()
    )
    expected = hyperminhash.expected_collisions(left.sizes, right.sizes).mean()
    assert observed == pytest.approx(expected, rel=0.2)


def test_register_encodes_leading_zeros_and_mantissa():
    hashes = np.array([3 << 56 | 0b1_0000000101 << 40, 3 << 56 | 1 << 55], np.uint64)
    registers = hyperminhash.build_sketches(
        hyperminhash.ShingleSets(hashes, np.array([0, 2]))
    ).registers
    assert divmod(int(registers[0, 3]), 1024) == (1 + 5, 0b101)
    assert np.count_nonzero(registers) == 1
    assert hyperminhash.build_shingle_sets(
        pa.array([b"", b"a a a a a a"]), 5
    ).sizes.tolist() == [0, 1]
