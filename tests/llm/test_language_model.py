"""Tests that check the trie against dicts and n-gram scores against a count-based reference."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm import language_model, packets
from tillroll.llm.arrays import radix_argsort
from tillroll.llm.language_model import (
    NgramModel,
    score_documents,
    train_and_score,
    train_ngram_model,
)
from tillroll.llm.trie import NOT_FOUND, EliasFano, Trie

NUMBERS = st.one_of(st.integers(0, 40), st.integers(0, 2**62))
TRIGRAMS = st.tuples(*[st.one_of(st.integers(1, 4), st.integers(1, 2**30))] * 3)


@settings(deadline=None)
@given(st.lists(NUMBERS).map(sorted), st.lists(NUMBERS))
def test_elias_fano_round_trips_values_and_finds_successors(values, queries):
    values, queries = np.array(values, np.int64), np.array(queries + values, np.int64)
    sequence = EliasFano(np.frombuffer(EliasFano.encode(values), np.uint8))
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(sequence.successor(queries), np.searchsorted(values, queries))


@settings(deadline=None)
@given(st.lists(st.tuples(NUMBERS, NUMBERS, NUMBERS)))
def test_radix_argsort_is_stable_for_any_key_width(rows):
    order = radix_argsort(*np.array(rows, np.int64).reshape(-1, 3).T)
    assert order.tolist() == sorted(range(len(rows)), key=rows.__getitem__)


def test_elias_fano_encoding_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**27, 2**17))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 10 + 2.1


def test_elias_fano_searches_long_sequence_without_full_decode():
    rng = np.random.default_rng(1)
    # A long run of duplicates and a large gap produce all-ones and all-zeros pages.
    values = np.sort(np.r_[rng.integers(0, 2**28, 2**20), [77] * 9000, 2**29])
    data = np.frombuffer(EliasFano.encode(values), np.uint8)
    indices = np.r_[0, 5000, rng.integers(0, len(values), 4), len(values) - 1]
    queries = np.r_[values[indices], values[indices] + 1, 3 * 2**27]
    expected = np.searchsorted(values, queries)
    tracemalloc.start()
    sequence = EliasFano(data)
    decoded = sequence[indices]
    successors = sequence.successor(queries)
    matches = sequence.find(queries)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(decoded, values[indices]) and np.array_equal(
        successors, expected
    )
    assert np.array_equal(
        matches, np.where(np.isin(queries, values), expected, NOT_FOUND)
    )
    assert peak_bytes < len(data) / 5


@settings(deadline=None)
@given(st.sets(TRIGRAMS).map(sorted), st.lists(TRIGRAMS))
def test_trie_finds_exactly_the_stored_prefixes(ngrams, extra_queries):
    def to_columns(rows):
        return list(np.array(rows, np.int64).reshape(-1, 3).T)

    queries = [*ngrams, *extra_queries, (0, 0, 0), *((a, b, 0) for a, b, _ in ngrams)]
    nodes_by_depth = Trie(Trie.encode(to_columns(ngrams), [])).walk(to_columns(queries))
    for depth, nodes in enumerate(nodes_by_depth, 1):
        node_by_prefix = {
            prefix: i
            for i, prefix in enumerate(sorted({ngram[:depth] for ngram in ngrams}))
        }
        assert nodes.tolist() == [
            node_by_prefix.get(ngram[:depth], NOT_FOUND) for ngram in queries
        ]


def reference_scores(training_rows, rows, discounts):
    def extract_ngrams(text, order):
        tokens = [None] * (order - 1) + corpora.split_words(text, lower=True) + [None]
        return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]

    orders = range(1, len(discounts) + 2)
    counts = Counter(
        g for _, text in training_rows for n in orders for g in extract_ngrams(text, n)
    )
    context_totals = Counter()
    distinct_successors = Counter()
    for ngram, count in counts.items():
        context_totals[ngram[:-1]] += count
        distinct_successors[ngram[:-1]] += 1
    for doc_id, text in rows:
        ngrams, base_score, score = extract_ngrams(text, orders[-1]), 0, 0
        for ngram in ngrams:
            probability = (counts[ngram[-1:]] + 1) / (
                context_totals[()] + distinct_successors[()] + 1
            )
            base_score += math.log10(probability)
            for order, discount in enumerate(discounts, 2):
                if total := context_totals[ngram[-order:-1]]:
                    discounted_count = max(counts[ngram[-order:]] - discount, 0)
                    probability = (
                        discounted_count
                        + discount * distinct_successors[ngram[-order:-1]] * probability
                    ) / total
            score += math.log10(probability)
        yield doc_id, len(ngrams), sum(
            counts[ngram[-1:]] > 0 for ngram in ngrams
        ), base_score, score


def assert_scores(scored_df, expected):
    columns = ("doc_id", "n_tokens", "n_known", "base_score", "score")
    actual = sorted(
        count_by_value(scored_df, *columns).elements(), key=lambda row: str(row[:3])
    )
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=lambda row: str(row[:3])), strict=True
    ):
        assert actual_row[:3] == expected_row[:3]
        assert actual_row[3] == pytest.approx(expected_row[3], rel=1e-9)
        # Quantization adds a small error per token, in either direction.
        assert actual_row[4] == pytest.approx(
            expected_row[4], abs=0.04 + 0.012 * actual_row[1]
        )


@pytest.mark.parametrize("discounts", [(0.9, 1.0), (0.5, 0.7, 0.8), ()])
def test_scores_match_reference(spark, monkeypatch, discounts):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 2000)
    rows = [*corpora.make_duplicate_rows(5), (-99, "Mixed CASE mixed case É é")]
    training_rows = rows[::2] + rows[-1:]
    model = train_ngram_model(
        corpora.make_documents_df(spark, training_rows), discounts=discounts
    )
    scored_df = score_documents(corpora.make_documents_df(spark, rows), model)
    assert_scores(scored_df, reference_scores(training_rows, rows, discounts))


def test_train_and_score_excludes_held_out_rows_from_training(spark):
    rows = corpora.make_duplicate_rows(6)
    docs = corpora.make_documents_df(spark, rows).selectExpr(
        "*", "nullif(doc_id % 3, 1) = 0 AS apart"
    )
    _, scored_df = train_and_score(docs, "apart")
    assert_scores(
        scored_df,
        reference_scores([row for row in rows if row[0] % 3], rows, (0.9, 1.0)),
    )


def test_scores_match_reference_when_lookups_are_merged_in_multi_stage_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 2000)
    monkeypatch.setattr(language_model, "task_count", lambda *_: 5)
    monkeypatch.setattr(packets, "FAN_OUT", 2)
    rows = corpora.make_duplicate_rows(7)
    docs = (
        corpora.make_documents_df(spark, rows)
        .selectExpr("*", "doc_id % 3 = 0 AS apart")
        .coalesce(2)
    )
    model, scored_df = train_and_score(docs, "apart", discounts=[0.9])
    assert packets.group_sizes(model.shards[-1]) == [4, 2, 1]
    assert_scores(
        scored_df, reference_scores([row for row in rows if row[0] % 3], rows, [0.9])
    )


def test_saved_model_can_be_loaded_but_not_overwritten(spark, tmp_path):
    rng = random.Random(0)
    docs = corpora.make_documents_df(
        spark, [(doc_id, corpora.random_text(rng, 30)) for doc_id in range(5)]
    )
    model_dir = str(tmp_path / "a model")
    assert train_ngram_model(docs, model_dir) == NgramModel.load(spark, model_dir)
    with pytest.raises(FileExistsError):
        train_ngram_model(docs, model_dir)


def test_handles_null_ids_duplicate_rows_long_texts_and_column_collisions(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, rows), "score", "block"
    )
    scored_df = score_documents(docs, train_ngram_model(docs))
    assert_scores(scored_df, reference_scores(rows, rows, (0.9, 1.0)))


def test_model_trained_on_empty_input_has_empty_vocabulary(spark):
    empty_df = corpora.make_documents_df(spark, [])
    model = train_ngram_model(empty_df)
    assert score_documents(empty_df, model).collect() == []
    scored_df = score_documents(corpora.make_documents_df(spark, [(1, "a b")]), model)
    assert count_by_value(scored_df, "n_tokens", "n_known", "base_score", "score") == {
        (3, 0, 0.0, 0.0): 1
    }
