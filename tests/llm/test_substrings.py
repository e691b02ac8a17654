"""Test removal of repeated word windows against a brute-force count of every window."""

from collections import Counter

import pytest

from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm.substrings import get_level_lengths, remove_repeated_windows

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, window):
    word_lists = [corpora.split_words(text) for _, text in rows]
    counts = Counter(
        tuple(words[i : i + window])
        for words in word_lists
        for i in range(len(words) - window + 1)
    )
    for (doc_id, _), words in zip(rows, word_lists):
        removed_indices = set()
        for i in range(len(words) - window + 1):
            if counts[tuple(words[i : i + window])] > 1:
                removed_indices.update(range(i, i + window))
        kept_bytes = b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), kept_bytes.decode()


@pytest.mark.parametrize(("window", "first_level"), [(35, 8), (50, 1), (3, 8), (16, 4)])
def test_matches_brute_force_reference(spark, window, first_level):
    rows = corpora.make_duplicate_rows(window)
    deduped_df = remove_repeated_windows(
        corpora.make_documents_df(spark, rows), window, first_level
    )
    assert count_by_value(deduped_df, *RESULT_COLUMNS) == Counter(
        reference_substring_dedup(rows, window)
    )


def test_keeps_repeat_one_word_shorter_than_window(spark):
    words = [f"w{number}" for number in range(35)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join([*words[:34], "other"])),
        (3, " ".join(words[1:])),
    ]
    assert count_by_value(
        remove_repeated_windows(corpora.make_documents_df(spark, rows)), "n_removed"
    ) == {(0,): 3}


def test_handles_null_ids_duplicate_rows_long_texts_and_clashing_columns(spark):
    rows = corpora.make_edge_case_rows()
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, rows), "N_Words", "cut"
    )
    deduped_df = remove_repeated_windows(docs)
    assert count_by_value(deduped_df, *RESULT_COLUMNS) == Counter(
        reference_substring_dedup(rows, 35)
    )
    assert count_by_value(deduped_df, "key", "spans", "cut") == {
        ("extra",) * 3: len(rows)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_windows(corpora.make_documents_df(spark, [])).collect() == []


def test_level_lengths_double_up_to_window_size():
    assert get_level_lengths(35, 8) == [8, 16, 32, 35]
    assert get_level_lengths(4, 8) == [4]
