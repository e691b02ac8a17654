"""Test tokenized pieces against the tokenizer and sequence packing against best-fit decreasing."""

import random
import subprocess
import sys
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpora
from tillroll.llm import tokens
from tillroll.llm.packing import assemble_sequences, assign_sequences
from tillroll.llm.packing_plan import plan_packing
from tillroll.llm.queries import TOKENIZER
from tillroll.llm.tokens import tokenize_into_pieces, tokenizer_path

EDGE_CASE_TEXTS = [
    "it's a.b, (c)d's 12",
    "é ́x J̌",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "ΟΔΟΣ\x85ς",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER))


def validate_and_count_sequences(placements, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def count_planned_sequences(lengths, capacity, **options):
    sorted_lengths = sorted(lengths, reverse=True)
    placements = {}
    for p in plan_packing(Counter(lengths), capacity, **options):
        for n in range(p.pieces):
            assert (
                sorted_lengths[p.first_rank + n] == p.length
                and p.first_rank + n not in placements
            )
            sequence_index, slot = divmod(n, p.per_sequence)
            offset = p.offset + slot * p.length
            placements[p.first_rank + n] = (
                p.first_sequence + sequence_index,
                offset,
                p.length,
            )
    assert len(placements) == len(lengths)
    return validate_and_count_sequences(placements.values(), capacity)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 50)), st.integers(1, 12), st.sampled_from([0.1, 1 / 3, 0.5])
)
def test_plan_places_each_piece_exactly_once(lengths, groups, large_share):
    count_planned_sequences(lengths, 50, groups=groups, large_share=large_share)


def optimal_sequence_count(lengths, capacity, free_space=()):
    """Return the minimum sequence count, found by exhaustive search.

    Each piece is tried in every sequence it fits in and in a new sequence.
    """
    if not lengths:
        return len(free_space)
    length, *rest = lengths
    candidates = [
        i
        for i, space in enumerate(free_space)
        if space >= length and space not in free_space[:i]
    ]
    choices = [
        (*free_space[:i], free_space[i] - length, *free_space[i + 1 :])
        for i in candidates
    ]
    return min(
        optimal_sequence_count(rest, capacity, c)
        for c in [*choices, (*free_space, capacity - length)]
    )


def test_small_inputs_are_packed_near_optimally():
    rng = random.Random(3)
    cases = [[rng.randint(8, 30) for _ in range(rng.randint(1, 9))] for _ in range(200)]
    excess = Counter(
        count_planned_sequences(case, 50) - optimal_sequence_count(case, 50)
        for case in cases
    )
    assert set(excess) <= {0, 1} and excess[0] >= 190


def test_lognormal_lengths_pack_close_to_lower_bound():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(30_000)]
    assert count_planned_sequences(lengths, 2048) <= 1.001 * sum(lengths) / 2048


def test_planning_many_sizes_completes_after_fork():
    program = """
import subprocess, sys
from tillroll.llm.packing_plan import plan_packing
subprocess.run([sys.executable, "-c", ""], preexec_fn=lambda: None)
plan_packing(dict.fromkeys(range(700, 1700), 10), 2048)
"""
    repo_root = Path(__file__).resolve().parents[2]
    subprocess.run(
        [sys.executable, "-c", program], cwd=repo_root, check=True, timeout=60
    )


def test_plan_outperforms_best_fit_on_adversarial_input():
    lengths = [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200
    assert best_fit_decreasing(lengths, 1000) == 1100
    assert count_planned_sequences(lengths, 1000, large_share=0.2) == 900


@settings(deadline=None, max_examples=30)
@given(st.lists(st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1))
def test_encode_by_words_matches_tokenizer(tokenizer, texts):
    encoder = tokens.Encoder("")
    encoder._tokenizer = tokenizer
    for batch in (texts[::2], texts):
        ids, bounds = encoder.encode_by_words(
            pa.array([text.encode() for text in batch])
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])
        ] == expected


@pytest.mark.parametrize("by_words", [True, False])
def test_sequences_preserve_all_document_tokens(spark, tokenizer, by_words):
    rows = [*corpora.make_duplicate_rows(3), *corpora.make_edge_case_rows()]
    rows += [*enumerate(EDGE_CASE_TEXTS), (7, "a " * 255)]
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, rows), "length"
    )
    pieces = tokenize_into_pieces(docs, tokenizer_path(TOKENIZER), 256, 0, by_words)
    placements = assign_sequences(
        corpora.with_clashing_columns(pieces.drop("start"), "offset"), 256
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, n // 256, *ids[n : n + 256]) for n in range(0, len(ids), 256)
        )

    assembled = assemble_sequences(placements).collect()
    sequences = {row.sequence_id: np.frombuffer(row.ids, "<u4") for row in assembled}
    placements = placements.collect()
    actual = Counter(
        (
            p.doc_id,
            p.piece,
            *sequences[p.sequence_id][p.offset : p.offset + p.length].tolist(),
        )
        for p in placements
    )
    assert actual == expected
    count = validate_and_count_sequences(
        [(p.sequence_id, p.offset, p.length) for p in placements], 256
    )
    assert count <= best_fit_decreasing([p.length for p in placements], 256) + 1


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    pieces = tokenize_into_pieces(
        corpora.make_documents_df(spark, []), tokenizer_path(TOKENIZER), 8, 0
    )
    assert assign_sequences(pieces, 8).collect() == []
    oversized_df = spark.createDataFrame(
        [(1, 0, 9)], "doc_id long, piece int, length long"
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        assign_sequences(oversized_df, 8)
