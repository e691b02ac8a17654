"""Round-trip tests for the range coder and the token archive. All corruption is simulated."""

import os
import random
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    make_duplicate_rows,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.rows import count_by_value
from tillroll.llm import queries, range_coder
from tillroll.llm.byte_tokens import ByteLevelEncoder, create_encoder
from tillroll.llm.token_archive import Block, CorruptBlockError, TokenArchive
from tillroll.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return tokenizer_path(queries.LOSSLESS_TOKENIZER)


def reference_token_rows(rows, tokenizer_file: str) -> list[tuple]:
    """Return each document's id, start offset, token count and token ids using the tokenizer directly."""
    rows = sort_rows(rows)
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    starts = accumulate(map(len, ids), initial=0)
    return [
        (row[0], start, len(doc_tokens), doc_tokens.tobytes())
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    encoded = range_coder.encode(ids, vocab_size)
    assert np.array_equal(range_coder.decode(encoded, len(ids), vocab_size), ids)
    return 8 * len(encoded) / max(len(ids), 1)


@pytest.mark.parametrize("count", [0, 1, 2, 513, 20_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, range_coder.MAX_VOCABULARY])
def test_range_coder_round_trips_arbitrary_ids(count, vocabulary):
    rng = np.random.default_rng(count)
    ids = rng.integers(vocabulary, size=count)
    ids[: count // 2] = rng.choice([0, vocabulary - 1], count // 2, p=[0.01, 0.99])
    bits_per_id(ids, vocabulary)


def test_each_context_order_captures_patterns_lower_orders_miss():
    rng, size = np.random.default_rng(0), 2**17
    frequent_ids = rng.choice(50_000, 64, replace=False)
    assert 6 < bits_per_id(rng.choice(frequent_ids, size), 50_000) < 6.6

    # Order 1: every other id is random and determines the next one.
    random_ids = rng.integers(1024, size=size // 2)
    assert (
        5
        < bits_per_id(np.column_stack([random_ids, random_ids + 1024]).ravel(), 50_000)
        < 6.5
    )

    # Order 2: two ids are random, and both are needed to determine the third.
    first, second = rng.integers(16, size=(2, size // 3))
    triples = np.column_stack([first, second + 16, (first + second) % 16 + 32]).ravel()
    assert 8 / 3 < bits_per_id(triples, 50_000) < 4.4 < np.log2(48)


def test_encoded_format_is_stable():
    ids = np.arange(5000) ** 2 % 97 * (np.arange(5000) % 7)
    assert zlib.crc32(range_coder.encode(ids, 1000)) == 0xC7817D1F


@pytest.mark.parametrize(
    ("ids", "vocabulary"), [([5], 5), ([-1], 5), ([0], 0), ([0], 2**20)]
)
def test_rejects_out_of_range_ids_and_vocabulary_sizes(ids, vocabulary):
    with pytest.raises(ValueError, match="between"):
        range_coder.encode(np.array(ids), vocabulary)


def test_block_detects_truncation_or_bit_flip_at_every_offset():
    data = Block(
        pa.array([7, None]), np.array([3, 2]), np.arange(5, dtype="<u4")
    ).to_bytes(9)
    assert Block.from_bytes(data).doc_ids.to_pylist() == [7, None]
    for offset in range(len(data)):
        for corrupted in (
            data[:offset],
            data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :],
        ):
            with pytest.raises(CorruptBlockError):
                Block.from_bytes(corrupted)


def test_byte_level_encoder_matches_tokenizer_with_cold_and_warm_cache(tokenizer_file):
    fragments = [
        " ",
        "\n",
        " ",
        "\x1c",
        "a",
        "é",
        "7",
        "'",
        "s",
        ".",
        "<|endoftext|>",
        "字",
    ]
    texts = [
        "".join(combination)
        for size in range(5)
        for combination in product(fragments, repeat=size)
    ]
    rng = random.Random(0)
    fragments = [
        *fragments[:10],
        "\t",
        "\r",
        "\x0b",
        " ",
        "'ll",
        "ing",
        "×",
        "ǅ",
        "́",
        "😀",
        "²",
    ]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(3000)]
    encoder = create_encoder(Path(tokenizer_file).read_text())
    assert isinstance(encoder, ByteLevelEncoder)
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    for _ in ("new", "remembered"):
        ids, bounds = encoder.encode(pa.array(texts, pa.binary()))
        assert [doc_tokens.tolist() for doc_tokens in np.split(ids, bounds[1:-1])] == [
            e.ids for e in expected
        ]


@pytest.mark.parametrize("name", [queries.LOSSLESS_TOKENIZER, queries.TOKENIZER])
def test_documents_round_trip_in_order_across_blocks(spark, tmp_path, name):
    rows = make_duplicate_rows(1)
    archive = TokenArchive(spark, f"{tmp_path}/tokens")
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "ids", "n_tokens", "file"
    )
    archive.write(docs, tokenizer_path(name), end_id=0, block_ids=1000)
    expected = reference_token_rows(rows, tokenizer_path(name))
    assert count_by_value(archive.read()) == count_by_value(expected)
    assert archive.blocks().count() > len(count_by_value(archive.blocks(), "file")) > 1
    assert count_by_value(
        archive.read(expected[9][1], expected[11][1] + 1)
    ) == count_by_value(expected[9:12])
    with pytest.raises(FileExistsError):
        archive.write(docs, tokenizer_path(name), end_id=0)


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, None), (2, "")], []], ids=len
)
def test_edge_case_ids_long_texts_and_empty_tables_round_trip(
    spark, tmp_path, tokenizer_file, rows
):
    archive = TokenArchive(spark, f"{tmp_path}/tokens")
    with pytest.raises(FileNotFoundError):
        archive.read()
    archive.write(make_documents_df(spark, rows), tokenizer_file, end_id=0)
    assert count_by_value(archive.read()) == count_by_value(
        reference_token_rows(rows, tokenizer_file)
    )


def test_corruption_is_isolated_to_affected_block(spark, tmp_path, tokenizer_file):
    rows = make_duplicate_rows(2)
    archive = TokenArchive(spark, str(tmp_path / "tokens"))
    archive.write(
        make_documents_df(spark, rows), tokenizer_file, end_id=0, block_ids=500
    )
    first_block = archive.blocks().filter("start = 0").first()
    with open(os.path.join(archive.folder, first_block.file), "r+b") as file:
        file.seek(first_block.size - 4)
        file.write(b"oops")
    assert count_by_value(archive.damaged_blocks(), "file", "offset") == count_by_value(
        [(first_block.file, 0)]
    )
    intact_rows = reference_token_rows(rows, tokenizer_file)[first_block.n_docs :]
    assert count_by_value(archive.read(start=first_block.n_ids)) == count_by_value(
        intact_rows
    )
    with pytest.raises(Exception, match=f"{first_block.file} at byte 0"):
        archive.read(end=1).collect()


def test_archived_tokens_query_matches_tokenizer(spark, small_tables, tokenizer_file):
    table = pq.read_table(f"{small_tables}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    expected = [
        (*row, zlib.crc32(ids))
        for *row, ids in reference_token_rows(rows, tokenizer_file)
    ]
    result = queries.archived_tokens(spark, small_tables)
    assert count_by_value(
        result, "doc_id", "start", "n_tokens", "ids_crc32"
    ) == count_by_value(expected)
