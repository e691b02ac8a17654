"""Test the built-in queries on sample tables against reference SQL or held-out quality metrics."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparison import assert_matches_sql
from tests.llm import corpora
from tests.llm.test_language_model import assert_scores, reference_scores
from tests.llm.test_packing import validate_and_count_sequences
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.rows import count_by_value, table
from tillroll.llm import queries
from tillroll.llm.language_model import DISCOUNTS
from tillroll.llm.tokens import tokenizer_path

ROWS = [
    *corpora.make_duplicate_rows(3),
    (-99, " ".join(f"w{number}" for number in range(1500))),
]


@pytest.fixture(scope="module")
def own_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = table(spark, "doc_id long, text string", ROWS).coalesce(2)
    docs = docs.selectExpr("*", "'en' AS lang", "'web' AS source")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = table(
        spark, "item_id long, text string", [(7, "w20 w21 w22 w23 w24 w25")]
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_packed_pieces_match_token_ids_and_form_contiguous_sequences(spark, own_tables):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, piece_ids in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, piece, 2048 * piece, len(piece_ids), zlib.crc32(piece_ids))
            )
    packed_df = queries.packed_pieces(spark, own_tables)
    assert count_by_value(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == count_by_value(expected)
    assert len(expected) > len(ROWS)
    validate_and_count_sequences(
        count_by_value(packed_df, "sequence_id", "offset", "length"), 2048
    )


def test_repeated_bytes_and_benchmark_leaks_return_expected_rows(spark, own_tables):
    expected = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest())
        for row in reference_suffix_dedup(ROWS, 100)
    ]
    assert count_by_value(queries.repeated_bytes(spark, own_tables)) == count_by_value(
        expected
    )
    leaks_df = queries.benchmark_leaks(spark, own_tables)
    assert count_by_value(leaks_df.filter("contaminated")) == count_by_value(
        [(-99, True, 7, 1.0, 20, 26, 1, 0)]
    )
    assert leaks_df.count() == len(ROWS)


def test_mixed_shards_are_balanced_and_report_text_size_and_checksum(spark, own_tables):
    shards_df = queries.mixed_shards(spark, own_tables)
    texts = [(doc_id, (text or "").encode()) for doc_id, text in ROWS]
    assert count_by_value(
        shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == count_by_value(
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    )
    assert count_by_value(shards_df, "slot", "shard") == Counter(
        divmod(n, 24) for n in range(len(ROWS))
    )


def test_folds_determine_train_and_held_out_split(spark, own_tables):
    languages_df = queries.predicted_languages(spark, own_tables)
    assert count_by_value(languages_df, "doc_id", "held_out") == count_by_value(
        (n, assign_fold(n, 3) == 1) for n, _ in ROWS
    )
    train_rows = [row for row in ROWS if assign_fold(row[0], 7) != 2]
    train_tokens = sum(len(corpora.split_words(text)) + 1 for _, text in train_rows)
    scores_df = queries.trigram_scores(spark, own_tables)
    assert_scores(scores_df, reference_scores(train_rows, ROWS, DISCOUNTS))
    assert count_by_value(
        scores_df, "doc_id", "held_out", "train_tokens"
    ) == count_by_value(
        (doc_id, assign_fold(doc_id, 7) == 2, train_tokens) for doc_id, _ in ROWS
    )


@pytest.mark.parametrize(
    "name", ["repeated_windows", "near_duplicates", "archived_pages"]
)
def test_query_matches_reference_sql(spark, small_tables, name):
    result = getattr(queries, name)(spark, small_tables)
    assert_matches_sql(result, queries.expected_sql(name), small_tables)


def test_language_prediction_is_accurate_on_held_out_documents(spark, medium_tables):
    labels_df = queries.read_table(spark, medium_tables, "documents").select(
        "doc_id", "lang"
    )
    held_out_df = queries.predicted_languages(spark, medium_tables).filter("held_out")
    match_counts = count_by_value(
        held_out_df.join(labels_df, "doc_id").select(col("lang") == col("lang_pred"))
    )
    assert match_counts[True,] >= 0.97 * match_counts.total() > 0


def test_trigram_scores_exceed_baseline_on_held_out_documents(spark, medium_tables):
    held_out_df = queries.trigram_scores(spark, medium_tables).filter("held_out")
    improved_counts = count_by_value(
        held_out_df.select(col("score") > col("base_score"))
    )
    assert improved_counts[True,] >= 0.8 * improved_counts.total() > 0


def test_nearest_vectors_meets_recall_threshold(spark, small_tables):
    embeddings = pq.read_table(f"{small_tables}/embeddings.parquet")
    ids = embeddings["vec_id"].to_numpy()
    vectors = np.stack(embeddings["embedding"].to_numpy())
    expected = {
        (query_id, neighbor_id)
        for query_id, vector in zip(ids, vectors)
        if query_id % 100 == 0
        for neighbor_id in ids[np.square(vectors - vector).sum(axis=1).argsort()[1:11]]
    }
    actual = count_by_value(
        queries.nearest_vectors(spark, small_tables), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )
