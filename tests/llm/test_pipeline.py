"""Test that each pipeline stage removes only the content it targets."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm import queries
from tillroll.llm.steps import store
from tillroll.llm.tokens import tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

rng = random.Random(11)
ITEM = corpora.random_text(rng, 30)
PASSAGE = corpora.random_text(rng, 60)
CLEAN_DOCS = [
    (corpora.random_text(rng, 150, lang), lang)
    for lang in corpora.SYLLABLES
    for _ in range(10)
]
SHARED_PREFIX = corpora.random_text(rng, 80)
INJECTED_TEXTS = {
    100: None,
    101: "12 34 !!",
    102: CLEAN_DOCS[0][0],
    103: corpora.replace_random_words(rng, CLEAN_DOCS[1][0], 1),
    104: f"{PASSAGE}\n{corpora.random_text(rng, 80)}",
    105: f"{SHARED_PREFIX}\t{PASSAGE}",
    106: f"{corpora.random_text(rng, 50)} {corpora.replace_random_words(rng, ITEM, 3)} {corpora.random_text(rng, 50)}",
}


def row(doc_id, text, lang=None):
    return doc_id, text, lang, None, text and len(text) or 0


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [row(n, *doc) for n, doc in enumerate(CLEAN_DOCS)] + [
        row(*doc) for doc in INJECTED_TEXTS.items()
    ]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_applies_only_expected_changes(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    docs = docs.selectExpr(
        "*", "1 AS kept", "2 AS score", "3 AS ambiguous", "4 AS `key`"
    )
    expected = {doc[0]: doc for doc in count_by_value(docs)}
    changes_by_stage = [
        {100: None, 101: None},
        {102: None, 103: None},
        {105: (*row(105, f"{SHARED_PREFIX}\t"), 1, 2, 3, 4)},
        {106: None},
    ]
    for (_, stage), changes in zip(corpus_pipeline.STAGES, changes_by_stage):
        result = store(stage(spark, docs, tables))
        assert result.dtypes == docs.dtypes
        docs, expected = result, expected | changes
        assert count_by_value(docs) == Counter(filter(None, expected.values()))
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert count_by_value(packed_df, "doc_id") == count_by_value(docs, "doc_id")


def test_prepared_sequences_match_tokenized_cleaned_texts(spark, tables, tmp_path):
    corpus_pipeline.prepare_corpus(spark, tables, str(tmp_path), languages=["en", "fr"])
    docs = pq.read_table(tmp_path / "documents").to_pylist()
    assert Counter(doc["lang_pred"] for doc in docs) == {"en": 12, "fr": 10}
    assert f"{SHARED_PREFIX}\t" in {doc["text"] for doc in docs}
    pieces = []
    for sequence in pq.read_table(tmp_path / "sequences").to_pylist():
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) <= queries.SEQUENCE_LENGTH
        pieces += [piece.tolist() for piece in np.split(ids, sequence["offsets"][1:])]
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER))
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    assert sorted(pieces) == sorted([*encoding.ids, 0] for encoding in encodings)


def test_null_ids_duplicate_rows_and_long_texts_pass_through(spark, tables):
    docs = spark.createDataFrame(
        [row(*doc) for doc in corpora.make_edge_case_rows()], DOCUMENTS_SCHEMA
    )
    for _, stage in corpus_pipeline.STAGES:
        docs = store(stage(spark, docs, tables))
    assert count_by_value(docs.filter("piece = 0"), "doc_id") == {
        (1,): 2,
        (2,): 1,
        (3,): 1,
        (None,): 2,
    }


def test_empty_input_returns_no_sequences(spark, tables, tmp_path):
    for name in ("documents", "benchmark"):
        empty_df = spark.read.parquet(f"{tables}/{name}.parquet").limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
