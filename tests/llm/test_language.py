"""Tests for language identification, evaluated on held-out texts."""

import math
import random
import re
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from tests.llm import corpora
from tests.rows import count_by_value
from tillroll.llm.language import (
    LanguageModel,
    build_codewords,
    identify_languages,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(seed, num_rows, num_words):
    rng = random.Random(seed)
    languages = rng.choices(list(corpora.SYLLABLES), [6, 1, 1, 1], k=num_rows)
    return [
        (doc_id, corpora.random_text(rng, num_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, None, "xx"), (1, "1234", "yy"), (1, "no label", None)]
    return train_language_model(
        spark.createDataFrame(
            make_labelled_rows(0, 200, 60) + edge_case_rows, LABELLED_SCHEMA
        ),
        50,
    )


def test_classifies_held_out_texts(spark, model):
    predictions_df = identify_languages(
        spark.createDataFrame(make_labelled_rows(1, 300, 12), LABELLED_SCHEMA), model
    )
    assert model.languages == ["de", "en", "es", "fr"]
    assert (
        predictions_df.filter(
            "lang = lang_pred AND NOT ambiguous AND score <= 1"
        ).count()
        >= 297
    )


def reference_prediction(model, text):
    """Return the most likely language and its probability, looping over each n-gram and bit."""
    data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.encode().lower()) + b" "
    weight_sums = np.zeros(len(model.scales))
    for order in (2, 4):
        for ngram in (
            data[start : start + order] for start in range(len(data) - order + 1)
        ):
            if ngram.strip(b" "):
                ngram_hash = (
                    (int.from_bytes(ngram, "little") + order) * 0x9E3779B1 % 2**32
                )
                weight_sums += model.weights[ngram_hash >> 16]
    logits = weight_sums * model.scales / math.sqrt(len(data) - 1)
    likelihoods = [
        math.exp(
            -2
            * sum(
                w * math.log1p(math.exp(-bit * x))
                for bit, w, x in zip(*code_and_weights, logits)
            )
        )
        for code_and_weights in zip(model.codes, model.trust)
    ]
    return model.languages[np.argmax(likelihoods)], max(likelihoods) / sum(likelihoods)


def test_predictions_match_reference_and_break_ties_by_name(spark, model):
    docs = spark.createDataFrame(
        [*make_labelled_rows(3, 60, 2), (0, "É, OÙ? x7", None)], LABELLED_SCHEMA
    )
    for text, lang, score in count_by_value(
        identify_languages(docs, model), "text", "lang_pred", "score"
    ):
        assert (lang, pytest.approx(score, rel=1e-4)) == reference_prediction(
            model, text
        )
    zero_weight_model = replace(model, weights=0 * model.weights, trust=0 * model.trust)
    tied_df = identify_languages(docs.limit(1), zero_weight_model)
    assert count_by_value(tied_df, "lang_pred", "runner_up", "score") == {
        ("de", "en", 0.25): 1
    }


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(2)
    text = f"{corpora.random_text(rng, 20_000, 'en')} {corpora.random_text(rng, 150_000, 'es')}"
    predictions_df = identify_languages(
        corpora.make_documents_df(spark, [(1, text)]), model
    )
    assert count_by_value(predictions_df, "lang_pred") == {("es",): 1}


def test_texts_without_letters_are_undetermined_and_unknown_scripts_are_ambiguous(
    spark, model
):
    rows = [(1, None), (1, None), (None, ""), (3, "12 + 34 €"), (4, "日本語")]
    docs = corpora.with_clashing_columns(
        corpora.make_documents_df(spark, rows), "score", "lang_pred"
    )
    predictions_df = identify_languages(docs, model)
    assert count_by_value(
        predictions_df.filter("lang_pred = 'und'"), "score", "ambiguous"
    ) == {(0.0, True): 4}
    assert count_by_value(
        predictions_df.filter("lang_pred != 'und'"), "doc_id", "ambiguous"
    ) == {(4, True): 1}


def test_handles_single_language_and_missing_model(spark):
    docs = spark.createDataFrame(
        [(1, "only this", "en"), (2, "autre", None)], LABELLED_SCHEMA
    )
    predictions_df = identify_languages(docs, train_language_model(docs))
    assert count_by_value(
        predictions_df, "lang_pred", "score", "runner_up", "ambiguous"
    ) == {("en", 1.0, None, False): 2}
    assert train_language_model(docs.limit(0)) is None
    assert count_by_value(identify_languages(docs, None), "lang_pred", "score") == {
        ("und", 0.0): 2
    }
    assert identify_languages(docs.limit(0), None).collect() == []


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 16, 40])
def test_codewords_differ_in_at_least_half_their_bits_and_no_bit_is_constant(languages):
    codes = build_codewords(languages)
    assert min((a != b).sum() for a, b in combinations(codes, 2)) >= codes.shape[1] / 2
    assert (codes.min(axis=0) < codes.max(axis=0)).all()


def test_decode_corrects_single_bit_errors_and_splits_ties_evenly():
    codes = build_codewords(4)
    model = LanguageModel(list("abcd"), codes, None, np.ones(7), np.full((4, 7), 1 / 7))
    bit_error_logits = 9.0 * codes[2] * (1 - 2 * np.eye(7))
    assert (model.decode(bit_error_logits).argmax(axis=1) == 2).all()
    tie_probabilities = model.decode(9.0 * (codes[:1] + codes[1:2]))[0]
    assert tie_probabilities[:2] == pytest.approx([0.5, 0.5], abs=0.01)
