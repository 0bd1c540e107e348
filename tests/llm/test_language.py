"""Tests for language identification: codewords, decoding and held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.llm import queries
from ridecast.llm.language import (
    LanguageSettings,
    decode,
    fit_language_model,
    make_codewords,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dataframe,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
NUM_LANGUAGES = 9


def generate_language_text(language_id: int, seed: int) -> str:
    """Generate synthetic text from language-specific syllables over a shared alphabet."""
    language_rng = random.Random(language_id)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abdeiklmnorstuéя", k=3)) for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=2)) for _ in range(25))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_language_text(i % NUM_LANGUAGES, i), f"l{i % NUM_LANGUAGES}")
        for i in range(400)
    ]
    edge_case_rows = [
        (None, generate_language_text(0, 0), "l0"),
        (1, None, "lost"),
        (2, "", "lost"),
        (3, "text", None),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows + edge_case_rows + rows[:3], LABELLED_SCHEMA)
    )
    return fit_language_model(docs, LanguageSettings(sample_rows=300, shard_rows=150))


@pytest.mark.parametrize("languages", [4, 6, 40])
def test_decode_corrects_bit_errors_below_half_min_hamming_distance(languages):
    codewords = make_codewords(languages)
    correctable_bits = (
        min((left != right).sum() for left, right in combinations(codewords, 2)) - 1
    ) // 2
    assert correctable_bits >= 1
    margins = 3 * codewords
    margins[
        :, np.random.default_rng(0).permutation(codewords.shape[1])[:correctable_bits]
    ] *= -1
    assert decode(margins, codewords, np.ones(codewords.shape))[0].tolist() == list(
        range(languages)
    )


def test_decode_downweights_unreliable_classifiers():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[1.0, -2.0]])
    assert decode(margins, codewords, np.ones((2, 2)))[0] == 1
    assert decode(margins, codewords, np.array([[1, 0.1], [1, 0.1]]))[0] == 0


def test_predicts_language_of_unseen_texts(spark, model):
    texts = [
        generate_language_text(i % NUM_LANGUAGES, 1000 + i).upper() for i in range(45)
    ]
    predictions = collect_by_id(
        model.predict(with_conflicting_columns(make_documents(spark, texts)))
    )
    assert model.languages == tuple(f"l{i}" for i in range(NUM_LANGUAGES))
    assert all(
        row.lang_pred == f"l{doc_id % NUM_LANGUAGES}"
        for doc_id, row in predictions.items()
    )
    assert (
        not any(row.ambiguous for row in predictions.values())
        and predictions[0].decoded == "own"
    )


def test_texts_without_letters_are_undetermined_and_unseen_scripts_are_ambiguous(
    spark, model
):
    predictions = collect_by_id(
        model.predict(make_documents(spark, [*EDGE_CASE_TEXTS, "語"]))
    )
    assert {
        doc_id for doc_id, row in predictions.items() if row.lang_pred == "und"
    } == {0, 1, 2, 6}
    assert all(0 <= row.score <= 1 for row in predictions.values())
    assert (
        predictions[0].score == 0
        and predictions[0].ambiguous
        and predictions[len(EDGE_CASE_TEXTS)].ambiguous
    )


def test_handles_single_language_and_empty_input(spark):
    docs = make_dataframe(spark, [(1, "some words", "only")], LABELLED_SCHEMA)
    assert fit_language_model(docs).predict(docs).first()[3:] == ("only", 1.0, False)
    untrained_model = fit_language_model(docs.limit(0))
    assert untrained_model.predict(docs).first()[3:] == ("und", 0.0, True)
    assert untrained_model.predict(docs.limit(0)).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir):
    docs = queries.read_input(spark, corpus_dir, "documents")
    held_out_df = (
        queries.language_predictions(spark, corpus_dir)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )
