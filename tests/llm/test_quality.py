"""Tests for the rule ensemble quality classifier."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridecast.llm import queries
from ridecast.llm.quality import PRIOR_SCORE, RuleSettings, fit_rule_ensemble
from ridecast.llm.rule_fitting import holds, fit_lasso_logistic, fit_tree_paths
from ridecast.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
SMALL_MODEL_SETTINGS = RuleSettings(trees=12)


def make_low_quality_text(seed: int) -> str:
    # Synthetic test data, deliberately corrupted.
    words = prose(seed).split()
    return [" ".join(f"{word.upper()}!!" for word in words), f"{words[1]} " * 80][
        seed % 2
    ]


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [prose(i) if i % 3 else make_low_quality_text(i) for i in range(120)]
    labels = [(i, int(i % 3 > 0)) for i in range(120)]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (2, 7), (999, 0)]
    return make_documents(spark, texts), make_dataframe(
        spark, labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_rule_ensemble(*labelled, SMALL_MODEL_SETTINGS)


def test_text_statistics_for_short_and_null_texts(spark):
    docs = make_documents(spark, ["Go go go, 42 #\nend.\nend.", None])
    stats, null_stats = (
        row[0] for row in docs.select(text_statistics("text")).collect()
    )
    assert set(null_stats) == {0}
    assert stats.asDict() == pytest.approx(
        {
            "words": 7,
            "bytes_per_word": 24 / 7,
            "words_per_line": 7 / 3,
            "letter_share": 12 / 24,
            "capital_share": 1 / 24,
            "digit_share": 2 / 24,
            "symbol_share": 1 / 24,
            "stops_per_word": 2 / 7,
            "commas_per_word": 1 / 7,
            "distinct_word_share": 6 / 7,
            "top_word_share": 2 / 7,
            "echoed_word_share": 1 / 7,
            "short_word_share": 5 / 7,
            "letterless_word_share": 2 / 7,
            "distinct_line_share": 2 / 3,
            "stopped_line_share": 2 / 3,
        }
    )


def test_recovers_known_conjunction_and_lasso_converges():
    rng, penalty = np.random.default_rng(0), 5e-3
    features = rng.random((3_000, 6))
    true_labels = (features[:, 1] > 0.3) & (features[:, 4] <= 0.6)
    labels = (true_labels ^ (rng.random(len(features)) < 0.05)).astype(float)
    paths = fit_tree_paths(features, labels, trees=20, depth=3, seed=0)
    rule_matrix = np.column_stack([holds(path, features) for path in paths])

    intercept, weights = np.split(fit_lasso_logistic(rule_matrix, labels, penalty), [1])

    logits = intercept + rule_matrix @ weights
    is_active = weights != 0
    gradient = (1 / (1 + np.exp(-logits)) - labels) @ rule_matrix / len(labels)
    assert (
        np.mean((logits > 0) == true_labels) > 0.99
        and is_active.sum() < len(paths) / 10
    )
    assert gradient[is_active] == pytest.approx(
        -penalty * np.sign(weights[is_active]), rel=0.02
    )
    assert np.abs(gradient[~is_active]).max() <= 1.02 * penalty


def test_compiled_rule_scores_match_python_evaluation(spark, model):
    docs = make_documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            prose(500),
            make_low_quality_text(500),
            make_low_quality_text(501),
        ],
    )
    scored_df = model.score(with_conflicting_columns(docs)).withColumn(
        "is", text_statistics("text")
    )
    assert model.weights and len(model.describe()) == len(model.weights)
    for row in scored_df.collect():
        logit = model.intercept + sum(
            weight
            for rule, weight in model.weights.items()
            if all(
                (row["is"][name] > threshold) == above
                for name, above, threshold in rule
            )
        )
        assert row.score == pytest.approx(1 / (1 + math.exp(-logit)))
        assert row.predicted == int(row.score >= 0.7)


def test_drops_unseen_low_quality_documents_and_preserves_other_rows(spark, model):
    docs = with_conflicting_columns(
        make_documents(
            spark, [prose(700), make_low_quality_text(700), make_low_quality_text(701)]
        )
    )
    assert (
        model.keep_accepted(docs.union(docs)).collect()
        == 2 * docs.filter("doc_id = 0").collect()
    )


def test_model_is_independent_of_partitioning_and_extra_columns(labelled, model):
    docs, labels = (with_conflicting_columns(df).repartition(5) for df in labelled)
    refitted_model = fit_rule_ensemble(docs, labels, SMALL_MODEL_SETTINGS)
    assert refitted_model.weights == pytest.approx(model.weights)


def test_single_class_or_empty_labels_produce_constant_score(spark, labelled):
    docs, labels = labelled
    untrained_model = fit_rule_ensemble(docs, make_dataframe(spark, [], LABEL_SCHEMA))
    assert untrained_model.score(docs).first().score == pytest.approx(PRIOR_SCORE)
    negative_only_model = fit_rule_ensemble(
        docs, labels.filter("quality = 0"), RuleSettings(sample_rows=9)
    )
    assert negative_only_model.score(docs).first().score == pytest.approx(
        PRIOR_SCORE / 10
    )
    assert fit_rule_ensemble(docs.limit(0), labels).score(docs.limit(0)).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, corpus_dir):
    labels = queries.read_input(spark, corpus_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col("quality")).cast("int"))
        ).first()[0]
        > 0.96
    )
