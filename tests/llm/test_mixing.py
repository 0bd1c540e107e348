"""Tests for data mixture calibration (raking) and sampling."""

import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ridecast.llm import queries
from ridecast.llm.mixing import MixSettings, TemperatureTarget, calibrate_mixture
from ridecast.llm.profile import text_profile
from ridecast.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_dataframe,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": TemperatureTarget(0),
    "topic": TemperatureTarget(1),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng, rows = random.Random(3), []
    for doc_id in range(6_000):
        source = rng.choices(["web", "books", None, "unlisted"], [6, 2, 2, 1])[0]
        lang = rng.choices(["aa", "bb"], [4 if source == "web" else 1, 1])[0]
        rows.append((doc_id, source, lang, rng.randrange(3), rng.randint(1, 200)))
    return make_dataframe(
        spark, [*rows, (None, "web", "aa", 0, None), (7, "web", "aa", 0, -5)], SCHEMA
    )


def sum_tokens_by(df, column: str, weight_expr: str) -> dict:
    weighted_tokens = F.expr(f"sum(greatest(n_tokens, 0) * {weight_expr})")
    return dict(df.groupBy(column).agg(weighted_tokens).collect())


def test_marginals_match_targets_in_expectation_and_approximately_in_sample(docs):
    mixture = calibrate_mixture(
        docs, TARGETS, settings=MixSettings(fraction=0.3, tolerance=1e-9)
    )
    draws_df = mixture.draw(with_conflicting_columns(docs))
    topic_tokens = sum_tokens_by(docs, "topic", "0.3D")
    budget = sum(topic_tokens.values())
    expected = {
        "source": {
            "web": budget / 2,
            "books": budget / 4,
            None: budget / 4,
            "unlisted": 0,
        },
        "lang": {"aa": budget / 2, "bb": budget / 2},
        "topic": topic_tokens,
    }
    assert mixture.error <= 1e-9 and draws_df.count() == docs.count()
    for column, target_tokens in expected.items():
        assert sum_tokens_by(draws_df, column, "rate") == pytest.approx(target_tokens)
        assert sum_tokens_by(draws_df, column, "copies") == pytest.approx(
            target_tokens, rel=0.15
        )


def test_distributed_calibration_without_broadcast_matches_local(docs, monkeypatch):
    settings = MixSettings(fraction=0.6, max_sweeps=2)
    local = calibrate_mixture(docs, TARGETS, settings=settings)
    expected = sorted(local.sample(docs).collect(), key=str)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    distributed = calibrate_mixture(
        docs.repartition(5), TARGETS, settings=replace(settings, local_cells=0)
    )
    rates = [
        [row.rate for row in sorted(mixture.rates.collect())]
        for mixture in (local, distributed)
    ]
    assert rates[1] == pytest.approx(rates[0]) and distributed.error == pytest.approx(
        local.error
    )
    assert sorted(distributed.sample(docs).collect(), key=str) == expected


def test_small_source_is_fully_sampled_or_oversampled(spark):
    rows = [(i, "small" if i < 10 else "large", "aa", 0, 1) for i in range(100)]
    docs = with_conflicting_columns(make_dataframe(spark, rows, SCHEMA))
    single_copy = calibrate_mixture(docs, {"source": TemperatureTarget(0)})
    assert sum_tokens_by(single_copy.draw(docs), "source", "rate") == pytest.approx(
        {"small": 10, "large": 40}
    )
    oversampled = calibrate_mixture(
        docs, {"source": TemperatureTarget(0)}, settings=MixSettings(0.6, max_copies=4)
    )
    sampled_df, input_df = (
        df.where("source = 'small'") for df in (oversampled.sample(docs), docs)
    )
    assert sorted(sampled_df.collect()) == sorted(3 * input_df.collect())


def test_conflicting_targets_report_large_calibration_error(spark):
    docs = make_dataframe(
        spark, [(i, f"s{i % 2}", f"l{i % 2}", 0, 1) for i in range(100)], SCHEMA
    )
    mixture = calibrate_mixture(
        docs, {"source": {"s0": 9, "s1": 1}, "lang": TemperatureTarget(0)}
    )
    assert mixture.error > 1
    assert sum_tokens_by(mixture.draw(docs), "lang", "rate") == pytest.approx(
        {"l0": 25, "l1": 25}
    )


def test_mixture_calibrated_on_empty_input_samples_no_rows(spark, docs):
    mixture = calibrate_mixture(make_dataframe(spark, [], SCHEMA), TARGETS)
    assert mixture.error == 0 and mixture.sample(docs).isEmpty()


def test_text_profile_counts_words_and_assigns_topic_by_keyword(spark):
    texts = [
        "Zebra, apple; zebra of it",
        "zebra",
        "zebra apple",
        "APPLE",
        *EDGE_CASE_TEXTS,
    ]
    profiles = [
        row[0]
        for row in make_documents(spark, texts)
        .select(text_profile("text", 999))
        .collect()
    ]
    assert (
        profiles[0].topic == profiles[1].topic != profiles[2].topic == profiles[3].topic
    )
    assert [tuple(row) for row in profiles[4:8]] == [
        (0, None),
        (0, None),
        (0, None),
        (1, None),
    ]
    assert (profiles[0].n_tokens, profiles[-1].n_tokens) == (5, 40_000)


def test_sample_corpus_is_halved_with_temperature_scaled_shares(spark, corpus_dir):
    draws_pdf = queries.mixture_draws(spark, corpus_dir).toPandas()
    assert draws_pdf.probability.between(0, 1).all() and draws_pdf.doc_id.is_unique
    for column, exponent in (("source", 0.5), ("lang", 0.7)):
        weights = draws_pdf.groupby(column).n_tokens.sum() ** exponent
        actual = (
            (draws_pdf.n_tokens * draws_pdf.probability)
            .groupby(draws_pdf[column])
            .sum()
        )
        expected = weights / weights.sum() * draws_pdf.n_tokens.sum() / 2
        assert actual.to_dict() == pytest.approx(expected.to_dict(), rel=0.01)
