"""Test the PPM and unigram models against symbol-by-symbol reference implementations."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from ridecast.llm import queries
from ridecast.llm.adaptive_ppm import adaptive_score
from ridecast.llm.additive import score_texts
from ridecast.llm.ppm import fit_ppm
from ridecast.llm.unigram import fit_unigram
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)

TRAINING_TEXTS = [*EDGE_CASE_TEXTS, *map(prose, range(12)), prose(0)]
UNSEEN_TEXTS = [prose(99), "Qzx ~ never seen", "one one"]


def to_lowercase_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


class ReferencePPMModel:
    """Textbook PPM model: back off from the longest context, excluding seen symbols on escape."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = defaultdict(Counter)
        for text in texts:
            for event, count in Counter(self.events(text)).items():
                self.learn(*event, count)

    def learn(self, context: bytes, symbol: int, count: int = 1) -> None:
        for start in range(self.order + 1):
            self.counts[context[start:]][symbol] += count

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        data = b"\xff" * self.order + to_lowercase_bytes(text) + b"\xff"
        return [
            (data[pos - self.order : pos], data[pos])
            for pos in range(self.order, len(data))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if symbol_counts := self.counts.get(context[start:]):
                total = sum(
                    symbol_counts[s] for s in symbol_counts.keys() - excluded
                ) + len(symbol_counts)
                if symbol in symbol_counts:
                    return escape_prob * symbol_counts[symbol] / total
                escape_prob *= len(symbol_counts) / total
                excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text: str | None) -> float:
        event_counts = Counter(self.events(text)).items()
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in event_counts
        )


def tokenize(text: str | None) -> list[bytes | None]:
    return [*to_lowercase_bytes(text).split(), None]


def reference_word_stats(text: str | None, counts: Counter) -> tuple[int, int, float]:
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    frequencies = [counts[token] for token in tokenize(text)]
    return (
        len(frequencies),
        sum(map(bool, frequencies)),
        sum(math.log10((count + 0.1) / smoothed_total) for count in frequencies),
    )


@pytest.fixture(scope="module")
def models(spark) -> dict:
    docs = with_conflicting_columns(make_documents(spark, TRAINING_TEXTS))
    return {
        "words": fit_unigram(docs),
        **{f"order_{order}": fit_ppm(docs, order) for order in (0, 6)},
    }


def test_reference_ppm_probabilities_sum_to_one():
    reference = ReferencePPMModel(TRAINING_TEXTS, 3)
    for context in (b"kal", b"\xff\xffo", b"~~~"):
        assert sum(
            reference.probability(context, symbol) for symbol in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("head_bytes", [0, 3_000, 2**24])
def test_scores_are_independent_of_broadcast_size(spark, models, head_bytes):
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    scores = collect_by_id(
        score_texts(
            with_conflicting_columns(make_documents(spark, texts)), models, head_bytes
        )
    )
    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    assert models["words"].training_symbols == counts.total()
    for doc_id, text in enumerate(texts):
        assert tuple(scores[doc_id].words) == pytest.approx(
            reference_word_stats(text, counts), rel=1e-9
        )
    for order in (0, 6):
        expected = list(map(ReferencePPMModel(TRAINING_TEXTS, order).score, texts))
        actual = [
            scores[doc_id][f"order_{order}"].score for doc_id in range(len(texts))
        ]
        assert actual == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize("order", [0, 2, 6])
def test_adaptive_score_matches_reference_updated_after_each_symbol(spark, order):
    def reference_adaptive_score(text: str | None) -> float:
        reference = ReferencePPMModel([], order)
        score = 0.0
        for event in reference.events(text):
            score += math.log10(reference.probability(*event))
            reference.learn(*event)
        return score

    scores = collect_by_id(
        make_documents(spark, TRAINING_TEXTS).select(
            "doc_id", adaptive_score("text", order)
        )
    )
    actual = [scores[doc_id][1] for doc_id in range(len(TRAINING_TEXTS))]
    assert actual == pytest.approx(
        list(map(reference_adaptive_score, TRAINING_TEXTS)), rel=1e-9
    )


def test_untrained_models_are_uniform_and_score_every_row(spark):
    empty_df = make_documents(spark, [])
    untrained_models = {"words": fit_unigram(empty_df), "bytes": fit_ppm(empty_df)}
    docs = make_dataframe(
        spark, [(1, "a b"), (1, "a b"), (None, "c d")], "doc_id long, text string"
    )
    actual = [
        (*row.words, row.bytes.score)
        for row in score_texts(docs, untrained_models).collect()
    ]
    assert actual == 3 * [pytest.approx((3, 0, 0, -4 * math.log10(256)))]
    assert score_texts(empty_df, untrained_models).isEmpty()


def test_sample_corpus_scores_match_reference_fitted_on_training_split(
    spark, sample_dir
):
    texts = dict(
        queries.read_input(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    training_texts = [
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    ]
    counts = Counter(token for text in training_texts for token in tokenize(text))
    reference = ReferencePPMModel(training_texts, 4)

    scores = collect_by_id(queries.language_model_scores(spark, sample_dir))
    assert scores.keys() == texts.keys()
    for doc_id, row in scores.items():
        assert (row.held_out, row.train_tokens) == (
            doc_id in held_out_ids,
            counts.total(),
        )
        word_stats = (row.n_tokens, row.n_known, row.base_score)
        assert word_stats == pytest.approx(
            reference_word_stats(texts[doc_id], counts), rel=1e-9
        )
    for doc_id in held_out_ids:
        assert scores[doc_id].score == pytest.approx(
            reference.score(texts[doc_id]), rel=1e-9
        )
