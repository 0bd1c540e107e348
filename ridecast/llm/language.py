"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a +1/-1 codeword. One logistic classifier per position predicts that sign
from hashed byte n-grams, so the code tolerates a few misclassifications. Decoding is loss-weighted
(Escalera, Pujol and Radeva, 2010): the distance to a codeword is the sum of the classifiers' losses
against it, each weighted by that classifier's accuracy on that language.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.columns import uniform_draw, unique_column_name
from ridecast.llm.text import (
    Ragged,
    as_struct,
    between,
    byte_windows,
    chunk_slices,
    map_text_chunks,
)
from ridecast.sources.workspace import broadcast, materialize, scratch_space

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000
GRAM_BYTES = (1, 2, 3, 4)
# Up to this many languages, use an exhaustive code: one classifier per binary split.
EXHAUSTIVE_LANGUAGES = 6

_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings. ``sample_rows`` caps the number of labelled training documents.

    Each language gets an equal quota, filled in hash order. Each task fits the classifiers on a
    shard of about ``shard_rows`` documents, and the weights are averaged across shards.
    """

    sample_rows: int = 24_000
    shard_rows: int = 4_000
    hash_bits: int = 16
    epochs: int = 3
    step: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` and ``reliability`` have one row per language; ``weights`` one per hash bucket.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, docs: DataFrame, min_gap: float = 0.5) -> DataFrame:
        """Add the ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns.

        A prediction is ambiguous if the top two scores differ by less than ``min_gap``. Ties go to
        the language that sorts first. Texts that are null or contain no letters are labelled
        ``und``, scored 0 and marked ambiguous, as are all texts if the model has no languages.
        """
        text = F.make_valid_utf8("text")
        temp_name = unique_column_name(docs, "decoded")
        decoded = F.col(temp_name)
        can_predict = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(
            bool(self.languages)
        )
        language = F.get(F.lit([*self.languages, UNDETERMINED]), decoded["nearest"])
        output_cols = {
            "lang_pred": F.when(can_predict, language).otherwise(UNDETERMINED),
            "score": F.when(can_predict, decoded["score"]).otherwise(0.0),
            "ambiguous": ~can_predict | (decoded["gap"] < min_gap),
        }
        broadcast_model = broadcast(
            docs.sparkSession, (self.weights, self.codewords, self.reliability)
        )

        def decode_texts(texts: pa.Array) -> pa.Array:
            weights, codewords, reliability = broadcast_model.value
            nearest, score, gap = decode(
                _compute_margins(texts, weights), codewords, reliability
            )
            return as_struct(nearest=nearest.astype(np.int32), score=score, gap=gap)

        prediction = map_text_chunks(
            text, decode_texts, "nearest int, score double, gap double"
        )
        return (
            docs.withColumn(temp_name, prediction)
            .withColumns(output_cols)
            .drop(temp_name)
        )


def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, skipping nulls in either and empty texts."""
    labelled = docs.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot name languages"
        )
    languages = sorted(doc_counts)
    codewords = make_codewords(len(languages), settings.seed)
    if len(languages) < 2:
        empty_weights = np.zeros((2**settings.hash_bits, 0), np.float32)
        return LanguageModel(
            tuple(languages), codewords, empty_weights, np.ones(codewords.shape)
        )
    with scratch_space(docs.sparkSession):
        sample = materialize(
            _stratified_sample(labelled, sorted(doc_counts.items()), settings)
        )
        weights = _fit_averaged_weights(sample, codewords, settings)
        reliability = _estimate_reliability(sample, codewords, weights)
    return LanguageModel(tuple(languages), codewords, weights, reliability)


def make_codewords(n_languages: int, seed: int = 0) -> np.ndarray:
    """Return a code matrix with one +1/-1 row per language.

    Uses the exhaustive code for few languages, otherwise the best separated of 50 random codes.
    """
    if n_languages <= EXHAUSTIVE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(n_languages - 1, 0))
        return np.where(split_masks >> np.arange(n_languages)[:, None] & 1, 1.0, -1.0)
    code_length = math.ceil(10 * math.log2(n_languages))
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], code_length)
    rng = np.random.default_rng(seed)

    def max_similarity(code: np.ndarray) -> float:
        return max((code[:row] @ code[row]).max() for row in range(1, n_languages))

    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(50)), key=max_similarity
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each row of log odds to its nearest codeword.

    Returns the codeword's index, its probability and the probability gap to the second nearest.
    """
    if len(codewords) < 2:
        return np.zeros(len(margins), int), np.ones(len(margins)), np.ones(len(margins))
    loss_weights = reliability / reliability.mean(axis=1, keepdims=True)
    distances = sum(
        np.logaddexp(0, -sign * margins) @ (loss_weights * (codewords == sign)).T
        for sign in (1, -1)
    )
    likelihood = np.exp(distances.min(axis=1, keepdims=True) - distances)
    second_prob, top_prob = np.sort(likelihood)[:, -2:].T / likelihood.sum(axis=1)
    return distances.argmin(axis=1), top_prob, top_prob - second_prob


def _stratified_sample(
    labelled: DataFrame, doc_counts: list[tuple[str, int]], settings: LanguageSettings
) -> DataFrame:
    """Sample by language, returning ``doc_id``, ``text`` and the label index ``language``."""
    lang_idx = (
        F.array_position(F.lit([name for name, _ in doc_counts]), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    doc_count = F.get(F.lit([count for _, count in doc_counts]), lang_idx)
    # Approximate a document's rank within its language when ordered by the uniform draw.
    rank = uniform_draw("language", settings.seed) * doc_count
    candidates = labelled.filter(rank < max(settings.sample_rows / len(doc_counts), 1))
    sampled_ids = (
        candidates.orderBy(rank, "doc_id").select("doc_id").limit(settings.sample_rows)
    )
    return candidates.join(F.broadcast(sampled_ids), "doc_id", "semi").select(
        "doc_id", F.make_valid_utf8("text").alias("text"), lang_idx.alias("language")
    )


def _extract_features(texts: pa.Array, hash_bits: int) -> Iterator[_Features]:
    """Yield each text's n-gram hash buckets and the square roots of their relative frequencies."""
    text = Ragged.of_texts(pc.utf8_lower(texts))
    is_letter = between(text.values, "a", "z") | (text.values >= 0x80)
    # Collapse the separators between words into a single space.
    follows_letter = np.roll(is_letter, 1)
    follows_letter[text.heads()] = False
    text = text.like(np.where(is_letter, text.values, ord(" "))).keep(
        is_letter | follows_letter
    )
    windows = byte_windows(text, max(GRAM_BYTES)).astype(np.uint32)
    buckets = np.empty((len(windows), len(GRAM_BYTES)), np.uint32)
    for column, n_bytes in enumerate(GRAM_BYTES):
        hashes = (windows & np.uint32(256**n_bytes - 1)) * _GRAM_MULTIPLIER
        buckets[:, column] = hashes >> (32 - hash_bits)
    for ngrams in text.like(buckets):
        indices, counts = np.unique(ngrams, return_counts=True)
        yield indices, np.sqrt(counts / max(ngrams.size, 1)).astype(np.float32)


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return every classifier's log odds for each text."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for row, (indices, values) in enumerate(
        _extract_features(texts, len(weights).bit_length() - 1)
    ):
        margins[row] = values @ weights.take(indices, axis=0)
    return margins


def _fit_averaged_weights(
    sample: DataFrame, codewords: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    def fit_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            example
            for batch in batches
            for rows in chunk_slices(batch["text"])
            for example in zip(
                _extract_features(batch["text"][rows], settings.hash_bits),
                codewords[batch["language"][rows].to_numpy()],
            )
        ]
        weights = _fit_adagrad(examples, codewords.shape[1], settings).ravel()
        nonzero = np.flatnonzero(weights)
        yield pa.record_batch(
            {"place": nonzero, "weight": weights[nonzero] * len(examples)}
        )

    n_rows = sample.count()
    sort_keys = (F.xxhash64("doc_id"), "language", "text")
    n_shards = max(1, math.ceil(n_rows / settings.shard_rows))
    sharded = sample.repartitionById(
        n_shards, F.pmod(F.hash("doc_id"), F.lit(n_shards))
    )
    fitted = sharded.sortWithinPartitions(*sort_keys).mapInArrow(
        fit_shard, "place long, weight float"
    )
    # Collects at most one row per bucket and classifier, regardless of corpus size.
    sums = fitted.groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
    weights = np.zeros((2**settings.hash_bits, codewords.shape[1]), np.float32)
    weights.flat[sums["place"].to_numpy()] = sums["weight"].to_numpy() / max(n_rows, 1)
    return weights


def _fit_adagrad(
    examples: list[tuple[_Features, np.ndarray]],
    n_classifiers: int,
    settings: LanguageSettings,
) -> np.ndarray:
    """Fit all logistic classifiers jointly using SGD with adaptive learning rates (AdaGrad)."""
    weights = np.zeros((2**settings.hash_bits, n_classifiers), np.float32)
    squared_grad_sums = np.full(len(weights), 1e-4, np.float32)
    for _ in range(settings.epochs):
        for (indices, values), signs in examples:
            active_weights = weights.take(indices, axis=0)
            neg_grad = (
                signs * np.exp(-np.logaddexp(0, signs * (values @ active_weights)))
            ).astype(np.float32)
            squared_grad_sums[indices] += values**2 * np.mean(neg_grad**2)
            steps = settings.step * values / np.sqrt(squared_grad_sums[indices])
            weights[indices] = active_weights + np.outer(steps, neg_grad)
    return weights


def _estimate_reliability(
    sample: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each classifier's smoothed accuracy on each language in the sample."""
    broadcast_weights = broadcast(sample.sparkSession, weights)

    def predict_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            list(_compute_margins(texts, broadcast_weights.value) > 0),
            pa.list_(pa.bool_()),
        )

    bits = F.posexplode(map_text_chunks("text", predict_bits, "array<boolean>")).alias(
        "bit", "positive"
    )
    smoothed_rate = (F.count_if("positive") + 1) / (F.count("*") + 2)
    stats = (
        sample.select("language", bits)
        .groupBy("language", "bit")
        .agg(smoothed_rate)
        .toArrow()
    )
    lang_idx, bit_idx, rates = (column.to_numpy() for column in stats.columns)
    positive_rates = np.full(codewords.shape, 0.5)
    positive_rates[lang_idx, bit_idx] = rates
    return np.where(codewords > 0, positive_rates, 1 - positive_rates)
