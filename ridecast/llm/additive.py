"""Counting and scoring for language models whose log probability is a sum of per-key weights.

The weight table grows with the corpus, so it is never assumed to fit in a broadcast. Its most
frequent keys, up to a byte limit, are broadcast and score most of each text map-side. The remaining
keys are rare in the training data and are looked up with a join. The cutoff between the two groups
does not affect the scores.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.text import Ragged, as_struct, chunk_slices, map_text_chunks
from ridecast.operators.joins import salted_join
from ridecast.sources.workspace import broadcast, materialize

MAX_BROADCAST_BYTES = 16 * 2**20
COUNT_BUFFER_BYTES = 24 * 2**20

# Returns each text's symbols as vocabulary indices, along with the vocabulary.
SymbolExtractor = Callable[[pa.Array], tuple[Ragged, pa.Array]]


@dataclass(frozen=True)
class AdditiveModel:
    """A model in which each symbol contributes ``base`` plus the weights of its known keys.

    ``keys`` returns a fixed number of keys per vocabulary entry, flattened in entry order.
    ``weights`` is a materialized table of ``key``, its training ``count`` and its ``weight``.
    """

    symbols: SymbolExtractor
    keys: Callable[[pa.Array], pa.Array]
    weights: DataFrame
    base: float
    training_symbols: int


def count_symbols(
    docs: DataFrame, extract_symbols: SymbolExtractor, symbol_type: str
) -> DataFrame:
    """Return the ``count`` of each ``symbol`` in all texts, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for texts in (
            batch[0][rows] for batch in batches for rows in chunk_slices(batch[0])
        ):
            codes, vocabulary = extract_symbols(texts)
            counts = np.bincount(codes.values, minlength=len(vocabulary))
            buffer.append(pa.record_batch({"symbol": vocabulary, "count": counts}))
            if sum(count_batch.nbytes for count_batch in buffer) > COUNT_BUFFER_BYTES:
                buffer = [_merge_counts(buffer)]
                if buffer[0].nbytes > COUNT_BUFFER_BYTES / 2:
                    yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)

    partials = docs.select("text").mapInArrow(
        count_partition, f"symbol {symbol_type}, count long"
    )
    return partials.groupBy("symbol").agg(F.sum("count").alias("count"))


def score_texts(
    docs: DataFrame,
    models: Mapping[str, AdditiveModel],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and a struct of ``symbols``, ``known`` and ``score`` per model name.

    ``known`` counts the keys found in the model, and ``score`` is the log10 probability of the
    whole text. Each row is scored independently, even if its ID is null or duplicated. All models
    share one pass over the texts, and at most ``max_bytes`` of each model are broadcast.
    """
    score_cols = [
        _score_broadcast_keys(model, max_bytes).alias(name)
        for name, model in models.items()
    ]
    row_id = F.monotonically_increasing_id().alias("_row")
    partial_scores = materialize(docs.select("doc_id", *score_cols).select("*", row_id))
    scored = partial_scores
    for name, model in models.items():
        rare_keys = partial_scores.select("_row", F.inline(f"{name}.rest"))
        matched = salted_join(
            rare_keys, model.weights.select("key", "weight"), "key", spread_by="_row"
        )
        rare_scores = matched.groupBy("_row").agg(
            F.sum("times").alias("_known"),
            F.sum(F.col("times") * F.col("weight")).alias("_score"),
        )
        total = F.struct(
            f"{name}.symbols",
            (F.col(f"{name}.known") + F.coalesce("_known", F.lit(0))).alias("known"),
            (F.col(f"{name}.score") + F.coalesce("_score", F.lit(0.0))).alias("score"),
        )
        scored = (
            scored.join(rare_scores, "_row", "left")
            .withColumn(name, total)
            .drop("_known", "_score")
        )
    return scored.select("doc_id", *models)


def _merge_counts(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    combined = pa.concat_batches(batches)
    encoded = combined["symbol"].dictionary_encode()
    counts = np.zeros(len(encoded.dictionary), np.int64)
    np.add.at(counts, encoded.indices.to_numpy(), combined["count"].to_numpy())
    return pa.record_batch({"symbol": encoded.dictionary, "count": counts})


def _collect_frequent_weights(
    weights: DataFrame, max_bytes: int
) -> tuple[pd.Index, np.ndarray]:
    """Collect the most frequent keys that fit in ``max_bytes``, along with their weights.

    The weights end with a 0 that serves as the default for all other keys. The frequency cutoff
    comes from a histogram of counts with at most 256 buckets.
    """
    count_bucket = F.floor(4 * F.log2("count"))
    size = F.sum(F.octet_length(F.col("key").cast("string")) + 16)
    histogram = sorted(weights.groupBy(count_bucket).agg(size).collect(), reverse=True)
    cum_bytes = accumulate(size for _, size in histogram)
    cutoff = next(
        (
            bucket
            for (bucket, _), total in zip(histogram, cum_bytes)
            if total > max_bytes
        ),
        -1,
    )
    frequent = weights.where(count_bucket > cutoff).select("key", "weight").toArrow()
    return pd.Index(frequent["key"].to_numpy()), np.append(
        frequent["weight"].to_numpy(), 0.0
    )


def _score_broadcast_keys(model: AdditiveModel, max_bytes: int) -> Column:
    """Score each text's broadcast keys, returning the other keys and their counts in ``rest``."""
    lookup = broadcast(
        model.weights.sparkSession, _collect_frequent_weights(model.weights, max_bytes)
    )
    extract_symbols = model.symbols
    extract_keys = model.keys
    base = model.base

    def score_chunk(texts: pa.Array) -> pa.Array:
        codes, vocabulary = extract_symbols(texts)
        keys = extract_keys(vocabulary)
        # The index builds its hash table on first lookup, and the worker then reuses it.
        index, weights = lookup.value
        indices = index.get_indexer(keys.to_numpy(zero_copy_only=False)).reshape(
            len(vocabulary), -1
        )
        symbol_scores = weights[indices].sum(axis=1) + base
        is_missing = indices < 0

        unmatched = codes.keep(is_missing.any(axis=1).take(codes.values))
        pairs, counts = np.unique(
            unmatched.owners() << 32 | unmatched.values, return_counts=True
        )
        text_index, code = pairs >> 32, pairs & 0xFFFFFFFF
        pair, column = np.nonzero(is_missing[code])
        rare_keys = as_struct(
            key=keys.take(code[pair] * indices.shape[1] + column), times=counts[pair]
        )
        offsets = np.searchsorted(text_index[pair], np.arange(len(codes) + 1)).astype(
            np.int32
        )
        return as_struct(
            symbols=codes.lengths,
            known=codes.lengths * indices.shape[1]
            - Ragged(pair, offsets).sums(counts[pair]),
            score=codes.sums(symbol_scores.take(codes.values)),
            rest=pa.ListArray.from_arrays(offsets, rare_keys),
        )

    key_type = model.weights.schema["key"].dataType.simpleString()
    rest_type = f"array<struct<key: {key_type}, times: long>>"
    return map_text_chunks(
        "text", score_chunk, f"symbols long, known long, score double, rest {rest_type}"
    )
