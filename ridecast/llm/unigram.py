"""Smoothed unigram language model, used as a baseline for evaluating stronger models."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridecast.llm.additive import AdditiveModel, count_symbols
from ridecast.llm.text import Ragged, split_words
from ridecast.sources.workspace import materialize

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = b""


def fit_unigram(docs: DataFrame, smoothing: float = 0.1) -> AdditiveModel:
    """Fit a unigram model on ASCII-lowercased words plus one end token per text.

    With ``N`` total and ``V`` distinct tokens, a token seen ``c`` times has probability
    ``(c + smoothing) / (N + smoothing * (V + 1))``. This is 1 if there are no texts.
    """
    counts = materialize(count_symbols(docs, _tokenize, "binary"))
    n_tokens, vocab_size = counts.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    weight = F.log10(F.col("count") / smoothing + 1)
    weights = counts.select(
        F.col("symbol").alias("key"), "count", weight.alias("weight")
    )
    oov_log_prob = math.log10(smoothing / (n_tokens + smoothing * (vocab_size + 1)))
    return AdditiveModel(
        _tokenize, lambda tokens: tokens, weights, oov_log_prob, n_tokens
    )


def _tokenize(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    words, vocabulary = split_words(Ragged.of_texts(pc.ascii_lower(texts)))
    extended_vocab = pa.concat_arrays(
        [vocabulary.cast(pa.binary()), pa.array([END_TOKEN])]
    )
    return words.ended_with(len(vocabulary)), extended_vocab
