"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

The model is a context trie: the root is the empty context, and each child adds one preceding byte.
In a context with ``total`` observations of ``distinct`` symbols, a symbol seen ``n`` times has
probability ``n / (total + distinct)``, leaving ``distinct / (total + distinct)`` for the escape to
the parent. After an escape, the parent excludes the symbols seen in the child. The root backs off
to a uniform distribution over all 256 symbols (Cleary and Witten, 1984; Moffat, 1990).

Counts are fixed after training and a child's symbols are a subset of its parent's, so the exclusion
correction depends only on the child. A symbol's code length is therefore a sum along its path:

- each existing context adds its escape term, corrected for the symbols it excludes;
- each context that contains the symbol cancels that term and replaces its parent's estimate.

``additive.score_texts`` computes this sum without requiring the trie to fit in a single task.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.additive import AdditiveModel, count_symbols
from ridecast.llm.text import BOUNDARY, Ragged, byte_windows
from ridecast.sources.workspace import materialize, materialize_result

MAX_ORDER = 6
SYMBOLS = 256
# Keys are context * _SLOTS + (symbol or _ESCAPE). A context is encoded as 1 followed by its bytes.
_ESCAPE, _SLOTS = SYMBOLS, 2 * SYMBOLS


def fit_ppm(docs: DataFrame, order: int = 4) -> AdditiveModel:
    """Fit a PPM model on all contexts of up to ``order`` bytes, without pruning.

    Each text is encoded as UTF-8 with A-Z lowercased and an end symbol appended, so null or empty
    text has one symbol. Texts are not deduplicated. With no training data, every symbol has
    probability 1/256.
    """
    validate_order(order)
    ngram_fn = partial(_extract_ngrams, order=order)
    counts = count_symbols(docs, ngram_fn, "long")
    weights = materialize_result(
        docs.sparkSession, lambda: _compute_weights(_build_trie(counts, order))
    )
    root_count = (
        weights.filter(F.col("key") == _SLOTS + _ESCAPE).agg(F.sum("count")).first()[0]
    )
    key_fn = partial(_path_keys, order=order)
    return AdditiveModel(
        ngram_fn, key_fn, weights, -math.log10(SYMBOLS), root_count or 0
    )


def validate_order(order: int) -> None:
    """Raise ``ValueError`` if the order is negative or its contexts would not fit a 64-bit key."""
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must lie between 0 and {MAX_ORDER}")


def bits_per_symbol(scored: Column) -> Column:
    """Compute the code length per symbol from a model's column in the ``score_texts`` output."""
    return -scored["score"] * math.log2(10) / scored["symbols"]


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[Ragged, pa.Array]:
    """Return dictionary-encoded n-grams of each symbol and its ``order`` preceding bytes."""
    text = Ragged.of_texts(pc.ascii_lower(texts)).ended_with(BOUNDARY)
    encoded = pa.array(byte_windows(text, order + 1)).dictionary_encode()
    return text.like(encoded.indices.to_numpy()), encoded.dictionary


def _context_key(history: Column | np.ndarray, length: int) -> Column | np.ndarray:
    return history % SYMBOLS**length + SYMBOLS**length


def _path_keys(grams: pa.Array, order: int) -> pa.Array:
    history, symbol = np.divmod(grams.to_numpy(), SYMBOLS)
    contexts = [_context_key(history, length) * _SLOTS for length in range(order + 1)]
    keys = [context + slot for context in contexts for slot in (_ESCAPE, symbol)]
    return pa.array(np.column_stack(keys).ravel())


def _build_trie(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return one row per context, with its parent and symbol counts (at most 256 entries)."""
    history = F.shiftright("symbol", 8)
    path = [F.lit(0), *(_context_key(history, length) for length in range(order + 1))]
    nodes = F.arrays_zip(F.array(*path[1:]), F.array(*path[:-1]))
    edges = ngram_counts.select(
        F.inline(nodes).alias("context", "parent"),
        (F.col("symbol") % SYMBOLS).alias("next"),
        "count",
    )
    symbol_counts = edges.groupBy("context", "parent", "next").agg(
        F.sum("count").alias("count")
    )
    contexts = symbol_counts.groupBy("context", "parent").agg(
        F.map_from_entries(F.collect_list(F.struct("next", "count"))).alias("counts"),
        F.sum("count").alias("total"),
    )
    return materialize(contexts)


def _compute_weights(trie: DataFrame) -> DataFrame:
    """Compute additive weights per key. Parents have at most 256 children, so no join key is hot."""
    num_distinct = F.size("counts")
    mass = F.col("total") + num_distinct
    parents = trie.select(
        F.col("context").alias("parent"),
        F.col("counts").alias("above"),
        mass.alias("mass_above"),
    )
    parent_mass = F.coalesce("mass_above", F.lit(SYMBOLS))

    def get_parent_count(symbol: Column) -> Column:
        return F.coalesce(F.col("above")[symbol], F.lit(1))

    excluded = F.aggregate(
        F.map_keys("counts"),
        F.lit(0).cast("long"),
        lambda acc, x: acc + get_parent_count(x),
    )
    # The remaining mass is zero only if the root has seen every symbol, and then it never escapes.
    escape = F.log10(
        num_distinct / mass * parent_mass / F.greatest(parent_mass - excluded, F.lit(1))
    )

    def build_term(slot: Column, count: Column, weight: Column) -> Column:
        key = F.col("context") * _SLOTS + slot
        return F.struct(key.alias("key"), count.alias("count"), weight.alias("weight"))

    def build_symbol_term(entry: Column) -> Column:
        log_ratio = F.log10(
            entry["value"] / mass * parent_mass / get_parent_count(entry["key"])
        )
        return build_term(entry["key"], entry["value"], log_ratio - F.col("escape"))

    terms = F.array_append(
        F.transform(F.map_entries("counts"), build_symbol_term),
        build_term(F.lit(_ESCAPE), F.col("total"), F.col("escape")),
    )
    return (
        trie.join(parents, "parent", "left")
        .withColumn("escape", escape)
        .select(F.inline(terms))
    )
