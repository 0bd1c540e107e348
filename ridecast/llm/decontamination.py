"""Finding documents that hold benchmark items, even with their sentences moved about.

A seed is a run of ``min_match`` tokens, and every tile is made of seeds that both texts have. One
pass tests all seeds of all documents against a Bloom filter of the benchmark's, which has a bounded
size and misses none. Only the tokens under the hits leave that pass. Their seeds are joined to the
items', and pairs that share enough of them to reach the threshold are tiled.

Tokens are runs of letters and digits in lower case, compared by 64-bit hashes. So case, punctuation
and line breaks hide nothing.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.text import (
    Ragged,
    as_struct,
    between,
    chunk_slices,
    hashed_words,
    map_text_chunks,
    mix_hashes,
    span_hashes,
)
from ridecast.llm.tiling import Tokens, greedy_tiles
from ridecast.operators.joins import broadcast_if_small, lookup_join, salted_join
from ridecast.sources.workspace import broadcast, materialize, materialize_result

MAX_FILTER_WORDS = 2**22
# A seed that the benchmark holds more often than this is part of a template.
COMMON_SEED_COUNT = 32
# A seed's low bits choose a 64-bit word of the filter, and each of these groups of six a bit in it.
_FILTER_SHIFTS = (40, 46, 52, 58)
_TILE_FIELDS = ("item_start", "doc_start", "length")


@dataclass(frozen=True)
class TilingSettings:
    """An item has leaked if tiles of ``min_match`` tokens or more cover ``min_coverage`` of it."""

    min_match: int = 5
    min_coverage: float = 0.5


def find_benchmark_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """A row per document and leaked item: ``doc_id``, ``item_id``, ``coverage`` and ``tiles``.

    ``benchmark`` has ``item_id`` and ``text``. A text with fewer than ``min_match`` tokens, so also
    a null or empty one, matches nothing. Items with the same tokens count as one, under their
    smallest id. Each row of ``docs`` is judged alone, whatever its id. Empty tables give no rows.
    """

    def leaks() -> DataFrame:
        items = materialize(_deduplicate_benchmark_items(benchmark, settings.min_match))
        index = materialize(_build_seed_index(items, settings))
        hits = _extract_candidate_excerpts(
            docs, _build_bloom_filter(items), settings.min_match
        )
        excerpts = materialize(hits.withColumn("row", F.monotonically_increasing_id()))
        pairs = _candidates(excerpts, index, settings).join(
            excerpts.drop("seeds"), "row"
        )
        paired = lookup_join(pairs, items.drop("seeds"), "item", spread_by="row")
        tiled = paired.withColumn("tiles", _compute_tiles(settings.min_match))
        covered = F.aggregate(
            "tiles.length", F.lit(0), lambda so_far, length: so_far + length
        )
        coverage = (covered / F.size("item_tokens")).alias("coverage")
        found = tiled.select("doc_id", "item_id", coverage, "tiles")
        return found.filter(F.col("coverage") >= settings.min_coverage)

    return materialize_result(docs.sparkSession, leaks)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """Per row: ``doc_id``, ``contaminated``, ``n_items``, and the best covered item, if any.

    That item, among equals the one with the smallest id, gives ``item_id``, ``coverage`` (else 0)
    and ``n_tiles``. Rows that share an id, null included, share the result.
    """
    details = F.struct("item_id", "coverage", F.size("tiles").alias("n_tiles"))
    order = F.struct(-F.col("coverage"), "item_id", F.size("tiles"))
    summary = (
        find_benchmark_leaks(docs, benchmark, settings)
        .groupBy(F.col("doc_id").alias("leaky_id"))
        .agg(F.count_distinct(F.struct("item_id")), F.min_by(details, order))
        .toDF("leaky_id", "n_items", "best")
    )
    ids = docs.select("doc_id")
    return ids.join(
        summary, F.col("doc_id").eqNullSafe(F.col("leaky_id")), "left"
    ).select(
        "doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
        F.coalesce("best.n_tiles", F.lit(0)).alias("n_tiles"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: TilingSettings = TilingSettings()
) -> DataFrame:
    """The rows that ``flag_contaminated`` does not flag, with their columns unchanged."""
    leaky = broadcast_if_small(
        find_benchmark_leaks(docs, benchmark, settings).select("doc_id")
    )
    return docs.join(leaky, docs["doc_id"].eqNullSafe(leaky["doc_id"]), "anti")


def _tokenize(texts: pa.Array) -> Ragged:
    plain = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    text = Ragged.of_texts(plain)
    data = text.values
    return hashed_words(
        text, between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    )


def _extract_seeds(tokens: Ragged, min_match: int) -> tuple[Ragged, Ragged]:
    """Per text, where its seeds start among all tokens, and their hashes."""
    places = np.arange(len(tokens.values))
    fits = places + min_match <= np.repeat(tokens.offsets[1:], tokens.lengths)
    starts = tokens.like(places).keep(fits)
    hashes = span_hashes(tokens.values, starts.values, starts.values + min_match)
    return starts, starts.like(mix_hashes(hashes))


def _deduplicate_benchmark_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    """The different token sequences of the benchmark, each under the key ``item``."""

    def tokens_and_seeds(texts: pa.Array) -> pa.Array:
        tokens = _tokenize(texts)
        _, seeds = _extract_seeds(tokens, min_match)
        return as_struct(item_tokens=tokens.to_lists(), seeds=seeds.to_lists())

    kind = "item_tokens array<long>, seeds array<long>"
    parsed = map_text_chunks(F.make_valid_utf8("text"), tokens_and_seeds, kind).alias(
        "parsed"
    )
    items = benchmark.select("item_id", parsed).select("item_id", "parsed.*")
    distinct = items.groupBy("item_tokens", "seeds").agg(
        F.min("item_id").alias("item_id")
    )
    return distinct.withColumn("item", F.xxhash64("item_tokens"))


def _build_seed_index(items: DataFrame, settings: TilingSettings) -> DataFrame:
    """How often (``count``) each ``item``, of ``length`` tokens, holds each ``seed``.

    A template such as "which of the following is" would pair many items with many documents. Where
    such seeds alone cannot make a leak they are left out, and their tokens are ``taken_as_met``.
    """
    length = F.size("item_tokens").alias("length")
    seeds = items.select("item", length, F.posexplode("seeds").alias("place", "seed"))
    common = seeds.groupBy("seed").count().filter(F.col("count") > COMMON_SEED_COUNT)
    marked = salted_join(
        seeds, common, "seed", spread_by="item", how="left", counts=common
    )

    is_common = F.isnotnull("count")
    of_item = Window.partitionBy("item")
    since_last = F.col("place") - F.lag("place").over(
        of_item.orderBy(is_common.desc(), "place")
    )
    newly_covered = F.when(
        is_common, F.least(since_last, F.lit(settings.min_match))
    ).otherwise(0)
    covered = marked.withColumn("new", newly_covered).withColumn(
        "met", F.sum("new").over(of_item)
    )
    is_harmless = F.col("met") / F.col("length") < settings.min_coverage
    taken_as_met = F.when(is_harmless, F.col("met")).otherwise(0).alias("taken_as_met")
    indexed = covered.filter(~(is_common & is_harmless))
    return indexed.groupBy("seed", "item", "length", taken_as_met).count()


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Four words per seed, up to ``MAX_FILTER_WORDS``. A fuller filter only has more hits."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    size = min(2 ** (4 * seeds.count()).bit_length(), MAX_FILTER_WORDS)
    bits = " | ".join(
        f"shiftleft(1L, int(seed >> {shift} & 63))" for shift in _FILTER_SHIFTS
    )
    used = (
        seeds.groupBy(F.expr(f"seed & {size - 1}"))
        .agg(F.bit_or(F.expr(bits)))
        .toArrow()
    )
    words = np.zeros(size, np.int64)
    words[used[0].to_numpy()] = used[1].to_numpy()
    return words.view(np.uint64)


def _may_contain(words: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    chosen = words[(seeds & np.uint64(len(words) - 1)).view(np.int64)]
    is_hit = chosen != 0
    for shift in _FILTER_SHIFTS:
        open_ = np.flatnonzero(is_hit)
        is_hit[open_] = chosen[open_] >> (seeds[open_] >> shift & 63) & 1
    return is_hit


def _extract_candidate_excerpts(
    docs: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """For each document with hits, their ``seeds``, and the tokens under them with positions."""
    shared = broadcast(docs.sparkSession, bloom_filter)

    def excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in chunk_slices(batch["text"])
        ):
            tokens = _tokenize(chunk["text"])
            starts, seeds = _extract_seeds(tokens, min_match)
            is_hit = _may_contain(shared.value, seeds.values)
            is_covered = np.zeros(len(tokens.values), bool)
            is_covered[starts.values[is_hit, None] + np.arange(min_match)] = True
            hits = seeds.keep(is_hit)
            positions = tokens.like(tokens.places())
            columns = {
                "doc_id": chunk["doc_id"],
                "seeds": hits.to_lists(),
                "doc_tokens": tokens.keep(is_covered).to_lists(),
                "positions": positions.keep(is_covered).to_lists(),
            }
            yield pa.record_batch(columns).filter(hits.lengths > 0)

    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        excerpts,
        "doc_id long, seeds array<long>, doc_tokens array<long>, positions array<long>",
    )


def _candidates(
    excerpts: DataFrame, index: DataFrame, settings: TilingSettings
) -> DataFrame:
    """The pairs of ``row`` and ``item`` whose shared seeds could cover enough of the item."""
    seeds = excerpts.select("row", F.explode(F.array_distinct("seeds")).alias("seed"))
    shared = lookup_join(seeds, index, "seed", spread_by="row").groupBy("row", "item")
    at_most = F.sum("count") * settings.min_match + F.max("taken_as_met")
    reach = shared.agg((at_most / F.max("length")).alias("coverage"))
    return reach.filter(F.col("coverage") >= settings.min_coverage).select(
        "row", "item"
    )


def _compute_tiles(min_match: int) -> Column:
    fields = ", ".join(f"{name}: int" for name in _TILE_FIELDS)

    @F.arrow_udf(f"array<struct<{fields}>>")
    def tile(items: pa.Array, documents: pa.Array, positions: pa.Array) -> pa.Array:
        tiles = []
        for pair in zip(items, documents, positions):
            item, document, places = (each.values.to_numpy() for each in pair)
            whole_item = Tokens(item, np.arange(len(item)))
            tiles.append(greedy_tiles(whole_item, Tokens(document, places), min_match))
        return pa.array(
            tiles, pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int32())))
        )

    # Otherwise the planner would tile every pair once for the filter and again for the result.
    return tile.asNondeterministic()("item_tokens", "doc_tokens", "positions")
