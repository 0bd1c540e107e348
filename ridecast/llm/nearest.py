"""Exact top-k search over integer vectors, with pruning based on segment statistics.

For two vectors split into segments of ``n`` components, the squared distance is at least the sum
over segments of ``n * ((mean - mean') ** 2 + (std - std') ** 2)``. Shorter segments give a tighter
bound (Hwang, Han and Ahn, 2012). The statistics preserve the vector norm, so the same inequality
gives an upper bound on the inner product. Candidates are pruned from coarse to fine against the
k-th best exact score found so far, and the remaining candidates are scored exactly.

Queries and candidates are hash-partitioned into blocks by id and vector, and each task searches a
pair of blocks. Neither side is broadcast, and duplicate vectors do not cause skew.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ("inner_product", "euclidean")
PAIRS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SearchSettings:
    """Search settings. ``block_bytes`` is the vector data size per query or candidate block."""

    k: int = 10
    metric: str = "inner_product"
    block_bytes: int = 16 * 2**20


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Null, NaN and infinity become null."""

    def quantize_component(x: Column) -> Column:
        return F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's top k as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. The score is the inner product, or
    the negative squared distance for ``euclidean``. It is exact, but clamped to the long range.
    Ties are broken by smallest id and a query's own id is excluded. A query returns fewer than
    ``k`` rows only if there are too few candidates. Shorter vectors are zero-padded. Rows with a
    null id, vector or component are ignored. Candidates with duplicate ids are ranked separately,
    while queries with the same id share one ranking.
    """
    if settings.metric not in METRICS or settings.k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    query_blocks = _estimate_block_count(queries, settings.block_bytes)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = max(
        _estimate_block_count(candidates, settings.block_bytes), cores // query_blocks
    )

    def group_by_blocks(
        df: DataFrame, key: str, num_blocks: int, other_key: str, num_other: int
    ):
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_blocks)).cast("int")
        replicas = F.explode(F.sequence(F.lit(0), F.lit(num_other - 1)))
        return df.select("*", block.alias(key), replicas.alias(other_key)).groupBy(
            "asks", "offers"
        )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_block(query_table, candidate_table, settings)

    left = group_by_blocks(queries, "asks", query_blocks, "offers", candidate_blocks)
    right = group_by_blocks(
        candidates, "offers", candidate_blocks, "asks", query_blocks
    )
    matches = left.cogroup(right).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= settings.k)


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Compute per-segment mean and std, scaled so their distances lower-bound the true ones."""
    segments = vectors.astype(float).reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


class VectorBlock:
    """Vectors with a power-of-two dimension and their segment statistics, from coarse to fine."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.norms = np.linalg.norm(vectors.astype(float), axis=1)
        dim = vectors.shape[1]
        lengths = sorted(
            {max(dim >> shift, 2) for shift in range(0, dim.bit_length(), 2)}
        )
        self.levels = [
            segment_statistics(vectors, length) for length in reversed(lengths)
        ]


def prune_candidates(
    queries: VectorBlock, candidates: VectorBlock, settings: SearchSettings
) -> list[np.ndarray]:
    """Return, for each query, the indices of the candidates left after pruning at every level."""
    indices = np.arange(len(candidates.ids))
    active = queries.ids[:, None] != candidates.ids
    thresholds = np.full(len(queries.ids), -np.inf)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        if len(indices) <= settings.k:
            break
        bounds = query_stats @ candidate_stats[indices].T
        squared_norms = queries.norms[:, None] ** 2 + candidates.norms[indices] ** 2
        if settings.metric == "euclidean":
            bounds = 2 * bounds - squared_norms
        # Allow for rounding error. Clamp bounds like scores so ties at the limit are not pruned.
        bounds = np.where(
            active, np.maximum(bounds + 1e-9 * squared_norms, -(2.0**63)), -np.inf
        )

        n_probes = min(4 * settings.k, len(indices))
        for query_idx, top_indices in enumerate(
            np.argpartition(bounds, -n_probes)[:, -n_probes:]
        ):
            probes = indices[top_indices[active[query_idx, top_indices]]]
            if len(probes) >= settings.k:
                scores = _exact_scores(
                    queries, query_idx, candidates, probes, settings.metric
                )
                thresholds[query_idx] = max(
                    thresholds[query_idx], np.sort(scores)[-settings.k]
                )
        active &= bounds >= thresholds[:, None]
        keep_mask = active.any(axis=0)
        indices, active = indices[keep_mask], active[:, keep_mask]
    return [indices[row] for row in active]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.filter(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))


def _estimate_block_count(df: DataFrame, block_bytes: int) -> int:
    num_rows, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return max(1, math.ceil(num_rows * 8 * (1 + (dim or 0)) / block_bytes))


def _search_block(
    query_table: pa.Table, candidate_table: pa.Table, settings: SearchSettings
) -> pa.Table:
    matches = [np.empty((3, 0), np.int64)]
    if len(query_table) and len(candidate_table):
        lengths = (
            pc.list_value_length(t["vector"]) for t in (query_table, candidate_table)
        )
        dim = 2 ** max(
            1, *(max(pc.max(sizes).as_py() - 1, 0).bit_length() for sizes in lengths)
        )
        candidates = _as_block(candidate_table, dim)
        batch_size = max(1, PAIRS_PER_BATCH // len(candidate_table))
        for start in range(0, len(query_table), batch_size):
            queries = _as_block(query_table.slice(start, batch_size), dim)
            for query_idx, indices in enumerate(
                prune_candidates(queries, candidates, settings)
            ):
                scores = _exact_scores(
                    queries, query_idx, candidates, indices, settings.metric
                )
                best = _top_k_indices(scores, candidates.ids[indices], settings.k)
                query_ids = np.full(len(best), queries.ids[query_idx])
                matches.append(
                    np.stack([query_ids, candidates.ids[indices[best]], scores[best]])
                )
    return pa.table(list(np.hstack(matches)), ["query_id", "vec_id", "score"])


def _as_block(table: pa.Table, dim: int) -> VectorBlock:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    vectors = np.zeros((len(table), dim), np.int64)
    vectors[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return VectorBlock(table["vec_id"].to_numpy(), vectors)


def _exact_scores(
    queries: VectorBlock,
    query_idx: int,
    candidates: VectorBlock,
    indices: np.ndarray,
    metric: str,
) -> np.ndarray:
    query = queries.vectors[query_idx]
    vectors = candidates.vectors[indices]
    may_overflow = (
        queries.norms[query_idx] + candidates.norms[indices].max(initial=0)
    ) ** 2 > 2.0**62
    if may_overflow:
        query = query.astype(object)
        vectors = vectors.astype(object)
    scores = (
        -((vectors - query) ** 2).sum(axis=1)
        if metric == "euclidean"
        else vectors @ query
    )
    return (
        np.clip(scores, -(2**63), 2**63 - 1).astype(np.int64)
        if may_overflow
        else scores
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    indices = np.arange(len(scores))
    if len(scores) > k:
        indices = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    # Bitwise NOT reverses the sort order like negation, but cannot overflow.
    return indices[np.lexsort((ids[indices], ~scores[indices]))[:k]]
