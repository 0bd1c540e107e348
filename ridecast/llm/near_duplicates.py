"""Near-duplicate document clustering using MinHash LSH with tensored banding.

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Drop half keys unique to one representative, since table keys built from them cannot collide.
   Pair the remaining half keys into table keys; documents with the same table key form a bucket.
3. Compare each bucket member with the bucket's leader, the document with the fewest shingles. This
   costs one pair per member and connects even very large clusters. Among texts that share a
   passage, the leader has the least unique content, so it is the most likely to match the others.
4. If a bucket still spans several components, compare documents outside the largest component with
   that component and with each other, in bounded blocks, so no edge within a bucket is missed.
   Skewed buckets are first rebucketed by rare shingles, which is also lossless (see ``crowds``).

Candidate pairs are prefiltered on sketches (no false negatives), then verified on their full sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.llm.components import connected_components
from ridecast.llm.crowds import is_crowded, build_rare_shingle_buckets
from ridecast.llm.minhash import (
    MinHashSettings,
    is_similar,
    may_be_similar,
    minhash_signature,
    similarity_prefilters,
)
from ridecast.operators.joins import broadcast_if_small, lookup_join, salted_join
from ridecast.session import shuffle_partitions
from ridecast.sources.workspace import materialize, materialize_result

BLOCK_ROWS = 5_000
LARGE_COMPONENT = 64
PAIRS_PER_TASK = 5_000


def group_near_duplicates(
    docs: DataFrame,
    settings: MinHashSettings = MinHashSettings(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size is
    a single shingle. Rows with no words or a null id match nothing and are kept. ``component_id``
    is the smallest id in the connected component, and that document is kept. Rows sharing an id
    are treated as one document with the edges of all their texts. ``block_rows`` limits the number
    of bucket members per comparison block and does not affect the result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")

    def build_groups() -> DataFrame:
        signatures = texts.select(
            "doc_id", minhash_signature("text", settings).alias("signature")
        )
        signatures = materialize(signatures.select("doc_id", "signature.*"))
        valid = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        deduped = materialize(_deduplicate_signatures(valid))
        candidates = materialize(_with_shared_half_keys(deduped, settings))
        members = materialize(_bucket_members(candidates))

        leader_edges = _verify_candidate_pairs(
            _pairs_with_representatives(members, candidates, settings), texts, settings
        )
        roots = connected_components(
            leader_edges.union(_exact_duplicate_edges(valid, deduped))
        )
        assignments = materialize(_assign_comparison_groups(members, roots))
        assignments = _rebucket_skewed_groups(assignments, roots, texts, settings)
        cross_pairs = _pairs_across_components(
            assignments, candidates, settings, block_rows
        )
        cross_edges = _verify_candidate_pairs(cross_pairs, texts, settings)
        if not cross_edges.isEmpty():
            roots = connected_components(roots.union(cross_edges))

        labelled = _with_component_id(signatures.select("doc_id", "n_shingles"), roots)
        return labelled.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    return materialize_result(spark, build_groups)


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows kept by ``group_near_duplicates``, preserving the input schema."""
    duplicates = (
        group_near_duplicates(docs, settings).filter(~F.col("kept")).select("doc_id")
    )
    return docs.join(
        broadcast_if_small(duplicates), docs["doc_id"] == duplicates["doc_id"], "anti"
    )


def _with_component_id(rows: DataFrame, roots: DataFrame) -> DataFrame:
    joined = rows.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return one numbered row per distinct shingle set, with its smallest id and ``count``."""
    deduped = signatures.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("count"),
        F.first("halves").alias("halves"),
        F.first(F.struct("n_shingles", "outline", "sketch")).alias("set"),
    )
    return deduped.withColumn("number", F.monotonically_increasing_id())


def _exact_duplicate_edges(signatures: DataFrame, deduped: DataFrame) -> DataFrame:
    """Return an edge from each document with a duplicated shingle set to that set's smallest id."""
    duplicates = deduped.filter("count > 1").selectExpr(
        "fingerprint", "doc_id AS original", "count"
    )
    fingerprints = signatures.select("fingerprint", "doc_id")
    joined = salted_join(
        fingerprints, duplicates, "fingerprint", "doc_id", counts=duplicates
    )
    return joined.select("doc_id", "original")


def _with_shared_half_keys(deduped: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Collect shared half keys into ``lefts`` and ``rights``, keeping sets that have both."""
    halves = deduped.select("number", F.posexplode("halves").alias("slot", "key"))
    shared_keys = materialize(halves.groupBy("key").count().filter("count > 1"))
    joined = salted_join(halves, shared_keys, "key", "number", counts=shared_keys)
    is_left = F.col("slot") < settings.halves
    half_key = F.shiftright("key", 32).cast("int")
    key_lists = joined.groupBy("number").agg(
        F.collect_list(F.when(is_left, half_key)).alias("lefts"),
        F.collect_list(F.when(~is_left, half_key)).alias("rights"),
    )
    candidates = key_lists.filter("size(lefts) > 0 AND size(rights) > 0")
    return candidates.join(deduped.select("number", "doc_id", "set"), "number")


def _pack_int_pair(high: Column, low: Column) -> Column:
    """Pack the low 32 bits of two integers into a long, e.g. two half keys into a table key."""
    return F.shiftleft(high.cast("long"), 32) + F.pmod(low, F.lit(2**32))


def _bucket_members(candidates: DataFrame) -> DataFrame:
    """Return ``key``, ``doc_id`` and ``leader`` (the smallest set's id) for shared table keys."""
    # Break ties consistently across tables so each member is compared with few distinct leaders.
    rank = _pack_int_pair(F.col("set.n_shingles"), F.col("doc_id")).alias("rank")
    lefts = candidates.select(
        "doc_id", rank, "rights", F.explode("lefts").alias("left")
    )
    paired = lefts.select("doc_id", "rank", "left", F.explode("rights").alias("right"))
    keyed = paired.select(
        _pack_int_pair(F.col("left"), F.col("right")).alias("key"), "doc_id", "rank"
    )
    leader = F.min_by("doc_id", "rank").alias("leader")
    buckets = keyed.groupBy("key").agg(leader, F.count("*").alias("count"))
    shared = materialize(buckets.filter("count > 1"))
    return salted_join(
        keyed.drop("rank"), shared.drop("count"), "key", "doc_id", counts=shared
    )


def _pairs_with_representatives(
    members: DataFrame, candidates: DataFrame, settings: MinHashSettings
) -> DataFrame:
    sketches = candidates.select("doc_id", "set")
    pairs = members.filter("doc_id != leader").select(
        "doc_id", F.col("leader").alias("other_id")
    )
    with_sketch = pairs.distinct().join(sketches, "doc_id")
    joined = salted_join(
        with_sketch, sketches.toDF("other_id", "other_set"), "other_id", "doc_id"
    )
    return joined.filter(may_be_similar(F.col("set"), F.col("other_set"), settings))


def _assign_comparison_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign documents in multi-component buckets to comparison groups.

    ``place`` is the group key; ``asks`` and ``is_offered`` flag the query and target sides.

    A large component appears in many tables with nearly the same members, so it is compared with
    outside documents once per left half key. Only those outside documents are compared with each
    other per table. In a bucket of many small components, every document counts as outside.
    """
    labelled = _with_component_id(
        members.select("key", "doc_id"), broadcast_if_small(roots)
    )
    component_sizes = labelled.groupBy("key", "component_id").count()
    has_dominant_component = (F.count("*") == 2) | (F.max("count") >= LARGE_COMPONENT)
    largest = F.max(F.struct("count", "component_id"))["component_id"]
    buckets = component_sizes.groupBy("key").agg(
        F.when(has_dominant_component, largest).alias("largest"),
        F.count("*").alias("components"),
        F.sum("count").alias("count"),
    )
    mixed_buckets = buckets.filter("components > 1")
    unresolved = salted_join(
        labelled, mixed_buckets, "key", "doc_id", counts=mixed_buckets
    )

    is_outside = ~F.col("component_id").eqNullSafe(F.col("largest"))
    left_key = F.shiftright("key", 32).cast("int")
    dominant_key = F.when(F.isnotnull("largest"), F.xxhash64(left_key, "largest"))
    outside_key = F.when(is_outside & (F.col("components") > 2), F.col("key"))
    by_half_key = unresolved.groupBy(
        "doc_id",
        "component_id",
        is_outside.alias("asks"),
        dominant_key.alias("with_largest"),
    ).agg(F.collect_set(outside_key).alias("tables"))
    group_key = F.explode(
        F.array_compact(F.array_append("tables", F.col("with_largest")))
    )
    is_target = ~(F.col("asks") & F.col("place").eqNullSafe(F.col("with_largest")))
    assignments = by_half_key.withColumn("place", group_key).withColumn(
        "is_offered", is_target
    )
    return assignments.drop("with_largest", "tables").withColumn(
        "by_shingle", F.lit(False)
    )


def _rebucket_skewed_groups(
    assignments: DataFrame,
    roots: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Extend the materialized assignments with ``by_shingle`` groups that supersede skewed ones."""
    groups = assignments.groupBy("place").agg(is_crowded().alias("is_crowded"))
    skewed_groups = groups.filter("is_crowded")
    if skewed_groups.isEmpty():
        return assignments
    skewed_rows = lookup_join(
        assignments, materialize(skewed_groups), "place", "doc_id"
    )
    rebucketed = _assign_comparison_groups(
        build_rare_shingle_buckets(skewed_rows, texts, settings), roots
    )
    return assignments.unionByName(
        materialize(rebucketed.withColumn("by_shingle", F.lit(True)))
    )


def _pairs_across_components(
    assignments: DataFrame,
    candidates: DataFrame,
    settings: MinHashSettings,
    block_rows: int,
) -> DataFrame:
    """Return within-group pairs that pass the sketch prefilters, skipping rebucketed groups.

    A pair can occur in three ways: either document is in the largest component, or neither is. For
    each case only the first group emits the pair, however many tables the documents share.
    Shingle-based groups have no such ordering, so each of them emits it.
    """
    # Larger blocks replicate fewer rows; smaller blocks spread a group across more tasks.
    block_size = F.least(16 * F.sqrt(F.count("*")), F.lit(block_rows))
    sizes = assignments.groupBy("place").agg(
        F.ceil(F.count_if("asks") / block_size).alias("row_blocks"),
        F.ceil(F.count_if("is_offered") / block_size).alias("column_blocks"),
        F.count("*").alias("count"),
        (is_crowded() & ~F.bool_or("by_shingle")).alias("is_regrouped"),
    )
    sizes = sizes.filter(~F.col("is_regrouped")).drop("is_regrouped")
    with_sizes = salted_join(assignments, sizes, "place", "doc_id", counts=sizes)
    members = materialize(with_sizes.join(candidates, "doc_id").drop("number", "count"))

    def assign_block(side: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(f"{side}_blocks")).alias(side)

    def explode_blocks(side: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(f"{side}_blocks") - 1)).alias(side)

    payload = ("component_id", "asks", "set", "lefts", "rights")
    queries = members.filter("asks").select(
        "place",
        assign_block("row"),
        explode_blocks("column"),
        "doc_id",
        "by_shingle",
        *payload,
    )
    targets = members.filter("is_offered").select(
        "place",
        explode_blocks("row"),
        assign_block("column"),
        F.col("doc_id").alias("other_id"),
        F.struct(*payload).alias("other"),
    )
    other = F.col("other")
    left, right = (
        F.array_min(F.array_intersect(col, other[col])) for col in ("lefts", "rights")
    )
    first_group = F.when(other["asks"], _pack_int_pair(left, right)).otherwise(
        F.xxhash64(left, other["component_id"])
    )
    # Two documents outside the largest component would otherwise be paired in both orders.
    is_canonical = ~other["asks"] | (other["component_id"] < F.col("component_id"))
    coarse, fine = similarity_prefilters(F.col("set"), other["set"], settings)
    keep = (
        is_canonical
        & coarse
        & (F.col("by_shingle") | (first_group == F.col("place")))
        & fine
    )
    return queries.join(targets, ["place", "row", "column"]).filter(keep)


def _verify_candidate_pairs(
    candidate_pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the ``(doc_id, other_id)`` pairs verified as similar, shuffling only their texts."""

    def compute_edges() -> DataFrame:
        pairs = materialize(candidate_pairs.select("doc_id", "other_id").distinct())
        if not (num_pairs := pairs.count()):
            return pairs
        ids = pairs.select(
            F.explode(F.array("doc_id", "other_id")).alias("doc_id")
        ).distinct()
        pair_texts = materialize(texts.join(broadcast_if_small(ids), "doc_id", "semi"))
        if num_pairs > PAIRS_PER_TASK:
            # Pairs are small but costly to verify; size-based partitioning would yield one task.
            num_tasks = min(
                -(-num_pairs // PAIRS_PER_TASK), shuffle_partitions(texts.sparkSession)
            )
            pairs = pairs.repartition(num_tasks)
        with_other = salted_join(
            pairs, pair_texts.toDF("other_id", "other_text"), "other_id", "doc_id"
        )
        joined = salted_join(with_other, pair_texts, "doc_id", "other_id")
        return joined.filter(is_similar("text", "other_text", settings)).select(
            "doc_id", "other_id"
        )

    return materialize_result(texts.sparkSession, compute_edges)
