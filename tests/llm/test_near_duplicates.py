"""Test near-duplicate grouping against brute-force Jaccard similarity of full shingle sets."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ridecast.llm import crowds, near_duplicates
from ridecast.llm.components import connected_components
from ridecast.llm.minhash import MinHashSettings, may_be_similar, minhash_signature
from ridecast.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from ridecast.operators import joins
from ridecast.session import session_settings
from ridecast.sources.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)

UNIGRAM_SETTINGS = MinHashSettings(shingle_words=1)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1)
    return {tuple(words[start : start + width]) for start in starts if words}


def reference_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_duplicate_groups(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"edit{seed}at{pos}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "block_rows"), [(2, 4), (5, 200)])
def test_groups_match_brute_force(spark, monkeypatch, width, block_rows):
    if block_rows < 10:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(crowds, "CROWD_ROWS", 6)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "two words", "école", "École"),
        *[prose(1)] * 120,
        *(apply_random_edits(prose(1), seed, 1) for seed in range(110)),
        *(
            apply_random_edits(prose(2, 40 * width), seed, 1 + seed % 5)
            for seed in range(60)
        ),
        *(make_numbered_words("chain", 6 * step, 6 * step + 70) for step in range(25)),
        *(f"{prose(3, 60)} {prose(seed, 5 + seed % 20)}" for seed in range(100, 140)),
        *(make_numbered_words("on", 0, end + width - 1) for end in (80, 100)),
        *(make_numbered_words("under", 0, end + width - 1) for end in (79, 100)),
    ]
    random.Random(0).shuffle(texts)
    docs = with_conflicting_columns(make_documents(spark, texts))
    groups_df = group_near_duplicates(
        docs, MinHashSettings(shingle_words=width), block_rows
    )
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, width
    )


def test_pairs_bucket_members_across_components_without_repeating_per_table(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "LARGE_COMPONENT", 6)
    rng = random.Random(6)
    half_keys = [[rng.sample(range(-4, 4), 3) for _ in "lr"] for _ in range(90)]
    roots = [
        doc_id if doc_id < 3 else rng.choice([0, 0, 0, 1, 2, doc_id])
        for doc_id in range(90)
    ]
    rows = [(doc_id, *keys) for doc_id, keys in enumerate(half_keys)]
    candidates_df = make_dataframe(
        spark, rows, "doc_id long, lefts array<int>, rights array<int>"
    )
    candidates_df = materialize(
        candidates_df.withColumn(
            "set", minhash_signature(F.lit("all alike"), UNIGRAM_SETTINGS)
        )
    )
    roots_df = make_dataframe(spark, list(enumerate(roots)), "node long, root long")

    comparison_groups_df = near_duplicates._assign_comparison_groups(
        near_duplicates._bucket_members(candidates_df), roots_df
    )
    pairs_df = near_duplicates._pairs_across_components(
        materialize(comparison_groups_df), candidates_df, UNIGRAM_SETTINGS, 5
    )

    actual_pairs = [
        tuple(sorted(pair)) for pair in pairs_df["doc_id", "other_id"].collect()
    ]
    required_pairs = {
        (doc_id, other_id)
        for doc_id, other_id in combinations(range(90), 2)
        if roots[doc_id] != roots[other_id]
        and all(
            set(keys) & set(other_keys)
            for keys, other_keys in zip(half_keys[doc_id], half_keys[other_id])
        )
    }
    assert (
        required_pairs <= set(actual_pairs) and max(Counter(actual_pairs).values()) <= 3
    )
    assert all(roots[doc_id] != roots[other_id] for doc_id, other_id in actual_pairs)


@pytest.mark.parametrize("crowd_rows", [0, 12])
def test_rebucketing_preserves_matches_between_texts_with_shared_passage(
    spark, monkeypatch, crowd_rows
):
    monkeypatch.setattr(crowds, "CROWD_ROWS", crowd_rows)
    passage = make_numbered_words("passage", 0, 100)
    texts = [
        f"{passage} {make_numbered_words(f'own{i}w', 0, 9 + i % 30)}"
        for i in range(150)
    ]
    texts += [apply_random_edits(text, seed, 9) for seed, text in enumerate(texts[::7])]
    groups_df = group_near_duplicates(make_documents(spark, texts), UNIGRAM_SETTINGS)
    assert sorted(map(tuple, groups_df.collect())) == brute_force_duplicate_groups(
        texts, 1
    )


def test_rare_shingle_buckets_contain_only_viable_candidate_pairs(spark):
    # Tuples hold the document ID, component ID, and prefix and count of the appended words.
    # 0 and 1 match exactly at the threshold, 3 and 4 share appended words, 5 and 6 share
    # them only within one component, and 7 has two texts.
    members = [
        (0, 0, "a", 10),
        (1, 1, "b", 15),
        (2, 2, "c", 16),
        (3, 3, "d", 40),
        (4, 4, "d", 41),
    ]
    members += [(5, 5, "e", 40), (6, 5, "e", 41), (7, 7, "f", 90), (7, 7, "g", 12)]
    passage = make_numbered_words("passage", 0, 100)
    rows = [
        (doc_id, root, f"{passage} {make_numbered_words(prefix, 0, end)}")
        for doc_id, root, prefix, end in members
    ]
    members_df = make_dataframe(
        spark, rows, "doc_id long, component_id long, text string"
    )

    buckets_df = crowds.build_rare_shingle_buckets(
        members_df, members_df["doc_id", "text"], UNIGRAM_SETTINGS
    )

    bucket_members = buckets_df.groupBy("key").agg(F.collect_set("doc_id")).collect()
    pairs = {pair for _, ids in bucket_members for pair in combinations(sorted(ids), 2)}
    assert pairs == {(0, 1), (0, 7), (1, 7), (3, 4)}


def test_pairs_at_threshold_reach_expected_lsh_recall_and_pass_sketch_filter(spark):
    settings = MinHashSettings(shingle_words=1, halves=3)
    sizes = [2 + i % 60 for i in range(1_500)]
    rows = [
        (
            (
                make_numbered_words(f"p{i}w", 0, 9 * size),
                make_numbered_words(f"p{i}w", size, 10 * size),
            )
            if i % 2
            else (
                make_numbered_words(f"p{i}w", 0, 8 * size),
                make_numbered_words(f"p{i}w", 0, 10 * size),
            )
        )
        for i, size in enumerate(sizes)
    ]
    signatures_df = make_dataframe(spark, rows, "one string, other string").select(
        *(minhash_signature(name, settings).alias(name) for name in ("one", "other"))
    )
    left_match, right_match = (
        F.arrays_overlap(
            F.slice("one.halves", start, 3), F.slice("other.halves", start, 3)
        )
        for start in (1, 4)
    )
    sketch_filter = may_be_similar(F.col("one"), F.col("other"), settings)
    strict_filter = may_be_similar(
        F.col("one"), F.col("other"), MinHashSettings(threshold=0.87)
    )
    rates_df = signatures_df.agg(
        *(
            F.avg(condition.cast("int"))
            for condition in (left_match & right_match, sketch_filter, strict_filter)
        )
    )
    collision_rate, pass_rate, strict_pass_rate = rates_df.first()
    assert collision_rate == pytest.approx(settings.recall(0.8), abs=0.04)
    assert pass_rate == 1 and strict_pass_rate < 0.02


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (4, prose(1)),
        (4, prose(1)),
        (9, prose(1)),
        (9, prose(2)),
        (7, prose(2) + " more"),
    ]
    unmatched_rows = [(None, prose(1)), (20, None), (21, None)]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows + unmatched_rows, "doc_id long, text string")
    )
    expected = (
        docs.filter("doc_id IS NULL OR doc_id NOT IN (7, 9)")
        .orderBy("doc_id")
        .collect()
    )
    assert drop_near_duplicates(docs).orderBy("doc_id").collect() == expected


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents(spark, []), UNIGRAM_SETTINGS).isEmpty()


def test_connected_components_merges_chains_and_stars_across_batches(spark):
    rng = random.Random(5)
    chain_nodes = rng.sample(range(-20, 20), 40)
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        *((rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(120)),
    ]
    rng.shuffle(edges)
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    edges_df = make_dataframe(spark, [*edges, (1, None)], "one long, other long")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}):
        actual = connected_components(edges_df).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
