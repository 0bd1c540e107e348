"""Test greedy tiling against a brute-force reference, and detection of injected benchmark leaks."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm import decontamination, queries
from ridecast.llm.decontamination import (
    drop_contaminated,
    find_benchmark_leaks,
    flag_contaminated,
)
from ridecast.llm.text import mix_hashes
from ridecast.llm.tiling import Tokens, greedy_tiles
from ridecast.operators import joins
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"
QUESTION = prose(1000, 36)
SENTENCES = QUESTION.split(". ")
CONTAMINATED_TEXTS = [
    f"{prose(1)} {QUESTION} {prose(2)}",
    " filler ".join(reversed(SENTENCES)),
    QUESTION.upper().replace(" ", " —\n").replace(".", "”"),
    ". ".join(SENTENCES[:2]),
    f"{prose(3, 30_000)} {QUESTION} {prose(1001, 20)}",
]
CLEAN_TEXTS = [
    prose(4),
    f"{SENTENCES[0]}. " * 9,
    " ".join(reversed(QUESTION.split())),
    "too short",
]
BENCHMARK = [
    (5, QUESTION),
    (9, QUESTION),
    (6, prose(1001, 20)),
    (7, None),
    (8, "too short"),
]


def reference_tiles(
    item: list, document: list, min_match: int
) -> list[tuple[int, int, int]]:
    item = [*item, "end of item"]
    document = [*document, "end of document"]
    tiles = []
    while True:
        longest = (0, 0, 0)
        for item_start in range(len(item)):
            for doc_start in range(len(document)):
                length = 0
                while item[item_start + length] == document[doc_start + length]:
                    length += 1
                if length > longest[2]:
                    longest = (item_start, doc_start, length)
        item_start, doc_start, length = longest
        if length < min_match:
            return tiles
        tiles.append(longest)
        item[item_start : item_start + length] = ["marked in item"] * length
        document[doc_start : doc_start + length] = ["marked in document"] * length


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(1, 3), max_size=30)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force_reference(item, document, min_match):
    token_hashes = (
        mix_hashes(np.array(tokens, np.uint64)) for tokens in (item, document)
    )
    actual = greedy_tiles(
        *(Tokens(hashes, np.arange(len(hashes))) for hashes in token_hashes), min_match
    )
    assert actual == reference_tiles(item, document, min_match)


@pytest.mark.parametrize("is_large", [False, True])
def test_finds_leaks_and_tiles_for_small_and_large_benchmarks(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
        monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    texts = CONTAMINATED_TEXTS + CLEAN_TEXTS + EDGE_CASE_TEXTS[:-1]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in (BENCHMARK[0], BENCHMARK[2]):
            tiles = reference_tiles(words(item), words(text), 5)
            if (coverage := sum(tile[2] for tile in tiles) / len(words(item))) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))

    leaks = find_benchmark_leaks(
        make_documents(spark, texts), make_dataframe(spark, BENCHMARK, ITEM_SCHEMA)
    ).collect()
    assert sorted((*row[:3], list(map(tuple, row.tiles))) for row in leaks) == expected
    assert {row.doc_id for row in leaks} == set(range(len(CONTAMINATED_TEXTS)))


def test_shared_template_adds_no_extra_candidates_but_counts_towards_coverage(
    spark, monkeypatch
):
    template = prose(2000, 16)
    original_candidates = decontamination._candidates
    items = [(i, f"{template} {prose(2001 + i, 24)}") for i in range(40)] + [
        (40, template)
    ]
    item_excerpt = " ".join(prose(2008, 24).split()[3:8])
    texts = [
        f"{item_excerpt} {prose(0)} {template}",
        *(f"{template} own {i}" for i in range(9)),
    ]
    candidate_counts = []

    def spy_candidates(*args):
        candidate_counts.append(original_candidates(*args).count())
        return original_candidates(*args)

    monkeypatch.setattr(decontamination, "_candidates", spy_candidates)
    leaks = find_benchmark_leaks(
        make_documents(spark, texts), make_dataframe(spark, items, ITEM_SCHEMA)
    ).collect()

    expected = [(0, 7, 21 / 40), *((doc_id, 40, 1.0) for doc_id in range(10))]
    assert sorted(row[:3] for row in leaks) == expected and candidate_counts == [
        len(expected)
    ]


def test_flag_and_drop_handle_duplicate_ids_nulls_and_conflicting_columns(spark):
    rows = [
        (1, CONTAMINATED_TEXTS[4]),
        (1, CONTAMINATED_TEXTS[4]),
        (None, CONTAMINATED_TEXTS[3]),
        (2, CLEAN_TEXTS[0]),
        (2, CLEAN_TEXTS[0]),
        (3, None),
    ]
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, "doc_id long, text string")
    )
    benchmark = make_dataframe(spark, BENCHMARK, ITEM_SCHEMA)
    flags = sorted(map(tuple, flag_contaminated(docs, benchmark).collect()), key=str)
    clean_flags = [(doc_id, False, 0, None, 0.0, 0) for doc_id in (2, 2, 3)]
    assert flags == [
        *[(1, True, 2, 5, 1.0, 1)] * 2,
        *clean_flags,
        (None, True, 1, 5, 0.5, 1),
    ]
    clean_df = drop_contaminated(docs, benchmark).orderBy("doc_id")
    assert clean_df.collect() == docs.filter("doc_id > 1").collect()


def test_empty_tables_have_no_leaks(spark):
    assert drop_contaminated(
        make_documents(spark, CONTAMINATED_TEXTS),
        make_dataframe(spark, [], ITEM_SCHEMA),
    ).count() == len(CONTAMINATED_TEXTS)
    assert flag_contaminated(
        make_documents(spark, []), make_dataframe(spark, BENCHMARK, ITEM_SCHEMA)
    ).isEmpty()


def test_flags_sample_documents_containing_benchmark_items(spark, corpus_dir):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = queries.read_input(spark, corpus_dir, table_name).collect()
        return {row[0]: " ".join(words(row.text)) for row in rows}

    items = read_normalized_texts("benchmark").values()
    texts = read_normalized_texts("documents")
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    flags = queries.benchmark_contamination(spark, corpus_dir)
    assert (
        any(expected.values())
        and dict(flags["doc_id", "contaminated"].collect()) == expected
    )
