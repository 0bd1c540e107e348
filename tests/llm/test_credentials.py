"""Test credential spans and links against a brute-force reference that uses Python regexes.

All credentials in this file are fake.
"""

import hashlib
import random
import re

from ridecast.llm import queries
from ridecast.llm.credentials import CREDENTIAL_PATTERNS, SECRET, find_credentials
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_dataframe,
    with_conflicting_columns,
)

ACCESS_ID = "AKIA" + "TEST" * 4
BARE_KEY = "Made0Up/" * 5
HEX = "0123456789abcdef" * 2
FRAGMENTS = [
    *(ACCESS_ID, ACCESS_ID[:-1], BARE_KEY, HEX, HEX[:23]),
    *("\U0001f600é", "words between", "x" * 30),
    *("PassWord = 'made-up'", "token:token:abcdefg", 'api_key":"12345'),
    *("secret=", "toKen=abcdefgh"),
    *("user=ann", "pwd: n0ne!", "host=db.test:5432", "https://ann:n0ne@db.test/x"),
    *("\n\n", "\n[other]\n", "\n---\n", "\n"),
]
KEYWORDS = "(?ai)(password|passwd|secret|token|api_?key)"
BASE_PATTERNS = {
    "assign": (rf"""{KEYWORDS}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def jumbled(seed: int, count: int = 25) -> str:
    rng = random.Random(seed)
    fragments = rng.choices(FRAGMENTS, k=count)
    return "".join(
        fragment + rng.choice(["", " ", " ", "; "]) for fragment in fragments
    )


def reference_spans(text: str, max_distance: int) -> list[tuple]:
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n *(?=\n|---|\[[^\]\n]*\] *\n)", text)
    ]
    candidates = [
        (
            kind,
            *match.span(),
            sum(boundary < match.start() for boundary in scope_boundaries),
        )
        for kind in CREDENTIAL_PATTERNS
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if re.search(kind.check or "", match[0])
    ]
    spans = []
    for kind, start, end, scope in candidates:
        linked_roles = {
            other.role
            for other, other_start, other_end, other_scope in candidates
            if other_scope == scope
            and (kind.role == SECRET) != (other.role == SECRET)
            and max(other_start - end, start - other_end) <= max_distance
        }
        if kind.strong or linked_roles:
            spans.append(
                (
                    kind.name,
                    kind.role,
                    kind.strong,
                    start,
                    end,
                    scope,
                    sorted(linked_roles),
                )
            )
    return spans


def test_links_match_brute_force_reference(spark):
    texts = [*map(jumbled, range(80)), jumbled(99, 1_500), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(make_documents(spark, texts))
    for max_distance in (0, 20, 256):
        spans_by_doc = enumerate(
            reference_spans(text or "", max_distance) for text in texts
        )
        expected = [(doc_id, *span) for doc_id, spans in spans_by_doc for span in spans]
        assert sorted(
            map(tuple, find_credentials(docs, reach=max_distance).collect())
        ) == sorted(expected)


def test_weak_matches_require_nearby_counterpart_in_same_scope(spark):
    expected = {
        BARE_KEY: [],
        "user=ann host=db.test": [],
        f"{ACCESS_ID} {BARE_KEY}": ["access", "base64"],
        f"{ACCESS_ID}\n\n{BARE_KEY}": ["access"],
        f"{ACCESS_ID}\n[other]\n{BARE_KEY}": ["access"],
        f"{ACCESS_ID}{' ' * 256}{BARE_KEY}": ["access", "base64"],
        f"{ACCESS_ID}{' ' * 257}{BARE_KEY}": ["access"],
        "host=db.test\nuser=ann\npwd=n0ne": ["host", "user", "phrase"],
    }
    spans = (
        find_credentials(make_documents(spark, list(expected)))
        .orderBy("start")
        .collect()
    )
    kinds = [
        [row.kind for row in spans if row.doc_id == doc_id]
        for doc_id in range(len(expected))
    ]
    assert kinds == list(expected.values())


def test_deduplicates_spans_and_handles_empty_input(spark):
    rows = [(1, f"{HEX} {HEX}"), (1, f"{HEX} {HEX}"), (1, f" {HEX}"), (None, HEX)]
    spans_df = find_credentials(make_dataframe(spark, rows, "doc_id long, text string"))
    offsets = spans_df.select("doc_id", "start").orderBy("doc_id", "start").collect()
    assert list(map(tuple, offsets)) == [(None, 0), (1, 0), (1, 1), (1, 33)]
    assert find_credentials(make_documents(spark, [])).isEmpty()


def test_summary_counts_and_hashes_strong_spans(spark, corpus_dir, tmp_path):
    sample_texts = [
        row.text for row in queries.read_input(spark, corpus_dir, "documents").collect()
    ]
    texts = [*sample_texts, *map(jumbled, range(80)), *EDGE_CASE_TEXTS]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    summaries = collect_by_id(queries.credential_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        labels = [label for *_, label in spans]
        counts = [
            sum(label.startswith(kind) for label in labels) for kind in BASE_PATTERNS
        ]
        assert summaries[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(labels).encode()).hexdigest(),
        )
        assert [
            label for label in summaries[doc_id].spans.split(",") if label in labels
        ] == labels
