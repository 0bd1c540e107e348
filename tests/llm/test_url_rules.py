"""Test token-indexed URL rule matching against brute force. All URLs are synthetic."""

import random
import re

import pytest

from ridecast.llm import queries
from ridecast.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    compile_pattern,
    index_rules,
    apply_url_rules,
    create_rule_table,
)
from ridecast.operators import joins
from tests.llm.support import collect_by_id, make_dataframe, with_conflicting_columns

PAGES = "page_id long, url string"


def reference_rule_matches(rule: Rule, address: str) -> bool:
    start_anchor, body, end_anchor = re.fullmatch(
        r"(\|{0,2})(.*?)(\|?)", rule.pattern
    ).groups()
    wildcards = {"*": ".*", "^": r"([^\w.%-]|$)"}
    regex = {"": "", "|": "^", "||": r"^([^/?#]*\.)?"}[start_anchor]
    regex += "".join(wildcards.get(char, re.escape(char)) for char in body) + "$" * len(
        end_anchor
    )
    return bool(re.search(("(?a)" if rule.match_case else "(?ai)") + regex, address))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**26])
def test_verdicts_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_bytes)
    rng = random.Random(4)

    def generate_fragment(separators: str, num_words: int) -> str:
        words = rng.choices(
            ["ad", "ads", "Ads", "a1", "shop", "x", "é", ""], k=num_words
        )
        return "".join(word + rng.choice(separators) for word in words)[:-1]

    def generate_pattern() -> str:
        body = generate_fragment("../-?*^", rng.randint(2, 4))
        return rng.choice(["", "", "|", "||"]) + body + rng.choice(["", "", "|"])

    verdicts = [ALLOW, BLOCK]
    rules = [
        Rule(generate_pattern(), rng.choice(verdicts), i % 2, i % 3 == 0)
        for i in range(150)
    ]
    url_parts = [
        (
            generate_fragment("..-", 3),
            f"/{generate_fragment('/./-?#', rng.randint(1, 5))}",
        )
        for _ in range(400)
    ]
    url_parts += url_parts[:1] * 200
    pages = make_dataframe(
        spark,
        list(enumerate(f"http://{host}{suffix}" for host, suffix in url_parts)),
        PAGES,
    )

    invalid_rules = [Rule(None, BLOCK), Rule("", BLOCK), Rule("x", None)]
    actual = collect_by_id(
        apply_url_rules(
            pages,
            create_rule_table(spark, rules + rules[:5] + invalid_rules),
            default="open",
        )
    )
    assert len({row.pattern for row in actual.values()}) > 30
    for page_id, (host, suffix) in enumerate(url_parts):
        best_match = max(
            (
                rule
                for rule in rules
                if reference_rule_matches(rule, host.lower() + suffix)
            ),
            key=lambda rule: (
                rule.priority,
                len(rule.pattern),
                rule.verdict,
                rule.pattern,
            ),
            default=(None, "open"),
        )
        assert (actual[page_id].pattern, actual[page_id].verdict) == best_match[:2]


def test_rule_is_indexed_by_rarest_complete_token(spark):
    assert compile_pattern("||shop.test/en/1")[1] == ["en", "shop", "test"]
    addresses = ["shop.test/en/", "a.test/en/", "shop.test/", "shop.a/"]
    addresses_df = make_dataframe(spark, list(zip(addresses)), "address string")
    rules_df = create_rule_table(
        spark, [Rule("||shop.test/en/1", BLOCK), Rule("ad*banner", BLOCK)]
    )
    token_by_pattern = dict(
        index_rules(rules_df, addresses_df)["pattern", "token"].collect()
    )
    assert token_by_pattern == {"||shop.test/en/1": "en", "ad*banner": ""}


def test_parses_host_and_path_and_applies_site_rules(spark):
    expected = {
        None: ("", "", None, ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        "http://Example.ORG": ("example.org", "", None, ALLOW),
        "x://É.Example.org/es/?x://b#c": (
            "É.example.org",
            "/es/",
            "||example.org/es/",
            BLOCK,
        ),
        "x://example.org/en/17\n": (
            "example.org",
            "/en/17\n",
            "||example.org/en/1",
            BLOCK,
        ),
        "x://example.org/ES/": ("example.org", "/ES/", "||org/", ALLOW),
        "x://myexample.org/es/": ("myexample.org", "/es/", "||org/", ALLOW),
        "x://casino-a.example.org/": ("casino-a.example.org", "/", "||org/", ALLOW),
        "x://casino-a.example.net/": ("casino-a.example.net", "/", "||casino-", BLOCK),
        "x://com/de/": ("com", "/de/", "||com/de/", BLOCK),
        "x://example.com:80/de/": ("example.com:80", "/de/", None, ALLOW),
        "x://a.test?.com/de/": ("a.test", "", None, ALLOW),
        f"x://{'a.' * 20_000}com/de/": (
            f"{'a.' * 20_000}com",
            "/de/",
            "||com/de/",
            BLOCK,
        ),
    }
    pages = with_conflicting_columns(
        make_dataframe(spark, list(enumerate(expected)), PAGES)
    )
    actual = apply_url_rules(
        pages, create_rule_table(spark, queries.URL_RULES)
    ).collect()
    assert {
        row.url: (row.host, row.path, row.pattern, row.verdict) for row in actual
    } == expected
    assert {(row.address, row.page) for row in actual} == {("own", "own")}


def test_handles_empty_rules_and_empty_pages(spark):
    pages = make_dataframe(spark, [(None, "http://a.test/")] * 2, PAGES)
    actual = apply_url_rules(pages, create_rule_table(spark, [])).collect()
    assert [row.verdict for row in actual] == [ALLOW] * 2
    assert apply_url_rules(
        pages.limit(0), create_rule_table(spark, queries.URL_RULES)
    ).isEmpty()
