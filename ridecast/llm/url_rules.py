"""Match URLs against large lists of pattern rules, using an inverted index to avoid a cross join.

A pattern is literal text with four special symbols, as in ad blocker filter lists:

    ||   at the start: anchors to the start of the host or any of its parent domains
    |    at the start or the end: anchors to the start or end of the address
    *    matches any text
    ^    matches one character other than a letter, a digit or ``_-.%``, or the end of the address

Patterns match against the address: the URL from the host onward, without the scheme. Each rule is
indexed by one token, a run of ASCII letters and digits that every matching address must contain as
a whole token. The candidate found in the fewest addresses is chosen. Addresses are joined to rules
on token, and only those rules' regexes run. A rule with no such token is tested on every address.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.columns import lower_ascii
from ridecast.operators.joins import lookup_join
from ridecast.sources.workspace import materialize, materialize_result

ALLOW, BLOCK = "allow", "block"

_CATCH_ALL_TOKEN = ""
_SEPARATOR_REGEX = r"(?:[^A-Za-z0-9_.%-]|\z)"
_URL_REGEX = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_OUTPUT_COLUMNS = ("host", "path", "pattern", "priority", "verdict")


class Rule(NamedTuple):
    """A URL rule. Precedence is highest priority, then longest pattern, then block over allow."""

    pattern: str
    verdict: str
    priority: int = 0
    match_case: bool = False


def site_rule(host: str, path: str, verdict: str, priority: int = 0) -> Rule:
    """Build a rule that matches the prefix ``path`` on a host and all its subdomains."""
    if not path.startswith("/"):
        raise ValueError(f"the path {path!r} does not start with a slash")
    return Rule(f"||{host.lower()}{path}", verdict, priority, match_case=True)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Convert ``Rule`` objects to the DataFrame that ``apply_url_rules`` expects."""
    types = (pa.string(), pa.string(), pa.int32(), pa.bool_())
    schema = pa.schema(zip(Rule._fields, types))
    return spark.createDataFrame(
        pa.Table.from_pylist([rule._asdict() for rule in rules], schema)
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best match's ``pattern`` and ``priority``, and the ``verdict``.

    The host follows the first ``://`` of ``url``, up to ``/``, ``?`` or ``#``, and is
    ASCII-lowercased; the path extends to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. All rows are kept, and unmatched rows get the ``default`` verdict. ``rules`` has the
    fields of ``Rule`` and can be any size. Rules without a pattern or a verdict are ignored, and
    rules and URLs are deduplicated before matching.
    """
    url = F.coalesce("url", F.lit(""))
    host, path, suffix = (
        F.regexp_extract(url, _URL_REGEX, group) for group in (1, 2, 3)
    )
    parsed = pages.select(
        F.struct(pages.drop(*_OUTPUT_COLUMNS)["*"]).alias("page"),
        lower_ascii(host).alias("host"),
        path.alias("path"),
        F.concat(lower_ascii(host), path, suffix).alias("address"),
    )
    best_matches = materialize_result(
        pages.sparkSession, lambda: _select_best_matching_rules(parsed, rules)
    )
    # Distribute the rows of a skewed address by the first column, which is usually the id.
    salt_col = F.col("page")[parsed.schema["page"].dataType.names[0]]
    joined = lookup_join(parsed, best_matches, "address", salt_col, how="left")
    verdict = F.coalesce("verdict", F.lit(default))
    return joined.withColumn("verdict", verdict).select("page.*", *_OUTPUT_COLUMNS)


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return each valid rule with its ``regex`` and the ``token`` used as its index key."""

    @F.arrow_udf("regex string, tokens array<string>")
    def compile_patterns(patterns: pa.Array) -> pa.Array:
        struct_type = pa.struct({"regex": pa.string(), "tokens": pa.list_(pa.string())})
        return pa.array(
            [compile_pattern(pattern) for pattern in patterns.to_pylist()], struct_type
        )

    valid_rules = rules.filter((F.col("pattern") != "") & F.col("verdict").isNotNull())
    with_defaults = valid_rules.select(*Rule._fields).fillna(
        {"priority": 0, "match_case": False}
    )
    rule_tokens = materialize(
        with_defaults.withColumn("compiled", compile_patterns("pattern")).select(
            *Rule._fields, "compiled.regex", F.explode("compiled.tokens").alias("token")
        )
    )
    all_counts = (
        _tokenize_addresses(addresses)
        .groupBy("token")
        .agg(F.count("*").alias("addresses"))
    )
    counts = materialize(
        all_counts.join(rule_tokens.select("token").distinct(), "token")
    )
    with_counts = lookup_join(
        rule_tokens, counts, "token", spread_by="pattern", how="left"
    )
    sort_key = F.struct(F.coalesce("addresses", F.lit(0)), -F.length("token"), "token")
    flags = F.when(F.col("match_case"), "(?s)").otherwise("(?si)")
    index = with_counts.groupBy(*Rule._fields, "regex").agg(
        F.min_by("token", sort_key).alias("token")
    )
    return index.withColumn("regex", F.concat(flags, "regex")).drop("match_case")


def compile_pattern(pattern: str) -> tuple[str, list[str]]:
    """Return a pattern's Java regex and the whole tokens that every match must contain."""
    start, body, end = re.fullmatch(r"(\|{0,2})(.*?)(\|?)", pattern, re.DOTALL).groups()
    # Text next to a wildcard or an unanchored end may be part of a longer token in the address.
    padded = f"{start or '*'}{body}{end or '*'}"
    whole_tokens = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", padded)
    tokens = sorted({token.lower() for token in whole_tokens}) or [_CATCH_ALL_TOKEN]

    parts = [
        _SEPARATOR_REGEX.join(map(re.escape, part.split("^")))
        for part in body.split("*")
    ]
    parts[-1] += r"\z" if end else ""
    prefixes = [
        {"": ".*?", "|": "", "||": r"(?:[^/?#]*?\.)??"}[start],
        *[".*?"] * (len(parts) - 1),
    ]
    # The leftmost match of each part is always optimal, so atomic groups can prevent backtracking.
    return (
        r"\A" + "".join(f"(?>{prefix}{part})" for prefix, part in zip(prefixes, parts)),
        tokens,
    )


def _tokenize_addresses(addresses: DataFrame) -> DataFrame:
    raw_tokens = F.split(lower_ascii(F.col("address")), "[^a-z0-9]+")
    tokens = F.array_union(raw_tokens, F.array(F.lit(_CATCH_ALL_TOKEN)))
    return addresses.select("address", F.explode(tokens).alias("token"))


def _precedence() -> Column:
    is_block = F.col("verdict") == BLOCK
    return F.struct("priority", F.length("pattern"), is_block, "pattern", "verdict")


def _select_best_matching_rules(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence rule for each distinct address that has a match."""
    addresses = materialize(parsed.select("address").distinct())
    index = materialize(index_rules(rules, addresses))
    candidates = lookup_join(
        _tokenize_addresses(addresses), index, "token", spread_by="address"
    )
    matches = candidates.filter(F.regexp_like("address", "regex"))
    best_matches = matches.groupBy("address").agg(F.max(_precedence()).alias("rule"))
    return best_matches.select(
        "address", "rule.pattern", "rule.priority", "rule.verdict"
    )
