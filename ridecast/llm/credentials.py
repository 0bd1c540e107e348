"""Credential detection in text, including multi-part credentials whose parts are ambiguous alone.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong matches, such as
a value assigned to ``password``, are always reported. Weak matches, such as a username or a URL,
are reported only if a complementary part is nearby in the same scope. A scope ends at a blank
line, a ``[section]`` header or a ``---`` line.

Uses only built-in Spark SQL functions. Texts are read once and only span metadata is shuffled.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.sources.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256


@dataclass(frozen=True)
class CredentialPattern:
    """A detection rule that finds leftmost non-overlapping matches of the Java regex ``pattern``.

    A match that fails the ``check`` regex is dropped but still suppresses overlapping matches. If
    ``hints`` are given, every match must contain one, and texts containing none are skipped.
    """

    name: str
    role: str | None
    pattern: str
    strong: bool = False
    check: str | None = None
    hints: tuple[str, ...] = ()


def _assignment_regex(key_regex: str, value_regex: str) -> str:
    return rf"""(?i){key_regex}["']?\x20*[:=]\x20*["']?{value_regex}"""


_ASSIGNMENT_OPERATORS = ("=", ":")
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _assignment_regex(
            "(?:password|passwd|secret|token|api_?key)", "[A-Za-z0-9+/_.=-]+"
        ),
        strong=True,
        check=r"""^[^:=]*[:=]\x20*+["']?+.{6}""",
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", strong=True, hints=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}", strong=True),
    CredentialPattern(
        "user",
        IDENTIFIER,
        _assignment_regex(
            "(?<![a-z])(?:user(?:_?name)?|login|uid|(?:client|app|key)_?id|account_?(?:name|sid))",
            r"[\w.@+-]{2,}",
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "phrase",
        SECRET,
        _assignment_regex(
            "(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd?|pin|(?:access|account|private|secret)_?key)",
            r"""[^\s"',;]{4,}""",
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    CredentialPattern(
        "userinfo", SECRET, r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", hints=("://",)
    ),
    CredentialPattern(
        "base64",
        SECRET,
        "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+])",
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""(?i)(?<!\w)[a-z][a-z0-9+]{1,15}://[^\s"'<>]+""",
        hints=("://",),
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _assignment_regex(
            "(?<![a-z])(?:host(?:name)?|server|endpoint)",
            r"[\w.-]{3,}+(?!://)(?::\d+)?",
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
)

_SCOPE_BREAK = CredentialPattern(
    "", None, r"\n[\x20\t\r]*+(?=\n|---|\[[^\]\n]*+\][\x20\t\r]*+\n)"
)
# The digest distinguishes different texts that share a doc_id.
_TEXT_KEY_COLUMNS = ["doc_id", "digest"]


def find_credentials(
    docs: DataFrame,
    patterns: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return one row per reported span: ``doc_id``, ``kind``, ``role``, ``strong``, ``start``,
    ``end``, its ``scope`` number, and ``linked``, the roles of nearby complementary spans.

    Offsets are zero-based code points, and ``end`` is exclusive. Two spans are complementary if
    exactly one is a secret, and nearby if at most ``reach`` code points separate them. A null or
    empty text has no spans. Rows with the same ID and text are deduplicated.
    """
    spans = materialize(_find_candidate_spans(docs, patterns))
    joined = spans.join(_link_nearby_spans(spans, reach), "part", "left")
    reported = joined.filter(F.col("strong") | F.col("linked").isNotNull())
    linked = F.coalesce("linked", F.array()).alias("linked")
    return reported.select(
        "doc_id", "kind", "role", "strong", "start", "end", "scope", linked
    )


def _extract_match_offsets(kind: CredentialPattern) -> Column:
    """Return each match's length and its end offset relative to the end of the previous match."""
    text = F.col("text")
    segments = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0).alias("match"),
        F.split(text, kind.pattern).alias("gap"),
    )

    def build_match_struct(segment: Column, index: Column) -> Column:
        match = segment["match"]
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.role).cast("string").alias("role"),
            F.lit(kind.strong).alias("strong"),
            index.alias("place"),
            F.length(match).alias("length"),
            (F.length(segment["gap"]) + F.length(match)).alias("advance"),
            (match.rlike(kind.check) if kind.check else match.isNotNull()).alias(
                "passes"
            ),
        )

    has_hint = (
        reduce(operator.or_, map(text.contains, kind.hints))
        if kind.hints
        else F.lit(True)
    )
    has_match = has_hint & text.rlike(kind.pattern)
    return F.when(has_match, F.transform(segments, build_match_struct)).otherwise(
        F.array()
    )


def _find_candidate_spans(
    docs: DataFrame, patterns: Sequence[CredentialPattern]
) -> DataFrame:
    """Find candidate spans and their offsets. Running sums keep the cost linear in match count."""
    matched = docs.select(
        "doc_id",
        "text",
        F.concat(*map(_extract_match_offsets, patterns)).alias("matches"),
    )
    with_breaks = F.when(
        F.size("matches") > 0, F.concat("matches", _extract_match_offsets(_SCOPE_BREAK))
    )
    hashed = matched.select("doc_id", F.xxhash64("text"), with_breaks).toDF(
        *_TEXT_KEY_COLUMNS, "all"
    )
    # With a bare column, the optimizer would infer a filter that evaluates every pattern again.
    exploded = hashed.select(
        *_TEXT_KEY_COLUMNS, F.inline(F.coalesce("all", F.array()))
    ).distinct()

    kind_window = Window.partitionBy(*_TEXT_KEY_COLUMNS, "kind").orderBy("place")
    spans = exploded.withColumn("end", F.sum("advance").over(kind_window)).filter(
        "passes"
    )
    spans = spans.withColumn("start", F.col("end") - F.col("length"))
    is_break = F.col("role").isNull()
    scope = F.count_if(is_break).over(
        Window.partitionBy(*_TEXT_KEY_COLUMNS).orderBy("start")
    )
    return (
        spans.withColumn("scope", scope)
        .filter(~is_break)
        .withColumns(
            {
                "area": F.struct(*_TEXT_KEY_COLUMNS, "scope"),
                "part": F.monotonically_increasing_id(),
            }
        )
        .drop("digest", "place", "length", "advance", "passes")
    )


def _link_nearby_spans(spans: DataFrame, reach: int) -> DataFrame:
    """Return each ``part`` that has complementary spans nearby, along with their roles.

    Uses a binned interval join. Scopes are split into bins no wider than ``reach``, and spans with
    the same role and bin are merged into a bounding interval. A span's search range cannot fit
    between two spans in one bin, so overlapping the bounding interval is equivalent to overlapping
    one of its spans. This avoids generating span pairs.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        width = max(reach, 1)
        return F.explode(
            F.sequence(F.floor(start / width), F.floor(end / width))
        ).alias("bin")

    low = F.col("start") - reach
    high = F.col("end") + reach
    search_ranges = spans.select(
        "part", "area", "role", "start", "end", explode_bins(low, high)
    )
    bin_bounds = (
        spans.select(
            "area", "role", "start", "end", explode_bins(F.col("start"), F.col("end"))
        )
        .groupBy("area", "bin", F.col("role").alias("other_role"))
        .agg(F.min("start").alias("other_start"), F.max("end").alias("other_end"))
    )
    is_near = (F.col("other_start") <= high) & (F.col("other_end") >= low)
    is_complementary = (F.col("role") == SECRET) != (F.col("other_role") == SECRET)
    links = search_ranges.join(bin_bounds, ["area", "bin"]).filter(
        is_near & is_complementary
    )
    return links.groupBy("part").agg(
        F.sort_array(F.collect_set("other_role")).alias("linked")
    )
