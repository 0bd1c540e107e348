"""Helpers for building synthetic test documents."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ka", "lo", "mi", "tur", "sen", "ob", "ri", "da", "vel", "un", "é", "po")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "  Two\tWORDS\n",
    "ÉCOLE école İ ß 日本語 \U0001f600\U0001f600 a\u00a0b\u2003c\x00d",
    "12345 ?!",
    "x" * 70_000,
    "again and " * 20_000,
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted label features row key count rate copies cell doc tokens profile signature "
    "component_id kept decoded language matches host path verdict address page shard task item_id"
).split()


def prose(seed: int, words: int = 80) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_dataframe(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with a few partitions from the given rows."""
    column_names = [field.split()[0] for field in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    ).coalesce(3)


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_dataframe(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns set to the literal ``own`` to test for column name collisions."""
    return df.withColumns(
        {name: F.lit("own") for name in [*CONFLICTING_COLUMNS, "dotted.name"]}
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}
