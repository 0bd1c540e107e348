"""Column expression helpers shared by several operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string maps to ``fold``; null for a null ID."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def uniform_draw(salt: str, seed: int) -> Column:
    """Hash ``doc_id`` to a uniform value in [0, 1) that is deterministic across task retries."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(salt), F.lit(seed), "doc_id"), 11)
        / 2.0**53
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
