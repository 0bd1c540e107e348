"""Scalable join helpers: size-checked broadcast joins and salted joins for skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridecast.session import shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 2**20
MAX_HOT_KEYS = 10_000
MIN_ROWS_PER_SALT = 100


def estimate_row_bytes() -> Column:
    """Conservatively estimate a row's size as the byte length of its JSON encoding."""
    return F.octet_length(F.to_json(F.struct("*")))


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the broadcast limit; otherwise return it unchanged.

    If ``size`` (in bytes) is omitted, ``rows`` is scanned, so it should be cheap to recompute.
    """
    if size is None:
        size = _estimate_total_bytes(rows)
    return F.broadcast(rows) if size <= BROADCAST_LIMIT_BYTES else rows


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on ``key``, salting hot keys to spread their rows across tasks.

    The most frequent keys are salted with a hash of ``spread_by``, and their ``lookup_df`` rows are
    replicated for each salt. Any other key holds at most ``1 / MAX_HOT_KEYS`` of the rows. Unless
    ``counts`` provides a ``count`` per key, ``rows`` is scanned twice, so it should be materialized
    or cheap to recompute.
    """
    hot_keys_df = _find_hot_keys(
        rows.groupBy(key).count() if counts is None else counts, key
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_hash = F.xxhash64(spread_by)
    # Null keys never match, so they can go to any partition.
    salt = F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, num_salts))
    salted_df = rows.join(hot_keys_df, key, "left").withColumn("_salt", salt)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated_df = lookup_df.join(hot_keys_df, key, "left").withColumn(
        "_salt", all_salts
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Broadcast join the materialized ``lookup_df`` if it is small, else use ``salted_join``."""
    if _estimate_total_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, spread_by, how)


def _estimate_total_bytes(rows: DataFrame) -> int:
    return rows.agg(F.sum(estimate_row_bytes())).first()[0] or 0


def _find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` hot keys, each with its salt bucket count in ``_salts``."""
    frequent_df = counts.filter(F.col("count") > MIN_ROWS_PER_SALT).orderBy(
        F.desc("count"), key
    )
    max_salts = F.lit(4 * shuffle_partitions(counts.sparkSession))
    num_salts = F.least(F.ceil(F.col("count") / MIN_ROWS_PER_SALT), max_salts)
    return F.broadcast(
        frequent_df.limit(MAX_HOT_KEYS).select(key, num_salts.alias("_salts"))
    )
