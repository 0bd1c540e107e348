"""Split the oversized MinHash buckets caused by frequently repeated passages.

Texts dominated by the same passage share buckets without being near-duplicates, and comparing all
pairs would take quadratic time. They are rebucketed with a positional prefix filter (Xiao, Wang,
Lin and Yu, 2008), which has no false negatives. Shingles are ordered by document frequency among
these texts. Two texts become candidates under their rarest shared shingle, so their overlap is
limited to that shingle and those after it. A text is therefore added to a shingle's bucket only if
that overlap could meet the similarity threshold with the smallest text in the bucket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridecast.llm.minhash import MinHashSettings, shingle_set
from ridecast.operators.joins import broadcast_if_small, lookup_join, salted_join
from ridecast.sources.workspace import materialize, materialize_result

CROWD_ROWS = 256


def is_crowded() -> Column:
    """Check whether a group's probe and candidate row counts both exceed ``CROWD_ROWS``."""
    return F.least(F.count_if("asks"), F.count_if("is_offered")) > CROWD_ROWS


def build_rare_shingle_buckets(
    candidates: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return ``key`` and ``doc_id`` such that similar texts in different components share a key.

    ``candidates`` has ``doc_id`` and ``component_id`` columns and may contain duplicates.
    """
    numerator, denominator = settings.ratio

    def can_meet_threshold(other_size: Column) -> Column:
        union_size = F.col("size") + F.greatest(other_size - F.col("overlap"), F.lit(0))
        return F.col("overlap") * denominator >= union_size * numerator

    def build_buckets() -> DataFrame:
        prefixes = materialize(
            _with_overlap_bounds(candidates, texts, settings).filter(
                can_meet_threshold(F.lit(0))
            )
        )
        key_stats = prefixes.groupBy("key").agg(
            F.min("size").alias("smallest"), F.count("*").alias("count")
        )
        shared_keys = key_stats.filter("count > 1")
        joined = salted_join(prefixes, shared_keys, "key", "doc_id", counts=shared_keys)
        return joined.filter(can_meet_threshold(F.col("smallest"))).select(
            "key", "doc_id"
        )

    return materialize_result(texts.sparkSession, build_buckets)


def _with_overlap_bounds(
    candidates: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return one row per text and shingle (``key``) that also occurs in another component.

    ``size`` is the size of the text's shingle set. ``overlap`` is an upper bound on its overlap
    with any text that shares no rarer shingle. Multiple texts with one ID only loosen that bound.
    """
    members = materialize(candidates.select("doc_id", "component_id").distinct())
    member_texts = texts.join(broadcast_if_small(members), "doc_id")
    sets = materialize(
        member_texts.withColumn("set", shingle_set("text", settings)).drop("text")
    )
    with_size = sets.withColumn("size", F.size("set").cast("long"))
    shingles = with_size.withColumn("key", F.explode("set")).drop("set")
    doc_frequencies = shingles.groupBy("key").agg(
        F.count("*").alias("holders"),
        (F.min("component_id") < F.max("component_id")).alias("spans_components"),
    )
    shared = materialize(
        doc_frequencies.filter("spans_components").select("key", "holders")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "key")
    overlap = F.dense_rank().over(frequency_window).cast("long").alias("overlap")
    return lookup_join(shingles, shared, "key", "doc_id").select(
        "key", "doc_id", "size", overlap
    )
