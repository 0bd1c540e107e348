"""Training corpus pipeline: filter, deduplicate, decontaminate, mix and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels``
and ``benchmark``. A stage consumes the full output of the previous one, and all but the last return
a subset of their input rows with the schema unchanged. Every stage accepts an empty DataFrame.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm import queries
from ridecast.llm.columns import unique_column_name
from ridecast.llm.decontamination import drop_contaminated
from ridecast.llm.near_duplicates import drop_near_duplicates
from ridecast.llm.profile import text_profile
from ridecast.session import build_session
from ridecast.sources.workspace import (
    materialize,
    materialize_result,
    new_work_folder,
    scratch_space,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality rule ensemble.

    Null text is scored as empty. Without labels, no documents are dropped.
    """
    return queries.fit_quality_model(docs, sf_dir).keep_accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id per cluster.

    Documents with no words are never clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a benchmark item. Null or empty text is kept."""
    return drop_contaminated(docs, queries.read_input(spark, sf_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic; null is its own category."""
    profile_col = unique_column_name(docs, "profile")
    profiled_df = docs.withColumn(profile_col, text_profile("text"))
    return (
        queries.calibrate_balanced_mixture(profiled_df, profile_col)
        .sample(profiled_df)
        .drop(profile_col)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new shared ``folder`` and read back one row per document.

    Null or empty text is encoded as just the end-of-document token.
    """
    output_dir = new_work_folder(spark, "tokens")
    corpus = queries.write_token_corpus(docs, output_dir)
    return corpus.read(with_ids=False).withColumn("folder", F.lit(output_dir))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_targets),
    ("token_files", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    _, last_stage = STAGES[-1]
    return materialize(last_stage(spark, select_documents(spark, sf_dir), sf_dir))


def select_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run every stage before tokenization and return the remaining documents."""
    docs = queries.read_input(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Write token files to the given output directory and clean up intermediate data."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("out", help="a new folder for the token files")
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark, scratch_space(spark):
        queries.write_token_corpus(select_documents(spark, args.data_dir), args.out)


if __name__ == "__main__":
    main()
