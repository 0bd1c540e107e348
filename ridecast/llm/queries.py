"""Queries that run each operator with production settings on a full table in a data directory.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridecast.llm.additive import score_texts
from ridecast.llm.columns import in_fold
from ridecast.llm.credentials import CREDENTIAL_PATTERNS, find_credentials
from ridecast.llm.decontamination import flag_contaminated
from ridecast.llm.language import fit_language_model
from ridecast.llm.minhash import MinHashSettings
from ridecast.llm.mixing import Mixture, TemperatureTarget, calibrate_mixture
from ridecast.llm.near_duplicates import group_near_duplicates
from ridecast.llm.nearest import quantize, top_k
from ridecast.llm.ppm import bits_per_symbol, fit_ppm
from ridecast.llm.profile import text_profile
from ridecast.llm.quality import RuleEnsemble, fit_rule_ensemble
from ridecast.llm.text import limit_batch_size
from ridecast.llm.token_files import TokenCorpus, write_token_files
from ridecast.llm.unigram import fit_unigram
from ridecast.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
    site_rule,
)
from ridecast.sources.tables import table_path
from ridecast.sources.workspace import new_work_folder

TOKENIZER_NAME = "byte_bpe_50k.json"

# Site rules take precedence. Generic patterns apply only to URLs that no site rule matches.
SITE_PRIORITY = 1
URL_RULES = (
    site_rule("org", "/", ALLOW, SITE_PRIORITY),
    site_rule("example.org", "/es/", BLOCK, SITE_PRIORITY),
    site_rule("example.org", "/en/1", BLOCK, SITE_PRIORITY),
    site_rule("com", "/fr/", ALLOW, SITE_PRIORITY),
    site_rule("com", "/de/", BLOCK, SITE_PRIORITY),
    *(
        Rule(pattern, BLOCK)
        for word in (
            "ads",
            "adult",
            "bets",
            "casino",
            "pills",
            "poker",
            "porn",
            "spam",
            "xxx",
        )
        for pattern in (f"||{word}.", f"||{word}-", f"-{word}.*/")
    ),
    Rule("/wp-login.php^", BLOCK),
    Rule("/checkout^", BLOCK),
    Rule("^sessionid=", BLOCK),
    Rule(".exe|", BLOCK),
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, limiting the session's batch size to handle long texts."""
    limit_batch_size(spark)
    return spark.read.parquet(table_path(data_dir, name))


def fit_quality_model(docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Fit the quality classifier on the labels in ``data_dir``, excluding the 25% test fold."""
    labels = read_input(docs.sparkSession, data_dir, "labels")
    return fit_rule_ensemble(docs, labels.filter(~_in_test_fold()))


def calibrate_balanced_mixture(docs: DataFrame, profile_col: str) -> Mixture:
    """Calibrate rates to sample half the tokens, downweighting large sources, languages and topics.

    ``profile_col`` names the column that holds each document's ``text_profile``.
    """
    targets = {
        f"{profile_col}.topic": TemperatureTarget(0.5),
        "lang": TemperatureTarget(0.7),
        "source": TemperatureTarget(0.5),
    }
    return calibrate_mixture(docs, targets, f"{profile_col}.n_tokens")


def write_token_corpus(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> TokenCorpus:
    """Write token files with the byte-level tokenizer, loaded from ``TOKENIZER_DIR`` by default."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    return write_token_files(docs, output_dir, tokenizer_file)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, holding out 25% for evaluation."""
    docs = read_input(spark, data_dir, "documents")
    scored = fit_quality_model(docs, data_dir).score(docs)
    return scored.select(
        "doc_id", _in_test_fold().alias("held_out"), "score", "predicted"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, then read back each document's location and checksum."""
    docs = read_input(spark, data_dir, "documents")
    return write_token_corpus(docs, new_work_folder(spark, "tokens")).read(
        with_ids=False
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on 90% of the documents. ``n_tokens`` counts a text's words plus its end
    token, ``n_known`` counts those seen in training, and ``train_tokens`` is the training total.
    """
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    unigram = fit_unigram(docs.filter(~held_out))
    ppm = fit_ppm(docs.filter(~held_out))
    return score_texts(docs, {"words": unigram, "contexts": ppm}).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("words.symbols").alias("n_tokens"),
        F.col("words.known").alias("n_known"),
        F.lit(unigram.training_symbols).cast("long").alias("train_tokens"),
        F.col("words.score").alias("base_score"),
        F.col("contexts.score").alias("score"),
        bits_per_symbol(F.col("contexts")).alias("bits_per_byte"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every 100th embedding, quantized to 1/1024."""
    vectors = read_input(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 1024).alias("vector")
    )
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def mixture_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability in the balanced mixture and whether it was sampled."""
    docs = read_input(spark, data_dir, "documents")
    profiled = docs.select(
        "doc_id", "source", "lang", text_profile("text").alias("profile")
    )
    return (
        calibrate_balanced_mixture(profiled, "profile")
        .draw(profiled)
        .select(
            "doc_id",
            "source",
            "lang",
            "profile.topic",
            "profile.n_tokens",
            F.col("rate").alias("probability"),
            (F.col("copies") > 0).alias("kept"),
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 25% test fold."""
    docs = read_input(spark, data_dir, "documents")
    predictions = fit_language_model(docs.filter(~_in_test_fold())).predict(docs)
    held_out = _in_test_fold().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains at least half of a benchmark item, and identify it."""
    docs, benchmark = (
        read_input(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong credential matches, plus all spans.

    Spans are serialized as comma-separated ``kind:start:end`` entries, ordered by start, then kind.
    """
    docs = read_input(spark, data_dir, "documents")
    span = F.struct(
        "start",
        F.array_position(
            F.lit([pattern.name for pattern in CREDENTIAL_PATTERNS]), F.col("kind")
        ).alias("order"),
        "kind",
        "strong",
        F.concat_ws(":", "kind", "start", "end").alias("label"),
    )
    spans_by_doc = (
        find_credentials(docs)
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("found"))
    )
    spans = F.sort_array(F.coalesce("found", F.array()))

    def count_spans(name: str) -> Column:
        return F.size(F.filter(spans, lambda x: x["kind"] == name)).cast("long")

    strong_spans = F.filter(spans, lambda x: x["strong"])
    return (
        docs.select("doc_id")
        .join(spans_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            *(
                count_spans(pattern.name).alias(f"n_{pattern.name}")
                for pattern in CREDENTIAL_PATTERNS
                if pattern.strong
            ),
            F.sha2(F.array_join(strong_spans["label"], ","), 256).alias("base_sha256"),
            F.array_join(spans["label"], ",").alias("spans"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and ``kept`` flag, using two-word shingles.

    With 400 hash tables, the false negative rate at the similarity threshold is about 5 in 100,000.
    """
    docs = read_input(spark, data_dir, "documents")
    return group_near_duplicates(docs, MinHashSettings(shingle_words=2, halves=20))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict and deciding ``pattern``. ``rule`` is set only for site rules."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    rule_name = F.when(
        F.col("priority") == SITE_PRIORITY, F.ltrim("pattern", F.lit("|"))
    )
    verdicts = apply_url_rules(pages, create_rule_table(spark, URL_RULES))
    return verdicts.select(
        "page_id", "host", "path", rule_name.alias("rule"), "verdict", "pattern"
    )


def _in_test_fold() -> Column:
    return in_fold(2, 4)
