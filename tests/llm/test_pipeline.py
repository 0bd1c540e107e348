"""End-to-end tests for the corpus pipeline."""

import shutil

import corpus_pipeline
from ridecast.llm import queries
from ridecast.llm.token_files import TokenCorpus
from ridecast.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_TEXTS, make_dataframe, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_expected_documents_and_remainder_is_encoded(
    spark, corpus_dir
):
    sample_df = queries.read_input(spark, corpus_dir, "documents")
    labels = queries.read_input(spark, corpus_dir, "labels").filter("quality = 1")
    high_quality_rows = (
        sample_df.join(labels, "doc_id")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
        .take(2)
    )
    # Synthetic test data: reverse the word order so these texts do not duplicate the sample.
    first_text, second_text = (
        "\n".join(map(backwards, row.text.split("\n"))) for row in high_quality_rows
    )
    benchmark_text = queries.read_input(spark, corpus_dir, "benchmark").first().text
    injected_texts = {
        "original": first_text,
        "quality": first_text.upper().replace(" ", "!! "),
        "near_duplicates": f"{first_text} Two more.",
        "decontamination": f"{second_text} {benchmark_text}",
    }
    injected_ids = {name: 10_000 + i for i, name in enumerate(injected_texts)}
    texts = enumerate([*injected_texts.values(), *EDGE_CASE_TEXTS], 10_000)
    injected_df = make_dataframe(
        spark,
        [(doc_id, text, None, None, None) for doc_id, text in texts],
        DOCUMENT_SCHEMA,
    )
    docs = with_conflicting_columns(sample_df.union(injected_df))

    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, corpus_dir))
        before, after = set(docs.collect()), set(filtered_df.collect())
        assert filtered_df.dtypes == docs.dtypes and after < before
        if name in injected_ids:
            dropped_ids = {row.doc_id for row in before - after}
            assert dropped_ids & set(injected_ids.values()) == {
                injected_ids[name]
            } and len(after) > 0.75 * len(before)
        docs = filtered_df

    encoded_rows = corpus_pipeline.encode_tokens(spark, docs, corpus_dir).collect()
    assert sorted(row.doc_id for row in encoded_rows) == sorted(
        row.doc_id for row in after
    )
    (document,) = (
        TokenCorpus(spark, encoded_rows[0].folder)
        .read([encoded_rows[0].doc_id])
        .collect()
    )
    assert len(document.ids) == encoded_rows[0].n_tokens


def backwards(line: str) -> str:
    return " ".join(reversed(line.rstrip(".").split())) + "."


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    make_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
