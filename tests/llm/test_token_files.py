"""Tests for tokenization and token file storage."""

import io
import os
import tracemalloc
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ridecast.llm import queries, token_encoder
from ridecast.llm.seekable import FrameReader, FrameWriter
from ridecast.llm.text import BATCH_BYTES
from ridecast.llm.token_encoder import TokenEncoder
from ridecast.llm.token_files import ShardSettings, _encode_documents, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    make_dataframe,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"ab Z9 .,'!\n\t\r\x0b\x1c\x85\xa0é日\u2003\u2028\u3000\U0001f600",
    *("'s", "'ll", "the", "  ", "...", "<|endoftext|>"),
]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_NAME)


@pytest.fixture(scope="module")
def whole(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_file) -> TokenEncoder:
    return TokenEncoder(Path(tokenizer_file).read_text())


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, whole, texts):
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(whole, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, whole, monkeypatch):
    monkeypatch.setattr(token_encoder, "MEMO_BYTES", 100)
    for text in map(prose, range(3)):
        assert encoder.encode(pa.array([text])).values.tolist() == whole(text)


def test_encoding_full_batch_has_bounded_peak_memory(tokenizer_file, whole):
    text = prose(1)
    num_docs = BATCH_BYTES // len(text)
    batch = pa.record_batch(
        {"doc_id": range(num_docs), "text": [text] * num_docs, "task": [0] * num_docs}
    )
    encoded = _encode_documents(
        [batch], Path(tokenizer_file).read_text(), ShardSettings()
    )
    expected = np.array([*whole(text), 0])

    tracemalloc.start()
    try:
        num_correct = sum(np.array_equal(ids, expected) for _, _, ids in encoded)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert num_correct == num_docs
    assert peak_bytes < 2 * BATCH_BYTES


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(str(path))
    texts = [prose(1), "", EDGE_CASE_TEXTS[5]]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = TokenEncoder(path.read_text()).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == expected


def test_corruption_is_detected_and_isolated_to_its_frame():
    stream = io.BytesIO()
    writer = FrameWriter(stream, level=3)
    for content in (b"first frame", b"", b"third frame"):
        writer.add(content)
    writer.finish(b"notes")
    valid_bytes = stream.getvalue()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(valid_bytes, read_across_frames=True)
        .read()
    )
    assert decompressed == b"first framethird frame"

    reader = FrameReader(io.BytesIO(valid_bytes.replace(b"first", b"worst")))
    assert (reader.content(2), reader.content(1)) == (b"third frame", b"")
    assert reader.metadata() == b"notes"
    with pytest.raises(ValueError, match="checksum"):
        reader.content(0)
    for truncated in (valid_bytes[:-1], valid_bytes[-12:], b""):
        with pytest.raises(ValueError, match="seek table"):
            FrameReader(io.BytesIO(truncated))


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, tmp_path, tokenizer_file, whole
):
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(30))]
    rows = [(7 * i % 39 - 5, text) for i, text in enumerate(texts)] + [
        (3, "a twin")
    ] * 2
    docs = with_conflicting_columns(
        make_dataframe(spark, [*rows, (None, "no id")], "doc_id long, text string")
    )
    output_dir = str(tmp_path / "with space")
    corpus = write_token_files(
        docs, output_dir, tokenizer_file, ShardSettings(shard_tokens=300)
    )

    rows.sort(key=lambda row: (row[0], (row[1] or "").encode()))
    token_ids = [[*whole(text), 0] for _, text in rows]
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        for (doc_id, _), offset, ids in zip(
            rows, accumulate(map(len, token_ids), initial=0), token_ids
        )
    ]
    assert [tuple(row) for row in corpus.read().orderBy("start").collect()] == expected
    assert corpus.manifest().count() > spark.sparkContext.defaultParallelism
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, tokenizer_file)

    shard_path = Path(
        output_dir, "shards", corpus.manifest().orderBy("shard").first().file
    )
    shard_path.with_name("left-by-a-lost-task.zst").write_bytes(shard_path.read_bytes())
    shard_path.write_bytes(b"\0" * 4 + shard_path.read_bytes()[4:])
    selected_rows = corpus.read([-4, 3, 1000]).orderBy("start").collect()
    assert list(map(tuple, selected_rows)) == [
        row for row in expected if row[0] in (-4, 3)
    ]


def test_large_token_ids_use_four_bytes(spark, tmp_path, tokenizer_file, whole):
    docs = make_documents(spark, ["wide ids"])
    corpus = write_token_files(
        docs, str(tmp_path), tokenizer_file, ShardSettings(end_id=70_000)
    )
    assert corpus.read().first().ids == [*whole("wide ids"), 70_000]


def test_empty_input_produces_empty_corpus(spark, tmp_path, tokenizer_file):
    assert (
        write_token_files(make_documents(spark, []), str(tmp_path), tokenizer_file)
        .read()
        .isEmpty()
    )


def test_sample_corpus_digests_match_full_text_encoding(spark, corpus_dir, whole):
    rows = (
        queries.read_input(spark, corpus_dir, "documents").orderBy("doc_id").collect()
    )
    token_ids = [np.array([*whole(row.text), 0], "<u4") for row in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row.doc_id, offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]
    assert (
        sorted(map(tuple, queries.token_file_digests(spark, corpus_dir).collect()))
        == expected
    )
