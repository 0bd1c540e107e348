"""Test vectorized text operations against pure Python equivalents."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ridecast.llm.text import Ragged, byte_windows, chunk_slices, split_words

TEXT_LISTS = st.lists(
    st.none() | st.text("ab é\n\x0c\x1c", max_size=9), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXT_LISTS)
def test_split_words_respects_text_boundaries(texts):
    words, vocabulary = split_words(
        Ragged.of_texts(pa.array(["cut", *texts], pa.string())[1:])
    )
    decoded_words = [vocabulary.take(codes).to_pylist() for codes in words]
    assert decoded_words == [(text or "").encode().split() for text in texts]


@settings(deadline=None, database=None)
@given(TEXT_LISTS, st.integers(1, 7))
def test_byte_windows_left_pads_each_text(texts, width):
    padded_texts = [b"\xff" * (width - 1) + (text or "").encode() for text in texts]
    expected = [
        int.from_bytes(padded[start : start + width])
        for padded in padded_texts
        for start in range(len(padded) - width + 1)
    ]
    assert (
        byte_windows(Ragged.of_texts(pa.array(texts, pa.string())), width).tolist()
        == expected
    )


def test_chunks_contain_each_text_once_without_splitting():
    texts = pa.array(["a" * 5, None, "b" * 30, "", "c" * 4, "d"])
    chunks = [texts[row_slice].to_pylist() for row_slice in chunk_slices(texts, 10)]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()
