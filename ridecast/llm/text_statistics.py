"""Surface text statistics for quality filtering in any space-delimited language."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ridecast.llm.text import (
    Ragged,
    as_struct,
    between,
    is_space,
    map_text_chunks,
    split_words,
)

STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "stops_per_word",
    "commas_per_word",
    "distinct_word_share",
    "top_word_share",
    "echoed_word_share",
    "short_word_share",
    "letterless_word_share",
    "distinct_line_share",
    "stopped_line_share",
)
SHORT_WORD_BYTES = 3


def text_statistics(text: Column | str) -> Column:
    """Compute a struct of ``STATISTICS`` over the full text. All are 0 for null or empty text."""
    return map_text_chunks(
        text, _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )


def _compute_statistics(texts: pa.Array) -> pa.Array:
    text = Ragged.of_texts(texts)
    data = text.values
    is_letter = _is_letter(data)
    is_digit = between(data, "0", "9")
    is_period = data == ord(".")
    is_comma = data == ord(",")

    words, vocabulary = split_words(text)
    vocab_bytes = Ragged.of_texts(vocabulary)
    is_short = vocab_bytes.lengths <= SHORT_WORD_BYTES
    is_letterless = vocab_bytes.sums(_is_letter(vocab_bytes.values)) == 0
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.heads()] = False
    distinct_word_counts, top_word_counts = _distinct_and_max_counts(words)

    lines, line_texts = split_words(text, (data != ord("\n")) & (data != ord("\r")))
    line_bytes = Ragged.of_texts(line_texts)
    has_terminal_punct = np.isin(
        line_bytes.values[line_bytes.offsets[1:] - 1], list(b'.!?"')
    )

    def mean_per(units: Ragged, totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(units.lengths, 1)

    return as_struct(
        words=words.lengths.astype(float),
        bytes_per_word=mean_per(words, text.lengths),
        words_per_line=mean_per(lines, words.lengths),
        letter_share=mean_per(text, text.sums(is_letter)),
        capital_share=mean_per(text, text.sums(between(data, "A", "Z"))),
        digit_share=mean_per(text, text.sums(is_digit)),
        symbol_share=mean_per(
            text,
            text.sums(~(is_letter | is_digit | is_period | is_comma | is_space(data))),
        ),
        stops_per_word=mean_per(words, text.sums(is_period)),
        commas_per_word=mean_per(words, text.sums(is_comma)),
        distinct_word_share=mean_per(words, distinct_word_counts),
        top_word_share=mean_per(words, top_word_counts),
        echoed_word_share=mean_per(words, words.sums(repeats_previous)),
        short_word_share=mean_per(words, words.sums(is_short[words.values])),
        letterless_word_share=mean_per(words, words.sums(is_letterless[words.values])),
        distinct_line_share=mean_per(lines, _distinct_and_max_counts(lines)[0]),
        stopped_line_share=mean_per(
            lines, lines.sums(has_terminal_punct[lines.values])
        ),
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of letter bytes, treating every non-ASCII byte as part of a letter."""
    return between(data | 0x20, "a", "z") | (data >= 0x80)


def _distinct_and_max_counts(items: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct item count and the count of its most frequent item."""
    pairs, counts = np.unique(items.owners() << 32 | items.values, return_counts=True)
    max_counts = np.zeros(len(items), np.int64)
    np.maximum.at(max_counts, pairs >> 32, counts)
    return np.bincount(pairs >> 32, minlength=len(items)), max_counts
