"""Derive token counts and topics for data mixing when the source table does not provide them."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from ridecast.llm.text import Ragged, as_struct, between, map_text_chunks, split_words

# Minimum keyword length. Shorter words are mostly articles, pronouns and prepositions.
KEYWORD_BYTES = 5


def text_profile(text: Column | str, topics: int = 8) -> Column:
    """Return a struct of ``n_tokens`` (word count) and ``topic`` (0 to ``topics - 1``).

    The topic is a hash bucket of the most frequent word of at least ``KEYWORD_BYTES`` bytes, with
    ties broken by byte order. It is a rough proxy for a real label, and null if no word qualifies.
    """
    return map_text_chunks(
        text, partial(_compute_profiles, topics=topics), "n_tokens long, topic int"
    )


def _compute_profiles(texts: pa.Array, topics: int) -> pa.Array:
    text = Ragged.of_texts(pc.ascii_lower(texts))
    data = text.values
    is_word_byte = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    words, vocabulary = split_words(text, is_word_byte)
    sort_order = pc.sort_indices(vocabulary).to_numpy()
    is_long = pc.binary_length(vocabulary).to_numpy() >= KEYWORD_BYTES
    ranks = words.like(np.argsort(sort_order)[words.values]).keep(is_long[words.values])

    pairs, counts = np.unique(ranks.owners() << 32 | ranks.values, return_counts=True)
    doc_indices, offsets = np.unique(pairs >> 32, return_index=True)
    best_ranks = (
        np.minimum.reduceat(-counts << 32 | pairs & 0xFFFFFFFF, offsets) & 0xFFFFFFFF
    )
    keywords = vocabulary.take(sort_order[best_ranks]).to_pylist()
    topic = np.full(len(words), -1, np.int32)
    topic[doc_indices] = [
        xxhash.xxh3_64_intdigest(keyword) % topics for keyword in keywords
    ]
    return as_struct(n_tokens=words.lengths, topic=pa.array(topic, mask=topic < 0))
