"""Adaptive variant of ``ppm``: each byte is encoded using counts from earlier in the same text.

It measures how repetitive a text is and needs no training or shuffle. The trie counts just before a
position are computed as ranks in sorted event arrays, so encoding is vectorized over all positions
in a chunk, one context order at a time.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ridecast.llm.ppm import SYMBOLS, validate_order
from ridecast.llm.text import BOUNDARY, Ragged, byte_windows, map_text_chunks


def adaptive_score(text: Column | str, order: int = 4) -> Column:
    """Return the log10 probability of the text and its end marker, starting from an empty trie.

    A null or empty text consists of only the end marker, which has probability 1/256.
    """
    validate_order(order)
    return map_text_chunks(text, partial(_compute_scores, order=order), "double")


class _EventIndex:
    """Events sorted by key and position, for counting a key's occurrences before a position."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray, size: int):
        self._events = np.sort(keys * size + positions)
        self._size = size

    def before(self, keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            self._events, keys * self._size + positions
        ) - self._first(keys)

    def position_of(self, keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        return self._events[self._first(keys) + ranks] % self._size

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._events, keys * self._size)


def _compute_scores(texts: pa.Array, order: int) -> pa.Array:
    text = Ragged.of_texts(pc.ascii_lower(texts)).ended_with(BOUNDARY)
    histories, symbols = np.divmod(byte_windows(text, order + 1), SYMBOLS)
    size = len(symbols)
    scores = np.zeros(len(symbols))
    positions = pending = np.arange(size)
    # For each position not yet encoded, the symbols excluded by a longer context.
    excluded = Ragged.with_lengths(symbols[:0], np.zeros(size, int))
    for length in range(order, -1, -1):
        contexts = _dictionary_encode(
            _dictionary_encode(histories % SYMBOLS**length) * len(text) + text.owners()
        )
        pairs = _EventIndex(contexts * SYMBOLS + symbols, positions, size)
        pending_ctx = contexts[pending]
        count = pairs.before(pending_ctx * SYMBOLS + symbols[pending], pending)
        total = _EventIndex(contexts, positions, size).before(pending_ctx, pending)
        # A symbol unseen in a context is also unseen in all longer ones, so it is still pending.
        escapes = count == 0
        first_seen = _EventIndex(pending_ctx[escapes], pending[escapes], size)
        n_unique = first_seen.before(pending_ctx, pending)

        pos = pending[excluded.owners()]
        remaining = total - excluded.sums(
            pairs.before(contexts[pos] * SYMBOLS + excluded.values, pos)
        )
        probability = np.where(escapes, n_unique, count) / np.maximum(
            remaining + n_unique, 1
        )
        scores[pending] += np.log10(np.where(total > 0, probability, 1))

        pending = pending[escapes]
        seen = Ragged.with_lengths(
            np.repeat(pending_ctx[escapes], n_unique[escapes]), n_unique[escapes]
        )
        excluded = seen.like(
            symbols[first_seen.position_of(seen.values, seen.places())]
        )
    scores[pending] -= np.log10(SYMBOLS - excluded.lengths)
    return pa.array(text.sums(scores))


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
