"""Greedy string tiling of two token sequences by Karp-Rabin matching (Wise, 1993).

The longest common span of unmarked tokens becomes a tile and is marked in both sequences. This
repeats until no match meets the minimum length. Tile order may differ between the sequences.
"""

from collections.abc import Iterator

import numpy as np

from ridecast.llm.text import span_hashes

# (item start, document start, length), all measured in tokens.
Tile = tuple[int, int, int]


class Tokens:
    """A subset of a text's token hashes with their ascending positions. Spans never cross gaps."""

    def __init__(self, hashes: np.ndarray, positions: np.ndarray):
        self.hashes = hashes.view(np.uint64)
        self.positions = positions

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and Karp-Rabin hashes of contiguous spans of this length."""
        last_positions = self.positions[length - 1 :]
        starts = np.flatnonzero(
            last_positions - self.positions[: len(last_positions)] == length - 1
        )
        return starts, span_hashes(self.hashes, starts, starts + length)

    def without(self, marked: np.ndarray) -> "Tokens":
        """Return the unmarked tokens."""
        return Tokens(self.hashes[~marked], self.positions[~marked])


def greedy_tiles(item: Tokens, doc: Tokens, min_match: int) -> list[Tile]:
    """Return the tiles, longest first, breaking ties by earliest item and document position."""
    tiles, max_length = [], len(item.hashes)
    while length := _longest_match_length(item, doc, min_match, max_length):
        item_marked, doc_marked = (
            np.zeros(len(tokens.hashes), bool) for tokens in (item, doc)
        )
        for item_start, matches in _find_hash_matches(item, doc, length):
            item_span = slice(item_start, item_start + length)
            if item_marked[item_span].any():
                continue
            # Equal-length tiles cannot nest, so checking both endpoints detects any overlap.
            for doc_start in matches[
                ~(doc_marked[matches] | doc_marked[matches + length - 1])
            ]:
                doc_span = slice(doc_start, doc_start + length)
                if np.array_equal(item.hashes[item_span], doc.hashes[doc_span]):
                    item_marked[item_span] = doc_marked[doc_span] = True
                    tiles.append(
                        (item.positions[item_start], doc.positions[doc_start], length)
                    )
                    break
        item, doc, max_length = (
            item.without(item_marked),
            doc.without(doc_marked),
            length - 1,
        )
    return tiles


def _longest_match_length(
    item: Tokens, doc: Tokens, min_length: int, max_length: int
) -> int:
    """Binary search for the longest hash match length. Return 0 if it is below ``min_length``."""
    best_length = 0
    max_length = min(max_length, len(item.hashes), len(doc.hashes))
    length = max_length
    while min_length <= max_length:
        if next(_find_hash_matches(item, doc, length), None):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_length


def _find_hash_matches(
    item: Tokens, doc: Tokens, length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(item_start, doc_starts)``, in order, for each item span with a hash match."""
    item_starts, item_hashes = item.windows(length)
    doc_starts, doc_hashes = doc.windows(length)
    order = np.argsort(doc_hashes, kind="stable")
    doc_starts = doc_starts[order]
    doc_hashes = doc_hashes[order]
    lo = np.searchsorted(doc_hashes, item_hashes)
    hi = np.searchsorted(doc_hashes, item_hashes, side="right")
    for i in np.flatnonzero(hi > lo):
        yield item_starts[i], doc_starts[lo[i] : hi[i]]
