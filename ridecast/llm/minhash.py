"""MinHash signatures for tensored LSH banding, and similarity checks for candidate pairs.

Standard banding needs ``k`` minhashes for each of its ``L`` hash tables. Tensoring computes two
collections of ``m`` half keys, each from ``k / 2`` minhashes, and uses every left/right pair as the
key of one table (Andoni and Indyk, 2006), so ``m * k`` minhashes yield ``L = m * m`` tables.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from ridecast.llm.text import (
    Ragged,
    as_struct,
    hashed_words,
    map_text_chunks,
    mix_hashes,
    span_hashes,
)

SKETCH_BITS_PER_SHINGLE = 2
COARSE_SKETCH_WORDS = 4


@dataclass(frozen=True)
class MinHashSettings:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Each collection has ``halves`` half keys of ``hashes_per_half`` minhashes. The defaults give 256
    tables from 128 minhashes, where standard banding would need 2,048.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    halves: int = 16
    hashes_per_half: int = 4
    seed: int = 0

    def recall(self, similarity: float) -> float:
        """Return the LSH collision probability: by default 0.9996 at 0.8 and 0.99998 at 0.85."""
        return (1 - (1 - similarity**self.hashes_per_half) ** self.halves) ** 2

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors at the boundary."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def minhash_signature(text: Column | str, settings: MinHashSettings) -> Column:
    """Return a struct column with the signature of the text's shingle set.

    ``n_shingles`` is the set's size and ``fingerprint`` its 128-bit hash. ``halves`` holds the left
    half keys followed by the right ones. ``sketch`` is a bitmap in which each shingle flips one
    bit, and ``outline`` is a coarse sketch: the bitmap XOR-folded to ``COARSE_SKETCH_WORDS`` words.
    """
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("halves", "sketch", "outline")
    )
    schema = f"n_shingles long, fingerprint binary, {array_fields}"
    return map_text_chunks(
        text, partial(_compute_signatures, settings=settings), schema
    )


def shingle_set(text: Column | str, settings: MinHashSettings) -> Column:
    """Return the text's distinct shingles as 64-bit hashes."""
    width = settings.shingle_words
    return map_text_chunks(
        text, lambda texts: _distinct_shingles(texts, width).to_lists(), "array<long>"
    )


def may_be_similar(left: Column, right: Column, settings: MinHashSettings) -> Column:
    """Evaluate to false only if ``n_shingles``, ``outline`` or ``sketch`` rules out a match."""
    coarse_filter, fine_filter = similarity_prefilters(left, right, settings)
    return coarse_filter & fine_filter


def similarity_prefilters(
    left: Column, right: Column, settings: MinHashSettings
) -> tuple[Column, Column]:
    """Return a cheap coarse-sketch filter and a full-sketch filter, both without false negatives.

    Shared shingles cancel under XOR, so the Hamming distance between two sketches is a lower bound
    on the size of the sets' symmetric difference (Sandes, Teodoro and Melo, 2020). A sketch twice
    as long as the other is XOR-folded first.
    """
    numer, denom = settings.ratio
    sizes = (left["n_shingles"], right["n_shingles"])
    sketches = (left["sketch"], right["sketch"])
    min_words = F.least(*map(F.size, sketches))
    max_words = F.greatest(*map(F.size, sketches))

    def xor_fold(sketch: Column, idx: Column) -> Column:
        return sketch[idx].bitwiseXOR(
            F.coalesce(F.get(sketch, idx + min_words), F.lit(0))
        )

    def add_word_distance(acc: Column, idx: Column) -> Column:
        left_word, right_word = (xor_fold(sketch, idx) for sketch in sketches)
        return acc + F.bit_count(left_word.bitwiseXOR(right_word))

    def within_bound(distance: Column) -> Column:
        return distance.cast("long") * (denom + numer) <= (sizes[0] + sizes[1]) * (
            denom - numer
        )

    coarse_dist = sum(
        F.bit_count(left["outline"][idx].bitwiseXOR(right["outline"][idx]))
        for idx in range(COARSE_SKETCH_WORDS)
    )
    fine_dist = F.aggregate(
        F.sequence(F.lit(0), min_words - 1), F.lit(0), add_word_distance
    )
    size_filter = F.least(*sizes) * denom >= F.greatest(*sizes) * numer
    return size_filter & within_bound(coarse_dist), (
        max_words > 2 * min_words
    ) | within_bound(fine_dist)


def is_similar(
    left: Column | str, right: Column | str, settings: MinHashSettings
) -> Column:
    """Check whether two texts meet the Jaccard threshold on their full, unhashed shingle sets."""
    width, (numer, denom) = settings.shingle_words, settings.ratio

    def to_shingles(text: pa.Scalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().lower().split()
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    @F.arrow_udf("boolean")
    def verify(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        results = []
        for left_set, right_set in zip(
            map(to_shingles, left_texts), map(to_shingles, right_texts)
        ):
            overlap = len(left_set & right_set)
            results.append(
                overlap * denom >= (len(left_set) + len(right_set) - overlap) * numer
            )
        return pa.array(results, pa.bool_())

    return verify(
        *(F.coalesce(text, F.lit("")).cast("binary") for text in (left, right))
    )


def _hash_shingles(texts: pa.Array, width: int) -> Ragged:
    """Hash each text's shingles, keeping duplicates. Texts under ``width`` words are one shingle."""
    words = hashed_words(Ragged.of_texts(pc.ascii_lower(texts)))
    starts = np.arange(len(words.values))
    text_ends = np.repeat(words.offsets[1:], words.lengths)
    is_shingle_start = starts + width <= text_ends
    is_shingle_start[words.heads()] = True
    hashes = span_hashes(words.values, starts, np.minimum(starts + width, text_ends))
    return words.like(mix_hashes(hashes)).keep(is_shingle_start)


def _distinct_shingles(texts: pa.Array, width: int) -> Ragged:
    shingles = _hash_shingles(texts, width)
    for text_shingles in shingles:
        text_shingles.sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.heads()] = True
    return shingles.keep(is_first)


def _compute_signatures(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    shingles = _distinct_shingles(texts, settings.shingle_words)
    sketches = _compute_sketches(shingles)
    blocks = sketches.values.reshape(-1, COARSE_SKETCH_WORDS)
    coarse_sketches = np.bitwise_xor.reduceat(
        blocks, sketches.heads() // COARSE_SKETCH_WORDS
    )
    return as_struct(
        n_shingles=shingles.lengths,
        fingerprint=pa.array(
            [xxhash.xxh3_128_digest(hashes) for hashes in shingles], pa.binary()
        ),
        halves=_compute_half_keys(shingles, settings).to_lists(),
        sketch=sketches.to_lists(),
        outline=Ragged.with_lengths(
            coarse_sketches.ravel(), [COARSE_SKETCH_WORDS] * len(shingles)
        ).to_lists(),
    )


def _compute_half_keys(shingles: Ragged, settings: MinHashSettings) -> Ragged:
    """Compute the LSH half keys, salted by slot so that keys only match within the same slot."""
    n_slots = 2 * settings.halves
    rng = np.random.default_rng(settings.seed)
    multipliers = (
        rng.integers(2**32, size=(n_slots, settings.hashes_per_half), dtype=np.uint32)
        | 1
    )
    # Multiplying by an odd number permutes the odd 32-bit integers.
    hashes = (shingles.values >> 32).astype(np.uint32) | 1
    starts = shingles.heads()
    permuted = np.empty_like(hashes)
    keys = np.tile(rng.integers(2**64, size=n_slots, dtype=np.uint64), (len(starts), 1))
    for (slot, _), multiplier in np.ndenumerate(multipliers):
        minhashes = np.minimum.reduceat(
            np.multiply(hashes, multiplier, out=permuted), starts
        )
        keys[:, slot] = mix_hashes(keys[:, slot] + minhashes)
    return Ragged.with_lengths(keys.ravel(), n_slots * (shingles.lengths > 0))


def _compute_sketches(shingles: Ragged) -> Ragged:
    """Build a bitmap per shingle set, whose 64-bit word count is a power of two scaled to the set."""
    min_words = np.maximum(
        shingles.lengths * SKETCH_BITS_PER_SHINGLE / 64, COARSE_SKETCH_WORDS
    )
    n_words = 2 ** np.ceil(np.log2(min_words)).astype(np.int64)
    sketches = Ragged.with_lengths(np.zeros(n_words.sum(), np.int64), n_words)
    row_idx = shingles.owners()
    bits = shingles.values.view(np.int64) & (64 * n_words - 1)[row_idx]
    np.bitwise_xor.at(
        sketches.values, sketches.offsets[row_idx] + (bits >> 6), 1 << (bits & 63)
    )
    return sketches
