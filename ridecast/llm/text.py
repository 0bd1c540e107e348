"""Process Arrow text batches as flat NumPy arrays to avoid Python loops over bytes or words."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 8 * 2**20
CHUNK_BYTES = 2 * 2**20
# This byte never occurs in UTF-8, so it is a safe sentinel for the start and end of a text.
BOUNDARY = 0xFF
# An odd multiplier that mixes bits well: 2**64 divided by the golden ratio.
MULTIPLIER = 0x9E3779B97F4A7C15


class Ragged:
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values = values
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @classmethod
    def with_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split the values into sequences of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build one byte sequence per text, treating nulls as empty."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset
        )
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def like(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent sequence."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def places(self) -> np.ndarray:
        """Return each value's position within its sequence."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def heads(self) -> np.ndarray:
        """Return the start offsets of the non-empty sequences."""
        return self.offsets[:-1][self.lengths > 0]

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-value weights within each sequence."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        totals[self.lengths > 0] = np.add.reduceat(
            weights, self.heads(), dtype=totals.dtype
        )
        return totals

    def keep(self, wanted: np.ndarray) -> "Ragged":
        """Filter the values of each sequence by the boolean mask ``wanted``."""
        indices = np.flatnonzero(wanted)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each sequence."""
        extended = np.insert(self.values, self.offsets[1:], value)
        return Ragged.with_lengths(extended, self.lengths + 1)

    def to_binary(self) -> pa.Array:
        """Convert byte sequences to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting uint64 hashes as Spark's signed longs."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)


def limit_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``BATCH_BYTES``, unless the session already sets a limit.

    By default a text batch can reach 64 MB, and both the JVM and Python hold copies of it.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``chunk_bytes`` each to bound a task's working memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // chunk_bytes
    splits = np.flatnonzero(np.diff(chunk_ids)) + 1
    yield from (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(texts)])
    )
    release_freed_memory()


def release_freed_memory() -> None:
    """Release unused allocator memory to the operating system.

    Arrow and NumPy each retain freed memory, so a worker would otherwise hold both of their peaks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_chunks(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to one chunk of texts at a time, returning a column of ``return_type``."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[rows]) for rows in chunk_slices(texts)])

    return apply_in_chunks(F.coalesce(text, F.lit("")))


def as_struct(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | between(data, "\t", "\r")


def split_words(
    text: Ragged, word_mask: np.ndarray | None = None
) -> tuple[Ragged, pa.Array]:
    """Split each text into words and return their vocabulary indices and the vocabulary.

    A word is a maximal run of bytes selected by ``word_mask``, which defaults to non-whitespace.
    """
    if word_mask is None:
        word_mask = ~is_space(text.values)
    is_start = word_mask & ~np.roll(word_mask, 1)
    is_start[text.heads()] = word_mask[text.heads()]
    word_bytes = text.values[word_mask]
    word_offsets = np.append(np.flatnonzero(is_start[word_mask]), len(word_bytes))
    encoded = Ragged(word_bytes, word_offsets).to_binary().dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_start), text.offsets)
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def hashed_words(text: Ragged, word_mask: np.ndarray | None = None) -> Ragged:
    """Return the words of each text as 64-bit hashes that are stable across tasks."""
    words, vocabulary = split_words(text, word_mask)
    vocab_bytes = vocabulary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    return words.like(hashes[words.values])


def span_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2**64, of each span ``hashes[start:end]``."""
    powers = np.cumprod(np.full(len(hashes), MULTIPLIER, np.uint64))
    inverses = np.cumprod(np.full(len(hashes), pow(MULTIPLIER, -1, 2**64), np.uint64))
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit hashes bijectively so that any subset of their bits is usable as a hash."""
    mixed = (hashes ^ (hashes >> 32)) * np.uint64(MULTIPLIER)
    return mixed ^ (mixed >> 29)


def byte_windows(text: Ragged, width: int) -> np.ndarray:
    """Pack the window of ``width`` bytes (at most 7) ending at each byte into a big-endian integer.

    Windows that extend before the start of their text are left-padded with ``BOUNDARY``.
    """
    padded = np.concatenate([np.zeros(8, np.uint8), text.values])
    strided_view = np.ndarray(len(text.values), ">i8", padded, offset=1, strides=1)
    bitmask = 256**width - 1
    windows = strided_view & bitmask
    for pos in range(width - 1):
        windows[text.offsets[:-1][text.lengths > pos] + pos] |= bitmask & -(
            256 ** (pos + 1)
        )
    return windows
