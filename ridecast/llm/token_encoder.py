"""Encode texts as token ids using the ``tokenizers`` library.

A byte-level BPE tokenizer never merges across the end of a word, so texts are split there into
pre-tokens. Each task caches the ids per pre-token and only tokenizes cache misses. The result is
identical to encoding the whole text. Other tokenizer types receive whole texts.
"""

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from ridecast.llm.text import Ragged, between, is_space

MEMO_BYTES = 48 * 2**20
PIECES_PER_CALL = 256


class TokenEncoder:
    """Encodes texts without adding special tokens, caching up to ``MEMO_BYTES`` of pre-tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.id_count = max(vocabulary.values()) + 1
        # A byte-level token string has one character per byte.
        self._token_bytes = np.zeros(self.id_count, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._by_piece = _supports_pretokenization(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return each text's token ids, treating nulls as empty. Texts must be valid UTF-8."""
        if not self._by_piece:
            id_arrays = [self._ids(text or "") for text in texts.to_pylist()]
            return Ragged.with_lengths(
                np.concatenate(id_arrays), [len(ids) for ids in id_arrays]
            )
        text = Ragged.of_texts(texts)
        starts = _find_pretoken_starts(text)
        pretokens = Ragged(text.values, np.append(starts, len(text.values))).to_binary()
        encoded = pretokens.dictionary_encode()
        ids = self._ids_of_pieces(encoded.dictionary).take(encoded.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(starts, text.offsets)]
        return Ragged(ids.values.to_numpy(), offsets)

    def _ids_of_pieces(self, pretokens: pa.Array) -> pa.Array:
        if self._known_pieces.nbytes + self._known_ids.nbytes > MEMO_BYTES:
            self._forget()
        # Build the hash table on the chunk's pre-tokens, since they are the smaller side.
        matches = pc.index_in(self._known_pieces, pretokens).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pretokens), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        uncached = pretokens.filter(cache_indices < 0)
        if len(uncached):
            cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
                len(uncached)
            )
            self._known_pieces = pa.concat_arrays([self._known_pieces, uncached])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._tokenize(uncached)]
            )
        return self._known_ids.take(cache_indices)

    def _tokenize(self, pretokens: pa.Array) -> pa.Array:
        strings = pretokens.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        ids = np.concatenate(
            [self._ids(batch) for batch in batched(strings, PIECES_PER_CALL)]
        )
        end_offsets = np.cumsum(self._token_bytes[ids])
        offsets = np.searchsorted(
            end_offsets, Ragged.of_texts(pretokens).offsets, side="right"
        )
        return Ragged(ids, offsets).to_lists()

    def _ids(self, text: str | tuple[str, ...]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], is_pretokenized=isinstance(text, tuple), add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def _forget(self) -> None:
        self._known_pieces = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))


def _find_pretoken_starts(text: Ragged) -> np.ndarray:
    """Return the start offset of each pre-token.

    Split before whitespace that follows non-whitespace, and between a lowercase letter and a period
    or comma. The byte-level split pattern ends a token at both, regardless of what follows.
    """
    data = text.values
    is_ascii_space = is_space(data)
    # All non-ASCII whitespace starts with the UTF-8 lead byte C2, E1, E2 or E3.
    maybe_space = (
        is_ascii_space
        | np.roll(data == 0xC2, 1)
        | np.roll((data >= 0xE1) & (data <= 0xE3), 2)
    )
    is_start = is_ascii_space & ~np.roll(maybe_space, 1)
    is_start |= ((data == ord(".")) | (data == ord(","))) & np.roll(
        between(data, "a", "z"), 1
    )
    is_start[text.heads()] = True
    return np.flatnonzero(is_start)


def _supports_pretokenization(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits where ``_find_pretoken_starts`` does and keeps every byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added = tokenizer.get_added_tokens_decoder().values()
    added_bytes = Ragged.of_texts(
        pa.array([token.content for token in added], pa.string())
    )
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and all(
            token.content.isascii() and not (token.lstrip or token.rstrip)
            for token in added
        )
        and len(_find_pretoken_starts(added_bytes)) == len(added_bytes)
    )
