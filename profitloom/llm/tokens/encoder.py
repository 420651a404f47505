"""Text encoding with the `tokenizers` library, caching the token ids of each distinct word."""

from __future__ import annotations

import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from profitloom.llm.arrays import (
    dictionary_encode_chunks,
    concat_chunk_lists,
    make_list_array,
    lengths_to_offsets,
    as_ragged_bytes,
    get_value_offsets,
)

MEMO_BYTES = 64 << 20
WORDS_PER_CALL = 512

_SPACE, _SOLID, _LETTER, _PUNCTUATION = 1, 2, 4, 8
_BYTE_KINDS = np.zeros(256, np.uint8)
_BYTE_KINDS[0x20] = _SPACE
_BYTE_KINDS[0x21:] = _SOLID
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_BYTE_KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = 0
_BYTE_KINDS[list(string.ascii_letters.encode())] |= _LETTER
_BYTE_KINDS[list(f"{string.punctuation}\n".encode())] |= _PUNCTUATION


class TextEncoder:
    """Encodes texts to the same ids as `tokenizers` does with `add_special_tokens=False`.

    A byte-level tokenizer never merges across the space before a word, nor from a letter into
    punctuation. Texts are split at those boundaries and the ids of each word are cached, up to
    `MEMO_BYTES`. Texts that contain an added token are encoded without splitting, as are all texts
    for other tokenizer types.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self._by_word = _splits_at_words(tokenizer)
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode_whole(texts)
        ids = self._encode_by_word(texts)
        text_bytes = as_ragged_bytes(texts)[0].tobytes()
        if added_tokens := [
            token for token in self._added if token.encode() in text_bytes
        ]:
            rows = np.flatnonzero(
                np.any([pc.match_substring(texts, t) for t in added_tokens], axis=0)
            )
            indices = np.arange(len(texts))
            indices[rows] = len(texts) + np.arange(len(rows))
            return pa.concat_arrays([ids, self._encode_whole(texts.take(rows))]).take(
                indices
            )
        return ids

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = as_ragged_bytes(texts)
        kinds = np.frombuffer(data.tobytes().translate(_BYTE_KINDS.tobytes()), np.uint8)
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-1] = (kinds[:-1] == _SPACE) & (kinds[1:] & _SOLID > 0)
        is_word_start[1:] |= (kinds[:-1] & _LETTER > 0) & (kinds[1:] & _PUNCTUATION > 0)
        words, word_offsets = dictionary_encode_chunks(data, offsets, is_word_start)
        cache_indices = self._remember(words.dictionary)
        return concat_chunk_lists(
            self._word_ids, pa.array(cache_indices).take(words.indices), word_offsets
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and adding any cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be seen first.
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1, np.int32)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        chunks = (
            new_words[i : i + WORDS_PER_CALL]
            for i in range(0, len(new_words), WORDS_PER_CALL)
        )
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_words, chunks)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [words.to_pylist()], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        word_starts = get_value_offsets(words)
        token_starts = word_starts[0] + lengths_to_offsets(self._token_bytes[ids])
        return make_list_array(ids, np.searchsorted(token_starts, word_starts))


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)


def append_end_id(ids: pa.ListArray, end_id: int) -> pa.ListArray:
    offsets = get_value_offsets(ids)
    values = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
    return make_list_array(values, offsets + np.arange(len(offsets)))


def ids_to_bytes(ids: pa.ListArray) -> pa.Array:
    """Return a zero-copy binary view of each list as little-endian 32-bit integers."""
    offsets = pa.array(4 * get_value_offsets(ids), pa.int32())
    buffers = [None, offsets.buffers()[1], ids.values.buffers()[1]]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _splits_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(model, "continuing_subword_prefix", None)
        and not getattr(model, "end_of_word_suffix", None)
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )
