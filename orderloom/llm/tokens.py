"""Batch encoding of texts to token ids."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.arrays import (
    from_byte_buffer,
    to_byte_buffer,
    lengths_to_offsets,
    split_words,
)

TOKEN = np.dtype("<u4")
MOST_REMEMBERED_BYTES = 32 << 20
WORDS_PER_CALL = 256

# Sample of whitespace, punctuation and scripts to detect tokenizers that use context beyond a word.
PROBE = " It's 12.5%,  isn't it?\n\n\tÉtÉ é ́x ΟΔΟΣ 東京 a b\r\n" + " ".join(
    f"word{mark} a{mark}{mark}b" for mark in string.punctuation
)


class Encoder:
    """Encodes texts without special tokens, as little-endian unsigned 32-bit ids.

    Many tokenizers drop whitespace and split before punctuation. For those, each distinct word is
    encoded once and cached, which produces the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_chars = "".join(
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = set(string.punctuation).difference(added_chars)
        self._is_mark = np.isin(np.arange(256), [ord(mark) for mark in punctuation])
        self._is_letter = np.isin(np.arange(256), list(string.ascii_letters.encode()))
        self._forget()
        probe = pa.array([PROBE])
        self.by_word = " " not in added_chars and self._encode_words(
            probe
        ) == self._encode_whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text. Null text produces no tokens."""
        return self._encode_words(texts) if self.by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> list[bytes]:
        return [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN
            ).tobytes()
            for text in texts.fill_null("").to_pylist()
        ]

    def _encode_words(self, texts: pa.Array) -> list[bytes]:
        words = split_words(self._space_out_marks(texts))
        data, offsets = to_byte_buffer(self._ids_of(words.distinct).take(words.codes))
        return from_byte_buffer(data, offsets[words.offsets]).to_pylist()

    def _space_out_marks(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        punct_positions = np.flatnonzero(self._is_mark[data[1:]]) + 1
        splits = punct_positions[self._is_letter[data[punct_positions - 1]]]
        spaced = np.insert(data, splits, ord(" "))
        return from_byte_buffer(
            spaced, offsets + np.searchsorted(splits, offsets)
        ).view(pa.string())

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > MOST_REMEMBERED_BYTES:
            self._forget()
        cache_indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        misses = words.filter(is_miss)
        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_each, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _encode_each(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return from_byte_buffer(
            np.array(encoding.ids, TOKEN), TOKEN.itemsize * lengths_to_offsets(counts)
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())
