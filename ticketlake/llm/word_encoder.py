"""Encode text as token ids with the `tokenizers` library."""

from __future__ import annotations

import itertools
import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Synthetic text covering edge cases where a word might tokenize differently on its own than in context.
_PROBE_TEXT = (
    " One  two\tthree's\nfour,\r\n(five)\x0b6 7\x0c\u00e9 \u0301\u03a3 \u4e2d \u6587 - "
)
_WORDS_PER_CALL = 4096
_WORDS_PER_SEQUENCE = 64
_TEXTS_PER_CALL = 64
_REST_SECONDS = 10

# Per-process cache of idle encoders and their last-used times, keyed by tokenizer path.
_idle_encoders: dict[str, Encoder] = {}
_last_used: dict[str, float] = {}


class Encoder:
    """Tokenizer wrapper that caches token ids per word when word-level and full-text encoding are equivalent.

    This holds for tokenizers that discard whitespace, and saves most of the work because words repeat.
    Other tokenizers encode the full text. The cache is cleared once it exceeds `memory_bytes`.
    """

    def __init__(self, path: str, memory_bytes: int = 64 << 20) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._by_word = (
            self._encode_each([_PROBE_TEXT])
            .flatten()
            .equals(self._encode_each(_PROBE_TEXT.split()).flatten())
        )
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. `texts` must not contain nulls."""
        if not self._by_word:
            return _concat_id_arrays(
                [
                    self._encode_each(chunk)
                    for chunk in _split_into_chunks(texts.to_pylist(), _TEXTS_PER_CALL)
                ]
            )
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def _forget(self) -> None:
        self._words, self._ids = [], []

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, encoding cache misses. The cache is chunked so it grows without copying."""
        if sum(chunk.nbytes for chunk in self._words + self._ids) > self._memory_bytes:
            self._forget()
        indices = pc.index_in(
            pa.chunked_array(self._words, pa.string()), value_set=words
        )
        cached_ids = pa.chunked_array(self._ids, TOKEN_IDS_TYPE).filter(
            indices.is_valid()
        )
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        self._words.append(words.take(miss_indices))
        new_word_chunks = _split_into_chunks(
            self._words[-1].to_pylist(), _WORDS_PER_CALL
        )
        self._ids.append(
            _concat_id_arrays([self._encode_words(chunk) for chunk in new_word_chunks])
        )
        return _concat_id_arrays([*cached_ids.chunks, self._ids[-1]]).take(
            np.argsort(np.concatenate([hit_indices, miss_indices]))
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode words in packed sequences, separated by a special token, to reduce per-sequence overhead."""
        for separator_id, separator in itertools.islice(
            self._tokenizer.get_added_tokens_decoder().items(), 1
        ):
            sequences = [
                separator.content.join([*chunk, ""])
                for chunk in _split_into_chunks(words, _WORDS_PER_SEQUENCE)
            ]
            ids = self._encode_each(sequences).flatten().to_numpy()
            separator_indices = np.flatnonzero(ids == separator_id)
            if len(separator_indices) == len(words):
                end_offsets = separator_indices - np.arange(len(separator_indices))
                return pa.ListArray.from_arrays(
                    np.append(0, end_offsets).astype(np.int32),
                    np.delete(ids, separator_indices),
                )
        return self._encode_each(words)

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)


@contextmanager
def shared_encoder(path: str) -> Iterator[Encoder]:
    """Yield this process's encoder. Its word cache is reused across tasks and evicted after an idle timeout."""
    _release_memory()
    encoder = _idle_encoders.pop(path, None) or Encoder(path)
    try:
        yield encoder
    finally:
        _idle_encoders[path], _last_used[path] = encoder, time.monotonic()
        eviction_timer = threading.Timer(_REST_SECONDS, _evict_if_idle, [path])
        eviction_timer.daemon = True
        eviction_timer.start()


def _evict_if_idle(path: str) -> None:
    if time.monotonic() - _last_used[path] >= _REST_SECONDS:
        _idle_encoders.pop(path, None)
        _release_memory()


def _release_memory() -> None:
    """Release unused Arrow pool memory, which otherwise counts against the executor for the worker's lifetime."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _split_into_chunks(items: list[str], size: int) -> list[list[str]]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _concat_id_arrays(arrays: Sequence[pa.ListArray]) -> pa.ListArray:
    return pa.concat_arrays([pa.array([], TOKEN_IDS_TYPE), *arrays])
