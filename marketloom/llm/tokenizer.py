"""Encode texts as token ids on the executors, using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from marketloom.runtime import register_module_by_value

_SLICE_BYTES = 1024 * 1024
_WORDS_PER_CALL = 200
_REMEMBERED_BYTES = 4 * 1024 * 1024


class BroadcastTokenizer:
    """A tokenizer that is loaded once and broadcast, so executors do not need a copy of the vocabulary file.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable. ``version`` is the file stem plus a content hash.
    """

    def __init__(
        self, spark: SparkSession, file_name: str, folder: str | None = None
    ) -> None:
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        content = path.read_bytes()
        self.version = f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        tokenizer = tokenizers.Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        token_byte_lengths = (
            _token_bytes(tokenizer)
            if _encodes_words_separately(json.loads(content))
            else None
        )
        # A worker deserializes a broadcast once for all of its tasks. A tokenizer per task would leak its cache.
        self._shared = spark.sparkContext.broadcast((tokenizer, token_byte_lengths))

    def encoder(self) -> Encoder:
        """Create an encoder for a single task."""
        # Spark allocates one core per task, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, token_byte_lengths = self._shared.value
        return (
            Encoder(tokenizer)
            if token_byte_lengths is None
            else WordEncoder(tokenizer, token_byte_lengths)
        )


class Encoder:
    """Encodes whole texts without adding special tokens."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for a null text."""
        for text in texts:
            yield np.array(
                self._tokenizer.encode(
                    text.as_py() or "", add_special_tokens=False
                ).ids,
                np.uint32,
            )


class WordEncoder(Encoder):
    """Produces the same ids as :class:`Encoder` several times faster for byte-level BPE by caching each word's ids."""

    def __init__(
        self, tokenizer: tokenizers.Tokenizer, token_byte_lengths: np.ndarray
    ) -> None:
        super().__init__(tokenizer)
        self._token_bytes = token_byte_lengths
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        slice_indices = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_indices, prepend=-1)), len(texts)]
        ):
            yield from self._encode_slice(
                texts[start:end].fill_null("").cast(pa.large_binary()).to_pylist()
            )
        # Spark reuses the worker process, so Arrow's memory pool would otherwise retain the freed memory.
        pa.default_memory_pool().release_unused()

    def _encode_slice(self, texts: list[bytes]) -> list[np.ndarray]:
        # Terminate each text with a NUL byte so the next text cannot affect its word boundaries.
        data = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        starts = text_offsets[:-1]
        ends = text_offsets[1:] - 1
        is_boundary = np.append(_find_word_starts(data), True)
        is_boundary[starts] = is_boundary[ends] = True
        word_offsets = np.flatnonzero(is_boundary)
        cache_indices = self._number(_split_at_offsets(data, word_offsets))
        encoded = pa.LargeListArray.from_arrays(self._id_bounds, self._ids).take(
            cache_indices
        )
        token_ids = encoded.flatten().to_numpy()
        token_offsets = encoded.offsets.to_numpy()
        return [
            token_ids[start:end]
            for start, end in zip(
                *token_offsets[word_offsets.searchsorted([starts, ends])]
            )
        ]

    def _number(self, words: pa.Array) -> pa.Array:
        """Return the cache index of each word, encoding and caching any new words first."""
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        num_cached = len(self._words)
        dictionary_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dictionary_array.dictionary
        _, offsets, data = self._words.buffers()
        self._learn(
            np.frombuffer(data, np.uint8),
            np.frombuffer(offsets, np.int64)[num_cached : len(self._words) + 1],
        )
        return dictionary_array.indices[num_cached:]

    def _learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Encode and cache the words between ``offsets``, concatenating those the pre-tokenizer is sure to re-split."""
        inner_offsets = offsets[1:-1]
        is_chunk_start = (data[inner_offsets] != 0x20) | ~_is_visible(
            data[inner_offsets - 1]
        )
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = _split_at_offsets(
            data,
            np.concatenate([offsets[:1], inner_offsets[is_chunk_start], offsets[-1:]]),
        ).to_pylist()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(
            map(encode, map(list, batched(chunks, _WORDS_PER_CALL)))
        )
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        ends = np.cumsum(self._token_bytes[token_ids]).searchsorted(
            offsets[1:] - offsets[0], "right"
        )
        self._id_bounds = np.concatenate([self._id_bounds, self._ids.size + ends])
        self._ids = np.concatenate([self._ids, token_ids])

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids, self._id_bounds = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which text can be split without changing its byte-level pre-tokenization.

    These are a space next to a visible character, a full stop or comma after a letter, and the start of a line when
    the newline is between visible characters.
    """
    padded = np.pad(data, (2, 1))
    is_visible = _is_visible(padded)
    prev_bytes = padded[1:-2]
    follows_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    return (
        ((data == ord(" ")) & (is_visible[1:-2] | is_visible[3:]))
        | (follows_letter & ((data == ord(".")) | (data == ord(","))))
        | ((prev_bytes == ord("\n")) & is_visible[:-3] & is_visible[2:-1])
    )


def _is_visible(data: np.ndarray) -> np.ndarray:
    return (data > 0x20) & (data < 0x7F)


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        offsets.size - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _token_bytes(tokenizer: tokenizers.Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(str(token).encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])


def _encodes_words_separately(config: dict) -> bool:
    """Return whether tokens reproduce the input bytes exactly and never cross a word boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and model["vocab"].keys() >= set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        and all(
            set(" .,\n").isdisjoint(token["content"])
            for token in config["added_tokens"]
        )
    )


register_module_by_value(__name__)
