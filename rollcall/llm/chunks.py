"""Chunk-level caching, so that each distinct chunk of text is tokenized only once.

Byte-level tokenizers pre-tokenize text with a regex, and no token crosses the resulting boundaries.
Some boundaries can be detected from two adjacent characters alone, so a whole batch can be split
there with vectorized operations, and duplicate chunks need not be tokenized again.
"""

from collections.abc import Callable, Iterator, Mapping
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import Ragged, iter_batch_slices

CACHE_BYTES = 48 << 20
TEXT_BATCH_BYTES = 1 << 20
_WHITESPACE_BYTES = b" \n"
_PUNCTUATION_BYTES = b".,;:!?"


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_MAY_BEGIN_CHUNK = _build_byte_mask(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
_IS_WHITESPACE = _build_byte_mask(_WHITESPACE_BYTES)
_IS_LETTER = _build_byte_mask(ascii_letters.encode())


def validate_byte_level_tokenizer(config: Mapping) -> None:
    """Raise ``ValueError`` if the tokenizer's output could depend on text outside a chunk."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        config["model"]["type"] == "BPE"
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"].encode())
            & set(_WHITESPACE_BYTES + _PUNCTUATION_BYTES)
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE with the standard split pattern is supported"
        )


class ChunkEncoder:
    """Encodes texts using a function that maps chunks to token ids.

    Encoded chunks are cached, and the cache is cleared once it exceeds ``cache_bytes``.
    """

    def __init__(
        self,
        encode_chunks: Callable[[pa.Array], Ragged],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_chunks = encode_chunks
        self._cache_bytes = cache_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, Ragged]]:
        """Yield each batch's slice of ``texts`` and the token ids of the texts in it."""
        batch_slices = list(iter_batch_slices(texts, TEXT_BATCH_BYTES))
        chunks, text_offsets = zip(
            *(_split_into_chunks(texts[batch_slice]) for batch_slice in batch_slices)
        )
        cache_indices = self._learn(
            pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        )
        indices_by_batch = np.split(
            cache_indices, np.cumsum([len(batch) for batch in chunks])
        )
        cached_ids = Ragged.from_arrow(self._ids)
        for batch_slice, *indices_and_offsets in zip(
            batch_slices, indices_by_batch, text_offsets
        ):
            yield batch_slice, cached_ids.expand(Ragged(*indices_and_offsets))

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _learn(self, chunks: pa.DictionaryArray) -> np.ndarray:
        """Encode and cache any uncached chunks, and return each chunk's index in the cache."""
        if self._chunks.nbytes + self._ids.nbytes > self._cache_bytes:
            self._forget()
        dictionary_indices = pc.index_in(self._chunks, value_set=chunks.dictionary)
        cache_indices = np.full(len(chunks.dictionary), -1, np.int32)
        cache_indices[dictionary_indices.drop_null()] = np.flatnonzero(
            dictionary_indices.is_valid()
        )
        new_chunks = chunks.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        new_ids = self._encode_chunks(new_chunks.cast(pa.string())).to_arrow()
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return cache_indices[chunks.indices]


def coalesce_chunks(chunks: pa.Array, max_chunks_per_text: int) -> list[str]:
    """Concatenate adjacent chunks where the pre-tokenizer splits anyway, leaving tokens unchanged."""
    data, offsets = Ragged.from_bytes(chunks)
    keep_boundary = ~np.isin(offsets, _find_safe_splits(data))
    keep_boundary[::max_chunks_per_text] = True
    return (
        Ragged(data, offsets[keep_boundary]).to_binary().cast(pa.string()).to_pylist()
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all chunks of the texts and the index of each text's first chunk."""
    data, text_offsets = Ragged.from_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[_find_safe_splits(data)] = is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return Ragged(data, chunk_offsets).to_binary(), np.searchsorted(
        chunk_offsets, text_offsets
    )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of whitespace after non-whitespace and of punctuation after a letter."""
    candidates = np.flatnonzero(_MAY_BEGIN_CHUNK[data[3:]])
    prev3, prev2, prev1, current = (data[shift:][candidates] for shift in range(4))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    may_be_unicode_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    follows_non_space = np.where(prev1 < 0x80, prev1 > 0x20, ~may_be_unicode_space)
    return (
        candidates[
            np.where(_IS_WHITESPACE[current], follows_non_space, _IS_LETTER[prev1])
        ]
        + 3
    )
