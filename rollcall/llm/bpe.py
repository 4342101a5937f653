"""Byte-level BPE encoding and decoding of a corpus, without a shuffle.

Each task pre-tokenizes its texts into words and applies the merges to all uncached words in a batch
using a single pair occurrence index. The tokenizer file supplies only the vocabulary and the ranked
merges.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from rollcall.llm.batches import Ragged, lengths_to_offsets
from rollcall.llm.chunks import ChunkEncoder, validate_byte_level_tokenizer
from rollcall.llm.corpus import (
    ARROW_BATCH_BYTES,
    configure_for_text,
    map_texts,
    cache_per_worker,
)
from rollcall.llm.pair_index import Merges, PairIndex

# The standard pre-tokenization pattern of byte-level tokenizers.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# From the first unassigned code point on, the set of letters depends on the engine's Unicode version.
_ENGINE_DEPENDENT_CHARS = regex.compile(r"[^\x00-\u0377]")
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id mappings, merges and special token ids."""

    spellings: Ragged
    byte_ids: np.ndarray
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE vocabulary from a JSON file in the ``tokenizers`` format."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        validate_byte_level_tokenizer(config)
        model = config["model"]
        if any(model.get(option) for option in _MODEL_OPTIONS):
            raise ValueError(
                f"none of these options is supported: {', '.join(_MODEL_OPTIONS)}"
            )

        vocab = model["vocab"]
        char_to_byte = _build_byte_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: text.encode() for text, token_id in special_ids.items()
        }
        for token in vocab.keys() - special_ids.keys():
            id_to_bytes[vocab[token]] = bytes(char_to_byte[char] for char in token)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            Ragged.from_bytes(
                pa.array(id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1))
            ),
            np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
                np.int32,
            ),
            Merges.of(
                [
                    (vocab[left], vocab[right], vocab[left + right])
                    for left, right in pairs
                ]
            ),
            special_ids,
        )

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to text, replacing invalid UTF-8 with U+FFFD."""
        byte_strings = self.spellings.expand(ids).to_binary().to_pylist()
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings], pa.string()
        )

    def encode(self, chunks: pa.Array) -> Ragged:
        """Encode each text or chunk as token ids. Special token strings map to their own ids."""
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        split_words = _build_word_splitter()

        def pre_tokenize(chunk: str) -> list[str]:
            if not special_pattern.search(chunk):
                return split_words(chunk)
            parts = enumerate(special_pattern.split(chunk))
            return [
                word
                for i, part in parts
                for word in ([part] if i % 2 else split_words(part))
            ]

        word_lists = map(pre_tokenize, chunks.to_pylist())
        chunk_words = pa.array(word_lists, pa.list_(pa.string()), size=len(chunks))
        words = chunk_words.flatten().dictionary_encode()
        merged_ids = PairIndex(
            self._unmerged(words.dictionary), self.merges
        ).merge_all()
        return merged_ids.expand(
            Ragged(words.indices.to_numpy(), chunk_words.offsets.to_numpy())
        )

    def _unmerged(self, words: pa.Array) -> Ragged:
        """Return each word's ids before merging: one per byte, or a single id for a special token."""
        word_bytes = Ragged.from_bytes(words)
        ids = self.byte_ids[word_bytes.values]
        lengths = word_bytes.lengths()
        keep_mask = np.ones(len(ids), bool)
        for token, special_id in self.special_ids.items():
            if (word_index := words.index(token).as_py()) >= 0:
                start, stop = word_bytes.bounds[word_index : word_index + 2]
                ids[start], keep_mask[start + 1 : stop], lengths[word_index] = (
                    special_id,
                    False,
                    1,
                )
        return Ragged(ids[keep_mask], lengths_to_offsets(lengths))


def _build_word_splitter() -> Callable[[str], list[str]]:
    """Return a function that splits text into words using ``WORD_PATTERN``.

    It falls back to the slower ``tokenizers`` regex engine for text on which engines may disagree.
    """
    fallback_splitter = Split(Regex(WORD_PATTERN.pattern), "isolated")

    def split_words(text: str) -> list[str]:
        if text.isascii() or not _ENGINE_DEPENDENT_CHARS.search(text):
            return WORD_PATTERN.findall(text)
        return [word for word, _ in fallback_splitter.pre_tokenize_str(text)]

    return split_words


def _build_byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes.

    Visible Latin-1 bytes represent themselves, and the others use code points from U+0100 onwards.
    """
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    visible_chars = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return visible_chars | {chr(256 + i): byte for i, byte in enumerate(remapped_bytes)}


def encode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an ``ids`` column of token ids. Null or empty text produces an empty array."""
    return docs_df.withColumn(
        "ids", _map_token_ids(docs_df, vocabulary, Ragged.to_arrow, "array<int>")
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, skipping null and unknown ids."""
    configure_for_text(encoded_df.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(Ragged.from_arrow(ids))

    max_id = len(vocabulary.spellings.lengths()) - 1
    return encoded_df.withColumn(
        "decoded", decode_ids(F.filter("ids", lambda x: x.between(0, max_id)))
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, adding a ``tokens`` struct of ``ids`` and ``decoded``."""

    def build_tokens_struct(ids: Ragged) -> pa.Array:
        fields = [ids.to_arrow(), vocabulary.decode(ids)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    tokens = _map_token_ids(
        docs_df, vocabulary, build_tokens_struct, "ids array<int>, decoded string"
    )
    return docs_df.withColumn("tokens", tokens)


def _map_token_ids(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    postprocess: Callable[[Ragged], pa.Array],
    return_type: str,
) -> Column:
    """Return a column that tokenizes the texts and applies ``postprocess`` to their token ids."""
    get_encoder = cache_per_worker(
        docs_df.sparkSession, ChunkEncoder(vocabulary.encode)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [postprocess(ids) for _, ids in get_encoder().encode(texts)]
        )

    return map_texts(docs_df, encode_batch, return_type, ARROW_BATCH_BYTES)
