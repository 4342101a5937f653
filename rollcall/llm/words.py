"""Vectorised word tokenisation and hashing for batches of text.

A word is a case-insensitive run of letters, marks and digits from the Basic Multilingual Plane. In
CJK scripts, which are written without spaces, each character is a word.
"""

import re
import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from rollcall.llm.batches import Ragged, lengths_to_offsets

SEGMENT_CHARS = 1 << 17
WHOLE_WORD = 1 << 31
# Kana, Han and adjacent Unicode blocks.
CJK_CODE_POINTS = range(0x2E80, 0xA000)
_SEGMENT_END = re.compile(
    rf"[\s.,{chr(CJK_CODE_POINTS[0])}-{chr(CJK_CODE_POINTS[-1])}]|\Z"
)
_HASH_BASE = 0x9E3779B97F4A7C15
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_words(texts: pa.Array | list[str]) -> Ragged:
    """Return the 64-bit hashes of each text's words."""
    hashes, offsets = hash_stems(texts, [WHOLE_WORD])
    return Ragged(hashes.ravel(), offsets)


def hash_stems(texts: pa.Array | list[str], prefix_lengths: Sequence[int]) -> Ragged:
    """Hash the word prefixes of each text, with one row per word and one column per length."""
    texts = texts if isinstance(texts, list) else texts.to_pylist()
    hashes, word_offsets = locate_words("\n".join(texts), prefix_lengths)
    text_offsets = lengths_to_offsets(
        np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    )
    return Ragged(hashes.T, np.searchsorted(word_offsets, text_offsets))


def locate_words(
    text: str, prefix_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word prefix hashes (one row per length) and the start offset of each word."""
    hashes = [np.zeros((len(prefix_lengths), 0), np.int64)]
    word_offsets = [np.zeros(0, np.int64)]
    segment_start = 0
    powers = inverse_powers = np.zeros(0, np.uint64)
    while segment_start < len(text):
        segment_end = _SEGMENT_END.search(text, segment_start + SEGMENT_CHARS).start()
        chars = _CASE_FOLD_TABLE.take(
            to_code_points(text[segment_start:segment_end]), mode="clip"
        )
        if len(chars) > len(powers):
            powers, inverse_powers = _compute_base_powers(len(chars) + 1024)
        starts = _find_word_starts(chars)
        ends = np.minimum(
            np.append(starts, len(chars))[1:], np.add.outer(prefix_lengths, starts)
        )
        # Polynomial rolling hash. Multiplying by the inverse power makes it position-independent.
        prefix_sums = np.zeros(len(chars) + 1, np.uint64)
        np.cumsum(chars * powers[: len(chars)], out=prefix_sums[1:])
        hashes.append(
            _mix_hashes(
                (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
            )
        )
        word_offsets.append(starts + segment_start)
        segment_start = segment_end
    return np.hstack(hashes), np.concatenate(word_offsets)


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every word n-gram, indexed by its start position."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    return hash_tuples(
        *(word_hashes[offset : offset + num_ngrams] for offset in range(n))
    )


def hash_tuples(*columns: np.ndarray) -> np.ndarray:
    """Combine equal-length columns of hashes into one hash per row."""
    combined = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        combined *= np.uint64(_HASH_BASE)
        combined += column.view(np.uint64)
    return _mix_hashes(combined)


def _find_word_starts(chars: np.ndarray) -> np.ndarray:
    is_start = chars != 0
    is_non_cjk_word_char = is_start & (
        (chars < CJK_CODE_POINTS.start) | (chars >= CJK_CODE_POINTS.stop)
    )
    is_start[1:] &= ~(is_non_cjk_word_char[1:] & is_non_cjk_word_char[:-1])
    return np.flatnonzero(is_start)


def _compute_base_powers(count: int) -> list[np.ndarray]:
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return [np.cumprod(np.full(count, base, np.uint64)) for base in bases]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= np.uint64(_HASH_BASE)
    values ^= values >> np.uint64(29)
    return values.view(np.int64)
