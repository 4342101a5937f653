"""Splits texts into passages and computes a fixed-length feature vector for each."""

import unicodedata

import numpy as np

from rollcall.llm.batches import Ragged, lengths_to_offsets
from rollcall.llm.words import (
    WHOLE_WORD,
    to_code_points,
    hash_ngrams,
    hash_tuples,
    locate_words,
)

PASSAGE_CHARS = 400
WORD_BUCKETS = 64
NUM_CHAR_CLASSES = 8
LOWER, UPPER, DIGIT, SPACE, NEWLINE, PUNCTUATION, EMPHASIS, SYMBOL = range(
    NUM_CHAR_CLASSES
)
NUM_FEATURES = NUM_CHAR_CLASSES**2 + WORD_BUCKETS + 4


def _classify_character(char: str) -> int:
    category = unicodedata.category(char)[0]
    if category in "LM":
        return UPPER if char.isupper() else LOWER
    if char.isspace():
        return NEWLINE if char == "\n" else SPACE
    if category == "P" and char not in "#%&*@_\\":
        return EMPHASIS if char in "!?" else PUNCTUATION
    return DIGIT if category == "N" else SYMBOL


_CHAR_CLASS_LOOKUP = np.array(
    [_classify_character(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)


def extract_passage_features(texts: list[str]) -> Ragged:
    """Return one row of ``NUM_FEATURES`` per passage of each text. Empty texts have one passage.

    The features are the relative frequencies of character-class bigrams and of hashed words, three
    repetition metrics, and the passage length.
    """
    joined = "".join(f"{text}\n" for text in texts)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    num_passages = -(-lengths // PASSAGE_CHARS)
    passage_offsets = lengths_to_offsets(num_passages)
    text_indices = np.repeat(np.arange(len(texts)), num_passages)
    index_in_text = np.arange(passage_offsets[-1]) - passage_offsets[text_indices]
    starts = (
        lengths_to_offsets(lengths)[text_indices]
        + index_in_text * lengths[text_indices] // num_passages[text_indices]
    )
    char_offsets = np.append(starts, len(joined))

    classes = _CHAR_CLASS_LOOKUP.take(to_code_points("\n" + joined), mode="clip")
    class_bigrams = Ragged(classes[:-1] * NUM_CHAR_CLASSES + classes[1:], char_offsets)
    (hashes,), word_starts = locate_words(joined, [WHOLE_WORD])
    word_offsets = np.searchsorted(word_starts, char_offsets)
    repetition_flags = _compute_repetition_flags(
        Ragged(hashes, word_offsets), text_indices
    )
    features = [
        np.sqrt(_relative_frequencies(class_bigrams, NUM_CHAR_CLASSES**2)),
        _relative_frequencies(
            Ragged(hashes & (WORD_BUCKETS - 1), word_offsets), WORD_BUCKETS
        ),
        *(
            _relative_frequencies(Ragged(flags, word_offsets), 2)[:, 1]
            for flags in repetition_flags
        ),
        class_bigrams.lengths() / PASSAGE_CHARS,
    ]
    return Ragged(np.column_stack(features).astype(np.float32), passage_offsets)


def _relative_frequencies(codes: Ragged, num_codes: int) -> np.ndarray:
    """Return, for each list, the relative frequency of each code in ``range(num_codes)``."""
    lengths = codes.lengths()
    bins = np.repeat(np.arange(len(lengths)) * num_codes, lengths)
    bins += codes.values
    counts = np.bincount(bins, minlength=len(lengths) * num_codes).reshape(
        -1, num_codes
    )
    return counts / np.maximum(lengths, 1)[:, None]


def _compute_repetition_flags(
    words: Ragged, text_indices: np.ndarray
) -> list[np.ndarray]:
    """Flag words that repeat the previous word, recur in a passage, or end a repeated trigram."""
    hashes = words.values
    passage_indices = words.owners()
    word_to_text = text_indices[passage_indices]
    repeats_previous, ends_repeated_trigram = np.zeros((2, len(hashes)), bool)
    repeats_previous[1:] = (hashes[1:] == hashes[:-1]) & (
        word_to_text[1:] == word_to_text[:-1]
    )
    ends_repeated_trigram[2:] = _flag_duplicates(
        hash_tuples(hash_ngrams(hashes, 3), word_to_text[:-2], word_to_text[2:])
    )
    return [
        repeats_previous,
        _flag_duplicates(hash_tuples(hashes, passage_indices)),
        ends_repeated_trigram,
    ]


def _flag_duplicates(keys: np.ndarray) -> np.ndarray:
    order = keys.argsort()
    sorted_keys = keys[order]
    duplicate_indices = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1])
    is_duplicate = np.zeros(len(keys), bool)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    return is_duplicate
