"""Binary text features that indicate which terms occur and which are repeated.

A text's terms are its words, word stems and bigrams. Given a vocabulary of terms, feature
``2 * n`` is set if term ``n`` occurs, and feature ``2 * n + 1`` if it occurs at least twice.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.batches import Ragged
from rollcall.llm.words import WHOLE_WORD, hash_stems, hash_tuples

STEM_CHARS = (4, 6)


def hash_terms(texts: pa.Array | list[str]) -> Ragged:
    """Return each text's term hashes, including duplicates. Word hashes match ``hash_words``."""
    hashes = hash_stems(texts, [WHOLE_WORD, *STEM_CHARS])
    words = hashes.values[:, 0]
    stems = hashes.values[:, 1:] ^ np.array(STEM_CHARS)
    next_words = np.roll(words, -1)
    next_words[hashes.bounds[1:][hashes.lengths() > 0] - 1] = 0
    terms = np.column_stack([words, hash_tuples(words, next_words), stems])
    return Ragged(terms.ravel(), terms.shape[1] * hashes.bounds)


def get_feature_indices(texts: pa.Array | list[str], vocabulary: np.ndarray) -> Ragged:
    """Return the sorted indices of each text's active features."""
    term_hashes = hash_terms(texts)
    term_indices = (
        pc.index_in(term_hashes.values, value_set=pa.array(vocabulary))
        .fill_null(-1)
        .to_numpy()
    )
    matches = np.flatnonzero(term_indices >= 0)
    packed_keys = np.sort(
        (term_hashes.bounds.searchsorted(matches, "right") - 1) << 32
        | 2 * term_indices[matches]
    )
    packed_keys += np.diff(packed_keys, prepend=-1) == 0
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    return Ragged(
        packed_keys.astype(np.int32),
        packed_keys.searchsorted(np.arange(len(texts) + 1) << 32),
    )


def sum_feature_weights(features: Ragged, weights: np.ndarray) -> np.ndarray:
    """Return the sum of the feature weights for each row of ``features``."""
    return np.bincount(
        features.owners(), weights[features.values], len(features.bounds) - 1
    )
