"""Batched Smith-Waterman alignment of word sequences."""

from typing import NamedTuple

import numpy as np

from rollcall.llm.batches import Ragged

# Per-word match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 2
# Each DP cell packs its alignment's start offset into this many low bits, with the score above them.
_START_BITS = 12


class Alignments(NamedTuple):
    """Each pair's best score and the aligned span of passage words, ``[start, stop)``.

    ``longest_run`` is the length of the longest contiguous word sequence common to both.
    """

    score: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    longest_run: np.ndarray


def align(items: Ragged, passages: Ragged) -> Alignments:
    """Return each item's best local alignment with its passage, which must be under 4,096 words."""
    item_words, item_mask = _pad_sequences(items)
    passage_words, passage_mask = _pad_sequences(passages)
    if len(passage_words) >> _START_BITS:
        raise ValueError("a passage is too long to be aligned")
    match, mismatch, gap = (np.int32(n << _START_BITS) for n in (MATCH, MISMATCH, GAP))
    start_offsets = np.arange(len(passage_words) + 1, dtype=np.int32)[:, None]
    gap_costs = start_offsets * gap
    row = np.repeat(start_offsets, len(items.lengths()), axis=1)
    best_cells = row.copy()
    run_lengths, max_run_lengths = np.zeros((2, *row.shape), np.int16)
    for word, is_valid in zip(item_words, item_mask):
        is_match = (passage_words == word) & passage_mask & is_valid
        diagonal = row[:-1] + (is_match * (match + mismatch) - mismatch)
        row = np.maximum(row - gap, start_offsets)
        np.maximum(row[1:], diagonal, out=row[1:])
        # With a linear gap penalty, skipping passage words reduces to a running maximum along the row.
        row = np.maximum.accumulate(row + gap_costs, axis=0) - gap_costs
        np.maximum(best_cells, row, out=best_cells)
        run_lengths[1:] = (run_lengths[:-1] + 1) * is_match
        np.maximum(max_run_lengths, run_lengths, out=max_run_lengths)

    stop = (best_cells >> _START_BITS).argmax(axis=0)
    end_cells = best_cells[stop, np.arange(len(stop))].astype(np.int64)
    score, start = np.divmod(end_cells, 1 << _START_BITS)
    return Alignments(score, start, stop, max_run_lengths.max(axis=0).astype(np.int64))


def _pad_sequences(sequences: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-padded matrix with one sequence per column, and a mask of its valid cells."""
    lengths = sequences.lengths()
    mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    padded = np.zeros(mask.shape, sequences.values.dtype)
    padded[mask] = sequences.values
    return np.ascontiguousarray(padded.T), np.ascontiguousarray(mask.T)
