"""Seed-and-extend text matching, with anchors selected by winnowing.

Each sliding window selects as its anchor the n-gram of ``anchor_words`` words with the minimum hash,
taking the leftmost on a tie. Identical windows therefore select identical anchors. Windows that
share an anchor are consecutive, and the span they cover is the anchor's *context*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.kernels.lists import to_list_array, find_runs
from tallymill.llm.kernels.words import SpanHasher, WordBatch, mix64

_POSITION_MASK = np.uint64((1 << 32) - 1)


class Seeds(NamedTuple):
    """One entry per distinct context in each text. Positions are word offsets within the text."""

    owners: np.ndarray
    anchors: np.ndarray
    # Start position of the context's first occurrence, and of all its occurrences.
    first_starts: np.ndarray
    starts: pa.ListArray
    lengths: np.ndarray
    # Word offset of the anchor within the context.
    leads: np.ndarray


def winnow(words: WordBatch, window_words: int, anchor_words: int) -> Seeds:
    """Return the seeds of a batch in text order. Repeated contexts are deduplicated within each text."""
    hash_spans = SpanHasher(words.hashes())
    positions = np.arange(max(len(words.values) - anchor_words + 1, 0))
    hashes = hash_spans(positions, positions + anchor_words)
    sort_keys = hashes & ~_POSITION_MASK | positions.astype(np.uint64)
    window_starts = words.window_starts(window_words)
    window_anchors = (
        _sliding_minimum(sort_keys, window_words - anchor_words + 1)[window_starts]
        & _POSITION_MASK
    )

    first_windows, window_counts = find_runs(window_anchors)
    anchor_positions = window_anchors[first_windows].astype(np.int64)
    starts = window_starts[first_windows]
    lengths = window_counts + window_words - 1
    text_indices = words.owners[starts]
    context_hashes = hash_spans(starts, starts + lengths) + mix64(text_indices)
    _, first_indices, context_ids = np.unique(
        context_hashes, return_index=True, return_inverse=True
    )
    order = np.argsort(first_indices[context_ids], kind="stable")
    run_starts, occurrences = find_runs(context_ids[order])
    unique_indices = order[run_starts]
    local_starts = (starts - words.offsets[text_indices]).astype(np.int32)
    return Seeds(
        owners=text_indices[unique_indices],
        anchors=hashes[anchor_positions[unique_indices]].view(np.int64),
        first_starts=local_starts[unique_indices],
        starts=to_list_array(local_starts[order], occurrences),
        lengths=lengths[unique_indices].astype(np.int32),
        leads=(anchor_positions - starts)[unique_indices].astype(np.int32),
    )


def extend_matches(
    contexts: pa.Array,
    anchor_offsets: np.ndarray,
    sources: pa.Array,
    source_anchor_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Align each context with its source at the anchor and return the matching word range in the context."""
    words = WordBatch(pa.concat_arrays([contexts, sources]))
    _, word_ids = words.distinct()
    starts = words.offsets[:-1].reshape(2, -1)
    ends = words.offsets[1:].reshape(2, -1)
    anchor_positions = starts + np.stack((anchor_offsets, source_anchor_offsets))

    def count_matching_words(
        origins: np.ndarray, direction: int, max_lengths: np.ndarray
    ) -> np.ndarray:
        match_lengths = np.zeros(len(max_lengths), np.int64)
        active_rows = np.flatnonzero(max_lengths > 0)
        while len(active_rows):
            context_words, source_words = word_ids[
                origins[:, active_rows] + direction * match_lengths[active_rows]
            ]
            active_rows = active_rows[context_words == source_words]
            match_lengths[active_rows] += 1
            active_rows = active_rows[
                match_lengths[active_rows] < max_lengths[active_rows]
            ]
        return match_lengths

    left_lengths = count_matching_words(
        anchor_positions - 1, -1, (anchor_positions - starts).min(axis=0)
    )
    right_lengths = count_matching_words(
        anchor_positions, 1, (ends - anchor_positions).min(axis=0)
    )
    return anchor_offsets - left_lengths, anchor_offsets + right_lengths


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
