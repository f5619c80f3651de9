"""Apply BPE merges, lowest-ranked pair first, breaking ties by leftmost position."""

import heapq

import numpy as np
import pyarrow as pa

from tallymill.llm.kernels.lists import (
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    find_runs,
)
from tallymill.llm.kernels.words import string_bytes

# Words up to this many bytes are merged in a vectorised batch. That takes one pass per merge, so
# longer words are merged individually using a heap.
_SHORT_WORD_BYTES = 96


class BpeMerger:
    """Applies a tokenizer's merge rules to token IDs."""

    def __init__(
        self,
        byte_ids: list[int],
        last_byte_ids: list[int],
        rules: list[tuple[int, int, int]],
    ):
        """Initialise from each byte's non-final and word-final IDs, and (left, right, merged) rules in rank order."""
        self._byte_ids = np.array(byte_ids)
        self._last_byte_ids = np.array(last_byte_ids)
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        self._never = len(rules)
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.argsort(pairs)
        self._pairs = pairs[self._ranks]

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token IDs. Words must be non-empty."""
        data, lengths = string_bytes(words)
        offsets = lengths_to_offsets(lengths)
        word_indices = parent_indices(lengths)
        ids = self._byte_ids[data]
        ids[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]

        is_short = lengths <= _SHORT_WORD_BYTES
        results = self._merge_together(
            word_indices[is_short[word_indices]], ids[is_short[word_indices]]
        )
        if not is_short.all():
            ranks = dict(zip(self._pairs.tolist(), self._ranks.tolist()))
            for word_index in np.flatnonzero(~is_short):
                merged = self._merge_alone(
                    ids[offsets[word_index] : offsets[word_index + 1]].tolist(), ranks
                )
                results.append(np.array([[word_index] * len(merged), merged]))
        word_indices, ids = np.hstack(results)
        ordered_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids, np.bincount(word_indices, minlength=len(words))
        )

    def _merge_together(
        self, word_indices: np.ndarray, ids: np.ndarray
    ) -> list[np.ndarray]:
        """Apply one merge per word per pass. Return stacked (word indices, token IDs) arrays in completion order."""
        results = [np.empty((2, 0), np.int64)]
        ranks = self._ranks_at(np.arange(len(ids)), word_indices, ids)
        while len(ids):
            starts, lengths = find_runs(word_indices)
            min_ranks, positions = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts), 1 << 32
            )
            can_merge = min_ranks < self._never
            keep_mask = np.repeat(can_merge, lengths)
            results.append(np.stack((word_indices[~keep_mask], ids[~keep_mask])))
            ids[positions[can_merge]] = self._merged[min_ranks[can_merge]]
            keep_mask[positions[can_merge] + 1] = False
            new_positions = np.cumsum(keep_mask)[positions[can_merge]] - 1
            word_indices = word_indices[keep_mask]
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            changed_positions = np.concatenate(
                (np.maximum(new_positions - 1, 0), new_positions)
            )
            ranks[changed_positions] = self._ranks_at(
                changed_positions, word_indices, ids
            )
        return results

    def _ranks_at(
        self, positions: np.ndarray, word_indices: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        next_positions = np.minimum(positions + 1, len(ids) - 1)
        pairs = ids[positions] << 32 | ids[next_positions]
        pair_indices = np.searchsorted(self._pairs, pairs)
        has_rule = (
            (self._pairs[pair_indices] == pairs)
            & (word_indices[positions] == word_indices[next_positions])
            & (next_positions > positions)
        )
        return np.where(has_rule, self._ranks[pair_indices], self._never)

    def _merge_alone(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        # Doubly linked list. An ID of -1 marks removed tokens and the sentinel shared by both ends.
        ids.append(-1)
        prev_pos = list(range(-1, len(ids) - 1))
        next_pos = [*range(1, len(ids)), -1]

        def get_rank(pos: int) -> int:
            return ranks.get(ids[pos] << 32 | ids[next_pos[pos]], self._never)

        heap = sorted((get_rank(pos), pos) for pos in range(len(ids)))
        while heap[0][0] < self._never:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                ids[pos], ids[next_pos[pos]] = int(self._merged[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [token_id for token_id in ids if token_id >= 0]
