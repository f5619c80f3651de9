"""A minimal acyclic finite-state transducer (FST) that maps byte strings to token ids, stored in a flat array.

Words share prefixes as in a trie. Each id is emitted on the earliest arc that determines it, and
equivalent states are then merged so that words also share suffixes.
"""

import itertools
import os.path
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tallymill.llm.kernels.lists import to_list_array, lengths_to_offsets, concat_ranges
from tallymill.llm.kernels.words import string_bytes

# End-of-word arc label. All other labels are byte values.
_END_LABEL = 256
_NUM_LABELS = _END_LABEL + 1


def compile_transducer(entries: Mapping[bytes, Sequence[int]]) -> np.ndarray:
    """Compile entries into a ``Transducer`` array: start state, arc count, keys, targets, offsets and outputs."""
    states: dict[tuple, int] = {(): 0}

    def build_state(
        words: list[tuple[tuple, tuple]], depth: int, num_emitted: int
    ) -> int:
        arcs = []
        for label, group in itertools.groupby(words, lambda word: word[0][depth]):
            group = list(group)
            output_prefix = os.path.commonprefix([ids for _, ids in group])
            target = (
                0
                if label == _END_LABEL
                else build_state(group, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[num_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    start = build_state(
        sorted(((*word, _END_LABEL), tuple(ids)) for word, ids in entries.items()), 0, 0
    )
    keys = [
        state * _NUM_LABELS + label
        for state, arcs in enumerate(states)
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [output for arcs in states for _, _, output in arcs]
    offsets = lengths_to_offsets([len(output) for output in outputs]).tolist()
    return np.array(
        [start, len(keys), *keys, *targets, *offsets, *itertools.chain(*outputs)],
        np.int64,
    )


class Transducer:
    """Looks up words in a compiled array without copying it, so the array can be memory-mapped."""

    def __init__(self, compiled: np.ndarray):
        self._start, arc_count = compiled[:2]
        sections = np.split(compiled[2:], [arc_count, 2 * arc_count, 3 * arc_count + 1])
        self._keys, self._targets, self._offsets, self._ids = sections

    @property
    def state_count(self) -> int:
        """The number of states. The start state has the highest index."""
        return int(self._start) + 1

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of known words and each word's token ids (empty if unknown), in one vectorized traversal."""
        data, lengths = string_bytes(words)
        labels = np.insert(
            data.astype(np.int16), lengths_to_offsets(lengths)[1:], _END_LABEL
        )
        word_starts = lengths_to_offsets(lengths + 1)[:-1]
        is_known = np.zeros(len(words), bool)
        rows = np.arange(len(words) if len(self._keys) else 0)
        states = np.full(len(rows), self._start)
        emissions = [np.empty((2, 0), np.int64)]
        for depth in itertools.takewhile(lambda _: len(rows), itertools.count()):
            current_labels = labels[word_starts[rows] + depth]
            lookup_keys = states * _NUM_LABELS + current_labels
            arcs = np.minimum(
                np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
            )
            found = self._keys[arcs] == lookup_keys
            emissions.append(
                np.stack((rows, arcs))[
                    :, found & (self._offsets[arcs + 1] > self._offsets[arcs])
                ]
            )
            is_known[rows[found & (current_labels == _END_LABEL)]] = True
            is_active = found & (current_labels != _END_LABEL)
            rows, states = rows[is_active], self._targets[arcs[is_active]]

        emissions = np.hstack(emissions)
        emissions = emissions[:, is_known[emissions[0]]]
        rows, arcs = emissions[:, np.argsort(emissions[0], kind="stable")]
        output_lengths = self._offsets[arcs + 1] - self._offsets[arcs]
        ids = self._ids[concat_ranges(self._offsets[arcs], output_lengths)].astype(
            np.int32
        )
        return is_known, to_list_array(
            ids, np.bincount(rows, output_lengths, len(words)).astype(np.int64)
        )
