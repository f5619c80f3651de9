"""Whitespace tokenization and word-sequence hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallymill.llm.kernels.lists import (
    to_list_array,
    list_lengths,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Odd 64-bit multipliers: the golden ratio constant and the two SplitMix64 finalizer constants.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class WordBatch:
    """The words of a batch of texts, flattened into one array in text order.

    Words are split on ASCII whitespace. A null text has no words.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = pc.not_equal(tokens.flatten(), "")
        self.values = tokens.flatten().filter(is_word)
        self.counts = list_sums(
            is_word.to_numpy(zero_copy_only=False),
            lengths_to_offsets(list_lengths(tokens)),
        )
        self.offsets = lengths_to_offsets(self.counts)
        self.owners = parent_indices(self.counts)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = self.values.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary, word_ids = self.distinct()
        return hash_strings(vocabulary)[word_ids]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def phrases(self, starts: np.ndarray, ends: np.ndarray, chunk_size: int = 1 << 16):
        """Yield the words of each ``[start, end)`` span as space-separated UTF-8 bytes."""
        joined = (
            pc.binary_join(to_list_array(self.values, [len(self.values)]), " ")
            .cast(pa.binary())[0]
            .as_py()
        )
        offsets = lengths_to_offsets(pc.binary_length(self.values).to_numpy() + 1)
        for i in range(0, len(starts), chunk_size):
            byte_starts = offsets[starts[i : i + chunk_size]]
            byte_ends = offsets[ends[i : i + chunk_size]] - 1
            yield from map(
                joined.__getitem__, map(slice, byte_starts.tolist(), byte_ends.tolist())
            )


class SpanHasher:
    """Computes a position-independent polynomial hash of any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes), _HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.concatenate(
            (np.zeros(1, np.uint64), (hashes * powers).cumsum())
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each string's byte length. The input must not contain nulls."""
    return (
        np.frombuffer(_concat_bytes(strings), np.uint8),
        pc.binary_length(strings).to_numpy(),
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each string's length. The input must not contain nulls."""
    utf32_bytes = _concat_bytes(strings).decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(strings).to_numpy()


def _concat_bytes(strings: pa.Array) -> bytes:
    return pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [len(strings)]), b""
    )[0].as_py()
