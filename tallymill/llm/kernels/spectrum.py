"""Blended-spectrum presence kernel: text similarity based on shared character n-grams of length 1 to 4.

For two texts with hashed n-gram sets ``A`` and ``B``, the kernel is ``|A & B| / sqrt(|A| |B|)``.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymill.llm.kernels.lists import lengths_to_offsets, parent_indices, find_runs
from tallymill.llm.kernels.measures import CAPITAL, classify_code_points
from tallymill.llm.kernels.words import code_points

MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 18

# Odd 32-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Maximum rows and columns of the presence matrix to densify for a single matrix multiplication.
_BLOCK_TEXTS, _BLOCK_BUCKETS = 64, 1 << 13


class PresenceMatrix(NamedTuple):
    """A sparse binary matrix, stored as flattened n-gram bucket indices and a bucket count per text."""

    buckets: np.ndarray
    counts: np.ndarray


def build_ngram_presence(texts: pa.Array) -> PresenceMatrix:
    """Build the n-gram presence matrix of the full texts.

    Texts are lowercased and each run of non-letters is collapsed to one space. A text with no
    letters has no n-grams.
    """
    chars, lengths = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    is_letter = classify_code_points(chars) <= CAPITAL
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[lengths_to_offsets(lengths)[:-1]] = True
    is_letter, chars = (
        is_letter[keep_mask],
        np.where(is_letter, chars, np.uint32(ord(" ")))[keep_mask],
    )
    key_type = np.uint32 if len(texts) <= 1 << 32 - BUCKET_BITS else np.uint64
    text_ids = parent_indices(lengths)[keep_mask].astype(key_type) << BUCKET_BITS

    hashes = np.zeros(len(chars) + 1, np.uint32)
    keys = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(chars))):
        hashes = (hashes[:-1] ^ hashes[:-1] >> 15) + chars[offset:]
        hashes *= _HASH_MULTIPLIER
        is_ngram = text_ids[: len(hashes)] == text_ids[offset:] if offset else is_letter
        keys.append((text_ids[offset:] | hashes >> 32 - BUCKET_BITS)[is_ngram])
    keys = np.sort(np.concatenate(keys))
    text_ids, buckets = np.divmod(
        keys[find_runs(keys)[0]].astype(np.int64), 1 << BUCKET_BITS
    )
    return PresenceMatrix(buckets, np.bincount(text_ids, minlength=len(texts)))


def normalized_matmul(presence: PresenceMatrix, get_rows, width: int) -> np.ndarray:
    """Multiply the presence matrix, with L2-normalized rows, by a matrix with one row per bucket.

    ``get_rows`` returns the right-hand matrix's rows for the given buckets. The product is computed
    in dense blocks, each restricted to a few texts and the buckets present in them.
    """
    product = np.zeros((len(presence.counts), width))
    offsets = lengths_to_offsets(presence.counts)
    for row_start in range(0, len(product), _BLOCK_TEXTS):
        counts = presence.counts[row_start : row_start + _BLOCK_TEXTS]
        buckets = presence.buckets[
            offsets[row_start] : offsets[row_start + len(counts)]
        ]
        encoded = pa.array(buckets).dictionary_encode()
        block = np.zeros((len(counts), len(encoded.dictionary)), bool)
        block[parent_indices(counts), encoded.indices.to_numpy()] = True
        for col_start in range(0, block.shape[1], _BLOCK_BUCKETS):
            right = get_rows(
                encoded.dictionary.to_numpy()[col_start : col_start + _BLOCK_BUCKETS]
            )
            left = block[:, col_start : col_start + _BLOCK_BUCKETS].astype(right.dtype)
            product[row_start : row_start + len(counts)] += left @ right
    return product / np.sqrt(np.maximum(presence.counts, 1))[:, None]


class Landmarks:
    """N-grams of the landmark (reference) texts, packed as one bit per bucket and landmark."""

    def __init__(self, presence: PresenceMatrix):
        self.presence = presence
        self.count = len(presence.counts)
        text_ids = parent_indices(presence.counts)
        self._bits = np.zeros((1 << BUCKET_BITS, (self.count + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._bits,
            (presence.buckets, text_ids // 8),
            (128 >> text_ids % 8).astype(np.uint8),
        )

    def kernel(self, presence: PresenceMatrix) -> np.ndarray:
        """Compute the kernel matrix between the given texts and the landmarks."""

        def unpack_rows(buckets: np.ndarray) -> np.ndarray:
            return np.unpackbits(self._bits[buckets], axis=1, count=self.count).astype(
                np.float32
            )

        return normalized_matmul(presence, unpack_rows, self.count) / np.sqrt(
            self.presence.counts
        )

    def fold(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-bucket weights.

        A text's normalized presence vector times these weights equals its kernel row times ``coefficients``.
        """
        buckets, counts = self.presence
        scaled = coefficients / np.sqrt(counts)[:, None]
        return np.column_stack(
            [
                np.bincount(buckets, np.repeat(col, counts), 1 << BUCKET_BITS)
                for col in scaled.T
            ]
        )
