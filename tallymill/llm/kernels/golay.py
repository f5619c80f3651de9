"""Blocking keys for 64-bit fingerprints. Any pair within a small Hamming distance shares at least one.

The binary Golay code is perfect: every 23-bit word lies within three bits of exactly one of its
4,096 codewords. Decoding a word and its 23 neighbours gives one or six *nearby* codewords. Two
words at most two bits apart share a neighbour, and therefore a nearby codeword.

Each fingerprint is split into three segments. If two fingerprints differ in at most four bits,
either one segment matches exactly or every segment has one or two bit errors. The segments
themselves are the keys for the first case. For the second, the keys are all combinations of the
nearby codewords of two segments.

This gives about twenty million keys. With billions of fingerprints, each bucket holds thousands,
so it is subdivided within its task by the nearby codewords of the segments not used in its key.
"""

import itertools

import numpy as np

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, and the code parameters.
GENERATOR_POLYNOMIAL = 0b110001110101
WORD_BITS, CHECK_BITS, INDEX_BITS = 23, 11, 12
MAX_NEARBY_CODEWORDS = 6

# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 23), (23, 21), (44, 20))
# Segment pairs whose codewords are combined, keyed by maximum Hamming distance. At distance five,
# one segment may have three bit errors, so each segment is omitted from one pair.
SEGMENT_PAIRS = {
    0: [],
    1: [],
    2: [],
    3: [(0, 1)],
    4: [(0, 1)],
    5: [(0, 1), (0, 2), (1, 2)],
}


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + CHECK_BITS)) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def build_correction_table() -> np.ndarray:
    """Build a lookup table from each syndrome to the XOR masks that give its nearby codewords, padded with -1."""
    bits = [1 << position for position in range(WORD_BITS)]
    errors = np.array(
        [
            sum(subset)
            for weight in range(4)
            for subset in itertools.combinations(bits, weight)
        ]
    )
    errors_by_syndrome = errors[np.argsort(compute_syndromes(errors))]
    flips = np.array([0, *bits])
    patterns = (
        flips
        ^ errors_by_syndrome[np.arange(len(errors))[:, None] ^ compute_syndromes(flips)]
    )
    distinct_patterns = (sorted(set(row)) for row in patterns.tolist())
    return np.array(
        [row + [-1] * (MAX_NEARBY_CODEWORDS - len(row)) for row in distinct_patterns]
    )


def find_nearby_codewords(words: np.ndarray, corrections: np.ndarray) -> np.ndarray:
    """Return one row of nearby codeword indices per word, padded with -1."""
    patterns = corrections[compute_syndromes(words)]
    return np.where(patterns >= 0, (words[:, None] ^ patterns) >> CHECK_BITS, -1)


def compute_blocking_keys(
    fingerprints: np.ndarray, max_distance: int, corrections: np.ndarray
) -> np.ndarray:
    """Return one row of keys per fingerprint, padded with -1. A key's high bits identify its source segments."""
    segments = _segments(fingerprints)
    key_groups = [segment[:, None] for segment in segments]
    for pair in SEGMENT_PAIRS[max_distance]:
        high, low = (
            find_nearby_codewords(segments[index], corrections) for index in pair
        )
        key_groups.append(
            (high[:, :, None] << INDEX_BITS | low[:, None, :]).reshape(
                -1, MAX_NEARBY_CODEWORDS**2
            )
        )
    tagged_keys = (
        np.where(keys >= 0, tag << 2 * INDEX_BITS | keys, -1)
        for tag, keys in enumerate(key_groups)
    )
    return np.hstack(list(tagged_keys))


def refine_blocking_keys(
    key: int, fingerprints: np.ndarray, max_distance: int, corrections: np.ndarray
) -> np.ndarray:
    """Return subkeys for fingerprints that share ``key``. Pairs that rely on ``key`` also share a subkey."""
    tag = key >> 2 * INDEX_BITS
    segments = _segments(fingerprints)
    used = [(0,), (1,), (2,), *SEGMENT_PAIRS[max_distance]][tag]
    if len(used) == 2 and max_distance > 4:
        # The third segment may have three bit errors, which its codewords do not cover.
        return np.zeros((len(fingerprints), 1), np.int64)
    unused = (index for index in range(len(segments)) if index not in used)
    return np.hstack(
        [
            find_nearby_codewords(segments[index], corrections) | index << INDEX_BITS
            for index in unused
        ]
    )


def _segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [(fingerprints >> offset) & ((1 << width) - 1) for offset, width in SEGMENTS]
