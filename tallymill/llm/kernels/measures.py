"""Text statistics: character, word, sentence, line and repetition counts."""

import unicodedata

import numpy as np
import pyarrow as pa

from tallymill.llm.kernels.lists import list_sums, lengths_to_offsets, find_runs
from tallymill.llm.kernels.words import SpanHasher, WordBatch, code_points, mix64

# Characters that are rare in prose and common in markup, and those that end a sentence.
SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".?!…。？！؟।"
# Character classes.
SMALL, CAPITAL, DIGIT, SYMBOL, SENTENCE_END, OTHER = range(6)

SHORT_WORD_CHARS = 3
REPEAT_WORDS = 3

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_sentences",
    "n_short_words",
    "n_distinct_words",
)


def measure(texts: pa.Array) -> pa.Array:
    """Compute a struct of the ``MEASURES`` for each text."""
    words = WordBatch(texts)
    vocabulary, word_ids = words.distinct()
    codepoints, lengths = code_points(vocabulary)
    classes = classify_code_points(codepoints)
    offsets = lengths_to_offsets(lengths)
    letter_counts = list_sums(classes <= CAPITAL, offsets)
    word_stats = {
        "word_chars": lengths,
        "n_symbols": list_sums(classes == SYMBOL, offsets),
        "n_letters": letter_counts,
        "n_capitals": list_sums(classes == CAPITAL, offsets),
        "n_sentences": classes[offsets[1:] - 1] == SENTENCE_END,
        "n_short_words": (letter_counts == lengths) & (lengths <= SHORT_WORD_CHARS),
    }
    counts = {
        name: list_sums(values[word_ids], words.offsets)
        for name, values in word_stats.items()
    }
    counts["n_words"] = words.counts
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(texts)
    counts["n_repeat_words"] = list_sums(
        _repeated_window_mask(words, word_ids), words.offsets
    )
    text_word_keys = np.sort(words.owners << 32 | word_ids)
    counts["n_distinct_words"] = np.bincount(
        text_word_keys[find_runs(text_word_keys)[0]] >> 32, minlength=len(texts)
    )
    return pa.StructArray.from_arrays([counts[name] for name in MEASURES], MEASURES)


def classify_code_points(codepoints: np.ndarray) -> np.ndarray:
    """Return the character class of each code point. Combining marks and uncased letters count as lowercase."""
    distinct_codepoints = np.flatnonzero(np.bincount(codepoints))
    lookup_table = np.zeros(distinct_codepoints.max(initial=0) + 1, np.uint8)
    lookup_table[distinct_codepoints] = [
        _classify_character(chr(codepoint)) for codepoint in distinct_codepoints
    ]
    return lookup_table[codepoints]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return CAPITAL if category in ("Lu", "Lt") else SMALL
    if category[0] == "N":
        return DIGIT
    return (
        SYMBOL
        if character in SYMBOLS
        else SENTENCE_END if character in SENTENCE_TERMINATORS else OTHER
    )


def _count_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    counts = []
    for text in texts.cast(pa.binary()).to_pylist():
        lines = [line for line in text.split(b"\n") if line.strip()]
        counts.append((len(lines), len(lines) - len(set(lines))))
    return np.array(counts, np.int64).reshape(-1, 2).T


def _repeated_window_mask(words: WordBatch, word_ids: np.ndarray) -> np.ndarray:
    starts = words.window_starts(REPEAT_WORDS)
    hasher = SpanHasher(mix64(word_ids + 1))
    window_hashes = hasher(starts, starts + REPEAT_WORDS) + mix64(words.owners[starts])
    order = np.argsort(window_hashes)
    duplicate_indices = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate((duplicate_indices, duplicate_indices + 1))]
    ]
    mask = np.zeros(len(word_ids), bool)
    mask[repeated_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return mask
