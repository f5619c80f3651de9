"""Count tokens under a unigram vocabulary without materialising them.

An Aho-Corasick automaton finds every vocabulary piece in a text in a single pass. The Viterbi
recursion over those matches stores the best score and its piece count at each position,
so no backtracking is needed.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from tallymill.llm.texts import prepare_arrow_batches, sanitize_text
from tallymill.llm.vocabularies import read_vocabulary

# Unigram tokenizer conventions: the space symbol, and how far below the minimum an unknown character scores.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0

# Per-task cache limits: the maximum number of words, and the maximum word length in characters.
_REMEMBERED_WORDS, _REMEMBERED_CHARS = 1 << 19, 64


def mark_spaces(text: str) -> str:
    """Replace spaces with ``SPACE_MARKER`` and prepend one to non-empty text."""
    return SPACE_MARKER + text.replace(" ", SPACE_MARKER) if text else ""


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece scores and text normalisation for a unigram tokenizer."""

    scores: Mapping[str, float]
    # Whether unknown characters are split into UTF-8 bytes. Otherwise consecutive ones count as one token.
    byte_fallback: bool = False
    normalize: Callable[[str], str] = mark_spaces

    @classmethod
    def from_sentencepiece(
        cls, name: str, folder: str | None = None
    ) -> "UnigramVocabulary":
        """Load the non-reserved pieces, their scores and the normaliser from a SentencePiece model file.

        Scores are treated as unigram scores regardless of how the model was trained.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary(name, folder))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = range(model.get_piece_size())
        regular_ids = (
            piece_id
            for piece_id in piece_ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        return cls(
            scores={
                model.id_to_piece(piece_id): model.get_score(piece_id)
                for piece_id in regular_ids
            },
            byte_fallback=any(map(model.is_byte, piece_ids)),
            normalize=lambda text: model.normalize(text),
        )


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens``, the number of pieces in the highest-scoring segmentation of each full text.

    Scores are summed in double precision. Ties at a position go to the path with the longest
    final piece, as in the unigram models of SentencePiece and ``tokenizers``.
    Null or empty text has 0 tokens. Rows are counted independently, including duplicates. An existing
    ``n_tokens`` column is overwritten and all other columns are preserved. No shuffle is required.
    """

    @arrow_udf("long")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(vocabulary)
        for texts in batches:
            yield pa.array(map(counter.count, texts.to_pylist()), pa.int64())
        counter.forget()

    return prepare_arrow_batches(docs).withColumn(
        "n_tokens", token_count(sanitize_text())
    )


class PieceCounter:
    """Per-task token counter that caches the counts of recently seen words."""

    def __init__(self, vocabulary: UnigramVocabulary):
        if not vocabulary.scores:
            raise ValueError("The vocabulary has no pieces")
        self._vocabulary = vocabulary
        self._characters = {piece for piece in vocabulary.scores if len(piece) == 1}
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()

        # If no piece spans a word and the following space, every segmentation splits at that boundary.
        crosses_words = re.compile(f"[^{SPACE_MARKER}]{SPACE_MARKER}").search
        can_split_words = SPACE_MARKER in self._characters and not any(
            map(crosses_words, vocabulary.scores)
        )
        self._segments = re.compile(
            f"{SPACE_MARKER}*[^{SPACE_MARKER}]+|{SPACE_MARKER}+"
            if can_split_words
            else "(?s).+"
        ).findall
        self._counts = _CountCache(self._viterbi)

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""
        return sum(
            map(
                self._counts.__getitem__,
                self._segments(self._vocabulary.normalize(text)),
            )
        )

    def forget(self) -> None:
        """Clear the cache so that a reused worker does not retain it across tasks."""
        self._counts.clear()

    def _viterbi(self, segment: str) -> int:
        # One entry per end position. The extra entry at index -1 represents the empty prefix.
        best_scores = [-math.inf] * len(segment) + [0.0]
        piece_counts = [0] * len(best_scores)
        unknown_ends = set()
        for end, (length, score, is_unknown) in self._matches(segment):
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end] = score
                piece_counts[end] = piece_counts[end - length] + 1
                if is_unknown and self._vocabulary.byte_fallback:
                    piece_counts[end] += len(segment[end].encode()) - 1
                elif is_unknown:
                    piece_counts[end] -= end - 1 in unknown_ends
                    unknown_ends.add(end)
        return piece_counts[-2]

    def _matches(self, segment: str):
        """Return piece matches and unknown characters, ordered by end position and then longest first."""
        matches = self._automaton.iter(segment)
        if self._characters.issuperset(segment):
            return matches
        unknown_piece = (1, self._unknown_score, True)
        unknown_matches = [
            (pos, unknown_piece)
            for pos, char in enumerate(segment)
            if char not in self._characters
        ]
        return sorted([*matches, *unknown_matches], key=lambda match: match[0])


class _CountCache(dict):
    """Bounded cache of token counts, computed on first access."""

    def __init__(self, count: Callable[[str], int]):
        super().__init__()
        self._count = count

    def __missing__(self, segment: str) -> int:
        count = self._count(segment)
        if len(self) >= _REMEMBERED_WORDS:
            self.clear()
        if len(segment) <= _REMEMBERED_CHARS:
            self[segment] = count
        return count
