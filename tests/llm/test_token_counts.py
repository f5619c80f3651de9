"""Tests for token counting, using the Hugging Face and SentencePiece unigram models as references."""

import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tallymill.llm.queries import PIECE_VOCABULARY, token_counts
from tallymill.llm.token_counts import (
    SPACE_MARKER,
    PieceCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, get_sample_tables_path


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(PIECE_VOCABULARY)


def make_reference_tokenizer(vocabulary):
    reserved_tokens = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256) if vocabulary.byte_fallback),
    ]
    max_score = max(vocabulary.scores.values())
    model = Unigram(
        [
            *((piece, max_score) for piece in reserved_tokens),
            *vocabulary.scores.items(),
        ],
        0,
        vocabulary.byte_fallback,
    )
    return lambda text: model.tokenize(vocabulary.normalize(text or ""))


def test_sample_document_counts_match_reference(spark, vocabulary):
    tokenize = make_reference_tokenizer(vocabulary)
    expected = [
        (row["doc_id"], len(tokenize(row["text"])))
        for row in load_sample_rows("documents", "sf0.001")
    ]
    assert_same_rows(token_counts(spark, get_sample_tables_path("sf0.001")), expected)


def test_counts_edge_case_documents_per_row_without_shuffle(spark, vocabulary):
    counts_df = count_tokens(
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_docs())),
        vocabulary,
    )
    tokenize = make_reference_tokenizer(vocabulary)
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, len(tokenize(text))) for doc_id, text in make_edge_case_docs()],
    )
    assert_conflicting_columns_unchanged(counts_df)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert count_tokens(make_corpus_df(spark, []), vocabulary).isEmpty()


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.dictionaries(
        st.text(f"abé{SPACE_MARKER}", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("abé? ", max_size=20),
    st.booleans(),
)
def test_counts_match_reference_with_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    vocabulary = UnigramVocabulary(scores, byte_fallback)
    assert PieceCounter(vocabulary).count(text) == len(
        make_reference_tokenizer(vocabulary)(text)
    )


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert PieceCounter(UnigramVocabulary(scores, normalize=str)).count("abcd") == 3


def serialize_unigram_model(scores):
    """Serialize a SentencePiece model as protobuf: each piece with its score and type, then two empty specs."""

    def encode_piece(piece, score, piece_type=1):
        fields = (
            bytes([10, len(piece.encode())])
            + piece.encode()
            + struct.pack("<BfBB", 21, score, 24, piece_type)
        )
        return bytes([10, len(fields)]) + fields

    return b"".join(
        [
            encode_piece("<unk>", 0, piece_type=2),
            *map(encode_piece, scores, scores.values()),
            b"\x12\x00\x1a\x00",
        ]
    )


def test_counts_match_sentencepiece_on_synthetic_model_with_ties(tmp_path):
    rng = random.Random(3)
    pieces = [
        SPACE_MARKER,
        *"abc",
        *(
            rng.choice(["", SPACE_MARKER]) + "".join(rng.choices("abc", k=n % 3 + 2))
            for n in range(40)
        ),
    ]
    model_proto = serialize_unigram_model(
        {piece: -rng.randint(1, 3) - len(piece) // 2 for piece in pieces}
    )
    (tmp_path / "tiny.model").write_bytes(model_proto)
    counter = PieceCounter(
        UnigramVocabulary.from_sentencepiece("tiny.model", str(tmp_path))
    )
    texts = [
        "".join(rng.choices("aaabbbccc ?", k=length % 60)) for length in range(3_000)
    ]
    assert list(map(counter.count, texts)) == list(
        map(len, SentencePieceProcessor(model_proto=model_proto).encode(texts))
    )
