"""Tests for byte-pair encoding and decoding, using the tokenizers library as the reference."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import SparkFiles
from tokenizers import Tokenizer

from tallymill.llm.bpe import build_lexicon, decode, encode, encode_batch
from tallymill.llm.kernels.transducer import Transducer, compile_transducer
from tallymill.llm.queries import WORD_TOKENIZER, bpe_round_trip, with_round_trip
from tallymill.llm.vocabularies import read_vocabulary
from tallymill.llm.word_tokenizer import WordTokenizer
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.samples import make_df
from tests.support import assert_same_rows, collect_rows, get_sample_tables_path


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_vocabulary(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(WORD_TOKENIZER)


def encode_and_decode(reference_tokenizer, text):
    token_ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return token_ids, reference_tokenizer.decode(token_ids, skip_special_tokens=False)


def encode_without_lexicon(tokenizer, texts):
    special_tokens = {
        token.encode(): [token_id] for token, token_id in tokenizer.special_ids.items()
    }
    return encode_batch(
        pa.array(texts, pa.string()),
        tokenizer,
        Transducer(compile_transducer(special_tokens)),
    ).to_pylist()


def test_round_trip_matches_reference_on_sample_documents(spark, library):
    expected = []
    for row in load_sample_rows("documents", "sf0.001"):
        token_ids, text = encode_and_decode(library, row["text"])
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (np.array(token_ids, "<u4"), text.encode())
        )
        expected.append((row["doc_id"], len(token_ids), *digests))
    assert_same_rows(bpe_round_trip(spark, get_sample_tables_path("sf0.001")), expected)


def test_round_trip_handles_edge_cases(spark, library):
    result_df = with_round_trip(
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_docs()))
    )
    expected = [
        (doc_id, *encode_and_decode(library, text))
        for doc_id, text in make_edge_case_docs()
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_conflicting_columns_unchanged(result_df)


def test_handles_empty_input(spark):
    assert with_round_trip(make_corpus_df(spark, [])).isEmpty()


def test_lexicon_keeps_most_frequent_words_and_encodes_unseen_text(
    spark, tokenizer, library
):
    lexicon = build_lexicon(
        make_corpus_df(spark, [(1, "Zorp zorp ZORP blix blix quen quen once")]),
        tokenizer,
        most_words=2,
    )
    is_known, _ = Transducer(np.load(SparkFiles.get(lexicon.file_name))).look_up(
        pa.array(["zorp", "blix", "once"])
    )
    assert is_known.tolist() == [True, False, False]
    encoded_df = encode(make_corpus_df(spark, [(1, "zorp zorps")]), lexicon)
    assert (
        encoded_df.first()["token_ids"] == encode_and_decode(library, "zorp zorps")[0]
    )


def test_decode_skips_nulls_and_unknown_ids(spark, tokenizer, library):
    tokens_df = make_df(
        spark,
        [(None,), ([],), ([320, None, 10**6, -1, 49407],)],
        "token_ids array<int>",
    )
    expected = library.decode([320, 49407], skip_special_tokens=False)
    assert collect_rows(decode(tokens_df, tokenizer).select("decoded")) == [
        ("",),
        ("",),
        (expected,),
    ]


def test_encoding_matches_reference_within_and_beyond_python_split_range(
    tokenizer, library
):
    texts = [
        f"{character} A{character}'s{character}1{character}."
        for character in map(chr, range(0x500))
    ]
    assert encode_without_lexicon(tokenizer, texts) == [
        encode_and_decode(library, text)[0] for text in texts
    ]


@settings(database=None, deadline=None, max_examples=100)
@given(
    st.lists(
        st.text() | st.text("aeinst!", min_size=90, max_size=130),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_reference_on_arbitrary_text(tokenizer, library, texts):
    assert encode_without_lexicon(tokenizer, texts) == [
        encode_and_decode(library, text)[0] for text in texts
    ]


@settings(database=None, deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=3)
    ),
    st.text("abé"),
)
def test_transducer_lookup_matches_compiled_entries(entries, extra_word):
    transducer = Transducer(
        compile_transducer(
            {word.encode(): token_ids for word, token_ids in entries.items()}
        )
    )
    lookup_words = [*entries, extra_word]
    is_known, token_ids = transducer.look_up(pa.array(lookup_words))
    assert list(zip(is_known, token_ids.to_pylist())) == [
        (word in entries, entries.get(word, [])) for word in lookup_words
    ]


def test_transducer_shares_suffix_states_across_different_token_ids():
    entries = {
        prefix + b"alking": [token_id, 7]
        for token_id, prefix in enumerate([b"w", b"t", b"b"])
    }
    assert Transducer(compile_transducer(entries)).state_count == len("walking") + 2


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="word ends"):
        WordTokenizer("byte_bpe_50k.json")
