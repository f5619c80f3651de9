"""Tests for tokenization, word lists and text models. All articles are synthetic."""

import collections
import random

import pytest
import regex
from pyspark.sql.functions import col, concat, lit

from tallymill.functions.words import (
    BASIC_UPPERCASE,
    is_all_uppercase,
    starts_with_uppercase,
)
from tallymill.jobs import corpus
from tallymill.models import casing, expansions
from tallymill.operators.text import forms, lists, tokens, vocabulary
from tallymill.plans.names import predict_word_case
from tallymill.sources.corpus import read_article_table, read_corpus
from tallymill.sources.store import Store
from tests.samples import NEW_YEAR_MICROS, micros_to_datetime, documents, make_df
from tests.support import assert_same_rows, collect_rows, get_sample_tables_path

DUMP = (
    "u1\tOne\tThe cat (the) don't — the. well-known\tignored-fourth-field\n"
    "u2\tTwo\tкниги и др. Song Li. А. и т.п. U.S.\r\n"
    'u3\t"Three\tДр. Т.п. Иван — пр. и пр.\n'
    "u4\tNo text field\n\n\n"
)


@pytest.fixture
def dump(tmp_path):
    path = tmp_path / "dump.txt"
    path.write_bytes(DUMP.encode())
    return path


def reference_words(articles_df):
    texts = (text or "" for (text,) in collect_rows(articles_df.select("text")))
    raw_tokens = (token for text in texts for token in regex.split("[ \t-\r]", text))
    return [
        match[0]
        for token in raw_tokens
        if (match := regex.search(r"[\p{L}\p{N}\p{M}._-]+", token))
    ]


def test_each_dump_line_becomes_document_with_unique_id(spark, dump):
    articles = sorted(collect_rows(read_corpus(spark, dump)))
    assert len({doc_id for doc_id, *_ in articles}) == 6
    incomplete_rows = [
        ("u4", "No text field", None, 2),
        ("", None, None, 1),
        ("", None, None, 1),
    ]
    assert [article[1:] for article in articles[3:]] == incomplete_rows


def test_token_neighbours_skip_position_gaps(spark):
    neighbours_df = tokens.extract_token_neighbours(
        documents(spark, " (the) don't — etc.", "alone", None)
    )
    expected = [
        (1, None, "the", "don"),
        (2, "the", "don", "etc."),
        (4, "don", "etc.", None),
    ]
    expected += [(0, None, "alone", None)]
    assert_same_rows(neighbours_df, expected)


def test_report_matches_hand_computed_values(spark, dump):
    common_rows = [
        ("longest", "well-known", 10.0, None),
        ("top_latin", "the", 2.0, None),
    ]
    common_rows += [("mean_length", "", 71 / 21, None)]
    default_rows = [("short", "др.", 2.0, 2), ("dotted", "т.п.", 2.0, 2)]
    assert_same_rows(corpus.report(spark, dump), common_rows + default_rows)
    basic_rows = [("short", "пр.", 2.0, None)]
    basic_rows += [("short", word, 1.0, None) for word in ("Li.", "А.", "Др.", "др.")]
    basic_rows += [("dotted", word, 1.0, None) for word in ("U.S.", "Т.п.", "т.п.")]
    assert_same_rows(corpus.report(spark, dump, basic=True), common_rows + basic_rows)


def test_capitalized_word_thresholds_are_exclusive(spark):
    boundary_texts = ["Москва " * 6 + "москва " * 5, "Paris " * 10, "Bank bank " * 6]
    docs_df = documents(spark, *boundary_texts, "Ёлка Émile " * 11)
    assert_same_rows(
        lists.find_capitalized_words(docs_df),
        [("москва", 11, 6), ("ёлка", 11, 11), ("émile", 11, 11)],
    )
    assert_same_rows(
        lists.find_capitalized_words(docs_df, BASIC_UPPERCASE), [("москва", 11, 6)]
    )


def test_uppercase_predicates_match_python(spark):
    code_points = (
        *range(0x41, 0x530),
        *range(0x2160, 0x2180),
        0x4E00,
        0x10400,
        0x10428,
    )
    characters = [chr(code_point) for code_point in code_points]
    words = [*characters, *(f"A{character}." for character in characters)]
    result_df = make_df(spark, [(word,) for word in words], "word string").select(
        "word",
        starts_with_uppercase("word").alias("starts"),
        is_all_uppercase("word").alias("all"),
    )
    assert_same_rows(
        result_df, [(word, word[0].isupper(), word.isupper()) for word in words]
    )


def test_lowercasing_follows_unicode_and_does_not_reclassify_words_as_latin(spark):
    words = ["ΟΔΟΣ", "ΟΔΟΣ.", "İstanbul", "\N{KELVIN SIGN}m"]
    docs_df = documents(spark, " ".join(words))
    lowercase_df = vocabulary.compute_word_frequencies(docs_df).select("word_lower")
    assert_same_rows(lowercase_df, [(word.lower(),) for word in words])
    assert vocabulary.get_top_latin_words(docs_df).isEmpty()


def test_long_chain_of_word_forms_is_grouped_transitively(spark):
    chain = ["a" * length for length in range(5, 30)]
    groups_df = forms.group_word_forms(
        documents(spark, " ".join([*chain, "aaaab", "a" * 31, "aaaa"]))
    )
    sizes_df = groups_df.groupBy("group_word", "group_size").count()
    assert_same_rows(sizes_df, [("aaaaa", 26, 26), ("a" * 31, 1, 1)])


def test_vocabulary_estimate_is_accurate_and_independent_of_duplicates_and_partitioning(
    spark,
):
    articles_df = read_article_table(spark, get_sample_tables_path("sf0.01"))
    words_by_alphabet = collections.defaultdict(list)
    for word in reference_words(articles_df):
        latin, cyrillic = (
            regex.fullmatch(pattern, word) for pattern in ("[A-Za-z]+", "[Ѐ-ӿ]+")
        )
        for alphabet in (
            "all",
            "latin" if latin else "cyrillic" if cyrillic else "other",
        ):
            words_by_alphabet[alphabet].append(word.lower())
    estimates = collect_rows(
        vocabulary.estimate_vocabulary_size(articles_df.coalesce(1))
    )
    assert len(estimates) == len(words_by_alphabet)
    for alphabet, count, estimate in estimates:
        assert count == len(words_by_alphabet[alphabet])
        assert estimate == pytest.approx(
            len(set(words_by_alphabet[alphabet])), rel=0.02
        )
    doubled_df = vocabulary.estimate_vocabulary_size(articles_df.union(articles_df))
    assert_same_rows(
        doubled_df,
        [(alphabet, 2 * count, estimate) for alphabet, count, estimate in estimates],
    )


@pytest.mark.parametrize("share", [0.001, 0.01])
def test_finds_all_frequent_words_with_counts_within_error_bounds(spark, share):
    articles_df = read_article_table(spark, get_sample_tables_path("sf0.1"))
    exact_counts = collections.Counter(
        word.lower() for word in reference_words(articles_df)
    )
    threshold = share * exact_counts.total()
    estimates = collect_rows(vocabulary.estimate_frequent_words(articles_df, share))
    assert {word for word, count in exact_counts.items() if count > threshold} <= {
        word for word, *_ in estimates
    }
    for word, estimate, word_count in estimates:
        assert word_count == exact_counts.total()
        assert (
            exact_counts[word] >= threshold / 2
            and abs(estimate - exact_counts[word]) <= threshold / 4
        )


def test_expands_abbreviations_by_context_with_spelling_fallback(spark):
    rng = random.Random(11)

    def make_filler():
        return " ".join(f"w{rng.randrange(300)}" for _ in range(6))

    phrases = [
        "see vol. 12",
        "see volume 34",
        "volcano",
        "volcano",
        "volley",
        "fig.",
        "figure",
    ]
    phrases += [
        "st.",
        "stone",
        "stick",
        "Song Li.",
        "Lisa",
        "gen. Ames",
        "general Burr",
        "gentle",
        "gentle",
    ]
    phrases += ["p.a.", "per annum", "x.y."]
    docs_df = documents(
        spark,
        *(f"{make_filler()} {phrase} {make_filler()}" for phrase in phrases * 30),
        None,
    )
    expansions_df = expansions.expand_abbreviations(docs_df).select(
        "abbreviation", "expansion", "evidence"
    )
    unresolved = [("st.", None, None), ("x.y.", None, None)]
    context_matches = [("vol.", "volume", "contexts"), ("gen.", "general", "contexts")]
    assert_same_rows(
        expansions_df,
        [
            *context_matches,
            ("fig.", "figure", "spelling"),
            ("p.a.", "per annum", "phrase"),
            *unresolved,
        ],
    )


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_case_model_outperforms_baseline_on_unseen_text(spark, size):
    tables_dir = get_sample_tables_path(size)
    capitalization_margin = collections.Counter()
    for word in reference_words(read_article_table(spark, tables_dir)):
        capitalization_margin[word.lower()] += 1 if word[0].isupper() else -1
    predictions = sorted(collect_rows(predict_word_case(spark, tables_dir)))
    assert len(predictions) == len(
        reference_words(read_article_table(spark, tables_dir, "corpus_revisions"))
    )
    model_correct = 0
    baseline_correct = 0
    previous_word = ""
    for _, word_no, word, label, predicted in predictions:
        starts_sentence = word_no == 0 or (
            len(previous_word) >= 5 and previous_word.endswith(".")
        )
        baseline_correct += label == (
            starts_sentence or capitalization_margin[word] > 0
        )
        model_correct += label == predicted
        previous_word = word
    assert model_correct > baseline_correct


def test_case_model_handles_names_sentence_starts_and_abbreviations(spark):
    training_text = "We saw the approx. ten boats of Anna today. The end"
    model = casing.fit_case_model(documents(spark, *[training_text] * 40))
    for text in (
        "ten anna approx. the 7 boats today. we",
        "TEN ANNA APPROX. THE 7 BOATS TODAY. WE",
    ):
        capitalized_df = casing.predict_case(
            documents(spark, text, None), model
        ).filter("predicted")
        assert_same_rows(
            capitalized_df.select("word_lower"), [("ten",), ("anna",), ("we",)]
        )


def test_apply_revisions_handles_crashes_duplicates_and_out_of_order_input(
    spark, tmp_path, monkeypatch
):
    def make_revision_df(revision_id, text):
        schema = "revision_id bigint, revised_at timestamp_ntz, url string, name string, text string"
        return make_df(
            spark,
            [(revision_id, micros_to_datetime(NEW_YEAR_MICROS), "u0", "Name", text)],
            schema,
        )

    def read_counts():
        return corpus.read_word_counts(spark, tmp_path)

    articles_df = documents(spark, "old Word", "word", "old").withColumns(
        {"url": concat(lit("u"), col("doc_id") % 2), "name": lit("Name")}
    )
    with pytest.raises(FileNotFoundError):
        corpus.apply_revisions(make_revision_df(2, "New word"), tmp_path)
    corpus.initialize_store(articles_df, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Store, "commit", lambda store: 1 / 0)
        corpus.apply_revisions(make_revision_df(2, "New word"), tmp_path)
    assert_same_rows(read_counts(), [("old", 2, 0, 2), ("word", 2, 1, 2)])
    for revision_df in (
        make_revision_df(2, "New word"),
        make_revision_df(2, "New word"),
        make_revision_df(1, "stale"),
    ):
        corpus.apply_revisions(revision_df, tmp_path)
    assert_same_rows(read_counts(), [("new", 1, 1, 0), ("word", 2, 0, 2)])
