"""Tests for substring deduplication, using a dictionary lookup of every word n-gram as the reference."""

import random

import pyarrow as pa
import pytest

from tallymill.llm.kernels.seeds import winnow
from tallymill.llm.kernels.words import WordBatch
from tallymill.llm.queries import SUBSTRING_DEDUP_SQL, substring_dedup
from tallymill.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sample_tables_path,
)


def reference_repeat_removal(rows, width):
    def extract_ngrams(text):
        doc_words = words(text or "")
        return [
            tuple(doc_words[start : start + width])
            for start in range(len(doc_words) - width + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_ngram.update(dict.fromkeys(extract_ngrams(text), doc_id))
    for doc_id, text in rows:
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions, doc_words = {
            start + offset for start in starts for offset in range(width)
        }, words(text or "")
        yield doc_id, len(doc_words), len(removed_positions), [
            word
            for position, word in enumerate(doc_words)
            if position not in removed_positions
        ]


def assert_matches_reference(docs_df, rows, width=50, anchor=20):
    result_df = remove_repeats(docs_df, width, anchor)
    actual = collect_rows(result_df.select("doc_id", "n_words", "n_removed", "text"))
    assert_same_rows(
        [(*row, words(text or "")) for *row, text in actual],
        list(reference_repeat_removal(rows, width)),
    )
    return result_df


def test_substring_dedup_matches_sql_on_sample_documents(spark):
    tables_dir = get_sample_tables_path("sf0.01")
    assert_matches_sql(
        substring_dedup(spark, tables_dir), SUBSTRING_DEDUP_SQL, tables_dir
    )


def test_remove_repeats_handles_edge_cases(spark):
    rows = [
        *make_edge_case_docs(),
        (60, generate_text(80, 2)),
        (61, "la " * 90 + "end"),
        (62, "start " + generate_text(30_000, 1)),
    ]
    assert_conflicting_columns_unchanged(
        assert_matches_reference(
            with_conflicting_columns(make_corpus_df(spark, rows)), rows
        )
    )


@pytest.mark.parametrize(("width", "anchor"), [(9, 3), (6, 6), (10, 1)])
def test_matches_reference_when_every_anchor_is_a_hot_key(
    spark, tiny_limits, width, anchor
):
    rng = random.Random(width)
    rows = [
        (rng.randrange(30), " ".join(rng.choices("ab", k=rng.randrange(45))))
        for _ in range(40)
    ]
    assert_matches_reference(
        make_corpus_df(spark, rows + rows[:9]), rows + rows[:9], width, anchor
    )


def test_finds_maximal_repeats_of_at_least_fifty_words(spark):
    passage = words(generate_text(120, 1))
    rows = [
        (1, " ".join(passage[:70])),
        (2, " ".join(passage[55:])),
        (3, " ".join(["own", "words", *passage, "again"])),
        (4, " ".join(["own", *passage[:49], "stop"])),
        (5, " ".join(["other", *passage[1:51]])),
    ]
    assert_same_rows(
        find_repeats(make_corpus_df(spark, rows)), [(3, 2, 122, 1), (5, 1, 51, 1)]
    )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = generate_text(50, 1)
    rows = [
        (1, f" {passage}\n"),
        (2, f"A\n\nb  {passage}\tc\nd\n"),
        (3, f"Top.\n{passage}"),
        (4, None),
    ]
    expected = [rows[0], (2, "A\n\nb  c\nd\n"), (3, "Top."), (4, None)]
    assert_same_rows(
        remove_repeats(make_corpus_df(spark, rows)).select("doc_id", "text"), expected
    )


def test_handles_empty_input(spark):
    assert remove_repeats(make_corpus_df(spark, [])).isEmpty()


def test_winnowing_selects_few_anchors_even_for_periodic_text():
    seeds = winnow(
        WordBatch(pa.array([generate_text(16_000, 1), "round and " * 8_000])), 50, 20
    )
    assert 900 < (seeds.owners == 0).sum() < 1_100
    assert (seeds.owners == 1).sum() <= 3
