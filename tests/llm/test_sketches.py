"""Tests for scaled MinHash sketches, using exact shingle sets as the reference."""

import re

import pytest
from pyspark.sql.functions import col, concat

from tallymill.llm import sketches
from tallymill.llm.sketches import containment, jaccard_similarity, sketch, with_sketch
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.samples import make_df
from tests.support import get_physical_plan, collect_rows


def get_shingles(text):
    doc_words = words((text or "").lower())
    return {
        tuple(doc_words[start : start + 5])
        for start in range(max(len(doc_words) - 4, bool(doc_words)))
    }


def make_sketch_pairs_df(spark, *pairs):
    return make_df(spark, list(pairs), "one string, other string").withColumns(
        {"a": sketch("one"), "b": sketch("other")}
    )


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs_df = with_sketch(
        with_conflicting_columns(make_corpus_df(spark, make_edge_case_docs()))
    )
    derived_columns = sketch("text", scale=1), sketches.from_hex(
        sketches.to_hex("sketch")
    )
    for text, sketch_hashes, all_hashes, round_trip_hashes in collect_rows(
        docs_df.select("text", "sketch", *derived_columns)
    ):
        assert len(all_hashes) == len(get_shingles(text))
        assert (
            sketch_hashes
            == round_trip_hashes
            == ([value for value in all_hashes if value < 2**60] or all_hashes[:1])
        )
    assert_conflicting_columns_unchanged(docs_df)
    plan = get_physical_plan(
        with_sketch(spark.range(1).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert with_sketch(make_corpus_df(spark, [])).isEmpty()


def test_containment_detects_excerpt_of_100x_longer_text(spark):
    long_text = generate_text(80_000, 1)
    full_overlap = " ".join(words(long_text)[500:1300])
    half_overlap = " ".join(words(long_text)[:400]) + " " + generate_text(400, 2)
    pairs_df = make_sketch_pairs_df(
        spark,
        (full_overlap, long_text),
        (half_overlap, long_text),
        (generate_text(800, 3), long_text),
    )
    containment_scores, jaccard_scores = zip(
        *collect_rows(
            pairs_df.select(containment("a", "b"), jaccard_similarity("a", "b"))
        )
    )
    assert containment_scores == (
        1,
        pytest.approx(0.5, abs=0.12),
        pytest.approx(0, abs=0.03),
    )
    assert max(jaccard_scores) < 0.02


def test_similarity_handles_empty_and_short_texts(spark):
    pairs_df = make_sketch_pairs_df(
        spark, (None, " "), ("", "a"), ("a", None), ("A  b", "a\nB"), ("a b", "a c")
    )
    estimates = collect_rows(
        pairs_df.select(containment("a", "b"), jaccard_similarity("a", "b"))
    )
    assert estimates == [(1, 1), (0, 0), (0, 0), (1, 1), (0, 0)]


def test_sketches_merge_and_rescale_without_source_text(spark):
    pairs_df = make_sketch_pairs_df(
        spark,
        (generate_text(300, 1), generate_text(500, 2)),
        ("a", "b"),
        ("a", generate_text(200, 1)),
        (None, "c"),
    )
    all_hashes = concat(sketch("one", scale=1), sketch("other", scale=1))
    invariants = sketches.merge_sketches("a", "b") == sketches.rescale(
        all_hashes, 8
    ), sketches.rescale(col("a"), 64) == sketch("one", 64)
    assert set(collect_rows(pairs_df.select(*invariants))) == {(True, True)}


def test_group_sketch_is_union_of_document_sketches(spark):
    docs_df = with_sketch(
        make_corpus_df(
            spark,
            [
                (1, generate_text(200, 1)),
                (2, generate_text(300, 1)),
                (3, generate_text(200, 2)),
            ],
        )
    )
    merged_hashes = [
        value
        for _, value in collect_rows(
            sketches.merge_sketches_by_group(docs_df, ["source"])
        )
    ]
    assert sorted(merged_hashes) == sorted(
        {
            value
            for (sketch_hashes,) in collect_rows(docs_df.select("sketch"))
            for value in sketch_hashes
        }
    )
