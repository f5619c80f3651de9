"""Tests for source mixing with weighted fair queueing."""

import collections
import itertools
import random

import pytest

from tallymill.llm.mixing import mix_sources
from tallymill.llm.queries import build_standard_mix
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def documents(**counts_by_source):
    rng = random.Random(1)
    sources = [
        None if source == "null" else source
        for source, count in counts_by_source.items()
        for _ in range(count)
    ]
    return [
        (doc_id, "word " * rng.randint(1, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = dict(zip(sorted_sources, itertools.cycle([5, 2, 1]))), {}
    while True:
        tokens_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 2.0 * source_sizes[source]
            for source in weights
            if weights[source] * tokens_per_weight > 2 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        targets |= capped_targets
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def test_sources_track_target_proportions_throughout_schedule(spark, tiny_limits):
    mix = build_standard_mix(
        make_corpus_df(spark, documents(B=10, a=60, hot=300, é=90, null=40))
    )
    usage = mix.usage().collect()
    schedule = sorted(mix.schedule().collect())
    targets = reference_targets({row.source: row.source_size for row in usage})
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert len(usage) == 500 and all(
        row.taken in (0, row.size, 2 * row.size) for row in usage
    )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) < 20
        )

    cumulative_tokens = collections.Counter()
    budget = sum(targets.values())
    for position, entry in enumerate(schedule):
        assert (entry.position, entry.token_offset) == (
            position,
            cumulative_tokens.total(),
        )
        cumulative_tokens[entry.source] += entry.size
        assert entry.finish_time == pytest.approx(
            cumulative_tokens[entry.source] / (targets[entry.source] / budget)
        )
        assert all(
            abs(cumulative_tokens[source] - target * entry.finish_time / budget) <= 20
            for source, target in targets.items()
        )
    assert budget - 20 < cumulative_tokens.total() <= budget


def test_output_follows_seeded_schedule_regardless_of_input_order(spark):
    rows = documents(a=40, b=40, unwanted=5)

    def build_mix(rows, seed):
        return mix_sources(
            make_corpus_df(spark, rows), {"a": 3, "b": 1, "absent": 9}, 0.5, seed=seed
        )

    scheduled_ids = [
        row.doc_id for row in sorted(build_mix(rows, 1).schedule().collect())
    ]
    assert (
        [row.doc_id for row in build_mix(rows[::-1], 1).documents().collect()]
        == scheduled_ids
        != sorted(scheduled_ids)
    )
    assert [
        row.doc_id for row in sorted(build_mix(rows, 2).schedule().collect())
    ] != scheduled_ids
    assert max(scheduled_ids) < 80


def test_mixing_handles_edge_cases(spark):
    duplicate_row = (3, "a b", None, None)
    long_row = (4, "word " * 200_000, "en", "big")
    rows = [
        (1, None, "en", "mute"),
        (2, " ", "en", None),
        duplicate_row,
        duplicate_row,
        (None, "c", "en", None),
        long_row,
    ]
    mix = mix_sources(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        [1],
        budget_share=5,
        max_epochs=2,
    )
    expected = [
        (1, 0, 0, 0.0, 0),
        (2, 0, 5, 10.0, 0),
        (None, 1, 5, 10.0, 2),
        (4, 200_000, 200_000, 4e5, 400_000),
    ]
    assert_same_rows(
        mix.usage().drop("source", "positions"), expected + [(3, 2, 5, 10.0, 4)] * 2
    )
    mixed_df = mix.documents()
    assert collections.Counter(collect_rows(mixed_df.select("doc_id"))) == {
        (3,): 4,
        (None,): 2,
        (4,): 2,
    }
    assert_conflicting_columns_unchanged(mixed_df)


def test_heavily_duplicated_rows_follow_schedule(spark, tiny_limits):
    rows = documents(a=20, b=20) + [(None, "the same row", "en", "a")] * 30
    mix = build_standard_mix(with_conflicting_columns(make_corpus_df(spark, rows)))
    scheduled_ids = [
        entry.doc_id for entry in mix.schedule().orderBy("position").collect()
    ]
    mixed_df = mix.documents()
    assert [
        row.doc_id for row in mixed_df.collect()
    ] == scheduled_ids and scheduled_ids.count(None) > 30
    assert mixed_df.columns == mix.docs.columns


def test_handles_empty_input(spark):
    mix = build_standard_mix(make_corpus_df(spark, []))
    assert mix.usage().isEmpty() and mix.documents().isEmpty()
