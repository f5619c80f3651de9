"""Tests for SimHash near-duplicate grouping, using an all-pairs fingerprint comparison as the reference."""

import itertools
import random

import numpy as np
import pytest
import xxhash

from tallymill.llm.kernels import golay, hamming
from tallymill.llm.queries import simhash_groups
from tallymill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    make_corpus_df,
    make_edge_case_docs,
    generate_text,
    load_sample_rows,
    with_conflicting_columns,
)
from tests.samples import make_df
from tests.support import assert_same_rows, collect_rows, get_sample_tables_path


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
            for start in starts
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance=4):
    pairs = itertools.combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
        ),
    )


def reference_components(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([fingerprint for _, fingerprint in doc_fingerprints])
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = (
            other_id
            for other_id, other_fingerprint in doc_fingerprints
            if other_fingerprint in groups[fingerprint] and other_id is not None
        )
        yield doc_id, fingerprint, min(member_ids, default=None)


def test_groups_match_reference_on_sample_documents(spark):
    rows = [
        (row["doc_id"], row["text"]) for row in load_sample_rows("documents", "sf0.001")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_components(rows)
    ]
    assert_same_rows(simhash_groups(spark, get_sample_tables_path("sf0.001")), expected)


def test_grouping_handles_edge_cases_and_many_near_duplicates(spark, tiny_limits):
    rows = make_edge_case_docs() + [
        (100 + n, f"{generate_text(300, 9)} {'more ' * (n % 3)}{n % 20}")
        for n in range(60)
    ]
    actual = collect_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(make_corpus_df(spark, rows)), tile_rows=4
        )
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ],
        list(reference_components(rows)),
    )
    assert (
        len({fingerprint for _, fingerprint, group_id in actual if group_id == 100}) > 5
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text(400, 1)
    duplicate_row = (5, generate_text(50, 2))
    null_id_row = (None, generate_text(50, 3))
    rows = [
        (3, text.upper()),
        (2, text),
        (None, text),
        duplicate_row,
        duplicate_row,
        null_id_row,
        null_id_row,
        (8, ""),
        (7, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_corpus_df(spark, [*rows, (3, generate_text(50, 4))])
        )
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, text), duplicate_row, null_id_row, (7, None), (3, generate_text(50, 4))],
    )
    assert_conflicting_columns_unchanged(deduplicated_df)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_corpus_df(spark, [])).isEmpty()
    assert drop_near_duplicates(make_corpus_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("distance", "tile_rows"), [(4, 10_000), (4, 50), (2, 10_000), (5, 10_000)]
)
def test_connected_components_match_reference_for_clusters_and_chains(
    spark, distance, tile_rows
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_flips, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), num_flips))

    cluster_center = rng.getrandbits(64)
    chain = itertools.accumulate(
        range(200),
        lambda value, _: flip_random_bits(value, rng.randint(1, 6)),
        initial=2**64 - 1,
    )
    fingerprints = {
        value - 2**63
        for value in (
            *chain,
            *(
                flip_random_bits(cluster_center, rng.randint(1, 7), 40)
                for _ in range(400)
            ),
        )
    }
    edges = collect_rows(
        find_near_duplicate_edges(
            make_df(spark, [(value,) for value in fingerprints], "fingerprint long"),
            distance,
            tile_rows,
        )
    )
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_every_four_bit_flip_preserves_a_shared_blocking_key():
    flip_masks = np.array(
        [
            sum(1 << bit for bit in bits)
            for bits in itertools.combinations(range(64), 4)
        ],
        np.uint64,
    )
    corrections = golay.build_correction_table()
    for mask_batch in np.array_split(flip_masks.view(np.int64), 40):
        fingerprints = np.random.default_rng(len(mask_batch)).integers(
            -(2**63), 2**63, len(mask_batch)
        )
        keys = np.sort(
            np.hstack(
                [
                    golay.compute_blocking_keys(batch, 4, corrections)
                    for batch in (fingerprints, fingerprints ^ mask_batch)
                ]
            )
        )
        assert ((keys[:, 1:] == keys[:, :-1]) & (keys[:, 1:] >= 0)).any(axis=1).all()


@pytest.mark.parametrize("distance", [1, 2, 3, 4, 5])
def test_refining_every_bucket_preserves_all_pairs(monkeypatch, distance):
    monkeypatch.setattr(hamming, "_LARGE_BUCKET", 2)
    rng = random.Random(distance)
    corrections = golay.build_correction_table()
    originals = [rng.getrandbits(64) for _ in range(300)]
    near_duplicates = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), distance))
        for value in originals
    ]
    fingerprints = np.array(originals + near_duplicates, np.uint64).view(np.int64)
    keys = golay.compute_blocking_keys(fingerprints, distance, corrections)
    order = np.argsort(keys[keys >= 0])
    entries = keys[keys >= 0][order], fingerprints[np.nonzero(keys >= 0)[0]][order]
    edges = hamming.find_spanning_edges(
        *entries,
        distance,
        lambda *bucket: golay.refine_blocking_keys(*bucket, distance, corrections),
    )
    assert set(map(frozenset, edges.T)) == set(
        map(frozenset, fingerprints.reshape(2, -1).T)
    )


def test_rejects_distance_beyond_blocking_key_guarantee(spark):
    with pytest.raises(ValueError, match="distance"):
        find_near_duplicate_edges(make_df(spark, [], "fingerprint long"), 6)
