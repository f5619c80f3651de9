"""Tests for packed integer file I/O and statistics."""

import math
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException

from tallymill.jobs import packed as jobs
from tallymill.operators.integers import (
    compute_approx_profile,
    compute_file_totals,
    compute_integer_stats,
    generate_random_values,
    sort_values,
)
from tallymill.operators.randomness import (
    bit_usage,
    find_duplicate_files,
    check_order_randomness,
    uniformity_check,
)
from tallymill.plans.integers import generate_packed_dataset
from tallymill.sources import packed_writer
from tallymill.sources.packed import list_inline_files, list_files, read_packed
from tallymill.sources.packed_writer import write_packed
from tallymill.sources.publishing import resolve_current_paths
from tests.samples import make_edge_case_tables, make_df, pack_values
from tests.support import assert_same_rows, collect_rows

EDGE_VALUES = [0, 1, 256, 2**31, 2**32 - 1]


def list_published_files(spark, folder):
    return sorted(Path(*resolve_current_paths(spark, folder)).glob("*"))


def read_published_values(spark, folder):
    content = b"".join(
        file.read_bytes() for file in list_published_files(spark, folder)
    )
    return np.frombuffer(content, ">u4").tolist()


@pytest.mark.parametrize("block_bytes", [4, 12, None])
def test_read_is_independent_of_block_size(spark, tmp_path, block_bytes):
    path = tmp_path / "values.bin"
    path.write_bytes(pack_values(*EDGE_VALUES))
    inline_df = make_df(
        spark, [(str(path), path.read_bytes())], "file_name string, content binary"
    )
    for files in (list_files(spark, [path]), list_inline_files(inline_df)):
        assert_same_rows(
            read_packed(files, block_bytes).drop("file_name"),
            list(enumerate(EDGE_VALUES)),
        )
        totals = collect_rows(compute_file_totals(files, block_bytes))
        assert totals == [(str(path), "ok", 20, 5, 6442451200, 0, 2**32 - 1)]


@pytest.mark.parametrize(
    ("content", "status", "error"),
    [
        (None, "missing", FileNotFoundError),
        (b"", "empty", ValueError),
        (b"12345", "misaligned", ValueError),
    ],
)
def test_invalid_file_is_skipped_by_scan_and_rejected_by_total(
    spark, tmp_path, content, status, error
):
    valid_path = tmp_path / "good.bin"
    invalid_path = tmp_path / "bad.bin"
    valid_path.write_bytes(pack_values(42))
    if content is not None:
        invalid_path.write_bytes(content)
    records_df, skipped_df = jobs.scan(spark, [valid_path, invalid_path])
    assert collect_rows(records_df) == [(str(valid_path), 0, 42)]
    assert collect_rows(skipped_df.drop("byte_count")) == [(str(invalid_path), status)]
    with pytest.raises(error, match=status):
        jobs.total(spark, [valid_path, invalid_path])


def test_total_handles_file_larger_than_2_gib(spark, tmp_path):
    path = tmp_path / "sparse.bin"
    with path.open("wb") as file:
        file.write(pack_values(7))
        file.seek(2**31)
        file.write(pack_values(2**32 - 1))
    assert collect_rows(jobs.total(spark, [path])) == [
        (1, 2**29 + 1, 2**32 + 6, 0, 2**32 - 1)
    ]


@pytest.mark.parametrize(
    "values", [[2**63 - 1, 1], [-(2**63), -(2**63), 255, -256, None], [None]]
)
def test_sums_are_exact_beyond_64_bits(spark, values):
    non_null = [value for value in values if value is not None]
    expected = (
        (len(non_null), sum(non_null), min(non_null), max(non_null))
        if non_null
        else (0, None, None, None)
    )
    assert collect_rows(
        compute_integer_stats(
            make_df(spark, [(value,) for value in values], "value bigint")
        )
    ) == [expected]


@pytest.mark.parametrize("as_files", [False, True])
def test_random_values_are_uniform_and_deterministic_per_seed(
    spark, tmp_path, as_files
):
    def generate_values(seed):
        if as_files:
            jobs.generate(spark, tmp_path, count, seed)
            return read_published_values(spark, tmp_path)
        return [
            value
            for _, value in sorted(
                collect_rows(generate_random_values(spark, count, seed))
            )
        ]

    count = 140_000
    values, same_seed_values, other_seed_values = (
        np.array(generate_values(seed)) for seed in (1, 1, 2)
    )
    assert (values == same_seed_values).all() and (values != other_seed_values).all()
    assert all(
        abs((values >> bit & 1).sum() - count / 2) < 3 * math.sqrt(count)
        for bit in range(32)
    )
    assert abs(np.corrcoef(values[1:], values[:-1])[0, 1]) < 6 / math.sqrt(count)


def test_generate_overwrites_existing_dataset(spark, tmp_path):
    assert jobs.generate(spark, tmp_path, 1000, seed=5) == 4000
    original_values = read_published_values(spark, tmp_path)
    assert jobs.generate(spark, tmp_path, 3, seed=5) == 12
    assert read_published_values(spark, tmp_path) == original_values[:3]
    assert all(file.stat().st_size for file in list_published_files(spark, tmp_path))
    assert jobs.total(spark, [tmp_path]).first()["total_sum"] == sum(
        original_values[:3]
    )


def test_generated_bytes_are_independent_of_task_count(spark, tmp_path, monkeypatch):
    jobs.generate(spark, tmp_path / "shared", 200_000, seed=-3)
    monkeypatch.setattr(packed_writer, "task_count", lambda *_: 1)
    jobs.generate(spark, tmp_path / "alone", 200_000, seed=-3)
    assert len(list_published_files(spark, tmp_path / "shared")) > len(
        list_published_files(spark, tmp_path / "alone")
    )
    values = read_published_values(spark, tmp_path / "alone")
    assert values == read_published_values(spark, tmp_path / "shared")
    assert len(set(values)) > 199_900


def test_generated_dataset_stats_are_exact(spark, awkward_tables, tmp_path):
    count = (
        sum(
            len(content or b"")
            for _, content in make_edge_case_tables()["packed_files"]
        )
        // 4
    )
    jobs.generate(spark, tmp_path, count, seed=42)
    values = read_published_values(spark, tmp_path)
    expected = (count, 4 * count, sum(values), min(values), max(values))
    assert collect_rows(generate_packed_dataset(spark, awkward_tables)) == [expected]


def test_duplicate_file_detection_respects_block_order(spark):
    contents = [
        ("a", pack_values(1, 2)),
        ("b", pack_values(2, 1)),
        ("c", pack_values(1, 2)),
    ]
    contents += [("d", pack_values(7, 7)), ("e", pack_values(8, 8))]
    files = list_inline_files(
        make_df(spark, contents, "file_name string, content binary")
    )
    assert collect_rows(find_duplicate_files(files, block_bytes=4)) == [("c", "a", 8)]


@pytest.mark.parametrize("block_bytes", [4, 28, None])
def test_increases_and_decreases_are_counted_across_blocks(spark, block_bytes):
    contents = [
        ("sorted", pack_values(*range(107))),
        ("mixed", pack_values(5, 2**32 - 1, 0, 0, 7, 3)),
    ]
    files = list_inline_files(
        make_df(spark, contents, "file_name string, content binary")
    )
    expected = [("sorted", 107, 106, 0, 106 / 6, True), ("mixed", 6, 2, 2, 0.0, None)]
    assert_same_rows(check_order_randomness(files, block_bytes), expected)


@pytest.mark.parametrize("check", [uniformity_check, bit_usage])
def test_randomness_checks_are_independent_of_block_size(spark, check):
    files = list_inline_files(
        make_df(
            spark,
            make_edge_case_tables()["packed_files"],
            "file_name string, content binary",
        )
    )
    assert_same_rows(check(files, block_bytes=8), collect_rows(check(files)))


def test_compacted_files_can_be_reconstructed_using_index(spark, tmp_path):
    originals = dict(
        make_edge_case_tables()["packed_files"],
        long=pack_values(*range(150_000, 0, -1)),
    )
    files = list_inline_files(
        make_df(spark, list(originals.items()), "file_name string, content binary")
    )
    skipped = collect_rows(jobs.compact(files, tmp_path).left_out.select("file_name"))
    values = [
        value for _, value in sorted(collect_rows(jobs.read_sequence(spark, tmp_path)))
    ]
    for name, first_pos, value_count in collect_rows(jobs.read_index(spark, tmp_path)):
        assert pack_values(
            *values[first_pos : first_pos + value_count]
        ) == originals.pop(name)
    assert (
        set(originals)
        == {name for (name,) in skipped}
        == {"missing", "empty", "misaligned"}
    )


@pytest.mark.parametrize("value", [None, -1, 2**32])
def test_writer_rejects_null_and_out_of_range_values_without_publishing(
    spark, tmp_path, value
):
    write_packed(spark.range(2), tmp_path, "id")
    with pytest.raises(PythonException, match="Packed files hold only"):
        write_packed(make_df(spark, [(5,), (6,), (value,)], "value bigint"), tmp_path)
    assert read_published_values(spark, tmp_path) == [0, 1]


def test_writer_rejects_non_integer_column(spark, tmp_path):
    with pytest.raises(TypeError):
        write_packed(make_df(spark, [(1.5,)], "value double"), tmp_path)


def test_export_reports_rejected_rows(spark, tmp_path):
    input_df = make_df(
        spark, list(enumerate([None, -1, 2**32, 256])), "row_id bigint, value bigint"
    )
    written_count, rejected_df = jobs.export(input_df, tmp_path)
    assert written_count == 1
    assert [file.read_bytes() for file in list_published_files(spark, tmp_path)] == [
        b"\x00\x00\x01\x00"
    ]
    assert_same_rows(
        rejected_df, [(0, None, "null"), (1, -1, "negative"), (2, 2**32, "too large")]
    )


def test_sort_splits_hot_key_across_tasks_and_preserves_global_order(spark, tmp_path):
    value_expr = "if(id % 4 = 0, 8000 - id, 4001) AS value"
    records_df = spark.range(8000).selectExpr(
        "'f' AS file_name", "id AS pos", value_expr
    )
    write_packed(sort_values(records_df, 8), tmp_path)
    expected = sorted(value for *_, value in collect_rows(records_df))
    assert read_published_values(spark, tmp_path) == expected
    assert (
        max(file.stat().st_size for file in list_published_files(spark, tmp_path))
        < 4 * 2000
    )
    assert_same_rows(jobs.read_sequence(spark, tmp_path), list(enumerate(expected)))


def test_approx_profile_is_within_tolerance(spark):
    values_df = spark.range(600_000).selectExpr("id % 200000 AS value")
    count, distinct_count, *quartiles = compute_approx_profile(values_df).first()
    assert count == 600_000
    assert distinct_count == pytest.approx(200_000, rel=0.02)
    assert quartiles == pytest.approx([50_000, 100_000, 150_000], abs=200)


def test_approx_profile_handles_empty_input(spark):
    empty_df = spark.range(5).filter("id > 9").toDF("value")
    assert collect_rows(compute_approx_profile(empty_df)) == [(0, 0, None, None, None)]
