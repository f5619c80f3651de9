"""Tests for reading, importing and backfilling tick files. All files are synthetic."""

import decimal
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallymill.functions.times import DAY
from tallymill.jobs import repairs
from tallymill.jobs.bars import build_candles
from tallymill.jobs.imports import import_ticks
from tallymill.operators.trades.quality import summarize_gap_backfill
from tallymill.sources.ticks import TICK_SCHEMA, read_ticks
from tests.samples import (
    NEW_YEAR_MICROS,
    Tick,
    make_arrow_table,
    micros_to_datetime,
    write_rows,
    make_zip_bytes,
)
from tests.support import assert_same_rows, collect_rows


def write_tick_file(path, int96=False, **columns):
    """Write one default tick to Parquet, applying column overrides and omitting columns set to None."""
    default_table = make_arrow_table([Tick()], TICK_SCHEMA)
    columns = dict(zip(default_table.column_names, default_table.columns)) | columns
    path.parent.mkdir(exist_ok=True)
    output_table = pa.table(
        {name: column for name, column in columns.items() if column is not None}
    )
    pq.write_table(output_table, path, use_deprecated_int96_timestamps=int96)
    return path


def make_timestamp_array(unit, timezone=None):
    return pa.array([micros_to_datetime(NEW_YEAR_MICROS)], pa.timestamp(unit, timezone))


def test_each_file_is_read_with_its_own_schema(spark, tmp_path):
    variants = [
        {"timestamp": make_timestamp_array(unit, timezone)}
        for unit in ("s", "ms", "us", "ns")
        for timezone in (None, "UTC")
    ]
    variants += [
        {"timestamp": make_timestamp_array("ns"), "int96": True},
        {"trade_id": pa.array([1], pa.uint32())},
    ]
    variants += [
        {
            "price": pa.array([decimal.Decimal("100.00")]),
            "quantity": pa.array([1], pa.float32()),
        }
    ]
    paths = [
        write_tick_file(tmp_path / f"{index}.parquet", **variant)
        for index, variant in enumerate(variants)
    ]
    assert collect_rows(read_ticks(spark, [*paths, paths[0]])) == [Tick()] * (
        len(paths) + 1
    )


@pytest.mark.parametrize("few_files", [64, 0])
def test_rejects_invalid_input_and_preserves_existing_candles(
    spark, tmp_path, monkeypatch, few_files
):
    monkeypatch.setattr("tallymill.sources.tick_layouts._FEW_FILES", few_files)
    build_candles(
        spark, [write_tick_file(tmp_path / "mixed/a.parquet")], "1m", tmp_path
    )
    write_tick_file(tmp_path / "mixed/b.parquet", timestamp=make_timestamp_array("ms"))
    write_tick_file(tmp_path / "hollow/a.parquet").write_bytes(b"")
    expected_errors = {
        write_rows(
            tmp_path / "integers.parquet", [(1,)], "value bigint"
        ): "lacks price",
        write_tick_file(
            tmp_path / "text.parquet", price=pa.array(["1"])
        ): "wrong type for price",
        tmp_path / "mixed": "differ",
        tmp_path / "hollow": "no bytes",
    }
    for path, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            build_candles(spark, [path], "1m", tmp_path)
    assert pq.read_table(tmp_path / "candles_1m").num_rows == 1


def test_import_skips_invalid_files_and_fails_if_none_are_valid(spark, tmp_path):
    valid_path = write_tick_file(
        tmp_path / "É +%_trades_to_today.parquet",
        pair=None,
        timestamp=make_timestamp_array("ns"),
    )
    invalid_paths = [
        write_tick_file(tmp_path / "B_trades_.parquet", is_best_match=None),
        write_tick_file(tmp_path / "nameless.parquet"),
    ]
    invalid_paths.append(tmp_path / "absent.parquet")
    summary_df = (
        import_ticks(spark, [valid_path, *invalid_paths], tmp_path / "ticks")
        .summary()
        .select("status", "row_count")
    )
    assert_same_rows(
        summary_df,
        [("ok", 1), ("not_ticks", None), ("not_ticks", None), ("missing", None)],
    )
    with pytest.raises(ValueError, match="stays as it was"):
        import_ticks(spark, invalid_paths, tmp_path / "ticks")
    assert pq.read_table(tmp_path / "ticks").to_pylist() == [Tick("É +%")._asdict()]


def test_pair_is_parsed_from_file_name_before_last_trades_delimiter(spark, tmp_path):
    pairs = ["AB", "A+B", "A%2BB", "Ж 𝄞", "A_trades_B", "A_trades"]
    source_dir = tmp_path / "ü_trades_of_others"
    paths = [write_tick_file(source_dir / f"{pair}_trades_é.parquet") for pair in pairs]
    paths.append(write_tick_file(source_dir / "CD_trades_.parquet/part.parquet").parent)
    result = import_ticks(spark, paths, tmp_path / "ticks")
    assert_same_rows(result.ticks, [Tick(pair) for pair in [*pairs, "CD"]])
    assert_same_rows(
        result.summary().select("file_name", "row_count"),
        [(path.name, 1) for path in paths],
    )


@pytest.mark.parametrize("place", ["ticks", "ticks/trade_date=2025-01-01"])
def test_backfill_recovers_from_crash_and_inserts_only_missing_trades(
    spark, tmp_path, monkeypatch, place
):
    existing_ticks = [
        Tick("P"),
        Tick("P"),
        Tick("P", 6, timestamp=NEW_YEAR_MICROS + DAY),
    ]
    write_rows(tmp_path / place / "part.parquet", existing_ticks)
    (tmp_path / "P").mkdir()
    for day, trade_ids in {1: [1, 2, 2, 3, 9], 5: [4]}.items():
        csv_text = "\n".join(
            f"{trade_id},7,2,,{NEW_YEAR_MICROS},True,True" for trade_id in trade_ids
        )
        (tmp_path / f"P/P-trades-2025-01-0{day}.zip").write_bytes(
            make_zip_bytes({f"P-trades-2025-01-0{day}.csv": csv_text})
        )
    gaps_df = repairs.backfill(spark, tmp_path / "ticks", tmp_path / "nowhere").gaps
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            repairs, "_take_in", lambda _, divisors=iter([1, 0]): 1 // next(divisors)
        )
        repairs.backfill(spark, tmp_path / "ticks", tmp_path)

    result = repairs.backfill(spark, tmp_path / "ticks", tmp_path)
    assert_same_rows(
        result.ticks, [*existing_ticks, Tick("P", 2, 7.0, 2.0), Tick("P", 3, 7.0, 2.0)]
    )
    assert_same_rows(result.report.select("reason"), [(None,), ("absent",)])
    assert collect_rows(summarize_gap_backfill(result.ticks, gaps_df)) == [
        ("P", 2, 5, 2, 28.0, 2)
    ]


def write_daily_archive(archive_dir, pair, day, trade_ids, last_line=""):
    lines = [
        f"{'' if trade_id is None else trade_id},7,2,,{NEW_YEAR_MICROS},True,True"
        for trade_id in trade_ids
    ]
    stem = f"{pair}-trades-2025-01-0{day}"
    (archive_dir / pair).mkdir(exist_ok=True)
    (archive_dir / pair / f"{stem}.zip").write_bytes(
        make_zip_bytes({f"{stem}.csv": "\n".join([*lines, last_line])})
    )
