"""CLI tests using synthetic trade archives and article dumps."""

from pathlib import Path

import pytest

from tallymill.cli import main
from tallymill.commands import COMMANDS
from tallymill.plans.ticks import REFRESH_CANDLES_SQL
from tallymill.sources.tables import read_table
from tests.samples import NEW_YEAR_MICROS, pack_values, make_zip_bytes
from tests.support import assert_matches_sql, collect_rows


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run_cli


def test_generate_sort_and_total(run, tmp_path):
    output_path = run(
        "generate", "--output", tmp_path / "random", "--gibibytes", 2**-20
    )
    assert sum(file.stat().st_size for file in Path(output_path).iterdir()) == 1024
    run("sort", tmp_path / "random", "--output", tmp_path / "sorted")
    totals = [
        run("total", tmp_path / name).splitlines()[3].split("|")[2:]
        for name in ("random", "sorted")
    ]
    assert totals[0] == totals[1] and totals[0][0].strip() == "256"


def test_catch_up_and_build_candles(spark, run, tmp_path):
    (tmp_path / "P").mkdir()
    zip_bytes = make_zip_bytes(
        {"P-trades-2025-01-01.csv": f"1,2.5,4,10,{NEW_YEAR_MICROS},True,True"}
    )
    (tmp_path / "P/P-trades-2025-01-01.zip").write_bytes(zip_bytes)
    archive_args = "p", "--location", tmp_path, "--run-date", "2025-01-05"
    skipped_report = run("catch-up", *archive_args, "--output", tmp_path / "store")
    assert (
        "|P|2025-01-02|absent|" in skipped_report.replace(" ", "")
        and run("check-archives", *archive_args) == skipped_report
    )
    run(
        "watch-candles",
        tmp_path / "store/ticks",
        "--interval",
        "1h",
        "--output",
        tmp_path / "live",
    )
    assert read_table(spark, tmp_path / "live/candles").first()["volume"] == 10
    output_path = run(
        "candles", tmp_path / "store/ticks", "--interval", "1h", "--output", tmp_path
    )
    assert spark.read.parquet(output_path).first()["volume"] == 10
    assert run("current", tmp_path / "candles_1h") == output_path


def test_invalid_input_exits_with_one_line_error(run, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("total", tmp_path / "absent.bin")
    assert capsys.readouterr().err.endswith("absent.bin is missing\n")


def test_start_trades_and_merge_updates(spark, run, awkward_tables, tmp_path):
    run(
        "start-trades",
        f"{awkward_tables}/trade_ticks.parquet",
        "--interval",
        "5m",
        "--output",
        tmp_path,
    )
    run("merge-trades", f"{awkward_tables}/tick_updates.parquet", "--output", tmp_path)
    candles_df = read_table(spark, tmp_path / "candles").drop("trade_date")
    assert_matches_sql(candles_df, REFRESH_CANDLES_SQL, awkward_tables)


def test_start_articles_and_merge_revisions(spark, run, awkward_tables, tmp_path):
    (tmp_path / "dump.txt").write_text("u1\tname\treplaced\nu9\tname\tkept\n")
    run(
        "start-articles",
        tmp_path / "dump.txt",
        "--shards",
        3,
        "--output",
        tmp_path / "store",
    )
    run(
        "merge-articles",
        f"{awkward_tables}/corpus_revisions.parquet",
        "--output",
        tmp_path / "store",
    )
    word_counts = collect_rows(read_table(spark, tmp_path / "store/word_counts"))
    assert {word for word, *_ in word_counts} == {
        "kept",
        "second",
        "version",
        "brand",
        "new",
    }


def test_report(run, tmp_path):
    (tmp_path / "dump.txt").write_text("url\tname\tthe longest the\n")
    assert "|longest|longest|7.0|" in run("report", tmp_path / "dump.txt").replace(
        " ", ""
    )


def test_save_and_show_builtin_query(run, awkward_tables, tmp_path):
    stdout = run("query", "exact_integer_stats", awkward_tables, "--save", tmp_path)
    assert str(2**63 - 1) in stdout
    assert run("show", tmp_path) == stdout


def test_watch_totals_accumulates_new_packed_files(run, tmp_path):
    (tmp_path / "landed").mkdir()
    for name, value in [("first file.bin", 40), ("second.bin", 2)]:
        (tmp_path / "landed" / name).write_bytes(pack_values(value))
        run("watch-totals", tmp_path / "landed", "--output", tmp_path / "store")
    assert "|2|0|2|42|2|40|" in run("show", tmp_path / "store/totals").replace(" ", "")


def test_watch_words_ingests_dumps(run, tmp_path):
    (tmp_path / "landed").mkdir()
    (tmp_path / "landed/dump.txt").write_text("url\tname\tsee e.g. this\n")
    run("watch-words", tmp_path / "landed", "--output", tmp_path / "store")
    assert "|dotted|e.g.|1|1|" in run("show", tmp_path / "store/word_lists").replace(
        " ", ""
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help_text(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out
