"""Reference parser for the sample archives. Parses line by line using only the standard library."""

import datetime as dt
import io
import re
import zipfile
import zlib
from typing import NamedTuple

import pyarrow.parquet as pq


class Archive(NamedTuple):
    status: str
    trades: list[tuple]
    # (failure reason, HTTP status, malformed line count, first malformed line number)
    fault: tuple | None = None


def load_archives(data_dir: str) -> dict[tuple[str, dt.date], Archive]:
    """Load all recorded archives dated 2025, keyed by (pair, date)."""
    archives = {}
    for response in pq.read_table(f"{data_dir}/trade_archives.parquet").to_pylist():
        if path_match := re.fullmatch(
            r"(.+)/(\1-trades-(2025-\d\d-\d\d))\.zip", response["archive_path"]
        ):
            archives[path_match[1], dt.date.fromisoformat(path_match[3])] = (
                _parse_archive(response, f"{path_match[2]}.csv")
            )
    return archives


def load_requested_archives(data_dir: str) -> dict[tuple[str, dt.date], Archive]:
    """Load the requested pairs' archives for the first two weeks of 2025, marking absent ones as missing."""
    raw_pairs = pq.read_table(f"{data_dir}/pair_requests.parquet")["pair"].to_pylist()
    pairs = {(raw_pair or "").strip().upper() for raw_pair in raw_pairs} - {""}
    requested_keys = [
        (pair, dt.date(2025, 1, day)) for pair in pairs for day in range(1, 15)
    ]
    archives = load_archives(data_dir)
    return {
        key: archives.get(key, Archive("missing", [], ("absent", None, None, None)))
        for key in requested_keys
    }


def _parse_archive(response: dict, member_name: str) -> Archive:
    def make_failed_archive(reason: str, bad_line_numbers: list[int] = ()) -> Archive:
        fault = (
            reason,
            response["http_status"],
            len(bad_line_numbers) or None,
            min(bad_line_numbers, default=None),
        )
        return Archive("missing" if reason == "bad_status" else "error", [], fault)

    if response["http_status"] != 200:
        return make_failed_archive(
            "no_answer" if response["http_status"] is None else "bad_status"
        )
    if not zipfile.is_zipfile(content := io.BytesIO(response["content"])):
        return make_failed_archive("not_zip")
    try:
        lines = re.split(
            r"\r?\n",
            zipfile.ZipFile(content).read(member_name).decode(errors="replace"),
        )
    except KeyError:
        return make_failed_archive("no_member")
    except (zipfile.BadZipFile, zlib.error):
        return make_failed_archive("damaged")
    trades, bad_line_numbers = [], []
    for line_number, line in enumerate(lines, 1):
        try:
            trades += [_parse_trade(line)] if line else []
        except (KeyError, ValueError):
            bad_line_numbers.append(line_number)
    return (
        make_failed_archive("bad_lines", bad_line_numbers)
        if bad_line_numbers
        else Archive("ok", trades)
    )


def _parse_trade(line: str) -> tuple:
    parsers = [int, float, float, float, int, _parse_bool, _parse_bool]
    return tuple(
        parse(field) if field else None
        for parse, field in zip(parsers, line.split(","), strict=True)
    )


def _parse_bool(field: str) -> bool:
    return {"true": True, "false": False}[field.lower()]
