"""Builders for small test datasets. All trades, articles and corrupt files are synthetic."""

import datetime as dt
import io
import random
import struct
import zipfile
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.functions.times import DAY, HOUR, MINUTE, SECOND
from tallymill.sources.inputs import SCHEMAS
from tallymill.sources.ticks import TICK_SCHEMA

NEW_YEAR_MICROS = 1_735_689_600 * SECOND


class Tick(NamedTuple):
    pair: str = "AAABBB"
    trade_id: int | None = 1
    price: float | None = 100.0
    quantity: float | None = 1.0
    quote_qty: float | None = None
    timestamp: int | None = NEW_YEAR_MICROS
    is_buyer_maker: bool | None = True
    is_best_match: bool | None = True


def micros_to_datetime(micros: int) -> dt.datetime:
    """Convert epoch microseconds to a naive datetime."""
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


def update(tick: Tick, update_id: int, received_micros: int) -> tuple:
    """Build an update record from a tick, an update ID and the time it was received."""
    return (*tick, update_id, micros_to_datetime(received_micros))


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = TICK_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    return make_df(spark, list(enumerate(texts)), "doc_id bigint, text string")


def write_rows(path: Path, rows: list[tuple], schema: str = TICK_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> None:
    """Write every standard table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(output_dir / f"{name}.parquet", tables.get(name, []), schema)


def pack_values(*values: int) -> bytes:
    return struct.pack(f">{len(values)}I", *values)


def make_zip_bytes(
    members: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_edge_case_ticks() -> list[Tick]:
    """Generate shuffled ticks that cover edge cases.

    Includes ties, bucket boundaries, nulls, zeros, price spikes, duplicates, extreme IDs,
    pre-epoch timestamps and many trades sharing one timestamp.
    """
    rng = random.Random(7)
    time_deltas = [0, 0, 0, 1, SECOND - 1, SECOND, 10 * SECOND, 10 * SECOND + 1]
    time_deltas += [MINUTE, 5 * MINUTE, HOUR, 5 * HOUR, -MINUTE]
    pair_specs = [
        ("HOT", 2**31 - 60, NEW_YEAR_MICROS, 260),
        ("ÉTÉ", -40, NEW_YEAR_MICROS + HOUR, 120),
        ("OLD", 2**62, -DAY, 110),
        ("", 1, NEW_YEAR_MICROS, 100),
        ("ONCE", 1, NEW_YEAR_MICROS, 1),
    ]
    ticks = []
    for pair, trade_id, timestamp, tick_count in pair_specs:
        base_price = 100.0
        for i in range(tick_count):
            trade_id += rng.choice([1] * 12 + [2, 2**40])
            timestamp += (
                0 if pair == "HOT" and 100 < i < 160 else rng.choice(time_deltas)
            )
            base_price += rng.choice([-0.5, -0.25, 0, 0, 0.25, 0.5])
            price = rng.choice(
                [base_price] * 25 + [None, 0.0, base_price * 1.5, base_price / 2]
            )
            quantity = rng.choice([None, 0.0, 1e-9, 0.5, 2.0, 2.0, 30.0, 1e9])
            quote_qty = rng.choice([None, 1.0] + [(price or 0) * (quantity or 0)] * 6)
            is_buyer_maker = rng.choice([True, True, True, False, None])
            ticks.append(
                Tick(
                    pair,
                    trade_id,
                    price,
                    quantity,
                    quote_qty,
                    timestamp,
                    is_buyer_maker,
                    rng.choice([True, None]),
                )
            )
    ticks += [
        Tick("FLAT", hour, timestamp=NEW_YEAR_MICROS + hour * HOUR)
        for hour in range(30)
    ]
    ticks += [tick._replace(pair="TWIN") for tick in ticks if tick.pair == ""]
    ticks += [Tick("UNPRICED", price=None, quantity=None, is_buyer_maker=None)]
    ticks += rng.sample(ticks, 40) + [ticks[5]] * 80
    rng.shuffle(ticks)
    return ticks


def make_steady_ticks() -> list[Tick]:
    """Generate ticks for one high-volume pair and one low-volume pair.

    The high-volume pair trades across midnight, with at most two distinct trades per timestamp.
    """
    rng = random.Random(12)
    ticks = [
        Tick(
            "BUSY",
            trade_id,
            price=100 + rng.randrange(12) / 4,
            quantity=rng.choice([None, 0.5, 7.0, 40.0]),
            timestamp=NEW_YEAR_MICROS - HOUR + trade_id // 2 * 20 * SECOND,
            is_buyer_maker=rng.random() < 0.8,
        )
        for trade_id in rng.sample(range(500), 450)
    ]
    return [*ticks, *ticks[::9], Tick("QUIET")]


def make_edge_case_updates() -> list[tuple]:
    """Generate tick updates that cover edge cases.

    Includes duplicates, corrections, trade date changes, conflicting versions received
    at the same time, and inserts.
    """
    rng = random.Random(8)
    trades = sorted(set(make_edge_case_ticks()), key=lambda tick: tick[:2])
    ticks_to_shift = (tick for tick in trades if tick.pair in ("OLD", "ONCE"))
    versions = [
        tick._replace(timestamp=tick.timestamp + 9 * DAY) for tick in ticks_to_shift
    ]
    for tick in rng.choices(trades[:90], k=80):
        overrides = rng.choice(
            [
                {},
                {"price": None},
                {"quantity": 7.0},
                {"timestamp": tick.timestamp + HOUR},
            ]
        )
        versions.append(tick._replace(**overrides))
    versions += [Tick("NEW", rng.randrange(20), rng.uniform(1, 2)) for _ in range(30)]
    updates = [
        update(tick, update_id, NEW_YEAR_MICROS + rng.randrange(3) * DAY)
        for update_id, tick in enumerate(versions)
    ]
    return updates + updates[::7]


def make_edge_case_archives() -> list[tuple]:
    """Build archive responses that cover edge cases.

    Includes tied IDs and timestamps, empty fields, a trade outside its archive's date,
    a day with no trades, millisecond timestamps, and failed or malformed responses.
    """

    def make_archive_row(
        day: str, *lines: str, http_status: int | None = 200, pair: str = "AAABBB"
    ) -> tuple:
        stem = f"{pair}-trades-{day}"
        return (
            f"{pair}/{stem}.zip",
            http_status,
            make_zip_bytes({f"{stem}.csv": "\r\n".join(lines)}),
        )

    line = f"7,2.5,4,10,{NEW_YEAR_MICROS},True,true"
    return [
        make_archive_row(
            "2024-12-31", f"6,2.5,4,10,{NEW_YEAR_MICROS // 1000 - 1},True,True"
        ),
        make_archive_row(
            "2025-01-01",
            line,
            "",
            line,
            line.replace("2.5", "1.5"),
            line[1:],
            "9,3,1,3,,False,",
        ),
        make_archive_row(
            "2025-01-02",
            f"10,,1,,{NEW_YEAR_MICROS + 1},,",
            f"11,4,,,{NEW_YEAR_MICROS + DAY},False,False",
        ),
        make_archive_row("2025-01-03"),
        make_archive_row("2025-01-04", line, "broken"),
        make_archive_row("2025-01-05", line, http_status=503),
        make_archive_row("2025-01-06", line, http_status=None),
        make_archive_row("2025-01-09", ",,,,,,"),
        make_archive_row(
            "2025-01-14", f"40,1,1,1,{(NEW_YEAR_MICROS + 13 * DAY) // SECOND},True,True"
        ),
        make_archive_row("2025-01-15", line),
        make_archive_row("2025-01-01", line, pair="UNASKED"),
        ("AAABBB/AAABBB-trades-2025-01-07.zip", 200, None),
        ("index.html", 200, b"<html>"),
    ]


def make_edge_case_texts() -> list[str]:
    """Generate texts in several Unicode scripts with unusual whitespace, punctuation and casing."""
    rng = random.Random(9)
    vocabulary = (
        "The the the THE (the) don't cat cats — - . .. Song Li. А. В. А.В. U.S. e.g. Т.п. т.п. др. Др. пр. и "
        "Москва Москва москва москвы москвыч москвичи Москва. Ёлка Émile ǅhelo ǅ. Ⅻ Ⅳ. 𐐀𐐨𐐨𐐨𐐨 é. 枼琠. "
        "1,5 3.14 snake_case well-known a b «Γομο» Иванов... table tables tablet tablets"
    ).split(" ")
    separators = [" "] * 8 + ["  ", "\v", "\f", " "]
    texts = [
        "".join(
            rng.choice(vocabulary) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )
        for _ in range(30)
    ]
    return [
        *texts,
        texts[0],
        " leading space",
        "",
        "— —",
        "и др. " * 40,
        "Long " * 3000,
        "Long " * 3000,
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(10)
    texts = make_edge_case_texts()
    lines = [f"u{i % 25}\tName\t{text}" for i, text in enumerate(texts)]
    lines += ["", "no tabs", "u1\tno text", 'u2\t"open quote\ta \\ b\tfourth field']
    revisions = ["u1\tName\tfirst version", "u1\tName\tSecond version", "u2\tName\t"]
    revisions += ["new\tName\tBrand new", ""]
    packed_files = {
        "missing": None,
        "empty": b"",
        "misaligned": pack_values(1) + b"\xff",
        "a/../odd name%20.bin": pack_values(0, 1, 256, 2**31, 2**32 - 1),
        "_zeros": pack_values(*[0] * 400),
        "zeros again": pack_values(*[0] * 400),
        "unfinished": pack_values(9, 0, 3, 0, 0),
        "uniform": pack_values(*(rng.getrandbits(32) for _ in range(500))),
    }
    raw_integers = [
        None,
        -1,
        0,
        256,
        256,
        2**32 - 1,
        2**32,
        2**63 - 1,
        2**63 - 1,
        2**63 - 1,
        -(2**63),
    ]
    return {
        "trade_ticks": make_edge_case_ticks(),
        "tick_updates": make_edge_case_updates(),
        "trade_archives": make_edge_case_archives(),
        "pair_requests": list(enumerate([" aaabbb ", "AAABBB", "\tc d\n", None, " "])),
        "packed_files": list(packed_files.items()),
        "raw_integers": list(enumerate(raw_integers)),
        "corpus_lines": list(enumerate(lines)),
        "corpus_revisions": [
            (i, micros_to_datetime(NEW_YEAR_MICROS), line)
            for i, line in enumerate(revisions)
        ],
        "documents": [
            (doc_id, text, rng.choice(["en", "EN", None]))
            for doc_id, text in enumerate(texts)
        ]
        + [(-1, None, "mute"), (-2, None, "en")],
    }
