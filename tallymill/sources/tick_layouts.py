"""Validate the schemas of Parquet inputs from their footers before reading them as ticks."""

import json
from collections import defaultdict
from collections.abc import Collection, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf

from tallymill.runtime import get_parallelism
from tallymill.sources.files import get_file_size, walk_files, is_directory, open_file
from tallymill.sources.listing import list_files_recursively
from tallymill.sources.publishing import resolve_current_paths

# Trade fields, in the column order of the daily archives.
TRADE_FIELDS = {
    "trade_id": "bigint",
    "price": "double",
    "quantity": "double",
    "quote_qty": "double",
    "timestamp": "bigint",
    "is_buyer_maker": "boolean",
    "is_best_match": "boolean",
}

# Reading up to this many footers on the driver is faster than launching tasks for them.
_FEW_FILES = 64
_UNSUPPORTED_TYPE = "unusable"


class Layout(NamedTuple):
    """The Spark read types of a file's tick columns, and its timestamp unit."""

    columns: tuple[tuple[str, str], ...]
    # ``ms``, ``us`` or ``ns`` for typed timestamps. None for plain integers, whose unit the file does not state.
    time_unit: str | None


class TickInput(NamedTuple):
    """An input's status (``ok``, ``missing``, ``empty`` or ``not_ticks``) with its layout or rejection reason."""

    path: str
    status: str
    reason: str | None = None
    layout: Layout | None = None


def inspect_inputs(
    spark: SparkSession, paths: Sequence[str], required: Collection[str]
) -> list[TickInput]:
    """Validate input files and folders, inspecting every file. All files in one input must have the same layout."""
    input_by_root = {
        root: path for path in paths for root in resolve_current_paths(spark, path)
    }
    root_files = ((root, file) for root in input_by_root for file in walk_files(root))
    if len(first_files := list(islice(root_files, _FEW_FILES + 1))) <= _FEW_FILES:
        root_layouts = [
            (root, _inspect_file_layout(file)) for root, file in first_files
        ]
    else:
        files = (
            list_files_recursively(spark, list(input_by_root))
            .dropna()
            .repartition(get_parallelism(spark))
        )
        layout_udf = arrow_udf(
            lambda names: pa.array(map(_inspect_file_layout, names.to_pylist())),
            "string",
        )
        root_layouts = files.select("root", layout_udf("path")).distinct().collect()
    layouts = defaultdict(set)
    for root, layout_json in root_layouts:
        layouts[input_by_root[root]].add(layout_json)
    return [
        _validate_input(
            path, [json.loads(layout) for layout in sorted(layouts[path])], required
        )
        for path in paths
    ]


def _validate_input(
    path: str, layouts: list[dict], required: Collection[str]
) -> TickInput:
    if not layouts and is_directory(path):
        return TickInput(path, "empty", "it holds no file")
    if not layouts:
        return TickInput(path, "missing", "it does not exist")
    for layout in layouts:
        if "status" in layout:
            return TickInput(path, **layout)
        if missing := [name for name in required if name not in layout["columns"]]:
            return TickInput(path, "not_ticks", f"it lacks {', '.join(missing)}")
        if unsupported := [
            name
            for name, dtype in layout["columns"].items()
            if dtype == _UNSUPPORTED_TYPE
        ]:
            return TickInput(
                path, "not_ticks", f"it has the wrong type for {', '.join(unsupported)}"
            )
    if len(layouts) > 1:
        return TickInput(
            path,
            "not_ticks",
            "its files differ in their tick columns; give them one by one",
        )
    return TickInput(
        path,
        "ok",
        layout=Layout(tuple(layouts[0]["columns"].items()), layouts[0]["time_unit"]),
    )


def _inspect_file_layout(path: str) -> str:
    """Return a file's layout or error as JSON, so that results can be deduplicated in a shuffle."""
    if not get_file_size(path):
        return json.dumps({"status": "empty", "reason": "a file has no bytes"})
    try:
        with open_file(path) as file:
            schema = pq.read_metadata(file).schema
    except pa.ArrowInvalid:
        return json.dumps({"status": "not_ticks", "reason": "a file is not Parquet"})
    actual = {field.name.lower(): field.type for field in schema.to_arrow_schema()}
    expected = {"pair": "string", **TRADE_FIELDS}
    columns = {
        name: _resolve_read_type(actual[name], dtype)
        for name, dtype in expected.items()
        if name in actual
    }
    time_unit = getattr(actual.get("timestamp"), "unit", None)
    if time_unit and pa.types.is_timestamp(actual["timestamp"]):
        is_int96 = any(
            column.physical_type == "INT96" and column.path.lower() == "timestamp"
            for column in schema
        )
        columns["timestamp"], time_unit = (
            ("timestamp_ltz", "us") if is_int96 else ("bigint", time_unit)
        )
    return json.dumps({"columns": columns, "time_unit": time_unit})


def _resolve_read_type(actual: pa.DataType, expected: str) -> str:
    actual = actual.value_type if pa.types.is_dictionary(actual) else actual
    if pa.types.is_integer(actual) and expected in ("bigint", "double"):
        return "decimal(20, 0)" if actual == pa.uint64() else "bigint"
    if pa.types.is_decimal(actual) and expected == "double":
        return f"decimal({actual.precision}, {actual.scale})"
    allowed = {
        "double": [pa.float32(), pa.float64()],
        "boolean": [pa.bool_()],
        "string": [pa.utf8(), pa.large_utf8()],
    }
    return expected if actual in allowed.get(expected, []) else _UNSUPPORTED_TYPE
