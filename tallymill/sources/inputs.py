"""Standard input tables, each stored as a ``NAME.parquet`` file or directory under one input directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.ticks import TICK_SCHEMA, UPDATE_SCHEMA

SCHEMAS = {
    "trade_ticks": TICK_SCHEMA,
    "tick_updates": UPDATE_SCHEMA,
    "trade_archives": "archive_path string, http_status int, content binary",
    "pair_requests": "request_id bigint, pair string",
    "packed_files": "file_name string, content binary",
    "raw_integers": "row_id bigint, value bigint",
    "corpus_lines": "line_id bigint, line string",
    "corpus_revisions": "revision_id bigint, revised_at timestamp_ntz, line string",
    "documents": "doc_id bigint, text string, lang string",
}


def get_table_path(folder: str, table_name: str) -> str:
    """Return the path of a table under ``folder``."""
    return f"{folder}/{table_name}.parquet"


def read_input_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a standard input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(folder, table_name)
    )
