"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.samples import make_df
from tests.support import get_sample_tables_path

SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two\twords\n",
    "no break spaces \x1c \x00 \u0085 are not white here",
    "ÉCOLE ΟΔΟΣ İstanbul Straße ǅ é 𐐀𐐨 漢字かな 😀👍🏽",
    "it's 12,345.6 #*$%&|<> 'LL <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n \nsame line\r\nsame line",
    "la " * 200,
    "x" * 5_000 + "yz" * 2_000,
]

# Column names the operators use internally, which could collide with columns in an input table.
CONFLICTING_COLUMNS = "key row_key fields finding stays rejected repeats place draw group size count copy hash".split()

words = re.compile(r"[^\x20\x09-\x0D]+").findall


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words. Texts with different seeds share no long passages."""
    rng = random.Random(seed)
    syllables = "ba ko ri tu men sol ar li ven do".split()

    def generate_word(position: int) -> str:
        content_word = "".join(rng.choices(syllables, k=rng.randint(2, 3)))
        word = (
            rng.choice(["the", "of", "a", "in"]) if rng.random() < 0.3 else content_word
        )
        return {0: word.capitalize(), 9: f"{word}."}.get(position % 10, word)

    return " ".join(map(generate_word, range(num_words)))


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame, using a default language and source for rows that omit both."""
    return make_df(
        spark,
        [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows],
        SCHEMA,
    )


def make_edge_case_docs() -> list[tuple]:
    """Return rows with edge-case texts, a very long text, a duplicate row, an ID with two texts, and null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 1)]))
    duplicate_row = (50, generate_text(80, 2))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (50, generate_text(80, 3)),
        (None, generate_text(80, 2)),
        (None, None),
        (-7, generate_text(70, 4)),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add each column in CONFLICTING_COLUMNS, with its own name as the value."""
    return docs_df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_unchanged(result_df: DataFrame) -> None:
    """Assert that the conflicting columns still hold their original values."""
    assert {tuple(row) for row in result_df.select(CONFLICTING_COLUMNS).collect()} == {
        tuple(CONFLICTING_COLUMNS)
    }


def load_sample_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(
        f"{get_sample_tables_path(scale_factor)}/{table_name}.parquet"
    ).to_pylist()
