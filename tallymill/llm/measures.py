"""Per-document text statistics used by quality rules and labellers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, try_divide

from tallymill.llm.kernels.measures import MEASURES, measure
from tallymill.llm.texts import (
    prepare_arrow_batches,
    sanitize_text,
    make_text_udf,
    with_struct_fields,
)


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the following count columns, all 0 for null text. Existing columns with these names are replaced.

    ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace
    ``word_chars``, ``n_letters``, ``n_capitals``: code points, letters and uppercase letters in those words
    ``n_symbols``: occurrences of the characters ``# * $ % & | < >``
    ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    ``n_repeat_words``: words in a trigram that occurs more than once in the text
    ``n_sentences``: words that end in sentence-ending punctuation
    ``n_short_words``: purely alphabetic words of up to three letters
    """
    schema = ", ".join(f"{name} long" for name in MEASURES)
    return with_struct_fields(
        prepare_arrow_batches(docs), make_text_udf(measure, schema)(sanitize_text())
    )


def safe_ratio(numerator: str, denominator: str) -> Column:
    """Divide two count columns, returning 0 when the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))
