"""Readers for article dumps: UTF-8 text with one article per line, as tab-separated URL, name and text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, monotonically_increasing_id, size, split

from tallymill.runtime import repartition_small_input
from tallymill.sources.inputs import read_input_table


def parse_articles(lines: DataFrame) -> DataFrame:
    """Replace the ``line`` column with ``url``, ``name``, ``text`` and ``field_count``.

    Missing fields are null, and fields after the third are dropped. Quotes and backslashes
    are literal characters, so a CSV reader is not suitable.
    """
    fields = split("line", "\t")
    columns = {
        name: get(fields, index) for index, name in enumerate(["url", "name", "text"])
    }
    return lines.withColumns({**columns, "field_count": size(fields)}).drop("line")


def read_article_table(
    spark: SparkSession, folder: str, table_name: str = "corpus_lines"
) -> DataFrame:
    """Read an input table of dump lines and parse them into articles."""
    return parse_articles(
        repartition_small_input(read_input_table(spark, folder, table_name))
    )


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a dump file or directory as articles, assigning each line a unique ``doc_id``.

    The IDs depend on the input splits, so write the result out if they must be stable.
    """
    lines = spark.read.text(str(path)).select(
        monotonically_increasing_id().alias("doc_id"), col("value").alias("line")
    )
    return parse_articles(repartition_small_input(lines))
