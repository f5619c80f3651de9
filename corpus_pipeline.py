"""Five-stage pipeline that turns raw documents into the token ids of a training mixture.

Every stage takes the Spark session, the previous stage's output, and the input table directory.
All stages but the last preserve their input columns.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from tallymill.llm.quality_rules import drop_outliers
from tallymill.llm.queries import read_documents, with_round_trip, build_standard_mix
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.llm.texts import unique_column_name
from tallymill.runtime import SESSION_SETTINGS, scratch_folder
from tallymill.sources.tables import write_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return drop_outliers(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that lose all their words."""
    n_words_col = unique_column_name(docs, "n_words")
    n_removed_col = unique_column_name(docs, "n_removed")
    deduplicated = remove_repeats(docs, count_names=(n_words_col, n_removed_col))
    has_removals = col(n_removed_col) > 0
    result = deduplicated.filter(
        ~has_removals | (col(n_removed_col) < col(n_words_col))
    )
    if "n_chars" in docs.columns:
        result = result.withColumn(
            "n_chars", when(has_removals, length("text")).otherwise(col("n_chars"))
        )
    return result.drop(n_words_col, n_removed_col)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the mixture's documents in training order. A document sampled twice has two rows."""
    return build_standard_mix(docs).documents()


def encode_to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 digest of the decoded text."""
    digest = sha2("decoded", 256).alias("decoded_sha256")
    return with_round_trip(docs).select(
        "doc_id", "source", "n_tokens", "token_ids", digest
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared scratch folder."""
    docs = read_documents(spark, sf_dir)
    folder = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line, and write its result as a table."""
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mixture."
    )
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="folder for the token ids")
    args = parser.parse_args()
    spark = SparkSession.builder.config(map=SESSION_SETTINGS).getOrCreate()
    write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
