"""Queries that run the LLM operators with production settings on a directory's ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, format_string, sha2

from tallymill.llm.bpe import build_lexicon, encode
from tallymill.llm.languages import fit_language_model
from tallymill.llm.mixing import MixPlan, mix_sources
from tallymill.llm.quality_classifier import fit_quality_classifier
from tallymill.llm.quality_rules import evaluate_documents
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.simhash import find_near_duplicate_groups
from tallymill.llm.texts import split_words
from tallymill.llm.token_counts import UnigramVocabulary, count_tokens
from tallymill.llm.word_tokenizer import WordTokenizer
from tallymill.sources.inputs import get_table_path

# File names relative to the directory set by TOKENIZER_DIR.
PIECE_VOCABULARY = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the ``documents`` table in ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def build_standard_mix(docs: DataFrame) -> MixPlan:
    """Build a mix with source weights cycling through 5, 2 and 1, a 1.5x corpus budget and at most two epochs."""
    return mix_sources(docs, weights=(5, 2, 1), budget_share=1.5, max_epochs=2)


def with_round_trip(docs: DataFrame, ids_column: str = "token_ids") -> DataFrame:
    """Encode with the standard tokenizer, adding the token ids, ``n_tokens`` and the ``decoded`` text."""
    return encode(
        docs,
        build_lexicon(docs, WordTokenizer(WORD_TOKENIZER)),
        (ids_column, "decoded"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tokens in each document's optimal unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(PIECE_VOCABULARY)
    return count_tokens(read_documents(spark, sf_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, whether it fails the base rules, and whether it is kept."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    evaluated = evaluate_documents(read_documents(spark, sf_dir))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a classifier trained on heuristic labels for the same documents."""
    docs = read_documents(spark, sf_dir)
    return (
        fit_quality_classifier(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. One third, selected by id hash, is ``held_out`` from training."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, sf_dir).withColumn("held_out", held_out)
    model = fit_language_model(docs.filter("not held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, sf_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages found in earlier documents and return word counts and a digest of the remaining words."""
    digest = sha2(array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "n_removed", digest
    )


SUBSTRING_DEDUP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row, doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), windows AS (
    SELECT row, doc_id, place, md5(array_to_string(list(word) OVER ahead, ' ')) AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY place + 49 <= n
), repeated AS (
    SELECT row, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), kept AS (
    SELECT words.row, count(*) AS n, string_agg(word, ' ' ORDER BY words.place) AS text
    FROM words ASOF LEFT JOIN repeated ON words.row = repeated.row AND words.place >= repeated.place
    WHERE repeated.place IS NULL OR words.place > repeated.place + 49
    GROUP BY words.row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(kept.n, 0) AS n_removed,
       sha256(coalesce(kept.text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the standard mix uses from each document and its positions in the mix order."""
    return build_standard_mix(read_documents(spark, sf_dir)).usage()


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    digests = sha2("packed_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return with_round_trip(read_documents(spark, sf_dir), "packed_ids").select(
        "doc_id", "n_tokens", *digests
    )
