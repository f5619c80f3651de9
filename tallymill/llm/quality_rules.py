"""Filter out documents whose text statistics are outliers for their language and source.

Fixed thresholds do not generalize across languages and sources. Each group's thresholds are instead
derived from a minimum covariance determinant (MCD) estimate, which is robust to outliers.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    isnull,
    lit,
    log,
    sqrt,
    to_json,
    when,
)

from tallymill.llm.kernels.concentration import chi_squared_quantile
from tallymill.llm.kernels.measures import MEASURES
from tallymill.llm.measures import safe_ratio, with_measures
from tallymill.llm.robust import BLOCK_ROWS, mahalanobis, fit_robust_estimates
from tallymill.llm.texts import row_key, unique_column_name, join_document_results
from tallymill.operators.joins import join_with_skew_handling
from tallymill.runtime import materialize


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering."""

    # Base rules, applied to every group.
    fewest_words: int = 50
    most_repeat_percent: int = 50
    # Fraction of each group used for the robust estimate. The rest may be outliers.
    support: float = 0.6
    # Fraction of normally distributed vectors that would be kept.
    confidence: float = 0.9999
    # Sources with fewer documents than this are pooled within their language.
    fewest_group_rows: int = 30
    block_rows: int = BLOCK_ROWS


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``with_measures`` counts, ``base_failed``, ``distance`` and ``kept`` for each row.

    Documents that are too short (including null and empty texts) or too repetitive fail the base
    rules and get a null ``distance``. The rest contribute to the estimate for their ``lang`` and
    ``source``, and are kept if their Mahalanobis distance from it is within the confidence bound.
    Null is treated as its own language or source. Duplicate rows count separately and get identical
    results, and the only document in a group is kept. Other columns are ignored.
    """
    return _evaluate_rules(docs, rules).select(
        "key.doc_id", *MEASURES, "base_failed", "distance", "kept"
    )


def drop_outliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as kept, with all their columns."""
    rejected = (
        _evaluate_rules(docs, rules)
        .filter("not kept")
        .select("key", lit(True).alias("finding"))
    )
    flag_col = unique_column_name(docs, "rejected")
    return (
        join_document_results(
            docs, _document_key(), materialize(rejected.distinct()), flag_col
        )
        .filter(isnull(flag_col))
        .drop(flag_col)
    )


def _document_key() -> Column:
    return row_key("lang", "source", "text")


def _transformed_statistics() -> list[tuple[Column, float]]:
    """Return the transformed statistics, each with a minimum scale that applies to every group.

    The arcsine square root transform stabilizes the variance of proportions. The repetition scales
    are just large enough to accept valid prose with a repeated line, which raises both repetition ratios.
    """

    def arcsine_ratio(numerator: str, denominator: str) -> Column:
        return asin(sqrt(safe_ratio(numerator, denominator)))

    return [
        (log(safe_ratio("word_chars", "n_words")), 0.08),
        (arcsine_ratio("n_letters", "word_chars"), 0.08),
        (arcsine_ratio("n_capitals", "n_letters"), 0.08),
        (arcsine_ratio("n_symbols", "word_chars"), 0.03),
        (arcsine_ratio("n_short_words", "n_words"), 0.08),
        (arcsine_ratio("n_repeat_words", "n_words"), 0.18),
        (arcsine_ratio("n_dup_lines", "n_lines"), 0.18),
    ]


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    base_failed = (col("n_words") < rules.fewest_words) | (
        100 * col("n_repeat_words") > rules.most_repeat_percent * col("n_words")
    )
    doc_stats = with_measures(docs.select("doc_id", "lang", "source", "text"))
    doc_stats = materialize(
        doc_stats.select(_document_key().alias("key"), "lang", "source", *MEASURES)
    )
    doc_stats = doc_stats.withColumn("base_failed", base_failed | (col("n_words") == 0))

    features, min_scales = zip(*_transformed_statistics())
    valid_docs = _with_groups(
        doc_stats.filter("not base_failed"), rules.fewest_group_rows
    )
    vectors = materialize(valid_docs.withColumn("vector", array(*features)))
    estimates = fit_robust_estimates(
        vectors, min_scales, rules.support, rules.block_rows
    )
    distance = mahalanobis("vector", len(features)).alias("distance")
    scored_docs = join_with_skew_handling(vectors, estimates, ["group"], "size").select(
        *doc_stats.columns, distance
    )

    max_distance = math.sqrt(chi_squared_quantile(rules.confidence, len(features)))
    all_docs = scored_docs.unionByName(
        doc_stats.filter("base_failed"), allowMissingColumns=True
    )
    return all_docs.withColumn(
        "kept", coalesce(col("distance") <= max_distance, lit(False))
    )


def _with_groups(df: DataFrame, min_rows: int) -> DataFrame:
    with_counts = join_with_skew_handling(
        df, df.groupBy("lang", "source").count(), ["lang", "source"], "count"
    )
    group_key = when(col("count") >= min_rows, array("lang", "source")).otherwise(
        array("lang")
    )
    return with_counts.withColumn("group", to_json(group_key)).drop("count")
