"""Jobs for article dumps: the corpus report and incrementally updated word counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, struct, xxhash64

from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ranking import get_latest_per_key
from tallymill.operators.text.report import build_corpus_report
from tallymill.operators.text.vocabulary import count_capitalization
from tallymill.runtime import materialize
from tallymill.sources.corpus import read_corpus
from tallymill.sources.store import Store, Table, collect_partition_values

ARTICLES = Table(
    "articles",
    "url string, name string, text string, revised_at timestamp_ntz, revision_id bigint, shard int",
    partition_by="shard",
    key=("shard", "url"),
)
# ``previous_count`` is the word's count before the last refresh that changed an article.
WORD_COUNTS = Table(
    "word_counts",
    "word_lower string, total_count bigint, capitalized_count bigint, previous_count bigint",
)

DEFAULT_SHARDS = 16

_VERSION_COLUMNS = ["revised_at", "revision_id"]
_SHARDS_KEY = "shards"


def report(spark: SparkSession, path: str, basic: bool = False) -> DataFrame:
    """Compute the six word statistics for the dump at ``path``; see ``build_corpus_report``."""
    return build_corpus_report(read_corpus(spark, path), basic)


def initialize_store(
    articles: DataFrame, folder: str, num_shards: int = DEFAULT_SHARDS
) -> None:
    """Overwrite a store with the given articles and their word counts.

    Articles are hash-partitioned by URL into ``num_shards`` partitions. With more shards, a small
    batch of revisions reads less data.
    """
    store = Store(articles.sparkSession, folder)
    store.clear()
    null_version = {
        "revised_at": lit(None).cast("timestamp_ntz"),
        "revision_id": lit(None).cast("bigint"),
    }
    store.append(
        ARTICLES, articles.withColumns({**null_version, "shard": _shard_id(num_shards)})
    )
    store.append(
        WORD_COUNTS,
        count_capitalization(articles).withColumn("previous_count", col("total_count")),
    )
    store.set_mark(_SHARDS_KEY, num_shards)
    store.commit()


def apply_revisions(revisions: DataFrame, folder: str) -> None:
    """Upsert the latest revision for each URL, and update the word counts in the same commit.

    Only added texts are written, and only added and removed texts are tokenized. Revisions
    that are not newer than the stored article are ignored, so the operation is idempotent.
    """
    store = Store(revisions.sparkSession, folder)
    num_shards = store.mark(_SHARDS_KEY)
    if num_shards is None:
        raise FileNotFoundError(f"No article store at {folder}")
    revisions = revisions.withColumn("shard", _shard_id(num_shards))
    affected_shards = collect_partition_values(revisions, "shard")
    added = materialize(
        _filter_newer_revisions(
            get_latest_per_key(revisions, ["url"], _VERSION_COLUMNS),
            store.read(ARTICLES, affected_shards),
        )
    )
    if added.isEmpty():
        return
    urls = broadcast_if_small(added.select("url"))
    removed = store.read(
        ARTICLES,
        affected_shards,
        only=lambda articles: articles.join(urls, "url", "left_semi"),
    )
    store.replace(
        WORD_COUNTS, _apply_count_deltas(store.read(WORD_COUNTS), added, removed)
    )
    store.revise(ARTICLES, added)
    store.commit()


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Read a store's word counts."""
    return Store(spark, folder).read(WORD_COUNTS)


def _filter_newer_revisions(
    revisions: DataFrame, stored_articles: DataFrame
) -> DataFrame:
    version = struct(*_VERSION_COLUMNS)
    stored_versions = stored_articles.filter(isnotnull("revision_id")).select(
        "url", version.alias("stored_version")
    )
    is_newer = isnull("stored_version") | (version > col("stored_version"))
    return revisions.join(stored_versions, "url", "left").filter(is_newer)


def _apply_count_deltas(
    counts: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    signed_texts = added.select("text", lit(1).alias("sign")).union(
        removed.select("text", lit(-1))
    )
    deltas = count_capitalization(signed_texts, col("sign")).withColumn(
        "previous_count", lit(0)
    )
    return (
        counts.withColumn("previous_count", col("total_count"))
        .unionByName(deltas)
        .groupBy("word_lower")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("total_count", "capitalized_count", "previous_count")
            )
        )
        .filter(col("total_count") > 0)
    )


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("url"), lit(num_shards)).cast("int")
