"""Counts of how often each article's name is mentioned in other articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bit_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    posexplode_outer,
    size,
    transform,
    xxhash64,
)

from tallymill.functions.words import without_final_dots, extract_words
from tallymill.operators.joins import join_with_skew_handling, broadcast_if_small
from tallymill.runtime import materialize

# Number of hash buckets for names and their first words. Bounds the size of the broadcast tables.
_NUM_BUCKETS = 1 << 19


def article_mentions(articles: DataFrame, id_column: str) -> DataFrame:
    """Count phrase matches of each article's ``name`` in articles with a different ``url``.

    ``mention_count`` is the number of matches, which may overlap, and ``line_count`` is the number of
    articles with a match. Words must match exactly, apart from trailing dots. Articles whose name
    has no words are omitted.

    Article text is never shuffled: only candidate phrases with the first-word bucket and word count
    of a name are extracted. Mentions under an article's own URL are subtracted from the total for
    its name, which avoids a many-to-many join between articles that share a name and its mentions.
    """
    names = articles.select(id_column, "url", _tokenize("name").alias("words")).filter(
        size("words") > 0
    )
    names = materialize(names.withColumn("name", array_join("words", " ")))
    name_lengths = names.groupBy(_hash_bucket(col("words")[0])).agg(
        collect_set(size("words")).alias("lengths")
    )

    tokens = articles.select(id_column, "url", _tokenize("text").alias("words")).select(
        "*", posexplode_outer("words")
    )
    phrase_starts = tokens.select("*", _hash_bucket(col("col"))).join(
        broadcast(name_lengths), "bucket"
    )
    phrase = array_join(F.slice("words", col("pos") + 1, col("length")), " ").alias(
        "name"
    )
    spans = phrase_starts.withColumn("length", explode("lengths")).filter(
        "pos + length <= size(words)"
    )
    candidates = _apply_bloom_filter(spans.select(id_column, "url", phrase), names)
    mentions = candidates.join(
        broadcast_if_small(names.select("name").distinct()), "name", "left_semi"
    )
    per_url = mentions.groupBy("name", "url", id_column).count().groupBy("name", "url")
    per_url = materialize(
        per_url.agg(F.sum("count").alias("mentions"), count("*").alias("lines"))
    )

    totals = per_url.groupBy("name").agg(
        F.sum("mentions").alias("all_mentions"), F.sum("lines").alias("all_lines")
    )
    totals = totals.join(names.groupBy("name").count(), "name")
    counts = join_with_skew_handling(names, totals, ["name"], "count", "left").join(
        per_url, ["name", "url"], "left"
    )
    return counts.fillna(0, ["mentions", "lines", "all_mentions", "all_lines"]).select(
        id_column,
        "name",
        (col("all_mentions") - col("mentions")).alias("mention_count"),
        (col("all_lines") - col("lines")).alias("line_count"),
    )


def _apply_bloom_filter(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """Prefilter phrases with a Bloom filter of the names, to reduce the shuffle when there are many names.

    Each name sets two of its bucket's 64 bits, and a phrase passes if both of its bits are set.
    A few false positives may pass, but there are no false negatives.
    """
    bit1, bit2 = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(lit(seed), "name"))
        for seed in (1, 2)
    )
    bucket = _hash_bucket(col("name"))
    mask = bit1.bitwiseOR(bit2)
    bloom_filter = names.groupBy(bucket).agg(bit_or(mask).alias("bits"))
    joined = phrases.select("*", bucket).join(broadcast(bloom_filter), "bucket")
    return joined.filter(col("bits").bitwiseAND(mask) == mask).select(phrases.columns)


def _tokenize(column: str) -> Column:
    return array_remove(transform(extract_words(column), without_final_dots), "")


def _hash_bucket(value: Column) -> Column:
    return pmod(xxhash64(value), lit(_NUM_BUCKETS)).alias("bucket")
