"""Top-k operators. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``."""
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row that sorts highest by ``version_cols``."""
    return get_top_k_per_group(
        df, keys, [desc(column) for column in version_cols], 1
    ).drop("place")


def rank_top_k(df: DataFrame, name_col: str, score_col: str, k: int) -> DataFrame:
    """Return the rank (``place``), name and score of the top ``k`` rows, breaking ties by ascending name."""
    top_k = df.orderBy(desc(score_col), name_col).limit(k)
    entries = sort_array(
        collect_list(struct((-col(score_col)).alias("order"), name_col, score_col))
    )
    ranked = top_k.agg(entries.alias("entries")).select(
        posexplode("entries").alias("index", "entry")
    )
    return ranked.select(
        (col("index") + 1).alias("place"), f"entry.{name_col}", f"entry.{score_col}"
    )
