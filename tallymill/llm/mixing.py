"""Order training data to match target source weights, using weighted fair queueing.

Each source queues its documents in a seeded random order, reshuffled every epoch. A document's
virtual finish time is its source's cumulative token count, including the document, divided by the
source's target weight. Sorting by finish time interleaves the queues so that *every* contiguous
range of the output has the target mixture. The output is truncated at the token budget.

Only ids and sizes are sorted. Running sums for large sources are computed in blocks, and the
sources table is never collected to the driver.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallymill.functions.times import bucket_index
from tallymill.llm.texts import (
    look_up,
    row_key,
    unique_column_name,
    join_document_results,
    split_words,
)
from tallymill.operators.joins import join_with_skew_handling, join_null_safe
from tallymill.operators.ordered import (
    running_sum,
    split_skewed_groups,
    with_global_running_totals,
)
from tallymill.runtime import (
    materialize,
    get_shuffle_partitions,
    repartition_small_input,
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling and ordering plan for ``docs``."""

    docs: DataFrame
    # One row per input row: key, copy (row number among duplicates), source and size.
    sizes: DataFrame
    # One row per source: source_size, row_count, weight and target.
    sources: DataFrame
    # One row per scheduled occurrence: key, copy, source, size, epoch, finish_time, position and token_offset.
    uses: DataFrame

    def schedule(self) -> DataFrame:
        """Return one row per scheduled document occurrence, with its zero-based ``position`` and token offset."""
        return self.uses.select(
            "position",
            "token_offset",
            "key.doc_id",
            "source",
            "size",
            "epoch",
            "finish_time",
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, its source's size and target, and its scheduled token count (``taken``)."""
        row_positions = self.uses.groupBy("key", "copy").agg(
            sort_array(collect_list("position")).alias("positions")
        )
        joined = join_with_skew_handling(
            self.sizes, self.sources, ["source"], "row_count"
        ).join(row_positions, ["key", "copy"], "left")
        positions = coalesce("positions", array())
        scheduled_tokens = (col("size") * F.size(positions)).alias("taken")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            scheduled_tokens,
            "source",
            positions.alias("positions"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all columns in training order, once per scheduled occurrence."""
        docs = self.docs
        position_col = unique_column_name(self.docs, "place")
        if self.sizes.filter("copy > 1").isEmpty():
            positions = self.uses.groupBy("key").agg(
                collect_list("position").alias("finding")
            )
            scheduled = join_document_results(
                docs, _document_key(), materialize(positions), position_col
            ).withColumn(position_col, explode(position_col))
        else:
            # A duplicated row may have too many positions for a single array or task.
            unique_docs = docs.select(
                _document_key().alias("key"), struct("*").alias("row")
            ).dropDuplicates(["key"])
            docs_with_counts = unique_docs.join(self.uses.groupBy("key").count(), "key")
            scheduled = look_up(
                self.uses.select("key", "position"), docs_with_counts, "key", "count"
            )
            scheduled = scheduled.select("row.*", col("position").alias(position_col))
        # Positions are contiguous from 0, so range partition bounds are known without sampling the texts.
        num_partitions = get_shuffle_partitions(docs.sparkSession)
        partition_id = bucket_index(
            position_col, self.uses.count() // num_partitions + 1
        ).cast("int")
        return (
            scheduled.repartitionById(num_partitions, partition_id)
            .sortWithinPartitions(position_col)
            .drop(position_col)
        )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan a mixture with a token budget of ``budget_share`` times the input token count.

    ``weights`` maps sources to weights; unlisted sources are excluded. A sequence is instead
    assigned round-robin to the sources in code-point order, nulls last. The budget is allocated
    by weight, with each source capped at ``max_epochs`` times its size and any excess
    redistributed to the others. Each source ends up less than one of its documents away from
    its target, and the total never exceeds the budget.

    ``size`` is a row's token count and defaults to its word count. Rows with a null or non-positive
    size count as 0 and are never scheduled. Null is treated as its own source. Duplicate rows count
    separately, and ties are broken by ascending id, so the result is deterministic regardless of
    input partitioning.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and at least one epoch must be allowed"
        )
    size = greatest(F.size(split_words("text")) if size is None else size, lit(0)).cast(
        "long"
    )
    sizes = _with_copy_number(
        materialize(
            repartition_small_input(docs).select(
                _document_key().alias("key"), "source", size.alias("size")
            )
        )
    )
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("row_count")
    )
    weighted = materialize(_with_weights(totals, weights))
    budget = budget_share * (weighted.agg(F.sum("source_size")).first()[0] or 0)
    sources = _with_targets(weighted, budget, max_epochs)

    queued = materialize(_build_fair_queues(sizes, sources, budget, seed))
    order_by = ["finish_time", "key", "copy", "epoch"]
    ranked, _ = with_global_running_totals(
        queued, order_by, position=lit(1), token_offset=col("size")
    )
    zero_based_cols = {
        "position": col("position") - 1,
        "token_offset": col("token_offset") - col("size"),
    }
    return MixPlan(
        docs,
        sizes,
        sources,
        ranked.filter(col("token_offset") <= budget).withColumns(zero_based_cols),
    )


def _document_key() -> Column:
    return row_key("source", "text")


def _with_copy_number(df: DataFrame) -> DataFrame:
    """Add a one-based ``copy`` number to distinguish duplicate rows. Order among duplicates does not matter."""
    if df.groupBy("key").count().filter("count > 1").isEmpty():
        return df.withColumn("copy", lit(1).cast("long"))
    groups = split_skewed_groups(
        materialize(df.withColumn("row", monotonically_increasing_id())),
        ["key"],
        ["row"],
    )
    return materialize(
        groups.with_running(copy=running_sum(lit(1))).rows.select(*df.columns, "copy")
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("Give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        weights_df = sources.sparkSession.createDataFrame(
            list(zip(weights, values)), "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            0.0, "weight"
        )
    ranked, _ = with_global_running_totals(
        sources, [asc_nulls_last("source")], rank=lit(1)
    )
    weight_index = ((col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn("weight", get(lit(values), weight_index)).drop("rank")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate each source's token ``target`` by water-filling until the budget is met or all are exhausted."""
    capacity = (col("source_size") * max_epochs).cast("double")
    tokens_per_weight = 0.0
    while True:
        is_capped = col("weight") * tokens_per_weight >= capacity
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        next_tokens_per_weight = (
            (budget - (capped_tokens or 0)) / float(uncapped_weight)
            if uncapped_weight
            else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, capacity)
            )
        tokens_per_weight = next_tokens_per_weight


def _build_fair_queues(
    sizes: DataFrame, sources: DataFrame, budget: float, seed: int
) -> DataFrame:
    """Return the occurrences that start before their source reaches its target, with virtual finish times."""
    eligible = join_with_skew_handling(
        sizes.filter("size > 0"), sources.filter("target > 0"), ["source"], "row_count"
    )
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")).cast("int"))
    occurrences = eligible.select(
        *sizes.columns, "target", explode(epochs).alias("epoch")
    )
    randomized = materialize(
        occurrences.withColumn("draw", xxhash64(lit(seed), "key", "copy", "epoch"))
    )
    queues = split_skewed_groups(
        randomized, ["source"], ["epoch", "draw", "key", "copy"]
    )
    running_totals = queues.with_running(so_far=running_sum(col("size"))).rows
    finish_time = (col("so_far") / col("target") * budget).alias("finish_time")
    return running_totals.filter("so_far - size < target").select(
        *sizes.columns, "epoch", finish_time
    )
