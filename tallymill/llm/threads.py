"""Reconstruct conversation threads from messages whose only link to a parent is quoted text.

Each message is split by quote level into unquoted and quoted text. Passages are normalised and
hashed, and each quoted passage is joined to the latest earlier message that contains it unquoted.
This resolves a reply if passages unique to one candidate guarantee that it outscores all others.
For the remaining replies, earlier messages are scored until no unscored one could be a better parent.
Messages are first numbered in send order, so each passage is shuffled as just a few integers.

Input columns are ``message_id``, ``role``, ``text``, and ``sent_at`` (any orderable type).
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    format_string,
    greatest,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.kernels.lists import to_list_array
from tallymill.llm.kernels.quotes import hash_passages, quote_levels
from tallymill.llm.texts import (
    prepare_arrow_batches,
    look_up,
    sanitize_text,
    make_text_udf,
)
from tallymill.operators.graphs import find_forest_roots
from tallymill.operators.joins import broadcast_if_small
from tallymill.operators.ordered import last_non_null, running_sum, split_skewed_groups
from tallymill.runtime import materialize, create_empty_df

# Chat template for a single turn; the placeholders are its role and text.
TURN_FORMAT = "<|im_start|>%s\n%s<|im_end|>\n"
UNKNOWN_ROLE = "unknown"
TURNS_PER_PART = 256

# Passages are stored as three parallel arrays, which are far more compact than an array of structs.
_PASSAGE_FIELDS = ("level", "passage", "weight")
_PARSED_SCHEMA = "text string, level array<int>, passage array<long>, weight array<int>"
# One matching byte of a parent's unquoted text outweighs all matches in its quoted text.
_UNQUOTED_TEXT_FACTOR = 1 << 32
# Factor by which the lookback grows on each iteration of the parent search.
_STEP_GROWTH = 16


def link_replies(messages: DataFrame, scope_cols: Sequence[str] = ()) -> DataFrame:
    """Return one row per message with its conversation, zero-based ``turn``, parent and unquoted text.

    The parent is the message that matches the most text at the shallowest traceable quote level,
    reported as ``quote_level``. A reply to a missing message is therefore linked to its grandparent.
    Ties go first to the candidate whose quotes best match the reply's deeper levels, level by level,
    and then to the latest candidate.

    A message with no traceable quote is the root of a conversation, and its id becomes the
    ``conversation_id``; ``conversation_key`` distinguishes conversations even if those ids are null
    or duplicated. Turns are ordered by send time, so every reply comes after its parent.

    Messages are linked only if they match on ``scope_cols``, such as a forum column. Null timestamps
    sort first, and ties are broken by id. Null text is treated as empty. Rows are deduplicated on
    the columns read; other columns are ignored.
    """
    parsed = _parse_messages(messages, scope_cols)
    nodes = _deduplicate_and_order(parsed)
    edges = materialize(
        _find_parents(
            materialize(
                parsed.join(nodes, "row").select("node", "scope", *_PASSAGE_FIELDS)
            )
        )
    )
    replies = look_up(
        edges, _count_node_references(edges, "parent", nodes), "parent", "count"
    ).drop("count")
    with_roots = nodes.join(replies, "node", "left").join(
        find_forest_roots(edges), "node", "left"
    )
    root = coalesce("root", "node").alias("root")
    with_roots = materialize(
        with_roots.select(root, "node", "row", "message_id", "parent_id", "quote_level")
    )

    turns = (
        split_skewed_groups(with_roots, ["root"], ["node"])
        .with_running(turn=running_sum(lit(1)))
        .rows
    )
    turn_metadata = materialize(
        look_up(
            turns, _count_node_references(with_roots, "root", nodes), "root", "count"
        )
    )
    # Use a shuffle hash join to avoid sorting the rows that carry the message text.
    return parsed.join(turn_metadata.hint("shuffle_hash"), "row").select(
        col("root_id").alias("conversation_id"),
        col("root_key").alias("conversation_key"),
        (col("turn") - 1).alias("turn"),
        "message_id",
        "parent_id",
        "quote_level",
        "role",
        "text",
    )


def format_conversations(
    turns: DataFrame,
    turn_format: str = TURN_FORMAT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Aggregate ``link_replies`` output into a ``messages`` array and a ``chat`` string per conversation.

    Long conversations are split across rows with a zero-based ``part`` index. Messages with no unquoted
    text appear in ``messages`` but not in ``chat``. A null role is rendered as ``unknown``.
    """
    part = floor(col("turn") / turns_per_part).alias("part")
    message = struct("turn", "message_id", "parent_id", "role", "text")
    parts = turns.groupBy("conversation_id", "conversation_key", part)
    formatted_turns = transform(
        F.filter("messages", lambda turn: turn["text"] != ""),
        lambda turn: format_string(
            turn_format, coalesce(turn["role"], lit(UNKNOWN_ROLE)), turn["text"]
        ),
    )
    return parts.agg(sort_array(collect_list(message)).alias("messages")).withColumns(
        {"n_turns": size("messages"), "chat": array_join(formatted_turns, "")}
    )


def _parse_messages(messages: DataFrame, scope_cols: Sequence[str]) -> DataFrame:
    """Return each message's ``row`` id, sort key, unquoted text and passage hashes, dropping quoted text."""
    scope = xxhash64(lit(0), *scope_cols, *map(isnull, scope_cols))
    content_hash = xxhash64(
        scope, "sent_at", "message_id", isnull("role"), "role", sanitize_text()
    )
    sort_key = struct("sent_at", "message_id", content_hash.alias("content"))
    keyed = messages.select(
        sort_key.alias("order"),
        scope.alias("scope"),
        "role",
        sanitize_text().alias("text"),
    )
    parsed = prepare_arrow_batches(keyed).withColumn(
        "parsed", make_text_udf(_parse_texts, _PARSED_SCHEMA)("text")
    )
    row_id = monotonically_increasing_id().alias("row")
    return materialize(parsed.select(row_id, "order", "scope", "role", "parsed.*"))


def _deduplicate_and_order(parsed: DataFrame) -> DataFrame:
    """Keep one ``row`` per distinct message and assign ``node`` ids that increase with send time."""
    deduplicated = (
        parsed.groupBy("order").agg(F.min("row").alias("row")).orderBy("order")
    )
    node_id = monotonically_increasing_id().alias("node")
    return materialize(
        deduplicated.select(node_id, "row", "order.message_id", "order.content")
    )


def _find_parents(messages: DataFrame) -> DataFrame:
    """Return ``node``, ``quote_level`` and ``parent`` for each message with a traceable quote."""
    passages = messages.select("node", "scope", inline(arrays_zip(*_PASSAGE_FIELDS)))
    # Ordering by height puts a message's quotes before its unquoted passages, which prevents self-matches.
    height = (-col("level")).alias("height")
    passages = passages.select(
        xxhash64("scope", "passage").alias("passage"), "node", height, "weight"
    )
    likely_parents = materialize(_find_likely_parents(passages))
    resolved = likely_parents.filter("is_certain").drop("is_certain")
    ambiguous = likely_parents.filter("not is_certain").select("node", "quote_level")
    if ambiguous.isEmpty():
        return resolved
    return resolved.unionByName(
        ambiguous.join(
            _select_best_candidates(
                *_build_evidence_and_candidates(passages, ambiguous)
            ),
            "node",
        )
    )


def _find_likely_parents(passages: DataFrame) -> DataFrame:
    """Pick each reply's best ``parent`` among its quotes' latest sources, with ``quote_level`` and ``is_certain``."""
    is_unquoted = col("height") == 0
    with_sources = split_skewed_groups(
        passages, ["passage"], ["node", "height"]
    ).with_running(
        parent=last_non_null(when(is_unquoted, col("node"))),
        writers=running_sum(is_unquoted.cast("long")),
    )
    candidates = with_sources.rows.filter("height < 0 and parent is not null").groupBy(
        "node", "height", "parent"
    )
    unique_weight = when(col("writers") == 1, col("weight")).otherwise(0)
    evidence = candidates.agg(
        F.sum("weight").alias("weight"), F.sum(unique_weight).alias("unshared")
    )
    # Any other candidate can match at most the total weight minus the weight unique to this one.
    max_other_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("height").rangeBetween(0, 0)
    ) - col("unshared")
    best = F.max(struct("height", "weight", "parent", "is_certain")).alias("best")
    selected = (
        evidence.withColumn("is_certain", col("weight") > max_other_weight)
        .groupBy("node")
        .agg(best)
    )
    return selected.select(
        "node",
        (-col("best.height")).alias("quote_level"),
        "best.parent",
        "best.is_certain",
    )


def _build_evidence_and_candidates(
    passages: DataFrame, replies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the quote evidence for the given replies and the candidate parents that match it.

    The join key ``clue`` hashes a quoted passage with its expected level in the parent. Each key's candidates
    have a one-based ``rank`` in send order, and the first ``untried`` of them precede the reply.
    """
    level = -col("height")
    parent_level = level - col("quote_level")
    match_score = col("weight").cast("long") * when(
        parent_level == 0, _UNQUOTED_TEXT_FACTOR
    ).otherwise(1)
    quoted = passages.join(broadcast_if_small(replies), "node").filter(
        parent_level >= 0
    )
    evidence = materialize(
        quoted.select(
            xxhash64("passage", parent_level).alias("clue"),
            "node",
            match_score.alias("worth"),
        )
    )
    candidates = passages.select(xxhash64("passage", level).alias("clue"), "node")
    candidates = candidates.join(
        broadcast_if_small(evidence.select("clue")), "clue", "left_semi"
    )
    # A message's evidence row sorts before its candidate row, which prevents self-matches.
    combined = materialize(
        evidence.unionByName(candidates, allowMissingColumns=True).withColumn(
            "holds", isnull("worth")
        )
    )
    ranked = split_skewed_groups(combined, ["clue"], ["node", "holds"]).with_running(
        rank=running_sum(col("holds").cast("long"))
    )
    ranked = materialize(ranked.rows.select(*combined.columns, "rank"))
    return (
        ranked.filter("not holds").select(
            "node", "clue", "worth", col("rank").alias("untried")
        ),
        ranked.filter("holds").select("clue", "rank", col("node").alias("parent")),
    )


def _select_best_candidates(evidence: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the highest-scoring earlier ``parent`` for each ``node``, preferring the latest on ties.

    Candidates are searched newest first in growing batches, and each is scored against all the evidence.
    Text repeated verbatim by many messages is therefore scored once rather than once per copy.
    """
    candidates = broadcast_if_small(candidates)
    evidence = evidence.withColumn("is_followed", lit(True))
    batch_size = 1
    best_matches = create_empty_df(
        evidence.sparkSession, "node long, best struct<score: long, parent: long>"
    )
    while not evidence.isEmpty():
        remaining = when(
            col("is_followed"), greatest(col("untried") - batch_size, lit(0))
        ).otherwise(col("untried"))
        ranks = explode(sequence(remaining + 1, "untried")).alias("rank")
        batch = (
            evidence.filter(remaining < col("untried"))
            .select("node", "clue", ranks)
            .join(candidates, ["clue", "rank"])
        )
        pairs = batch.select("node", "parent").distinct()
        matches = pairs.join(evidence, "node").join(
            candidates, ["clue", "parent"], "left_semi"
        )
        scores = matches.groupBy("node", "parent").agg(F.sum("worth").alias("score"))
        combined = best_matches.unionByName(
            scores.select("node", struct("score", "parent").alias("best"))
        )
        best_matches = materialize(
            combined.groupBy("node").agg(F.max("best").alias("best"))
        )
        evidence = materialize(
            _filter_pending_evidence(
                evidence.withColumn("untried", remaining), candidates, best_matches
            )
        )
        batch_size *= _STEP_GROWTH
    return best_matches.select("node", "best.parent")


def _filter_pending_evidence(
    evidence: DataFrame, candidates: DataFrame, best_matches: DataFrame
) -> DataFrame:
    """Keep evidence with untried candidates, for replies where one could still beat the current ``best``.

    The most frequent keys are skipped while their combined score is too low to win,
    because a better parent must then also match one of the rarer keys.
    """
    next_candidates = evidence.join(
        candidates.withColumnRenamed("rank", "untried"), ["clue", "untried"]
    ).join(best_matches, "node")
    reply_window = Window.partitionBy("node")
    frequency_window = reply_window.orderBy(desc("untried"), "clue")
    # A message that matches every key in a set can be no later than the next candidate for any of them.
    upper_bound = struct(
        F.sum("worth").over(frequency_window).alias("score"),
        F.min("parent").over(frequency_window).alias("parent"),
    )
    flagged = next_candidates.withColumn("is_followed", upper_bound > col("best"))
    return (
        flagged.withColumn("is_open", bool_or("is_followed").over(reply_window))
        .filter("is_open")
        .select(evidence.columns)
    )


def _count_node_references(df: DataFrame, node_col: str, nodes: DataFrame) -> DataFrame:
    """Return the id, key and reference ``count`` of each node referenced by ``node_col``."""
    renames = {
        "node": node_col,
        "message_id": f"{node_col}_id",
        "content": f"{node_col}_key",
    }
    return (
        df.groupBy(node_col)
        .count()
        .join(nodes.select(*renames).withColumnsRenamed(renames), node_col)
    )


def _parse_texts(texts: pa.Array) -> pa.Array:
    unquoted_texts, passages, counts = [], [], []
    for levels in map(quote_levels, texts.to_pylist()):
        entries = [
            (level, *passage)
            for level, text in levels.items()
            for passage in hash_passages(text).items()
        ]
        unquoted_texts.append(levels.get(0, ""))
        passages += entries
        counts.append(len(entries))
    columns = pa.array(
        passages, pa.struct(zip(_PASSAGE_FIELDS, (pa.int32(), pa.int64(), pa.int32())))
    ).flatten()
    list_arrays = (to_list_array(column, counts) for column in columns)
    return pa.StructArray.from_arrays(
        [pa.array(unquoted_texts, texts.type), *list_arrays], ["text", *_PASSAGE_FIELDS]
    )
