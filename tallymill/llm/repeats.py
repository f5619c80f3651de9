"""Substring deduplication: find long passages that occur in an earlier document using seed-and-extend.

1. Winnow each text to anchors, about one per sixteen words (see ``kernels.seeds``). Exact duplicates
   are matched immediately and skip the seed-and-extend steps.
2. Fetch the surrounding words only for anchors shared by multiple documents.
3. Join each shared seed to the *first* seed of its anchor, avoiding an all-pairs join, and extend
   the match in both directions. Keep matches that span at least one full window.
4. A window that differs from the first seed may still match a window of another later seed, which
   must also differ from it. Match these leftover windows against each other so the result is exact.
5. Merge each document's matches into maximal repeated spans.

The cost is linear in the text size, regardless of how many documents share a passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallymill.llm.kernels.lists import to_list_array, list_lengths, parent_indices
from tallymill.llm.kernels.seeds import extend_matches, winnow
from tallymill.llm.kernels.words import WordBatch
from tallymill.llm.texts import (
    prepare_arrow_batches,
    look_up,
    sanitize_text,
    row_key,
    iter_slices,
    make_text_udf,
    unique_column_name,
    join_document_results,
)
from tallymill.runtime import materialize

WINDOW_WORDS = 50
ANCHOR_WORDS = 20

_KEY_FIELD = "key struct<doc_id: long, content: long>"
_CONTEXTS_SCHEMA = f"{_KEY_FIELD}, anchor long, seed_count long, starts array<int>, length int, lead int, context string"
# A match spans ``length`` words, beginning ``offset`` words after each position in ``starts``.
_MATCHES_SCHEMA = f"{_KEY_FIELD}, starts array<int>, offset long, length long, source_id long, leftover binary"
_REPEATS_TYPE = "array<struct<start: long, end: long, source_id: long>>"


def find_repeats(
    docs: DataFrame, window_words=WINDOW_WORDS, anchor_words=ANCHOR_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end`` and ``source_id`` for every maximal repeated span.

    A span is a word range ``[start, end)`` in which every word belongs to a window of ``window_words``
    consecutive words that also occurs in a document with a smaller id. ``source_id`` is the earliest
    document containing any of those windows. Words must match exactly, but the whitespace between
    them is ignored. ``anchor_words`` affects only performance, not the result.

    Repetition within a document, or between documents with the same id, is ignored. Documents with
    a null id are excluded from matching entirely. Duplicate rows are reported once.
    """
    return _find_repeats_by_key(docs, window_words, anchor_words).select(
        "key.doc_id", inline("finding")
    )


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    count_names: tuple[str, str] = ("n_words", "n_removed"),
) -> DataFrame:
    """Return every row with the spans reported by ``find_repeats`` removed from its ``text``.

    Each span is removed with its trailing whitespace, or its leading whitespace if it ends the text.
    Texts without repeats, including nulls, are unchanged. The original and removed word counts are
    added as the ``count_names`` columns, replacing any existing columns with those names. All other
    columns are preserved.
    """
    temp_column = unique_column_name(docs, "repeats")
    repeats = materialize(_find_repeats_by_key(docs, window_words, anchor_words))
    with_repeats = join_document_results(
        prepare_arrow_batches(docs), row_key("text"), repeats, temp_column
    )
    cleaned = make_text_udf(_remove_spans, "n_words long, n_removed long, text string")(
        sanitize_text(), temp_column
    )
    output_columns = {
        "text": coalesce(col(temp_column)["text"], "text"),
        count_names[0]: col(temp_column)["n_words"],
        count_names[1]: col(temp_column)["n_removed"],
    }
    return (
        with_repeats.withColumn(temp_column, explode(array(cleaned)))
        .withColumns(output_columns)
        .drop(temp_column)
    )


def _find_repeats_by_key(
    docs: DataFrame, window_words: int, anchor_words: int
) -> DataFrame:
    """Return the ``key`` of each text with repeats and its list of repeated spans as ``finding``."""
    if not 1 <= anchor_words <= window_words:
        raise ValueError(
            "An anchor needs at least one word, and no more than a window has"
        )
    winnow_params = {"window_words": window_words, "anchor_words": anchor_words}
    texts = prepare_arrow_batches(docs.filter(isnotnull("doc_id")))
    texts = texts.select(row_key("text").alias("key"), sanitize_text().alias("text"))

    seeds, duplicate_matches = _find_seeds_and_duplicates(texts, winnow_params)
    # Use a shuffle hash join to avoid sorting the texts.
    candidates = texts.join(_find_shared_seeds(seeds).hint("shuffle_hash"), "key")
    contexts = materialize(
        candidates.mapInArrow(
            partial(_fetch_contexts, **winnow_params), _CONTEXTS_SCHEMA
        )
    )
    matches = _match_contexts(contexts, window_words).unionByName(duplicate_matches)

    earlier_matches = matches.filter(col("source_id") < col("key.doc_id"))
    match = struct("starts", "offset", "length", "source_id")
    matches_by_key = earlier_matches.groupBy("key").agg(
        collect_set(match).alias("matches")
    )
    return matches_by_key.select(
        "key", arrow_udf(_merge_matches, _REPEATS_TYPE)("matches").alias("finding")
    )


def _find_seeds_and_duplicates(
    texts: DataFrame, winnow_params: dict[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Return seeds for the first document of each distinct text, and full-text matches for exact duplicates."""
    schema = "digest binary, length long, seeds array<struct<anchor: long, start: int>>"
    winnowed = texts.select(
        "key",
        make_text_udf(partial(_winnow_texts, **winnow_params), schema)("text").alias(
            "found"
        ),
    )
    winnowed = materialize(winnowed.select("key", "found.*")).filter(
        col("length") >= winnow_params["window_words"]
    )

    distinct_texts = winnowed.groupBy("digest").agg(
        F.min("key").alias("first"),
        count("*").alias("size"),
        any_value("seeds").alias("seeds"),
    )
    distinct_texts = materialize(distinct_texts)
    duplicates = distinct_texts.filter("size > 1").select(
        "digest", "size", col("first.doc_id").alias("source_id")
    )
    full_span = [array(lit(0)).alias("starts"), lit(0).alias("offset"), "length"]
    duplicate_matches = look_up(
        winnowed.drop("seeds"), duplicates, "digest", "size"
    ).select("key", *full_span, "source_id")
    return distinct_texts.select("first.*", inline("seeds")), duplicate_matches


def _find_shared_seeds(seeds: DataFrame) -> DataFrame:
    """Collect each text's seeds whose anchor also occurs in another document.

    ``seed_count`` holds the anchor's total number of seeds on its first seed, and 0 on the rest.
    """
    position = struct("doc_id", "content", "start")
    anchors = seeds.groupBy("anchor").agg(
        F.min(position).alias("first"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("seed_count"),
    )
    shared_seeds = look_up(
        seeds,
        anchors.filter("first.doc_id < last_id").drop("last_id"),
        "anchor",
        "seed_count",
    )
    seed_count = (
        when(position == col("first"), col("seed_count"))
        .otherwise(0)
        .alias("seed_count")
    )
    seeds_by_text = shared_seeds.groupBy(struct("doc_id", "content").alias("key"))
    return materialize(
        seeds_by_text.agg(collect_list(struct("start", seed_count)).alias("wanted"))
    )


def _match_contexts(contexts: DataFrame, window_words: int) -> DataFrame:
    """Extend each seed against its anchor's first seed, then match the leftover windows against each other."""
    source = struct("key.doc_id", "lead", "context").alias("source")
    first_seeds = contexts.filter("seed_count > 0").select(
        "anchor", "seed_count", source
    )
    later_seeds = contexts.filter("seed_count = 0").drop("seed_count")
    seed_pairs = look_up(
        later_seeds, first_seeds.dropDuplicates(["anchor"]), "anchor", "seed_count"
    )
    extended = materialize(
        seed_pairs.mapInArrow(
            partial(_extend_seeds, window_words=window_words), _MATCHES_SCHEMA
        )
    )

    leftovers = extended.filter(isnotnull("leftover")).drop("source_id")
    leftover_groups = leftovers.groupBy("leftover").agg(
        F.min("key.doc_id").alias("source_id"), count("*").alias("size")
    )
    leftover_matches = look_up(
        leftovers, leftover_groups.filter("size > 1"), "leftover", "size"
    ).drop("size")
    return (
        extended.filter(isnull("leftover"))
        .unionByName(leftover_matches)
        .drop("leftover")
    )


def _winnow_texts(texts: pa.Array, window_words: int, anchor_words: int) -> pa.Array:
    words = WordBatch(texts)
    seeds = winnow(words, window_words, anchor_words)
    seed_structs = pa.StructArray.from_arrays(
        [seeds.anchors, seeds.first_starts], ["anchor", "start"]
    )
    digests = pa.array(
        map(xxhash.xxh3_128_digest, texts.cast(pa.binary()).to_pylist()), pa.binary()
    )
    seeds_by_text = to_list_array(
        seed_structs, np.bincount(seeds.owners, minlength=len(texts))
    )
    return pa.StructArray.from_arrays(
        [digests, words.counts, seeds_by_text], ["digest", "length", "seeds"]
    )


def _fetch_contexts(
    batches: Iterator[pa.RecordBatch], window_words: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        words = WordBatch(chunk["text"])
        seeds = winnow(words, window_words, anchor_words)
        shared_seeds = chunk["wanted"].flatten()
        text_indices = parent_indices(list_lengths(chunk["wanted"]))
        starts = words.offsets[text_indices] + shared_seeds.field("start").to_numpy()
        seed_indices = np.searchsorted(
            words.offsets[seeds.owners] + seeds.first_starts, starts
        )
        contexts = pa.array(
            words.phrases(starts, starts + seeds.lengths[seed_indices]), pa.binary()
        )
        yield pa.record_batch(
            {
                "key": chunk["key"].take(text_indices),
                "anchor": seeds.anchors[seed_indices],
                "seed_count": shared_seeds.field("seed_count"),
                "starts": seeds.starts.take(seed_indices),
                "length": seeds.lengths[seed_indices],
                "lead": seeds.leads[seed_indices],
                "context": contexts.cast(chunk["text"].type),
            }
        )


def _extend_seeds(
    batches: Iterator[pa.RecordBatch], window_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source = batch["source"]
        lengths = batch["length"].to_numpy().astype(np.int64)
        differs = pc.not_equal(batch["context"], source.field("context")).to_numpy(
            zero_copy_only=False
        )
        starts = np.zeros_like(lengths)
        ends = lengths.copy()
        starts[differs], ends[differs] = extend_matches(
            batch["context"].filter(differs),
            batch["lead"].to_numpy()[differs],
            source.field("context").filter(differs),
            source.field("lead").to_numpy()[differs],
        )
        rows = np.flatnonzero(ends - starts >= window_words)
        yield _matches(
            batch,
            rows,
            starts[rows],
            (ends - starts)[rows],
            pa.nulls(len(rows), pa.binary()),
        )

        # A leftover window can only have a match if its anchor has at least three seeds.
        candidate_rows = np.flatnonzero(
            (ends - starts < lengths) & (batch["seed_count"].to_numpy() > 2)
        )
        words = WordBatch(batch["context"].take(candidate_rows))
        windows = words.window_starts(window_words)
        rows = candidate_rows[words.owners[windows]]
        offsets = windows - words.offsets[words.owners[windows]]
        is_leftover = (offsets < starts[rows]) | (offsets + window_words > ends[rows])
        phrases = words.phrases(
            windows[is_leftover], windows[is_leftover] + window_words
        )
        digests = pa.array(map(xxhash.xxh3_128_digest, phrases), pa.binary())
        yield _matches(
            batch,
            rows[is_leftover],
            offsets[is_leftover],
            np.full(len(digests), window_words),
            digests,
        )


def _matches(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    leftover_digests: pa.Array,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": batch["key"].take(rows),
            "starts": batch["starts"].take(rows),
            "offset": offsets,
            "length": lengths,
            "source_id": batch["source"].field("doc_id").take(rows),
            "leftover": leftover_digests,
        }
    )


def _merge_matches(listed: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent matches within each text."""
    matches = listed.flatten()
    match_indices = parent_indices(list_lengths(matches.field("starts")))
    offsets, lengths, source_ids = (
        matches.field(name).to_numpy()[match_indices]
        for name in ("offset", "length", "source_id")
    )
    # Pack the text index into the upper 32 bits so the spans of all texts can be merged in one pass.
    text_indices = parent_indices(list_lengths(listed))[match_indices]
    starts = (
        (text_indices << 32) + matches.field("starts").flatten().to_numpy() + offsets
    )
    order = np.argsort(starts)
    starts, ends = starts[order], (starts + lengths)[order]
    boundaries = np.flatnonzero(
        starts > np.concatenate(([-1], np.maximum.accumulate(ends)))[:-1]
    )
    text_indices = starts[boundaries] >> 32
    repeats = {
        "start": starts[boundaries] - (text_indices << 32),
        "end": np.maximum.reduceat(ends, boundaries) - (text_indices << 32),
        "source_id": np.minimum.reduceat(source_ids[order], boundaries),
    }
    return to_list_array(
        pa.record_batch(repeats).to_struct_array(),
        np.bincount(text_indices, minlength=len(listed)),
    )


def _remove_spans(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Return word counts and each text with its repeated spans removed. The text is null if it has no spans."""
    results = []
    for text, spans in zip(texts.cast(pa.binary()).to_pylist(), repeats.to_pylist()):
        byte_values = np.frombuffer(b" " + text, np.uint8)
        is_space = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
        word_offsets = np.append(
            np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text)
        )
        word_count, cleaned = len(word_offsets) - 1, None
        if spans:
            boundaries = [
                0,
                *(
                    word_offsets[span[field]]
                    for span in spans
                    for field in ("start", "end")
                ),
                len(text),
            ]
            cleaned = b"".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
            cleaned = cleaned.rstrip() if spans[-1]["end"] == word_count else cleaned
        results.append(
            (
                word_count,
                sum(span["end"] - span["start"] for span in spans or ()),
                cleaned,
            )
        )
    return pa.array(
        results,
        pa.struct({"n_words": pa.int64(), "n_removed": pa.int64(), "text": texts.type}),
    )
