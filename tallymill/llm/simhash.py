"""Near-duplicate detection using SimHash and Golay-code blocking keys.

Fingerprints are deduplicated first. Each then gets about 31 blocking keys, such that any two within
the maximum Hamming distance share at least one (see ``kernels.golay``). Fingerprints are bucketed by
key and compared bitwise, and the connected components of the resulting edges form the groups.
No match is missed, and candidate pairs are never materialized.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    struct,
    xxhash64,
)

from tallymill.llm.kernels import golay
from tallymill.llm.kernels.hamming import find_spanning_edges
from tallymill.llm.kernels.lists import to_list_array, concat_ranges
from tallymill.llm.kernels.words import WordBatch
from tallymill.llm.texts import (
    prepare_arrow_batches,
    look_up,
    sanitize_text,
    row_key,
    make_text_udf,
    unique_column_name,
    join_document_results,
)
from tallymill.operators.graphs import connected_components
from tallymill.operators.joins import join_with_skew_handling
from tallymill.runtime import materialize, get_shuffle_partitions

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Larger buckets are split into tiles of about this many fingerprints. A task compares two tiles.
TILE_ROWS = 131_072

_SEED = 42
# A cell id stores the bucket in this many low bits and the tile pair in the bits above.
_BUCKET_BITS = 32


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash fingerprint as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A bit is set if it is set in more than half of the hashes, so ties give 0. A text
    shorter than a shingle counts as one shingle, and a text that is null or has no words gives 0.
    """
    return make_text_udf(partial(_compute_fingerprints, width=shingle_words), "long")(
        sanitize_text(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicate rows.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (up to 5).
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Texts without words share the fingerprint 0. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance, tile_rows)
    return members.select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the text,
    and arbitrarily among rows with the same id and text.
    """
    members = _assign_components(docs, shingle_words, max_distance, tile_rows).filter(
        isnotnull("copies")
    )
    key_counts = members.groupBy(
        "key", (col("key") == col("first")).alias("finding")
    ).count()
    # False marks rows to drop; true marks rows to keep that still have exact duplicates.
    keep_flags = materialize(key_counts.filter("not finding or count > 1"))
    keep_column = unique_column_name(docs, "stays")
    key_column = unique_column_name(docs, "key")
    flagged = join_document_results(docs, row_key("text"), keep_flags, keep_column)
    deduped = flagged.filter(isnull(keep_column))
    if not keep_flags.filter("finding").isEmpty():
        deduped = deduped.union(
            flagged.filter(keep_column)
            .withColumn(key_column, row_key("text"))
            .dropDuplicates([key_column])
            .drop(key_column)
        )
    return deduped.drop(keep_column)


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance=MAX_DISTANCE, tile_rows=TILE_ROWS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must have distinct values in ``fingerprint``, and is read more than once.
    """
    if max_distance not in golay.SEGMENT_PAIRS:
        raise ValueError(
            f"The distance must be from 0 to {max(golay.SEGMENT_PAIRS)}, not {max_distance}"
        )
    corrections = golay.build_correction_table()

    @arrow_udf("array<int>")
    def compute_buckets(values: pa.Array) -> pa.Array:
        keys = golay.compute_blocking_keys(values.to_numpy(), max_distance, corrections)
        return to_list_array(keys[keys >= 0].astype(np.int32), (keys >= 0).sum(axis=1))

    bucketed = fingerprints.select(
        "fingerprint", explode_outer(compute_buckets("fingerprint")).alias("bucket")
    )
    cells = (
        _assign_cells(bucketed, tile_rows)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_find_cell_edges, max_distance=max_distance, corrections=corrections),
        "a long, b long",
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's ``key`` and its component's ``first`` key. ``copies`` is null for singletons."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(
        prepare_arrow_batches(docs).select(row_key("text").alias("key"), fingerprint)
    )
    rank = struct(isnull("key.doc_id").alias("unnamed"), "key")
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min(rank).alias("rank"), count("*").alias("copies")
    )
    fingerprints = materialize(
        fingerprints.repartition(get_shuffle_partitions(docs.sparkSession))
    )
    roots = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance, tile_rows)
    )

    with_roots = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("rank")["key"].alias("first"), F.sum("copies").alias("size")
    )
    duplicates = look_up(with_roots, components.filter("size > 1"), "root", "size")
    members = look_up(
        hashed_docs,
        duplicates.select("fingerprint", "first", "copies"),
        "fingerprint",
        "copies",
        "left",
    )
    return members.withColumn("first", coalesce("first", "key"))


def _assign_cells(bucketed: DataFrame, tile_rows: int) -> DataFrame:
    """Assign one cell per bucket, or one cell per pair of tiles for oversized buckets."""
    oversized_buckets = (
        bucketed.groupBy("bucket").count().filter(col("count") > tile_rows)
    )
    num_tiles = coalesce(ceil(col("count") / tile_rows), lit(1))
    tile_id = pmod(xxhash64("fingerprint"), num_tiles)
    replicated = join_with_skew_handling(
        bucketed, oversized_buckets, ["bucket"], "count", "left"
    ).withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
    tile_pair = least(tile_id, "other") * num_tiles + greatest(tile_id, "other")
    return replicated.select(
        (shiftleft(tile_pair, _BUCKET_BITS) + col("bucket")).alias("cell"),
        "fingerprint",
    )


def _find_cell_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int, corrections: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def refine_keys(cell: int, fingerprints: np.ndarray) -> np.ndarray:
        return golay.refine_blocking_keys(
            cell % (1 << _BUCKET_BITS), fingerprints, max_distance, corrections
        )

    def find_edges(rows: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            list(find_spanning_edges(*rows, max_distance, refine_keys)), ["a", "b"]
        )

    # Buffer the last cell of each batch, since it may continue in the next one.
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack((pending, [column.to_numpy() for column in batch.columns]))
        complete, pending = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield find_edges(complete)
    yield find_edges(pending)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = WordBatch(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_indices = words.owners[starts]
    shingles = words.phrases(
        starts, np.minimum(starts + width, words.offsets[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    # Deriving the bit counts from per-byte histograms takes 8 passes instead of 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
