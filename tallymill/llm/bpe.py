"""Byte-pair encoding backed by a precomputed lexicon of the corpus's frequent words.

A few words account for most occurrences and would otherwise be merged repeatedly. To avoid that,
the most frequent words are compiled with their token IDs into a minimal transducer. Spark ships the
file to every executor, including those added later, and all Python workers on an executor memory-map
the same copy. Words missing from the lexicon fall back to the merge rules. The lexicon is only a
cache: the IDs always match the tokenizer's, regardless of which corpus it was built from.
"""

import hashlib
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from tallymill.llm.kernels.lists import concat_lists, list_lengths, lengths_to_offsets
from tallymill.llm.kernels.transducer import Transducer, compile_transducer
from tallymill.llm.kernels.words import WordBatch
from tallymill.llm.texts import (
    prepare_arrow_batches,
    sanitize_text,
    iter_slices,
    make_text_udf,
    with_struct_fields,
)
from tallymill.llm.word_tokenizer import WordTokenizer
from tallymill.runtime import MEBIBYTE, materialize, get_checkpoint_dir
from tallymill.sources.files import get_file_size, create_directory, new_file

# Lexicon limits: number of words, and word length in bytes.
MAX_LEXICON_WORDS = 100_000
MAX_WORD_LENGTH = 48

_SLICE_BYTES = 4 * MEBIBYTE
_OUTPUT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "string"}


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and the ``SparkFiles`` name that executors use to load its compiled frequent words."""

    tokenizer: WordTokenizer
    file_name: str


def build_lexicon(
    docs: DataFrame, tokenizer: WordTokenizer, most_words: int = MAX_LEXICON_WORDS
) -> Lexicon:
    """Count the words in the corpus and compile the most frequent into a lexicon.

    Words that occur only once are excluded. Words tied on frequency are included or excluded together.
    """
    counts = count_words(docs, tokenizer).filter(
        (col("uses") > 1) & (octet_length("word") <= MAX_WORD_LENGTH)
    )
    counts = materialize(counts)
    histogram = (
        counts.groupBy("uses")
        .count()
        .orderBy(desc("uses"))
        .limit(most_words + 1)
        .toArrow()
    )
    exceeds_limit = histogram["count"].to_numpy().cumsum() > most_words
    frequency_cutoff = int(histogram["uses"].to_numpy()[exceeds_limit].max(initial=0))
    words = (
        counts.filter(col("uses") > frequency_cutoff).toArrow()["word"].combine_chunks()
    )

    entries = dict(
        zip(
            words.cast(pa.binary()).to_pylist(),
            tokenizer.merger.encode(words).to_pylist(),
        )
    )
    entries |= {
        token.encode(): [token_id] for token, token_id in tokenizer.special_ids.items()
    }
    return Lexicon(
        tokenizer, _distribute_array(docs.sparkSession, compile_transducer(entries))
    )


def count_words(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each ``word``, as split and normalised by the tokenizer, with its corpus frequency in ``uses``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (
            batch[0][span]
            for batch in batches
            for span in iter_slices(batch[0], 4 * _SLICE_BYTES)
        ):
            chunks, counts = WordBatch(texts).values.value_counts().flatten()
            words = tokenizer.split(chunks)
            exploded = pa.table(
                {
                    "word": words.flatten(),
                    "uses": np.repeat(counts.to_numpy(), list_lengths(words)),
                }
            )
            totals = exploded.group_by("word", use_threads=False).aggregate(
                [("uses", "sum")]
            )
            yield from totals.select(["word", "uses_sum"]).rename_columns(
                ["word", "uses"]
            ).to_batches()

    partial_counts = (
        prepare_arrow_batches(docs)
        .select(sanitize_text())
        .mapInArrow(count_partition, "word string, uses long")
    )
    return partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def encode(
    docs: DataFrame, lexicon: Lexicon, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Add ``n_tokens`` and the token IDs of each text. Null, empty and blank texts have no tokens.

    ``outputs`` selects any of three columns: ``token_ids`` (an array), ``packed_ids`` (little-endian
    32-bit integers) and ``decoded`` (the result of ``decode``, computed in the same pass).

    Each row is encoded independently, without truncation or padding. Special tokens are not added,
    but any that appear literally in the text are mapped to their IDs. Existing columns are preserved
    unless an output column of the same name replaces them.
    """
    if not set(outputs) <= set(_OUTPUT_TYPES):
        raise ValueError(f"The forms must be among {', '.join(_OUTPUT_TYPES)}")

    def encode_texts(texts: pa.Array) -> pa.Array:
        transducer = Transducer(
            np.asarray(np.load(SparkFiles.get(lexicon.file_name), mmap_mode="r"))
        )
        ids = encode_batch(texts, lexicon.tokenizer, transducer)
        converters = {
            "token_ids": lambda x: x,
            "packed_ids": _pack_token_ids,
            "decoded": lexicon.tokenizer.decode,
        }
        columns = [list_lengths(ids), *(converters[name](ids) for name in outputs)]
        return pa.StructArray.from_arrays(columns, ["n_tokens", *outputs])

    schema = ", ".join(
        ["n_tokens long", *(f"{name} {_OUTPUT_TYPES[name]}" for name in outputs)]
    )
    return with_struct_fields(
        prepare_arrow_batches(docs),
        make_text_udf(encode_texts, schema, _SLICE_BYTES)(sanitize_text()),
    )


def decode(df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    Tokens keep their end-of-word markers and are joined by spaces. Null decodes to an empty string and
    unknown IDs are skipped. An existing ``decoded`` column is replaced; other columns are preserved.
    """

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return df.withColumn("decoded", decode_udf("token_ids"))


def encode_batch(
    texts: pa.Array, tokenizer: WordTokenizer, transducer: Transducer
) -> pa.ListArray:
    """Encode a batch of texts as token IDs, looking up or merging each distinct word only once."""
    chunks = WordBatch(texts)
    distinct_chunks, chunk_indices = chunks.distinct()
    chunk_words = tokenizer.split(distinct_chunks)
    words = chunk_words.flatten().dictionary_encode()

    is_cached, cached_ids = transducer.look_up(words.dictionary)
    merged_ids = tokenizer.merger.encode(words.dictionary.filter(~is_cached))
    positions = np.where(
        is_cached, np.arange(len(is_cached)), len(is_cached) + np.cumsum(~is_cached) - 1
    )
    ids_per_word = pa.concat_arrays([cached_ids, merged_ids]).take(
        positions[words.indices.to_numpy()]
    )
    ids_per_chunk = concat_lists(
        ids_per_word, lengths_to_offsets(list_lengths(chunk_words))
    )
    return concat_lists(ids_per_chunk.take(chunk_indices), chunks.offsets)


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return pa.array(
        [
            row_ids.tobytes()
            for row_ids in np.split(
                ids, lengths_to_offsets(list_lengths(id_lists))[1:-1]
            )
        ]
    )


def _distribute_array(spark: SparkSession, array: np.ndarray) -> str:
    """Save an array to the checkpoint directory under a content-addressed name and ship it to executors."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    name = f"lexicon-{hashlib.sha256(buffer.getvalue()).hexdigest()[:32]}.npy"
    folder = get_checkpoint_dir(spark)
    if get_file_size(f"{folder}/{name}") is None:
        create_directory(folder)
        with new_file(f"{folder}/{name}") as file:
            file.write(buffer.getvalue())
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name
