"""Write a stream to a store with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.times import parse_interval_micros
from tallymill.runtime import BATCH_BYTES_CONF, get_setting
from tallymill.sources.files import qualify_path
from tallymill.sources.store import Store

_LAST_BATCH_KEY = "last_batch"
_INTERVAL_KEY = "interval_micros"
# By default, Spark silently skips files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

# Keep state on disk and checkpoint only each batch's changes, unless the session overrides these settings.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    glob_pattern: str = "*",
    any_order: bool = False,
) -> DataFrame:
    """Stream rows from files landing in a folder or its subfolders. By default, a batch reads all new files.

    For jobs that accept rows in ``any_order``, a large backlog is split into several batches. Batch
    boundaries fall between arbitrary files, even within one delivery.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern, maxFileAge=_MAX_FILE_AGE
    )
    if any_order:
        reader = reader.option(
            "maxBytesPerTrigger", get_setting(spark, BATCH_BYTES_CONF)
        )
    return reader.load(qualify_path(spark, path))


def read_binary_file_stream(
    spark: SparkSession, path: str, glob_pattern: str = "*"
) -> DataFrame:
    """Stream the ``path`` of each file landing in a folder or its subfolders. ``content`` is only read if selected."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return read_file_stream(
        spark, path, schema, "binaryFile", glob_pattern, any_order=True
    )


def write_stream_to_store(
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, Store], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that updates the store with ``apply_batch`` and commits after each micro-batch.

    The batch ID is part of the commit, so a batch that Spark replays is not applied twice.
    """
    spark = stream.sparkSession
    folder = qualify_path(spark, folder)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, folder)
        last_batch_id = store.mark(_LAST_BATCH_KEY)
        if batch_id == last_batch_id:
            # Spark saves a query's state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        if last_batch_id is not None and batch_id < last_batch_id:
            raise RuntimeError(
                f"The tables in {folder} are ahead of the stream's checkpoint"
            )
        apply_batch(batch, store)
        store.set_mark(_LAST_BATCH_KEY, batch_id)
        store.commit()

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{folder}/_checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _temporary_conf_defaults(spark, _STATE_STORE_CONF):
        return writer.foreachBatch(commit_batch).start()


def require_same_interval(store: Store, interval: str) -> None:
    """Record the store's bar interval, raising ValueError if it already uses a different one."""
    interval_micros = parse_interval_micros(interval)
    if store.mark(_INTERVAL_KEY) not in (None, interval_micros):
        raise ValueError(
            f"The bars in {store.folder} are not of the interval {interval!r}"
        )
    store.set_mark(_INTERVAL_KEY, interval_micros)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the session config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
