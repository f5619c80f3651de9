"""Spark session helpers for shared storage, parallelism and size limits."""

import math
import tempfile
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tallymill.sources.files import qualify_path

MEBIBYTE = 1 << 20

# Maximum number of rows per task from a single ordered group.
BLOCK_ROWS_CONF = "spark.tallymill.blockRows"
# Target number of rows per task when sorting or grouping a table of known size.
TASK_ROWS_CONF = "spark.tallymill.taskRows"
# Broadcast threshold in bytes for a table of known size.
BROADCAST_BYTES_CONF = "spark.tallymill.broadcastBytes"
# Soft limit on input file bytes per streaming micro-batch.
BATCH_BYTES_CONF = "spark.tallymill.batchBytes"

# Settings for a session dedicated to these jobs. They must be set before the session starts.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # A long-running stream would otherwise accumulate checkpoints from every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single merge or batch can need more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Each stream runs in a cloned session; disabling isolation lets the clones share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_DEFAULTS = {
    BLOCK_ROWS_CONF: 2_000_000,
    TASK_ROWS_CONF: 500_000,
    BROADCAST_BYTES_CONF: 64 * MEBIBYTE,
    BATCH_BYTES_CONF: 1 << 40,
}
_SPLIT_BYTES = 128 * MEBIBYTE
# Above this many partitions, shuffle tracking overhead outweighs the cost of spilling.
_MAX_TASKS = 100_000


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a size limit from the session config, falling back to the library default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return a partition count that keeps tasks within ``TASK_ROWS_CONF``, or None if the session default suffices."""
    required_partitions = min(
        math.ceil(row_count / get_setting(spark, TASK_ROWS_CONF)), _MAX_TASKS
    )
    shuffle_partitions = get_shuffle_partitions(spark)
    # Adaptive query execution may coalesce the shuffle partitions down to one per core.
    return (
        max(required_partitions, shuffle_partitions)
        if required_partitions > min(get_parallelism(spark), shuffle_partitions)
        else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys``, using an optional partition count from ``task_count``."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which outlives any executor.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = Path(tempfile.mkdtemp(prefix="tallymill-")).as_uri()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return qualify_path(spark, checkpoint_dir)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage.

    Upstream shuffle files are never read again, so Spark can free them now instead of at its next
    garbage collection. A multi-step job then needs only enough disk space for its largest step.
    """
    get_checkpoint_dir(df.sparkSession)
    df_copy = df.select("*")
    checkpointed_df = df_copy.checkpoint()
    df_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty at planning time."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_columns).limit(0)


def repartition_small_input(df: DataFrame, uneven: bool = False) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    This helps when there are fewer files than cores, as a file may be a single row group, or when
    the rows are heavily skewed (``uneven``). Larger inputs have enough splits and are not shuffled.
    """
    parallelism = get_parallelism(df.sparkSession)
    input_files = [] if df.isStreaming else df.inputFiles()
    if not input_files or (len(input_files) >= parallelism and not uneven):
        return df
    return (
        df.repartition(parallelism)
        if _get_input_bytes(df) < parallelism * _SPLIT_BYTES
        else df
    )


def _get_input_bytes(df: DataFrame) -> int:
    """Return the input size in bytes from Spark's plan statistics, which work for any storage backend."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
