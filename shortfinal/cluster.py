"""Spark utilities for sessions, scratch space, checkpointing, partitioning and safe broadcasts."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, lit
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_MAX_ROWS = 500_000
BROADCAST_MAX_BYTES = 64 * 1024**2
TINY_TABLE_BYTES = 64 * 1024

# Target compressed input per sort task; the rows are tens of times larger in memory.
TASK_INPUT_BYTES = 8 * 1024**2
MAX_TASKS = 100_000

# These settings don't affect results, so jobs can run in any session.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches reuse more stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A document can reach 100 KB, too large for the default of 4096 rows per batch.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``SESSION_SETTINGS``. ``spark-submit`` sets master and resources."""
    options = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=options).getOrCreate()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for actions in a ``with`` block, restoring them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def cap_size_settings(spark: SparkSession, sizes: Mapping[str, int]) -> dict[str, int]:
    """Return the byte-size settings, each capped at the session's current value if set."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: min(n, parse_bytes(spark.conf.get(name, str(n))))
        for name, n in sizes.items()
    }


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shortfinal-"))
    elif current_dir is None:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    The files remain until the shared directory is cleared. Unlike ``checkpoint``, this allows
    column pruning and gives accurate size statistics. A checkpoint inherits its plan's estimate,
    which iterative self-joins keep squaring until planning stalls.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate one task per ``TASK_INPUT_BYTES`` of source files, without triggering a job.

    Inputs of unknown size, such as checkpoints and database tables, are ignored.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        leaf.stats().sizeInBytes()
        for leaf in inputs
        if leaf.nodeName() == "LogicalRelation"
    )
    return min(
        sum(size for size in sizes if size < 2**62) // TASK_INPUT_BYTES + 1, MAX_TASKS
    )


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition large inputs by ``keys`` for a window or join, scaling with the input size.

    This replaces Spark's own shuffle, which sizes partitions by compressed bytes and so gives each
    task many millions of narrow rows to sort. An input that needs no more tasks than there are
    cores is returned unchanged.
    """
    tasks = estimate_task_count(rows)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(tasks, *keys)


def use_small_partitions(
    spark: SparkSession, tasks: int = 1
) -> AbstractContextManager[None]:
    """Use small scan and shuffle partitions within a ``with`` block to keep sorts cheap.

    Unlike ``spread``, this also splits the work before a shuffle. Shuffles start with at least
    ``tasks`` partitions, and adaptive query execution coalesces the small ones.
    """
    sizes = {
        "spark.sql.files.maxPartitionBytes": TASK_INPUT_BYTES,
        "spark.sql.files.openCostInBytes": TASK_INPUT_BYTES // 16,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_INPUT_BYTES,
    }
    partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    current_partitions = int(
        spark.conf.get(partitions_key, spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return configured(
        spark,
        {
            **cap_size_settings(spark, sizes),
            partitions_key: max(current_partitions, tasks),
        },
    )


def broadcast_if_small(
    rows: DataFrame,
    max_rows: int = BROADCAST_MAX_ROWS,
    max_bytes: int = BROADCAST_MAX_BYTES,
) -> DataFrame:
    """Add a broadcast hint if ``rows`` fit the row and byte limits; else return them unchanged.

    Pass a stored or checkpointed DataFrame, since the size check may trigger a job. Tables of a
    few kilobytes on disk are broadcast without the check to avoid that cost.
    """
    if estimate_size_bytes(rows) > TINY_TABLE_BYTES:
        row_bytes = sum(map(_estimate_value_bytes, rows.schema), lit(0))
        row_count, total_bytes = rows.agg(count("*"), F.sum(row_bytes)).first()
        if row_count > max_rows or (total_bytes or 0) > max_bytes:
            return rows
    return broadcast(rows)


def _estimate_value_bytes(field: StructField) -> Column | int:
    """Estimate a column's size per row, in bytes."""
    is_string_or_binary = isinstance(field.dataType, StringType | BinaryType)
    if isinstance(field.dataType, AtomicType) and not is_string_or_binary:
        return 8
    return expr(f"8L + coalesce(octet_length(string(`{field.name}`)), 0)")
