"""Write micro-batches to a table store with exactly-once semantics.

Spark's ``maxFilesPerTrigger`` orders files by modification time, which many files share after a
bulk copy or on an object store. An order-sensitive stream therefore reads all available files,
and ``build_store_writer`` splits them into sub-batches by file name.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shortfinal.cluster import checkpoint, materialize, use_small_partitions
from shortfinal.functions.expressions import with_expr_columns
from shortfinal.sources.documents import create_stream_reader
from shortfinal.sources.store import (
    PartitionFilter,
    Store,
    Table,
    match_affected_partitions,
)

# A long-running stream compacts a partition once it has this many appended folders.
MAX_APPENDED_FOLDERS = 100

# Metadata column that enables sub-batching. Holds each row's source file and the files per batch.
DELIVERY_COLUMN = "_delivery"


def batch_by_files(
    stream: DataFrame, file_expr: str, files_per_batch: int | None
) -> DataFrame:
    """Tag a stream to commit ``files_per_batch`` files at a time, ordered by SQL ``file_expr``."""
    if not files_per_batch:
        return stream
    return with_expr_columns(
        stream,
        **{
            DELIVERY_COLUMN: f"struct({file_expr} AS file, {files_per_batch:d} AS files)"
        },
    )


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files in a folder and its subfolders as a stream."""
    stream = (
        create_stream_reader(spark)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )
    return batch_by_files(stream, "_metadata.file_path", files_per_batch)


def build_store_writer(
    stream: DataFrame,
    output: str,
    stream_name: str,
    process_batch: Callable[[DataFrame, Store], object],
    parameters: object = None,
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` on each micro-batch and commits its writes.

    Spark retries the last batch after a failure. Retries are idempotent: committed work is skipped,
    and uncommitted writes were never visible. The Spark checkpoint is stored under ``output`` so
    that it stays in sync with the tables.

    Stored state is only valid for its original ``parameters``, so restarting with others fails.
    """
    progress_key = f"{stream_name}_batch"
    parameters_key = f"{stream_name}_parameters"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(batch.sparkSession, output)
        stored_parameters = store.notes.setdefault(parameters_key, repr(parameters))
        if stored_parameters != repr(parameters):
            raise ValueError(
                f"{output} was built with {stored_parameters}; other parameters need a new one"
            )
        if batch_id <= store.notes.get(progress_key, -1):
            return
        for sub_batch, last_file in _parts(
            batch, store.notes.get(f"{progress_key}_file")
        ):
            process_batch(sub_batch, store)
            store.compact(MAX_APPENDED_FOLDERS, only_new=True)
            completed_batch_id = batch_id if last_file is None else batch_id - 1
            store.commit(
                **{progress_key: completed_batch_id, f"{progress_key}_file": last_file}
            )

    checkpoint_location = get_checkpoint_location(output, stream_name)
    return stream.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_location
    )


def get_checkpoint_location(output: str, stream_name: str) -> str:
    """Return the stream's checkpoint location under ``output``."""
    return f"{output.rstrip('/')}/_checkpoints/{stream_name}"


def _parts(
    batch: DataFrame, last_file: str | None
) -> Iterator[tuple[DataFrame, str | None]]:
    """Yield sub-batches after ``last_file``, each with its last file (``None`` for the final one)."""
    if DELIVERY_COLUMN not in batch.columns:
        yield batch, None
        return
    df = materialize(batch)
    file_col = col(DELIVERY_COLUMN).file
    source_files = checkpoint(df.select(DELIVERY_COLUMN).dropna().distinct())
    files_per_batch = source_files.selectExpr(
        f"coalesce(min({DELIVERY_COLUMN}.files), 1)"
    ).first()[0]
    while True:
        is_pending = lit(True) if last_file is None else file_col > last_file
        next_files = (
            source_files.filter(is_pending)
            .orderBy(file_col)
            .select(file_col)
            .take(files_per_batch + 1)
        )
        if len(next_files) <= files_per_batch:
            yield df.filter(is_pending | file_col.isNull()).drop(DELIVERY_COLUMN), None
            return
        last_file = next_files[files_per_batch - 1][0]
        yield df.filter(is_pending & (file_col <= last_file)).drop(
            DELIVERY_COLUMN
        ), last_file


def run_stream(writer: DataStreamWriter, trigger_seconds: int | None = None) -> None:
    """Process the available data and exit, or trigger every ``trigger_seconds`` until stopped.

    Runs under ``use_small_partitions`` because a batch may hold an arbitrarily large backlog.
    """
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    with use_small_partitions(writer._spark):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def merge_partial_aggregates(
    store: Store,
    table: Table,
    partials: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> PartitionFilter:
    """Merge a batch's partial aggregates into the table; return a filter for affected partitions."""
    partials = checkpoint(partials)
    partition_filter = match_affected_partitions(table, partials)
    existing = store.read(table, partition_filter, if_absent=partials.schema)
    store.replace(table, combine(existing.unionByName(partials)), partition_filter)
    return partition_filter
