"""Read and write raw JSON documents as rows of ``file_name``, ``captured_at`` and ``body``.

Three input layouts are supported:

``files``
    a folder of ``*.json`` files saved by collectors, one document each, optionally pretty-printed;
``lines``
    a gzipped JSON Lines archive partitioned by day, with one named and labelled document per line;
``parquet``
    a table that already has the three columns.

The last two store millions of documents in a small number of large files.
"""

import re
import uuid
from collections.abc import Iterator

from pyarrow import RecordBatch, fs
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader

from shortfinal.cluster import cap_size_settings, checkpoint, configured
from shortfinal.functions.times import (
    format_capture_label,
    parse_capture_time,
    utc_date,
)
from shortfinal.sources.folders import Folder
from shortfinal.sources.tables import read_table

LAYOUTS = ("files", "lines", "parquet")

# Limit memory use: a Python worker holds several copies of each batch, up to 64 MB by default.
WRITE_BATCH_BYTES = 2 * 1024**2

# Gzip is not splittable, so cap the lines per file to allow parallel reads.
MAX_LINES_PER_FILE = 4096

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP_LTZ, length BIGINT, content BINARY"
)
_JSON_LINE_SCHEMA = "file_name STRING, label STRING, captured_micros BIGINT, document STRING, utc_date DATE"

# By default, a file stream ignores files more than a week older than its newest file.
_MAX_FILE_AGE = "36500d"


def read_documents(
    spark: SparkSession, location: str, layout: str = "files"
) -> DataFrame:
    """Read all documents at ``location`` unparsed. An empty file yields a row with an empty body."""
    if layout == "files":
        return _scan_files(spark.read, location).unionByName(
            list_empty_documents(spark, location)
        )
    if layout == "lines":
        return _scan_lines(spark, location).selectExpr(
            "file_name",
            "timestamp_micros(captured_micros) AS captured_at",
            "document AS body",
        )
    if layout == "parquet":
        return read_table(spark, location)
    raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def list_empty_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's zero-length files, which Spark's scans and file streams list but skip.

    No content is read, and the listing stays inside the JVM.
    """
    files = _list_files(spark.read, folder)
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listed_paths = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    listed_names = listed_paths.selectExpr(f"{_base_name_sql('value')} AS file_name")
    scanned_names = files.selectExpr(
        f"{_base_name_sql('_metadata.file_path')} AS file_name"
    )
    return _to_empty_documents(
        listed_names.join(scanned_names, "file_name", "left_anti")
    )


def read_document_stream(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream JSON files as they arrive in a folder. Files must be added atomically.

    ``max_files`` limits the files per micro-batch. A backlog is not processed in file name order.
    """
    reader = create_stream_reader(spark)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _scan_files(reader, folder)


def find_skipped_documents(
    spark: SparkSession, checkpoint_dir: str, delivered: DataFrame
) -> DataFrame:
    """Find the zero-length files a stream skipped, without listing its source folder again.

    These files are recorded in the terminated stream's checkpoint but missing from ``delivered``.
    """
    source_log = Folder(spark, f"{checkpoint_dir}/sources/0")
    entries = spark.read.schema("path STRING").json(
        [source_log.location] if source_log.exists() else []
    )
    names = (
        entries.dropna().selectExpr(f"{_base_name_sql('path')} AS file_name").distinct()
    )
    return _to_empty_documents(
        names.join(delivered.hint("merge"), "file_name", "left_anti")
    )


def _to_empty_documents(names: DataFrame) -> DataFrame:
    captured_at = f"{parse_capture_time('file_name')} AS captured_at"
    return names.selectExpr("file_name", captured_at, "'' AS body")


def create_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that accepts files of any age."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def _list_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """List a folder's JSON files. ``binaryFile`` opens a file only if its content is selected."""
    return reader.load(
        folder, format="binaryFile", schema=_BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    )


def _scan_files(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    return _list_files(reader, folder).selectExpr(
        f"{_base_name_sql('_metadata.file_path')} AS file_name",
        f"coalesce({parse_capture_time('_metadata.file_name')}, modificationTime) AS captured_at",
        "string(content) AS body",
    )


def _scan_lines(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_JSON_LINE_SCHEMA).json(location, mode="FAILFAST")


def _base_name_sql(uri: str) -> str:
    return f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))"


def archive_documents(
    documents: DataFrame, location: str, layout: str = "lines"
) -> None:
    """Append single-line JSON documents to an archive, skipping file names it already contains.

    An interrupted run leaves no partial documents, so a rerun completes the archive. Each task
    writes its own JSON Lines files for each day in its partition, alongside any uncompressed files.
    """
    if layout == "files":
        write_files(documents, location)
    elif layout == "lines":
        _append_lines(documents, location)
    else:
        raise ValueError(f"an archive's layout is files or lines, not {layout!r}")


def _append_lines(documents: DataFrame, location: str) -> None:
    spark = documents.sparkSession
    epoch_seconds = "unix_seconds(captured_at)"
    header = (
        f"to_json(struct(file_name, {format_capture_label(epoch_seconds)} AS label, "
        "unix_micros(captured_at) AS captured_micros))"
    )
    lines = documents.selectExpr(
        "file_name",
        f"{utc_date(epoch_seconds)} AS utc_date",
        f"""concat(trim(TRAILING '}}' FROM {header}), ',"document":', body, '}}') AS line""",
    )
    if Folder(spark, location).exists():
        lines = checkpoint(lines)
        min_date, max_date = lines.selectExpr("min(utc_date)", "max(utc_date)").first()
        archived = _scan_lines(spark, location).filter(
            col("utc_date").between(min_date, max_date)
        )
        new_lines = lines.join(archived.select("file_name"), "file_name", "left_anti")
        lines = new_lines.hint("rebalance", "utc_date")
    options = {
        "maxRecordsPerFile": MAX_LINES_PER_FILE,
        "zlib.compress.level": "BEST_SPEED",
    }
    writer = lines.select("line", "utc_date").write.mode("append").options(**options)
    writer.partitionBy("utc_date").text(location, compression="gzip")


def write_files(documents: DataFrame, folder: str) -> None:
    """Write each document body to its ``file_name`` from the executors, skipping existing files.

    Spark's writers can't set output file names, so this uses Arrow's file systems.
    """
    spark = documents.sparkSession
    destination = Folder(spark, folder)
    destination.create()
    uri = re.sub(r"^s3a:", "s3:", destination.uri)

    def write_batches(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for name, body in zip(*batch.to_pydict().values()):
                if "/" in name or name.startswith("."):
                    raise ValueError(f"not a plain file name: {name!r}")
                target_path = f"{root}/{name}"
                if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
                    temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as stream:
                        stream.write(body.encode())
                    filesystem.move(temp_path, target_path)
            # Yielding an input column would keep the buffer holding all the bodies in memory.
            yield RecordBatch.from_pydict({"files": [batch.num_rows]})

    batch_size_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": WRITE_BATCH_BYTES}
    with configured(spark, cap_size_settings(spark, batch_size_conf)):
        documents.select("file_name", "body").mapInArrow(
            write_batches, "files BIGINT"
        ).count()
