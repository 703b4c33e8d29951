"""Versioned Parquet tables in a job's output folder, with atomic multi-table commits.

Overwriting Parquet in place destroys the old table before the new one is complete, and cannot
be done while the job still reads it. Instead, each write goes to a new subfolder, and a numbered
JSON manifest, written last, lists the subfolders that make up each table::

    output/_commits/3.json
    output/approaches/_versions/<write id>/part=2025-03-29/*.parquet

A run that fails before committing leaves the previous version intact, and the underscore prefix
keeps plain Parquet readers from mixing versions. Files are never deleted; ``Store.superseded``
lists what a retention job may remove. Concurrent writers are not supported.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortfinal.functions.expressions import with_expr_columns, struct_of
from shortfinal.functions.times import DAY, MIN_EPOCH_SECOND, MAX_EPOCH_SECOND
from shortfinal.sources.folders import Folder

PartitionFilter = Callable[[str], bool]

_MERGED_SUFFIX = "-merged"


@dataclass(frozen=True)
class Table:
    """A table name and an optional SQL partition expression of date or integer type."""

    name: str
    partition_by: str | None = None

    @property
    def folder(self) -> str:
        """The table's data folder, relative to the store root."""
        return f"{self.name}/_versions"


def match_partitions(partitions: Iterable[object]) -> PartitionFilter:
    """Return a filter matching the given partition values."""
    partition_values = {str(partition) for partition in partitions}
    return lambda partition: partition in partition_values


def match_affected_partitions(table: Table, df: DataFrame) -> PartitionFilter:
    """Return a filter matching the table partitions that the rows of ``df`` belong to."""
    return match_partitions(
        row[0] for row in df.selectExpr(table.partition_by).distinct().collect()
    )


def match_days_since(
    epoch_seconds: int | None, lookback_seconds: int = 0
) -> PartitionFilter:
    """Match day partitions from ``epoch_seconds - lookback_seconds`` on, or none for ``None``."""
    if epoch_seconds is None:
        return match_partitions([])
    start_time = min(
        max(epoch_seconds - lookback_seconds, MIN_EPOCH_SECOND), MAX_EPOCH_SECOND
    )
    start_date = (date(1970, 1, 1) + timedelta(seconds=start_time)).isoformat()
    return lambda partition: partition >= start_date


def _match_all_partitions(partition: str) -> bool:
    return True


def _parse_partition_value(subfolder: str) -> str:
    return subfolder.partition("/part=")[2]


def _rebalance_if_unpartitioned(table: Table, df: DataFrame) -> DataFrame:
    return df if table.partition_by else df.hint("rebalance")


class Store:
    """The tables at one location, as of the last commit plus this instance's uncommitted writes.

    Attributes:
        notes: small metadata values committed with the tables, such as a job's progress.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self.location = self._folder.location
        self._version = self._latest_version()
        manifest = {"tables": {}, "notes": {}}
        if self._version:
            manifest = json.loads(
                self._folder.read_text(f"_commits/{self._version}.json")
            )
        self._tables: dict[str, dict] = manifest["tables"]
        self.notes: dict[str, object] = manifest["notes"]

    def _latest_version(self) -> int:
        """Find the latest version. Versions have no gaps, so exponential search avoids a listing."""
        version, stride = 0, 1
        while stride:
            if self._folder.exists(f"_commits/{version + stride}.json"):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self._tables

    def version_of(self, table: Table) -> int:
        """Return the commit version that last wrote the table, or 0 if it doesn't exist."""
        return self._tables[table.name]["version"] if self.has(table) else 0

    def folders(self, table: Table) -> list[str]:
        """Return the table's current data folders, readable by any Parquet reader."""
        return [
            f"{self.location}/{table.folder}/{name}" for name in self._subfolders(table)
        ]

    def end_of(self, table: Table) -> int:
        """Return the exclusive end of the last day partition in epoch seconds, without a scan."""
        if not self._subfolders(table):
            return -(2**63)
        last_date = date.fromisoformat(
            max(map(_parse_partition_value, self._subfolders(table)))
        )
        # The date.max partition also holds all later timestamps.
        return (
            2**63
            if last_date == date.max
            else ((last_date - date(1970, 1, 1)).days + 1) * DAY
        )

    def read(
        self,
        table: Table,
        partition_filter: PartitionFilter = _match_all_partitions,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read matching partitions. With an ``if_absent`` schema, a missing table reads as empty."""
        if not self.has(table) and if_absent is None:
            raise FileNotFoundError(f"no table {table.name} in {self.location}")
        subfolders = [
            name
            for name in self._subfolders(table)
            if partition_filter(_parse_partition_value(name))
        ]
        return self._scan(
            table, self._schema(table) if self.has(table) else if_absent, subfolders
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partition_filter: PartitionFilter = _match_all_partitions,
    ) -> None:
        """Overwrite the matching partitions with ``df``. Defaults to the whole table."""
        new_folders = self._write(table, df)
        unmatched_folders = [
            name
            for name in new_folders
            if not partition_filter(_parse_partition_value(name))
        ]
        if unmatched_folders:
            raise ValueError(
                f"rows of {table.name} lie outside the replaced partitions: {unmatched_folders}"
            )
        retained_folders = [
            name
            for name in self._subfolders(table)
            if not partition_filter(_parse_partition_value(name))
        ]
        self._record(table, df.schema, retained_folders + new_folders)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` without modifying existing files, and return its rows read back from storage.

        Schemas are merged by column name. New columns are added and read as null in older rows.
        """
        new_folders = self._write(table, df)
        existing_schema = self._schema(table) if self.has(table) else StructType()
        new_fields = [
            field for field in df.schema if field.name not in existing_schema.names
        ]
        self._record(
            table,
            StructType(existing_schema.fields + new_fields),
            self._subfolders(table) + new_folders,
        )
        return self._scan(table, df.schema, new_folders)

    def append_unseen(
        self, table: Table, df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows whose keys are not in the table, using null-safe equality."""
        if self.has(table):
            existing_keys = self.read(table).selectExpr(f"{struct_of(keys)} AS _key")
            df = (
                with_expr_columns(df, _key=struct_of(keys))
                .join(existing_keys, "_key", "left_anti")
                .drop("_key")
            )
        return self.append(table, _rebalance_if_unpartitioned(table, df))

    def drop(
        self, table: Table, partition_filter: PartitionFilter | None = None
    ) -> None:
        """Drop the matching partitions, or the whole table and its schema. No files are deleted."""
        if partition_filter is None:
            self._tables.pop(table.name, None)
        else:
            retained_folders = [
                name
                for name in self._subfolders(table)
                if not partition_filter(_parse_partition_value(name))
            ]
            self._record(table, self._schema(table), retained_folders)

    def compact(self, min_folders: int = 2, only_new: bool = False) -> None:
        """Compact each partition that is spread over at least ``min_folders`` folders.

        With ``only_new``, already compacted folders are skipped, so each row is rewritten at most once.
        """
        for name, entry in list(self._tables.items()):
            table = Table(name, entry["partition_by"])
            eligible_folders = [
                f for f in entry["folders"] if not (only_new and _MERGED_SUFFIX in f)
            ]
            folder_counts = Counter(map(_parse_partition_value, eligible_folders))
            folders_to_compact = {
                f
                for f in eligible_folders
                if folder_counts[_parse_partition_value(f)] >= min_folders
            }
            if folders_to_compact:
                df = self._scan(table, self._schema(table), sorted(folders_to_compact))
                compacted_folders = self._write(
                    table, _rebalance_if_unpartitioned(table, df), _MERGED_SUFFIX
                )
                retained_folders = [
                    f for f in entry["folders"] if f not in folders_to_compact
                ]
                self._record(table, df.schema, retained_folders + compacted_folders)

    def _schema(self, table: Table) -> StructType:
        return StructType.fromJson(self._tables[table.name]["schema"])

    def _record(self, table: Table, schema: StructType, subfolders: list[str]) -> None:
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "partition_by": table.partition_by,
            "version": self._version + 1,
            "folders": subfolders,
        }

    def _scan(
        self, table: Table, schema: StructType, subfolders: list[str]
    ) -> DataFrame:
        if not subfolders:
            return self.spark.range(0).select().to(schema.toNullable()).limit(0)
        paths = (f"{self.location}/{table.folder}/{name}" for name in subfolders)
        return self.spark.read.schema(schema).parquet(*paths)

    def _subfolders(self, table: Table) -> list[str]:
        return self._tables[table.name]["folders"] if self.has(table) else []

    def _write(self, table: Table, df: DataFrame, suffix: str = "") -> list[str]:
        write_id = f"{self._version + 1}-{uuid.uuid4().hex[:12]}{suffix}"
        target_path = f"{self.location}/{table.folder}/{write_id}"
        if table.partition_by is None:
            df.write.parquet(target_path)
            return [write_id]
        # Rebalance to avoid small files while still splitting large partitions across tasks.
        rebalanced = with_expr_columns(df, part=table.partition_by).hint(
            "rebalance", "part"
        )
        rebalanced.write.partitionBy("part").parquet(target_path)
        return self._parts(table, write_id)

    def _parts(self, table: Table, write_id: str) -> list[str]:
        names = self._folder.names(f"{table.folder}/{write_id}")
        return [f"{write_id}/{name}" for name in names if name.startswith("part=")]

    def commit(self, **notes: object) -> None:
        """Atomically commit all pending writes together with the given metadata."""
        self.notes.update(notes)
        manifest = json.dumps({"tables": self._tables, "notes": self.notes})
        self._folder.publish_text(f"_commits/{self._version + 1}.json", manifest)
        self._version += 1

    def superseded(self) -> list[str]:
        """List old or abandoned write and partition folders that no current table references."""
        unreferenced = []
        for table in map(Table, self._tables):
            referenced = set(self._subfolders(table))
            active_write_ids = {subfolder.split("/")[0] for subfolder in referenced}
            for write_id in self._folder.names(table.folder):
                version = write_id.split("-")[0]
                if version.isdigit() and int(version) <= self._version:
                    candidates = (
                        self._parts(table, write_id)
                        if write_id in active_write_ids
                        else [write_id]
                    )
                    unreferenced += [
                        f"{self.location}/{table.folder}/{n}"
                        for n in candidates
                        if n not in referenced
                    ]
        return unreferenced
