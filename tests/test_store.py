"""Test that the table store commits atomically and never deletes files."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shortfinal.sources.store import Table, match_partitions
from shortfinal.sources.tables import read_table
from tests.builders import values

PARTITIONED_TABLE = Table("numbers", "id % 3")
UNPARTITIONED_TABLE = Table("plain")


def _collect_ids(df) -> list[int]:
    return [row_id for (row_id,) in values(df, "id")]


def test_writes_become_visible_atomically_on_commit(spark, open_store):
    store = open_store()
    store.replace(PARTITIONED_TABLE, spark.range(4))
    store.replace(UNPARTITIONED_TABLE, spark.range(2))
    assert not open_store().has(PARTITIONED_TABLE)
    with pytest.raises(AnalysisException):
        read_table(spark, f"{store.location}/numbers")
    store.commit(step=1)
    assert _collect_ids(open_store().read(PARTITIONED_TABLE)) == [0, 1, 2, 3]
    assert _collect_ids(read_table(spark, f"{store.location}/plain")) == [0, 1]
    assert _collect_ids(spark.read.parquet(*store.folders(PARTITIONED_TABLE))) == [
        0,
        1,
        2,
        3,
    ]
    assert open_store().notes == {"step": 1}


def test_replace_overwrites_or_empties_only_selected_partitions(spark, open_store):
    store = open_store()
    store.replace(PARTITIONED_TABLE, spark.range(6))
    untouched_folder = store.folders(PARTITIONED_TABLE)[0]
    store.replace(PARTITIONED_TABLE, spark.range(10, 11), match_partitions([1, 2]))
    assert _collect_ids(store.read(PARTITIONED_TABLE)) == [0, 3, 10]
    assert untouched_folder in store.folders(PARTITIONED_TABLE)
    with pytest.raises(ValueError, match="outside"):
        store.replace(PARTITIONED_TABLE, spark.range(3), match_partitions([1]))


def test_only_replaced_partition_is_superseded(spark, open_store):
    store = open_store()
    store.replace(PARTITIONED_TABLE, spark.range(6))
    replaced_folder = store.folders(PARTITIONED_TABLE)[1]
    store.replace(PARTITIONED_TABLE, spark.range(10, 11), match_partitions([1]))
    store.commit()
    assert store.superseded() == [replaced_folder]


def test_empty_table_preserves_schema(spark, open_store):
    store = open_store()
    empty_df = spark.range(0).selectExpr("id", "struct(id) AS nested")
    store.replace(PARTITIONED_TABLE, empty_df)
    store.commit()
    assert open_store().read(PARTITIONED_TABLE).dtypes == empty_df.dtypes
    with pytest.raises(FileNotFoundError):
        store.read(UNPARTITIONED_TABLE)


def test_appends_support_schema_evolution_and_compaction(spark, open_store):
    store = open_store()
    store.append(UNPARTITIONED_TABLE, spark.range(2))
    store.append_unseen(
        UNPARTITIONED_TABLE, spark.range(3).selectExpr("'new' AS note", "id"), ["id"]
    )
    original_folders = store.folders(UNPARTITIONED_TABLE)
    store.compact()
    store.commit()
    assert values(store.read(UNPARTITIONED_TABLE), "id", "note") == [
        (0, None),
        (1, None),
        (2, "new"),
    ]
    assert len(store.folders(UNPARTITIONED_TABLE)) == 1
    assert store.superseded() == sorted(original_folders)
    assert all(Path(folder).exists() for folder in original_folders)


def test_incremental_compaction_rewrites_each_row_at_most_once(spark, open_store):
    store = open_store()
    for i in range(5):
        store.append(PARTITIONED_TABLE, spark.range(3 * i, 3 * i + 1))
        store.compact(min_folders=2, only_new=True)
    assert len(store.folders(PARTITIONED_TABLE)) == 3
    assert _collect_ids(store.read(PARTITIONED_TABLE)) == [0, 3, 6, 9, 12]


def test_store_reads_latest_commit_and_rejects_stale_writer(open_store):
    stale_store = open_store()
    for step in range(13):
        open_store().commit(step=step)
        assert open_store().notes == {"step": step}
    with pytest.raises(FileExistsError):
        stale_store.commit()
