"""Test that batch and task sizes stay bounded as the input grows. All data is synthetic."""

import gzip
import re
import shutil
from unittest import mock

import pytest
from pyspark.sql.functions import array, explode, udf

from shortfinal import cluster
from shortfinal.analytics import flights
from shortfinal.jobs import capture
from shortfinal.jobs.outputs import REJECTED_STATE_FILES
from shortfinal.operators.tracks import sessionize, track_points
from shortfinal.plans.catalog import QUERIES
from shortfinal.plans.definitions import definition
from shortfinal.sources import documents
from shortfinal.streaming.batches import (
    build_store_writer,
    run_stream,
    read_parquet_stream,
)
from tests.builders import T0, make_state, states, values, write_folder
from tests.comparison import assert_same_rows, run_sql

NUM_TASKS = 11


@pytest.fixture
def large_dir(rough, rough_dir, monkeypatch) -> str:
    """Return the data directory, with the task input size lowered so its states need ``NUM_TASKS`` tasks."""
    size_bytes = cluster.estimate_size_bytes(rough.states)
    monkeypatch.setattr(
        cluster, "TASK_INPUT_BYTES", int(size_bytes / (NUM_TASKS - 0.9))
    )
    return rough_dir


def _get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _get_sized_shuffle_keys(df) -> list[str]:
    """Return the first key of each shuffle into ``NUM_TASKS`` partitions, in reverse execution order."""
    return re.findall(
        rf"hashpartitioning\((\w+)#.*, {NUM_TASKS}\), REPARTITION_BY_NUM",
        _get_executed_plan(df),
    )


def test_size_settings_are_only_lowered_and_always_restored(spark):
    session = spark.newSession()
    max_bytes_key = "spark.sql.files.maxPartitionBytes"
    open_cost_key = "spark.sql.files.openCostInBytes"
    session.conf.set(max_bytes_key, "1k")
    capped_settings = cluster.cap_size_settings(
        session, {max_bytes_key: 5000, open_cost_key: 5000}
    )
    with pytest.raises(KeyError), cluster.configured(session, capped_settings):
        assert (session.conf.get(max_bytes_key), session.conf.get(open_cost_key)) == (
            "1024",
            "5000",
        )
        raise KeyError
    assert (session.conf.get(max_bytes_key), session.conf.get(open_cost_key, None)) == (
        "1k",
        None,
    )


def test_threshold_sweep_sort_partitions_scale_with_input(spark, large_dir):
    df = QUERIES["landing_threshold_sweep"](spark, large_dir)
    assert _get_sized_shuffle_keys(df) == ["airport", "slice"]
    assert "REPARTITION_BY_COL" not in _get_executed_plan(df)
    assert_same_rows(df, run_sql(large_dir, definition("landing_threshold_sweep")))


def test_documents_are_written_in_small_arrow_batches(spark, tmp_path):
    documents_df = spark.range(200, numPartitions=1).selectExpr(
        "concat(id, '.json') AS file_name", "repeat(string(id % 10), 50000) AS body"
    )
    map_in_arrow = type(documents_df).mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 3 * 1024**2:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_map_in_arrow(df, write_batches, schema):
        return map_in_arrow(
            df, lambda batches: write_batches(map(check_batch_size, batches)), schema
        )

    with mock.patch.object(type(documents_df), "mapInArrow", checked_map_in_arrow):
        documents.write_files(documents_df, str(tmp_path))
    written_files = {path.name: path.read_text() for path in tmp_path.iterdir()}
    assert written_files == {f"{i}.json": str(i % 10) * 50000 for i in range(200)}


@pytest.mark.parametrize("name", ["previous_on_ground", "session_starts", "time_gaps"])
def test_session_sort_partitions_scale_with_input(spark, large_dir, name):
    df = QUERIES[name](spark, large_dir)
    assert _get_sized_shuffle_keys(df) == ["slice"]
    assert "SortAggregate" not in _get_executed_plan(df)
    assert_same_rows(df, run_sql(large_dir, definition(name)))


def test_last_ground_flag_propagates_across_slices_with_null_or_extreme_row_seq(
    spark, lisbon
):
    min_long, max_long = -(2**63), 2**63 - 1
    last_points_by_aircraft = {
        "a": [(3598, max_long), (3599, None)],
        "b": [(3599, None), (3599, min_long)],
        "c": [(3599, max_long - 1), (3599, max_long)],
    }
    rows = [
        make_state(seconds, flag, icao24=icao24, row_seq=row_seq)
        for icao24, last_points in last_points_by_aircraft.items()
        for flag, (seconds, row_seq) in zip("AG?", [*last_points, (3600, 0)])
    ]
    sessions_df = sessionize(track_points(states(spark, rows), lisbon))
    next_hour_df = sessions_df.filter(f"snapshot_time = {T0 + 3600}")
    assert values(next_hour_df, "previous_on_ground") == [(True,)] * 3


def test_running_aggregate_sort_partitions_scale_with_input(spark, large_dir):
    df = QUERIES["late_states"](spark, large_dir)
    assert _get_sized_shuffle_keys(df) == ["_slice1"]
    assert_same_rows(df, run_sql(large_dir, definition("late_states")))


def test_responses_are_parsed_once_without_being_cached(
    spark, rough, tmp_path, open_store
):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(lambda body: read_count.add(1) or body)
    responses_df = rough.state_documents.withColumn(
        "body", explode(array(count_reads_udf("body")))
    )
    with mock.patch.object(type(responses_df), "persist") as mock_persist:
        capture.archive_polls(responses_df, str(tmp_path / "archive"), open_store())
    mock_persist.assert_not_called()
    archived_count = documents.read_documents(
        spark, str(tmp_path / "archive"), "lines"
    ).count()
    rejected_count = open_store().read(REJECTED_STATE_FILES).count()
    assert archived_count and rejected_count
    assert (
        read_count.value
        == archived_count + rejected_count
        == rough.state_documents.count()
    )


def test_archive_files_are_compressed_and_respect_line_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "MAX_LINES_PER_FILE", 2)
    rows = [
        make_state(30 * poll, "A", icao24=f"a{n:05}")
        for poll in range(9)
        for n in range(20)
    ]
    capture.capture_states(states(spark, rows), str(tmp_path))
    file_contents = {
        path: gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("part-*")
    }
    assert max(content.count(b"\n") for content in file_contents.values()) == 2
    assert all(
        4 * path.stat().st_size < len(content)
        for path, content in file_contents.items()
    )
    assert capture.read_captured_states(spark, str(tmp_path)).count() == len(rows)


def test_uncompressed_archive_supports_reads_and_appends(spark, tmp_path):
    capture.capture_states(
        states(spark, [make_state(0, "A")]), str(tmp_path / "packed")
    )
    (gzip_path,), archive_dir = (tmp_path / "packed").rglob(
        "part-*"
    ), tmp_path / "plain"
    (archive_dir / gzip_path.parent.name).mkdir(parents=True)
    (archive_dir / gzip_path.parent.name / gzip_path.stem).write_bytes(
        gzip.decompress(gzip_path.read_bytes())
    )
    capture.capture_states(
        states(spark, [make_state(0, "G"), make_state(30, "G")]), str(archive_dir)
    )
    captured_df = capture.read_captured_states(spark, str(archive_dir))
    assert values(captured_df, "snapshot_time", "on_ground") == [
        (T0, False),
        (T0 + 30, True),
    ]


def test_flight_legs_scan_partitions_scale_with_input(
    spark, rough, large_dir, monkeypatch
):
    scan_partition_counts = []

    def materialize_spy(df):
        scan_partition_counts.append(rough.states.rdd.getNumPartitions())
        return cluster.materialize(df)

    monkeypatch.setattr(flights, "materialize", materialize_spy)
    legs_df = QUERIES["flight_legs"](spark, large_dir)
    assert min(scan_partition_counts) >= NUM_TASKS > rough.states.rdd.getNumPartitions()
    assert_same_rows(legs_df, run_sql(large_dir, definition("flight_legs")))


def test_micro_batch_scan_partitions_scale_with_input(
    spark, rough, large_dir, tmp_path, open_store
):
    input_dir = write_folder(tmp_path / "in", {})
    batch_stats = []
    shutil.copy(f"{large_dir}/aircraft_states.parquet", input_dir)

    def record_batch_stats(batch_df, store):
        batch_stats.append((batch_df.rdd.getNumPartitions(), batch_df.count()))

    stream = read_parquet_stream(spark, input_dir, rough.states.schema)
    run_stream(
        build_store_writer(stream, open_store().location, "sizes", record_batch_stats)
    )
    assert batch_stats == [(NUM_TASKS, rough.states.count())]
