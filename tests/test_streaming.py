"""Test that streaming results match batch results regardless of batching, failures and restarts."""

import os
from collections import defaultdict
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import timestamp_seconds, window

from shortfinal import schemas
from shortfinal.functions.expressions import with_expr_columns, alias_exprs, over
from shortfinal.functions.geodesy import VALID_POSITION
from shortfinal.operators.proximity import (
    airborne_positions,
    explode_rings,
    join_nearby_airports,
)
from shortfinal.operators.snapshots import parse_polls
from shortfinal.operators.tracks import SESSION, strip_callsigns
from shortfinal.plans.definitions import definition
from shortfinal.settings import PORTO, Thresholds
from shortfinal.sources.tables import create_airports_df
from shortfinal.streaming import analytical, monitors, sessions
from shortfinal.streaming.batches import run_stream, read_parquet_stream
from tests.builders import (
    T0,
    make_state,
    states,
    stopped_at_commit,
    make_track,
    values,
    write_folder,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def output(open_store) -> str:
    return open_store().location


@pytest.fixture
def arriving(spark, rough_dir, tmp_path):
    """Return a factory that streams a sorted table, one file per micro-batch, all with the same mtime."""

    def make_stream(table_name: str, schema, sort_by: str | list, num_files: int = 4):
        sorted_table = pq.read_table(f"{rough_dir}/{table_name}.parquet").sort_by(
            sort_by
        )
        (tmp_path / table_name).mkdir()
        rows_per_file = -(-len(sorted_table) // num_files)
        for i in reversed(range(num_files)):
            path = tmp_path / table_name / f"{i}.parquet"
            pq.write_table(sorted_table.slice(i * rows_per_file, rows_per_file), path)
            os.utime(path, (T0, T0))
        return read_parquet_stream(
            spark, str(tmp_path / table_name), schema, files_per_batch=1
        )

    return make_stream


@pytest.fixture
def state_stream(arriving):
    return arriving("aircraft_states", schemas.AIRCRAFT_STATES, "row_seq")


def _run_with_injected_failure(writer) -> None:
    with stopped_at_commit(2):
        run_stream(writer)
    run_stream(writer)


def _write_document_files(table_path: str, folder: Path, row_slice: slice) -> str:
    """Write documents to files, backdating every modification time to ``T0``."""
    documents = pq.read_table(table_path).sort_by("file_name").to_pylist()
    for document in documents[row_slice]:
        write_folder(folder, {document["file_name"]: document["body"]})
        os.utime(folder / document["file_name"], (T0, T0))
    return str(folder)


def test_sessions_match_batch_results(rough, state_stream, output, open_store):
    _run_with_injected_failure(
        sessions.build_session_writer(state_stream, rough.airports, output)
    )
    expected_df = rough.sessions.groupBy(*SESSION).agg(
        *alias_exprs(
            first_time="min(snapshot_time)",
            last_time="max(snapshot_time)",
            points="count(*)",
            airborne_points="count_if(NOT on_ground)",
            ground_points="count_if(on_ground)",
            min_distance="min(distance_km)",
        )
    )
    assert_same_rows(open_store().read(sessions.SESSIONS), expected_df.drop("session"))


def test_alerts_match_row_by_row_replay(rough, state_stream, output, open_store):
    _run_with_injected_failure(
        sessions.landing_alerts(state_stream, rough.airports, output)
    )

    open_sessions = defaultdict(list)
    expected_alerts = {}
    for point in rough.track_points.orderBy("row_seq").collect():
        session = open_sessions[point.airport, point.icao24, point.callsign]
        if session and point.snapshot_time <= session[-1].snapshot_time:
            continue
        if session and point.snapshot_time - session[-1].snapshot_time > 3600:
            session.clear()
        if (
            session
            and session[-1].on_ground is False
            and point.on_ground
            and point.distance_km <= 10
        ):
            alert = (
                point.airport,
                point.row_seq,
                session[0].snapshot_time,
                len(session) + 1,
            )
            expected_alerts.setdefault((point.airport, session[0].row_seq), alert)
        session.append(point)
    alerts_df = open_store().read(sessions.LANDING_ALERTS)
    assert values(alerts_df, "airport", "row_seq", "start_time", "points") == sorted(
        expected_alerts.values()
    )


@pytest.mark.parametrize(
    "limits", [Thresholds(), Thresholds(max_slice_rows=60)], ids=["plain", "crowded"]
)
def test_analytical_table_matches_batch_results(
    rough, arriving, state_stream, output, open_store, limits
):
    newest_first = [("file_name", "descending")]
    weather_stream = arriving(
        "weather_observations", schemas.WEATHER_OBSERVATIONS, newest_first, num_files=5
    )
    writer = analytical.build_analytical_writer(
        state_stream, weather_stream, rough.airports, output, limits
    )
    _run_with_injected_failure(writer)
    stored_df = open_store().read(analytical.LIVE_ANALYTICAL)
    assert_same_rows(stored_df, rough.analytical.drop("session"))


def test_late_rows_update_multi_day_session(
    spark, lisbon, tmp_path, output, open_store
):
    source_schemas = {
        "states": schemas.AIRCRAFT_STATES,
        "weather": schemas.WEATHER_OBSERVATIONS,
    }
    streams = [
        read_parquet_stream(spark, write_folder(tmp_path / name, {}), schema)
        for name, schema in source_schemas.items()
    ]

    def ingest_and_collect(source_name: str, df) -> list[tuple]:
        df.coalesce(1).write.mode("append").parquet(str(tmp_path / source_name))
        run_stream(analytical.build_analytical_writer(*streams, lisbon, output))
        stored_df = open_store().read(analytical.LIVE_ANALYTICAL)
        return values(stored_df, f"event_time - {T0}", "points", "temperatura")

    end_seconds = 72 * 3600
    ground_rows = [make_state(seconds, "G") for seconds in range(0, end_seconds, 3600)]
    assert ingest_and_collect("states", states(spark, ground_rows)) == []
    assert ingest_and_collect(
        "states", states(spark, make_track("AG", end_seconds))
    ) == [(end_seconds + 60, 74, None)]

    first_hour_fields = {
        "file_name": "a",
        "time_key": "2024-01-01T10:00",
        "airport": "LIS",
    }
    weather_table = pa.Table.from_pylist(
        [{**first_hour_fields, "observation": {"temperatura": 8.0}}]
    )
    assert ingest_and_collect("weather", spark.createDataFrame(weather_table)) == [
        (end_seconds + 60, 74, 8.0)
    ]
    assert (
        ingest_and_collect("states", states(spark, [make_state(end_seconds + 30, "?")]))
        == []
    )


def test_alert_is_emitted_on_touchdown_and_never_retracted(
    spark, lisbon, tmp_path, output, open_store
):
    input_dir = write_folder(tmp_path / "in", {})
    stream = read_parquet_stream(spark, input_dir, schemas.AIRCRAFT_STATES)
    query = sessions.landing_alerts(stream, lisbon, output).start()
    row_seq_counter = count()

    def ingest_and_collect(*rows: dict) -> list[tuple]:
        sequenced_rows = [{**row, "row_seq": next(row_seq_counter)} for row in rows]
        states(spark, sequenced_rows).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        query.processAllAvailable()
        return values(
            open_store().read(sessions.LANDING_ALERTS),
            f"snapshot_time - {T0}",
            "points",
        )

    try:
        assert ingest_and_collect(*make_track("AA")) == []
        assert ingest_and_collect(make_state(120, "G")) == [(120, 3)]
        assert ingest_and_collect(make_state(90, "?"), *make_track("AG", 180)) == [
            (120, 3)
        ]
    finally:
        query.stop()

    states(spark, make_track("A", 300)).write.mode("append").parquet(input_dir)
    with pytest.raises(StreamingQueryException, match="other parameters"):
        run_stream(
            sessions.landing_alerts(stream, lisbon, output, Thresholds(gap_seconds=900))
        )
    with pytest.raises(StreamingQueryException, match="other parameters"):
        run_stream(
            sessions.landing_alerts(stream, create_airports_df(spark, PORTO), output)
        )
    with pytest.raises(StreamingQueryException, match="row_seq 0 arrived after 5"):
        run_stream(sessions.landing_alerts(stream, lisbon, output))


@pytest.mark.parametrize("job", ["sessions", "alerts", "analytical"])
def test_late_session_rewrites_only_its_date_partition(
    spark, lisbon, tmp_path, open_store, job
):
    input_dir = write_folder(tmp_path / "in", {})
    output_dir = open_store().location
    stream = read_parquet_stream(spark, input_dir, schemas.AIRCRAFT_STATES)
    weather_stream = read_parquet_stream(
        spark, write_folder(tmp_path / "no", {}), schemas.WEATHER_OBSERVATIONS
    )
    writer, *tables = {
        "sessions": (
            sessions.build_session_writer(stream, lisbon, output_dir),
            sessions.SESSIONS,
        ),
        "alerts": (
            sessions.landing_alerts(stream, lisbon, output_dir),
            sessions.ALERT_SESSIONS,
        ),
        "analytical": (
            analytical.build_analytical_writer(
                stream, weather_stream, lisbon, output_dir
            ),
            analytical.LIVE_ANALYTICAL,
            analytical.SESSION_PROGRESS,
        ),
    }[job]

    def ingest_and_list_folders(rows: list[dict]) -> set[str]:
        states(spark, rows).coalesce(1).write.mode("append").parquet(input_dir)
        run_stream(writer)
        return {folder for table in tables for folder in open_store().folders(table)}

    folders_before = ingest_and_list_folders(
        [row for day in range(10) for row in make_track("AG", day * 86400)]
    )
    late_rows = [
        row | {"row_seq": 99 + n} for n, row in enumerate(make_track("AG", icao24="b"))
    ]
    folders_after = ingest_and_list_folders(late_rows)
    assert len(folders_before) == len(folders_after) == 10 * len(tables)
    assert [folder[-10:] for folder in folders_after - folders_before] == [
        "2024-01-01"
    ] * len(tables)


def test_ring_traffic_ignores_replayed_batch(rough, state_stream, output, open_store):
    writer = monitors.build_ring_traffic_writer(state_stream, rough.airports, output)
    with stopped_at_commit(2, after=True):
        run_stream(writer)
    run_stream(writer)
    rings_df = explode_rings(
        join_nearby_airports(airborne_positions(rough.states), rough.airports, 40)
    )
    sliding_window = window(timestamp_seconds("snapshot_time"), "1 hour", "15 minutes")
    expected_df = rings_df.groupBy("airport", "radius_km", sliding_window).count()
    assert_same_rows(
        open_store().read(monitors.RING_TRAFFIC),
        expected_df.selectExpr(
            "airport", "radius_km", "window.start window_start", "count records"
        ),
    )


def test_latest_positions_handle_out_of_order_input(
    rough, arriving, output, open_store
):
    unordered_stream = arriving("aircraft_states", schemas.AIRCRAFT_STATES, "velocity")
    _run_with_injected_failure(
        monitors.build_latest_positions_writer(unordered_stream, output)
    )
    ranked_df = with_expr_columns(
        strip_callsigns(rough.states).filter(
            f"icao24 IS NOT NULL AND {VALID_POSITION}"
        ),
        first_time=f"min(snapshot_time) {over(['icao24'])}",
        states=f"count(*) {over(['icao24'])}",
        age=f"row_number() {over(['icao24'], ['snapshot_time DESC', 'row_seq DESC'])}",
    )
    expected_df = ranked_df.filter("age = 1").drop("age")
    assert_same_rows(open_store().read(monitors.LATEST_POSITIONS), expected_df)


def test_feed_health_deduplicates_polls_across_batches(
    rough, arriving, output, open_store
):
    unordered_stream = arriving("state_snapshots", schemas.DOCUMENTS, "body")
    _run_with_injected_failure(monitors.feed_health(unordered_stream, output))
    exploded_df = parse_polls(rough.state_documents).selectExpr(
        "*", "posexplode_outer(states)"
    )
    expected_df = exploded_df.groupBy(
        window("captured_at", "5 minutes").start.alias("window_start")
    ).agg(
        *alias_exprs(
            files="count(DISTINCT file_name)",
            unreadable_files="count_if(NOT readable)",
            empty_files="count_if(readable AND pos IS NULL)",
            polls="count(DISTINCT snapshot_time)",
            records="count(pos)",
            missing_position="count(pos) - count(col.latitude, col.longitude)",
            missing_callsign="count(pos) - count(col.callsign)",
        )
    )
    assert_same_rows(open_store().read(monitors.FEED_HEALTH), expected_df)
