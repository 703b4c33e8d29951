"""Jobs must avoid redundant scans and still handle edge cases. All test data is synthetic."""

import pytest
from pyspark.sql.functions import lit, udf

from shortfinal import cluster, schemas
from shortfinal.analytics import flights
from shortfinal.streaming import analytical, sessions
from shortfinal.streaming.batches import run_stream, read_parquet_stream
from tests.builders import T0, make_state, states, make_track, values, write_folder

MIDNIGHT_OFFSET_SECONDS = 14 * 3600


@pytest.fixture
def feed(spark, tmp_path):
    """Return a stream of states and a function that appends rows, numbered in arrival order."""
    input_dir = write_folder(tmp_path / "states", {})
    sent_rows = []

    def append_batch(rows: list[dict], copies: int = 1) -> None:
        numbered_rows = [
            row | {"row_seq": row_seq}
            for row_seq, row in enumerate(rows, len(sent_rows))
        ]
        sent_rows.extend(numbered_rows)
        states(spark, numbered_rows * copies).coalesce(1).write.mode("append").parquet(
            input_dir
        )

    return read_parquet_stream(spark, input_dir, schemas.AIRCRAFT_STATES), append_batch


@pytest.fixture
def no_weather(spark, tmp_path):
    return read_parquet_stream(
        spark, write_folder(tmp_path / "no", {}), schemas.WEATHER_OBSERVATIONS
    )


def _capture_broadcast_addresses(module, monkeypatch) -> list[str]:
    """Patch ``module.broadcast_if_small``; return a list recording its input ICAO addresses."""
    addresses = []

    def broadcast_spy(df):
        addresses.extend(row.icao24 for row in df.collect() if row.icao24)
        return cluster.broadcast_if_small(df)

    monkeypatch.setattr(module, "broadcast_if_small", broadcast_spy)
    return addresses


def test_alerts_compute_tracks_once_per_batch(
    spark, lisbon, feed, open_store, monkeypatch
):
    stream, append_batch = feed
    writer = sessions.landing_alerts(stream, lisbon, open_store().location)
    append_batch(make_track("AA"))
    run_stream(writer)

    read_count = spark.sparkContext.accumulator(0)
    count_read_udf = udf(
        lambda: read_count.add(1) or True, "boolean"
    ).asNondeterministic()

    def checkpoint_spy(df):
        checkpointed_df = cluster.checkpoint(df)
        return (
            checkpointed_df.filter(count_read_udf())
            if "row_seq" in df.columns
            else checkpointed_df
        )

    monkeypatch.setattr(sessions, "checkpoint", checkpoint_spy)
    append_batch([make_state(120, "G")])
    run_stream(writer)
    assert values(open_store().read(sessions.LANDING_ALERTS), "row_seq", "points") == [
        (2, 3)
    ]
    assert read_count.value == 3


def test_alerts_look_up_only_tracks_within_session_gap(
    lisbon, feed, open_store, monkeypatch
):
    stream, append_batch = feed
    writer = sessions.landing_alerts(stream, lisbon, open_store().location)
    broadcast_addresses = _capture_broadcast_addresses(sessions, monkeypatch)
    append_batch(
        [make_state(MIDNIGHT_OFFSET_SECONDS - 1, "A", icao24=icao24) for icao24 in "ab"]
    )
    run_stream(writer)
    append_batch(
        [
            make_state(MIDNIGHT_OFFSET_SECONDS + 3599, "G", icao24="a"),
            make_state(MIDNIGHT_OFFSET_SECONDS + 3600, "G", icao24="b"),
        ]
    )
    run_stream(writer)
    assert values(open_store().read(sessions.LANDING_ALERTS), "icao24", "points") == [
        ("a", 2)
    ]
    stored_df = open_store().read(sessions.ALERT_SESSIONS)
    assert values(stored_df, "icao24", "points") == [("a", 2), ("b", 1), ("b", 1)]
    assert broadcast_addresses == ["a"]


def test_alerts_handle_nulls_duplicates_and_empty_batches(lisbon, feed, open_store):
    stream, append_batch = feed
    null_key_rows = [*make_track("AG", icao24=None), *make_track("AG", callsign=None)]
    null_time_row = make_state(0, "G", snapshot_time=None)
    far_future_rows = make_track("AG", 10**12, callsign="FAR")
    batches = [
        [
            *make_track("AA"),
            *make_track("A", callsign=" "),
            *null_key_rows,
            null_time_row,
            far_future_rows[0],
        ],
        [],
        [
            null_time_row,
            make_state(30, "G"),
            make_state(120, "G"),
            make_state(60, "G", callsign=""),
            far_future_rows[1],
        ],
    ]
    for rows in batches:
        append_batch(rows, copies=2)
        run_stream(sessions.landing_alerts(stream, lisbon, open_store().location))
    alerts_df = open_store().read(sessions.LANDING_ALERTS)
    assert values(alerts_df, "callsign", f"snapshot_time - {T0}", "points") == [
        ("", 60, 2),
        ("FAR", 10**12 + 60, 2),
        ("TST1", 120, 3),
    ]


def test_approaches_reprocess_only_tracks_within_session_gap(
    lisbon, feed, no_weather, open_store, monkeypatch
):
    stream, append_batch = feed
    writer = analytical.build_analytical_writer(
        stream, no_weather, lisbon, open_store().location
    )
    broadcast_addresses = _capture_broadcast_addresses(analytical, monkeypatch)
    append_batch(
        [make_state(MIDNIGHT_OFFSET_SECONDS - 1, "A", icao24=icao24) for icao24 in "ab"]
    )
    run_stream(writer)
    append_batch(
        [
            make_state(MIDNIGHT_OFFSET_SECONDS + 3599, "G", icao24="a"),
            *make_track("GAG", MIDNIGHT_OFFSET_SECONDS + 3600, icao24="b"),
        ]
    )
    run_stream(writer)
    stored_df = open_store().read(analytical.LIVE_ANALYTICAL)
    assert values(
        stored_df, "icao24", f"event_time - {T0 + MIDNIGHT_OFFSET_SECONDS}", "points"
    ) == [
        ("a", 3599, 2),
        ("b", 3720, 3),
    ]
    assert broadcast_addresses == ["a"]


def test_approaches_handle_nulls_duplicates_and_empty_batches(
    lisbon, feed, no_weather, open_store
):
    stream, append_batch = feed
    airports_df = lisbon.union(lisbon.withColumn("airport", lit(None)))
    null_key_rows = [*make_track("AG", icao24=None), *make_track("AG", callsign=None)]
    null_time_row = make_state(0, "G", snapshot_time=None)
    far_future_rows = make_track("AG", 10**12, callsign="FAR")
    batches = [
        [],
        [
            *make_track("AA"),
            *make_track("AG", callsign=" "),
            *null_key_rows,
            null_time_row,
            far_future_rows[0],
        ],
        [null_time_row, make_state(120, "G"), far_future_rows[1]],
    ]
    for rows in batches:
        append_batch(rows, copies=2)
        run_stream(
            analytical.build_analytical_writer(
                stream, no_weather, airports_df, open_store().location
            )
        )
    stored_df = open_store().read(analytical.LIVE_ANALYTICAL)
    assert values(stored_df, "airport", "callsign", f"event_time - {T0}", "points") == [
        ("LIS", "", 60, 4),
        ("LIS", "FAR", 10**12 + 60, 4),
        ("LIS", "TST1", 120, 6),
    ]


def test_flight_legs_materialize_segments_instead_of_states(spark, lisbon, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(cluster.materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(flights, "materialize", materialize_spy)
    overnight_track = make_track("G" + "A" * 100 + "G", MIDNIGHT_OFFSET_SECONDS - 3000)
    legs_df = flights.flight_legs(states(spark, overnight_track), lisbon)
    assert values(legs_df, "points", "origin", "destination") == [(100, "LIS", "LIS")]
    assert [df.count() for df in materialized_dfs] == [2]


def test_flight_legs_handle_nulls_duplicates_and_position_jumps(spark, lisbon):
    # One degree at the equator is 111.319 km; the last step is excluded as implausibly fast.
    path = [
        (-4000, 0, "B"),
        (-1000, 6, "B"),
        (2000, 12, "A "),
        (2600, 13, None),
        (2660, 14, "A"),
    ]
    rows = [
        make_state(
            MIDNIGHT_OFFSET_SECONDS + seconds,
            "A",
            latitude=0.0,
            longitude=float(longitude),
            callsign=callsign,
        )
        for seconds, longitude, callsign in path
    ]
    rows += [
        *rows,
        rows[1] | {"on_ground": True},
        make_state(0, "A", snapshot_time=None),
    ]
    rows += [
        make_state(MIDNIGHT_OFFSET_SECONDS, "?"),
        make_state(MIDNIGHT_OFFSET_SECONDS + 1, "G", latitude=None),
    ]
    rows += [
        *make_track("AA", icao24=None),
        *make_track("GAA", icao24="b", callsign=None),
    ]
    rows += [
        make_state(180, "G", icao24="b", row_seq=None),
        *make_track("AAG", 240, icao24="b"),
    ]
    legs_df = flights.flight_legs(states(spark, rows), lisbon)
    columns = ("points", "callsign", "round(flown_km, 2)", "origin", "destination")
    assert values(
        legs_df, f"first_time - {T0}", "last_time - first_time", *columns
    ) == [
        (60, 60, 2, None, 0, "LIS", None),
        (240, 60, 2, "TST1", 0, None, "LIS"),
        (MIDNIGHT_OFFSET_SECONDS - 4000, 6660, 5, "A", 1447.15, None, None),
    ]
    assert flights.flight_legs(states(spark, []), lisbon).count() == 0
