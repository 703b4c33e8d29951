"""Tests for the analytics functions, using small inputs with hand-computed expected results."""

import json

import numpy as np
import pytest

from shortfinal import schemas
from shortfinal.analytics import (
    arrivals,
    flights,
    identities,
    movements,
    reports,
    state_quality,
    trajectories,
    weather_quality,
)
from shortfinal.analytics.file_quality import profile_schema_drift
from shortfinal.analytics.hotspots import find_ground_hotspots
from shortfinal.analytics.traffic import (
    close_encounters,
    build_density_grid,
    find_frequent_transponders,
)
from shortfinal.analytics.weather_effects import (
    compare_conditions,
    compute_correlations,
    summarise_runway_use,
    with_wind_components,
)
from shortfinal.cluster import checkpoint
from shortfinal.models.routes import similar_approaches
from shortfinal.operators.approaches import approach_points, detect_approaches
from shortfinal.operators.tracks import track_points
from shortfinal.operators.weather import with_landing_weather
from shortfinal.plans import steps
from shortfinal.settings import LISBON, PORTO
from shortfinal.sources.tables import create_airports_df
from tests.builders import (
    INSIDE_10_KM,
    INSIDE_40_KM,
    T0,
    make_df,
    make_state,
    states,
    make_track,
    values,
)

# Length of one degree of latitude at Lisbon.
KM_PER_DEGREE_LATITUDE = 111.012


def _with_field_values(rows: list[dict], **fields: list) -> list[dict]:
    """Return copies of the rows with each field set from its list of per-row values."""
    return [
        row | dict(zip(fields, row_values))
        for row, *row_values in zip(rows, *fields.values(), strict=True)
    ]


def _latitudes_north_of_lisbon(*distances_km: float) -> list[float]:
    return [LISBON.latitude + km / KM_PER_DEGREE_LATITUDE for km in distances_km]


def _make_weather_df(spark, measures_by_hour: dict[int, dict]):
    rows = [
        {"snapshot_time": T0 + 3600 * hour, **measures}
        for hour, measures in measures_by_hour.items()
    ]
    observations_df = make_df(
        spark, rows, schemas.build_struct(schemas.AIRCRAFT_STATES, schemas.OBSERVATION)
    )
    return observations_df.selectExpr(
        "timestamp_seconds(snapshot_time) AS weather_time",
        "'LIS' AS airport",
        *schemas.MEASURES,
    )


def _hour_offset_sql(column: str) -> str:
    return f"(unix_seconds({column}) - {T0}) div 3600"


@pytest.fixture
def points(spark, lisbon):
    return lambda rows: track_points(states(spark, rows), lisbon)


def test_taxi_in_ends_at_standstill_unless_aircraft_takes_off_again(points):
    rows = [
        *_with_field_values(
            make_track("AGGG", icao24="plain"), velocity=[70, 40, 1, 0]
        ),
        *_with_field_values(
            make_track("A" + "G" * 32, icao24="long"), velocity=[70, *[5] * 31, 0]
        ),
        *_with_field_values(
            make_track("AGAAGG", icao24="touch and go"),
            velocity=[70, 60, 70, 70, 40, 0],
        ),
        *_with_field_values(
            make_track("GAG?G", icao24="stood before"), velocity=[0, 70, 40, 0, 0]
        ),
        *make_track("AG", icao24="lost", velocity=40),
        make_state(9000, "G", icao24="lost", velocity=0),
    ]
    assert values(movements.taxi_in_times(points(rows)), "icao24", "taxi_seconds") == [
        ("long", 31 * 60),
        ("lost", None),
        ("plain", 60),
        ("stood before", 120),
        ("touch and go", None),
    ]


def test_hidden_landings_include_only_undetected_landings(points):
    sparse_track = zip((0, 3000, 6000, 6060, 6120, 6180), "A?A?GG")
    rows = [
        *make_track("A?GAG", icao24="bounced"),
        *make_track("A??A", icao24="flew on"),
        *(make_state(seconds, flag, icao24="held") for seconds, flag in sparse_track),
        *make_track("A", icao24="second visit"),
        *make_track("A?G", 9000, icao24="second visit"),
    ]
    time_offsets = (f"{name} - {T0}" for name in ("start_time", "event_time"))
    hidden_landings_df = movements.hidden_landings(points(rows))
    assert values(hidden_landings_df, "icao24", "session", *time_offsets, "points") == [
        ("held", 1, 0, 6120, 5),
        ("second visit", 2, 9000, 9120, 3),
    ]


def test_climb_spans_hour_boundaries_and_null_flags_until_next_ground_point(
    points, lisbon
):
    rows = _with_field_values(
        make_track("GA?AGAA", 3480),
        baro_altitude=[None, 50, 999, 250, None, None, 400],
        vertical_rate=[None, 6, 99, 10, None, None, None],
        latitude=_latitudes_north_of_lisbon(1, 1, 1, -3, 1, 1, 0),
    )
    climbs_df = flights.extract_departure_climbs(
        points(rows + make_track("G?A", icao24="unseen")), lisbon
    )
    columns = (
        "returned",
        "start_altitude",
        "exit_altitude",
        "climb_rate",
        "exit_bearing",
    )
    assert values(climbs_df, "row_seq", "duration_seconds", "points", *columns) == [
        (1, 120, 2, True, 50, 250, 8, 180),
        (5, 60, 2, False, None, 400, None, None),
    ]


def test_flight_legs_use_most_frequent_callsign_and_exclude_position_jumps(spark):
    porto = {"latitude": PORTO.latitude, "longitude": PORTO.longitude}
    rows = _with_field_values(
        make_track("GAAA"),
        latitude=_latitudes_north_of_lisbon(0, 1, 6, 11),
        callsign=["A", "C ", "C", " "],
    )
    rows += [make_state(240, "A", callsign="B", **porto), make_state(300, "G", **porto)]
    rows += [
        *make_track("AA", 9000, callsign=None),
        *make_track("A", 20000),
        *make_track("AA", icao24="000000"),
    ]
    legs_df = flights.flight_legs(
        states(spark, rows), create_airports_df(spark, LISBON, PORTO)
    )
    columns = ("points", "callsign", "round(flown_km, 2)", "origin", "destination")
    assert values(legs_df, f"first_time - {T0}", *columns) == [
        (60, 4, "C", 10, "LIS", "OPO"),
        (9000, 2, None, 0, None, None),
    ]


def test_detects_go_arounds_holding_patterns_and_unstable_approaches(spark, points):
    latitudes = _latitudes_north_of_lisbon(6, 4, 1)
    rows = [
        *_with_field_values(
            make_track("AAAAG", icao24="1"), baro_altitude=[200, 500, 600, 100, 0]
        ),
        *_with_field_values(
            make_track("AAAAG", icao24="2"), baro_altitude=[200, 900, 150, 100, 0]
        ),
        *_with_field_values(
            make_track("AAAAA", icao24="3", **INSIDE_40_KM),
            true_track=[350, 80.9, 170, 260, 300],
        ),
        make_state(300, "G", icao24="3"),
        *_with_field_values(
            make_track("AAG", 600, icao24="4"),
            latitude=latitudes,
            baro_altitude=[500, 400, 0],
        ),
        *_with_field_values(
            make_track("AAG", 600, icao24="5"),
            latitude=latitudes,
            baro_altitude=[400, 300, 0],
        ),
    ]
    paths_df = checkpoint(
        approach_points(points([row | {"vertical_rate": -3} for row in rows]))
    )
    go_arounds_df = trajectories.detect_go_arounds(paths_df)
    assert values(go_arounds_df, "approach_id", "low_altitude", "extra_seconds") == [
        (1, 200, 240)
    ]
    assert values(trajectories.detect_holding_patterns(paths_df), "*") == [
        ("LIS", 3, 310, 1, 240)
    ]
    runways = [{"airport": "LIS", "elevation": metres} for metres in (20, 100, None)]
    unstable_df = trajectories.detect_unstable_approaches(
        paths_df, make_df(spark, runways, schemas.RUNWAYS)
    )
    columns = ("approach_id", "round(height)", "too_high", "too_fast", "sinking")
    assert values(unstable_df, *columns) == [(4, 350, True, False, False)]


def test_congestion_uses_inclusive_interval_bounds(spark):
    intervals = [(0, 100), (100, 200), (50, 200), (3700, 3701)]
    rows = [
        {
            "airport": "LIS",
            "approach_id": approach_id,
            "start_time": start,
            "landing_time": landing,
        }
        for approach_id, (start, landing) in enumerate(intervals, 1)
    ]
    assert values(
        arrivals.compute_congestion(make_df(spark, rows)), "* EXCEPT (airport)"
    ) == [
        (1, None, 0, 2, 0),
        (2, 100, 2, 2, 1),
        (3, 0, 1, 2, 1),
        (4, 3501, 0, 0, 2),
    ]


def test_finds_weather_outages_and_interpolates_short_gaps(spark, lisbon):
    readings = {0: 10, 1: -99, 4: 14, 11: 20}
    weather_df = _make_weather_df(
        spark, {hour: {"temperatura": value} for hour, value in readings.items()}
    )
    outages_df = weather_quality.find_outages(weather_df, lisbon)
    assert values(
        outages_df, _hour_offset_sql("first_hour"), "hours", "absent_hours"
    ) == [(1, 3, 2), (5, 6, 6)]
    filled_df = weather_quality.fill_gaps(weather_df, ["temperatura"])
    expected = [10, 11, 12, 13, 14, *[None] * 6, 20]
    assert values(filled_df, _hour_offset_sql("weather_time"), "reading") == list(
        enumerate(expected)
    )


def test_runway_use_computes_circular_mean_and_flags_reversal(spark, points):
    final_approaches = [(0, 350), (0, 20), (3600, 180)]
    rows = [
        row
        for index, (start, heading) in enumerate(final_approaches)
        for row in make_track(
            "AG", start, icao24=str(index), true_track=heading, **INSIDE_10_KM
        )
    ]
    north_wind = dict.fromkeys((0, 1), {"iddireccvento": 1, "intensidadevento": 5})
    approaches_df = detect_approaches(points(rows), last_airborne=["true_track"])
    hourly_df = summarise_runway_use(
        with_landing_weather(approaches_df, _make_weather_df(spark, north_wind))
    )
    columns = (
        _hour_offset_sql("hour_start"),
        "landings",
        "direction",
        "tailwind_landings",
        "reversed",
    )
    assert values(hourly_df, *columns) == [(0, 2, 5, 0, False), (1, 1, 180, 1, True)]


def test_close_encounter_requires_same_snapshot_within_distance_and_altitude_thresholds(
    spark,
):
    rows = _with_field_values(
        [make_state(0, "A", icao24=address) for address in "abcda"]
        + [make_state(30, "A", icao24="e")],
        latitude=_latitudes_north_of_lisbon(0, 4.9, 5.1, 0, 0, 0),
        baro_altitude=[1000, 1299, 1000, 1300, 1300, 1000],
    )
    columns = ("icao24_a", "icao24_b", "round(distance_km, 2)", "altitude_gap")
    assert values(close_encounters(states(spark, rows)), *columns) == [
        ("a", "b", 4.9, 299),
        ("b", "c", 0.2, 299),
        ("b", "d", 4.9, 1),
    ]


def test_colocated_aircraft_are_paired_exactly_once_across_blocks(spark):
    rows = [
        make_state(0, "A", icao24=str(n), baro_altitude=1190 + n % 20)
        for n in range(150)
    ]
    pairs = values(
        close_encounters(states(spark, rows), block_aircraft=16), "icao24_a", "icao24_b"
    )
    assert len(pairs) == len(set(pairs)) == 150 * 149 // 2


def test_position_jumps_flag_both_sides_of_outlier_and_ignore_long_gaps(spark):
    rows = _with_field_values(
        [*make_track("AAAAA", 3480), make_state(4021, "A")],
        latitude=_latitudes_north_of_lisbon(0, 10, 70, 20, 30, 400),
    )
    jumps_df = state_quality.position_jumps(states(spark, rows))
    columns = ("previous_row_seq", "row_seq", "round(implied_speed)")
    assert values(jumps_df, *columns) == [(1, 2, 1000), (2, 3, 833)]


def test_reports_lateness_feed_gaps_and_staleness(spark):
    rows = _with_field_values(
        [make_state(seconds, "A") for seconds in (0, 300, 4000, 300, 3950)],
        icao24=["a", "a", "a", "A", None],
        last_contact=[T0 - 60, T0 + 239, T0 + 4005, None, T0],
    )
    states_df = states(spark, rows)
    assert values(state_quality.compute_lateness(states_df), "* EXCEPT (utc_date)") == [
        (5, 2, 1, 1, 3700)
    ]
    assert values(state_quality.find_feed_gaps(states_df), "*") == [
        (T0 + 300, T0 + 3950, 3650, 2, 0)
    ]
    assert values(state_quality.compute_staleness(states_df), "*") == [
        ("A", 1, 1, 0, 0, None, None, None),
        ("a", 3, 0, 1, 1, 61, 60.5, T0 + 300),
    ]


def test_callsign_history_adds_version_for_reused_callsign_and_ignores_blanks(spark):
    rows = _with_field_values(
        make_track("AAAAAA", 3540), callsign=["X ", " ", "X", "Y", None, "X"]
    )
    time_offsets = (
        f"{name} - {T0}" for name in ("valid_from", "last_seen", "valid_to")
    )
    history_df = identities.build_callsign_history(states(spark, rows))
    assert values(history_df, "version", "callsign", *time_offsets, "states") == [
        (1, "X", 3540, 3660, 3720, 2),
        (2, "Y", 3720, 3720, 3840, 1),
        (3, "X", 3840, 3840, None, 1),
    ]


def test_fleets_link_transitively_and_exclude_placeholder_address(spark):
    callsigns = {
        "a": "TST1",
        "b": "tst1 TST2",
        "c": "TST2 NO",
        "d": "TST3 NO",
        "000000": "TST2 TST3",
    }
    rows = [
        make_state(0, "A", icao24=address, callsign=callsign)
        for address in callsigns
        for callsign in callsigns[address].split()
    ]
    assert values(identities.assign_fleets(states(spark, rows)), "*") == [
        ("a", 1, "a", 3, 2),
        ("b", 2, "a", 3, 2),
        ("c", 1, "a", 3, 2),
        ("d", 1, "d", 1, 1),
    ]


def test_hotspots_merge_diagonal_cells_and_exclude_single_aircraft_cells(spark):
    addresses_by_cell = {(-1, 0): "ab", (0, -1): "bc", (1, -1): "aa", (2, -1): "ab"}
    rows = [
        make_state(
            0,
            "G",
            icao24=address,
            velocity=1,
            latitude=lat_cell / 1024,
            longitude=lon_cell / 1024,
        )
        for (lat_cell, lon_cell), addresses in addresses_by_cell.items()
        for address in addresses
    ]
    assert values(
        find_ground_hotspots(states(spark, rows)), "* EXCEPT (latitude, longitude)"
    ) == [
        (-1, 0, 2, 4, 3),
        (2, -1, 1, 2, 2),
    ]


def test_turnarounds_exclude_touch_and_go(points):
    movements_df = checkpoint(
        movements.detect_movements(points(make_track("AGAG") + make_track("GA", 840)))
    )
    columns = ("movement_no", "movement", f"snapshot_time - {T0}", "touch_and_go")
    assert values(movements.build_movement_log(movements_df), *columns) == [
        (1, "landing", 60, True),
        (2, "takeoff", 120, False),
        (3, "landing", 180, False),
        (4, "takeoff", 900, False),
    ]
    assert values(
        movements.find_turnarounds(movements_df), "landing_row_seq", "ground_seconds"
    ) == [(3, 720)]


def test_arrival_hourly_counts_rollup_top_operators_and_outliers(spark, lisbon):
    rows = _with_field_values(
        [{"airport": "LIS", "last_airborne_velocity": 70.0, "mean_vertical_rate": -3.0}]
        * 5,
        approach_id=[1, 2, 3, 4, 5],
        icao24="aabcc",
        callsign=["TST1", "tst2", "ABC1", "ABC2", "GLIDER"],
        landing_time=[T0 + seconds for seconds in (0, 3599, 7200, 7210, 7220)],
        duration_seconds=[0, 100, 200, 300, 10_000],
    )
    approaches_df = make_df(spark, rows)
    hourly_df = arrivals.count_hourly_arrivals(approaches_df, lisbon)
    columns = (
        _hour_offset_sql("hour_start"),
        "arrivals",
        "arrivals_24h",
        "is_daily_peak",
    )
    assert values(hourly_df, *columns) == [
        (0, 2, 2, False),
        (1, 0, 2, False),
        (2, 3, 5, True),
    ]
    rollup_rows = values(
        arrivals.rollup_approaches(approaches_df), "* EXCEPT (level, airport, utc_date)"
    )
    assert rollup_rows == [pytest.approx((5, 3, 1, 2650, 250, 7090))] * 4
    assert values(arrivals.get_top_operators(approaches_df), "* EXCEPT (airport)") == [
        (1, "ABC", 2, 2, 0.4),
        (2, "TST", 2, 1, 0.4),
    ]
    assert values(arrivals.find_outliers(approaches_df), "* EXCEPT (airport)") == [
        (5, "duration_seconds", 10_000, 200, 100, pytest.approx(66.101))
    ]


def test_reading_changes_to_and_from_null_count_as_revisions(spark):
    rows = _with_field_values(
        [{"airport": "LIS", "time_key": "2024-01-01T10:00"}] * 6,
        file_name=["w1", "w1", "w2", "w3", "w4", "w5"],
        observation=[
            *({"temperatura": t, "humidade": 80} for t in (9, 9, 9, None, 9)),
            None,
        ],
    )
    revisions_df = weather_quality.find_revisions(
        make_df(spark, rows, schemas.WEATHER_OBSERVATIONS)
    )
    expected = ("temperatura", 2, 4, 9, 9, "w3")
    assert values(revisions_df, "* EXCEPT (airport, weather_time)") == [expected]


def test_wind_components_for_crosswind_tailwind_and_missing_readings(spark):
    rows = _with_field_values(
        [{"last_airborne_true_track": 180.0}] * 4,
        iddireccvento=[0, 5, 7, 9],
        intensidadevento=[4.0, -99.0, 4.0, 4.0],
    )
    wind_df = with_wind_components(make_df(spark, rows))
    assert values(wind_df, "wind_from", "headwind", "crosswind") == [
        (None, None, None),
        (0, -4, 0),
        (180, None, None),
        (270, 0, 4),
    ]


def test_descent_profile_and_path_efficiency_for_backtracking_approach(points):
    rows = _with_field_values(
        make_track("AAAG"),
        latitude=_latitudes_north_of_lisbon(3, 5, 2.5, 0),
        baro_altitude=[300, 500, 100, 0],
        vertical_rate=[1.4, -1.5, 0, 0],
    )
    path_df = checkpoint(approach_points(points(rows)))
    altitude_columns = (f"round(altitude_p{percentile})" for percentile in (10, 50, 90))
    assert values(
        trajectories.compute_descent_profile(path_df),
        "band_km",
        "points",
        *altitude_columns,
    ) == [
        (2, 2, 120, 200, 280),
        (4, 1, 500, 500, 500),
    ]
    distance_columns = (
        f"round({name}, 2)" for name in ("flown_km", "direct_km", "stretch")
    )
    duration_columns = ("airborne_seconds", "level_seconds")
    assert values(
        trajectories.compute_path_efficiency(path_df),
        *distance_columns,
        *duration_columns,
    ) == [(4.5, 0.5, 9, 120, 60)]


def test_shape_vectors_and_nearest_neighbours_match_brute_force(rough):
    crossings_df = checkpoint(
        trajectories.interpolate_gate_crossings(rough.approach_points)
    )
    lon_scale = {
        row.airport: np.cos(np.radians(row.latitude))
        for row in rough.airports.collect()
    }
    crossings_pdf = crossings_df.toPandas().sort_values("gate_km", ascending=False)
    expected = {
        key: 111.2
        * np.column_stack([group.latitude, group.longitude * lon_scale[key[0]]]).ravel()
        for key, group in crossings_pdf.groupby(["airport", "approach_id"])
        if len(group) == 4
    }
    shapes_df = trajectories.build_shape_vectors(crossings_df, rough.airports)
    actual = {row[:2]: row.shape for row in shapes_df.collect()}
    assert len(actual) > 20 and actual.keys() == expected.keys()

    neighbours_pdf = (
        similar_approaches(shapes_df).toPandas().sort_values("neighbour_no")
    )
    for (airport, approach_id), shape in expected.items():
        np.testing.assert_allclose(actual[airport, approach_id], shape)
        candidates = [
            s
            for (other_airport, other_id), s in expected.items()
            if other_airport == airport and other_id != approach_id
        ]
        matches_pdf = neighbours_pdf[
            (neighbours_pdf.airport == airport)
            & (neighbours_pdf.approach_id == approach_id)
        ]
        expected_distances = sorted(
            np.linalg.norm(candidate - shape) for candidate in candidates
        )[:5]
        np.testing.assert_allclose(
            matches_pdf.separation_km, expected_distances, atol=1e-9
        )


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (steps.sort_weather, ("airport", "weather_time")),
        (steps.sort_landings, ("snapshot_time", "icao24", "callsign")),
    ],
)
def test_sort_queries_return_rows_in_key_order(spark, rough_dir, query, order):
    sort_keys = [
        [row[name] for name in order]
        for row in query(spark, rough_dir).toArrow().to_pylist()
    ]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)


def test_schema_drift_distinguishes_null_from_missing_fields_and_skips_malformed_files(
    spark,
):
    bodies = [
        json.dumps({"timestamp": 10, "states": [{"icao24": "a", "squawk": None}, {}]}),
        json.dumps({"timestamp": 20, "states": [{"icao24": "b"}]}),
        # Synthetic example of a truncated file.
        '{"timestamp": 30, "states": [{"category": 1',
    ]
    files_df = make_df(
        spark,
        _with_field_values([{}] * 3, file_name="abc", body=bodies),
        schemas.DOCUMENTS,
    )
    assert values(profile_schema_drift(files_df), "*") == [
        ("icao24", 2, 2, 0, 1, 10, 20),
        ("squawk", 1, 1, 1, 2, 10, 10),
    ]


def test_routes_exclude_returns_to_origin_and_flights_over_max_duration(spark):
    porto = {"latitude": PORTO.latitude, "longitude": PORTO.longitude}
    rows = [
        *(
            row
            for address in ("fast", "slow", "back", "lost")
            for row in make_track("GA", icao24=address)
        ),
        *make_track("AG", 1800, icao24="fast", **porto),
        *make_track("AG", 2400, icao24="slow", **porto),
        *make_track("AG", 1800, icao24="back"),
        *make_track("AG", 20_000, icao24="lost", **porto),
    ]
    points_df = track_points(
        states(spark, rows), create_airports_df(spark, LISBON, PORTO)
    )
    routes_df = movements.summarise_routes(
        checkpoint(movements.detect_movements(points_df))
    )
    assert values(routes_df, "*") == [("LIS", "OPO", 2, 2, 1800, 2100, 2400)]


def test_daily_quality_counts_null_address_once_and_blank_callsign_as_present(spark):
    rows = [
        make_state(0, "A", velocity=70),
        make_state(0, "G", icao24=None, callsign=" "),
        make_state(14 * 3600 - 1, "?", icao24=None, latitude=None),
        make_state(14 * 3600, "A", vertical_rate=-3),
    ]
    daily_df = state_quality.compute_daily_quality(states(spark, rows))
    assert values(daily_df, "day(utc_date)", "* EXCEPT (utc_date)") == [
        (1, 2, 3, 2, 1, 0, 0, 2, 3, 1, 1, 1, 1),
        (2, 1, 1, 1, 0, 0, 0, 1, 0, 0, 1, 0, 0),
    ]


def test_split_valid_accepts_valid_states_and_lists_all_rejection_reasons(spark):
    rows = [
        make_state(0, "A", latitude=90, longitude=-180, callsign=""),
        make_state(0, "?", icao24=None),
        make_state(0, "A", latitude=None, longitude=180.1),
        make_state(0, "G", callsign=None),
    ]
    valid_df, rejected_df = state_quality.split_valid(states(spark, rows))
    assert values(valid_df, "row_seq") == [(0,)]
    assert values(rejected_df, "row_seq", "reasons", "reason_count") == [
        (1, "no_icao24,no_ground_flag", 2),
        (2, "no_position,bad_position", 2),
        (3, "no_callsign", 1),
    ]


def test_density_grid_floors_cell_indices_and_weights_states_equally(spark):
    rows = [
        *_with_field_values(
            make_track("AAAAG"),
            baro_altitude=[0, 999, -1, None, 0],
            velocity=[1, 2, None, 9, 9],
        ),
        make_state(3600, "A", icao24="other", baro_altitude=500, velocity=6),
        make_state(0, "A", icao24=None, baro_altitude=500),
        make_state(0, "A", baro_altitude=500, latitude=42.3),
    ]
    assert values(build_density_grid(states(spark, rows)), "*") == [
        (620, -147, -1, 1, 1, 1, None),
        (620, -147, 0, 4, 2, 2, 3),
    ]


def test_frequent_transponder_threshold_includes_exactly_one_percent(spark, lisbon):
    addresses = [*["busy"] * 197, "edge", "edge", "rare", None]
    rows = [make_state(0, "G", icao24=address) for address in addresses]
    rows.append(make_state(0, "A", icao24="rare", latitude=40))
    frequent_df = find_frequent_transponders(states(spark, rows), lisbon)
    assert values(frequent_df, "* EXCEPT (airport)") == [
        ("busy", 197, 200),
        ("edge", 2, 200),
    ]


def test_weather_buckets_include_lower_bound_and_exclude_zero_durations_from_mean(
    spark,
):
    rows = _with_field_values(
        [{"airport": "LIS", "last_airborne_velocity": 70.0, "mean_vertical_rate": -3.0}]
        * 5,
        intensidadeventokm=[14.9, 15.0, 29.9, 30.0, -99.0],
        precacumulada=[0.0, 0.1, 5.0, None, -99.0],
        duration_seconds=[100, 0, 300, 400, 0],
    )
    conditions_df = compare_conditions(make_df(spark, rows))
    assert values(conditions_df, "wind", "rain", "approaches", "mean_duration") == [
        ("light", "dry", 1, 100),
        ("moderate", "wet", 2, 300),
        ("strong", "unknown", 1, 400),
        ("unknown", "unknown", 1, None),
    ]


def test_correlation_requires_three_valid_pairs_and_nonzero_variance(spark):
    rows = _with_field_values(
        [
            {
                "airport": "LIS",
                "duration_seconds": 60,
                "mean_vertical_rate": -3,
                "humidade": 80,
            }
        ]
        * 5,
        last_airborne_velocity=[10.0, 30.0, 20.0, 90.0, None],
        temperatura=[1.0, 2.0, 3.0, -99.0, 40.0],
        intensidadeventokm=[45.0, 35.0, 40.0, 5.0, 0.0],
        pressao=[1000.0, 1010.0, None, None, 1020.0],
        precacumulada=[-99.0] * 5,
    )
    correlations_df = compute_correlations(make_df(spark, rows)).where(
        "metric = 'last_airborne_velocity'"
    )
    assert values(
        correlations_df, "measure", "pairs", "round(correlation, 9)", "round(slope, 9)"
    ) == [
        ("humidade", 4, None, None),
        ("intensidadeventokm", 4, -1, -2),
        ("precacumulada", 0, None, None),
        ("pressao", 2, None, None),
        ("temperatura", 3, 0.5, 5),
    ]


def test_weather_load_profile_counts_missing_invalid_time_duplicate_and_retained_rows(
    spark,
):
    valid_reading = {"temperatura": 9}
    sentinel_reading = {"temperatura": -99}
    rows = _with_field_values(
        [{"airport": "LIS"}] * 6,
        file_name=["w3", "w2", "w1", "w1", "w1", "w2"],
        time_key=[
            *["2024-01-01T10:00"] * 3,
            "2024-01-01T11:00",
            *["2024-02-30T10:00"] * 2,
        ],
        observation=[
            valid_reading,
            sentinel_reading,
            None,
            valid_reading,
            valid_reading,
            None,
        ],
    )
    profile_df = weather_quality.profile_weather_load(
        make_df(spark, rows, schemas.WEATHER_OBSERVATIONS)
    )
    count_columns = (
        "observations",
        "missing",
        "bad_time",
        "repeated",
        "kept",
        "kept_with_marker",
    )
    assert values(
        profile_df,
        *count_columns,
        _hour_offset_sql("first_time"),
        _hour_offset_sql("last_time"),
    ) == [(6, 2, 1, 1, 2, 1, 0, 1)]


def test_coverage_distinguishes_missing_hours_from_all_null_readings(spark):
    landings = _with_field_values(
        [{"airport": "LIS"}] * 32, landing_time=[T0 + 3599, T0 + 3600, *[T0 - 1] * 30]
    )
    weather_df = _make_weather_df(spark, {0: {"radiacao": -99}, 1: {}})
    airports_df = create_airports_df(spark, LISBON, PORTO)
    coverage_df = weather_quality.compute_coverage_by_airport(
        make_df(spark, landings), weather_df, airports_df
    )
    assert values(coverage_df, "*") == [
        ("LIS", 32, 1, 31, 30, 1, 3.12),
        ("OPO", 0, 0, 0, 0, 0, None),
    ]


def test_weather_falls_back_to_nearest_station_and_ignores_later_corrections(spark):
    def make_observation(temperature: int, wind_speed: int = 3) -> dict:
        return {"temperatura": temperature, "intensidadeVento": wind_speed}

    initial_body = {
        "2024-01-01T10:00": {"own": make_observation(10), "near": make_observation(20)},
        "2024-01-01T11:00": {
            "own": make_observation(11, wind_speed=-99),
            "near": make_observation(21),
        },
        "2024-01-01T12:00": {"far": make_observation(32)},
    }
    corrected_body = {"2024-01-01T11:00": {"own": make_observation(11)}}
    rows = _with_field_values(
        [{}] * 2,
        response_id=[1, 2],
        body=[json.dumps(initial_body), json.dumps(corrected_body)],
    )
    responses_df = make_df(spark, rows).selectExpr(
        "*", "timestamp_seconds(response_id) AS captured_at"
    )
    site = {
        "airport": "LIS",
        "latitude": LISBON.latitude,
        "longitude": LISBON.longitude,
    }
    airports_df = make_df(spark, [site | {"station_id": "own"}], schemas.AIRPORTS)
    rows = _with_field_values(
        [site] * 3,
        station_id=["own", "near", "far"],
        latitude=_latitudes_north_of_lisbon(1, 49, 51),
    )
    stations_df = make_df(spark, rows, schemas.STATIONS)
    weather_df = weather_quality.get_nearest_station_weather(
        responses_df, airports_df, stations_df
    )
    assert values(
        weather_df,
        _hour_offset_sql("weather_time"),
        "station_id",
        "is_own",
        "temperatura",
    ) == [
        (0, "own", True, 10),
        (1, "near", False, 21),
    ]


def test_daily_report_zero_fills_days_without_nearby_traffic(spark, lisbon):
    states_df = states(
        spark, [*make_track("AAG"), make_state(86_400, "A", latitude=41)]
    )
    measures = ("temperatura", "intensidadeventokm", "precacumulada")
    readings_by_hour = {0: (10, 20, 1), 1: (14, -99, -99), 2: (-99, None, None)}
    weather_df = _make_weather_df(
        spark,
        {
            hour: dict(zip(measures, readings))
            for hour, readings in readings_by_hour.items()
        },
    )
    report_df = reports.build_daily_report(states_df, lisbon, weather_df)
    assert values(report_df, "day(utc_date)", "* EXCEPT (airport, utc_date)") == [
        (1, 2, 1, 0, 0, 2, 12, 20, 1),
        (2, 0, 0, 0, 0, 0, None, None, None),
    ]


def test_each_swept_threshold_affects_approach_detection(spark, lisbon):
    rows = _with_field_values(
        [make_state(0, "A"), *make_track("AG", 1000)],
        latitude=_latitudes_north_of_lisbon(30, 8, 5),
    )
    sweep_df = reports.sweep_thresholds(
        states(spark, rows), lisbon, (20, 40), (1, 10), (900, 3600)
    )
    assert values(sweep_df, "* EXCEPT (airport)") == [
        (20, 1, 900, 1, 0, 0, None),
        (20, 1, 3600, 1, 0, 0, None),
        (20, 10, 900, 1, 1, 2, 60),
        (20, 10, 3600, 1, 1, 2, 60),
        (40, 1, 900, 2, 0, 0, None),
        (40, 1, 3600, 1, 0, 0, None),
        (40, 10, 900, 2, 1, 2, 60),
        (40, 10, 3600, 1, 1, 3, 1060),
    ]
