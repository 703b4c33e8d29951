"""Tests for landing detection against hand-computed results."""

from dataclasses import replace

import pytest

from shortfinal import schemas
from shortfinal.operators.approaches import (
    approach_points,
    build_approach_table,
    detect_approaches,
)
from shortfinal.operators.tracks import landing_events, sessionize, track_points
from shortfinal.operators.weather import (
    summarise_coverage,
    hourly_weather,
    with_landing_weather,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from tests.builders import (
    INSIDE_10_KM,
    INSIDE_40_KM,
    OUTSIDE_10_KM,
    OUTSIDE_40_KM,
    T0,
    make_df,
    make_state,
    states,
    make_track,
    values,
)
from tests.comparison import assert_same_rows

# Each case holds input states and the expected (session, duration, points, airborne points) per approach.
CASES = {
    "plain landing": (make_track("AAGG"), [(1, 120, 3, 2)]),
    "session begins on the ground": (make_track("GAG"), [(1, 0, 3, 1)]),
    "earlier touchdown too far out": (
        [
            make_state(0, "A"),
            make_state(60, "G", **OUTSIDE_10_KM),
            *make_track("AG", 120),
        ],
        [(1, 60, 4, 2)],
    ),
    "bounce": (make_track("AGAG"), [(1, 60, 2, 1)]),
    "null callsign": (make_track("AG", callsign=None), []),
    "blank callsign": (make_track("AG", callsign="   "), [(1, 60, 2, 1)]),
    "callsign changes": (
        [make_state(0, "A"), make_state(60, "G", callsign="TST2")],
        [],
    ),
    "padding changes": (
        [make_state(0, "A"), make_state(60, "G", callsign="\tTST1")],
        [(1, 60, 2, 1)],
    ),
    "far rows are invisible": (
        [
            make_state(0, "A"),
            make_state(60, "G", **OUTSIDE_40_KM),
            make_state(120, "G"),
        ],
        [(1, 120, 2, 1)],
    ),
    "gap at the limit": (
        [make_state(0, "A"), make_state(3600, "G")],
        [(1, 3600, 2, 1)],
    ),
    "gap over the limit": ([make_state(0, "A"), make_state(3601, "G")], []),
    "unknown flag in between": (make_track("A?G"), []),
    "unknown flag first": (make_track("?AG"), [(1, 120, 3, 1)]),
    "every poll twice": (make_track("AG") * 2, [(1, 60, 4, 2)]),
    "airborne row tied with the event": (
        [*make_track("AG"), make_state(60, "A")],
        [(1, 60, 3, 2)],
    ),
    "event opens an hour": (
        [*make_track("AGAG", 3540), make_state(3600, "?")],
        [(1, 60, 3, 1)],
    ),
    "second session lands": (
        [*make_track("AA"), *make_track("AG", 9000)],
        [(2, 60, 2, 1)],
    ),
    "late rows take their place": (make_track("AAG")[::-1], [(1, 120, 3, 2)]),
}


@pytest.fixture(scope="module")
def detected(spark, lisbon):
    rows = [row | {"icao24": name} for name, (case, _) in CASES.items() for row in case]
    approaches = detect_approaches(track_points(states(spark, rows), lisbon))
    return values(
        approaches, "icao24", "session", "duration_seconds", "points", "airborne_points"
    )


@pytest.mark.parametrize("name", CASES)
def test_detects_expected_approaches(detected, name):
    assert [row[1:] for row in detected if row[0] == name] == CASES[name][1]


def test_approach_summary_has_expected_values(spark, lisbon):
    rows = [
        make_state(
            0, "A", **OUTSIDE_40_KM, baro_altitude=3300, velocity=150, vertical_rate=-7
        ),
        make_state(
            60, "A", **INSIDE_40_KM, baro_altitude=3000, velocity=140, vertical_rate=-6
        ),
        make_state(300, "A", **OUTSIDE_10_KM, baro_altitude=600, velocity=90),
        make_state(360, "A", **INSIDE_10_KM, velocity=70, vertical_rate=-4),
        make_state(420, "G", velocity=30),
        make_state(480, "G", velocity=5),
    ]
    (approach,) = build_approach_table(
        track_points(states(spark, rows), lisbon)
    ).collect()
    assert approach.asDict() == {
        "approach_id": 1,
        "airport": "LIS",
        "icao24": "a00001",
        "callsign": "TST1",
        "session": 1,
        "start_time": T0 + 60,
        "landing_time": T0 + 420,
        "duration_seconds": 360,
        "points": 4,
        "airborne_points": 3,
        "start_distance": pytest.approx(39.965259, abs=1e-6),
        "min_distance": pytest.approx(1.110113, abs=1e-6),
        "start_altitude": 3000,
        "last_airborne_altitude": None,
        "start_velocity": 140,
        "last_airborne_velocity": 70,
        "mean_vertical_rate": -5,
    }


def test_thresholds_are_configurable_and_validated(spark, lisbon):
    df = states(
        spark,
        [make_state(0, "A", **OUTSIDE_40_KM), make_state(5000, "G", **OUTSIDE_10_KM)],
    )
    relaxed = Thresholds(approach_km=41, landing_km=11, gap_seconds=5000)
    assert values(
        detect_approaches(track_points(df, lisbon, relaxed), relaxed), "points"
    ) == [(2,)]
    with pytest.raises(ValueError):
        Thresholds(gap_seconds=0)


@pytest.mark.parametrize(
    "operator", [detect_approaches, approach_points, landing_events, sessionize]
)
def test_results_are_independent_of_slice_width(rough, operator):
    narrow_slices = replace(DEFAULT_THRESHOLDS, max_slice_seconds=47)
    assert_same_rows(
        operator(rough.track_points, narrow_slices), operator(rough.track_points)
    )


def test_weather_join_matches_only_the_landing_hour(spark):
    def make_observation(file_name, hour, observation):
        key = {
            "file_name": file_name,
            "time_key": f"2024-01-01T{hour}:00",
            "airport": "LIS",
        }
        return {**key, "observation": observation}

    observations = [
        make_observation("c", 11, {"temperatura": 21.0}),
        make_observation("b", 11, {"temperatura": -99.0}),
        make_observation("a", 11, None),
        make_observation("a", 12, {}),
        make_observation("b", 12, {"temperatura": 22.0}),
    ]
    weather = hourly_weather(make_df(spark, observations, schemas.WEATHER_OBSERVATIONS))
    landings = [
        {"airport": "LIS", "landing_time": T0 + offset} for offset in (3599, 3600, 7200)
    ]
    analytical = with_landing_weather(make_df(spark, landings), weather)
    by_time = values(analytical, "landing_time", "temperatura")
    assert [temperature for _, temperature in by_time] == [None, -99, None]
    assert tuple(summarise_coverage(analytical).first()) == (3, 1, 2, 33.33)
