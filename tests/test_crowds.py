"""Tests that sharding a skewed ICAO address, even within a single poll, preserves results."""

import random

import pytest

from shortfinal.analytics import movements, reports
from shortfinal.analytics.identities import build_callsign_history
from shortfinal.cluster import checkpoint
from shortfinal.operators.approaches import approach_points, detect_approaches
from shortfinal.operators.crowds import compute_skewed_hour_ranges, shard_skewed_hours
from shortfinal.operators.tracks import (
    landing_events,
    sessionize,
    slice_key,
    track_points,
    with_slice,
)
from shortfinal.settings import Thresholds
from tests.builders import (
    INSIDE_40_KM,
    NEAR_AIRPORT,
    make_state,
    states,
    make_track,
    values,
)
from tests.comparison import assert_same_rows

SMALL_SLICE_THRESHOLDS = Thresholds(max_slice_rows=40)


@pytest.fixture(scope="module")
def crowd(spark):
    """Build ten sessions for a skewed address with 80 rows per poll, plus one regular aircraft."""
    rng = random.Random(11)
    rows = [
        make_state(
            session * 9000 + poll * 900,
            rng.choice("A?") if rng.random() < session**2 / 200 else "G",
            icao24="000000",
            callsign=rng.choice(["GND0"] * 9 + ["GND1"]),
            baro_altitude=rng.random(),
            velocity=rng.random(),
            vertical_rate=rng.uniform(-1, 1),
            **rng.choice([NEAR_AIRPORT, INSIDE_40_KM]),
        )
        for session in range(10)
        for poll in range(3)
        for _ in range(80)
    ]
    rng.shuffle(rows)
    return checkpoint(states(spark, rows + make_track("AAG")))


@pytest.fixture(scope="module")
def sharded(crowd, lisbon):
    return track_points(crowd, lisbon, SMALL_SLICE_THRESHOLDS)


def test_only_skewed_keys_are_sharded_and_slice_size_is_bounded(crowd, sharded):
    assert compute_skewed_hour_ranges(crowd).isEmpty()
    assert set(values(compute_skewed_hour_ranges(crowd, 40), "_address")) == {
        ("000000",)
    }
    sizes = with_slice(sharded, SMALL_SLICE_THRESHOLDS).groupBy(*slice_key()).count()
    assert values(sizes, "max(count) < 60") == [(True,)]


def test_sampled_boundaries_shard_a_single_poll_evenly(spark):
    poll = spark.range(100_000).selectExpr(
        "id AS row_seq", "0L AS snapshot_time", "'0' AS icao24"
    )
    sizes = shard_skewed_hours(poll, 5000).groupBy("shard").count()
    assert values(sizes, "sum(count)", "max(count) < 7500 AND count(*) < 25") == [
        (100_000, True)
    ]


def test_rows_at_landing_timestamp_are_counted_across_shards(spark, lisbon):
    rows = make_track("AG") + [make_state(60, "?")] * 101 + [make_state(90, "?")] * 70
    approaches = detect_approaches(
        track_points(states(spark, rows), lisbon, SMALL_SLICE_THRESHOLDS)
    )
    assert values(approaches, "points") == [(103,)]


def _build_movement_log(points):
    return movements.build_movement_log(movements.detect_movements(points))


def _compute_turnarounds(points):
    return movements.find_turnarounds(movements.detect_movements(points))


@pytest.mark.parametrize(
    "operator",
    [
        detect_approaches,
        approach_points,
        landing_events,
        sessionize,
        movements.session_outcomes,
        movements.taxi_in_times,
        movements.hidden_landings,
        _build_movement_log,
        _compute_turnarounds,
    ],
)
def test_sharding_preserves_track_operator_results(crowd, sharded, lisbon, operator):
    expected = operator(track_points(crowd, lisbon)).drop("shard")
    assert_same_rows(operator(sharded).select(*expected.columns), expected)


def test_sharding_preserves_stage_counts(crowd, lisbon, rough):
    inputs = (crowd, lisbon, rough.weather)
    assert_same_rows(
        reports.count_rows_by_stage(*inputs, SMALL_SLICE_THRESHOLDS),
        reports.count_rows_by_stage(*inputs),
    )


def test_sharding_preserves_callsign_history(crowd):
    assert_same_rows(
        build_callsign_history(crowd, max_slice_rows=40), build_callsign_history(crowd)
    )
