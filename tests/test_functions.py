"""Tests for the distance, time and string functions."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shortfinal.functions.callsigns import (
    is_flight_callsign,
    operator_code,
    strip_whitespace,
)
from shortfinal.functions.geodesy import distance_upper_bound_km
from shortfinal.functions.long_geodesic import solve_inverse
from shortfinal.functions.times import (
    format_capture_label,
    parse_time_key,
    parse_capture_time,
    utc_date,
)
from shortfinal.operators.proximity import with_distance
from shortfinal.operators.weather import coverage_percent
from tests.builders import make_df, values

ENDPOINT_COLUMNS = ("lat_a", "lon_a", "lat_b", "lon_b")
positions = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def _geodesic_distance(*coordinates: float) -> float:
    return solve_inverse(*np.array([coordinates], dtype=float).T)[0]


@pytest.mark.parametrize(
    ("ends", "km", "tolerance"),
    [
        ((38.7742, -9.1342, 38.8642, -9.1342), 9.991083, 1e-6),
        ((38.7742, -9.1342, 41.2421, -8.6789), 276.765357, 1e-6),
        ((0, 0, 0, 90), 10018.754171, 1e-6),
        ((0, 0, 90, 0), 10001.965729, 1e-6),
        ((0, 0, 0, 180), 20003.931459, 1e-6),
        ((0, 0, 0.5, 179.7), 19944.127421, 1e-5),
        ((-30, 0, 29.9, 179.8), 19989.832828, 1e-5),
        ((10, 180, 10, -180), 0, 1e-9),
    ],
)
def test_geodesic_distance_matches_known_values(ends, km, tolerance):
    assert _geodesic_distance(*ends) == pytest.approx(km, abs=tolerance)


@given(positions, positions, positions)
def test_geodesic_distance_satisfies_symmetry_and_triangle_inequality(a, b, c):
    assert _geodesic_distance(*a, *b) == pytest.approx(
        _geodesic_distance(*b, *a), abs=0.03
    )
    assert (
        _geodesic_distance(*a, *c)
        <= _geodesic_distance(*a, *b) + _geodesic_distance(*b, *c) + 0.06
    )


@pytest.mark.parametrize(
    ("degrees", "max_error_km"), [(0.3, 1e-8), (4, 1e-5), (60, 1e-5)]
)
def test_spark_distances_match_iterative_solver(spark, degrees, max_error_km):
    rng = np.random.default_rng(1)
    a = rng.uniform([-90, -180], [90, 180], (2000, 2))
    b = a + rng.uniform(-degrees, degrees, a.shape)
    pairs = np.column_stack([a, b[:, 0].clip(-90, 90), (b[:, 1] + 180) % 360 - 180])
    df = make_df(spark, [dict(zip(ENDPOINT_COLUMNS, pair)) for pair in pairs])
    distances = with_distance(df, "km", *ENDPOINT_COLUMNS)
    actual = distances.selectExpr(
        "*", f"{distance_upper_bound_km(*ENDPOINT_COLUMNS)} AS ceiling"
    ).toPandas()
    assert (
        actual.km - solve_inverse(*actual[list(ENDPOINT_COLUMNS)].to_numpy().T)
    ).abs().max() < max_error_km
    assert (actual.km <= actual.ceiling).all()


def test_time_functions_ignore_daylight_saving(spark):
    # 02:30 on this date doesn't exist in the session's time zone.
    df = spark.sql(
        "SELECT 1741487400L AS t, '2025-03-09T02:30' AS key, -1L AS before_epoch"
    )
    assert values(
        df,
        format_capture_label("t"),
        f"unix_seconds({parse_time_key('key')})",
        f"unix_seconds({parse_capture_time(format_capture_label('t'))})",
        f"string({utc_date('before_epoch')})",
    ) == [("20250309_023000", 1741487400, 1741487400, "1969-12-31")]


def test_callsigns_are_trimmed_parsed_and_validated(spark):
    callsigns = [" \ttst12ab ", "　", "TS T1", "TST123456", "​TST1", None]
    df = make_df(
        spark,
        [{"place": idx, "raw": callsign} for idx, callsign in enumerate(callsigns)],
    )
    trimmed = df.selectExpr("place", f"{strip_whitespace('raw')} AS text")
    assert values(
        trimmed, "place", "text", operator_code("text"), is_flight_callsign("text")
    ) == [
        (0, "tst12ab", "TST", True),
        (1, "", None, False),
        (2, "TS T1", None, False),
        (3, "TST123456", "TST", False),
        (4, "​TST1", None, False),
        (5, None, None, None),
    ]


def test_coverage_percent_rounds_half_to_even(spark):
    counts = [(1, 32), (3, 32), (1, 4000), (3, 4000), (2, 3), (0, 0)]
    percent_exprs = (
        coverage_percent(f"{matched}L", f"{total}L") for matched, total in counts
    )
    assert values(spark.range(1), *percent_exprs) == [
        (3.12, 9.38, 0.02, 0.08, 66.67, None)
    ]
