"""Tests for flight path simplification, smoothing, clustering and anomaly detection."""

import numpy as np
import pytest

from shortfinal.analytics.simplification import simplify_paths
from shortfinal.analytics.smoothing import smooth_tracks
from shortfinal.cluster import checkpoint
from shortfinal.models import routes
from shortfinal.models.unusual import score_approach_anomalies
from shortfinal.operators.approaches import approach_points
from shortfinal.operators.tracks import track_points
from shortfinal.settings import LISBON
from tests.builders import T0, make_df, make_state, states, values

KM_PER_DEGREE_LONGITUDE = 111.2 * np.cos(np.radians(LISBON.latitude))
TOUCHDOWN_SECONDS = 407.0


def _douglas_peucker(points: np.ndarray, first: int, last: int) -> list[int]:
    """Return the indices of retained points after ``first``, up to and including ``last``."""
    segment = points[last] - points[first]
    offsets = points[first + 1 : last] - points[first]
    projections = np.clip(
        (offsets * segment).sum(axis=1) / ((segment * segment).sum() or 1), 0, 1
    )
    distances = np.sqrt(((offsets - projections[:, None] * segment) ** 2).sum(axis=1))
    if not len(distances) or distances.max() <= 0.2:
        return [last]
    split_index = first + 1 + int(distances.argmax())
    return _douglas_peucker(points, first, split_index) + _douglas_peucker(
        points, split_index, last
    )


@pytest.fixture(scope="module")
def points(rough):
    return checkpoint(rough.approach_points)


@pytest.mark.parametrize("max_task_points", [30, 10_000])
def test_simplification_matches_recursive_douglas_peucker(
    rough, points, max_task_points
):
    longitude_scale = {
        row.airport: np.cos(np.radians(row.latitude))
        for row in rough.airports.collect()
    }
    expected = []
    for key, group in (
        points.toPandas().sort_values("point_no").groupby(["airport", "approach_id"])
    ):
        path = np.column_stack(
            [111.2 * group.longitude * longitude_scale[key[0]], 111.2 * group.latitude]
        )
        vertex_indices = [0, *_douglas_peucker(path, 0, len(path) - 1)]
        expected += [
            (*key, index + 1, vertex_no)
            for vertex_no, index in enumerate(vertex_indices, start=1)
        ]
    actual_df = simplify_paths(points, rough.airports, max_task_points=max_task_points)
    assert (
        values(actual_df, "airport", "approach_id", "point_no", "vertex_no") == expected
    )
    passthrough_df = actual_df.drop("vertex_no")
    assert passthrough_df.exceptAll(points.select(*passthrough_df.columns)).isEmpty()


def test_simplification_handles_revisited_positions(spark, lisbon):
    rng = np.random.default_rng(9)
    positions = rng.uniform([38.76, -9.15], [38.79, -9.12], (300, 2))
    path = positions[rng.integers(300, size=5000)]
    rows = [
        make_state(
            index, "A" if index < 4999 else "G", latitude=latitude, longitude=longitude
        )
        for index, (latitude, longitude) in enumerate(path)
    ]
    actual_df = simplify_paths(
        approach_points(track_points(states(spark, rows), lisbon)), lisbon
    )
    east_km = 111.2 * path[:, 1] * np.cos(np.radians(LISBON.latitude))
    vertex_indices = [
        0,
        *_douglas_peucker(np.column_stack([east_km, 111.2 * path[:, 0]]), 0, 4999),
    ]
    assert values(actual_df, "point_no") == [(index + 1,) for index in vertex_indices]


def _make_ground_truth_state(seconds, speed: float = 80.0) -> dict:
    """Return the state at ``seconds`` on a synthetic descent to the airport (12 km turn radius)."""
    angle = (seconds - TOUCHDOWN_SECONDS) * speed / 12000
    return {
        "latitude": LISBON.latitude + 12 * np.sin(angle) / 111.2,
        "longitude": LISBON.longitude
        + 12 * (1 - np.cos(angle)) / KM_PER_DEGREE_LONGITUDE,
        "baro_altitude": 4 * np.maximum(TOUCHDOWN_SECONDS - seconds, 0),
        "true_track": np.degrees(angle) % 360,
        "velocity": speed,
        "vertical_rate": -4.0,
    }


def _make_polled_flight(rng, icao24: str, speed: float = 80.0) -> list[dict]:
    rows = []
    for seconds in range(0, 421, 30):
        flag = "A" if seconds < TOUCHDOWN_SECONDS else "G"
        row = make_state(
            seconds, flag, icao24=icao24, **_make_ground_truth_state(seconds, speed)
        )
        row["latitude"] += rng.normal(0, 0.03) / 111.2
        row["longitude"] += rng.normal(0, 0.03) / KM_PER_DEGREE_LONGITUDE
        rows.append(row)
    return rows


def test_smoothing_recovers_ground_truth_from_corrupted_tracks(spark, lisbon):
    rng = np.random.default_rng(2)
    rows = []
    for flight_no in range(20):
        # Inject position and altitude outliers, a stale position, and missing and duplicate polls.
        flight = _make_polled_flight(rng, f"a{flight_no:05d}")
        flight[2]["latitude"] += 0.15
        flight[6] |= {name: flight[5][name] for name in ("latitude", "longitude")}
        flight[11]["baro_altitude"] = 9000.0
        rows += flight[:9] + flight[10:] + [flight[12]]
    points_df = approach_points(track_points(states(spark, rows), lisbon))
    smoothed_pdf = smooth_tracks(points_df, lisbon).toPandas()

    assert sorted(smoothed_pdf.sample_time - T0) == sorted(list(range(0, 421, 10)) * 20)
    ground_truth = _make_ground_truth_state(smoothed_pdf.sample_time - T0)
    north_error_km = 111.2 * (smoothed_pdf.latitude - ground_truth["latitude"])
    east_error_km = KM_PER_DEGREE_LONGITUDE * (
        smoothed_pdf.longitude - ground_truth["longitude"]
    )
    noise_km = 0.03 * np.sqrt(2)
    assert np.sqrt((north_error_km**2 + east_error_km**2).mean()) < 0.9 * noise_km
    assert np.hypot(north_error_km, east_error_km).max() < 0.15
    assert (smoothed_pdf.baro_altitude - ground_truth["baro_altitude"]).abs().max() < 30
    np.testing.assert_allclose(
        smoothed_pdf.touchdown_time - T0, TOUCHDOWN_SECONDS, atol=0.5
    )


def test_smoothed_tracks_have_no_gaps_across_days(spark, rough, lisbon):
    parked_rows = [make_state(seconds, "G") for seconds in range(-3 * 86400, 0, 3500)]
    flight = _make_polled_flight(np.random.default_rng(3), "a00001")
    states_df = rough.states.union(states(spark, parked_rows + flight))
    points_df = checkpoint(approach_points(track_points(states_df, lisbon)))
    smoothed_pdf = smooth_tracks(points_df, lisbon).toPandas()

    assert smoothed_pdf.approach_id.nunique() == points_df.where("point_no = 1").count()
    assert smoothed_pdf[["latitude", "longitude", "touchdown_time"]].notna().all().all()
    for _, samples in smoothed_pdf.groupby("approach_id"):
        assert sorted(samples.seconds_to_event) == list(range(0, 10 * len(samples), 10))


def test_smoothing_fills_eight_hours_of_stale_positions(spark, lisbon):
    times = range(-30 * 3600, 0, 600)
    rows = [
        make_state(
            seconds,
            "A",
            latitude=38.8 + (abs(seconds + 86400) > 4 * 3600) * seconds / 1e7,
        )
        for seconds in times
    ]
    points_df = approach_points(
        track_points(states(spark, [*rows, make_state(0, "G")]), lisbon)
    )
    sample_times = values(smooth_tracks(points_df, lisbon), f"sample_time - {T0}")
    assert sample_times == [(seconds,) for seconds in range(times.start, 1, 10)]


def test_route_clustering_separates_rare_outliers_from_identical_shapes(
    spark, open_store
):
    shape_expr = "transform(sequence(1, 8), axis -> IF(id % 10001 = 7, 30D + hash(id, axis) % 3, 0))"
    shapes_df = spark.range(200_020).selectExpr(
        "'LIS' airport", "id approach_id", f"{shape_expr} shape"
    )
    routes.learn_routes(shapes_df, open_store())
    ((total_variance,),) = values(
        shapes_df, " + ".join(f"var_pop(shape[{axis}])" for axis in range(8))
    )
    ((within_cluster_variance,),) = values(
        open_store().read(routes.APPROACH_ROUTES), "avg(pow(offset_km, 2))"
    )
    assert within_cluster_variance < 0.01 * total_variance


def test_unconverged_routes_are_not_stored(spark, open_store, monkeypatch):
    monkeypatch.setattr(routes, "MAX_PASSES", 1)
    shape_expr = "transform(sequence(1, 8), axis -> double(hash(id, axis)))"
    shapes_df = spark.range(2000).selectExpr(
        "'LIS' airport", "id approach_id", f"{shape_expr} shape"
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        routes.learn_routes(shapes_df, open_store())
    assert not open_store().has(routes.ROUTES)


def test_route_clustering_converges_on_all_shapes(spark, open_store):
    rng = np.random.default_rng(4)
    centres = rng.uniform(-20, 20, (5, 8))
    shapes_by_airport = {
        "LIS": centres[rng.integers(5, size=600)] + rng.normal(0, 1.5, (600, 8)),
        "OPO": np.tile(centres[:2], (4, 1)),
        "FAO": centres[:1],
    }
    rows = [
        {"airport": airport, "approach_id": index, "shape": list(shape)}
        for airport, shapes in shapes_by_airport.items()
        for index, shape in enumerate(shapes)
    ]
    routes.learn_routes(make_df(spark, rows), open_store())

    assignments_pdf = (
        open_store().read(routes.APPROACH_ROUTES).toPandas().sort_values("approach_id")
    )
    routes_pdf = (
        open_store().read(routes.ROUTES).toPandas().set_index(["airport", "route"])
    )
    assert assignments_pdf.groupby("airport").route.nunique().to_dict() == {
        "FAO": 1,
        "LIS": 8,
        "OPO": 2,
    }
    for airport, shapes in shapes_by_airport.items():
        actual_pdf = assignments_pdf[assignments_pdf.airport == airport]
        centroids = {
            route: shapes[actual_pdf.route == route].mean(axis=0)
            for route in set(actual_pdf.route)
        }
        for route, centroid in centroids.items():
            np.testing.assert_allclose(
                routes_pdf.mean_shape[airport, route], centroid, atol=1e-9
            )
        offsets = np.linalg.norm(
            shapes - np.stack(actual_pdf.route.map(centroids).to_list()), axis=1
        )
        min_distances = np.min(
            [
                np.linalg.norm(shapes - centroid, axis=1)
                for centroid in centroids.values()
            ],
            axis=0,
        )
        np.testing.assert_allclose(actual_pdf.offset_km, offsets, atol=1e-9)
        assert (offsets <= min_distances + 1e-9).mean() >= 0.99
        assert (offsets**2).sum() <= 0.1 * (
            (shapes - shapes.mean(axis=0)) ** 2
        ).sum() + 1e-9


def test_injected_anomalies_rank_first(spark, rough, lisbon):
    rng = np.random.default_rng(6)
    rows = [
        row
        for n in range(40)
        for row in _make_polled_flight(rng, f"a{n:05d}", rng.normal(80, 1))
    ]
    rows += _make_polled_flight(rng, "b00fast", speed=125)
    rows += [
        row | {"baro_altitude": 2 * row["baro_altitude"]}
        for row in _make_polled_flight(rng, "b00high")
    ]
    points_df = approach_points(track_points(states(spark, rows), lisbon))
    ranked_pdf = (
        score_approach_anomalies(points_df, lisbon, rough.weather)
        .toPandas()
        .set_index("approach_id")
    )

    assert sorted(ranked_pdf.place) == list(range(1, 43))
    assert ranked_pdf.sort_values("place").score.is_monotonic_decreasing
    fast = ranked_pdf.loc[41]
    high = ranked_pdf.loc[42]
    assert {fast.place, high.place} == {1, 2}
    assert "speed" in fast.main_trait and fast.speed_score > 3
    assert "altitude" in high.main_trait and high.descent_score > 3 > high.speed_score
