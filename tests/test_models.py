"""Models must beat their baselines on a time-based holdout; estimates must meet error bounds."""

import numpy as np
import pandas as pd
import pytest

from shortfinal import schemas
from shortfinal.analytics import traffic
from shortfinal.analytics.arrivals import count_hourly_arrivals
from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns
from shortfinal.jobs import curate
from shortfinal.models import board, disruption, forecast, ground_flag, scoring, timing
from shortfinal.models.landing_speed import SLOPES, fit_landing_speed
from shortfinal.models.training import cutoff_time
from shortfinal.operators.approaches import approach_points
from shortfinal.operators.snapshots import flatten_states, parse_polls
from shortfinal.operators.tracks import track_points
from shortfinal.plans.definitions import definition
from shortfinal.plans.inputs import Inputs
from shortfinal.streaming.batches import run_stream, read_parquet_stream
from shortfinal.streaming.board import ARRIVALS_BOARD, arrivals_board
from tests.builders import (
    NEAR_AIRPORT,
    T0,
    make_df,
    states,
    stopped_at_commit,
    make_track,
    values,
)
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def data(spark, data_root):
    return Inputs(spark, str(data_root / "sf0.01"))


@pytest.fixture(scope="module")
def cutoff(data):
    return cutoff_time(data.states)


@pytest.fixture(scope="module")
def points(data):
    return checkpoint(data.approach_points)


def test_duration_model_beats_median_baseline(data, cutoff, open_store):
    inputs = (data.track_points, data.airports, data.weather)
    metrics = timing.train_duration_model(*inputs, open_store(), cutoff)
    holdout_df = data.approaches.where(
        f"start_time >= {cutoff} AND duration_seconds > 0"
    )
    assert metrics["predictions"] == holdout_df.count()
    assert metrics["mean_absolute_error"] < 0.95 * metrics["baseline_error"]


def test_time_to_landing_beats_baseline_and_matches_live_scoring(
    data, points, cutoff, open_store
):
    store = open_store()
    metrics = timing.train_time_to_landing_model(
        points, data.airports, data.weather, store, cutoff
    )
    assert metrics["mean_absolute_error"] < 0.8 * metrics["baseline_error"]

    now = int(cutoff) + 7200
    known_states_df = data.states.where(f"snapshot_time BETWEEN {now - 3600} AND {now}")
    known_weather_df = data.weather.where(f"unix_seconds(weather_time) <= {now}")
    live_df = scoring.score_approaching(
        "time_to_landing",
        known_states_df,
        data.airports,
        known_weather_df,
        open_store(),
    )
    stored_df = store.read(timing.TIME_TO_LANDING.predictions)
    joined_df = stored_df.join(points, ["airport", "approach_id", "point_no"]).join(
        live_df.selectExpr("airport", "row_seq", "predicted_seconds AS live"),
        ["airport", "row_seq"],
    )
    assert values(joined_df, "count(*) > 50", "max(abs(live - predicted_seconds))") == [
        (True, 0)
    ]


def test_disruption_model_meets_auc_and_calibration_thresholds(
    data, points, cutoff, open_store
):
    inputs = (points, data.airports, data.weather)
    metrics = disruption.train_disruption_model(*inputs, open_store(), cutoff)
    assert metrics["area_under_roc"] > 0.6
    assert metrics["mean_risk"] == pytest.approx(metrics["disrupted_share"], abs=0.08)
    assert disruption.DISRUPTION.load(open_store()).numFeatures


def test_streaming_board_predicts_arrivals_and_time_to_landing(
    spark, data, tmp_path, open_store
):
    board.train_board(data.track_points, data.airports, open_store())
    data.state_documents.repartition(2).write.parquet(str(tmp_path / "in"))
    stream = read_parquet_stream(
        spark, str(tmp_path / "in"), schemas.DOCUMENTS, files_per_batch=1
    )
    writer = arrivals_board(stream, data.airports, open_store(), open_store().location)
    with stopped_at_commit(2):
        run_stream(writer)
    run_stream(writer)

    join_keys = ["airport", "file_name", "state_no"]
    tracks_df = track_points(
        flatten_states(parse_polls(data.state_documents)), data.airports
    )
    labels_df = approach_points(tracks_df).select(*join_keys, "seconds_to_event")
    board_pdf = (
        open_store().read(ARRIVALS_BOARD).join(labels_df, join_keys, "left").toPandas()
    )
    assert len(board_pdf) == tracks_df.where("NOT on_ground").count()
    is_inbound = board_pdf.seconds_to_event.notna()
    ranks = board_pdf.inbound_chance.rank()[is_inbound]
    assert (ranks.mean() - (is_inbound.sum() + 1) / 2) / (~is_inbound).sum() > 0.88
    baseline_mae = (
        (board_pdf.seconds_to_event - board_pdf.seconds_to_event.median()).abs().mean()
    )
    assert (
        board_pdf.seconds_to_event - board_pdf.predicted_seconds
    ).abs().mean() < 0.85 * baseline_mae


def test_board_trained_without_approaches_predicts_null(spark, lisbon, open_store):
    states_df = states(spark, make_track("AA"))
    board.train_board(track_points(states_df, lisbon), lisbon, open_store())
    scored_df = board.Board.load(open_store()).score(states_df, lisbon)
    assert (
        values(scored_df, "inbound_chance", "predicted_seconds") == [(None, None)] * 2
    )


def test_ground_flag_is_accurate_for_both_classes(data, cutoff, open_store):
    metrics = ground_flag.train_ground_flag_model(data.states, open_store(), cutoff)
    assert min(metrics["ground_accuracy"], metrics["airborne_accuracy"]) > 0.99
    scored_df = scoring.score_ground_flag(
        data.states.where("on_ground IS NULL"), open_store()
    )
    assert values(scored_df, "count(predicted_ground)") == [(metrics["supplied"],)]


def test_predictions_are_null_without_training_rows(data, points, open_store):
    store = open_store()
    timing.train_time_to_landing_model(
        points, data.airports, data.weather, store, cutoff=0
    )
    ground_flag.train_ground_flag_model(data.states, store, cutoff=0)
    for spec in (timing.TIME_TO_LANDING, ground_flag.GROUND_FLAG):
        stored_df = store.read(spec.predictions)
        assert values(stored_df, "count(*) > 0", f"count({stored_df.columns[-1]})") == [
            (True, 0)
        ]
        with pytest.raises(FileNotFoundError):
            spec.load(store)


def test_models_train_on_single_example(spark, data, lisbon, open_store):
    states_df = states(spark, make_track("AG") + make_track("AAG", 9000))
    store = open_store()
    tracks_df = track_points(states_df, lisbon)
    inputs = (lisbon, data.weather, store, T0 + 5000)
    timing.train_duration_model(tracks_df, *inputs)
    disruption.train_disruption_model(approach_points(tracks_df), *inputs)
    ground_flag.train_ground_flag_model(states_df, store, T0 + 1)

    assert values(
        store.read(timing.DURATION.predictions), "round(predicted_seconds)"
    ) == [(60,)]
    assert values(store.read(disruption.DISRUPTION.predictions), "risk") == [(0,)]
    flags_df = store.read(ground_flag.GROUND_FLAG.predictions)
    assert values(flags_df, "predicted_ground") == [(False,)] * 4


def test_forecast_beats_previous_day_baseline_without_leakage(data, open_store):
    hourly_df = checkpoint(count_hourly_arrivals(data.approaches, data.airports))
    metrics = forecast.forecast_arrivals(hourly_df, open_store())
    backtest_df = open_store().read(forecast.ARRIVAL_BACKTEST)
    assert metrics["forecasts"] == 24 * data.airports.count()
    assert metrics["root_mean_squared_error"] < 0.9 * metrics["baseline_error"]
    assert values(backtest_df.where("airport = 'XNE'"), "max(forecast)") == [(0,)]

    ((holdout_start,),) = values(backtest_df, "unix_seconds(min(hour_start))")
    holdout_filter = f"unix_seconds(hour_start) >= {holdout_start}"
    masked_backtest_df = forecast.backtest(
        with_expr_columns(hourly_df, arrivals=f"IF({holdout_filter}, 99, arrivals)")
    )
    columns = ("airport", "hour_start", "round(forecast, 9)")
    assert values(masked_backtest_df, *columns) == values(backtest_df, *columns)
    assert forecast.backtest(hourly_df.where(holdout_filter)).isEmpty()

    forecast_df = open_store().read(forecast.ARRIVAL_FORECAST)
    start_and_count = values(
        forecast_df, "unix_seconds(min(hour_start))", "count(forecast)"
    )
    assert start_and_count == [(holdout_start + 86400, metrics["forecasts"])]


def test_ridge_fit_matches_normal_equations(spark):
    rng = np.random.default_rng(8)
    features = rng.normal([5, 0, 15, 1013], [3, 0, 5, 8], (200, 4))
    speeds = (
        70
        + (features - features.mean(axis=0)) @ [-0.8, 0, 0.2, 0.05]
        + rng.normal(0, 2, 200)
    )
    rows = [
        {
            "airport": "LIS",
            "last_airborne_velocity": speed,
            **dict(zip(SLOPES.values(), weather)),
        }
        for speed, weather in zip(speeds, features)
    ]
    invalid_overrides = [
        {"pressao": -99.0},
        {"temperatura": None},
        {"last_airborne_velocity": 151.0},
    ]
    rows += [rows[0] | override for override in invalid_overrides] + [
        rows[0] | {"airport": "OPO"}
    ] * 9
    (fit,) = fit_landing_speed(make_df(spark, rows)).collect()

    design = np.column_stack([np.ones(200), features])
    weights = np.linalg.solve(
        design.T @ design + np.diag([0, 1, 1, 1, 1]), design.T @ speeds
    )
    rmse = np.sqrt(np.mean((design @ weights - speeds) ** 2))
    assert fit[:2] == ("LIS", 200)
    np.testing.assert_allclose(fit[2:], [*weights, rmse], atol=1e-7)


def test_sketches_from_separate_runs_merge_across_days(spark, lisbon, open_store):
    # Each day has 3000 aircraft with two rows each; 2000 of them also appear the previous day.
    states_df = spark.range(10 * 6000).selectExpr(
        f"{T0} + 86400 * (id div 6000) AS snapshot_time",
        "string(id % 3000 + 1000 * (id div 6000)) AS icao24",
        *(f"{value}D AS {name}" for name, value in NEAR_AIRPORT.items()),
    )
    for time_filter in (
        f"snapshot_time <= {T0 + 5 * 86400}",
        f"snapshot_time >= {T0 + 5 * 86400}",
    ):
        curate.store_aircraft_sketches(
            states_df.where(time_filter), lisbon, open_store()
        )
    estimates_df = traffic.estimate_distinct_aircraft(
        open_store().read(curate.AIRCRAFT_SKETCHES)
    )
    actual = [row[2:] for row in values(estimates_df, "*")]
    expected = [
        (6000, 3000, 3000 + 1000 * min(day, 6), 3000 + 1000 * day) for day in range(10)
    ]
    np.testing.assert_allclose(actual, expected, rtol=0.03)


def test_ring_quantiles_are_within_rank_error_bound(data):
    nearby_pdf = run_sql(data.location, definition("near_states")).to_pandas()
    airborne_pdf = nearby_pdf[nearby_pdf.on_ground.eq(False)]
    estimates_pdf = traffic.estimate_ring_quantiles(
        data.states, data.airports
    ).toPandas()
    assert len(estimates_pdf) == airborne_pdf.airport.nunique() * 3 * 3 * 5
    for (airport, radius, field), group in estimates_pdf.groupby(
        ["airport", "radius_km", "field"]
    ):
        ring_pdf = airborne_pdf[
            (airborne_pdf.airport == airport) & (airborne_pdf.distance_km <= radius)
        ]
        sorted_values = pd.Series(sorted(ring_pdf[field].dropna()))
        target_rank = len(sorted_values) * group.percentile / 100
        tolerance = 0.01 * len(sorted_values) + 1
        assert (group.readings == len(sorted_values)).all() and group.estimate.isin(
            sorted_values
        ).all()
        assert (
            sorted_values.searchsorted(group.estimate, "left") + 1
            <= target_rank + tolerance
        ).all()
        assert (
            sorted_values.searchsorted(group.estimate, "right")
            >= target_rank - tolerance
        ).all()
