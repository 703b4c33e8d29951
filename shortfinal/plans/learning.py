"""Queries that fit models on the archive. Predictive models train on its earliest 75%."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import arrivals, trajectories
from shortfinal.models import disruption, forecast, ground_flag, routes, timing
from shortfinal.models.landing_speed import fit_landing_speed
from shortfinal.models.training import cutoff_time
from shortfinal.models.unusual import score_approach_anomalies
from shortfinal.plans.inputs import Inputs


def _build_approach_shapes(data: Inputs) -> DataFrame:
    return trajectories.build_shape_vectors(
        trajectories.interpolate_gate_crossings(data.approach_points), data.airports
    )


def similar_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each approach's five approximate nearest neighbours by flight path at its airport."""
    return routes.similar_approaches(_build_approach_shapes(Inputs(spark, data_dir)))


def approach_route_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster approaches into arrival routes per airport, store them and return the assignments."""
    data = Inputs(spark, data_dir)
    store = data.new_store("routes")
    routes.learn_routes(_build_approach_shapes(data), store)
    return store.read(routes.APPROACH_ROUTES)


def unusual_approach_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank approaches by anomaly score, given their airport and weather."""
    data = Inputs(spark, data_dir)
    return score_approach_anomalies(data.approach_points, data.airports, data.weather)


def landing_speed_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the last airborne speed on wind, rain, temperature and pressure for each airport."""
    return fit_landing_speed(Inputs(spark, data_dir).analytical)


def approach_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each holdout approach from its initial conditions."""
    data = Inputs(spark, data_dir)
    store = data.new_store("model")
    cutoff = cutoff_time(data.states)
    timing.train_duration_model(
        data.track_points, data.airports, data.weather, store, cutoff
    )
    return store.read(timing.DURATION.predictions)


def time_to_landing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the time to landing at every airborne point of the holdout approaches."""
    data = Inputs(spark, data_dir)
    store = data.new_store("model")
    cutoff = cutoff_time(data.states)
    points = data.approach_points
    timing.train_time_to_landing_model(
        points, data.airports, data.weather, store, cutoff
    )
    return store.read(timing.TIME_TO_LANDING.predictions)


def approach_disruption_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a holding pattern or go-around for each holdout approach."""
    data = Inputs(spark, data_dir)
    store = data.new_store("model")
    cutoff = cutoff_time(data.states)
    points = data.approach_points
    disruption.train_disruption_model(
        points, data.airports, data.weather, store, cutoff
    )
    return store.read(disruption.DISRUPTION.predictions)


def infer_ground_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ground flag for states where it is missing and for all holdout states."""
    data = Inputs(spark, data_dir)
    store = data.new_store("model")
    ground_flag.train_ground_flag_model(data.states, store, cutoff_time(data.states))
    return store.read(ground_flag.GROUND_FLAG.predictions)


def arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each airport's hourly arrivals on the last day from the preceding days."""
    data = Inputs(spark, data_dir)
    store = data.new_store("forecast")
    forecast.forecast_arrivals(
        arrivals.count_hourly_arrivals(data.approaches, data.airports), store
    )
    return store.read(forecast.ARRIVAL_BACKTEST).drop("baseline")
