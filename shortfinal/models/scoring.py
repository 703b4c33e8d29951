"""Score new states with saved models."""

from pyspark.sql import DataFrame

from shortfinal.models.disruption import DISRUPTION, predict_risk
from shortfinal.models.features import with_geometry_and_weather
from shortfinal.models.ground_flag import GROUND_FLAG, predict_ground
from shortfinal.models.timing import DURATION, TIME_TO_LANDING, predict_seconds
from shortfinal.operators.proximity import airborne_positions, join_nearby_airports
from shortfinal.settings import DEFAULT_THRESHOLDS
from shortfinal.sources.store import Store

APPROACH_MODELS = {
    DURATION.name: (DURATION, predict_seconds),
    TIME_TO_LANDING.name: (TIME_TO_LANDING, predict_seconds),
    DISRUPTION.name: (DISRUPTION, predict_risk),
}


def score_ground_flag(states: DataFrame, model_store: Store) -> DataFrame:
    """Add ``predicted_ground`` to every state."""
    features = GROUND_FLAG.with_features(states)
    return predict_ground(GROUND_FLAG.load(model_store), features).drop("features")


def score_approaching(
    model_name: str,
    states: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    model_store: Store,
) -> DataFrame:
    """Score each pair of airborne state and nearby airport, assuming the aircraft lands there.

    The duration and disruption models treat the state as the first point of an approach.
    """
    spec, predict = APPROACH_MODELS[model_name]
    nearby = join_nearby_airports(
        airborne_positions(states), airports, DEFAULT_THRESHOLDS.approach_km
    )
    features = spec.as_saved(model_store).with_features(
        with_geometry_and_weather(nearby, airports, weather)
    )
    return predict(
        spec.load(model_store), features.select(*nearby.columns, "features")
    ).drop("features")
