"""Predict approach duration and the remaining time to landing at each point.

Holding patterns and lost tracks give these times a long tail, which would bias a least-squares fit
upwards. Both models therefore use linear median regression, fitted by iteratively reweighted
least squares (IRLS).
"""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, double, alias_exprs
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.models.features import FEATURES, STATE_INPUTS, with_geometry_and_weather
from shortfinal.models.training import ModelSpec
from shortfinal.operators.approaches import (
    APPROACH,
    NATURAL_KEY,
    detect_approaches,
    number_approaches,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from shortfinal.sources.store import Store

DURATION = ModelSpec("approach_duration", LinearRegressionModel, FEATURES)
TIME_TO_LANDING = ModelSpec("time_to_landing", LinearRegressionModel, FEATURES)

_IRLS_ITERATIONS = 3
_RIDGE_PENALTY = 1.0
# Residuals below this many seconds get equal weight, which keeps the weights finite.
_RESIDUAL_FLOOR = 45


def train_duration_model(
    track_points: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    store: Store,
    cutoff: float,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Train a model of approach duration on the first state and the weather at that time.

    Trains on approaches that landed before the cutoff and writes predictions for those that began
    at or after it. The report compares the mean absolute error with a training-median baseline.
    """
    approaches = detect_approaches(track_points, limits, first=STATE_INPUTS).selectExpr(
        *NATURAL_KEY,
        "start_time",
        "duration_seconds",
        *(f"first_{name} AS {name}" for name in STATE_INPUTS),
    )
    first_states = number_approaches(approaches).filter("duration_seconds > 0")
    inputs = with_geometry_and_weather(first_states, airports, weather)
    spec = DURATION.for_airports(airports)
    return _train(
        spec, inputs, [*APPROACH, "start_time"], "duration_seconds", store, cutoff
    )


def train_time_to_landing_model(
    approach_points: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    store: Store,
    cutoff: float,
) -> Report:
    """Train a model of seconds to the landing event on airborne states and the weather at the time.

    The train/test split keeps each approach whole, as in ``train_duration_model``.
    """
    airborne = approach_points.filter("NOT on_ground").selectExpr(
        *APPROACH,
        "point_no",
        "start_time",
        "event_time",
        "seconds_to_event",
        *STATE_INPUTS,
    )
    inputs = with_geometry_and_weather(airborne, airports, weather)
    spec = TIME_TO_LANDING.for_airports(airports)
    return _train(
        spec, inputs, [*APPROACH, "point_no"], "seconds_to_event", store, cutoff
    )


def predict_seconds(model: LinearRegressionModel | None, rows: DataFrame) -> DataFrame:
    """Add non-negative ``predicted_seconds`` from ``features``, or null if ``model`` is None."""
    if model is None:
        return with_expr_columns(rows, predicted_seconds="double(NULL)")
    predictions = with_expr_columns(
        model.transform(rows), predicted_seconds="greatest(prediction, 0)"
    )
    return predictions.drop("prediction")


def _train(
    spec: ModelSpec,
    rows: DataFrame,
    key_cols: list[str],
    label_col: str,
    store: Store,
    cutoff: float,
) -> Report:
    is_training = f"event_time < {double(cutoff)}"
    is_test = f"start_time >= {double(cutoff)}"
    # Checkpoint before building the feature vectors, which are four times the size of the inputs.
    examples = spec.with_features(
        checkpoint(rows.filter(f"{is_training} OR {is_test}"))
    )
    training = examples.filter(is_training)
    median = training.selectExpr(f"percentile_approx({label_col}, 0.5)").first()[0]
    model = (
        None if median is None else fit_median_regression(training, label_col, median)
    )

    predictions = predict_seconds(model, examples.filter(is_test))
    store.replace(
        spec.predictions, predictions.select(*key_cols, label_col, "predicted_seconds")
    )
    spec.save(model, store)
    store.commit()
    metric_exprs = alias_exprs(
        predictions="count(*)",
        mean_absolute_error=f"avg(abs(predicted_seconds - {label_col}))",
        baseline_error=f"avg(abs({'NULL' if median is None else median} - {label_col}))",
    )
    return log_report(
        spec.name, **store.read(spec.predictions).agg(*metric_exprs).first().asDict()
    )


def fit_median_regression(
    training: DataFrame, label_col: str, median: float
) -> LinearRegressionModel:
    """Fit least absolute deviations by IRLS, weighting rows by their inverse previous residual."""
    regression = LinearRegression(
        labelCol=label_col, weightCol="weight", regParam=_RIDGE_PENALTY, solver="normal"
    )
    predictions = with_expr_columns(training, predicted_seconds=double(median))
    for _ in range(_IRLS_ITERATIONS):
        weight = (
            f"1 / greatest(abs({label_col} - predicted_seconds), {_RESIDUAL_FLOOR})"
        )
        model = regression.fit(with_expr_columns(predictions, weight=weight))
        predictions = predict_seconds(model, training)
    return model
