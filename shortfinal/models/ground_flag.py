"""Impute null ground flags, which would otherwise leave landings undetected."""

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    over,
)
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.models.training import ModelSpec
from shortfinal.sources.store import Store


def _bin_index_sql(value: str, bin_width: float, max_index: int) -> str:
    """Return SQL for a value's zero-based bin index, capped at ``max_index``; null maps to -1."""
    clipped = f"least(greatest(floor({value} / {double(bin_width)}), 0), {max_index})"
    return f"IF({value} IS NULL, -1, {clipped})"


_BINS = {
    "altitude_bin": _bin_index_sql(
        "signum(baro_altitude) * sqrt(abs(baro_altitude))", 1, 70
    ),
    "speed_bin": _bin_index_sql("velocity", 4, 30),
    "rate_bin": _bin_index_sql("abs(vertical_rate)", 0.3, 10),
}

GROUND_FLAG = ModelSpec("ground_flag", DecisionTreeClassificationModel, _BINS)

_INPUTS = ("baro_altitude", "velocity", "vertical_rate")
# Declare both classes explicitly, or MLlib rejects a training set with only airborne rows.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


def train_ground_flag_model(states: DataFrame, store: Store, cutoff: float) -> Report:
    """Fit a decision tree on altitude, speed and vertical rate, and on which of them are missing.

    Trains on all labelled states before the cutoff. States are pre-aggregated by bin combination,
    so each training pass scans a few thousand rows regardless of archive size. Class weights are
    balanced. Predictions cover states with a null flag and all states at or after the cutoff.
    """
    labelled = states.filter(
        f"on_ground IS NOT NULL AND snapshot_time < {double(cutoff)}"
    )
    bin_counts = labelled.groupBy("on_ground", *alias_exprs(**_BINS)).agg(
        *alias_exprs(states="count(*)", **{name: f"min({name})" for name in _INPUTS})
    )
    share_of_class = f"states / sum(states) {over(['on_ground'])}"
    bin_counts = with_expr_columns(
        bin_counts, label="double(on_ground)", weight=share_of_class
    )
    training = checkpoint(GROUND_FLAG.with_features(bin_counts)).withMetadata(
        "label", _BINARY_LABEL_METADATA
    )
    tree = DecisionTreeClassifier(weightCol="weight", maxDepth=6, maxBins=128, seed=0)
    model = None if training.isEmpty() else tree.fit(training)

    states_to_score = states.filter(
        f"on_ground IS NULL OR snapshot_time >= {double(cutoff)}"
    )
    predictions = predict_ground(model, GROUND_FLAG.with_features(states_to_score))
    store.replace(
        GROUND_FLAG.predictions,
        predictions.select("row_seq", "on_ground", "predicted_ground"),
    )
    GROUND_FLAG.save(model, store)
    store.commit()
    metric_exprs = alias_exprs(
        supplied="count_if(on_ground IS NULL)",
        ground_accuracy="avg(int(predicted_ground)) FILTER (WHERE on_ground)",
        airborne_accuracy="avg(int(NOT predicted_ground)) FILTER (WHERE NOT on_ground)",
    )
    metrics = store.read(GROUND_FLAG.predictions).agg(*metric_exprs).first()
    return log_report(GROUND_FLAG.name, **metrics.asDict())


def predict_ground(
    model: DecisionTreeClassificationModel | None, rows: DataFrame
) -> DataFrame:
    """Add ``predicted_ground`` from the ``features`` column, or null if ``model`` is None."""
    if model is None:
        return with_expr_columns(rows, predicted_ground="boolean(NULL)")
    return model.transform(rows).selectExpr(
        *rows.columns, "prediction = 1 AS predicted_ground"
    )
