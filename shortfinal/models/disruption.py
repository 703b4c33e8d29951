"""Predict the probability of a hold or go-around at the start of an approach."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from shortfinal.analytics.trajectories import DISRUPTION_COLUMNS, with_disruptions
from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, double, alias_exprs
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.models.features import FEATURES, STATE_INPUTS, with_geometry_and_weather
from shortfinal.models.training import ModelSpec
from shortfinal.operators.approaches import APPROACH
from shortfinal.sources.store import Store

DISRUPTION = ModelSpec("disruption_risk", LogisticRegressionModel, FEATURES)


def train_disruption_model(
    approach_points: DataFrame,
    airports: DataFrame,
    weather: DataFrame,
    store: Store,
    cutoff: float,
) -> Report:
    """Fit a logistic regression on each approach's first state, time of day and weather.

    Approaches that landed before the cutoff form the training set. Those that began at or after it
    form the test set, whose predictions are stored. The report includes ROC AUC and calibration.
    """
    columns = dict.fromkeys(
        [*STATE_INPUTS, *DISRUPTION_COLUMNS, "start_time", "event_time"]
    )
    points_df = checkpoint(approach_points.selectExpr(*APPROACH, *columns))
    labelled_df = with_disruptions(points_df.filter("point_no = 1"), points_df)
    first_points_df = with_geometry_and_weather(labelled_df, airports, weather)
    spec = DISRUPTION.for_airports(airports)
    examples_df = checkpoint(
        spec.with_features(first_points_df).selectExpr(
            *APPROACH,
            "start_time",
            "event_time",
            "features",
            "went_around OR held AS disrupted",
        )
    )
    train_df = with_expr_columns(
        examples_df.filter(f"event_time < {double(cutoff)}"), label="double(disrupted)"
    )
    classifier = LogisticRegression(
        family="binomial", regParam=0.03, maxIter=25, tol=1e-4
    )
    model = None if train_df.isEmpty() else classifier.fit(train_df)

    predictions_df = predict_risk(
        model, examples_df.filter(f"start_time >= {double(cutoff)}")
    )
    store.replace(
        DISRUPTION.predictions, predictions_df.select(*APPROACH, "disrupted", "risk")
    )
    spec.save(model, store)
    store.commit()
    return log_report(
        DISRUPTION.name, **_evaluate_predictions(store.read(DISRUPTION.predictions))
    )


def predict_risk(model: LogisticRegressionModel | None, rows: DataFrame) -> DataFrame:
    """Add ``risk``, the probability predicted from ``features``, or null if there is no model."""
    if model is None:
        return with_expr_columns(rows, risk="double(NULL)")
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(rows).select(*rows.columns, risk)


def _evaluate_predictions(predictions_df: DataFrame) -> Report:
    labelled_df = with_expr_columns(predictions_df, label="double(disrupted)")
    agg_exprs = alias_exprs(
        predictions="count(*)", disrupted_share="avg(label)", mean_risk="avg(risk)"
    )
    metrics = labelled_df.agg(*agg_exprs).first().asDict()
    has_both_classes = (
        metrics["mean_risk"] is not None and 0 < metrics["disrupted_share"] < 1
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return metrics | {
        "area_under_roc": evaluator.evaluate(labelled_df) if has_both_classes else None
    }
