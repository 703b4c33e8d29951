"""Arrivals board models that predict which nearby aircraft are inbound and their time to landing.

Both models use only the airport and a single aircraft state, so streaming inference is stateless.
"""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.models.disruption import predict_risk
from shortfinal.models.features import STATE_FEATURES, STATE_INPUTS, with_geometry
from shortfinal.models.timing import fit_median_regression, predict_seconds
from shortfinal.models.training import ModelSpec
from shortfinal.operators.approaches import approach_points
from shortfinal.operators.proximity import join_nearby_airports
from shortfinal.operators.tracks import HAS_TRACK_KEY
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from shortfinal.sources.store import Store

INBOUND = ModelSpec("inbound", LogisticRegressionModel, STATE_FEATURES)
SECONDS_LEFT = ModelSpec("seconds_left", LinearRegressionModel, STATE_FEATURES)


def train_board(
    points: DataFrame,
    airports: DataFrame,
    store: Store,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Train the board on all airborne track points, labelling approach points as inbound."""
    join_keys = ["airport", "row_seq"]
    inbound_df = approach_points(points, limits).select(*join_keys, "seconds_to_event")
    airborne_df = (
        points.filter("NOT on_ground")
        .select(*join_keys, *STATE_INPUTS)
        .join(inbound_df, join_keys, "left")
    )
    labelled_df = with_expr_columns(
        airborne_df, label="double(seconds_to_event IS NOT NULL)"
    )
    inbound_spec = INBOUND.for_airports(airports)
    seconds_spec = SECONDS_LEFT.for_airports(airports)
    train_df = inbound_spec.with_features(
        checkpoint(with_geometry(labelled_df, airports))
    )
    agg_exprs = alias_exprs(
        points="count(*)",
        inbound="count(seconds_to_event)",
        median_seconds="percentile_approx(seconds_to_event, 0.5)",
    )
    stats = train_df.agg(*agg_exprs).first()
    if stats.inbound:
        classifier = LogisticRegression(
            family="binomial", regParam=0.001, maxIter=25, tol=1e-4
        )
        inbound_spec.save(classifier.fit(train_df), store)
        inbound_train_df = train_df.filter("label = 1")
        seconds_spec.save(
            fit_median_regression(
                inbound_train_df, "seconds_to_event", stats.median_seconds
            ),
            store,
        )
    store.commit(
        board={"radius_km": limits.approach_km, "is_fitted": bool(stats.inbound)}
    )
    return log_report("train_board", **stats.asDict())


@dataclass(frozen=True)
class Board:
    """The saved arrivals board models, which are ``None`` if the archive had no approaches."""

    radius_km: float
    spec: ModelSpec = INBOUND
    chance: LogisticRegressionModel | None = None
    seconds: LinearRegressionModel | None = None

    @classmethod
    def load(cls, store: Store) -> "Board":
        """Load the board most recently saved by ``train_board``."""
        metadata = store.notes.get("board")
        if metadata is None:
            raise FileNotFoundError(f"no arrivals board in {store.location}")
        if not metadata["is_fitted"]:
            return cls(metadata["radius_km"])
        models = (INBOUND.load(store), SECONDS_LEFT.load(store))
        return cls(metadata["radius_km"], INBOUND.as_saved(store), *models)

    def score(self, states: DataFrame, airports: DataFrame) -> DataFrame:
        """Predict ``inbound_chance, predicted_seconds`` per airborne state and nearby airport."""
        airborne_df = states.filter(f"NOT on_ground AND {HAS_TRACK_KEY}")
        nearby_df = join_nearby_airports(airborne_df, airports, self.radius_km)
        features_df = self.spec.with_features(with_geometry(nearby_df, airports))
        predictions_df = predict_seconds(
            self.seconds, predict_risk(self.chance, features_df)
        )
        return predictions_df.selectExpr(
            *nearby_df.columns, "risk AS inbound_chance", "predicted_seconds"
        )
