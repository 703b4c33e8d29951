"""Shared helpers for supervised models: time-based split, feature vectors and persistence."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat

from shortfinal.sources.store import Store, Table

# MLlib's exact least-squares solver supports at most 4096 features.
MAX_AIRPORTS = 4000


def cutoff_time(states: DataFrame, train_fraction: float = 0.75) -> float:
    """Return the epoch second that splits the archive into training and test periods."""
    min_time, max_time = states.selectExpr(
        "min(snapshot_time)", "max(snapshot_time)"
    ).first()
    return (
        0.0 if min_time is None else min_time + train_fraction * (max_time - min_time)
    )


@dataclass(frozen=True)
class ModelSpec:
    """A model's name, its MLlib class, and its features as SQL expressions.

    Features are centred so that 0 is a typical value, and missing values are imputed with 0.
    ``airports`` are one-hot encoded; an airport added later has no indicator.
    """

    name: str
    kind: type[Model]
    features: Mapping[str, str]
    airports: tuple[str, ...] = ()

    @property
    def predictions(self) -> Table:
        """The table of the model's predictions for the test period."""
        return Table(f"{self.name}_predictions")

    def for_airports(self, airports: DataFrame) -> "ModelSpec":
        """Return a copy of this spec with an indicator for each airport in ``airports``."""
        codes = sorted(
            row.airport for row in airports.select("airport").take(MAX_AIRPORTS + 1)
        )
        if len(codes) > MAX_AIRPORTS:
            raise ValueError(
                f"one model can serve {MAX_AIRPORTS} airports; train one per region"
            )
        return replace(self, airports=tuple(codes))

    def as_saved(self, store: Store) -> "ModelSpec":
        """Return a copy of this spec with the airports that the saved model was trained for."""
        return replace(self, airports=tuple(self._saved(store)["airports"]))

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` vector."""
        features_sql = ", ".join(
            f"coalesce(double({expr}), 0)" for expr in self.features.values()
        )
        indicators = ((col("airport") == code).cast("double") for code in self.airports)
        vector = array_to_vector(
            concat(F.expr(f"array({features_sql})"), array(*indicators))
        )
        return rows.withColumn("features", vector)

    def save(self, model: Model | None, store: Store) -> None:
        """Write the model to a new folder, which becomes current on the store's next commit."""
        if model is not None:
            folder = f"_models/{self.name}-{uuid.uuid4().hex[:12]}"
            model.save(f"{store.location}/{folder}")
            feature_schema = {
                "features": dict(self.features),
                "airports": list(self.airports),
            }
            store.notes[f"{self.name}_model"] = {"folder": folder, **feature_schema}

    def load(self, store: Store) -> Model:
        """Load the most recently saved model from the store."""
        return self.kind.load(f"{store.location}/{self._saved(store)['folder']}")

    def _saved(self, store: Store) -> dict:
        metadata = store.notes.get(f"{self.name}_model")
        if metadata is None:
            raise FileNotFoundError(f"no {self.name} model in {store.location}")
        if list(metadata["features"].values()) != list(self.features.values()):
            raise ValueError(
                f"the saved {self.name} model has other features; train it again"
            )
        return metadata
