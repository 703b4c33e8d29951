"""Intermediate DataFrames shared by many queries."""

from pyspark.sql import DataFrame

from shortfinal.cluster import new_scratch_path
from shortfinal.functions.expressions import with_expr_columns
from shortfinal.operators.approaches import (
    NATURAL_KEY,
    approach_points,
    detect_approaches,
    number_approaches,
)
from shortfinal.operators.tracks import sessionize, track_points
from shortfinal.operators.weather import hourly_weather, with_landing_weather
from shortfinal.settings import LISBON
from shortfinal.sources.store import Store, Table
from shortfinal.sources.tables import DataFolder, create_airports_df


class Inputs(DataFolder):
    """Input tables and the landing pipeline stages derived from them with default thresholds.

    Nothing is cached between accesses, and stages that assign IDs trigger Spark jobs eagerly.
    """

    def scratch(self, purpose: str) -> str:
        """Return a new scratch path for this query's output."""
        return new_scratch_path(self.spark, purpose)

    def new_store(self, purpose: str) -> Store:
        """Create an empty table store for this query's output."""
        return Store(self.spark, self.scratch(purpose))

    def written_once(self, table: Table, df: DataFrame) -> DataFrame:
        """Write ``df`` to a new path as plain Parquet, partitioned like ``table``; read it back."""
        path = self.scratch(table.name)
        rebalanced = with_expr_columns(df, part=table.partition_by).hint(
            "rebalance", "part"
        )
        rebalanced.write.partitionBy("part").parquet(path)
        return self.spark.read.schema(rebalanced.schema).parquet(path).drop("part")

    @property
    def lisbon(self) -> DataFrame:
        """The default airport as a single-row DataFrame."""
        return create_airports_df(self.spark, LISBON)

    @property
    def weather(self) -> DataFrame:
        """Weather deduplicated to one reading per airport and hour."""
        return hourly_weather(self.observations)

    @property
    def track_points(self) -> DataFrame:
        """The trackable states near each airport."""
        return track_points(self.states, self.airports)

    @property
    def sessions(self) -> DataFrame:
        """The sessionized track points."""
        return sessionize(self.track_points)

    @property
    def approaches(self) -> DataFrame:
        """The approaches at all airports, without ``approach_id``."""
        return detect_approaches(self.track_points)

    def numbered(self, *columns: str) -> DataFrame:
        """Select the approaches' natural key and the given columns, and add ``approach_id``."""
        return number_approaches(self.approaches.selectExpr(*NATURAL_KEY, *columns))

    @property
    def analytical(self) -> DataFrame:
        """The approaches joined to their landing-hour weather, without ``approach_id``."""
        return with_landing_weather(self.approaches, self.weather)

    @property
    def approach_points(self) -> DataFrame:
        """The trajectory points of every approach."""
        return approach_points(self.track_points)
