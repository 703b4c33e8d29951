"""Readers for the input tables."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import DoubleType, StructType

from shortfinal import schemas
from shortfinal.functions.expressions import with_expr_columns
from shortfinal.settings import Airport
from shortfinal.sources.folders import Folder
from shortfinal.sources.store import Store, Table


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or folder, or a ``Store`` table at ``<output>/<table name>``."""
    parent, name = Folder(spark, location).split()
    if parent is not None:
        store = Store(spark, parent)
        if store.has(Table(name)):
            return store.read(Table(name))
    return spark.read.parquet(location)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since some writers use NaN for missing values."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return with_expr_columns(
        df, **{name: f"nanvl(`{name}`, NULL)" for name in double_columns}
    )


def create_airports_df(spark: SparkSession, *airports: Airport) -> DataFrame:
    """Create a DataFrame with one row per airport."""
    structs = (
        struct(*map(lit, astuple(airport))).cast(schemas.AIRPORTS)
        for airport in airports
    )
    return spark.range(1, numPartitions=1).select(inline(array(*structs)))


class DataFolder:
    """A folder that holds the input tables as ``<name>.parquet``, read with explicit schemas."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}.parquet")

    @property
    def states(self) -> DataFrame:
        """Archived aircraft states, with one row per aircraft per poll."""
        return self._read("aircraft_states", schemas.AIRCRAFT_STATES)

    @property
    def state_documents(self) -> DataFrame:
        """Raw poll files that have not been archived yet."""
        return self._read("state_snapshots", schemas.DOCUMENTS)

    @property
    def weather_feed(self) -> DataFrame:
        """Raw weather service responses for all stations."""
        return self._read("weather_feed", schemas.WEATHER_FEED)

    @property
    def weather_documents(self) -> DataFrame:
        """Raw weather files that have not been archived yet."""
        return self._read("weather_snapshots", schemas.DOCUMENTS)

    @property
    def observations(self) -> DataFrame:
        """Archived weather observations, with one row per file, time key and airport."""
        return self._read("weather_observations", schemas.WEATHER_OBSERVATIONS)

    @property
    def airports(self) -> DataFrame:
        """Airport codes, positions and weather stations."""
        return self._read("airports", schemas.AIRPORTS)

    @property
    def stations(self) -> DataFrame:
        """Positions of the weather stations."""
        return self._read("stations", schemas.STATIONS)

    @property
    def runways(self) -> DataFrame:
        """One row per usable runway direction, with its heading and elevation."""
        return self._read("runways", schemas.RUNWAYS)
