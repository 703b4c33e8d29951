"""Publish tables as plain Parquet directories at fixed paths for downstream tools."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import NumericType, StructField, TimestampType

from shortfinal.jobs.outputs import Report, log_report
from shortfinal.operators.approaches import build_approach_table
from shortfinal.operators.tracks import track_points
from shortfinal.operators.weather import WEATHER_KEY, with_landing_weather
from shortfinal.settings import DEFAULT_THRESHOLDS, LISBON, Airport, Thresholds
from shortfinal.sources.folders import Folder
from shortfinal.sources.tables import create_airports_df


def publish(df: DataFrame, location: str, name: str) -> Report:
    """Publish ``df`` as plain Parquet at ``<location>/<name>``.

    Data is written to a staging directory and moved into place once complete, so ``df`` may read
    from the previous version. That version is kept under ``_earlier`` for a retention job to remove.
    """
    folder = Folder(df.sparkSession, location)
    version = f"{name}-{uuid.uuid4().hex}"
    df.write.parquet(f"{folder.location}/_draft-{version}")
    if folder.exists(name):
        folder.move(name, f"_earlier/{version}")
    folder.move(f"_draft-{version}", name)
    path = f"{folder.location}/{name}"
    return log_report(
        "publish", path=path, rows=df.sparkSession.read.parquet(path).count()
    )


def publish_processed(
    states: DataFrame,
    weather: DataFrame,
    location: str,
    airport: Airport = LISBON,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Publish states, hourly weather, and one airport's approaches with and without weather."""
    spark = states.sparkSession
    code = airport.code.lower()
    reports = {}

    def publish_and_read(name: str, df: DataFrame) -> DataFrame:
        reports[name] = publish(df, location, name)
        return spark.read.parquet(reports[name]["path"])

    states = publish_and_read("aircraft_states", states)
    weather = publish_and_read("weather", weather.orderBy(*WEATHER_KEY))
    points = track_points(states, create_airports_df(spark, airport), limits)
    approaches = publish_and_read(
        f"approaches_{code}", build_approach_table(points, limits)
    )
    publish_and_read(
        f"approaches_weather_{code}", with_landing_weather(approaches, weather)
    )
    return reports


def profile_published(spark: SparkSession, path: str) -> DataFrame:
    """Profile a published table in one scan, returning each column's position, null count and range."""
    df = spark.read.parquet(path)

    def profile_column(position: int, field: StructField):
        column = df[f"`{field.name}`"]
        range_column = lit(None)
        if isinstance(field.dataType, NumericType | TimestampType):
            range_column = column
        return struct(
            lit(path.rpartition("/")[2]).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(position).cast("long").alias("column_no"),
            count("*").alias("total_rows"),
            (count("*") - count(column)).alias("null_rows"),
            F.min(range_column.cast("double")).alias("smallest"),
            F.max(range_column.cast("double")).alias("largest"),
        )

    summaries = array(
        *(
            profile_column(position, field)
            for position, field in enumerate(df.schema, 1)
        )
    )
    return df.agg(summaries.alias("summaries")).select(inline("summaries"))
