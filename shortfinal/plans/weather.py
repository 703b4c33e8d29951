"""Queries for weather data, its quality and the effect of weather on approaches."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import weather_effects, weather_quality
from shortfinal.functions.expressions import with_expr_columns
from shortfinal.functions.measures import HAS_WEATHER
from shortfinal.operators.approaches import (
    APPROACH,
    NATURAL_KEY,
    detect_approaches,
    number_approaches,
)
from shortfinal.operators.weather import with_landing_weather, with_latest_weather
from shortfinal.plans.inputs import Inputs
from shortfinal.schemas import MEASURES


def deduplicate_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the archive's overlapping weather polls to one reading per airport and hour."""
    return with_expr_columns(Inputs(spark, data_dir).weather, has_weather=HAS_WEATHER)


def weather_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's missing, invalid, duplicate and retained observations per airport."""
    return weather_quality.profile_weather_load(Inputs(spark, data_dir).observations)


def find_weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that differ between polls, showing what keep-first deduplication discards."""
    return weather_quality.find_revisions(Inputs(spark, data_dir).observations)


def find_weather_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive hours without a usable reading at each airport."""
    inputs = Inputs(spark, data_dir)
    return weather_quality.find_outages(inputs.weather, inputs.airports)


def fill_weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the weather to a complete hourly grid, interpolating short gaps."""
    return weather_quality.fill_gaps(Inputs(spark, data_dir).weather)


def nearest_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather from the nearest reporting station for each airport and hour."""
    inputs = Inputs(spark, data_dir)
    return weather_quality.get_nearest_station_weather(
        inputs.weather_feed, inputs.airports, inputs.stations
    )


def summarize_weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approaches with weather per airport, and those without it by reason."""
    inputs = Inputs(spark, data_dir)
    return weather_quality.compute_coverage_by_airport(
        inputs.approaches, inputs.weather, inputs.airports
    )


def join_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each approach to the latest usable weather as of landing, with a three-hour lookback."""
    inputs = Inputs(spark, data_dir)
    joined = with_latest_weather(
        inputs.numbered("landing_time"), inputs.weather, "landing_time"
    )
    return joined.select(
        *APPROACH, "landing_time", "weather_time", "age_seconds", *MEASURES
    )


def summarize_approaches_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate approach duration, final speed and descent rate by wind and rain conditions."""
    return weather_effects.compare_conditions(Inputs(spark, data_dir).analytical)


def compute_weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each approach metric with each weather measure, per airport."""
    return weather_effects.compute_correlations(Inputs(spark, data_dir).analytical)


def compute_landing_wind_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the landing hour's headwind and crosswind relative to each approach's final track."""
    inputs = Inputs(spark, data_dir)
    approaches = detect_approaches(inputs.track_points, last_airborne=["true_track"])
    final_tracks = approaches.select(
        *NATURAL_KEY, "landing_time", "last_airborne_true_track"
    )
    analytical = with_landing_weather(number_approaches(final_tracks), inputs.weather)
    return weather_effects.with_wind_components(analytical).select(
        *APPROACH, "final_track", "wind_from", "wind_speed", "headwind", "crosswind"
    )


def summarize_runway_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing direction, direction reversals and tailwind landings per airport and hour."""
    inputs = Inputs(spark, data_dir)
    approaches = detect_approaches(inputs.track_points, last_airborne=["true_track"])
    return weather_effects.summarise_runway_use(
        with_landing_weather(approaches, inputs.weather)
    )
