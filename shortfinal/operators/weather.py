"""Deduplicate overlapping weather polls by airport and hour, and join them to approaches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shortfinal.functions.expressions import with_expr_columns, alias_exprs, over
from shortfinal.functions.measures import HAS_READING, HAS_WEATHER, null_if_sentinel
from shortfinal.functions.times import HOUR, floor_to, parse_time_key, utc_hour
from shortfinal.schemas import MEASURES

WEATHER_KEY = ("airport", "weather_time")
WEATHER_COLUMNS = ("weather_time", "airport", *MEASURES)


def with_weather_time(observations: DataFrame) -> DataFrame:
    """Add ``weather_time`` by parsing ``time_key`` as UTC; invalid timestamps become null."""
    return with_expr_columns(observations, weather_time=parse_time_key("time_key"))


def present(observations: DataFrame) -> DataFrame:
    """Drop null observations. A non-null observation is kept even if all its measures are null."""
    return observations.filter("observation IS NOT NULL")


def filter_valid_observations(observations: DataFrame) -> DataFrame:
    """Return the non-null observations that have a valid ``weather_time``."""
    return with_weather_time(present(observations)).filter("weather_time IS NOT NULL")


def deduplicate_observations(valid_observations: DataFrame) -> DataFrame:
    """Keep the entire ``observation`` with the smallest ``file_name`` per airport and time."""
    return valid_observations.groupBy(*WEATHER_KEY).agg(
        *alias_exprs(
            file_name="min(file_name)", observation="min_by(observation, file_name)"
        )
    )


def expand_measures(observations: DataFrame) -> DataFrame:
    """Flatten timestamped observations into one column per measure."""
    return observations.selectExpr("weather_time", "airport", "observation.*")


def hourly_weather(observations: DataFrame) -> DataFrame:
    """Return the first non-null reading per airport and time, keeping null and sentinel values."""
    return expand_measures(
        deduplicate_observations(filter_valid_observations(observations))
    )


def filter_weather_by_airport(weather: DataFrame, airport: str) -> DataFrame:
    """Filter weather to one airport and drop the ``airport`` column."""
    return weather.filter(col("airport") == airport).drop("airport")


def with_landing_hour(approaches: DataFrame) -> DataFrame:
    """Add ``landing_datetime`` and ``weather_time``, the landing time truncated to the UTC hour."""
    return with_expr_columns(
        approaches,
        landing_datetime="timestamp_seconds(landing_time)",
        weather_time=utc_hour("landing_time"),
    )


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join the weather columns on ``airport`` and ``weather_time``."""
    value_columns = [name for name in weather.columns if name not in WEATHER_KEY]
    return df.join(weather, list(WEATHER_KEY), "left").selectExpr(
        *df.columns, *value_columns
    )


def with_landing_weather(approaches: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each approach to the weather for its landing hour, with no fallback to other hours."""
    return join_weather(with_landing_hour(approaches), weather)


def with_latest_weather(
    df: DataFrame,
    weather: DataFrame,
    epoch_column: str,
    max_age_seconds: int = 3 * HOUR,
) -> DataFrame:
    """As-of join the airport's latest valid reading at or before ``epoch_column`` (in seconds).

    Adds ``weather_time``, ``age_seconds`` and the measures, with sentinel values replaced by null.
    Each reading is valid until the next one, for at most ``max_age_seconds``. It is exploded into
    the few hourly buckets in that interval, so a plain equi-join matches at most one per row.
    """
    readings = weather.filter(HAS_READING).selectExpr(
        "airport AS _airport",
        "weather_time",
        "unix_seconds(weather_time) AS _from",
        *(f"{null_if_sentinel(measure)} AS {measure}" for measure in MEASURES),
    )
    next_reading_time = f"lead(_from) {over(['_airport'], ['_from'])}"
    readings = with_expr_columns(
        readings, _until=f"least({next_reading_time} - 1, _from + {max_age_seconds})"
    )
    hourly_buckets = with_expr_columns(
        readings, _hour=f"explode(sequence({floor_to('_from', HOUR)}, _until, {HOUR}))"
    )
    join_condition = (
        f"airport = _airport AND {floor_to(epoch_column, HOUR)} = _hour "
        f"AND {epoch_column} >= _from AND {epoch_column} <= _until"
    )
    joined = with_expr_columns(
        df.join(hourly_buckets, expr(join_condition), "left"),
        age_seconds=f"{epoch_column} - _from",
    )
    return joined.drop("_airport", "_from", "_until", "_hour")


def coverage_percent(matched: str, total: str) -> str:
    """Return SQL for a percentage rounded half-even to two decimals, null if ``total`` is zero."""
    percent = f"try_divide(CAST(100 * {matched} AS DECIMAL(18)), CAST({total} AS DECIMAL(18)))"
    return f"double(bround({percent}, 2))"


def summarise_coverage(analytical: DataFrame) -> DataFrame:
    """Return a single row counting the approaches with and without any weather measure."""
    matched_count = f"count_if({HAS_WEATHER})"
    return analytical.agg(
        *alias_exprs(
            approaches="count(*)",
            matched=matched_count,
            unmatched=f"count(*) - {matched_count}",
            coverage_percent=coverage_percent(matched_count, "count(*)"),
        )
    )
