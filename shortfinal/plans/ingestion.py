"""Queries that capture, convert and load raw snapshots."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.jobs import capture, convert, refresh
from shortfinal.jobs.outputs import STATES, WEATHER
from shortfinal.operators.fields import unpivot_fields
from shortfinal.plans.inputs import Inputs


def capture_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each poll's states inside the national bounding box as JSON, and read them back."""
    data = Inputs(spark, data_dir)
    archive_path = data.scratch("state-archive")
    capture.capture_states(data.states, archive_path)
    return capture.read_captured_states(spark, archive_path)


def capture_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each weather response as JSON keyed by airport, and read the archive back."""
    data = Inputs(spark, data_dir)
    archive_path = data.scratch("weather-archive")
    capture.capture_weather(
        data.weather_feed, data.airports, archive_path, data.new_store("rejects")
    )
    return capture.read_captured_weather(spark, archive_path)


def archive_full_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip raw polls to the national bounding box, archive all fields, and read them back."""
    data = Inputs(spark, data_dir)
    archive_path = data.scratch("poll-archive")
    capture.archive_polls(data.state_documents, archive_path, data.new_store("rejects"))
    return capture.read_archived_polls(spark, archive_path)


def feed_to_weather_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive weather responses, load all their fields into a table, and return it unpivoted."""
    data = Inputs(spark, data_dir)
    archive_path = data.scratch("weather-archive")
    store = data.new_store("weather")
    capture.ingest_weather_feed(data.weather_feed, data.airports, archive_path, store)
    return unpivot_fields(store.read(WEATHER))


def convert_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the states from all readable poll files as one flat table."""
    data = Inputs(spark, data_dir)
    store = data.new_store("states")
    convert.convert_states(data.state_documents, store)
    return store.read(STATES)


def convert_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping weather files and store one reading per airport and hour."""
    data = Inputs(spark, data_dir)
    store = data.new_store("weather")
    convert.convert_weather(data.weather_documents, store)
    return store.read(WEATHER)


def append_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new poll files to the stored archive, and summarise it by day."""
    data = Inputs(spark, data_dir)
    store = data.new_store("archive")
    refresh.append_states(data.state_documents, store, initial=data.states)
    return refresh.archive_by_day(store.read(STATES))


def merge_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new weather files into the weather table, and return each hour's merge outcome."""
    data = Inputs(spark, data_dir)
    store = data.new_store("weather")
    refresh.merge_weather(data.weather_documents, store, initial=data.weather)
    return refresh.weather_with_outcomes(store)
