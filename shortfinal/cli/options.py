"""Shared CLI options and their conversion to job inputs."""

import argparse
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shortfinal.cluster import start_session
from shortfinal.models.scoring import APPROACH_MODELS
from shortfinal.operators.tracks import with_arrival_order, track_points
from shortfinal.operators.weather import hourly_weather
from shortfinal.plans.catalog import QUERIES
from shortfinal.settings import (
    DEFAULT_THRESHOLDS,
    LISBON,
    MAIN_AIRPORTS,
    NATIONAL_BOX,
    RING_RADII_KM,
    Airport,
    BoundingBox,
    Thresholds,
)
from shortfinal.sources.documents import LAYOUTS, read_documents
from shortfinal.sources.store import Store
from shortfinal.sources.tables import create_airports_df, nan_to_null, read_table
from shortfinal.streaming.batches import read_parquet_stream


def airport(text: str) -> Airport:
    """Parse ``CODE,LATITUDE,LONGITUDE``."""
    code, latitude, longitude = text.split(",")
    return Airport(code, float(latitude), float(longitude))


def box(text: str) -> BoundingBox:
    """Parse ``SOUTH,NORTH,WEST,EAST``."""
    south, north, west, east = map(float, text.split(","))
    return BoundingBox(south, north, west, east)


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``."""
    key, value = text.split("=", 1)
    return key, value


def _location_option(help_text: str, required: bool = True) -> dict:
    return {"metavar": "LOCATION", "required": required, "help": help_text}


def _numeric_option(default: float, help_text: str) -> dict:
    return {
        "type": type(default),
        "default": default,
        "help": f"{help_text} (default {default})",
    }


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


OPTIONS: dict[str, dict] = {
    "--states": _location_option("table of aircraft states"),
    "--approaches": _location_option("table of approaches"),
    "--weather": _location_option(
        "table of hourly weather, or an archive of observations"
    ),
    "--responses": _location_option("table of raw responses of the weather service"),
    "--state-files": _location_option("raw poll documents"),
    "--weather-files": _location_option("raw weather documents"),
    "--state-inbox": _location_option("folder in which Parquet files of states arrive"),
    "--weather-inbox": _location_option(
        "folder in which Parquet files of observations arrive"
    ),
    "--document-inbox": _location_option(
        "folder in which Parquet files of poll documents arrive"
    ),
    "--archive": _location_option("folder of the JSON archive"),
    "--models": _location_option("output folder of a training run"),
    "--data": _location_option("folder that holds the input tables as NAME.parquet"),
    "--output": _location_option("folder for the job's tables"),
    "--start-from": _location_option(
        "older rows that the stored table builds on", required=False
    ),
    "--publish-to": _location_option(
        "folder in which to put the result as plain Parquet", required=False
    ),
    "--save-to": _location_option(
        "folder in which to store the result", required=False
    ),
    "--airports": _location_option(
        "table of airports to use instead of the default", required=False
    ),
    "--airport": {
        "type": airport,
        "default": LISBON,
        "metavar": "CODE,LAT,LON",
        "help": "a single airport (default Lisbon)",
    },
    "--box": {
        "type": box,
        "default": NATIONAL_BOX,
        "metavar": "S,N,W,E",
        "help": "bounding box in degrees (default mainland Portugal)",
    },
    "--radii-km": {
        "type": int,
        "nargs": "+",
        "default": RING_RADII_KM,
        "help": "ring radii",
    },
    "--layout": {
        "choices": LAYOUTS,
        "default": "files",
        "help": "how the documents are kept",
    },
    "--archive-layout": {
        "choices": ("lines", "files"),
        "default": "lines",
        "help": "JSON Lines by day, or one file per document",
    },
    "--approach-km": _numeric_option(
        DEFAULT_THRESHOLDS.approach_km, "radius of an airport's tracks"
    ),
    "--landing-km": _numeric_option(
        DEFAULT_THRESHOLDS.landing_km, "radius in which landings count"
    ),
    "--gap-seconds": _numeric_option(
        DEFAULT_THRESHOLDS.gap_seconds, "longest silence within a session"
    ),
    "--slice-seconds": _numeric_option(
        DEFAULT_THRESHOLDS.max_slice_seconds, "most of one track per task"
    ),
    "--slice-rows": _numeric_option(
        DEFAULT_THRESHOLDS.max_slice_rows, "most states of one address per task"
    ),
    "--training-share": _numeric_option(
        0.75, "share of the states' period to train on"
    ),
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "UTC date as YYYY-MM-DD",
    },
    "--strict": _flag_option("stop at unreadable input instead of setting it aside"),
    "--further-fields": _flag_option("also keep fields beyond the declared ones"),
    "--files-per-batch": {"type": int, "help": "most files in one micro-batch"},
    "--every-seconds": {
        "type": int,
        "help": "keep running, instead of ending when caught up",
    },
    "--conf": {
        "type": setting,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting that overrides the library's own",
    },
    "model": {"choices": tuple(APPROACH_MODELS), "help": "which model"},
    "query": {
        "choices": tuple(QUERIES),
        "metavar": "QUERY",
        "help": "see list-queries",
    },
}

AIRPORT_OPTIONS = ("--airports", "--airport")
LIMIT_OPTIONS = (
    "--approach-km",
    "--landing-km",
    "--gap-seconds",
    "--slice-seconds",
    "--slice-rows",
)
OUTPUT_OPTIONS = ("--output", "--publish-to")
TRIGGER_OPTIONS = ("--files-per-batch", "--every-seconds")


class Arguments:
    """Parsed options exposed as DataFrames and settings. ``given`` holds the argparse namespace."""

    def __init__(self, parsed_args: argparse.Namespace) -> None:
        self.given = parsed_args

    @cached_property
    def spark(self) -> SparkSession:
        """The active session or a new one, created lazily so it only starts when needed."""
        app_name = f"shortfinal {self.given.command}"
        settings = dict(self.given.conf)
        return SparkSession.getActiveSession() or start_session(app_name, settings)

    def table(self, location: str | None) -> DataFrame | None:
        """Read the table at ``location``, if given, converting NaN to null."""
        return (
            None if location is None else nan_to_null(read_table(self.spark, location))
        )

    def hourly(self, location: str | None) -> DataFrame | None:
        """Read an hourly weather table or observation archive as one row per airport and hour."""
        df = self.table(location)
        if df is None:
            return None
        if "observation" in df.columns:
            return hourly_weather(df)
        return df.toDF(*(name.lower() for name in df.columns))

    def arriving(self, input_dir: str, schema: StructType) -> DataFrame:
        """Read a directory of Parquet files as a stream."""
        return read_parquet_stream(
            self.spark, input_dir, schema, self.given.files_per_batch
        )

    @property
    def states(self) -> DataFrame:
        return self.table(self.given.states)

    @property
    def sequenced_states(self) -> DataFrame:
        return with_arrival_order(self.states)

    @property
    def weather(self) -> DataFrame:
        return self.hourly(self.given.weather)

    @property
    def state_files(self) -> DataFrame:
        return read_documents(self.spark, self.given.state_files, self.given.layout)

    @property
    def weather_files(self) -> DataFrame:
        return read_documents(self.spark, self.given.weather_files, self.given.layout)

    @property
    def airports(self) -> DataFrame:
        if self.given.airports:
            return read_table(self.spark, self.given.airports)
        selected_airports = (
            [self.given.airport] if "airport" in self.given else MAIN_AIRPORTS
        )
        return create_airports_df(self.spark, *selected_airports)

    @property
    def limits(self) -> Thresholds:
        opts = self.given
        slice_limits = (opts.slice_seconds, opts.slice_rows)
        return Thresholds(
            opts.approach_km, opts.landing_km, opts.gap_seconds, *slice_limits
        )

    @property
    def track_points(self) -> DataFrame:
        return track_points(self.states, self.airports, self.limits)

    @property
    def store(self) -> Store:
        return Store(self.spark, self.given.output)
