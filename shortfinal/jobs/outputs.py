"""Table definitions, input fingerprints and run reporting shared by batch and streaming jobs."""

import logging

from pyspark.sql import DataFrame

from shortfinal.functions.times import partition_day
from shortfinal.sources.store import Table

STATES = Table("states", partition_day("snapshot_time"))
WEATHER = Table("weather")
APPROACHES = Table("approaches", partition_day("landing_time"))
ANALYTICAL = Table("approaches_weather", partition_day("landing_time"))

LOADED_FILES = Table("loaded_files")
REJECTED_STATE_FILES = Table("rejected_state_files")
REJECTED_WEATHER = Table("rejected_weather")

Report = dict[str, object]

_log = logging.getLogger("shortfinal")


def fingerprint(df: DataFrame, *columns: str) -> list[int]:
    """Return a row count and checksum to detect input changes between runs. Rows must be unique."""
    return list(
        df.selectExpr("count(*)", f"bit_xor(xxhash64({', '.join(columns)}))").first()
    )


def airport_fingerprint(airports: DataFrame) -> list[int]:
    """Return the fingerprint of the airport codes and positions."""
    return fingerprint(airports, "airport", "latitude", "longitude")


def log_report(job_name: str, /, **metrics: object) -> Report:
    """Log a job's metrics and return them."""
    _log.info("%s: %s", job_name, metrics)
    return metrics
