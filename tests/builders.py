"""Test data builders. All ICAO addresses, callsigns and measurements are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shortfinal import schemas
from shortfinal.sources.store import Store

# 2024-01-01 10:00 UTC.
T0 = 1704103200

# Positions named by distance from Lisbon airport. A spherical Earth model would put INSIDE_10_KM,
# INSIDE_40_KM and OUTSIDE_40_KM on the wrong side of their thresholds.
NEAR_AIRPORT = {"latitude": 38.7842, "longitude": -9.1342}
INSIDE_10_KM = {"latitude": 38.8642, "longitude": -9.1342}
OUTSIDE_10_KM = {"latitude": 38.8644, "longitude": -9.1342}
INSIDE_40_KM = {"latitude": 39.1342, "longitude": -9.1342}
OUTSIDE_40_KM = {"latitude": 38.7742, "longitude": -8.6735}

_ON_GROUND_BY_FLAG = {"A": False, "G": True, "?": None}


def make_df(
    spark: SparkSession, rows: list[dict], schema: StructType | None = None
) -> DataFrame:
    """Build a DataFrame from dictionaries. Missing keys become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, schema and to_arrow_schema(schema))
    )


def make_state(seconds: int, flag: str, **overrides) -> dict:
    """Build a state near Lisbon at ``T0 + seconds``. Flags: A airborne, G on ground, ? unknown."""
    defaults = {"icao24": "a00001", "callsign": "TST1    ", **NEAR_AIRPORT}
    return {
        "snapshot_time": T0 + seconds,
        "on_ground": _ON_GROUND_BY_FLAG[flag],
        **defaults,
        **overrides,
    }


def make_track(flags: str, start: int = 0, **overrides) -> list[dict]:
    """Build one state per flag at one-minute intervals."""
    return [
        make_state(start + 60 * index, flag, **overrides)
        for index, flag in enumerate(flags)
    ]


def states(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build an aircraft states DataFrame with ``row_seq`` assigned in list order."""
    numbered_rows = [{"row_seq": index, **row} for index, row in enumerate(rows)]
    return make_df(spark, numbered_rows, schemas.AIRCRAFT_STATES)


def poll_body(*rows: dict) -> str:
    """Serialize states that share a snapshot time as the JSON body of a poll file."""
    entries = [{k: v for k, v in row.items() if k != "snapshot_time"} for row in rows]
    document = {"timestamp": rows[0]["snapshot_time"], "aircraft_count": len(rows)}
    return json.dumps({**document, "states": entries}, indent=4)


def write_folder(folder: Path, files: dict[str, str | dict]) -> str:
    """Write the files to ``folder``, dictionaries as indented JSON, and return the folder path."""
    folder.mkdir(exist_ok=True)
    for name, body in files.items():
        (folder / name).write_text(
            body if isinstance(body, str) else json.dumps(body, indent=4)
        )
    return str(folder)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or expressions as tuples, sorted with nulls first."""
    collected = [tuple(row) for row in rows.selectExpr(*columns).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def stopped_at_commit(number: int = 1, after: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the ``number``-th commit and assert the block raises."""
    original_commit = Store.commit
    call_numbers = iter(range(1, number + 1))

    def mock_commit(store: Store, **notes) -> None:
        should_fail = next(call_numbers) == number
        if after or not should_fail:
            original_commit(store, **notes)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(Store, "commit", mock_commit), pytest.raises(
        Exception, match="on purpose"
    ):
        yield
