"""Generate test datasets that mix edge-case rows into the regular tables.

All added data, including the malformed documents, is synthetic.
"""

import json
import random
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from shortfinal import schemas
from tests.builders import (
    INSIDE_10_KM,
    INSIDE_40_KM,
    NEAR_AIRPORT,
    OUTSIDE_10_KM,
    OUTSIDE_40_KM,
    poll_body,
)
from tests.comparison import TABLES

_CALLSIGNS = ["ODD1    ", "ODD1", "\tODD1\n", " ODD1　", "odd1", "", "  ", None, "Ç#?"]
_ADDRESSES = ["0dd001", "0DD001", "0dd002", "000000", "", None]
_TIME_STEPS_SECONDS = [
    0,
    0,
    0,
    1,
    30,
    30,
    30,
    60,
    120,
    300,
    301,
    600,
    900,
    901,
    3600,
    3601,
]
_BAD_POSITIONS = [(None, -9.1), (38.8, None), (0.0, 0.0), (91.0, -9.1), (38.8, -190.0)]
_BAD_TIME_KEYS = ["", "n/a", "2025-02-30T10:00", "2025-03-29T24:00", "2025-3-29T10:00"]
_BAD_TIME_KEYS += ["2025-03-29T10:00:00", "2025-03-29T10:00\n", "2025-03-29 10:00"]
_MALFORMED_DOCUMENTS = [
    "",
    " ",
    "null",
    "[]",
    "<html>Busy</html>",
    '{"a": {',
    "{} {}",
    "{}}",
]
_MALFORMED_POLLS = [
    '{"timestamp": 1743250000, "states": [{"icao24": "0dd001"}',
    '{"timestamp": 1743250000, "states": []} and more',
    '[{"timestamp": 1743250000, "states": []}]',
    '{"timestamp": "1743250000", "states": []}',
    '{"timestamp": 1743250000.5, "states": []}',
    '{"timestamp": null, "states": []}',
    '{"timestamp": 1743250000, "states": null}',
    '{"timestamp": 1743250000}',
]
_EDGE_CASE_POLLS = [
    '{"timestamp": 1743250000, "states": []}',
    '{"states": [], "aircraft_count": 0, "timestamp": 1743250000}\n',
    '{"states": [], "aircraft_count": 0, "timestamp": 1743250000}\n',
    '{"timestamp": 1743250030, "aircraft_count": 3, "states": [{}, {"sensors": [1], "spi": null}]}',
]


def write_edge_case_folder(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy every table from ``source_dir`` to ``target_dir`` with edge-case rows mixed in."""
    rng = random.Random(seed)
    tables = {name: pq.read_table(source_dir / f"{name}.parquet") for name in TABLES}
    archive = tables["aircraft_states"]
    start = pc.min(archive["snapshot_time"]).as_py() // 3600 * 3600
    states = _make_erratic_tracks(rng, start) + _make_coordinate_boundary_tracks(
        rng, start
    )
    rng.shuffle(states)
    late_rows = states[:150]
    archived_rows = states[150:]
    archived_rows.sort(
        key=lambda row: row["snapshot_time"] + rng.choice([0] * 9 + [20000])
    )
    first_seq, last_seq = (
        bound.as_py() for bound in pc.min_max(archive["row_seq"]).values()
    )
    used_seqs = set(archive["row_seq"].to_pylist())
    unused_seqs = sorted(
        set(rng.sample(range(first_seq, last_seq), len(archived_rows))) - used_seqs
    )

    airports = ["LIS", "XNA", "XNE", "lis", "LIS "]
    stations = [*tables["stations"]["station_id"].to_pylist()[:6], "unlisted"]
    snapshots = [_make_weather_document(rng, start, airports) for _ in range(4)]
    responses = [_make_weather_document(rng, start, stations) for _ in range(3)]
    extra_rows = {
        "aircraft_states": [
            {"row_seq": seq, **row} for seq, row in zip(unused_seqs, archived_rows)
        ],
        "state_snapshots": _make_documents(
            "states",
            start,
            [
                *map(poll_body, late_rows),
                *_EDGE_CASE_POLLS,
                *_MALFORMED_POLLS,
                *_MALFORMED_DOCUMENTS,
            ],
        ),
        "weather_snapshots": _make_documents(
            "weather", start, [*map(json.dumps, snapshots), *_MALFORMED_DOCUMENTS]
        ),
        "weather_feed": _make_documents(
            "", start, [*map(json.dumps, responses), "{}", *_MALFORMED_DOCUMENTS]
        ),
        "weather_observations": _make_observations(rng, start, airports),
    }
    for name, table in tables.items():
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows.get(name, []), table.schema)]
        )
        permutation = rng.sample(range(len(combined)), len(combined))
        pq.write_table(combined.take(permutation), target_dir / f"{name}.parquet")


def write_empty_folder(source_dir: Path, target_dir: Path) -> None:
    """Copy the airports and stations tables and write all other tables with no rows."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        output_table = table if name in ("airports", "stations") else table.slice(0, 0)
        pq.write_table(output_table, target_dir / f"{name}.parquet")


def _make_erratic_tracks(rng: random.Random, start: int) -> list[dict]:
    """Generate tracks with duplicate timestamps, noisy flags and near-threshold gaps and distances."""
    rows = []
    for track_idx in range(30):
        time = start + rng.randrange(12) * 1800
        address = _ADDRESSES[track_idx % len(_ADDRESSES)]
        ground_probability = rng.choice([0.1, 0.5, 0.9])
        callsigns = (
            rng.sample(_CALLSIGNS, 2) if track_idx < 12 else [f"ODD{track_idx // 2}A"]
        )
        for _ in range(70):
            time += (
                rng.choice(_TIME_STEPS_SECONDS) if rng.random() < 0.9 else -time % 3600
            )
            location = rng.choice(
                [
                    NEAR_AIRPORT,
                    NEAR_AIRPORT,
                    NEAR_AIRPORT,
                    INSIDE_10_KM,
                    OUTSIDE_10_KM,
                    INSIDE_40_KM,
                    INSIDE_40_KM,
                    OUTSIDE_40_KM,
                ]
            )
            position = (
                location["latitude"],
                location["longitude"] + rng.randrange(4) / 1e4,
            )
            latitude, longitude = (
                position if rng.random() < 0.95 else rng.choice(_BAD_POSITIONS)
            )
            readings = {
                "on_ground": rng.random() < ground_probability,
                "baro_altitude": rng.choice(
                    [-20.0, 100.0, 300.0, 400.0, 600.0, 2500.0]
                ),
                "velocity": rng.choice([0.0, 1.0, 65.5, 140.25, 900.0]),
                "vertical_rate": rng.choice([-5.2, -1.5, 0.0, 1.25, 7.0]),
                "true_track": rng.choice([0.0, 90.5, 179.9, 180.0, 270.0, 359.9]),
                "last_contact": time - rng.choice([-5, 0, 0, 60, 61]),
            }
            non_null = {
                name: value for name, value in readings.items() if rng.random() < 0.9
            }
            key_fields = {
                "snapshot_time": time,
                "icao24": address,
                "callsign": rng.choice(callsigns),
            }
            rows.append(
                {**key_fields, "latitude": latitude, "longitude": longitude, **non_null}
            )
    return rows


def _make_coordinate_boundary_tracks(rng: random.Random, start: int) -> list[dict]:
    """Generate airborne and ground states near the North Pole, the antimeridian and (0, 0)."""
    rows = []
    for poll, (latitude, longitude) in enumerate([(89.99, 0), (-16, 180), (0, 0)] * 4):
        jitter = 0.003 if poll % 2 else 0.04
        for aircraft_idx in range(25):
            lon_offset = (
                rng.uniform(-180, 180)
                if latitude > 89
                else rng.uniform(-jitter, jitter)
            )
            rows.append(
                {
                    "snapshot_time": start + 30 * poll,
                    "icao24": f"ed{poll % 3}e{aircraft_idx:02d}",
                    "callsign": f"EDG{aircraft_idx + poll // 6}",
                    "latitude": min(latitude + rng.uniform(-jitter, jitter), 90.0),
                    "longitude": (longitude + lon_offset + 180) % 360 - 180,
                    "on_ground": bool(poll % 2),
                    "baro_altitude": rng.choice(
                        [-100.0, 0.0, 199.0, 200.0, 1100.0, 1250.0]
                    ),
                    "velocity": 0.5,
                }
            )
    return rows


def _make_weather_document(
    rng: random.Random, start: int, locations: list[str]
) -> dict:
    """Generate a document with unordered, off-hour and invalid time keys and null or partial data."""

    def make_observation() -> dict | None:
        names = schemas.RAW_OBSERVATION.names
        partial = {
            name: rng.choice([None, -99, 0, 1, 9, 15, 30])
            for name in rng.sample(names, 7)
        }
        return rng.choice(
            [None, {}, dict.fromkeys(names, -99), partial, partial, partial]
        )

    times = (start + 1800 * half_hour for half_hour in rng.sample(range(-70, 110), 60))
    keys = [
        datetime.fromtimestamp(time, UTC).strftime("%Y-%m-%dT%H:%M") for time in times
    ]
    return {
        key: {
            location: make_observation()
            for location in rng.sample(locations, rng.randrange(len(locations)))
        }
        for key in keys + _BAD_TIME_KEYS
    }


def _make_observations(
    rng: random.Random, start: int, airports: list[str]
) -> list[dict]:
    rows = [
        {
            "file_name": f"weather_{year}0101_000000_odd.json",
            "time_key": time_key,
            "airport": airport,
            "observation": observation
            and {k.lower(): v for k, v in observation.items()},
        }
        for year in (2023, 2024, 2026)
        for time_key, by_airport in _make_weather_document(rng, start, airports).items()
        for airport, observation in by_airport.items()
    ]
    return rows + rng.sample(rows, 40)


def _make_documents(prefix: str, start: int, bodies: list[str]) -> list[dict]:
    """Build rows for any of the three document tables, with two consecutive rows per capture time."""
    return [
        {
            "file_name": f"{prefix}_20250101_000000_odd{idx:03d}.json",
            "response_id": -idx,
            "captured_at": datetime.fromtimestamp(start + idx // 2 * 100.25, UTC),
            "body": body,
        }
        for idx, body in enumerate(bodies)
    ]
