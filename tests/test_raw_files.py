"""Tests for reading, converting and archiving directories of raw JSON files."""

import json

import pytest

from shortfinal import schemas
from shortfinal.analytics.file_quality import audit_files
from shortfinal.jobs import capture
from shortfinal.jobs.outputs import WEATHER
from shortfinal.operators.fields import unpivot_fields
from shortfinal.operators.snapshots import parse_polls, parse_weather
from shortfinal.plans import steps
from shortfinal.settings import BoundingBox
from shortfinal.sources.documents import read_documents
from tests.builders import (
    INSIDE_40_KM,
    T0,
    make_df,
    poll_body,
    make_state,
    states,
    values,
    write_folder,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def poll_files(spark, tmp_path):
    # The truncated and empty files are intentionally malformed.
    valid_body = poll_body(
        make_state(0, "A"), make_state(0, "G", spi=True, sensors=[4], geo_altitude=12)
    )
    bodies = {
        "states_20240101_100004_a.json": valid_body,
        "states_20240101_100009 b+c%.json": valid_body,
        "states_20240101_100034_a.json": poll_body(
            make_state(30, "A", geo_altitude=0.5, source=2)
        ),
        "states_20240101_100104_a.json": valid_body[:-3],
        "states_20240101_100134 a.json": "",
        "notes.txt": "not a poll",
    }
    input_dir = write_folder(tmp_path / "polls", bodies)
    write_folder(tmp_path / "polls" / "older", {"nested.json": valid_body})
    return read_documents(spark, input_dir)


def test_audit_reports_status_of_each_top_level_json_file(poll_files):
    assert values(audit_files(poll_files), "file_name", "status", "lag_seconds") == [
        ("states_20240101_100004_a.json", "sound", 4),
        ("states_20240101_100009 b+c%.json", "repeated", 9),
        ("states_20240101_100034_a.json", "sound", 4),
        ("states_20240101_100104_a.json", "unreadable", None),
        ("states_20240101_100134 a.json", "unreadable", None),
    ]


def test_document_truncated_at_any_offset_is_unreadable(spark):
    poll = poll_body(
        make_state(0, "A", velocity=-1.5e-7), make_state(0, "?", callsign='"}]}')
    )
    weather = json.dumps(
        {"2024-01-01T10:00": {"LIS": {"pressao": 1010.5}, "OPO": None}, "": {}}
    )
    for parse, body in ((parse_polls, poll), (parse_weather, weather)):
        prefixes_df = make_df(
            spark, [{"length": n, "body": body[:n]} for n in range(len(body) + 1)]
        )
        assert values(parse(prefixes_df).filter("readable"), "length") == [(len(body),)]


def test_parser_rejects_malformed_json_and_nulls_mistyped_fields(spark):
    # The variants of this valid body are intentionally malformed.
    valid_body = '{"timestamp": 1, "states": [{"velocity": 7}]}'
    suffixes = [
        ', "x": 1',
        ', "x": {}',
        ', "document": ' + valid_body,
        "}}",
        '}, "x": {"y": null',
    ]
    malformed_bodies = [valid_body + suffix for suffix in suffixes] + [
        valid_body.replace("7", token) for token in ("NaN", "tru")
    ]
    mistyped_body = (
        '{"aircraft_count":"2","timestamp":1,"states":[{"latitude":[1],"velocity":7}]}'
    )
    polls_df = parse_polls(
        make_df(spark, [{"body": body} for body in [*malformed_bodies, mistyped_body]])
    )
    columns = ("aircraft_count", "states[0].latitude", "states[0].velocity")
    assert values(polls_df.filter("readable"), *columns) == [(None, None, 7)]


def test_archived_polls_match_source_json(spark, tmp_path, poll_files, open_store):
    archive = tmp_path / "archive"
    metrics = capture.archive_polls(
        poll_files, str(archive), open_store(), layout="files"
    )
    assert metrics == {"unreadable_responses": 2}
    assert len(list(archive.iterdir())) == 3
    for path in archive.iterdir():
        source = tmp_path / "polls" / path.name
        assert json.loads(path.read_text()) == json.loads(source.read_text())


def test_extra_weather_fields_are_added_as_columns(spark, tmp_path, lisbon, open_store):
    hour_10 = "2024-01-01T10:00"
    hour_11 = "2024-01-01T11:00"
    observations = {
        9: {
            hour_10: {
                "pressao": 1010,
                "Gust": 3.5,
                "gust": "calm",
                "airport": True,
                "sky": "7",
            }
        },
        10: {hour_10: {"never_kept": 1}, hour_11: {"sky": 8}},
    }
    bodies = {
        n: {t: {"1210580": fields} for t, fields in by_hour.items()}
        for n, by_hour in observations.items()
    }
    responses = [
        {
            "response_id": response_id,
            "captured_at": T0 * 10**6,
            "body": json.dumps(body),
        }
        for response_id, body in bodies.items()
    ]
    feed_df = make_df(spark, responses, schemas.WEATHER_FEED)
    capture.ingest_weather_feed(
        feed_df, lisbon, str(tmp_path / "archive"), open_store()
    )

    stored_df = open_store().read(WEATHER)
    assert stored_df.columns[10:] == ["gust", "airport_", "gust_", "sky"]
    readings_df = unpivot_fields(stored_df)
    assert readings_df.count() == 2 * 5
    assert values(readings_df.dropna(thresh=4), "field", "reading", "text_reading") == [
        ("Gust", 3.5, None),
        ("gust", None, "calm"),
        ("pressao", 1010, None),
        ("sky", None, "7"),
        ("sky", 8, None),
    ]


@pytest.mark.parametrize("layout", ["lines", "files"])
def test_archived_polls_are_immutable(spark, tmp_path, layout):
    archive = tmp_path / "archive"
    bbox = BoundingBox(38, 39, -10, -9)
    first_batch = [
        make_state(0, "A", callsign='"}\n\\'),
        make_state(0, "G"),
        make_state(30, "A", **INSIDE_40_KM),
    ]
    capture.capture_states(states(spark, first_batch), str(archive), bbox, layout)
    original_files = {
        path: path.read_bytes() for path in archive.rglob("[!_.]*") if path.is_file()
    }

    second_batch = [make_state(0, "?"), make_state(60, "?")]
    capture.capture_states(states(spark, second_batch), str(archive), bbox, layout)
    assert original_files and all(
        path.read_bytes() == content for path, content in original_files.items()
    )
    captured_df = capture.read_captured_states(spark, str(archive), layout)
    assert values(
        captured_df, "label", "state_no", "aircraft_count", "callsign", "on_ground"
    ) == [
        ("20240101_100000", 1, 2, '"}\n\\', False),
        ("20240101_100000", 2, 2, "TST1    ", True),
        ("20240101_100030", 0, 0, None, None),
        ("20240101_100100", 1, 1, "TST1    ", None),
    ]


def test_archived_weather_preserves_nulls_and_empty_hours(
    spark, tmp_path, lisbon, open_store
):
    observations = {
        "b": {"1210580": None, "7": {}},
        "a": {"7": {}},
        "c": {"1210580": {"pressao": -99}},
    }
    responses = [
        {"response_id": response_id, "captured_at": T0 * 10**6, "body": body}
        for response_id, body in enumerate(
            [json.dumps(observations), "<html>Made-up error page</html>"]
        )
    ]
    feed_df = make_df(spark, responses, schemas.WEATHER_FEED)
    archive = tmp_path / "archive"
    capture.capture_weather(feed_df, lisbon, str(archive), open_store(), "files")

    (path,) = archive.iterdir()
    assert path.name == "weather_20240101_100000_0.json"
    reading = dict.fromkeys(schemas.RAW_OBSERVATION.names) | {"pressao": -99}
    assert json.loads(path.read_text()) == {
        "a": {},
        "b": {"LIS": None},
        "c": {"LIS": reading},
    }
    assert values(open_store().read(capture.REJECTED_RESPONSES), "response_id") == [
        (1,)
    ]


def test_archive_round_trip_preserves_documents(spark, rough_dir):
    packed_df = steps.pack_weather_snapshots(spark, rough_dir)
    assert_same_rows(steps.write_json_snapshots(spark, rough_dir), packed_df)
