"""Interrupted, repeated and incremental runs must match a single uninterrupted run."""

from shortfinal.jobs import build
from shortfinal.jobs.outputs import STATES
from shortfinal.operators.snapshots import flatten_states, parse_polls, union_states
from shortfinal.operators.tracks import track_points
from shortfinal.plans.definitions import definition
from shortfinal.sources.documents import read_documents
from tests.builders import (
    states,
    stopped_at_commit,
    make_track,
    values,
)
from tests.comparison import assert_same_rows

_EARLY_FILES_FILTER = "file_name < 'states_20250101_000000_odd070'"


def test_pipeline_restarts_when_input_files_change(rough, open_store):
    shared_inputs = (rough.weather_documents, rough.lisbon)
    with stopped_at_commit(3):
        build.build_from_raw(
            rough.state_documents.filter(_EARLY_FILES_FILTER),
            *shared_inputs,
            open_store()
        )
    with stopped_at_commit(3):
        build.build_from_raw(rough.state_documents, *shared_inputs, open_store())
    assert_same_rows(
        open_store().read(STATES), flatten_states(parse_polls(rough.state_documents))
    )


def _make_three_day_states() -> list[dict]:
    """Build states for three daily landings and two sessions that cross midnight.

    One of those sessions lands before midnight and bounces after it.
    """
    midnight = 14 * 3600
    daily_landings = [row for day in range(3) for row in make_track("AG", day * 86400)]
    bounced_landing = make_track("AGAG", midnight - 120, icao24="b")
    return (
        daily_landings + bounced_landing + make_track("AAG", midnight - 60, icao24="c")
    )
