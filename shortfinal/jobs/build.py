"""Build the approaches and analytical tables, individually or end to end from raw files."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import double
from shortfinal.jobs.convert import convert_states, convert_weather
from shortfinal.jobs.outputs import (
    ANALYTICAL,
    APPROACHES,
    STATES,
    WEATHER,
    Report,
    airport_fingerprint,
    fingerprint,
    log_report,
)
from shortfinal.operators.approaches import (
    APPROACH_COLUMNS,
    build_marked_pieces,
    number_approaches,
    summarise,
)
from shortfinal.operators.tracks import SESSION, track_points
from shortfinal.operators.weather import summarise_coverage, with_landing_weather
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds
from shortfinal.sources.store import Store


def build_approaches(
    states: DataFrame,
    airports: DataFrame,
    store: Store,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Overwrite the approaches table, writing the full schema even if there are no landings.

    The report includes the landing event count before aggregation and the stored row count. The
    two should be equal.
    """
    pieces = build_marked_pieces(track_points(states, airports, limits), limits)
    approach_pieces = checkpoint(pieces.filter("last_time <= event_time"))
    store.replace(
        APPROACHES,
        number_approaches(summarise(approach_pieces)).select(*APPROACH_COLUMNS),
    )
    store.commit()
    events = approach_pieces.filter(f"touchdown_km <= {double(limits.landing_km)}")
    return log_report(
        "build_approaches",
        landing_events=events.select(*SESSION).distinct().count(),
        approaches=store.read(APPROACHES).count(),
    )


def build_analytical(approaches: DataFrame, weather: DataFrame, store: Store) -> Report:
    """Overwrite the analytical table with every approach joined to its landing-hour weather."""
    store.replace(ANALYTICAL, with_landing_weather(approaches, weather))
    store.commit()
    counts_by_airport = dict(sorted(weather.groupBy("airport").count().collect()))
    return log_report(
        "build_analytical",
        **summarise_coverage(store.read(ANALYTICAL)).first().asDict(),
        weather_rows=sum(counts_by_airport.values()),
        weather_rows_by_airport=counts_by_airport,
    )


def build_from_raw(
    state_documents: DataFrame,
    weather_documents: DataFrame,
    airports: DataFrame,
    store: Store,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> Report:
    """Run all four stages from raw files to the analytical table.

    Completed stages are recorded in the store's metadata. Retrying an interrupted run skips those
    stages, provided the file names, airports and thresholds are unchanged. After a successful run,
    the next one starts from the first stage.
    """
    stages: dict[str, Callable[[], Report]] = {
        "states": lambda: convert_states(state_documents, store),
        "weather": lambda: convert_weather(weather_documents, store),
        "approaches": lambda: build_approaches(
            store.read(STATES), airports, store, limits
        ),
        "analytical": lambda: build_analytical(
            store.read(APPROACHES), store.read(WEATHER), store
        ),
    }
    fingerprints = [
        fingerprint(state_documents, "file_name"),
        fingerprint(weather_documents, "file_name"),
        airport_fingerprint(airports),
        repr(limits),
    ]
    unfinished_run = store.notes.get("unfinished_run") or {}
    completed = (
        dict(unfinished_run["stages"])
        if unfinished_run.get("inputs") == fingerprints
        else {}
    )
    for name, run_stage in stages.items():
        if name not in completed:
            # Set this first so the stage's own commit clears stale progress from a different run.
            store.notes["unfinished_run"] = {
                "inputs": fingerprints,
                "stages": dict(completed),
            }
            completed[name] = run_stage()
            is_last = len(completed) == len(stages)
            store.commit(
                unfinished_run=(
                    None if is_last else {"inputs": fingerprints, "stages": completed}
                )
            )
    return completed
