"""CLI subcommands. Each declares its options and passes them to one job."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from shortfinal import schemas
from shortfinal.analytics import file_quality, trajectories
from shortfinal.analytics.arrivals import count_hourly_arrivals
from shortfinal.cli.options import (
    AIRPORT_OPTIONS,
    LIMIT_OPTIONS,
    OUTPUT_OPTIONS,
    TRIGGER_OPTIONS,
    Arguments,
)
from shortfinal.jobs import build, capture, convert, curate, publish, refresh
from shortfinal.jobs.outputs import ANALYTICAL, APPROACHES, STATES, WEATHER, Report
from shortfinal.models import (
    board,
    disruption,
    forecast,
    ground_flag,
    routes,
    scoring,
    timing,
)
from shortfinal.models.training import cutoff_time
from shortfinal.operators.approaches import approach_points
from shortfinal.plans.catalog import QUERIES
from shortfinal.sources.store import Store, Table
from shortfinal.streaming import analytical, ingest, monitors, sessions
from shortfinal.streaming.batches import run_stream
from shortfinal.streaming.board import arrivals_board

Action = Callable[[Arguments], Report | None]


class Command(NamedTuple):
    """A subcommand's handler and option names."""

    action: Action
    options: tuple[str, ...]


COMMANDS: dict[str, Command] = {}


def command(*options: str) -> Callable[[Action], Action]:
    """Register a function as a subcommand named after it, with its docstring as help text."""

    def register(action: Action) -> Action:
        COMMANDS[action.__name__.replace("_", "-")] = Command(action, options)
        return action

    return register


def _store_result(store: Store, name: str, df: DataFrame) -> Report:
    store.replace(Table(name), df)
    store.commit()
    return {
        "rows": store.read(Table(name)).count(),
        "folders": store.folders(Table(name)),
    }


def _publish_if_requested(args: Arguments, report: Report, *tables: Table) -> Report:
    """Publish tables if ``--publish-to`` is set, adding paths and row counts to the report."""
    store = args.store
    location = args.given.publish_to
    if location is None:
        return report
    published = {
        t.name: publish.publish(store.read(t), location, t.name) for t in tables
    }
    return report | {"published": published}


@command("--states", "--archive", "--box", "--archive-layout")
def capture_states(args: Arguments) -> None:
    """Archive each poll's states inside a bounding box as one JSON document."""
    opts = args.given
    capture.capture_states(
        args.sequenced_states, opts.archive, opts.box, opts.archive_layout
    )


@command(
    "--state-files", "--layout", "--archive", "--box", "--archive-layout", "--output"
)
def archive_polls(args: Arguments) -> Report:
    """Archive raw polls filtered to a bounding box, preserving all source fields."""
    opts = args.given
    return capture.archive_polls(
        args.state_files, opts.archive, args.store, opts.box, opts.archive_layout
    )


@command(
    "--responses",
    "--airports",
    "--archive",
    "--archive-layout",
    "--output",
    "--further-fields",
)
def capture_weather(args: Arguments) -> Report:
    """Archive each weather response, filtered to the airports' stations."""
    opts = args.given
    inputs = (args.table(opts.responses), args.airports, opts.archive, args.store)
    return capture.capture_weather(*inputs, opts.archive_layout, opts.further_fields)


@command("--responses", "--airports", "--archive", *OUTPUT_OPTIONS)
def feed_to_weather(args: Arguments) -> Report:
    """Archive weather responses with all fields and rebuild the weather table from the archive."""
    responses = args.table(args.given.responses)
    report = capture.ingest_weather_feed(
        responses, args.airports, args.given.archive, args.store
    )
    return _publish_if_requested(args, report, WEATHER)


@command("--state-files", "--layout", *OUTPUT_OPTIONS, "--strict", "--further-fields")
def convert_states(args: Arguments) -> Report:
    """Overwrite the state table with the states parsed from raw poll files."""
    flags = (args.given.strict, args.given.further_fields)
    report = convert.convert_states(args.state_files, args.store, *flags)
    return _publish_if_requested(args, report, STATES)


@command("--weather-files", "--layout", *OUTPUT_OPTIONS, "--strict", "--further-fields")
def convert_weather(args: Arguments) -> Report:
    """Overwrite the weather table with one reading per airport and hour from raw files."""
    flags = (args.given.strict, args.given.further_fields)
    report = convert.convert_weather(args.weather_files, args.store, *flags)
    return _publish_if_requested(args, report, WEATHER)


@command("--state-files", "--layout", "--airports", "--radii-km")
def inspect_states(args: Arguments) -> Report:
    """Report the quality of raw poll files and the traffic around each airport."""
    profile = file_quality.profile_files(
        args.state_files, args.airports, args.given.radii_km
    )
    return dict(sorted(profile.collect()))


@command("--states", *OUTPUT_OPTIONS, *AIRPORT_OPTIONS, *LIMIT_OPTIONS)
def build_approaches(args: Arguments) -> Report:
    """Detect landings and overwrite the approaches table."""
    report = build.build_approaches(args.states, args.airports, args.store, args.limits)
    return _publish_if_requested(args, report, APPROACHES)


@command("--approaches", "--weather", *OUTPUT_OPTIONS)
def build_analytical(args: Arguments) -> Report:
    """Join approaches to the weather of their landing hour and overwrite the analytical table."""
    report = build.build_analytical(
        args.table(args.given.approaches), args.weather, args.store
    )
    return _publish_if_requested(args, report, ANALYTICAL)


@command(
    "--state-files",
    "--weather-files",
    "--layout",
    *OUTPUT_OPTIONS,
    *AIRPORT_OPTIONS,
    *LIMIT_OPTIONS,
)
def build_from_raw(args: Arguments) -> Report:
    """Run all stages from raw files to the analytical table, resuming an interrupted run."""
    documents = (args.state_files, args.weather_files)
    report = build.build_from_raw(*documents, args.airports, args.store, args.limits)
    return _publish_if_requested(args, report, STATES, WEATHER, APPROACHES, ANALYTICAL)


@command("--states", "--weather", "--output", "--airport", *LIMIT_OPTIONS)
def publish_tables(args: Arguments) -> Report:
    """Publish states, weather and one airport's approaches as plain Parquet directories."""
    opts = args.given
    inputs = (args.states, args.weather)
    return publish.publish_processed(*inputs, opts.output, opts.airport, args.limits)


@command("--states", *OUTPUT_OPTIONS, *AIRPORT_OPTIONS, *LIMIT_OPTIONS)
def build_departures(args: Arguments) -> Report:
    """Overwrite the departures table, which summarises the climb after each take-off."""
    report = curate.store_departures(
        args.states, args.airports, args.store, args.limits
    )
    return _publish_if_requested(args, report, curate.DEPARTURES)


@command("--states", "--airports", *OUTPUT_OPTIONS)
def build_flights(args: Arguments) -> Report:
    """Overwrite the flights table, including origin and destination where observed."""
    report = curate.store_flights(args.sequenced_states, args.airports, args.store)
    return _publish_if_requested(args, report, curate.FLIGHTS)


@command("--state-files", "--layout", "--start-from", "--output")
def append_states(args: Arguments) -> Report:
    """Incrementally load new poll files into the state table."""
    return refresh.append_states(
        args.state_files, args.store, args.table(args.given.start_from)
    )


@command("--weather-files", "--layout", "--start-from", "--output")
def merge_weather(args: Arguments) -> Report:
    """Insert rows with new (airport, hour) keys into the weather table."""
    return refresh.merge_weather(
        args.weather_files, args.store, args.hourly(args.given.start_from)
    )


@command(
    "--state-files",
    "--layout",
    "--start-from",
    "--output",
    *AIRPORT_OPTIONS,
    *LIMIT_OPTIONS,
)
def upsert_approaches(args: Arguments) -> Report:
    """Load new poll files and upsert the approaches of the affected tracks."""
    archive = args.table(args.given.start_from)
    return refresh.upsert_approaches(
        args.state_files, args.airports, args.store, archive, args.limits
    )


@command("--weather-files", "--layout", "--output")
def backfill_weather(args: Arguments) -> Report:
    """Backfill missing weather on stored approaches from new weather files."""
    return refresh.backfill_weather(args.weather_files, args.store)


@command("--day", "--states", "--weather", "--output", *AIRPORT_OPTIONS, *LIMIT_OPTIONS)
def rebuild_day(args: Arguments) -> Report:
    """Overwrite one day of the daily analytical table."""
    inputs = (args.states, args.airports, args.weather)
    return refresh.rebuild_day(*inputs, args.store, args.given.day, args.limits)


@command("--state-files", "--layout", "--output")
def audit_files(args: Arguments) -> Report:
    """Store an audit result for each raw poll file."""
    return curate.audit_files(args.state_files, args.store)


@command("--states", "--output")
def validate_states(args: Arguments) -> Report:
    """Validate states and split them into accepted and quarantined tables."""
    return curate.validate_states(args.states, args.store)


@command("--states", "--output")
def deduplicate_states(args: Arguments) -> Report:
    """Deduplicate states by track and time, and store the result."""
    return curate.deduplicate_states(args.sequenced_states, args.store)


@command("--states", "--output")
def sort_states(args: Arguments) -> Report:
    """Store the states sorted by track."""
    return curate.store_by_track(args.sequenced_states, args.store)


@command("--states", "--output")
def callsign_history(args: Arguments) -> Report:
    """Store the dated history of each aircraft's callsigns."""
    return curate.store_callsign_history(args.sequenced_states, args.store)


@command("--states", "--output", *AIRPORT_OPTIONS)
def sketch_aircraft(args: Arguments) -> Report:
    """Store mergeable daily sketches of the aircraft near each airport."""
    return curate.store_aircraft_sketches(args.states, args.airports, args.store)


@command("--states", "--output", *AIRPORT_OPTIONS, *LIMIT_OPTIONS)
def learn_routes(args: Arguments) -> Report:
    """Cluster each airport's approaches into arrival routes."""
    crossings = trajectories.interpolate_gate_crossings(
        approach_points(args.track_points, args.limits)
    )
    return routes.learn_routes(
        trajectories.build_shape_vectors(crossings, args.airports), args.store
    )


@command(
    "model",
    "--states",
    "--weather",
    "--training-share",
    "--output",
    *AIRPORT_OPTIONS,
    *LIMIT_OPTIONS,
)
def train(args: Arguments) -> Report:
    """Train and save an approach model, and evaluate it on a time-based holdout set."""
    cutoff = cutoff_time(args.states, args.given.training_share)
    inputs = (args.airports, args.weather, args.store, cutoff)
    if args.given.model == timing.DURATION.name:
        return timing.train_duration_model(args.track_points, *inputs, args.limits)
    points = approach_points(args.track_points, args.limits)
    if args.given.model == timing.TIME_TO_LANDING.name:
        return timing.train_time_to_landing_model(points, *inputs)
    return disruption.train_disruption_model(points, *inputs)


@command("model", "--models", "--states", "--weather", "--output", *AIRPORT_OPTIONS)
def score(args: Arguments) -> Report:
    """Score airborne states near the airports with a saved approach model."""
    name = args.given.model
    model_store = Store(args.spark, args.given.models)
    scored = scoring.score_approaching(
        name, args.states, args.airports, args.weather, model_store
    )
    return _store_result(args.store, f"{name}_scores", scored)


@command("--states", "--training-share", "--output")
def train_ground_flag(args: Arguments) -> Report:
    """Train and save the ground flag model, and evaluate it on a time-based holdout set."""
    cutoff = cutoff_time(args.states, args.given.training_share)
    return ground_flag.train_ground_flag_model(
        args.sequenced_states, args.store, cutoff
    )


@command("--models", "--states", "--output")
def score_ground_flag(args: Arguments) -> Report:
    """Score states with the saved ground flag model."""
    scored = scoring.score_ground_flag(
        args.states, Store(args.spark, args.given.models)
    )
    return _store_result(args.store, "ground_flag_scores", scored)


@command("--states", "--output", *AIRPORT_OPTIONS, *LIMIT_OPTIONS)
def train_board(args: Arguments) -> Report:
    """Train and save the arrivals board models."""
    return board.train_board(args.track_points, args.airports, args.store, args.limits)


@command("--approaches", "--output", *AIRPORT_OPTIONS)
def forecast_arrivals(args: Arguments) -> Report:
    """Forecast the next day's hourly arrivals, and backtest on the last day."""
    series = count_hourly_arrivals(args.table(args.given.approaches), args.airports)
    return forecast.forecast_arrivals(series, args.store)


@command("--state-files", "--output", "--files-per-batch")
def stream_states(args: Arguments) -> None:
    """Append states from the available poll files, then exit."""
    opts = args.given
    ingest.ingest_state_folder(
        args.spark, opts.state_files, opts.output, opts.files_per_batch
    )


@command("--weather-files", "--output", "--files-per-batch")
def stream_weather(args: Arguments) -> None:
    """Insert new hours from the available weather files, then exit."""
    input_dir = args.given.weather_files
    opts = args.given
    ingest.ingest_weather_folder(
        args.spark, input_dir, opts.output, opts.files_per_batch
    )


def _read_state_stream(args: Arguments) -> DataFrame:
    return args.arriving(args.given.state_inbox, schemas.AIRCRAFT_STATES)


@command(
    "--state-inbox", "--output", *AIRPORT_OPTIONS, *LIMIT_OPTIONS, *TRIGGER_OPTIONS
)
def stream_alerts(args: Arguments) -> None:
    """Emit one alert per landing as states arrive."""
    states = _read_state_stream(args)
    output = args.given.output
    writer = sessions.landing_alerts(states, args.airports, output, args.limits)
    run_stream(writer, args.given.every_seconds)


@command(
    "--state-inbox", "--output", *AIRPORT_OPTIONS, *LIMIT_OPTIONS, *TRIGGER_OPTIONS
)
def stream_sessions(args: Arguments) -> None:
    """Update the sessions table as states arrive."""
    states = _read_state_stream(args)
    output = args.given.output
    writer = sessions.build_session_writer(states, args.airports, output, args.limits)
    run_stream(writer, args.given.every_seconds)


@command(
    "--state-inbox",
    "--weather-inbox",
    "--output",
    *AIRPORT_OPTIONS,
    *LIMIT_OPTIONS,
    *TRIGGER_OPTIONS,
)
def stream_analytical(args: Arguments) -> None:
    """Update the analytical table as states and weather arrive."""
    states = _read_state_stream(args)
    output = args.given.output
    weather = args.arriving(args.given.weather_inbox, schemas.WEATHER_OBSERVATIONS)
    writer = analytical.build_analytical_writer(
        states, weather, args.airports, output, args.limits
    )
    run_stream(writer, args.given.every_seconds)


@command("--state-inbox", "--output", "--radii-km", *AIRPORT_OPTIONS, *TRIGGER_OPTIONS)
def stream_rings(args: Arguments) -> None:
    """Count the traffic around each airport over sliding one-hour windows."""
    states = _read_state_stream(args)
    opts = args.given
    writer = monitors.build_ring_traffic_writer(
        states, args.airports, opts.output, opts.radii_km
    )
    run_stream(writer, opts.every_seconds)


@command("--state-inbox", "--output", *TRIGGER_OPTIONS)
def stream_positions(args: Arguments) -> None:
    """Update each aircraft's last known position as states arrive."""
    writer = monitors.build_latest_positions_writer(
        _read_state_stream(args), args.given.output
    )
    run_stream(writer, args.given.every_seconds)


@command("--document-inbox", "--output", *TRIGGER_OPTIONS)
def stream_health(args: Arguments) -> None:
    """Count malformed files, empty polls and missing values over five-minute windows."""
    documents = args.arriving(args.given.document_inbox, schemas.DOCUMENTS)
    run_stream(
        monitors.feed_health(documents, args.given.output), args.given.every_seconds
    )


@command("--document-inbox", "--models", "--output", *AIRPORT_OPTIONS, *TRIGGER_OPTIONS)
def stream_board(args: Arguments) -> None:
    """Predict from incoming polls which aircraft are on approach and their time to landing."""
    documents = args.arriving(args.given.document_inbox, schemas.DOCUMENTS)
    model_store = Store(args.spark, args.given.models)
    writer = arrivals_board(documents, args.airports, model_store, args.given.output)
    run_stream(writer, args.given.every_seconds)


@command("query", "--data", "--save-to")
def query(args: Arguments) -> Report | None:
    """Run a predefined query, and store its result or show the first rows."""
    result = QUERIES[args.given.query](args.spark, args.given.data)
    if args.given.save_to is None:
        result.show(truncate=False)
        return None
    return _store_result(
        Store(args.spark, args.given.save_to), args.given.query, result
    )


@command()
def list_queries(args: Arguments) -> Report:
    """List the predefined queries."""
    return {name: query_fn.__doc__ for name, query_fn in QUERIES.items()}


@command("--output")
def compact(args: Arguments) -> Report:
    """Compact the small directories created by appends, and list the superseded directories."""
    store = args.store
    store.compact()
    store.commit()
    return {"superseded": store.superseded()}
