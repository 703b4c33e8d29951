"""Queries for the individual pipeline steps from raw files to the analytical table.

Each query returns the output of a single step, to help debug unexpected results.
"""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import state_quality
from shortfinal.analytics.file_quality import compute_file_totals
from shortfinal.analytics.reports import LANDING_VIEW
from shortfinal.analytics.trajectories import PHASE
from shortfinal.functions.expressions import alias_exprs
from shortfinal.functions.measures import HAS_WEATHER
from shortfinal.jobs.curate import sort_by_track
from shortfinal.jobs.publish import publish
from shortfinal.operators import proximity, snapshots, tracks, weather
from shortfinal.operators.approaches import APPROACH, NATURAL_KEY
from shortfinal.operators.tracks import SESSION, TIME_ORDER, TRACK
from shortfinal.plans.inputs import Inputs
from shortfinal.settings import DEFAULT_THRESHOLDS, LISBON
from shortfinal.sources.documents import archive_documents, read_documents
from shortfinal.sources.tables import nan_to_null, read_table


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the state archive, converting NaN to null."""
    return nan_to_null(read_table(spark, f"{data_dir}/aircraft_states.parquet"))


def write_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state archive as a plain Parquet folder and read it back."""
    inputs = Inputs(spark, data_dir)
    published = publish(inputs.states, inputs.scratch("published"), "aircraft_states")
    return spark.read.parquet(published["path"])


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter states to the national bounding box."""
    return proximity.filter_to_bbox(Inputs(spark, data_dir).states)


def pack_state_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each poll as a named JSON document."""
    return snapshots.serialize_polls(Inputs(spark, data_dir).states)


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the weather feed observations from airport stations and label them by airport."""
    inputs = Inputs(spark, data_dir)
    observations = snapshots.flatten_weather(
        snapshots.parse_weather(inputs.weather_feed), "station_id"
    )
    labelled = snapshots.select_stations(observations, inputs.airports)
    return labelled.select(
        "response_id", "time_key", "airport", "station_id", "observation.*"
    )


def pack_weather_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each parseable weather response as a named JSON document keyed by airport."""
    inputs = Inputs(spark, data_dir)
    return snapshots.serialize_weather(
        snapshots.parse_weather(inputs.weather_feed), inputs.airports
    )


def write_json_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the weather documents as JSON Lines and read them back."""
    archive_path = Inputs(spark, data_dir).scratch("documents")
    archive_documents(pack_weather_snapshots(spark, data_dir), archive_path)
    return read_documents(spark, archive_path, "lines")


def flatten_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parseable poll files into one row per state."""
    return snapshots.flatten_states(
        snapshots.parse_polls(Inputs(spark, data_dir).state_documents)
    )


def union_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived states with states from new files, keeping the columns of both."""
    return snapshots.union_states(
        Inputs(spark, data_dir).states, flatten_states(spark, data_dir)
    )


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parseable weather files into one row per observation, without filtering."""
    parsed = snapshots.parse_weather(Inputs(spark, data_dir).weather_documents)
    observations = snapshots.flatten_weather(parsed)
    return observations.select("file_name", "time_key", "airport", "observation.*")


def missing_weather_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null observations in the archive."""
    observations = Inputs(spark, data_dir).observations
    return observations.selectExpr(
        "count_if(observation IS NULL) AS missing_observations"
    )


def drop_null_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-null observations in the archive."""
    non_null = weather.present(Inputs(spark, data_dir).observations)
    return non_null.select("file_name", "time_key", "airport", "observation.*")


def parse_weather_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived observation's time key as a UTC time, or null if it is invalid."""
    parsed = weather.with_weather_time(Inputs(spark, data_dir).observations)
    return parsed.select("file_name", "airport", "time_key", "weather_time")


def dedup_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by airport and hour, keeping the first."""
    return Inputs(spark, data_dir).weather


def sort_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the hourly weather by airport and time."""
    return Inputs(spark, data_dir).weather.orderBy(*weather.WEATHER_KEY)


def distinct_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct airport codes that have valid weather observations."""
    valid = weather.filter_valid_observations(Inputs(spark, data_dir).observations)
    return valid.select("airport").distinct()


def weather_for_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly weather for Lisbon."""
    return weather.filter_weather_by_airport(
        Inputs(spark, data_dir).weather, LISBON.code
    )


def snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count poll files, state records and distinct aircraft."""
    return compute_file_totals(Inputs(spark, data_dir).state_documents)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count states with a missing coordinate, callsign, speed or vertical rate."""
    return Inputs(spark, data_dir).states.agg(
        *alias_exprs(**state_quality.NULL_COUNTERS)
    )


def ground_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ground and airborne states."""
    return Inputs(spark, data_dir).states.agg(
        *alias_exprs(**state_quality.GROUND_COUNTERS)
    )


def missing_vertical_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing vertical rates separately for ground and airborne states."""
    return Inputs(spark, data_dir).states.agg(
        *alias_exprs(**state_quality.VERTICAL_RATE_COUNTERS)
    )


def airborne_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airborne states that have a valid position."""
    return proximity.airborne_positions(Inputs(spark, data_dir).states)


def airport_ring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne records within 10, 20 and 40 km of each airport."""
    inputs = Inputs(spark, data_dir)
    return proximity.ring_counts(inputs.states, inputs.airports)


def strip_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the padding from each state's callsign."""
    return tracks.strip_callsigns(Inputs(spark, data_dir).states).select(
        "row_seq", "callsign"
    )


def distance_to_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's geodesic distance to Lisbon at any range; null without a valid position."""
    with_distance = proximity.with_distance_to(Inputs(spark, data_dir).states, LISBON)
    return with_distance.select("row_seq", "distance_km")


def filter_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states within the approach radius of Lisbon."""
    inputs = Inputs(spark, data_dir)
    return proximity.join_nearby_airports(
        inputs.states, inputs.lisbon, DEFAULT_THRESHOLDS.approach_km
    )


def sort_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all states by ICAO address, stripped callsign and time."""
    return sort_by_track(Inputs(spark, data_dir).states)


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap in seconds between each track point and the previous one."""
    return Inputs(spark, data_dir).sessions.select(*TRACK, *TIME_ORDER, "time_gap")


def session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the track points that start a new session."""
    return Inputs(spark, data_dir).sessions.select(*TRACK, *TIME_ORDER, "new_session")


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a session number to each track point."""
    return Inputs(spark, data_dir).sessions.select(*TRACK, *TIME_ORDER, "session")


def previous_on_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous ground flags for each track point within its session."""
    sessions = Inputs(spark, data_dir).sessions
    return sessions.select(*TRACK, *TIME_ORDER, "on_ground", "previous_on_ground")


def landing_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all airborne-to-ground transitions within the landing radius, including bounces."""
    transitions = tracks.landing_transitions(Inputs(spark, data_dir).sessions)
    return transitions.select(*SESSION, *TIME_ORDER, "distance_km")


def select_landing_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the transition that represents each session's landing."""
    return tracks.landing_events(Inputs(spark, data_dir).track_points).select(
        *SESSION, *TIME_ORDER
    )


def sort_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort landings by time, ICAO address, callsign and airport."""
    return select_landing_transitions(spark, data_dir).orderBy(
        "snapshot_time", "icao24", "callsign", "airport"
    )


def project_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the seven report columns from Lisbon's landing events."""
    inputs = Inputs(spark, data_dir)
    events = tracks.landing_events(tracks.track_points(inputs.states, inputs.lisbon))
    return events.select(*LANDING_VIEW)


def preview_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 earliest rows of the Lisbon landing report."""
    return (
        project_reports(spark, data_dir)
        .orderBy("snapshot_time", "icao24", "callsign")
        .limit(20)
    )


def summarize_approach_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count and time range per approach and phase (airborne, ground or neither)."""
    phases = Inputs(spark, data_dir).approach_points.groupBy(
        *APPROACH, *alias_exprs(phase=PHASE)
    )
    return phases.agg(
        *alias_exprs(
            points="count(*)",
            first_time="min(snapshot_time)",
            last_time="max(snapshot_time)",
        )
    )


def approach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per approach, identified by its natural key."""
    return Inputs(spark, data_dir).approaches


def get_approach_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach's values at its first point and its first and last airborne points."""
    endpoint_cols = (
        "start_altitude",
        "last_airborne_altitude",
        "start_velocity",
        "last_airborne_velocity",
    )
    return Inputs(spark, data_dir).approaches.select(
        *NATURAL_KEY, "start_distance", *endpoint_cols
    )


def approach_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach's duration in seconds from its first point to its first ground point."""
    approaches = Inputs(spark, data_dir).approaches
    return approaches.select(
        *NATURAL_KEY, "start_time", "landing_time", "duration_seconds"
    )


def number_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach's natural key and current sequence number."""
    return Inputs(spark, data_dir).numbered()


def landing_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each approach's landing time to a timestamp."""
    approaches = weather.with_landing_hour(Inputs(spark, data_dir).approaches)
    return approaches.select(*NATURAL_KEY, "landing_time", "landing_datetime")


def get_approach_weather_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour used to join each approach to the weather."""
    approaches = weather.with_landing_hour(Inputs(spark, data_dir).approaches)
    return approaches.select(*NATURAL_KEY, "landing_time", "weather_time")


def join_approaches_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each approach, identified by its natural key, to the weather for its landing hour."""
    return Inputs(spark, data_dir).analytical


def has_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the approaches that have at least one weather measure."""
    analytical = Inputs(spark, data_dir).analytical
    return analytical.selectExpr(*NATURAL_KEY, f"{HAS_WEATHER} AS has_weather")
