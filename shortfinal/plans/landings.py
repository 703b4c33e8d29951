"""Queries that derive sessions, landings, approaches and the analytical table from states."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import reports
from shortfinal.analytics.trajectories import PHASE
from shortfinal.functions.times import DAY, utc_date
from shortfinal.jobs import build, publish, refresh
from shortfinal.jobs.outputs import ANALYTICAL, APPROACHES, WEATHER
from shortfinal.operators import proximity, tracks
from shortfinal.operators.approaches import APPROACH, build_approach_table
from shortfinal.operators.weather import with_landing_weather
from shortfinal.plans.inputs import Inputs


def airport_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join positions to airports within 40 km, with a distance ring and nearest-airport flag."""
    data = Inputs(spark, data_dir)
    matches = proximity.airport_proximity(data.states, data.airports)
    return matches.select("row_seq", "airport", "distance_km", "ring_km", "is_nearest")


def track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track point with its time gap, session and previous ground flag."""
    return Inputs(spark, data_dir).sessions.select(
        "airport",
        "row_seq",
        "icao24",
        "callsign",
        "snapshot_time",
        "distance_km",
        "on_ground",
        "time_gap",
        "new_session",
        "session",
        "previous_on_ground",
    )


def landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's first air-to-ground transition near the airport."""
    return tracks.landing_events(Inputs(spark, data_dir).track_points)


def approach_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trajectory points of every approach, up to its landing event."""
    return Inputs(spark, data_dir).approach_points.selectExpr(
        *APPROACH,
        "point_no",
        "row_seq",
        "snapshot_time",
        "seconds_to_event",
        f"{PHASE} AS phase",
        "distance_km",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity",
        "vertical_rate",
        "true_track",
    )


def _store_approaches(data: Inputs, airports: DataFrame) -> DataFrame:
    store = data.new_store("approaches")
    build.build_approaches(data.states, airports, store)
    return store.read(APPROACHES)


def _store_analytical(data: Inputs, airports: DataFrame) -> DataFrame:
    store = data.new_store("analytical")
    store.replace(WEATHER, data.weather)
    build.build_approaches(data.states, airports, store)
    build.build_analytical(store.read(APPROACHES), store.read(WEATHER), store)
    return store.read(ANALYTICAL)


def build_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect landings at Lisbon and store one summary row per approach."""
    data = Inputs(spark, data_dir)
    return _store_approaches(data, data.lisbon)


def airport_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect landings at every airport and store one summary row per approach."""
    data = Inputs(spark, data_dir)
    return _store_approaches(data, data.airports)


def build_approaches_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Lisbon's approaches to their landing-hour weather and store the result."""
    data = Inputs(spark, data_dir)
    return _store_analytical(data, data.lisbon)


def airport_approaches_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every approach to its airport's landing-hour weather and store the result."""
    data = Inputs(spark, data_dir)
    return _store_analytical(data, data.airports)


def raw_to_approaches_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw poll and weather files to Lisbon's analytical table."""
    data = Inputs(spark, data_dir)
    store = data.new_store("chain")
    build.build_from_raw(
        data.state_documents, data.weather_documents, data.lisbon, store
    )
    return store.read(ANALYTICAL)


def publish_processed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four processed tables as plain Parquet, and profile the published output."""
    data = Inputs(spark, data_dir)
    published = publish.publish_processed(
        data.states, data.weather, data.scratch("published")
    )
    profiles = (
        publish.profile_published(spark, table["path"]) for table in published.values()
    )
    return reduce(DataFrame.union, profiles)


def approach_weather_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Lisbon's first 20 approaches with their weather, in report format."""
    data = Inputs(spark, data_dir)
    approaches = build_approach_table(tracks.track_points(data.states, data.lisbon))
    return reports.preview_approaches(with_landing_weather(approaches, data.weather))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per airport at each pipeline stage, from states to approaches with weather."""
    data = Inputs(spark, data_dir)
    return reports.count_rows_by_stage(data.states, data.airports, data.weather)


def landing_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure detection sensitivity to the approach radius, landing radius and session gap."""
    data = Inputs(spark, data_dir)
    return reports.sweep_thresholds(data.states, data.airports)


def upsert_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert approaches from new poll files into the stored table, and report the changes."""
    data = Inputs(spark, data_dir)
    store = data.new_store("approaches")
    refresh.upsert_approaches(
        data.state_documents, data.airports, store, archive=data.states
    )
    return refresh.approaches_with_changes(store)


def backfill_approach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the analytical table from new weather files, and return each row's outcome."""
    data = Inputs(spark, data_dir)
    store = data.new_store("analytical")
    store.replace(
        ANALYTICAL,
        with_landing_weather(build_approach_table(data.track_points), data.weather),
    )
    store.commit()
    refresh.backfill_weather(data.weather_documents, store)
    return refresh.analytical_with_outcomes(store)


def rebuild_analytical_day(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Rebuild one day of the analytical table, defaulting to the archive's last complete day."""
    data = Inputs(spark, data_dir)
    if day is None:
        last_complete_day = utc_date(f"(coalesce(max(snapshot_time), 0) - {DAY})")
        day = data.states.selectExpr(last_complete_day).first()[0]
    store = data.new_store("daily")
    refresh.rebuild_day(data.states, data.airports, data.weather, store, day)
    return store.read(refresh.DAILY_ANALYTICAL)
