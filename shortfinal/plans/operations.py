"""Queries for airport movements and arrival statistics."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import arrivals, flights, movements, reports
from shortfinal.jobs import curate
from shortfinal.plans.inputs import Inputs


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each track session near an airport by its outcome."""
    return movements.session_outcomes(Inputs(spark, data_dir).track_points)


def hidden_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landings that go undetected because the ground flag is null before touchdown."""
    return movements.hidden_landings(Inputs(spark, data_dir).track_points)


def taxi_in_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each aircraft's taxi-in time from landing to its first stop."""
    return movements.taxi_in_times(Inputs(spark, data_dir).track_points)


def runway_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all landings and take-offs, flagging touch-and-go landings."""
    return movements.build_movement_log(
        movements.detect_movements(Inputs(spark, data_dir).track_points)
    )


def departure_climbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one summary row per take-off, with its climb rate and exit direction."""
    inputs = Inputs(spark, data_dir)
    climbs = flights.extract_departure_climbs(inputs.track_points, inputs.airports)
    return inputs.written_once(curate.DEPARTURES, climbs)


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full archive as flight legs, with origin and destination where observed."""
    inputs = Inputs(spark, data_dir)
    return inputs.written_once(
        curate.FLIGHTS, flights.flight_legs(inputs.states, inputs.airports)
    )


def turnaround_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ground time between an aircraft's landing and its next take-off."""
    return movements.find_turnarounds(
        movements.detect_movements(Inputs(spark, data_dir).track_points)
    )


def airport_pair_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise flights and flight times by airport pair."""
    detected_movements = movements.detect_movements(
        Inputs(spark, data_dir).track_points
    )
    return movements.summarise_routes(detected_movements)


def touchdown_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align approaches and their weather to the detected touchdown time and report the differences."""
    inputs = Inputs(spark, data_dir)
    return arrivals.align_to_touchdown_time(
        inputs.numbered("start_time", "landing_time"), inputs.weather
    )


def hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count arrivals per airport and hour, including empty hours, with a rolling total and daily peak."""
    inputs = Inputs(spark, data_dir)
    return arrivals.count_hourly_arrivals(inputs.approaches, inputs.airports)


def arrival_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up approaches by airport and day, with subtotals and a grand total."""
    return arrivals.rollup_approaches(Inputs(spark, data_dir).approaches)


def arrival_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each approach's spacing from the previous landing and count concurrent approaches."""
    return arrivals.compute_congestion(
        Inputs(spark, data_dir).numbered("start_time", "landing_time")
    )


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five operators by approach count at each airport."""
    return arrivals.get_top_operators(Inputs(spark, data_dir).approaches)


def approach_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approaches whose duration, final speed or descent rate is an outlier for their airport."""
    return arrivals.find_outliers(Inputs(spark, data_dir).numbered(*arrivals.METRICS))


def daily_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traffic, approaches, disruptions and weather per airport and day."""
    inputs = Inputs(spark, data_dir)
    return reports.build_daily_report(inputs.states, inputs.airports, inputs.weather)
