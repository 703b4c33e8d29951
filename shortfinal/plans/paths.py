"""Queries for approach trajectories."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import trajectories
from shortfinal.analytics.simplification import simplify_paths
from shortfinal.analytics.smoothing import smooth_tracks
from shortfinal.plans.inputs import Inputs


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approaches with a go-around close to the runway before landing."""
    return trajectories.detect_go_arounds(Inputs(spark, data_dir).approach_points)


def holding_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approaches that flew a holding pattern."""
    return trajectories.detect_holding_patterns(Inputs(spark, data_dir).approach_points)


def descent_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's descent profile: altitude percentiles and median speed by distance."""
    return trajectories.compute_descent_profile(Inputs(spark, data_dir).approach_points)


def approach_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each approach at 30, 20, 10 and 5 km so that trajectories can be compared."""
    return trajectories.interpolate_gate_crossings(
        Inputs(spark, data_dir).approach_points
    )


def unstable_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approaches with excessive height, speed or descent rate at the 5 km gate."""
    inputs = Inputs(spark, data_dir)
    return trajectories.detect_unstable_approaches(
        inputs.approach_points, inputs.runways
    )


def approach_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each approach's detour and level-flight time, which indicate an inefficient descent."""
    return trajectories.compute_path_efficiency(Inputs(spark, data_dir).approach_points)


def simplify_approaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each trajectory with a tolerance of 200 metres."""
    inputs = Inputs(spark, data_dir)
    return simplify_paths(inputs.approach_points, inputs.airports)


def smooth_approach_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each approach's smoothed trajectory at ten-second intervals, with its touchdown time."""
    inputs = Inputs(spark, data_dir)
    return smooth_tracks(inputs.approach_points, inputs.airports)
