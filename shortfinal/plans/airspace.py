"""Queries on airborne traffic, ground traffic and aircraft identities."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.analytics import hotspots, identities, traffic
from shortfinal.jobs import curate
from shortfinal.plans.inputs import Inputs


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airborne aircraft pairs within 5 km horizontally and 300 m vertically in one poll."""
    return traffic.close_encounters(Inputs(spark, data_dir).states)


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airborne traffic in the national bounding box by grid cell and altitude band."""
    return traffic.build_density_grid(Inputs(spark, data_dir).states)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and estimate daily, weekly and cumulative distinct aircraft counts."""
    data = Inputs(spark, data_dir)
    store = data.new_store("sketches")
    curate.store_aircraft_sketches(data.states, data.airports, store)
    return traffic.estimate_distinct_aircraft(store.read(curate.AIRCRAFT_SKETCHES))


def approx_ring_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate altitude, speed and vertical rate quantiles per airport and distance ring."""
    data = Inputs(spark, data_dir)
    return traffic.estimate_ring_quantiles(data.states, data.airports)


def frequent_transponders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter ICAO addresses that skew the record counts near each airport."""
    data = Inputs(spark, data_dir)
    return traffic.find_frequent_transponders(data.states, data.airports)


def ground_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of stationary aircraft, such as aprons and unlisted landing sites."""
    return hotspots.find_ground_hotspots(Inputs(spark, data_dir).states)


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a dated history of the callsigns that each aircraft used."""
    data = Inputs(spark, data_dir)
    store = data.new_store("callsigns")
    curate.store_callsign_history(data.states, store)
    return store.read(curate.CALLSIGN_HISTORY)


def fleet_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group aircraft that fly the same services into fleets."""
    return identities.assign_fleets(Inputs(spark, data_dir).states)
