"""Callsign history per aircraft, and fleet assignment based on shared callsigns."""

from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.callsigns import is_flight_callsign
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    alias_exprs,
    over,
    struct_of,
)
from shortfinal.operators.components import connected_components
from shortfinal.operators.crowds import shard_skewed_hours, time_slice
from shortfinal.operators.groups import with_group_totals
from shortfinal.operators.ordered import SUM, with_lag_lead, with_running_aggregates
from shortfinal.operators.tracks import TIME_ORDER, filter_trackable_states
from shortfinal.settings import DEFAULT_THRESHOLDS

# The address of a transponder that was never configured; many vehicles share it.
UNSET_ADDRESS = "000000"


def build_callsign_history(
    states: DataFrame, max_slice_rows: int = DEFAULT_THRESHOLDS.max_slice_rows
) -> DataFrame:
    """Build an SCD Type 2 history per aircraft, with one version per run of the same callsign.

    Runs are first detected within each time slice, then linked, numbered and merged. This avoids
    processing an address in a single task, even if its callsign alternates on every row.
    """
    sharded = shard_skewed_hours(
        filter_trackable_states(states).filter("callsign != ''"), max_slice_rows
    )
    df = with_expr_columns(sharded, slice=time_slice(sharded))
    partition_keys = ["slice", "icao24"]
    df = with_expr_columns(
        df, changed=f"callsign != lag(callsign) {over(partition_keys, TIME_ORDER)}"
    )
    df = with_expr_columns(
        df,
        fragment=f"count_if(changed) {over(partition_keys, TIME_ORDER, FRAME_TO_CURRENT_ROW)}",
    )
    fragments = df.groupBy(*partition_keys, "fragment", "callsign").agg(
        *alias_exprs(
            valid_from="min(snapshot_time)",
            last_seen="max(snapshot_time)",
            states="count(*)",
        )
    )

    order_cols = ["slice", "fragment"]
    with_adjacent = with_lag_lead(
        checkpoint(fragments),
        ["icao24"],
        "slice",
        order_cols,
        ["callsign"],
        ["valid_from"],
    )
    version_increment = "IF(callsign = previous.callsign, 0L, 1L)"
    versioned = with_running_aggregates(
        checkpoint(with_adjacent),
        ["icao24"],
        ["slice"],
        order_cols,
        SUM,
        version=version_increment,
    )
    return versioned.groupBy("icao24", "version", "callsign").agg(
        *alias_exprs(
            valid_from="min(valid_from)",
            last_seen="max(last_seen)",
            valid_to=f"max_by(following.valid_from, {struct_of(order_cols)})",
            states="sum(states)",
        )
    )


def assign_fleets(states: DataFrame) -> DataFrame:
    """Assign each aircraft to a fleet: its connected component in the graph of shared callsigns.

    Aircraft sharing a callsign are linked to the one with the smallest address rather than
    pairwise, so the graph has one edge per aircraft and callsign.
    """
    callsign_pairs = checkpoint(states.select("icao24", "callsign").distinct())
    identified = filter_trackable_states(callsign_pairs).filter(
        f"icao24 != '{UNSET_ADDRESS}'"
    )
    flight_callsigns = identified.filter(is_flight_callsign("callsign"))
    callsign_usage = flight_callsigns.selectExpr(
        "icao24", "upper(callsign) AS callsign"
    ).distinct()
    callsign_usage = checkpoint(
        with_group_totals(
            callsign_usage, ["callsign"], ["icao24"], first_user="min(icao24)"
        )
    )
    components = connected_components(callsign_usage.select("icao24", "first_user"))

    aircraft = callsign_usage.groupBy("icao24").agg(
        *alias_exprs(callsigns="count(*)", first_uses="count_if(icao24 = first_user)")
    )
    members = aircraft.join(
        components.withColumnRenamed("node", "icao24"), "icao24", "left"
    )
    return with_group_totals(
        checkpoint(with_expr_columns(members, fleet="coalesce(root, icao24)")),
        keys=["fleet"],
        salt_by=["icao24"],
        fleet_aircraft="count(*)",
        fleet_callsigns="sum(first_uses)",
    ).selectExpr("icao24", "callsigns", "fleet", "fleet_aircraft", "fleet_callsigns")
