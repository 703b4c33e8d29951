"""What is missing, repeated, stale, late or impossible in the state archive."""

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    struct_of,
)
from shortfinal.functions.geodesy import VALID_POSITION, distance_upper_bound_km
from shortfinal.functions.times import DAY, HOUR, floor_to, utc_date
from shortfinal.operators.ordered import MAX, with_lag_lead, with_running_aggregates
from shortfinal.operators.proximity import with_distance
from shortfinal.operators.tracks import (
    TIME_ORDER,
    filter_trackable_states,
    strip_callsigns,
)
from shortfinal.schemas import STATE_FIELDS

# The quality counters see raw values: blank text is not missing, a null address counts as one
# aircraft, and a null ground flag is neither ground nor airborne.
VOLUME_COUNTERS = {
    "records": "count(*)",
    "unique_aircraft": "count(DISTINCT icao24) + IF(count(icao24) < count(*), 1, 0)",
}
NULL_COUNTERS = {
    f"missing_{field}": f"count_if({field} IS NULL)"
    for field in ("latitude", "longitude", "callsign", "velocity", "vertical_rate")
}
GROUND_COUNTERS = {
    "on_ground_true": "count_if(on_ground)",
    "on_ground_false": "count_if(NOT on_ground)",
}
VERTICAL_RATE_COUNTERS = {
    "missing_vertical_rate_on_ground": "count_if(vertical_rate IS NULL AND on_ground)",
    "missing_vertical_rate_airborne": "count_if(vertical_rate IS NULL AND NOT on_ground)",
}
QUALITY_COUNTERS = (
    VOLUME_COUNTERS | NULL_COUNTERS | GROUND_COUNTERS | VERTICAL_RATE_COUNTERS
)

# Why landing detection cannot use a state, in the order in which reasons are listed.
VALIDATION_RULES = {
    "no_icao24": "icao24 IS NULL",
    "no_callsign": "callsign IS NULL",
    "no_position": "latitude IS NULL OR longitude IS NULL",
    "bad_position": "latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180",
    "no_ground_flag": "on_ground IS NULL",
}


def compute_daily_quality(states: DataFrame) -> DataFrame:
    """The number of polls and the quality counters of every UTC date.

    Polls are counted from the time column alone; a second distinct count would triple every row.
    """
    days = states.groupBy(*alias_exprs(utc_date=utc_date("snapshot_time")))
    polls = days.agg(*alias_exprs(snapshots="count(DISTINCT snapshot_time)"))
    return polls.join(days.agg(*alias_exprs(**QUALITY_COUNTERS)), "utc_date")


def split_valid(states: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accepted states, and the rejected ones with ``reasons`` and ``reason_count``."""
    breaks_a_rule = f"coalesce({' OR '.join(VALIDATION_RULES.values())}, false)"
    names = ", ".join(
        f"IF({test}, '{rule}', NULL)" for rule, test in VALIDATION_RULES.items()
    )
    rejected = with_expr_columns(
        states.filter(breaks_a_rule),
        reasons=f"concat_ws(',', {names})",
        reason_count=" + ".join(
            f"IF({test}, 1L, 0L)" for test in VALIDATION_RULES.values()
        ),
    )
    return states.filter(f"NOT {breaks_a_rule}"), rejected


def deduplicate(states: DataFrame) -> DataFrame:
    """The first state to arrive per address, stripped callsign and time, taken whole.

    ``copies`` counts the group and ``conflicting`` tells whether its rows disagree. This is an
    aggregation, so masses of copies collapse before the shuffle.
    """
    values = struct_of(
        name for name in STATE_FIELDS if name not in ("icao24", "callsign")
    )
    groups = strip_callsigns(states).groupBy("snapshot_time", "icao24", "callsign")
    return groups.agg(
        *alias_exprs(
            row_seq="min(row_seq)",
            kept=f"min_by({values}, row_seq)",
            copies="count(*)",
            conflicting=f"min({values}) != max({values})",
        )
    ).selectExpr(
        "row_seq",
        "snapshot_time",
        "icao24",
        "callsign",
        "kept.*",
        "copies",
        "conflicting",
    )


def compute_staleness(states: DataFrame, max_age_seconds: int = 60) -> DataFrame:
    """Per aircraft, how old its last contact was when each poll reported it."""
    aged = with_expr_columns(
        states.filter("icao24 IS NOT NULL"), age="snapshot_time - last_contact"
    )
    return aged.groupBy("icao24").agg(
        *alias_exprs(
            states="count(*)",
            unknown_age="count_if(age IS NULL)",
            future="count_if(age < 0)",
            stale=f"count_if(age > {max_age_seconds})",
            max_age="max(age) FILTER (WHERE age >= 0)",
            mean_age="avg(age) FILTER (WHERE age >= 0)",
            last_stale_time=f"max(snapshot_time) FILTER (WHERE age > {max_age_seconds})",
        )
    )


def find_feed_gaps(states: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """The gaps between polls that exceed the limit, with the aircraft seen on either side.

    Aircraft are counted only for the few polls that border a silence; counting them for every
    poll would shuffle the whole archive.
    """
    polls = with_lag_lead(
        states.select("snapshot_time").distinct(),
        keys=[],
        slice_by=floor_to("snapshot_time", DAY),
        order=["snapshot_time"],
        previous=["snapshot_time"],
    )
    silences = polls.selectExpr(
        "previous.snapshot_time AS last_before", "snapshot_time AS first_after"
    ).filter(f"first_after - last_before > {max_gap_seconds}")
    borders = checkpoint(
        with_expr_columns(
            silences, snapshot_time="explode(array(last_before, first_after))"
        )
    )
    seen = states.join(broadcast_if_small(borders), "snapshot_time")
    aircraft = seen.select(
        "last_before", "first_after", "snapshot_time", "icao24"
    ).distinct()
    return aircraft.groupBy("last_before", "first_after").agg(
        *alias_exprs(
            gap_seconds="first_after - last_before",
            aircraft_before="count(icao24) FILTER (WHERE snapshot_time = last_before)",
            aircraft_after="count(icao24) FILTER (WHERE snapshot_time = first_after)",
        )
    )


def compute_lateness(states: DataFrame) -> DataFrame:
    """Per UTC date, how far states lagged behind the newest poll that had arrived before them.

    ``row_seq`` is unique, so slicing it by its upper bits leaves at most 2^22 rows in any window,
    however the values are spread.
    """
    arrivals = with_running_aggregates(
        states.select("row_seq", "snapshot_time"),
        keys=[],
        slices=["shiftright(row_seq, 44)", "shiftright(row_seq, 22)"],
        order=["row_seq"],
        fold=MAX,
        newest="snapshot_time",
    )
    late = with_expr_columns(arrivals, lateness="newest - snapshot_time")
    return late.groupBy(*alias_exprs(utc_date=utc_date("snapshot_time"))).agg(
        *alias_exprs(
            states="count(*)",
            late="count_if(lateness > 0)",
            late_over_minute="count_if(lateness > 60)",
            late_over_hour=f"count_if(lateness > {HOUR})",
            max_lateness="max(lateness)",
        )
    )


def position_jumps(
    states: DataFrame, max_speed: float = 400.0, max_gap_seconds: int = 300
) -> DataFrame:
    """The steps between consecutive polls of a track that imply more than ``max_speed`` m/s."""
    track = ["icao24", "callsign"]
    fix = [*TIME_ORDER, "latitude", "longitude"]
    hour = floor_to("snapshot_time", HOUR)
    fixes = (
        filter_trackable_states(states)
        .filter(VALID_POSITION)
        .selectExpr(*track, *fix, f"{hour} AS hour")
    )
    first_row = {
        name: f"min_by({name}, row_seq)"
        for name in ("row_seq", "latitude", "longitude")
    }
    fixes = fixes.groupBy("hour", *track, "snapshot_time").agg(
        *alias_exprs(**first_row)
    )

    ends = ("previous.latitude", "previous.longitude", "latitude", "longitude")
    steps = with_expr_columns(
        with_lag_lead(fixes, track, "hour", TIME_ORDER, previous=fix),
        gap_seconds="snapshot_time - previous.snapshot_time",
        ceiling_km=distance_upper_bound_km(*ends),
    )
    suspects = steps.filter(
        f"gap_seconds <= {max_gap_seconds} "
        f"AND 1000 * ceiling_km > {double(max_speed)} * gap_seconds"
    )
    return (
        with_distance(suspects, "step_km", *ends)
        .selectExpr(
            "row_seq",
            "previous.row_seq AS previous_row_seq",
            *track,
            "snapshot_time",
            "gap_seconds",
            "step_km",
            "1000 * step_km / gap_seconds AS implied_speed",
        )
        .filter(f"implied_speed > {double(max_speed)}")
    )
