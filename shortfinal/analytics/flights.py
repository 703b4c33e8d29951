"""Departure climbs and flight legs built from consecutive airborne states."""

from pyspark.sql import DataFrame

from shortfinal.analytics.identities import UNSET_ADDRESS
from shortfinal.cluster import (
    checkpoint,
    materialize,
    use_small_partitions,
    estimate_task_count,
)
from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    with_expr_columns,
    double,
    alias_exprs,
    over,
    struct_of,
)
from shortfinal.functions.geodesy import VALID_POSITION
from shortfinal.functions.times import DAY, HOUR, floor_to
from shortfinal.operators.ordered import (
    MAX,
    SUM,
    with_lag_lead,
    with_running_aggregates,
)
from shortfinal.operators.proximity import (
    join_nearby_airports,
    with_airport_position,
    with_distance,
)
from shortfinal.operators.tracks import (
    SESSION,
    TIME_ORDER,
    is_takeoff,
    sessionize,
    slice_key,
    strip_callsigns,
    with_slice,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds

LEG_KEY = ("icao24", "first_time")

_DAY = floor_to("snapshot_time", DAY)
_POSITION_COLUMNS = ("snapshot_time", "latitude", "longitude")


def extract_departure_climbs(
    points: DataFrame, airports: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Summarise each take-off's airborne points up to the next ground point or the session's end.

    ``returned`` is true if a ground point ended the climb. Points with a null ground flag are
    skipped. ``exit_bearing`` is the last point's bearing from the airport, or null if directly
    overhead.
    """
    fragments = checkpoint(_build_airborne_fragments(points, limits))
    numbered = with_running_aggregates(
        fragments,
        SESSION,
        ["slice"],
        ["fragment"],
        SUM,
        FRAME_TO_PREVIOUS_ROW,
        run="int(returned)",
    )
    sort_key = "IF(points > 0, struct(slice, fragment), NULL)"
    runs = numbered.groupBy(*SESSION, "run").agg(
        *alias_exprs(
            start=f"min_by(start, {sort_key})",
            exit=f"max_by(exit, {sort_key})",
            points="sum(points)",
            returned="bool_or(returned)",
            climb_rate="try_divide(sum(rate_sum), sum(rate_count))",
        )
    )
    lon_delta = "(exit.longitude - airport_longitude)"
    climbs = with_expr_columns(
        with_airport_position(runs.filter("start.is_takeoff"), airports),
        north="exit.latitude - airport_latitude",
        east=f"({lon_delta} - 360 * rint({lon_delta} / 360)) * cos(radians(airport_latitude))",
    )
    return climbs.selectExpr(
        *("airport", "start.row_seq", "icao24", "callsign", "session"),
        "start.snapshot_time AS takeoff_time",
        "exit.snapshot_time - start.snapshot_time AS duration_seconds",
        "points",
        "returned",
        "start.baro_altitude AS start_altitude",
        "start.velocity AS start_velocity",
        "exit.baro_altitude AS exit_altitude",
        "exit.velocity AS exit_velocity",
        "exit.distance_km AS exit_distance",
        "climb_rate",
        "IF(north = 0 AND east = 0, NULL, pmod(degrees(atan2(east, north)), 360)) AS exit_bearing",
    )


def _build_airborne_fragments(points: DataFrame, limits: Thresholds) -> DataFrame:
    """Aggregate airborne points per slice, splitting at each ground point that may end a run."""
    df = with_slice(sessionize(points, limits), limits)
    df = with_expr_columns(
        df.filter("NOT on_ground OR (on_ground AND previous_on_ground IS NOT TRUE)"),
        is_takeoff=is_takeoff(limits),
        fragment=f"count_if(on_ground) {over(slice_key(), TIME_ORDER, FRAME_TO_PREVIOUS_ROW)}",
    )
    state_cols = ["snapshot_time", "baro_altitude", "velocity"]
    start_cols = ["row_seq", "is_takeoff"]
    exit_cols = ["distance_km", "latitude", "longitude"]
    agg_exprs = {
        "start": f"min_by({struct_of(state_cols + start_cols)}, {struct_of(TIME_ORDER)})",
        "exit": f"max_by({struct_of(state_cols + exit_cols)}, {struct_of(TIME_ORDER)})",
        "points": "count(*)",
        "rate_sum": "sum(vertical_rate)",
        "rate_count": "count(vertical_rate)",
    }
    airborne_aggs = {
        name: f"{expr} FILTER (WHERE NOT on_ground)" for name, expr in agg_exprs.items()
    }
    by_fragment = df.groupBy(*slice_key(), "session", "fragment")
    return by_fragment.agg(*alias_exprs(returned="bool_or(on_ground)", **airborne_aggs))


def flight_legs(
    states: DataFrame,
    airports: DataFrame,
    gap_seconds: int = HOUR,
    airport_radius_km: float = 10.0,
    max_speed: float = 400.0,
) -> DataFrame:
    """Return one row per run of two or more airborne states of an aircraft, regardless of callsign.

    A ground state or a gap over ``gap_seconds`` ends a run. ``callsign`` is the run's most frequent
    one, and ``flown_km`` excludes steps faster than ``max_speed`` m/s. ``origin`` and
    ``destination`` are the airports nearest to the ground states just before and after, if any.
    """
    with use_small_partitions(states.sparkSession, estimate_task_count(states)):
        flights = checkpoint(_build_airborne_runs(states, gap_seconds, max_speed))
    endpoints = flights.selectExpr(*LEG_KEY, "posexplode(places) AS (side, place)")
    endpoints = endpoints.select(*LEG_KEY, "side", "place.*")
    nearest_airport_aggs = {
        name: f"min_by(airport, struct(distance_km, airport)) FILTER (WHERE side = {side})"
        for side, name in enumerate(("origin", "destination"))
    }
    routes = (
        join_nearby_airports(endpoints, airports, airport_radius_km)
        .groupBy(*LEG_KEY)
        .agg(*alias_exprs(**nearest_airport_aggs))
    )
    return flights.drop("places").join(routes, [*LEG_KEY], "left")


def _build_airborne_runs(
    states: DataFrame, gap_seconds: int, max_speed: float
) -> DataFrame:
    """Build flight legs, with the ground states before and after each leg in ``places``."""
    segments = materialize(
        _get_airborne_segments(
            _build_segments(states, gap_seconds, max_speed), gap_seconds
        )
    )
    legs = with_running_aggregates(
        segments, ["icao24"], [_DAY], ["snapshot_time"], MAX, first_time="opened_at"
    )
    by_callsign = _with_step_distance(legs, max_speed).groupBy(*LEG_KEY, "callsign")
    by_callsign = by_callsign.agg(
        *alias_exprs(
            last_time="max(exit.snapshot_time)",
            points="sum(points)",
            flown_km="sum(step_km + flown_km)",
            origin="max(origin)",
            destination="max(destination)",
        )
    )
    flights = by_callsign.groupBy(*LEG_KEY).agg(
        *alias_exprs(
            last_time="max(last_time)",
            points="sum(points)",
            callsign="min_by(callsign, struct(-points, callsign)) FILTER (WHERE callsign != '')",
            flown_km="sum(flown_km)",
            places="array(max(origin), max(destination))",
        )
    )
    return flights.filter("points > 1")


def _with_step_distance(rows: DataFrame, max_speed: float) -> DataFrame:
    """Add ``step_km``, the distance from ``previous``.

    The distance is 0 if ``previous`` is null or the implied speed exceeds ``max_speed``.
    """
    coordinate_cols = (
        "previous.latitude",
        "previous.longitude",
        "latitude",
        "longitude",
    )
    is_plausible = f"1000 * step_km <= {double(max_speed)} * (snapshot_time - previous.snapshot_time)"
    return with_expr_columns(
        with_distance(rows, "step_km", *coordinate_cols),
        step_km=f"IF({is_plausible}, step_km, 0)",
    )


def _build_segments(states: DataFrame, gap_seconds: int, max_speed: float) -> DataFrame:
    """Deduplicate states by aircraft and poll, then aggregate them into segments.

    A segment ends at midnight, at a gap over ``gap_seconds``, or when the ground flag or callsign
    changes. Each row holds the first state, the last state as ``exit``, and the segment's
    ``points`` and ``flown_km``.
    """
    state_cols = ["latitude", "longitude", "on_ground"]
    identified = states.filter(f"icao24 != '{UNSET_ADDRESS}'")
    valid_states = identified.filter(f"{VALID_POSITION} AND on_ground IS NOT NULL")
    first_value_aggs = {
        name: f"min_by({name}, row_seq)" for name in [*state_cols, "callsign"]
    }
    deduplicated = valid_states.groupBy("icao24", "snapshot_time").agg(
        *alias_exprs(**first_value_aggs)
    )

    day_window = over(["day", "icao24"], ["snapshot_time"])
    is_same_segment = (
        f"snapshot_time - lag(snapshot_time) {day_window} <= {gap_seconds} "
        f"AND on_ground = lag(on_ground) {day_window} AND callsign <=> lag(callsign) {day_window}"
    )
    previous_expr = (
        f"IF({is_same_segment}, lag({struct_of(_POSITION_COLUMNS)}) {day_window}, NULL)"
    )
    with_previous = with_expr_columns(
        with_expr_columns(deduplicated, day=_DAY), previous=previous_expr
    )
    with_previous = with_expr_columns(
        with_previous,
        opened_at=f"max(IF(previous IS NULL, snapshot_time, NULL)) {day_window}",
    )

    group_keys = ["icao24", "callsign", "on_ground"]
    by_segment = _with_step_distance(with_previous, max_speed).groupBy(
        *group_keys, "opened_at"
    )
    last_position_aggs = [
        f"max_by({name}, snapshot_time) AS {name}" for name in _POSITION_COLUMNS
    ]
    return by_segment.agg(
        *alias_exprs(
            **{name: f"min_by({name}, snapshot_time)" for name in _POSITION_COLUMNS},
            exit=struct_of([*last_position_aggs, "on_ground"]),
            points="count(*)",
            flown_km="sum(step_km)",
        )
    ).drop("opened_at")


def _get_airborne_segments(segments: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the airborne segments with their adjacent states."""
    lead_cols = [*_POSITION_COLUMNS, "on_ground"]
    with_adjacent = with_lag_lead(
        segments, ["icao24"], _DAY, ["snapshot_time"], ["exit"], lead_cols
    )

    def adjacent_state_expr(state_col: str, time_col: str, on_ground: str) -> str:
        is_within_gap = f"abs({state_col}.snapshot_time - {time_col}) <= {gap_seconds}"
        return f"IF({is_within_gap} AND {state_col}.on_ground = {on_ground}, {state_col}, NULL)"

    airborne_segments = with_expr_columns(
        strip_callsigns(with_adjacent.filter("NOT on_ground")),
        origin=adjacent_state_expr("previous.exit", "snapshot_time", "true"),
        destination=adjacent_state_expr("following", "exit.snapshot_time", "true"),
        previous=adjacent_state_expr("previous.exit", "snapshot_time", "false"),
    )
    return with_expr_columns(
        airborne_segments, opened_at="IF(previous IS NULL, snapshot_time, NULL)"
    ).drop("following")
