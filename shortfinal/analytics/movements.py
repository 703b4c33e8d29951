"""Airport movement analytics: session outcomes, landings, take-offs, turnarounds and routes."""

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    struct_of,
)
from shortfinal.operators.approaches import NATURAL_KEY, split_into_pieces, summarise
from shortfinal.operators.crowds import shard_columns, time_slice
from shortfinal.operators.groups import with_group_totals
from shortfinal.operators.ordered import SUM, with_lag_lead, with_running_aggregates
from shortfinal.operators.tracks import (
    SESSION,
    TIME_ORDER,
    is_landing,
    is_takeoff,
    link_pieces,
    session_pieces,
    sessionize,
    slice_key,
    select_change_points,
    with_slice,
)
from shortfinal.settings import DEFAULT_THRESHOLDS, Thresholds


def session_outcomes(
    points: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    low_altitude: float = 500.0,
) -> DataFrame:
    """Classify each session of track points by its outcome.

    A ``probable_landing`` has no transition, but was last seen airborne close to the airport, low
    and descending: the touchdown was most likely missed.
    """
    landing_condition = is_landing(limits)
    takeoff_condition = is_takeoff(limits)
    is_on_final = (
        f"distance_km <= {double(limits.landing_km)} "
        f"AND baro_altitude < {double(low_altitude)} AND vertical_rate < 0"
    )
    pieces = session_pieces(
        points,
        limits,
        min_distance="min(distance_km)",
        landed=f"bool_or({landing_condition})",
        departed=f"bool_or({takeoff_condition})",
        airborne="count_if(NOT on_ground)",
        ground="count_if(on_ground)",
        ends_on_final=f"max_by({is_on_final}, place) FILTER (WHERE NOT on_ground)",
    )
    outcome_expr = f"""
        CASE WHEN bool_or(landed OR {landing_condition}) THEN 'landed'
             WHEN bool_or(departed OR {takeoff_condition}) THEN 'departed'
             WHEN max_by(ends_on_final, piece_no) FILTER (WHERE airborne > 0)
                 THEN 'probable_landing'
             WHEN sum(airborne) > 0 AND sum(ground) = 0 THEN 'airborne_only'
             WHEN sum(ground) > 0 AND sum(airborne) = 0 THEN 'ground_only'
             ELSE 'other' END"""
    return pieces.groupBy(*SESSION).agg(
        *alias_exprs(
            first_time="min(first_time)",
            last_time="max(last_time)",
            points="sum(points)",
            min_distance="min(min_distance)",
            outcome=outcome_expr,
        )
    )


def hidden_landings(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return approaches whose landing is detected only when null ground flags are skipped.

    Points with a null flag still count for sessionization and are included in the approach.
    Sessions that already contain a detected landing are excluded.
    """
    change_points = sessionize(checkpoint(select_change_points(points, limits)), limits)
    change_points = checkpoint(with_slice(change_points, limits))
    with_previous = with_lag_lead(
        change_points.filter("on_ground IS NOT NULL"),
        SESSION,
        "slice",
        TIME_ORDER,
        previous=["on_ground"],
    )
    forward_filled = with_expr_columns(
        with_previous,
        detected=is_landing(limits),
        previous_on_ground="previous.on_ground",
    )
    landings = forward_filled.filter(is_landing(limits)).groupBy(*SESSION)
    first_landings = landings.agg(
        *alias_exprs(event_time="min(snapshot_time)", detected="bool_or(detected)")
    )

    slices = change_points.select(*SESSION, "slice").distinct()
    slices = checkpoint(
        slices.join(first_landings.filter("detected IS NOT TRUE"), [*SESSION])
    )
    matched_points = with_slice(points, limits).join(
        broadcast_if_small(slices), slice_key()
    )
    extra_aggs = {"event_time": "min(event_time)", "own_session": "min(session)"}
    pieces = split_into_pieces(
        matched_points.filter("snapshot_time <= event_time"), limits, **extra_aggs
    )
    return summarise(
        with_expr_columns(
            link_pieces(pieces, limits.gap_seconds), session="own_session"
        )
    )


def taxi_in_times(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, max_speed: float = 1.0
) -> DataFrame:
    """Compute the seconds from each approach's landing event to its first stop, with no cap.

    The time is null if the aircraft is airborne again, or its session ends, before it stops.
    """
    is_stationary = (
        f"coalesce(on_ground AND velocity BETWEEN 0 AND {double(max_speed)}, false)"
    )
    change_points = select_change_points(
        with_expr_columns(points, standing=is_stationary),
        limits,
        ["on_ground", "standing"],
    )
    change_points = with_expr_columns(
        sessionize(checkpoint(change_points), limits),
        lands=is_landing(limits),
        place=struct_of(TIME_ORDER),
    )
    candidate_points = checkpoint(
        change_points.filter("lands OR standing OR NOT on_ground")
    )
    first_landing_expr = "min(place) FILTER (WHERE lands)"
    post_landing_points = with_group_totals(
        candidate_points, SESSION, TIME_ORDER, event=first_landing_expr
    ).filter("place >= event")
    elapsed_expr = "IF(standing, snapshot_time - event_time, NULL)"
    taxi_seconds_expr = (
        f"min_by({elapsed_expr}, place) FILTER (WHERE standing OR NOT on_ground)"
    )
    by_approach = with_expr_columns(
        post_landing_points, event_time="event.snapshot_time"
    ).groupBy(*NATURAL_KEY)
    return by_approach.agg(*alias_exprs(taxi_seconds=taxi_seconds_expr))


def detect_movements(
    points: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Detect all landings and take-offs in the track points, without debouncing the ground flag."""
    sessions = sessionize(checkpoint(select_change_points(points, limits)), limits)
    return sessions.filter(f"{is_landing(limits)} OR {is_takeoff(limits)}").selectExpr(
        "airport",
        "row_seq",
        "icao24",
        "callsign",
        "session",
        "snapshot_time",
        "IF(on_ground, 'landing', 'takeoff') AS movement",
        *shard_columns(points),
    )


def build_movement_log(
    movements: DataFrame, touch_and_go_seconds: int = 120
) -> DataFrame:
    """Number the rows from ``detect_movements`` per session and flag touch-and-go landings."""
    with_next = with_lag_lead(
        movements,
        SESSION,
        time_slice(movements),
        TIME_ORDER,
        following=["movement", "snapshot_time"],
    )
    is_touch_and_go = (
        "movement = 'landing' AND following.movement = 'takeoff' "
        f"AND following.snapshot_time - snapshot_time <= {touch_and_go_seconds}"
    )
    flagged = with_expr_columns(
        with_next, touch_and_go=f"coalesce({is_touch_and_go}, false)"
    ).drop("following")
    numbered = with_running_aggregates(
        checkpoint(flagged),
        SESSION,
        [time_slice(movements)],
        TIME_ORDER,
        SUM,
        movement_no="1L",
    )
    return numbered.selectExpr(*movements.columns, "movement_no", "touch_and_go").drop(
        "shard"
    )


def _pair_consecutive_movements(
    movements: DataFrame,
    first_type: str,
    next_type: str,
    seconds_range: tuple[int, int],
) -> DataFrame:
    """Pair an aircraft's consecutive movements of the given types whose time gap is in range."""
    with_next = with_lag_lead(
        movements,
        keys=["icao24"],
        slice_by=time_slice(movements),
        order=[*TIME_ORDER, "airport"],
        following=["airport", "callsign", "snapshot_time", "movement"],
    )
    return with_expr_columns(
        with_next, seconds="following.snapshot_time - snapshot_time"
    ).filter(
        f"movement = '{first_type}' AND following.movement = '{next_type}' "
        f"AND seconds BETWEEN {seconds_range[0]} AND {seconds_range[1]}"
    )


def find_turnarounds(
    movements: DataFrame, seconds_range: tuple[int, int] = (600, 86400)
) -> DataFrame:
    """Return each turnaround from a landing to the next take-off at the same airport."""
    turnarounds = _pair_consecutive_movements(
        movements, "landing", "takeoff", seconds_range
    ).filter("following.airport = airport")
    return turnarounds.selectExpr(
        "airport",
        "icao24",
        "row_seq AS landing_row_seq",
        "snapshot_time AS landed_at",
        "following.snapshot_time AS departed_at",
        "seconds AS ground_seconds",
        "callsign AS arrival_callsign",
        "following.callsign AS departure_callsign",
    )


def summarise_routes(
    movements: DataFrame, seconds_range: tuple[int, int] = (300, 14400)
) -> DataFrame:
    """Aggregate flight counts and durations by origin and destination.

    Durations are whole seconds in a fixed range, which bounds the exact median's aggregation state.
    """
    flights = _pair_consecutive_movements(
        movements, "takeoff", "landing", seconds_range
    ).selectExpr(
        "airport AS origin", "following.airport AS destination", "icao24", "seconds"
    )
    by_route = flights.filter("origin != destination").groupBy("origin", "destination")
    return by_route.agg(
        *alias_exprs(
            flights="count(*)",
            aircraft="count(DISTINCT icao24)",
            min_seconds="min(seconds)",
            median_seconds="median(seconds)",
            max_seconds="max(seconds)",
        )
    )
