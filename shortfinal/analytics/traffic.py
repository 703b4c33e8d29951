"""Traffic density, traffic volume and close encounters between aircraft."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    double,
    bigint_array_literal,
    alias_exprs,
    prevent_inlining,
    over,
)
from shortfinal.functions.geodesy import (
    SHORTEST_DEGREE_KM,
    short_distance_km,
    ecef_point,
)
from shortfinal.functions.times import HOUR, floor_to, utc_date
from shortfinal.operators.groups import skew_join, with_group_totals
from shortfinal.operators.proximity import (
    airborne_positions,
    filter_to_bbox,
    explode_nearby_cubes,
    with_grid_cube,
    explode_rings,
    join_nearby_airports,
    smallest_ring,
)
from shortfinal.settings import (
    DEFAULT_THRESHOLDS,
    NATIONAL_BOX,
    RING_RADII_KM,
    BoundingBox,
)

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14

# A KLL sketch of this size has a rank error of about 0.1% and is exact below this many values.
QUANTILE_SKETCH_SIZE = 4096

# Joining two blocks of this size produces four million pairs and takes a few seconds.
AIRCRAFT_PER_BLOCK = 2000


def build_density_grid(
    states: DataFrame,
    bbox: BoundingBox = NATIONAL_BOX,
    cells_per_degree: int = 16,
    band_metres: int = 1000,
) -> DataFrame:
    """Aggregate airborne traffic within the bounding box by grid cell and altitude band.

    States are pre-aggregated by cell, aircraft and hour to reduce the input to the distinct counts.
    """
    cell_exprs = {
        "lat_cell": f"floor(latitude * {cells_per_degree})",
        "lon_cell": f"floor(longitude * {cells_per_degree})",
        "altitude_band": f"floor(baro_altitude / {band_metres})",
    }
    airborne = filter_to_bbox(states, bbox).filter(
        "NOT on_ground AND baro_altitude IS NOT NULL"
    )
    hourly_totals = airborne.groupBy(
        *alias_exprs(**cell_exprs, hour=floor_to("snapshot_time", HOUR)), "icao24"
    ).agg(
        *alias_exprs(
            records="count(*)", speeds="count(velocity)", speed_sum="sum(velocity)"
        )
    )
    return hourly_totals.groupBy(*cell_exprs).agg(
        *alias_exprs(
            records="sum(records)",
            aircraft="count(DISTINCT icao24)",
            active_hours="count(DISTINCT hour)",
            mean_velocity="try_divide(sum(speed_sum), sum(speeds))",
        )
    )


def close_encounters(
    states: DataFrame,
    max_km: float = 5.0,
    max_altitude_gap: float = 300.0,
    block_aircraft: int = AIRCRAFT_PER_BLOCK,
) -> DataFrame:
    """Find pairs of airborne aircraft that are close to each other in the same poll.

    A pair must be within ``max_km`` horizontally and under ``max_altitude_gap`` metres vertically.

    The join key is the poll, grid cube and altitude layer. Cubes and layers are a few times the
    thresholds, so the number of candidate pairs stays proportional to the number of matches.
    Skewed cubes, such as when a receiver reports one position for all aircraft, are joined in
    blocks of about ``block_aircraft``.
    """
    valid_states = airborne_positions(states).filter(
        "snapshot_time IS NOT NULL AND icao24 IS NOT NULL AND baro_altitude IS NOT NULL"
    )
    fields = ("latitude", "longitude", "baro_altitude")
    aircraft = valid_states.groupBy("snapshot_time", "icao24").agg(
        *alias_exprs(**{name: f"min_by({name}, row_seq)" for name in fields})
    )
    aircraft = with_expr_columns(aircraft, point=ecef_point())

    def layer_expr(altitude: str) -> str:
        return f"coalesce(floor(({altitude}) / {double(4 * max_altitude_gap)}), 0)"

    def prepare_join_side(df: DataFrame, prefix: str, layers: str) -> DataFrame:
        prefixed_columns = (
            f"{field} AS {prefix}_{field}" for field in ("icao24", *fields)
        )
        return df.selectExpr(
            "snapshot_time", "cube", f"{layers} AS layer", *prefixed_columns
        )

    edge_km = 6 * max_km
    layer_bounds = f"{layer_expr('baro_altitude')}, {layer_expr(f'baro_altitude + {double(max_altitude_gap)}')}"
    upper = prepare_join_side(
        with_grid_cube(aircraft, "point", edge_km), "upper", layer_expr("baro_altitude")
    )
    replicated = explode_nearby_cubes(aircraft, "point", edge_km, max_km)
    lower = prepare_join_side(replicated, "lower", f"explode(sequence({layer_bounds}))")

    pairs = with_expr_columns(
        skew_join(lower, upper, ["snapshot_time", "cube", "layer"], block_aircraft),
        altitude_gap="upper_baro_altitude - lower_baro_altitude",
    ).filter(
        "(altitude_gap > 0 OR (altitude_gap = 0 AND lower_icao24 < upper_icao24)) "
        f"AND altitude_gap < {double(max_altitude_gap)} "
        f"AND abs(upper_latitude - lower_latitude) <= {double(max_km / SHORTEST_DEGREE_KM)}"
    )
    pairs = with_expr_columns(
        pairs,
        lower=ecef_point("lower_latitude", "lower_longitude"),
        upper=ecef_point("upper_latitude", "upper_longitude"),
    )
    pair_distances = with_expr_columns(
        pairs, distance_km=prevent_inlining(short_distance_km("lower", "upper"))
    )
    return pair_distances.filter(f"distance_km <= {double(max_km)}").selectExpr(
        "snapshot_time",
        "least(lower_icao24, upper_icao24) AS icao24_a",
        "greatest(lower_icao24, upper_icao24) AS icao24_b",
        "distance_km",
        "altitude_gap",
    )


def _filter_identified_near_airports(
    states: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    return join_nearby_airports(
        states.filter("icao24 IS NOT NULL"), airports, radius_km
    )


def build_daily_aircraft_sketches(
    states: DataFrame,
    airports: DataFrame,
    radius_km: float = DEFAULT_THRESHOLDS.approach_km,
) -> DataFrame:
    """Count nearby records and build a mergeable HLL address sketch per airport and UTC date."""
    nearby = _filter_identified_near_airports(states, airports, radius_km)
    # Hash the address first because the sketch would otherwise ignore empty strings.
    return nearby.groupBy(
        "airport", *alias_exprs(utc_date=utc_date("snapshot_time"))
    ).agg(
        *alias_exprs(
            records="count(*)",
            sketch=f"hll_sketch_agg(xxhash64(icao24), {SKETCH_BITS})",
        )
    )


def estimate_distinct_aircraft(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct aircraft from the daily sketches."""

    def estimate_over_frame(frame: str) -> str:
        window = over(["airport"], ["unix_date(utc_date)"], frame)
        return f"hll_sketch_estimate(hll_union_agg(sketch) {window})"

    return sketches.selectExpr(
        "airport",
        "utc_date",
        "records",
        "hll_sketch_estimate(sketch) AS aircraft_day",
        f"{estimate_over_frame('RANGE BETWEEN 6 PRECEDING AND CURRENT ROW')} AS aircraft_week",
        f"{estimate_over_frame(FRAME_TO_CURRENT_ROW)} AS aircraft_to_date",
    )


def estimate_ring_quantiles(
    states: DataFrame,
    airports: DataFrame,
    radii_km: Sequence[int] = RING_RADII_KM,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
) -> DataFrame:
    """Estimate altitude, speed and vertical rate percentiles for each airport's rings.

    Each state is added only to its smallest ring's sketches, which are merged for larger rings.
    """
    fields = ["baro_altitude", "velocity", "vertical_rate"]
    nearby = join_nearby_airports(airborne_positions(states), airports, max(radii_km))
    band_sketches = nearby.groupBy(
        "airport", *alias_exprs(distance_km=smallest_ring(radii_km))
    ).agg(
        *alias_exprs(
            **{f: f"kll_sketch_agg_double({f}, {QUANTILE_SKETCH_SIZE})" for f in fields}
        )
    )
    group_key = ["airport", "radius_km", "field"]
    ring_sketches = (
        explode_rings(
            band_sketches.unpivot(
                ["airport", "distance_km"], fields, "field", "sketch"
            ),
            radii_km,
        )
        .filter("kll_sketch_get_n_double(sketch) > 0")
        .groupBy(*group_key)
        .agg(
            *alias_exprs(sketch=f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})")
        )
    )
    probabilities = ", ".join(
        double(percentile / 100) for percentile in sorted(set(percentiles))
    )
    estimates = f"kll_sketch_get_quantile_double(sketch, array({probabilities}))"
    return ring_sketches.selectExpr(
        "*", f"posexplode({estimates}) AS (place, estimate)"
    ).selectExpr(
        *group_key,
        f"{bigint_array_literal(percentiles)}[place] AS percentile",
        "kll_sketch_get_n_double(sketch) AS readings",
        "estimate",
    )


def find_frequent_transponders(
    states: DataFrame,
    airports: DataFrame,
    min_percent: float = 1.0,
    radius_km: float = DEFAULT_THRESHOLDS.approach_km,
) -> DataFrame:
    """Find addresses that account for at least ``min_percent`` of the records near an airport.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    nearby = _filter_identified_near_airports(states, airports, radius_km)
    counts = nearby.groupBy("airport", "icao24").agg(
        *alias_exprs(estimated_records="count(*)")
    )
    counts_with_totals = with_group_totals(
        checkpoint(counts),
        ["airport"],
        ["icao24"],
        airport_records="sum(estimated_records)",
    )
    return counts_with_totals.filter(
        f"100 * estimated_records >= {double(min_percent)} * airport_records"
    )
