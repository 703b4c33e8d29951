"""Spatial filters and radius joins.

Space is divided into a grid of cubes. One side of a join is keyed by its containing cube, the other
is replicated to every cube within the radius, and an equi-join finds each nearby pair exactly once.
Unlike latitude/longitude cells, cubes need no special handling at the poles or the antimeridian.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from shortfinal.cluster import broadcast_if_small
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    bigint_array_literal,
    alias_exprs,
    prevent_inlining,
    over,
)
from shortfinal.functions.geodesy import (
    SHORT_RANGE_KM,
    SHORTEST_DEGREE_KM,
    VALID_POSITION,
    in_bounding_box,
    short_distance_km,
    ecef_point,
)
from shortfinal.functions.long_geodesic import long_distance_km
from shortfinal.settings import NATIONAL_BOX, RING_RADII_KM, Airport, BoundingBox


def filter_to_bbox(states: DataFrame, bbox: BoundingBox = NATIONAL_BOX) -> DataFrame:
    """Return the states inside the bounding box, excluding those with a missing coordinate."""
    return states.filter(in_bounding_box(bbox))


def airborne_positions(states: DataFrame) -> DataFrame:
    """Return airborne states with a valid position. Rows with null ``on_ground`` are excluded."""
    return states.filter(f"NOT on_ground AND {VALID_POSITION}")


def with_distance(df: DataFrame, output_col: str, *coords: str) -> DataFrame:
    """Add the geodesic distance in km between two valid positions, at any range.

    ``coords`` are the latitude and longitude of the first position, then of the second. Only pairs
    beyond ``SHORT_RANGE_KM`` use a Python UDF, which requires reading ``df`` a second time.
    """
    with_points = with_expr_columns(
        df, _a=ecef_point(*coords[:2]), _b=ecef_point(*coords[2:])
    )
    distances = with_expr_columns(
        with_points, **{output_col: prevent_inlining(short_distance_km("_a", "_b"))}
    ).drop("_a", "_b")
    is_long_range = f"{output_col} > {double(SHORT_RANGE_KM)}"
    long_distance = explode(array(long_distance_km(*map(expr, coords))))
    long_range_rows = distances.filter(is_long_range).withColumn(
        output_col, long_distance
    )
    return distances.filter(f"({is_long_range}) IS NOT TRUE").union(long_range_rows)


def with_distance_to(states: DataFrame, airport: Airport) -> DataFrame:
    """Add ``distance_km``, the distance to the given airport, or null for an invalid position."""
    validated = with_expr_columns(
        states, _latitude=f"IF({VALID_POSITION}, latitude, NULL)"
    )
    airport_coords = (double(airport.latitude), double(airport.longitude))
    return with_distance(
        validated, "distance_km", "_latitude", "longitude", *airport_coords
    ).drop("_latitude")


def with_grid_cube(df: DataFrame, point: str, edge_km: float) -> DataFrame:
    """Add ``cube``, the key of the grid cube that contains the surface point."""
    cell_indices = ", ".join(
        f"floor({point}.{axis} / {double(edge_km)})" for axis in "xyz"
    )
    return with_expr_columns(df, cube=f"xxhash64({cell_indices})")


def explode_nearby_cubes(
    df: DataFrame, point: str, edge_km: float, radius_km: float
) -> DataFrame:
    """Explode each row into one row per ``cube`` within ``radius_km`` of the point on each axis."""
    for axis in "xyz":
        low, high = (
            f"floor(({point}.{axis} {sign} {double(radius_km)}) / {double(edge_km)})"
            for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS _{axis}")
    return with_expr_columns(df, cube="xxhash64(_x, _y, _z)").drop("_x", "_y", "_z")


def _airport_cubes(airports: DataFrame, radius_km: float) -> DataFrame:
    if not 0 < radius_km <= SHORT_RANGE_KM:
        raise ValueError(f"the radius must be above 0 and at most {SHORT_RANGE_KM} km")
    airport_points = broadcast_if_small(airports).selectExpr(
        "airport", f"{ecef_point()} AS site"
    )
    return explode_nearby_cubes(airport_points, "site", radius_km, radius_km)


def compute_bounding_box(airports: DataFrame, radius_km: float) -> BoundingBox:
    """Return a bounding box that contains every position within the radius of any airport.

    The box spans all longitudes if a circle could cross a pole or the antimeridian.
    """
    bound_exprs = (
        f"{func}({axis})"
        for axis in ("latitude", "longitude")
        for func in ("min", "max")
    )
    bounds = airports.selectExpr(*bound_exprs).first()
    south, north, west, east = (degrees or 0.0 for degrees in bounds)
    margin_deg = radius_km / SHORTEST_DEGREE_KM
    south = max(south - margin_deg, -90.0)
    north = min(north + margin_deg, 90.0)
    margin_deg /= math.cos(math.radians(max(abs(south), abs(north))))
    if west - margin_deg < -180 or east + margin_deg > 180:
        return BoundingBox(south, north, -180.0, 180.0)
    return BoundingBox(south, north, west - margin_deg, east + margin_deg)


def _join_airport_cubes(
    positions: DataFrame, cubes: DataFrame, radius_km: float, how: str
) -> DataFrame:
    pairs = with_grid_cube(positions, "point", radius_km).join(cubes, "cube", how)
    return with_expr_columns(
        pairs, distance_km=prevent_inlining(short_distance_km("point", "site"))
    )


def _join_within_radius(
    positions: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    cubes = _airport_cubes(airports, radius_km)
    with_points = with_expr_columns(
        filter_to_bbox(positions, compute_bounding_box(airports, radius_km)),
        point=ecef_point(),
    )
    return _join_airport_cubes(with_points, cubes, radius_km, "inner").filter(
        f"distance_km <= {double(radius_km)}"
    )


def join_nearby_airports(
    positions: DataFrame, airports: DataFrame, radius_km: float
) -> DataFrame:
    """Join each valid position to every airport within the radius, adding ``airport, distance_km``.

    The radius is inclusive, and a bounding box filter around the airports is pushed down to the
    scan. With a small airport table this needs no shuffle, and ``positions`` may be a stream.
    """
    return _join_within_radius(positions, airports, radius_km).drop(
        "cube", "point", "site"
    )


def with_candidate_airports(
    df: DataFrame, airports: DataFrame, radius_km: float, predicate: str
) -> DataFrame:
    """Keep all rows, joining those that match ``predicate`` to airports possibly within the radius.

    Adds ``airport`` and ``distance_km``, null if there is no candidate, and ``is_first``, true for
    exactly one copy of each row. This allows counting both rows and matches in a single pass.
    """
    is_first_expr = f"row_number() {over(['cube'], ['airport'])} = 1"
    cubes = broadcast_if_small(
        with_expr_columns(_airport_cubes(airports, radius_km), is_first=is_first_expr)
    )
    with_points = with_expr_columns(
        df, point=f"IF({predicate} AND {VALID_POSITION}, {ecef_point()}, NULL)"
    )
    joined = _join_airport_cubes(with_points, cubes, radius_km, "left").drop(
        "cube", "point", "site"
    )
    return with_expr_columns(joined, is_first="is_first IS NOT FALSE")


def smallest_ring(radii_km: Sequence[int] = RING_RADII_KM) -> str:
    """Return SQL for the smallest radius that is at least ``distance_km``."""
    when_clauses = " ".join(
        f"WHEN distance_km <= {km} THEN {km:d}L" for km in sorted(radii_km)
    )
    return f"CASE {when_clauses} END"


def explode_rings(
    matches: DataFrame, radii_km: Sequence[int] = RING_RADII_KM
) -> DataFrame:
    """Explode each ``join_nearby_airports`` row into one row per ``radius_km`` that contains it."""
    rings = with_expr_columns(
        matches, radius_km=f"explode({bigint_array_literal(radii_km)})"
    )
    return rings.filter("distance_km <= radius_km")


def ring_counts(
    states: DataFrame, airports: DataFrame, radii_km: Sequence[int] = RING_RADII_KM
) -> DataFrame:
    """Count airborne ``records`` per airport and radius. Counts are cumulative and include zeros."""
    matches = join_nearby_airports(airborne_positions(states), airports, max(radii_km))
    return ring_totals(with_expr_columns(matches, records="1L"), airports, radii_km)


def ring_totals(
    counts: DataFrame, airports: DataFrame, radii_km: Sequence[int]
) -> DataFrame:
    """Aggregate ``airport, distance_km, records`` rows into a total for every airport and ring."""
    records = explode_rings(counts, radii_km).select("airport", "radius_km", "records")
    zero_counts = airports.selectExpr(
        "airport", f"explode({bigint_array_literal(radii_km)})", "0L"
    )
    return (
        records.union(zero_counts)
        .groupBy("airport", "radius_km")
        .agg(*alias_exprs(records="sum(records)"))
    )


def airport_proximity(
    states: DataFrame, airports: DataFrame, radii_km: Sequence[int] = RING_RADII_KM
) -> DataFrame:
    """Like ``join_nearby_airports``, but add the smallest containing ``ring_km`` and ``is_nearest``.

    A match is the nearest if no other airport in its cube is closer, with ties broken by the lowest
    airport code. Looking up the other airports avoids shuffling the matches to rank them.
    """
    cubes = _airport_cubes(airports, max(radii_km))
    other_airports = cubes.selectExpr(
        "cube AS rival_cube", "airport AS rival", "site AS rival_site"
    )
    is_closer = (
        f"rival_cube = cube AND rival != airport AND "
        f"named_struct('km', {short_distance_km('point', 'rival_site')}, 'code', rival) "
        "< named_struct('km', distance_km, 'code', airport)"
    )
    return states.sparkSession.sql(
        f"SELECT * EXCEPT (cube, point, site), {smallest_ring(radii_km)} AS ring_km, "
        f"NOT EXISTS (SELECT 1 FROM {{rivals}} WHERE {is_closer}) AS is_nearest FROM {{matches}}",
        rivals=other_airports,
        matches=_join_within_radius(states, airports, max(radii_km)),
    )


def with_airport_position(df: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``airport_latitude`` and ``airport_longitude``."""
    positions = broadcast_if_small(airports).selectExpr(
        "airport", "latitude AS airport_latitude", "longitude AS airport_longitude"
    )
    return df.join(positions, "airport")
