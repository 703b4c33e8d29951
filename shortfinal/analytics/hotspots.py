"""Detection of aprons and unlisted landing sites by clustering stationary aircraft positions."""

from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    bigint_array_literal,
    alias_exprs,
)
from shortfinal.functions.geodesy import VALID_POSITION
from shortfinal.operators.components import connected_components


def find_ground_hotspots(
    states: DataFrame,
    cells_per_degree: int = 1024,
    max_speed: float = 1.0,
    min_aircraft: int = 2,
) -> DataFrame:
    """Return one row per connected component of grid cells with enough stationary aircraft.

    A hotspot is identified by its minimum cell, ordered by latitude and then longitude. The grid
    does not wrap around at the antimeridian.
    """
    stationary_states = states.filter(
        f"on_ground AND velocity BETWEEN 0 AND {double(max_speed)} "
        f"AND icao24 IS NOT NULL AND {VALID_POSITION}"
    )
    # Cell ids are in row-major order, padded with unused ids between adjacent rows.
    row_width = 362 * cells_per_degree
    cell_id = (
        f"floor(latitude * {cells_per_degree}) * {row_width} "
        f"+ floor(longitude * {cells_per_degree}) + {row_width // 2}"
    )
    visits = checkpoint(
        stationary_states.groupBy(*alias_exprs(node=cell_id), "icao24").agg(
            *alias_exprs(
                records="count(*)", latitude="sum(latitude)", longitude="sum(longitude)"
            )
        )
    )
    active_cells = (
        visits.groupBy("node").count().filter(f"count >= {min_aircraft}").select("node")
    )
    neighbour_offsets = bigint_array_literal(
        [1, row_width - 1, row_width, row_width + 1]
    )
    edges = (
        with_expr_columns(active_cells, step=f"explode({neighbour_offsets})")
        .selectExpr("node + step AS node", "node AS neighbour")
        .join(active_cells, "node", "left_semi")
    )
    hotspots = active_cells.join(connected_components(edges), "node", "left")
    hotspot_visits = visits.join(
        checkpoint(with_expr_columns(hotspots, root="coalesce(root, node)")), "node"
    )
    return hotspot_visits.groupBy(
        *alias_exprs(
            lat_cell=f"(root - pmod(root, {row_width})) div {row_width}",
            lon_cell=f"pmod(root, {row_width}) - {row_width // 2}",
        )
    ).agg(
        *alias_exprs(
            cells="count(DISTINCT node)",
            records="sum(records)",
            aircraft="count(DISTINCT icao24)",
            latitude="sum(latitude) / sum(records)",
            longitude="sum(longitude) / sum(records)",
        )
    )
