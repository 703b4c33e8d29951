"""Per-airport arrival route clustering and approach similarity search.

Both take the output of ``analytics.trajectories.build_shape_vectors``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shortfinal.analytics.trajectories import SHAPE_DIMENSIONS
from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.operators.approaches import APPROACH
from shortfinal.operators.nearest import nearest_neighbours
from shortfinal.sources.store import Store, Table

ROUTES = Table("routes")
APPROACH_ROUTES = Table("approach_routes")

# Each seeding pass samples up to CANDIDATES_PER_ROUTE candidates per airport and requested route.
SEEDING_PASSES, CANDIDATES_PER_ROUTE = 3, 3
MAX_PASSES = 100
# Clustering has converged once at most this fraction of an airport's shapes would be reassigned.
CONVERGENCE_TOLERANCE = 0.01

_AXES = range(SHAPE_DIMENSIONS)
# Squared-distance tolerance for rounding error: a shape within 1 mm of a centroid counts as equal.
_SHAPE_EPSILON = 1e-12


def similar_approaches(shapes: DataFrame, count: int = 5) -> DataFrame:
    """Find approximate nearest neighbours per airport, each at most 10% farther than the true one."""
    vectors = shapes.selectExpr(
        "airport AS group_key", "approach_id AS id", "shape AS vector"
    )
    neighbours = nearest_neighbours(checkpoint(vectors), SHAPE_DIMENSIONS, count)
    return neighbours.toDF(*APPROACH, "neighbour_no", "neighbour_id", "separation_km")


def learn_routes(shapes: DataFrame, store: Store, max_routes: int = 8) -> Report:
    """Cluster each airport's shapes with k-means, and write the routes and route assignments.

    MLlib would need one run per airport. Here all airports are fitted together, and both seeding
    and Lloyd's iterations are aggregations over all shapes. An empty cluster is reseeded with the
    shape farthest from its nearest centroid. Raises ``RuntimeError`` if k-means does not converge.
    """
    shapes = checkpoint(shapes)
    centroids = _init_centroids(shapes, max_routes)
    for iteration in range(1, MAX_PASSES + 1):
        assigned = _with_nearest_route(shapes, centroids, "route")
        routes = checkpoint(_compute_centroids(assigned))
        unconverged = checkpoint(
            _find_unconverged_airports(assigned, routes, max_routes)
        )
        if unconverged.isEmpty():
            break
        reseeded = unconverged.where("route IS NOT NULL")
        centroids = routes.unionByName(reseeded, allowMissingColumns=True)
    else:
        raise RuntimeError(f"the routes did not settle in {MAX_PASSES} passes")

    approach_routes = assigned.join(
        broadcast_if_small(routes), ["airport", "route"]
    ).selectExpr(
        *APPROACH,
        "route",
        "route_size",
        f"sqrt({_squared_distance_sql('mean_shape')}) AS offset_km",
    )
    store.replace(ROUTES, routes)
    store.replace(APPROACH_ROUTES, approach_routes)
    store.commit()
    return log_report("learn_routes", routes=routes.count(), passes=iteration)


def _squared_distance_sql(other: str) -> str:
    differences = (f"(shape[{i}] - {other}[{i}])" for i in _AXES)
    return " + ".join(f"{difference} * {difference}" for difference in differences)


def _with_nearest_route(shapes: DataFrame, routes: DataFrame, name: str) -> DataFrame:
    """Add the airport's nearest route (lowest label on ties) and its squared distance, ``gap``."""
    airport_routes = routes.groupBy("airport").agg(
        *alias_exprs(choices="collect_list(struct(route, mean_shape))")
    )
    squared_distance = _squared_distance_sql("choice.mean_shape")
    route_distances = f"transform(choices, choice -> struct({squared_distance} AS gap, choice.route AS {name}))"
    joined = shapes.drop("gap").join(
        broadcast_if_small(checkpoint(airport_routes)), "airport"
    )
    return joined.selectExpr(
        "* EXCEPT (choices)", f"inline(array(array_min({route_distances})))"
    )


def _compute_centroids(assigned: DataFrame) -> DataFrame:
    mean_shape = f"array({', '.join(f'avg(shape[{i}])' for i in _AXES)})"
    routes = assigned.groupBy("airport", "route")
    return routes.agg(*alias_exprs(route_size="count(*)", mean_shape=mean_shape))


def _find_unconverged_airports(
    assigned: DataFrame, routes: DataFrame, max_routes: int
) -> DataFrame:
    """Return airports that need another iteration, with an unused ``route`` if one can be reseeded."""
    unused_label = (
        f"array_min(array_except(sequence(1L, {max_routes}), collect_set(route)))"
    )
    per_airport = _with_nearest_route(assigned, routes, "nearest").groupBy("airport")
    return per_airport.agg(
        *alias_exprs(
            moving="avg(int(route != nearest))",
            route=f"IF(max(gap) > {_SHAPE_EPSILON}, {unused_label}, NULL)",
            mean_shape="max_by(shape, struct(gap, approach_id))",
        )
    ).where(f"moving > {CONVERGENCE_TOLERANCE} OR route IS NOT NULL")


def _init_centroids(shapes: DataFrame, count: int) -> DataFrame:
    """Initialise centroids with k-means|| (Bahmani et al., "Scalable K-Means++", 2012).

    Each pass samples candidates from all shapes, favouring those far from earlier candidates. Each
    candidate is weighted by the number of shapes nearest to it, and only candidates are clustered.
    """
    num_buckets = CANDIDATES_PER_ROUTE * count
    candidates = None
    assigned = with_expr_columns(shapes, gap="1D")
    for iteration in range(SEEDING_PASSES):
        bucket = f"{iteration * num_buckets} + pmod(xxhash64(approach_id, {iteration}), {num_buckets})"
        uniform = f"(pmod(hash(approach_id, {iteration}), {2**30}) + 0.5D) / {2**30}"
        per_bucket = with_expr_columns(assigned.where("gap > 0"), route=bucket).groupBy(
            "airport", "route"
        )
        sampled = per_bucket.agg(
            *alias_exprs(mean_shape=f"min_by(shape, -ln({uniform}) / gap)")
        )
        sampled = sampled.groupBy("airport", "mean_shape").agg(
            *alias_exprs(route="min(route)")
        )
        candidates = checkpoint(
            sampled if candidates is None else candidates.union(sampled)
        )
        assigned = _with_nearest_route(shapes, candidates, "route")

    def cluster_candidates(weighted_candidates: pd.DataFrame) -> pd.DataFrame:
        return _init_airport_centroids(weighted_candidates.sort_values("route"), count)

    per_airport = _compute_centroids(assigned).groupBy("airport")
    return per_airport.applyInPandas(
        cluster_candidates, "airport STRING, route BIGINT, mean_shape ARRAY<DOUBLE>"
    )


def _init_airport_centroids(candidates: pd.DataFrame, count: int) -> pd.DataFrame:
    """Return the best centroids from several k-means++ runs on one airport's weighted candidates."""
    points = np.stack(candidates["mean_shape"].to_list())
    weights = candidates["route_size"].to_numpy(float)
    rng = np.random.default_rng(0)

    def squared_distances(centroids: list[np.ndarray]) -> np.ndarray:
        return ((points[:, None, :] - np.array(centroids)) ** 2).sum(axis=2)

    def run_kmeans() -> list[np.ndarray]:
        centroids, costs = [], weights
        while len(centroids) < count and costs.any():
            centroids.append(rng.choice(points, p=costs / costs.sum()))
            costs = weights * squared_distances(centroids).min(axis=1)
        for _ in range(15):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                np.average(points, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        return centroids

    best = min(
        (run_kmeans() for _ in range(8)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )
    airport = candidates["airport"].iloc[0]
    labels = np.arange(1, len(best) + 1)
    return pd.DataFrame({"airport": airport, "route": labels, "mean_shape": best})
