"""Douglas-Peucker simplification of approach trajectories.

The algorithm processes each *span* (the points between two retained vertices) independently.
Spans too large for a single task are split with Spark aggregations until they fit, then
simplified in batches with NumPy. Both implementations produce the same result.

Each Spark iteration splits every oversized span once. A path that repeatedly revisits the same
extreme points splits unevenly and needs many iterations; this is the algorithm's worst case.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shortfinal.analytics.trajectories import POINT_SLICE
from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import with_expr_columns, double, alias_exprs
from shortfinal.functions.geodesy import plane_x, plane_y
from shortfinal.operators.approaches import APPROACH
from shortfinal.operators.groups import map_groups_in_batches
from shortfinal.operators.ordered import SUM, with_running_aggregates
from shortfinal.operators.proximity import with_airport_position

MAX_TASK_POINTS = 2_000_000

_SPAN_KEY = (*APPROACH, "first_no")
_PASSTHROUGH_COLUMNS = ("snapshot_time", "latitude", "longitude", "baro_altitude")
_POINT = "struct(point_no, x, y)"


def simplify_paths(
    points: DataFrame,
    airports: DataFrame,
    tolerance_km: float = 0.2,
    max_task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Simplify each path in ``approach_points`` within the tolerance and number its vertices."""
    projected = checkpoint(
        with_airport_position(points, airports).selectExpr(
            *APPROACH,
            "point_no",
            *_PASSTHROUGH_COLUMNS,
            f"{plane_x('longitude', 'airport_latitude')} AS x",
            f"{plane_y('latitude')} AS y",
            "1L AS first_no",
            f"approach_size > {max_task_points} AS is_long",
        )
    )
    spans = projected.where("NOT is_long")
    long_paths = projected.where("is_long")
    if not long_paths.isEmpty():
        split_spans = _split_long_paths(
            checkpoint(long_paths), tolerance_km, max_task_points
        )
        spans = spans.union(split_spans)

    simplify_batch = partial(_simplify_spans, tolerance_km=tolerance_km)
    vertices = map_groups_in_batches(spans, _SPAN_KEY, ["point_no"], simplify_batch)
    # Deduplicate endpoints shared by adjacent spans, keeping the row from the earlier span.
    vertices = checkpoint(vertices.where("point_no = 1 OR point_no > first_no"))
    numbered = with_running_aggregates(
        vertices, APPROACH, [POINT_SLICE], ["point_no"], SUM, vertex_no="1L"
    )
    return numbered.selectExpr(
        *APPROACH, "point_no", "vertex_no", *_PASSTHROUGH_COLUMNS
    )


def _split_long_paths(
    points: DataFrame, tolerance_km: float, max_points: int
) -> DataFrame:
    """Assign points to spans that fit in a single task, keyed by ``first_no``.

    Only the small table of span endpoints (``a``, ``b``) changes between iterations. Spans
    already within the tolerance are reduced to their endpoints.
    """

    def join_points_to_spans(spans: DataFrame) -> DataFrame:
        blocks = f"sequence(a.point_no div {max_points}, b.point_no div {max_points})"
        span_blocks = with_expr_columns(
            broadcast_if_small(spans), block=f"explode({blocks})"
        )
        joined = with_expr_columns(points, block=f"point_no div {max_points}").join(
            span_blocks, [*APPROACH, "block"]
        )
        return joined.where("point_no >= a.point_no AND point_no <= b.point_no")

    endpoint_aggs = alias_exprs(
        a=f"min({_POINT})", b=f"max({_POINT})", is_straight="false"
    )
    spans, completed_spans = (
        checkpoint(points.groupBy(*APPROACH).agg(*endpoint_aggs)),
        [],
    )
    needs_split = f"NOT is_straight AND b.point_no - a.point_no >= {max_points}"
    while True:
        completed_spans.append(spans.where(f"NOT ({needs_split})"))
        if spans.where(needs_split).isEmpty():
            break
        spans = checkpoint(
            _split_at_farthest_point(
                join_points_to_spans(spans.where(needs_split)), tolerance_km
            )
        )

    span_points = join_points_to_spans(
        checkpoint(reduce(DataFrame.union, completed_spans))
    )
    retained_points = span_points.where(
        "NOT is_straight OR point_no IN (a.point_no, b.point_no)"
    )
    return with_expr_columns(retained_points, first_no="a.point_no").selectExpr(
        *points.columns
    )


def _split_at_farthest_point(span_points: DataFrame, tolerance_km: float) -> DataFrame:
    """Split each span at its farthest point, or mark it straight if within the tolerance."""
    offsets = with_expr_columns(
        span_points, px="x - a.x", py="y - a.y", dx="b.x - a.x", dy="b.y - a.y"
    )
    projection = "least(greatest(coalesce(try_divide(px * dx + py * dy, dx * dx + dy * dy), 0), 0), 1)"
    offsets = with_expr_columns(
        offsets, ex=f"px - {projection} * dx", ey=f"py - {projection} * dy"
    )
    farthest = with_expr_columns(offsets, off_km="sqrt(ex * ex + ey * ey)").groupBy(
        *APPROACH, "a", "b"
    )
    farthest = farthest.agg(
        *alias_exprs(
            cut=f"max_by({_POINT}, struct(off_km, -point_no))",
            is_straight=f"max(off_km) <= {double(tolerance_km)}",
        )
    )
    subspans = "array(struct(a, cut AS b), struct(cut AS a, b))"
    split_expr = f"inline(IF(is_straight, array(struct(a, b)), {subspans}))"
    return farthest.selectExpr(*APPROACH, split_expr, "is_straight")


def _distance_to_segment_km(
    x: np.ndarray, y: np.ndarray, point_idx: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each indexed point's distance to the segment from index ``a`` to index ``b``."""
    px = x[point_idx] - x[a]
    py = y[point_idx] - y[a]
    dx = x[b] - x[a]
    dy = y[b] - y[a]
    length_sq = dx * dx + dy * dy
    projection = np.clip(
        (px * dx + py * dy) / np.where(length_sq > 0, length_sq, 1), 0, 1
    )
    return np.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)


def _simplify_spans(spans: pd.DataFrame, tolerance_km: float) -> pd.DataFrame:
    """Simplify a batch of complete spans in point order and return the retained rows.

    Each iteration splits every unfinished span once. Long paths come from vehicles that revisit
    a few positions. Ties resolve to the earlier point, so distances are computed only for the
    first occurrence of each position within a span.
    """
    x = spans["x"].to_numpy()
    y = spans["y"].to_numpy()
    is_first = (spans["point_no"] == spans["first_no"]).to_numpy()
    keep_mask = is_first | np.append(is_first[1:], True)
    position_keys = pd.factorize(x + 1j * y)[0] * len(x)
    occurrences = np.append(np.sort(position_keys + np.arange(len(x))), len(x) ** 2)

    def find_next_occurrence(
        point_idx: np.ndarray, after_idx: np.ndarray
    ) -> np.ndarray:
        """Return each position's next index after ``after_idx``, or an out-of-range one if none."""
        return (
            occurrences[
                np.searchsorted(
                    occurrences, position_keys[point_idx] + after_idx, "right"
                )
            ]
            - position_keys[point_idx]
        )

    endpoint_idx = np.flatnonzero(keep_mask)
    interior_idx = np.flatnonzero(~keep_mask)
    span_idx = np.searchsorted(endpoint_idx, interior_idx)
    # One column per candidate: its index and the start and end indices of its span.
    candidates = np.array(
        [interior_idx, endpoint_idx[span_idx - 1], endpoint_idx[span_idx]]
    )
    candidates = candidates[
        :, find_next_occurrence(interior_idx, candidates[1]) == interior_idx
    ]
    while candidates.size:
        point_idx, a, b = candidates[:, np.argsort(candidates[0], kind="stable")]
        distance_km = _distance_to_segment_km(x, y, point_idx, a, b)
        is_span_start = np.diff(a, prepend=-1) > 0
        span_starts = np.flatnonzero(is_span_start)
        span_idx = np.cumsum(is_span_start) - 1
        max_distance_km = np.maximum.reduceat(distance_km, span_starts)[span_idx]
        split_idx = np.minimum.reduceat(
            np.where(distance_km == max_distance_km, point_idx, len(x)), span_starts
        )[span_idx]
        point_idx, a, b, split_idx = (
            indices[max_distance_km > tolerance_km]
            for indices in (point_idx, a, b, split_idx)
        )
        keep_mask[split_idx] = True
        candidates = np.hstack(
            [
                [point_idx, a, split_idx],
                [find_next_occurrence(point_idx, split_idx), split_idx, b],
            ]
        )
        candidates = candidates[:, candidates[0] < candidates[2]]
    return spans[keep_mask]
