"""Incremental landing detection that resumes at a day boundary without rereading earlier states.

A track's *progress* for a day is its latest session as of the end of that day: the session number
and all its pieces so far, merged into one. This is all that is needed to process later states.
"""

from pyspark.sql import DataFrame

from shortfinal.functions.expressions import (
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    double,
    alias_exprs,
    over,
    struct_of,
)
from shortfinal.functions.times import DAY, floor_to
from shortfinal.operators.approaches import (
    PIECE_MERGE_AGGREGATES,
    split_into_pieces,
    mark_events,
)
from shortfinal.operators.tracks import SESSION, TRACK
from shortfinal.settings import Thresholds

PROGRESS_COLUMNS = (*SESSION, *PIECE_MERGE_AGGREGATES)


def resume_pieces(
    points: DataFrame, progress: DataFrame | None, limits: Thresholds
) -> DataFrame:
    """Like ``build_marked_pieces``, but resume from the ``progress`` rows of all earlier days.

    Each track's latest progress is included as a piece with a null ``slice``. If that session had
    already landed, ``event_time`` precedes the new points but is not the actual landing time.
    """
    pieces = with_expr_columns(split_into_pieces(points, limits), sessions_before="0L")
    if progress is not None:
        latest_expr = (
            f"max_by({struct_of(['session', *PIECE_MERGE_AGGREGATES])}, last_time)"
        )
        latest_progress = (
            progress.groupBy(*TRACK)
            .agg(*alias_exprs(latest=latest_expr))
            .selectExpr(*TRACK, "latest.*")
        )
        latest_progress = with_expr_columns(
            latest_progress, sessions_before="session - 1"
        ).drop("session")
        pieces = pieces.unionByName(latest_progress, allowMissingColumns=True)
    marked_pieces = mark_events(pieces, limits.gap_seconds, double(limits.landing_km))
    return with_expr_columns(
        marked_pieces, session=f"session + max(sessions_before) {over(TRACK)}"
    )


def daily_progress(marked_pieces: DataFrame) -> DataFrame:
    """Return each track's progress for every day it has points in the ``resume_pieces`` output."""
    day = floor_to("last_time", DAY)
    session_window = over(SESSION, ["piece_no"], FRAME_TO_CURRENT_ROW)
    merged = with_expr_columns(
        marked_pieces,
        ends_day=f"NOT lead({day}) {over(TRACK, ['piece_no'])} <=> {day}",
        **{
            name: f"{aggregate} {session_window}"
            for name, aggregate in PIECE_MERGE_AGGREGATES.items()
        },
    )
    return merged.filter("ends_day AND slice IS NOT NULL").select(*PROGRESS_COLUMNS)
