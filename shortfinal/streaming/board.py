"""Score a stream of poll files with the saved arrivals board models."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shortfinal.functions.times import partition_day
from shortfinal.jobs.outputs import airport_fingerprint
from shortfinal.models.board import Board
from shortfinal.operators.snapshots import flatten_states, parse_polls
from shortfinal.sources.store import Store, Table
from shortfinal.streaming.batches import build_store_writer

ARRIVALS_BOARD = Table("arrivals_board", partition_day("snapshot_time"))

_STATE_COLUMNS = ("airport", "file_name", "state_no", "icao24", "snapshot_time")


def arrivals_board(
    documents: DataFrame, airports: DataFrame, model_store: Store, output: str
) -> DataStreamWriter:
    """Append the landing probability and time to landing for each airborne state near an airport."""
    board = Board.load(model_store)

    def process_batch(batch: DataFrame, store: Store) -> None:
        predictions = board.score(flatten_states(parse_polls(batch)), airports)
        store.append(
            ARRIVALS_BOARD,
            predictions.select(*_STATE_COLUMNS, "inbound_chance", "predicted_seconds"),
        )

    return build_store_writer(
        documents,
        output,
        "arrivals_board",
        process_batch,
        airport_fingerprint(airports),
    )
