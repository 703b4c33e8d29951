"""Archive the state and weather feeds as one nested JSON document per poll."""

from pyspark.sql import DataFrame, SparkSession

from shortfinal import schemas
from shortfinal.cluster import cached, materialize
from shortfinal.functions.times import format_capture_label
from shortfinal.jobs.convert import convert_weather
from shortfinal.jobs.outputs import REJECTED_STATE_FILES, Report, log_report
from shortfinal.operators.snapshots import (
    clip_polls_to_bbox,
    flatten_weather,
    serialize_polls,
    serialize_weather,
    parse_polls,
    parse_weather,
    explode_poll_entries,
)
from shortfinal.settings import NATIONAL_BOX, BoundingBox
from shortfinal.sources.documents import archive_documents, read_documents
from shortfinal.sources.store import Store, Table

REJECTED_RESPONSES = Table("rejected_responses")

_RESPONSE_ID = r"bigint(regexp_extract(file_name, r'_(-?\d+)\.json$'))"


def capture_states(
    feed: DataFrame,
    archive_path: str,
    box: BoundingBox = NATIONAL_BOX,
    layout: str = "lines",
) -> None:
    """Archive each poll's states inside the bounding box, skipping polls already archived."""
    archive_documents(serialize_polls(feed, box), archive_path, layout)


def read_captured_states(
    spark: SparkSession, archive_path: str, layout: str = "lines"
) -> DataFrame:
    """Read a state archive as one row per state. An empty poll yields one row with ``state_no`` 0."""
    polls = parse_polls(read_documents(spark, archive_path, layout), schemas.STATE)
    labelled = polls.selectExpr(
        "*", f"{format_capture_label('snapshot_time')} AS label"
    )
    return labelled.selectExpr(
        "*", "posexplode_outer(states) AS (place, state)"
    ).selectExpr(
        "snapshot_time",
        "label",
        "aircraft_count",
        "coalesce(place + 1L, 0) AS state_no",
        "state.*",
    )


def archive_polls(
    responses: DataFrame,
    archive_path: str,
    reject_store: Store,
    box: BoundingBox = NATIONAL_BOX,
    layout: str = "lines",
) -> Report:
    """Archive raw polls clipped to the bounding box, preserving all fields, including unknown ones.

    Malformed responses are recorded as rejected, and documents already archived are skipped.
    """
    # Parsed polls are as large as the raw text, so materialize the clipped documents instead, compressed.
    polls = parse_polls(responses, schemas.VARIANT_MAP)
    documents = materialize(clip_polls_to_bbox(polls, box, keep_unreadable=True))
    archive_documents(documents.filter("body IS NOT NULL"), archive_path, layout)
    malformed = documents.filter("body IS NULL").select("file_name")
    new_rejects = reject_store.append_unseen(
        REJECTED_STATE_FILES, malformed, ["file_name"]
    )
    reject_store.commit()
    return log_report("archive_polls", unreadable_responses=new_rejects.count())


def read_archived_polls(
    spark: SparkSession, archive_path: str, layout: str = "lines"
) -> DataFrame:
    """Read a poll archive as one row per entry, with its schema fields and all field names present.

    An empty poll yields one row with ``state_no`` 0.
    """
    polls = parse_polls(
        read_documents(spark, archive_path, layout), schemas.VARIANT_MAP
    )
    return explode_poll_entries(polls).selectExpr(
        *("file_name", "state_no", "snapshot_time", "aircraft_count"),
        *(
            f"try_cast(state.{field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schemas.RAW_STATE
        ),
        "array_join(sort_array(map_keys(state)), ',') AS fields",
    )


def capture_weather(
    responses: DataFrame,
    airports: DataFrame,
    archive_path: str,
    reject_store: Store,
    layout: str = "lines",
    further_fields: bool = False,
) -> Report:
    """Archive responses filtered to the airports' stations, and record malformed ones as rejected.

    Each observation has the eight measures, or exactly its original fields if ``further_fields`` is set.
    """
    with cached(parse_weather(responses, further_fields)) as parsed:
        archive_documents(serialize_weather(parsed, airports), archive_path, layout)
        malformed = parsed.filter("NOT readable").select("response_id", "captured_at")
        new_rejects = reject_store.append_unseen(
            REJECTED_RESPONSES, malformed, ["response_id"]
        )
    reject_store.commit()
    return log_report("capture_weather", unreadable_responses=new_rejects.count())


def ingest_weather_feed(
    responses: DataFrame, airports: DataFrame, archive_path: str, store: Store
) -> Report:
    """Archive service responses with all their fields, then rebuild the weather table from the archive.

    Duplicate hourly readings are resolved by earliest capture time, then by lowest response id.
    """
    capture_report = capture_weather(
        responses, airports, archive_path, store, further_fields=True
    )
    documents = read_documents(responses.sparkSession, archive_path, "lines")
    order = f"struct(captured_at, {_RESPONSE_ID})"
    return capture_report | convert_weather(
        documents, store, further_fields=True, order=order
    )


def read_captured_weather(
    spark: SparkSession, archive_path: str, layout: str = "lines"
) -> DataFrame:
    """Read a weather archive as one row per response, time key and airport.

    A time key without airports yields one row with nulls in ``airport`` and all later columns.
    """
    documents = read_documents(spark, archive_path, layout).selectExpr(
        f"{_RESPONSE_ID} AS response_id",
        f"{format_capture_label('unix_seconds(captured_at)')} AS label",
        "body",
    )
    return flatten_weather(parse_weather(documents), keep_empty_hours=True).selectExpr(
        "response_id",
        "label",
        "time_key",
        "airport",
        "IF(airport IS NULL, NULL, observation IS NULL) AS observation_is_null",
        "observation.*",
    )
