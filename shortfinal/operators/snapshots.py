"""Convert between nested JSON snapshots and flat rows."""

import json
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    flatten,
    from_json,
    inline,
    lit,
    map_from_entries,
    map_keys,
    sort_array,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.types import DataType, MapType, StringType

from shortfinal import schemas
from shortfinal.cluster import BROADCAST_MAX_ROWS, broadcast_if_small
from shortfinal.functions.expressions import with_expr_columns, alias_exprs, struct_of
from shortfinal.functions.geodesy import in_bounding_box
from shortfinal.functions.times import format_capture_label
from shortfinal.settings import NATIONAL_BOX, BoundingBox

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_KEEP_NULLS = "map('ignoreNullFields', 'false')"
_POLL_BODY = (
    "to_json(struct(snapshot_time AS timestamp, size(states) AS aircraft_count, states), "
    f"{_KEEP_NULLS}) AS body"
)


def parse_documents(documents: DataFrame, schema: DataType) -> DataFrame:
    """Replace ``body`` with the parsed ``document``, null unless it is one complete JSON object.

    ``from_json`` alone returns partial results and ignores trailing text, so the body is parsed
    as the first of exactly two entries in an envelope. The second is a sentinel keyed by the
    body's hash, which the body can't contain. A field of the wrong type becomes null without
    invalidating the document.
    """
    envelope_schema = schemas.build_struct(
        entries=MapType(StringType(), schema), damage=StringType()
    )
    body_hash = "string(xxhash64(body))"
    envelope_json = f"""concat('{{"entries":{{"document":', body, ',"', {body_hash}, '":null}}}}')"""
    # Filters can't be pushed down through a generator, so each body is parsed only once.
    parsed_envelope = inline(
        array(from_json(expr(envelope_json), envelope_schema, _STRICT_JSON))
    )
    is_well_formed = (
        f"map_keys(entries) = array('document', {body_hash}) "
        f"AND (damage IS NULL OR try_parse_json(damage) IS NOT NULL)"
    )
    return documents.select("*", parsed_envelope).selectExpr(
        "* EXCEPT (body, entries, damage)",
        f"IF({is_well_formed}, entries.document, NULL) AS document",
    )


def parse_polls(documents: DataFrame, state: DataType = schemas.RAW_STATE) -> DataFrame:
    """Replace ``body`` with ``readable, snapshot_time, aircraft_count, states``.

    A poll is readable if it is one complete JSON object with an integer timestamp and an array of
    states. For unreadable polls, the other three columns are null.
    """
    is_readable = "(document.timestamp IS NOT NULL AND document.states IS NOT NULL)"
    return parse_documents(documents, schemas.build_poll_schema(state)).selectExpr(
        "* EXCEPT (document)",
        f"{is_readable} AS readable",
        f"IF({is_readable}, document.timestamp, NULL) AS snapshot_time",
        f"IF({is_readable}, document.aircraft_count, NULL) AS aircraft_count",
        f"IF({is_readable}, document.states, NULL) AS states",
    )


def flatten_states(polls: DataFrame) -> DataFrame:
    """Explode polls into one row per state, with its file name, 1-based index and poll time."""
    entries = polls.selectExpr(
        "file_name", "snapshot_time", "posexplode(states) AS (place, state)"
    )
    return entries.selectExpr(
        "file_name", "place + 1L AS state_no", "snapshot_time", "state.*"
    )


def explode_poll_entries(polls: DataFrame) -> DataFrame:
    """Explode polls into ``state`` and 1-based ``state_no``; a file with no states gets a row 0."""
    entries = polls.selectExpr(
        "* EXCEPT (states)", "posexplode_outer(states) AS (state_no, state)"
    )
    return with_expr_columns(entries, state_no="coalesce(state_no + 1L, 0)")


def serialize_polls(states: DataFrame, bbox: BoundingBox = NATIONAL_BOX) -> DataFrame:
    """Build one JSON document per poll time, listing the states inside ``bbox`` in ingestion order.

    A poll with no states in the box gets an empty array, which requires scanning only the time
    column. Each document is a single row holding one poll, so row size depends on the number of
    aircraft in the box at one instant, not on the size of the archive.
    """
    states_in_bbox = states.filter(in_bounding_box(bbox)).select(
        "snapshot_time", "row_seq", *schemas.STATE_FIELDS
    )
    rows = states_in_bbox.unionByName(
        states.select("snapshot_time").distinct(), allowMissingColumns=True
    )
    entry = f"struct(row_seq, {struct_of(schemas.STATE_FIELDS)} AS state)"
    sorted_states = (
        f"sort_array(collect_list({entry}) FILTER (WHERE latitude IS NOT NULL)).state"
    )
    polls = (
        rows.repartition("snapshot_time")
        .groupBy("snapshot_time")
        .agg(*alias_exprs(states=sorted_states))
    )
    return polls.selectExpr(
        f"concat('states_', {format_capture_label('snapshot_time')}, '.json') AS file_name",
        "timestamp_seconds(snapshot_time) AS captured_at",
        _POLL_BODY,
    )


def clip_polls_to_bbox(
    polls: DataFrame, bbox: BoundingBox = NATIONAL_BOX, keep_unreadable: bool = False
) -> DataFrame:
    """Drop states outside ``bbox`` from readable ``VARIANT_MAP`` polls and reserialize as JSON.

    Each state retains exactly its original fields. With ``keep_unreadable``, unreadable polls are
    also returned, with a null body.
    """
    coordinates = (
        f"try_cast(entry.{axis} AS DOUBLE)" for axis in ("latitude", "longitude")
    )
    clipped_polls = with_expr_columns(
        polls, states=f"filter(states, entry -> {in_bounding_box(bbox, *coordinates)})"
    )
    output_polls = (
        clipped_polls if keep_unreadable else clipped_polls.filter("readable")
    )
    documents = output_polls.selectExpr(
        "file_name", "captured_at", _POLL_BODY, "readable"
    )
    return with_expr_columns(documents, body="IF(readable, body, NULL)").drop(
        "readable"
    )


def parse_weather(documents: DataFrame, further_fields: bool = False) -> DataFrame:
    """Replace ``body`` with ``document``, a map keyed by time, and a ``readable`` flag.

    Each observation is a struct of the measures, or a map of all fields if ``further_fields``.
    """
    schema = (
        schemas.VARIANT_WEATHER_DOCUMENT if further_fields else schemas.WEATHER_DOCUMENT
    )
    return parse_documents(documents, schema).selectExpr(
        "*", "document IS NOT NULL AS readable"
    )


def flatten_weather(
    parsed: DataFrame, location_column: str = "airport", keep_empty_hours: bool = False
) -> DataFrame:
    """Explode to one row per document, ``time_key`` and location, with a nullable ``observation``.

    ``location_column`` names the inner keys: airports in snapshots, stations in service responses.
    """
    explode_fn = "explode_outer" if keep_empty_hours else "explode"
    hours = parsed.selectExpr(
        "* EXCEPT (document)", "explode(document) AS (time_key, places)"
    )
    rows = hours.selectExpr(
        "* EXCEPT (places)", f"{explode_fn}(places) AS ({location_column}, observed)"
    )
    lowercase_schema = schemas.OBSERVATION.simpleString()
    return rows.selectExpr(
        "* EXCEPT (observed)", f"CAST(observed AS {lowercase_schema}) AS observation"
    )


def select_stations(observations: DataFrame, airports: DataFrame) -> DataFrame:
    """Join station observations to every ``airport`` that uses the station."""
    stations = broadcast_if_small(airports).select("station_id", "airport")
    return observations.join(stations, "station_id")


def serialize_weather(responses: DataFrame, airports: DataFrame) -> DataFrame:
    """Serialize each readable parsed response as JSON, keeping only the airports' stations.

    Null observations and time keys with no remaining airports are preserved. Time and airport
    keys are sorted. Each response is transformed within its row, which avoids a shuffle.
    """
    station_lookup = _airports_by_station(airports)

    def rekey_by_airport(observations: Column) -> Column:
        pairs_per_station = transform(
            map_keys(observations), lambda key: try_element_at(station_lookup, key)
        )
        pairs = sort_array(coalesce(flatten(array_compact(pairs_per_station)), array()))
        entries = transform(
            pairs, lambda pair: struct(pair.airport, observations[pair.station_id])
        )
        return map_from_entries(entries)

    hourly_entries = transform(
        sort_array(map_keys("document")),
        lambda time_key: struct(time_key, rekey_by_airport(col("document")[time_key])),
    )
    rekeyed = responses.filter("readable").withColumn(
        "document", map_from_entries(hourly_entries)
    )
    label = format_capture_label("unix_seconds(captured_at)")
    return rekeyed.selectExpr(
        f"concat('weather_', {label}, '_', response_id, '.json') AS file_name",
        "captured_at",
        f"to_json(document, {_KEEP_NULLS}) AS body",
    )


def _airports_by_station(airports: DataFrame) -> Column:
    """Build a constant map from each station to its ``airport, station_id`` pairs."""
    pairs = (
        airports.select("airport", "station_id").dropna().take(BROADCAST_MAX_ROWS + 1)
    )
    if len(pairs) > BROADCAST_MAX_ROWS:
        raise ValueError(
            f"at most {BROADCAST_MAX_ROWS} airports can have a weather station"
        )
    station_lookup = defaultdict(list)
    for pair in pairs:
        station_lookup[pair.station_id].append(pair.asDict())
    schema = "map<string, array<struct<airport string, station_id string>>>"
    return from_json(lit(json.dumps(station_lookup)), schema)


def union_states(archived: DataFrame, converted: DataFrame) -> DataFrame:
    """Union two state tables by column name, filling missing columns with null."""
    return archived.unionByName(converted, allowMissingColumns=True)
