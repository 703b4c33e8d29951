"""Schema inference and column expansion for feed fields outside the declared schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    parse_json,
    struct,
    to_json,
    try_element_at,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from shortfinal import schemas
from shortfinal.functions.expressions import alias_exprs
from shortfinal.operators.snapshots import parse_polls
from shortfinal.operators.weather import WEATHER_KEY

_NUMERIC_TYPES = {"BIGINT", "DECIMAL", "DOUBLE"}


def infer_state_schema(documents: DataFrame) -> StructType:
    """Return the declared state schema, followed by any extra fields found in the documents.

    This requires an additional pass over the data. An extra field is inferred as boolean, integer
    or double if all its values fit that type, and otherwise as a string, with nested values as JSON.
    """
    states = parse_polls(documents, schemas.VARIANT_MAP).selectExpr(
        "explode(states) AS state"
    )
    extra_fields = {
        field: _common_type(value_types)
        for field, value_types in _collect_field_types(states, "state").items()
        if field.lower() not in schemas.RAW_STATE.names
    }
    return schemas.build_struct(schemas.RAW_STATE, **extra_fields)


def expand_all_fields(observations: DataFrame) -> DataFrame:
    """Expand timestamped observations into one column per declared measure, then per extra field.

    Column names are lowercased, with underscores appended to resolve collisions. The original name
    is kept in the column metadata as ``field``. Fields with mixed or nested values are stored as
    JSON strings and flagged as ``json`` in the metadata.
    """

    def build_column(
        name: str, field: str, data_type: DataType, value_types: set[str] | None
    ) -> Column:
        value = try_element_at("observation", lit(field))
        as_json = data_type == StringType() and not value_types <= {"STRING"}
        metadata = {} if value_types is None else {"field": field, "json": as_json}
        converted = to_json(value) if as_json else value.try_cast(data_type)
        return converted.alias(name, metadata=metadata)

    field_types = _collect_field_types(observations, "observation")
    columns = {name: col(name) for name in ("weather_time", "airport")}
    for measure in schemas.RAW_OBSERVATION:
        name, value_types = measure.name.lower(), field_types.pop(measure.name, None)
        columns[name] = build_column(name, measure.name, measure.dataType, value_types)
    for field, value_types in field_types.items():
        name = field.lower().replace("`", "_")
        while not name or name in columns:
            name += "_"
        columns[name] = build_column(
            name, field, _common_type(value_types), value_types
        )
    return observations.select(*columns.values())


def unpivot_fields(weather: DataFrame) -> DataFrame:
    """Unpivot ``expand_all_fields`` output to one numeric or text reading per hour and field."""

    def build_entry(field: StructField) -> Column:
        value = weather[f"`{field.name}`"]
        number = value if isinstance(field.dataType, NumericType) else lit(None)
        text = value if field.dataType == StringType() else lit(None)
        if field.metadata["json"]:
            number = value
            text = when(value.startswith('"'), parse_json(value))
        return struct(
            lit(field.metadata["field"]).alias("field"),
            number.try_cast("double").alias("reading"),
            text.cast("string").alias("text_reading"),
        )

    entries = array(
        *(build_entry(field) for field in weather.schema if "field" in field.metadata)
    )
    typed_entries = entries.cast(
        "array<struct<field string, reading double, text_reading string>>"
    )
    return weather.select(*WEATHER_KEY, inline(typed_entries))


def _collect_field_types(df: DataFrame, column: str) -> dict[str, set[str]]:
    """Return the non-null value types for each key of a variant map column, sorted by key."""
    type_expr = "regexp_extract(schema_of_variant(value), '^[A-Z]+', 0)"
    by_field = df.selectExpr(f"explode({column}) AS (field, value)").groupBy("field")
    field_types = by_field.agg(
        *alias_exprs(kinds=f"array_remove(collect_set({type_expr}), 'VOID')")
    )
    return {
        field: set(value_types) for field, value_types in sorted(field_types.collect())
    }


def _common_type(value_types: set[str]) -> DataType:
    if value_types == {"BOOLEAN"}:
        return BooleanType()
    if value_types == {"BIGINT"}:
        return LongType()
    return (
        DoubleType() if value_types and value_types <= _NUMERIC_TYPES else StringType()
    )
