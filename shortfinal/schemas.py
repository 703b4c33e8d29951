"""Schemas and column groups for the raw documents and flat tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases``, followed by ``fields`` as nullable fields."""
    base_fields = [field for base in bases for field in base.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


STATE = build_struct(
    icao24=StringType(),
    callsign=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    on_ground=BooleanType(),
    baro_altitude=DoubleType(),
    velocity=DoubleType(),
    vertical_rate=DoubleType(),
    true_track=DoubleType(),
    last_contact=LongType(),
)
STATE_FIELDS = tuple(STATE.names)
RAW_STATE = build_struct(STATE, squawk=StringType(), category=LongType())
# A JSON object with arbitrary fields of any type.
VARIANT_MAP = MapType(StringType(), VariantType())


def build_poll_schema(state_type: DataType) -> StructType:
    """Build the schema of an aircraft feed poll, with ``states`` elements of the given type."""
    return build_struct(
        timestamp=LongType(), aircraft_count=LongType(), states=ArrayType(state_type)
    )


# The eight measures as named by the weather service: wind in km/h, temperature, radiation,
# wind direction class, rain, wind in m/s, humidity and pressure. Tables use lowercase names.
RAW_OBSERVATION = build_struct(
    intensidadeVentoKM=DoubleType(),
    temperatura=DoubleType(),
    radiacao=DoubleType(),
    idDireccVento=LongType(),
    precAcumulada=DoubleType(),
    intensidadeVento=DoubleType(),
    humidade=DoubleType(),
    pressao=DoubleType(),
)
OBSERVATION = build_struct(
    **{field.name.lower(): field.dataType for field in RAW_OBSERVATION}
)
MEASURES = tuple(OBSERVATION.names)

# Time key -> station id (service responses) or airport code (snapshots) -> observation.
WEATHER_DOCUMENT = MapType(StringType(), MapType(StringType(), RAW_OBSERVATION))
VARIANT_WEATHER_DOCUMENT = MapType(StringType(), MapType(StringType(), VARIANT_MAP))

AIRCRAFT_STATES = build_struct(
    build_struct(row_seq=LongType(), snapshot_time=LongType()), STATE
)
DOCUMENTS = build_struct(
    file_name=StringType(), captured_at=TimestampType(), body=StringType()
)
WEATHER_FEED = build_struct(
    response_id=LongType(), captured_at=TimestampType(), body=StringType()
)
WEATHER_OBSERVATIONS = build_struct(
    file_name=StringType(),
    time_key=StringType(),
    airport=StringType(),
    observation=OBSERVATION,
)
AIRPORTS = build_struct(
    airport=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    station_id=StringType(),
)
STATIONS = build_struct(
    station_id=StringType(), latitude=DoubleType(), longitude=DoubleType()
)
RUNWAYS = build_struct(
    runway_id=LongType(),
    airport=StringType(),
    heading=LongType(),
    elevation=DoubleType(),
)
