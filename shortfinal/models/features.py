"""Point-in-time features for an approach, computed without look-ahead."""

from pyspark.sql import DataFrame

from shortfinal.functions.expressions import with_expr_columns
from shortfinal.functions.geodesy import BEARING_FROM_AIRPORT
from shortfinal.functions.times import DAY
from shortfinal.operators.proximity import with_airport_position
from shortfinal.operators.weather import with_latest_weather
from shortfinal.schemas import MEASURES

STATE_INPUTS = (
    "snapshot_time",
    "latitude",
    "longitude",
    "distance_km",
    "on_ground",
    "baro_altitude",
    "velocity",
    "vertical_rate",
    "true_track",
)

STATE_FEATURES = {
    "distance": "distance_km",
    "log_distance": "log1p(distance_km)",
    "inbound": "inbound",
    "inbound_distance": "inbound * distance_km",
    "height_above_slope": "height_above_slope",
    "high_and_near": "greatest(height_above_slope, 0) / (2 + distance_km)",
    "speed": "IF(velocity BETWEEN 0 AND 350, velocity - 65 - 2 * distance_km, NULL)",
    "vertical_rate": "IF(abs(vertical_rate) < 40, vertical_rate + 4, NULL)",
    "level": "abs(vertical_rate) < 1.5",
    "climbing": "vertical_rate >= 1.5",
    "on_ground": "on_ground",
}
FEATURES = {
    **STATE_FEATURES,
    "wind": "intensidadeventokm - 15",
    "strong_wind": "greatest(intensidadeventokm - 20, 0)",
    "upwind": "upwind",
    "upwind_distance": "upwind * sqrt(distance_km)",
    "wet": "precacumulada > 0",
    "rain": "log1p(greatest(precacumulada, 0))",
    **{
        f"{wave}_of_day_{cycles}": f"{wave}({2 * cycles} * pi() * snapshot_time / {DAY})"
        for cycles in (1, 2, 3)
        for wave in ("sin", "cos")
    },
}


def with_geometry(points: DataFrame, airports: DataFrame) -> DataFrame:
    """Add the geometry columns required by ``STATE_FEATURES``.

    ``points`` must contain ``airport`` and the ``STATE_INPUTS`` columns.
    ``inbound`` is 1 when flying directly towards the airport and -1 when flying directly away.
    ``height_above_slope`` is relative to a descent slope of 70 m per km.
    """
    return with_expr_columns(
        with_airport_position(points, airports),
        bearing=BEARING_FROM_AIRPORT,
        inbound=f"-cos(radians(true_track) - {BEARING_FROM_AIRPORT})",
        height_above_slope="IF(abs(baro_altitude) < 15000, baro_altitude - 70 * distance_km, NULL)",
    ).drop("airport_latitude", "airport_longitude")


def with_geometry_and_weather(
    points: DataFrame, airports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Add the geometry and weather columns required by ``FEATURES``.

    ``upwind`` is 1 directly upwind of the airport, where an aircraft must pass the airport
    and turn back to land.
    """
    with_weather = with_latest_weather(
        with_geometry(points, airports), weather, "snapshot_time"
    )
    wind_direction = "IF(iddireccvento > 0, radians(45 * (iddireccvento - 1)), NULL)"
    unused_cols = set(MEASURES) - {"intensidadeventokm", "precacumulada"}
    return with_expr_columns(
        with_weather, upwind=f"cos({wind_direction} - bearing)"
    ).drop("weather_time", *unused_cols)
