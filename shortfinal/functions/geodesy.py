"""Positions and distances on the WGS-84 ellipsoid.

A spherical model is off by up to 100 m at 40 km, enough to move states across the detection radii.
"""

from shortfinal.functions.expressions import double
from shortfinal.settings import BoundingBox

# The defining constants of WGS-84.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

# Average length of a degree of latitude, and a lower bound on that length.
KM_PER_DEGREE = 111.2
SHORTEST_DEGREE_KM = 110.5

SHORT_RANGE_KM = 600.0

POLAR_RADIUS_KM = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
ECCENTRICITY2 = FLATTENING * (2 - FLATTENING)
SECOND_ECCENTRICITY2 = ECCENTRICITY2 / (1 - ECCENTRICITY2)

VALID_POSITION = "(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"

# Bearing from the airport to a nearby position, in radians clockwise from north.
BEARING_FROM_AIRPORT = (
    "atan2(sin(radians(longitude - airport_longitude)) * cos(radians(airport_latitude)), "
    "radians(latitude - airport_latitude))"
)


def in_bounding_box(
    box: BoundingBox, latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Return a SQL predicate that checks whether a position is inside the bounding box."""
    return (
        f"({latitude} BETWEEN {double(box.south)} AND {double(box.north)} "
        f"AND {longitude} BETWEEN {double(box.west)} AND {double(box.east)})"
    )


def distance_upper_bound_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return a cheap upper bound on geodesic distance, using a maximum of 111.7 km per degree."""
    delta_lat = f"({lat_a} - {lat_b})"
    delta_lon = f"({lon_a} - {lon_b})"
    return f"(111.7D * sqrt({delta_lat} * {delta_lat} + {delta_lon} * {delta_lon}))"


def ecef_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Convert a position to ECEF ``x, y, z`` in km, with its prime vertical radius of curvature.

    All trigonometry is done here, so comparing two ECEF points needs only arithmetic.
    """
    sin_lat = f"sin(radians({latitude}))"
    denominator = f"sqrt(1 - {double(ECCENTRICITY2)} * {sin_lat} * {sin_lat})"
    radius = f"({double(EQUATORIAL_RADIUS_KM)} / {denominator})"
    axis_distance = f"{radius} * cos(radians({latitude}))"
    return (
        f"named_struct('x', {axis_distance} * cos(radians({longitude})), "
        f"'y', {axis_distance} * sin(radians({longitude})), "
        f"'z', {radius} * {double(1 - ECCENTRICITY2)} * {sin_lat}, 'radius', {radius})"
    )


def squared_chord(a: str, b: str, polar_weight: float = 1.0) -> str:
    """Return the squared chord length between ECEF points. The chord is a lower bound on distance."""
    x, y, z = (f"pow({a}.{axis} - {b}.{axis}, 2)" for axis in "xyz")
    return f"({x} + {y} + {double(polar_weight)} * {z})"


def short_distance_km(a: str, b: str) -> str:
    """Return the geodesic distance between two ECEF points at most ``SHORT_RANGE_KM`` apart.

    Chord length is converted to arc length using the ellipsoid's curvature along the chord, which
    is greater in the north-south direction. The error is about 0.001 mm at 40 km and 3 mm at 600 km.
    """
    weighted_chord2 = squared_chord(a, b, (1 + SECOND_ECCENTRICITY2) ** 2)
    squared_angle = f"4 * {weighted_chord2} / pow({a}.radius + {b}.radius, 2)"
    # Rational approximation of the arc-to-chord series, 1 + t/24 + 3t^2/640, that evaluates t once.
    return (
        f"(sqrt({squared_chord(a, b)}) * (17 + 800 / (80 - 9 * {squared_angle})) / 27)"
    )


def plane_x(longitude: str, origin_latitude: str) -> str:
    """Return the easting in km in an equirectangular projection true to scale at ``origin_latitude``."""
    return f"({double(KM_PER_DEGREE)} * {longitude} * cos(radians({origin_latitude})))"


def plane_y(latitude: str) -> str:
    """Return the northing in km in the same projection as ``plane_x``."""
    return f"({double(KM_PER_DEGREE)} * {latitude})"
