"""Long-range geodesic distance, the only formula that needs an iterative solver.

It is only used for the rare pairs beyond ``SHORT_RANGE_KM``, such as jumps to a corrupt position.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from shortfinal.functions.geodesy import (
    FLATTENING,
    POLAR_RADIUS_KM,
    SECOND_ECCENTRICITY2,
)

_BISECTIONS = 44


def long_distance_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Apply ``solve_inverse`` as a pandas UDF. Rows with a null coordinate skip the solver."""

    def compute_distances(*coordinates: pd.Series) -> pd.Series:
        non_null = pd.concat(coordinates, axis=1).dropna()
        distances = solve_inverse(*non_null.to_numpy(dtype=float).T)
        return pd.Series(distances, index=non_null.index).reindex(coordinates[0].index)

    return pandas_udf(compute_distances, DoubleType())(lat_a, lon_a, lat_b, lon_b)


def solve_inverse(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Compute geodesic distances in km using Vincenty's inverse equations (1975).

    The longitude on the auxiliary sphere is found by bisection, which, unlike the usual
    iteration, also converges near the antipode. There the error can reach 30 m; elsewhere it is
    below 1 mm.
    """
    delta_lon = np.radians(180 - np.abs(np.abs(lon_a - lon_b) - 180))
    u, v = np.arctan((1 - FLATTENING) * np.tan(np.radians([lat_a, lat_b])))
    sin_u = np.sin(u)
    cos_u = np.cos(u)
    sin_v = np.sin(v)
    cos_v = np.cos(v)

    low = delta_lon
    high = np.minimum(delta_lon + np.pi * FLATTENING, np.pi)
    for _ in range(_BISECTIONS):
        omega = (low + high) / 2
        east = cos_v * np.sin(omega)
        north = cos_u * sin_v - sin_u * cos_v * np.cos(omega)
        sin_arc = np.maximum(np.hypot(east, north), 1e-150)
        cos_arc = sin_u * sin_v + cos_u * cos_v * np.cos(omega)
        arc = np.arctan2(sin_arc, cos_arc)
        sin_azimuth = cos_u * east / sin_arc
        cos2_azimuth = 1 - sin_azimuth**2
        cos_2mid = np.clip(
            cos_arc - 2 * sin_u * sin_v / np.maximum(cos2_azimuth, 1e-150), -1, 1
        )
        c = FLATTENING / 16 * cos2_azimuth * (4 + FLATTENING * (4 - 3 * cos2_azimuth))
        lon_correction = (
            (1 - c)
            * FLATTENING
            * (arc + c * sin_arc * (cos_2mid + c * cos_arc * (2 * cos_2mid**2 - 1)))
        )
        below_target = omega - lon_correction * sin_azimuth <= delta_lon
        low = np.where(below_target, omega, low)
        high = np.where(below_target, high, omega)

    # Near the antipode the great-circle azimuth is ill-conditioned, so derive it from the longitudes.
    cos2_azimuth = np.where(
        arc > 3,
        1 - np.minimum((omega - delta_lon) / lon_correction, 1) ** 2,
        cos2_azimuth,
    )
    k = SECOND_ECCENTRICITY2 * cos2_azimuth
    a = 1 + k / 16384 * (4096 + k * (-768 + k * (320 - 175 * k)))
    b = k / 1024 * (256 + k * (-128 + k * (74 - 47 * k)))
    higher_order = cos_arc * (2 * cos_2mid**2 - 1) - b / 6 * cos_2mid * (
        4 * sin_arc**2 - 3
    ) * (4 * cos_2mid**2 - 3)
    return POLAR_RADIUS_KM * a * (arc - b * sin_arc * (cos_2mid + b / 4 * higher_order))
