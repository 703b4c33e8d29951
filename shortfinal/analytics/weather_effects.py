"""Weather effects on approaches. Every function takes approaches joined with weather data."""

from pyspark.sql import DataFrame

from shortfinal.analytics.arrivals import unpivot_metrics
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    over,
)
from shortfinal.functions.measures import null_if_sentinel

CORRELATED_MEASURES = (
    "temperatura",
    "intensidadeventokm",
    "precacumulada",
    "humidade",
    "pressao",
)

# Wind is in km/h. Null or negative values, such as the missing-value sentinel, map to 'unknown'.
WIND_CLASS = """
    CASE WHEN intensidadeventokm >= 30 THEN 'strong'
         WHEN intensidadeventokm >= 15 THEN 'moderate'
         WHEN intensidadeventokm >= 0 THEN 'light'
         ELSE 'unknown' END"""
RAIN_CLASS = """
    CASE WHEN precacumulada > 0 THEN 'wet' WHEN precacumulada = 0 THEN 'dry' ELSE 'unknown' END"""


def compare_conditions(approaches: DataFrame) -> DataFrame:
    """Compute mean duration, final speed and descent rate by airport, wind class and rain class."""
    return approaches.groupBy(
        "airport", *alias_exprs(wind=WIND_CLASS, rain=RAIN_CLASS)
    ).agg(
        *alias_exprs(
            approaches="count(*)",
            mean_duration="avg(duration_seconds) FILTER (WHERE duration_seconds > 0)",
            mean_final_velocity="avg(last_airborne_velocity)",
            mean_descent_rate="avg(mean_vertical_rate)",
        )
    )


def compute_correlations(approaches: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute the Pearson correlation and least-squares slope per airport, metric and measure."""
    stack_args = ", ".join(
        f"'{name}', double({null_if_sentinel(name)})" for name in CORRELATED_MEASURES
    )
    pairs = unpivot_metrics(approaches).selectExpr(
        "airport",
        "metric",
        "observed",
        f"stack({len(CORRELATED_MEASURES)}, {stack_args}) AS (measure, measured)",
    )
    masked_pairs = with_expr_columns(
        pairs,
        x="IF(observed IS NULL, NULL, measured)",
        y="IF(measured IS NULL, NULL, observed)",
    )
    is_defined = f"count(x) >= {min_pairs} AND min(x) < max(x) AND min(y) < max(y)"
    covariance = f"IF({is_defined}, covar_pop(x, y), NULL)"
    return masked_pairs.groupBy("airport", "metric", "measure").agg(
        *alias_exprs(
            pairs="count(x)",
            correlation=f"try_divide({covariance}, sqrt(var_pop(x) * var_pop(y)))",
            slope=f"try_divide({covariance}, var_pop(x))",
        )
    )


def with_wind_components(approaches: DataFrame) -> DataFrame:
    """Add headwind and crosswind in m/s relative to ``last_airborne_true_track``.

    A negative headwind is a tailwind; a positive crosswind comes from the right. Direction
    codes 1 to 8 run clockwise from north, 9 is also north, and 0 means no direction.
    """
    with_wind = with_expr_columns(
        approaches,
        final_track="last_airborne_true_track",
        wind_from="IF(iddireccvento BETWEEN 1 AND 9, 45 * (iddireccvento - 1) % 360, NULL)",
        wind_speed="IF(intensidadevento >= 0, intensidadevento, NULL)",
    )
    return with_expr_columns(
        with_wind,
        headwind="round(wind_speed * cos(radians(wind_from - final_track)), 4)",
        crosswind="round(wind_speed * sin(radians(wind_from - final_track)), 4)",
    )


def summarise_runway_use(
    approaches: DataFrame, tailwind_limit: float = 2.5
) -> DataFrame:
    """Summarise landing direction and tailwind landing counts per airport and hour.

    ``direction`` is the circular mean of the final tracks in whole degrees. ``agreement`` is the
    mean resultant length, from 0 to 1; below 0.5, ``direction`` is null. ``reversed`` flags a
    change of over 90 degrees from the last non-null direction, such as after a runway change.
    """
    landings = with_wind_components(approaches).filter("final_track IS NOT NULL")
    mean_east, mean_north = (
        f"avg({trig_func}(radians(final_track)))" for trig_func in ("sin", "cos")
    )
    resultant_length = f"round(hypot({mean_east}, {mean_north}), 6)"
    mean_direction = (
        f"pmod(floor(round(degrees(atan2({mean_east}, {mean_north})), 6) + 0.5D), 360)"
    )
    hourly_stats = landings.groupBy(
        "airport", *alias_exprs(hour_start="weather_time")
    ).agg(
        *alias_exprs(
            landings="count(*)",
            tailwind_landings=f"count_if(headwind < -{double(tailwind_limit)})",
            agreement=resultant_length,
            direction=f"IF({resultant_length} >= 0.5, {mean_direction}, NULL)",
        )
    )
    direction_change = (
        f"direction - lag(direction) IGNORE NULLS {over(['airport'], ['hour_start'])}"
    )
    return with_expr_columns(
        hourly_stats,
        reversed=f"coalesce(abs(pmod({direction_change} + 180, 360) - 180) > 90, false)",
    )
