"""Per-airport ridge regression of the last airborne speed on weather measures."""

from pyspark.sql import DataFrame

from shortfinal.functions.expressions import with_expr_columns, double, alias_exprs
from shortfinal.functions.measures import MISSING_SENTINEL

SLOPES = {
    "wind_slope": "intensidadevento",
    "rain_slope": "precacumulada",
    "temperature_slope": "temperatura",
    "pressure_slope": "pressao",
}


def fit_landing_speed(
    analytical: DataFrame,
    penalty: float = 1.0,
    min_approaches: int = 10,
    valid_speed_range: tuple[float, float] = (20.0, 150.0),
) -> DataFrame:
    """Return each airport's intercept, four slopes in the measures' original units, and RMSE.

    The fit minimises the squared errors plus ``penalty`` times the squared slopes, so the solution
    is unique even if a measure is constant. One aggregation computes every airport's centred cross
    products, and Gauss-Jordan elimination on those columns solves all airports at once.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    variables = [*SLOPES.values(), "last_airborne_velocity"]
    target_idx = len(SLOPES)
    indices = range(target_idx + 1)
    valid_approaches = analytical.filter(
        f"last_airborne_velocity BETWEEN {' AND '.join(map(double, valid_speed_range))} AND "
        + " AND ".join(
            f"{measure} != {MISSING_SENTINEL}" for measure in SLOPES.values()
        )
    )
    cross_products = {
        f"m{i}{j}": f"count(*) * covar_pop({variables[min(i, j)]}, {variables[max(i, j)]}) "
        f"+ {double(penalty if i == j != target_idx else 0)}"
        for i in indices
        for j in indices
    }
    means = {f"mean{i}": f"avg({variables[i]})" for i in indices}
    system = valid_approaches.groupBy("airport").agg(
        *alias_exprs(approaches="count(*)", **means, **cross_products)
    )
    system = system.filter(f"approaches >= {min_approaches}")
    for k in range(target_idx):
        elimination_exprs = {
            f"m{i}{j}": (
                f"m{k}{j} / m{k}{k}"
                if i == k
                else f"m{i}{j} - m{i}{k} * m{k}{j} / m{k}{k}"
            )
            for i in indices
            for j in indices[k + 1 :]
        }
        system = with_expr_columns(system, **elimination_exprs)

    # The last matrix column now holds the slopes, followed by the minimised loss (penalty included).
    slopes = [f"m{i}{target_idx}" for i in range(target_idx)]
    mean_effect = " + ".join(f"{slope} * mean{i}" for i, slope in enumerate(slopes))
    squared_slopes = " + ".join(f"{slope} * {slope}" for slope in slopes)
    squared_errors = f"greatest(m{target_idx}{target_idx} - {double(penalty)} * ({squared_slopes}), 0)"
    return system.selectExpr(
        "airport",
        "approaches",
        f"mean{target_idx} - ({mean_effect}) AS intercept",
        *(f"{slope} AS {name}" for slope, name in zip(slopes, SLOPES)),
        f"sqrt({squared_errors} / approaches) AS rmse",
    )
