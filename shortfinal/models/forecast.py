"""Day-ahead forecast of hourly arrivals per airport.

An airport's hour-of-day mean is noisy with only a few days of history. It is therefore shrunk
towards the hourly profile of all airports, scaled to the airport's traffic volume, and then
multiplied by a weekday factor that is shrunk towards 1. Both priors lose weight as history grows.
"""

from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs, over
from shortfinal.functions.times import HOUR, hour_of_day, utc_date
from shortfinal.jobs.outputs import Report, log_report
from shortfinal.sources.store import Store, Table

ARRIVAL_FORECAST = Table("arrival_forecast")
ARRIVAL_BACKTEST = Table("arrival_backtest")

# Weight of each prior, in equivalent days of history.
HOURLY_PROFILE_PRIOR_DAYS = 14
WEEKDAY_PRIOR_DAYS = 3


def backtest(series: DataFrame, holdout_hours: int = 24) -> DataFrame:
    """Forecast the last hours of a gapless ``count_hourly_arrivals`` series from the earlier ones.

    Returns ``airport, hour_start, arrivals, forecast`` and ``baseline``, the count 24 hours
    earlier. The result is empty if no history precedes the holdout. ``series`` is scanned twice.
    """
    epoch_seconds = "unix_seconds(hour_start)"
    series = with_expr_columns(
        series,
        hour=hour_of_day(epoch_seconds),
        weekday=f"weekday({utc_date(epoch_seconds)})",
        baseline=f"lag(arrivals, 24) {over(['airport'], ['hour_start'])}",
        is_known=f"max({epoch_seconds}) {over(['airport'])} - {epoch_seconds} >= {holdout_hours * HOUR}",
    )
    group_keys = ["airport", "weekday", "hour"]
    stats = series.groupBy(*group_keys).agg(
        *alias_exprs(seen="count_if(is_known)", total="sum(IF(is_known, arrivals, 0))")
    )

    def sum_over(column: str, *keys: str) -> str:
        return f"sum({column}) {over(keys)}"

    def mean_over(*keys: str) -> str:
        return f"try_divide({sum_over('total', *keys)}, {sum_over('seen', *keys)})"

    stats = with_expr_columns(
        stats, size=mean_over("airport"), typical=mean_over("hour")
    )
    stats = with_expr_columns(
        stats, rhythm=f"coalesce(try_divide(typical, avg(size) {over(['hour'])}), 1)"
    )
    arrival_sum = sum_over("total", "airport", "hour")
    sample_count = sum_over("seen", "airport", "hour")
    stats = with_expr_columns(
        stats,
        expected=f"({arrival_sum} + {HOURLY_PROFILE_PRIOR_DAYS} * size * rhythm) "
        f"/ ({sample_count} + {HOURLY_PROFILE_PRIOR_DAYS})",
    )
    observed = sum_over(f"total + {WEEKDAY_PRIOR_DAYS} * expected", "weekday")
    predicted = sum_over(f"(seen + {WEEKDAY_PRIOR_DAYS}) * expected", "weekday")
    stats = with_expr_columns(
        stats, forecast=f"expected * coalesce(try_divide({observed}, {predicted}), 1)"
    )

    holdout = series.filter("NOT is_known").join(
        stats.filter("forecast IS NOT NULL"), group_keys
    )
    return holdout.select("airport", "hour_start", "arrivals", "forecast", "baseline")


def forecast_next_day(series: DataFrame) -> DataFrame:
    """Return ``airport, hour_start, forecast`` for the 24 hours after the series ends."""
    last_hours = series.groupBy("airport").agg(
        *alias_exprs(last="unix_seconds(max(hour_start))")
    )
    future_hours = with_expr_columns(
        last_hours, hours="explode(sequence(1, 24))"
    ).selectExpr("airport", f"timestamp_seconds(last + hours * {HOUR})", "0L")
    extended = series.select("airport", "hour_start", "arrivals").union(future_hours)
    return backtest(extended).drop("arrivals", "baseline")


def forecast_arrivals(series: DataFrame, store: Store) -> Report:
    """Write the next-day forecast and a backtest of the last day, and report the backtest RMSE."""
    series = checkpoint(series.select("airport", "hour_start", "arrivals"))
    store.replace(ARRIVAL_BACKTEST, backtest(series))
    store.replace(ARRIVAL_FORECAST, forecast_next_day(series))
    store.commit()
    metric_exprs = alias_exprs(
        forecasts="count(*)",
        root_mean_squared_error="sqrt(avg(pow(forecast - arrivals, 2)))",
        baseline_error="sqrt(avg(pow(baseline - arrivals, 2)))",
    )
    return log_report(
        "forecast_arrivals",
        **store.read(ARRIVAL_BACKTEST).agg(*metric_exprs).first().asDict(),
    )
