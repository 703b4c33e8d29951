"""Arrival statistics computed from the approaches table."""

from pyspark.sql import DataFrame

from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.callsigns import operator_code
from shortfinal.functions.expressions import (
    with_expr_columns,
    double,
    alias_exprs,
    over,
)
from shortfinal.functions.times import DAY, HOUR, MINUTE, floor_to, utc_date, utc_hour
from shortfinal.operators.approaches import APPROACH
from shortfinal.operators.ordered import SUM, with_lag_lead, with_running_aggregates
from shortfinal.operators.quantiles import exact_percentiles
from shortfinal.operators.weather import join_weather

METRICS = ("duration_seconds", "last_airborne_velocity", "mean_vertical_rate")

# The median absolute deviation of a normal distribution, in standard deviations.
_MAD_PER_SIGMA = 0.6745


def unpivot_metrics(approaches: DataFrame) -> DataFrame:
    """Unpivot to one row per approach and ``metric``, with the value in ``observed``."""
    stack_args = ", ".join(f"'{name}', double({name})" for name in METRICS)
    return approaches.selectExpr(
        "*", f"stack({len(METRICS)}, {stack_args}) AS (metric, observed)"
    )


def count_hourly_arrivals(approaches: DataFrame, airports: DataFrame) -> DataFrame:
    """Return zero-filled hourly arrivals per airport, with rolling 24-hour sums and daily peaks."""
    counts = checkpoint(
        approaches.groupBy(
            "airport", *alias_exprs(hour=floor_to("landing_time", HOUR))
        ).count()
    )
    period = counts.selectExpr("struct(min(hour) AS first, max(hour) AS last)").scalar()
    zero_counts = airports.withColumn("period", period).selectExpr(
        "airport", f"explode(sequence(period.first, period.last, {HOUR}))", "0L"
    )
    hourly_counts = (
        counts.union(zero_counts)
        .groupBy("airport", "hour")
        .agg(*alias_exprs(arrivals="sum(count)"))
    )
    rolling_24h_window = over(
        ["airport"], ["hour"], "ROWS BETWEEN 23 PRECEDING AND CURRENT ROW"
    )
    daily_rank_window = over(
        ["airport", floor_to("hour", DAY)], ["arrivals DESC", "hour"]
    )
    return hourly_counts.selectExpr(
        "airport",
        "timestamp_seconds(hour) AS hour_start",
        "arrivals",
        f"sum(arrivals) {rolling_24h_window} AS arrivals_24h",
        f"arrivals > 0 AND row_number() {daily_rank_window} = 1 AS is_daily_peak",
    )


def rollup_approaches(approaches: DataFrame) -> DataFrame:
    """Aggregate approach counts and durations by airport and day, by airport, by day and overall.

    Durations are whole seconds, so the exact percentiles keep one counter per distinct duration,
    regardless of the number of approaches.
    """
    dated = with_expr_columns(
        approaches,
        utc_date=utc_date("landing_time"),
        duration="IF(duration_seconds > 0, duration_seconds, NULL)",
    )
    aggregated = dated.cube("airport", "utc_date").agg(
        *alias_exprs(
            level="array('airport_day', 'airport', 'day', 'total')[int(grouping_id())]",
            approaches="count(*)",
            aircraft="count(DISTINCT icao24)",
            zero_duration="count_if(duration_seconds = 0)",
            mean_duration="avg(duration)",
            percentiles="percentile(duration, array(0.5, 0.9))",
        )
    )
    return aggregated.selectExpr(
        "level",
        "* EXCEPT (level, percentiles)",
        "percentiles[0] AS median_duration",
        "percentiles[1] AS p90_duration",
    )


def compute_congestion(approaches: DataFrame) -> DataFrame:
    """Compute the time since the previous landing and traffic counts for each numbered approach.

    Avoids a self-join on overlapping approaches by keeping running counts of starts and landings
    per airport. Each approach looks up both counts at its start, at its landing and an hour before
    its landing. Timestamp ties are ordered as starts, then lookups, then landings.
    """
    with_previous_landing = with_lag_lead(
        approaches.select(*APPROACH, "start_time", "landing_time"),
        keys=["airport"],
        slice_by=floor_to("landing_time", MINUTE),
        order=["landing_time", "approach_id"],
        previous=["landing_time"],
    )
    timeline = checkpoint(with_previous_landing).selectExpr(
        *APPROACH,
        "landing_time - previous.landing_time AS spacing",
        f"""stack(5,
            'start', 0, start_time,
            'at_start', 1, start_time,
            'at_landing', 1, landing_time,
            'hour_before', 1, landing_time - {HOUR},
            'landing', 2, landing_time
        ) AS (moment, turn, time)""",
    )
    running_counts = with_running_aggregates(
        timeline,
        keys=["airport"],
        slices=[floor_to("time", MINUTE)],
        order=["time", "turn"],
        fold=SUM,
        started="IF(moment = 'start', 1L, 0L)",
        landed="IF(moment = 'landing', 1L, 0L)",
    )

    def count_at(count_col: str, moment: str) -> str:
        return f"max({count_col}) FILTER (WHERE moment = '{moment}')"

    by_approach = running_counts.filter("turn = 1").groupBy(*APPROACH)
    return by_approach.agg(
        *alias_exprs(
            spacing_seconds="max(spacing)",
            under_way=f"{count_at('started', 'at_start')} - {count_at('landed', 'at_start')} - 1",
            overlapping=f"{count_at('started', 'at_landing')} - {count_at('landed', 'at_start')} - 1",
            landed_last_hour=f"{count_at('landed', 'at_landing')} - {count_at('landed', 'hour_before')}",
        )
    )


def get_top_operators(approaches: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each airport's top operators by approach count.

    Operator codes have three letters, so there are at most 17,576 to rank per airport.
    """
    operators = approaches.groupBy(
        "airport", *alias_exprs(operator=operator_code("callsign"))
    ).agg(*alias_exprs(approaches="count(*)", aircraft="count(DISTINCT icao24)"))
    rank_window = over(["airport"], ["operator IS NULL", "approaches DESC", "operator"])
    ranked = operators.selectExpr(
        "airport",
        f"bigint(row_number() {rank_window}) AS place",
        "operator",
        "approaches",
        "aircraft",
        f"approaches / sum(approaches) {over(['airport'])} AS share",
    )
    return ranked.filter(f"place <= {top_n} AND operator IS NOT NULL")


def find_outliers(approaches: DataFrame, max_score: float = 3.5) -> DataFrame:
    """Return numbered approaches whose absolute modified z-score for a metric exceeds the limit.

    The median and median absolute deviation are computed exactly and are robust to outliers.
    """
    group_keys = ["airport", "metric"]

    def with_median(df: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        medians = checkpoint(
            exact_percentiles(df, group_keys, value_expr, **{output_col: 0.5})
        )
        return df.join(broadcast_if_small(medians), group_keys)

    observations = checkpoint(
        unpivot_metrics(approaches).select(*APPROACH, "metric", "observed")
    )
    median_df = with_median(observations, "observed", "typical")
    mad_df = with_median(median_df, "abs(observed - typical)", "spread")
    score_expr = (
        f"try_divide({double(_MAD_PER_SIGMA)} * (observed - typical), spread) AS score"
    )
    return mad_df.selectExpr(
        *observations.columns, "typical", "spread", score_expr
    ).filter(f"spread >= 1e-6 AND abs(score) > {double(max_score)}")


def align_to_touchdown_time(approaches: DataFrame, weather: DataFrame) -> DataFrame:
    """Align numbered approaches and weather to the landing event, not the first ground row."""
    aligned = approaches.selectExpr(
        *APPROACH,
        "icao24",
        "callsign",
        "start_time",
        "event_time AS touchdown_time",
        "event_time - start_time AS duration_seconds",
        "event_time - landing_time AS shift_seconds",
        f"{utc_hour('event_time')} AS weather_time",
        f"{floor_to('event_time', HOUR)} > landing_time AS hour_changed",
    )
    return join_weather(aligned, weather)
