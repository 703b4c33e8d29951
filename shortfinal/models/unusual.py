"""Rank approaches by anomaly scores for path, descent and speed.

Each approach has up to twenty features (``trait``). Each is standardised by the median and
interquartile range of its peer group: approaches to the same airport in the same wind and rain
class. A slow final in a storm is therefore not anomalous. The smaller a peer group, the more its
quartiles are shrunk towards the airport-wide ones. Directions are multimodal, with one mode per
route, so they are scored by rarity instead.
"""

from pyspark.sql import DataFrame

from shortfinal.analytics.trajectories import (
    compute_path_efficiency,
    interpolate_gate_crossings,
)
from shortfinal.analytics.weather_effects import RAIN_CLASS, WIND_CLASS
from shortfinal.cluster import broadcast_if_small, checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs, over
from shortfinal.functions.geodesy import BEARING_FROM_AIRPORT
from shortfinal.functions.times import utc_hour
from shortfinal.operators.approaches import APPROACH
from shortfinal.operators.ordered import SUM, with_running_aggregates
from shortfinal.operators.proximity import with_airport_position
from shortfinal.operators.weather import join_weather

ASPECTS = ("path", "descent", "speed")
# Weight of the airport-wide prior, in equivalent peer-group approaches.
AIRPORT_PRIOR_WEIGHT = 30
SECTOR_DEGREES = 15

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_SIGMA = 1.349


def score_approach_anomalies(
    points: DataFrame, airports: DataFrame, weather: DataFrame
) -> DataFrame:
    """Score every approach in ``approach_points`` and rank it within its airport, starting at 1.

    Each aspect's score is the root mean square (RMS) of its traits' deviations, and ``score`` is
    the RMS of the three aspects. Deviations are z-scores, damped logarithmically beyond three so
    that one corrupt value doesn't outrank a real anomaly. ``main_trait`` is the trait with the
    largest absolute deviation.
    """
    points = checkpoint(points.drop("row_seq", "icao24", "callsign", "last_contact"))
    events = points.filter("point_no = 1").selectExpr(
        *APPROACH, f"{utc_hour('event_time')} AS weather_time"
    )
    conditions = join_weather(events, weather).selectExpr(
        *APPROACH, f"{WIND_CLASS} AS wind", f"{RAIN_CLASS} AS rain"
    )
    crossings = checkpoint(interpolate_gate_crossings(points))
    traits = checkpoint(
        _extract_traits(points, crossings).join(conditions, [*APPROACH])
    )
    deviations = _compute_peer_deviations(traits).unionByName(
        _score_direction_rarity(crossings, airports), allowMissingColumns=True
    )

    damped = with_expr_columns(deviations, square="pow(3 * asinh(deviation / 3), 2)")
    mean_squares = {
        name: f"coalesce(avg(IF(aspect = '{name}', square, NULL)), 0)"
        for name in ASPECTS
    }
    scores = damped.groupBy(*APPROACH).agg(
        *alias_exprs(
            wind="max(wind)",
            rain="max(rain)",
            **{
                f"{name}_score": f"round(sqrt({expr}), 6)"
                for name, expr in mean_squares.items()
            },
            score=f"round(sqrt(({' + '.join(mean_squares.values())}) / {len(ASPECTS)}), 6)",
            main_trait="max_by(trait, struct(square, trait))",
        )
    )
    # Scores have six decimals; the second slice key splits even large groups of ties to limit skew.
    by_score_and_id = "bigint(round(-1e6 * score)) * 1000000 + approach_id div 1000000"
    return with_running_aggregates(
        checkpoint(scores),
        keys=["airport"],
        slices=["floor(-100 * score)", by_score_and_id],
        order=["score DESC", "approach_id"],
        fold=SUM,
        place="1L",
    )


def _extract_traits(points: DataFrame, crossings: DataFrame) -> DataFrame:
    """Return ``aspect, trait, value`` rows with ``least_spread``, the minimum z-score denominator."""
    column_aliases = "AS (aspect, trait, value, least_spread)"
    gate_traits = crossings.selectExpr(
        *APPROACH,
        f"""stack(3,
            'descent', concat('altitude_at_', gate_km, '_km'), baro_altitude, 30D,
            'speed', concat('speed_at_', gate_km, '_km'), velocity, 3D,
            'path', concat('time_from_', gate_km, '_km'), log1p(seconds_to_event), 0.15D
        ) {column_aliases}""",
    )
    overall_traits = compute_path_efficiency(points).selectExpr(
        *APPROACH,
        f"""stack(4,
            'path', 'stretch', ln(stretch), 0.1D,
            'path', 'distance_flown', log1p(flown_km), 0.1D,
            'descent', 'level_share', try_divide(level_seconds, airborne_seconds), 0.1D,
            'speed', 'mean_speed', try_divide(1000 * flown_km, airborne_seconds), 3D
        ) {column_aliases}""",
    )
    return gate_traits.union(overall_traits).filter("value IS NOT NULL")


def _compute_peer_deviations(traits: DataFrame) -> DataFrame:
    def compute_quartiles(*keys: str) -> DataFrame:
        quartiles = "percentile_approx(value, array(0.25, 0.5, 0.75))"
        return traits.groupBy(*keys).agg(
            *alias_exprs(peers="count(*)", quartiles=quartiles)
        )

    airport_stats = compute_quartiles("airport", "trait").selectExpr(
        "airport", "trait", "quartiles AS wider"
    )
    peer_keys = ["airport", "trait", "wind", "rain"]
    peer_stats = compute_quartiles(*peer_keys).join(airport_stats, ["airport", "trait"])
    shrinkage = f"(own, usual) -> usual + (own - usual) * peers / (peers + {AIRPORT_PRIOR_WEIGHT})"
    peer_stats = peer_stats.selectExpr(
        *peer_keys, f"zip_with(quartiles, wider, {shrinkage}) AS norm"
    )
    scale = f"greatest((norm[2] - norm[0]) / {_IQR_PER_SIGMA}, least_spread)"
    return traits.join(
        broadcast_if_small(checkpoint(peer_stats)), peer_keys
    ).selectExpr(
        *APPROACH,
        "wind",
        "rain",
        "aspect",
        "trait",
        f"(value - norm[1]) / {scale} AS deviation",
    )


def _score_direction_rarity(crossings: DataFrame, airports: DataFrame) -> DataFrame:
    """Score the rarity of each gate crossing's bearing sector as an equivalent z-score.

    At that z-score, the ratio of a normal density to its peak equals the ratio of the sector's
    traffic to that of the gate's busiest sector.
    """
    sectors = with_expr_columns(
        with_airport_position(crossings, airports),
        sector=f"floor(degrees({BEARING_FROM_AIRPORT}) / {SECTOR_DEGREES})",
    )
    sector_keys = ["airport", "gate_km", "sector"]
    rarity = with_expr_columns(
        sectors.groupBy(*sector_keys).count(),
        deviation=f"sqrt(2 * ln(max(count) {over(sector_keys[:2])} / count))",
    )
    return sectors.join(broadcast_if_small(checkpoint(rarity)), sector_keys).selectExpr(
        *APPROACH,
        "'path' AS aspect",
        "concat('direction_at_', gate_km, '_km') AS trait",
        "deviation",
    )
