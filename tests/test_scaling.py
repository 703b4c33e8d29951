"""Check physical plans for scaling problems that runtimes on small tables would not reveal."""

import re
from unittest import mock

import pytest

from shortfinal import cluster
from shortfinal.analytics.file_quality import profile_files
from shortfinal.operators.approaches import split_into_pieces
from shortfinal.operators.proximity import join_nearby_airports
from shortfinal.operators.tracks import track_points
from shortfinal.plans.catalog import QUERIES
from shortfinal.settings import DEFAULT_THRESHOLDS, Airport
from shortfinal.sources.tables import create_airports_df
from tests.builders import NEAR_AIRPORT, T0, make_df

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


def _explain_plan(df, mode: str = "simple") -> str:
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


@pytest.fixture
def fixed_plans(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize(
    ("name", "shuffles", "state_scans"),
    [
        ("airport_proximity", 0, 1),
        ("approach_summary", 2, 1),
        ("landing_events", 2, 1),
        ("session_outcomes", 2, 1),
        ("position_jumps", 3, 1),
        ("pack_weather_snapshots", 0, 0),
        ("close_encounters", 4, 1),
        ("late_states", 8, 2),
    ],
)
def test_physical_plans_are_efficient(
    fixed_plans, rough_dir, name, shuffles, state_scans
):
    df = QUERIES[name](fixed_plans, rough_dir)
    plan = _explain_plan(df)
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert len(re.findall(r"FileScan parquet \[row_seq", plan)) == state_scans
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert "last_contact" not in plan
    assert (
        max(
            map(
                int,
                re.findall(r"maxMethodCodeSize:(\d+)", _explain_plan(df, "codegen")),
            )
        )
        < JIT_LIMIT
    )


@pytest.mark.parametrize(
    ("name", "south", "east"),
    [
        ("filter_radius", "38.41", "-8.66"),
        ("project_reports", "38.41", "-8.66"),
        ("pack_state_snapshots", "36.9", "-6.0"),
    ],
)
def test_bounding_box_filter_is_pushed_down(fixed_plans, rough_dir, name, south, east):
    plan = _explain_plan(QUERIES[name](fixed_plans, rough_dir), "formatted")
    (pushed_filters,) = re.findall(r"PushedFilters: .*latitude.*", plan)
    assert f"GreaterThanOrEqual(latitude,{south}" in pushed_filters
    assert f"LessThanOrEqual(longitude,{east}" in pushed_filters


@pytest.mark.parametrize(
    ("site", "position"),
    [
        ((89.9, 0.0), (89.9, 180.0)),
        ((-16.0, 179.9), (-16.0, -179.9)),
        ((88.0, 10.0), (88.03, 20.2)),
    ],
)
def test_bounding_box_keeps_positions_near_pole_or_antimeridian(spark, site, position):
    positions_df = make_df(spark, [dict(zip(("latitude", "longitude"), position))])
    assert (
        join_nearby_airports(
            positions_df, create_airports_df(spark, Airport("XXX", *site)), 40
        ).count()
        == 1
    )


def test_python_udf_runs_only_on_distant_rows(fixed_plans, rough_dir):
    plan = _explain_plan(QUERIES["distance_to_airport"](fixed_plans, rough_dir))
    assert re.search(
        r"ArrowEvalPython.*Filter [^\n]*distance_km#\d+ > 600", plan, re.DOTALL
    )


def test_long_track_with_noisy_ground_flag_reduces_to_few_pieces_per_hour(
    spark, lisbon
):
    hours = 50
    states_df = spark.range(200_000).selectExpr(
        "id AS row_seq",
        f"{T0} + 30 * (id % {120 * hours}) AS snapshot_time",
        "'000000' AS icao24",
        "'GND0' AS callsign",
        "hash(id) > 0 AS on_ground",
        *(f"{value}D AS {name}" for name, value in NEAR_AIRPORT.items()),
        *(f"0D AS {name}" for name in ("baro_altitude", "velocity", "vertical_rate")),
    )
    assert (
        split_into_pieces(track_points(states_df, lisbon), DEFAULT_THRESHOLDS).count()
        <= 3 * hours
    )


def test_broadcast_respects_row_limit(fixed_plans):
    def explain_join(num_rows: int) -> str:
        right_df = cluster.broadcast_if_small(
            fixed_plans.range(num_rows), max_rows=20_000
        )
        return _explain_plan(fixed_plans.range(10**6).join(right_df, "id"))

    assert "BroadcastHashJoin" in explain_join(20_000)
    assert "Broadcast" not in explain_join(20_001)


def test_broadcast_respects_byte_limit(fixed_plans):
    def explain_join(string_length: int) -> str:
        right_df = fixed_plans.range(20_000).selectExpr(
            "id", f"array(repeat('x', {string_length})) AS text"
        )
        right_df = cluster.broadcast_if_small(right_df, max_bytes=10**6)
        return _explain_plan(fixed_plans.range(9).join(right_df, "id"))

    assert "BroadcastHashJoin" in explain_join(8)
    assert "Broadcast" not in explain_join(1000)


def test_size_estimates_stay_bounded_across_repeated_self_joins(spark):
    df = spark.range(1000)
    for _ in range(10):
        df = cluster.materialize(df.join(df.alias("other"), "id"))
        assert cluster.estimate_size_bytes(df) <= cluster.TINY_TABLE_BYTES
    assert df.count() == 1000


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    spark = mock.Mock()
    spark.sparkContext.master = "local[2]"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = None
    with mock.patch("tempfile.mkdtemp", return_value="/scratch"):
        cluster.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("/scratch")


def test_cluster_requires_configured_checkpoint_dir():
    spark = mock.Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.get_shared_dir(spark)

    spark.conf.get.return_value = "/shared/checkpoints"
    cluster.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("/shared/checkpoints")
