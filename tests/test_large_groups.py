"""Skew-resistant operators must match their standard single-task equivalents."""

import random

import numpy as np
import pytest

from shortfinal.functions.expressions import (
    FRAME_TO_PREVIOUS_ROW,
    FRAME_TO_CURRENT_ROW,
    with_expr_columns,
    over,
)
from shortfinal.operators.components import connected_components
from shortfinal.operators.groups import (
    skew_join,
    map_groups_in_batches,
    with_group_totals,
)
from shortfinal.operators.nearest import nearest_neighbours
from shortfinal.operators.ordered import (
    MAX,
    MIN,
    SUM,
    with_lag_lead,
    with_running_aggregates,
)
from shortfinal.operators.quantiles import exact_percentiles
from tests.builders import make_df, values
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Half of the rows share one key; values have nulls, ties, zeros and both signs."""
    return spark.range(-500, 1500).selectExpr(
        "IF(id % 2 = 0, 'hot', string(pmod(hash(id), 300))) AS key",
        "id * 7 AS time",
        "IF(id % 11 = 0, NULL, (pmod(hash(id), 41) - 20) * pow(10, id % 3) + id % 4 * 1e-9) AS x",
    )


def test_lag_lead_matches_window_functions(skewed):
    window = over(["key"], ["time"])
    expected_df = with_expr_columns(
        skewed,
        previous=f"lag(struct(time, x)) {window}",
        following=f"lead(struct(x)) {window}",
    )
    actual_df = with_lag_lead(
        skewed, ["key"], "floor(time / 50)", ["time"], ["time", "x"], ["x"]
    )
    columns = ("time", "previous", "following")
    assert values(actual_df, *columns) == values(expected_df, *columns)


@pytest.mark.parametrize(
    ("fold", "frame_text", "value"),
    [
        (SUM, FRAME_TO_CURRENT_ROW, "time"),
        (MAX, FRAME_TO_PREVIOUS_ROW, "x"),
        (MIN, FRAME_TO_CURRENT_ROW, "x"),
    ],
)
def test_running_aggregates_match_window_functions(skewed, fold, frame_text, value):
    bucket_exprs = ["floor(time / 1000)", "floor(time / 50)"]
    actual_df = with_running_aggregates(
        skewed, ["key"], bucket_exprs, ["time"], fold, frame_text, so_far=value
    )
    window_expr = f"{fold.aggregate}({value}) {over(['key'], ['time'], frame_text)}"
    assert_same_rows(actual_df, with_expr_columns(skewed, so_far=window_expr))


def test_group_totals_match_window_aggregate(skewed):
    actual_df = with_group_totals(skewed, ["key"], ["time"], top="max(x)")
    assert_same_rows(
        actual_df, with_expr_columns(skewed, top=f"max(x) {over(['key'])}")
    )


def test_skew_join_matches_inner_join_and_distributes_hot_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    left_df = session.range(900).selectExpr(
        "IF(id % 3 = 0, -1, nullif(id % 200, 7)) AS key", "id"
    )
    right_df = left_df.where("id % 10 > 0").toDF("key", "other")
    joined_df = skew_join(left_df, right_df, ["key"], block_rows=64)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_counts_df = (
        with_expr_columns(joined_df, task="spark_partition_id()")
        .groupBy("task")
        .count()
    )
    assert values(partition_counts_df, "max(count) < sum(count) / 2") == [(True,)]


def test_exact_percentiles_match_builtin_percentile(skewed):
    df = with_expr_columns(skewed, key="nullif(key, '7')")
    percentiles = {"least": 0.0, "p10": 0.1, "median": 0.5, "most": 1.0}
    window_exprs = {
        name: f"percentile(x, {p}) {over(['key'])}" for name, p in percentiles.items()
    }
    expected_df = (
        with_expr_columns(df.where("x IS NOT NULL"), **window_exprs)
        .drop("time", "x")
        .distinct()
    )
    assert_same_rows(exact_percentiles(df, ["key"], "x", **percentiles), expected_df)


def test_groups_are_not_split_across_batches(spark):
    df = spark.range(60_000).selectExpr("id % 7 AS key", "id", "0L AS size")
    group_sizes_df = map_groups_in_batches(
        df,
        ["key"],
        ["id"],
        lambda pdf: pdf.assign(size=pdf.groupby("key")["id"].transform("size")),
    )
    assert values(group_sizes_df.select("size").distinct(), "size") == [
        (8571,),
        (8572,),
    ]


@pytest.mark.parametrize("max_task_edges", [7, 10_000])
def test_connected_components_of_path_star_and_cycle_graphs(spark, max_task_edges):
    node_ids = random.Random(3).sample(range(10_000), 700)
    path = node_ids[:300]
    star = node_ids[300:690]
    cycle = node_ids[690:]
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1])] * 2
    edges_df = make_df(spark, [{"a": a, "b": b} for a, b in edges])
    expected = [
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
    ]
    actual = values(connected_components(edges_df, max_task_edges), "node", "root")
    assert actual == sorted((node, root) for node, root in expected if node != root)


def test_nearest_neighbours_are_within_approximation_bound(spark):
    rng = np.random.default_rng(5)
    centres = rng.uniform(-30, 30, (4, 3))
    groups = {
        "busy": np.vstack(
            [
                centres[rng.integers(4, size=500)] + rng.normal(0, 0.5, (500, 3)),
                np.tile(centres[0], (300, 1)),
                rng.uniform(-100, 100, (30, 3)),
            ]
        ),
        "few": rng.normal(size=(3, 3)),
        "alone": np.zeros((1, 3)),
    }
    rows = [
        {"group_key": key, "id": index, "vector": list(vector)}
        for key, vectors in groups.items()
        for index, vector in enumerate(vectors)
    ]
    actual_pdf = nearest_neighbours(
        make_df(spark, rows), dimensions=3, count=5, leaf_size=20
    ).toPandas()

    assert not actual_pdf.duplicated(["group_key", "id", "neighbour_id"]).any()
    assert (actual_pdf.id != actual_pdf.neighbour_id).all()
    for key, vectors in groups.items():
        pairs_pdf = actual_pdf[actual_pdf.group_key == key]
        exact_distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
        assert len(pairs_pdf) == len(vectors) * min(5, len(vectors) - 1)
        np.testing.assert_allclose(
            pairs_pdf.distance, exact_distances[pairs_pdf.id, pairs_pdf.neighbour_id]
        )
        assert (
            pairs_pdf.distance
            <= 1.1 * np.sort(exact_distances)[pairs_pdf.id, pairs_pdf.neighbour_no]
            + 0.05
        ).all()
