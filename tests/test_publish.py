"""Published tables must be plain Parquet, readable without this library."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from shortfinal.jobs import curate
from shortfinal.jobs.publish import publish
from shortfinal.plans import operations
from shortfinal.plans.definitions import definition
from shortfinal.plans.landings import publish_processed_tables
from tests.builders import values
from tests.comparison import assert_same_rows


def test_republish_replaces_table_and_archives_previous_version(spark, tmp_path):
    path = publish(spark.range(5), str(tmp_path), "numbers")["path"]
    assert path == str(tmp_path / "numbers")
    odd_ids_df = spark.read.parquet(path).where("id % 2 = 1")
    assert publish(odd_ids_df, str(tmp_path), "numbers") == {"path": path, "rows": 2}
    assert sorted(pd.read_parquet(path).id) == [1, 3]
    (archived_path,) = (tmp_path / "_earlier").iterdir()
    assert len(pd.read_parquet(archived_path)) == 5


def test_publish_preserves_columns_of_empty_table(spark, tmp_path):
    path = publish(
        spark.range(0).selectExpr("id", "'' AS note"), str(tmp_path), "empty"
    )["path"]
    assert list(pd.read_parquet(path).columns) == ["id", "note"]


@pytest.mark.parametrize(
    ("query", "job", "table"),
    [
        (operations.departure_climbs, curate.store_departures, curate.DEPARTURES),
        (operations.flight_legs, curate.store_flights, curate.FLIGHTS),
    ],
)
def test_one_shot_results_are_plain_parquet(
    spark, rough, open_store, query, job, table
):
    (output_dir,) = {
        file.partition("/part=")[0]
        for file in query(spark, rough.location).inputFiles()
    }
    assert "_versions" not in output_dir
    job(rough.states, rough.airports, open_store())
    assert_same_rows(
        spark.read.parquet(output_dir).drop("part"), open_store().read(table)
    )
