"""Tests for language identification."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import udf

from shortfinal.llm import queries
from shortfinal.llm.ftrl import (
    Example,
    FtrlParams,
    fit_temperature,
    fit_weights,
    softmax,
)
from shortfinal.llm.language import fit_language_model


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = queries.read_table(spark, sample_dir).select("doc_id", "lang")
    rows = (
        queries.languages(spark, sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows]) == pytest.approx(accuracy, abs=0.02)


def test_fit_scans_text_twice_and_computes_idf_over_full_corpus(spark, data_root):
    docs = queries.read_table(spark, data_root / "sf0.001")
    read_count = spark.sparkContext.accumulator(0)
    count_reads = udf(lambda text: read_count.add(1) or text).asNondeterministic()
    model = fit_language_model(
        docs.withColumn("text", count_reads("text")), max_training_rows=8
    )
    assert read_count.value == 2 * docs.count()
    assert np.array_equal(model.idf, fit_language_model(docs, max_training_rows=80).idf)


def test_l1_penalty_keeps_only_informative_features():
    rng = np.random.default_rng(0)
    examples = [
        Example(
            np.array([n % 3, *rng.choice(range(3, 900), 3, False)]), np.ones(4), n % 3
        )
        for n in range(600)
    ]
    features, weights = fit_weights(examples, 3, FtrlParams(l1=2.0))
    assert features.tolist() == weights.argmax(axis=1).tolist() == [0, 1, 2]


def test_calibration_recovers_true_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 4, (20_000, 3))
    labels = rng.multinomial(1, softmax(logits / 2.5)).argmax(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(2.5, rel=0.06)
