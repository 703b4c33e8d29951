"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and fits any model it needs on its input documents.
Texts are never truncated. All stages except the last preserve the columns of ``docs``, including
extra columns with any name, and every stage accepts an empty DataFrame. This file belongs to the
package ``shortfinal.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from shortfinal.cluster import new_scratch_path
from shortfinal.llm import queries
from shortfinal.llm.language import fit_language_model, filter_by_language
from shortfinal.llm.mixing import resample_documents
from shortfinal.llm.pii import fit_span_classifier, redact_pii
from shortfinal.llm.simhash import drop_near_duplicates


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or have no confidently identified language.

    A null ``lang`` only excludes a document from model training. A tie between two languages
    counts as unidentified, and identical texts get the same prediction.
    """
    return filter_by_language(
        docs, fit_language_model(docs), queries.MIN_LANGUAGE_SCORE
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate texts, keeping the row with the smallest id in each group.

    Null ids sort last, and only one copy of a duplicate row is kept. Null and empty texts form
    one group.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``.

    All rows are kept, including duplicates. Null, empty and PII-free texts are unchanged.
    """
    return redact_pii(docs, fit_span_classifier(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, emitting a row each time it is sampled.

    Null is treated as a separate source. Null and empty texts do not count towards the budget.
    Duplicate rows are separate documents with equal keys and are sampled consecutively.
    """
    return resample_documents(
        docs, queries.SOURCE_WEIGHTS, queries.BUDGET_SHARE, queries.MAX_EPOCHS
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, including duplicate rows and null ids.

    A null or empty text produces one chunk containing only the end-of-document token id.
    """
    return queries.packing_report(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", deduplicate),
    ("pii_redaction", redact),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing each result to shared storage."""
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
