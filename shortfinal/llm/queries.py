"""Predefined corpus queries over a data directory of ``<name>.parquet`` tables.

Each query runs the operators with the production parameters below and returns a few flat columns
per document.
"""

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from shortfinal.cluster import checkpoint
from shortfinal.llm import pii_candidates, secret_scan
from shortfinal.llm.language import fit_language_model, identify_language
from shortfinal.llm.mixing import mix_sources, with_size_and_quality
from shortfinal.llm.packing import pack_pieces
from shortfinal.llm.pii import detect_pii, fit_span_classifier
from shortfinal.llm.quality_classifier import fit_quality_classifier, score_quality
from shortfinal.llm.quality_rules import fit_rules, apply_quality_rules
from shortfinal.llm.sharding import assign_shards
from shortfinal.llm.simhash import near_duplicate_components
from shortfinal.llm.text_statistics import with_statistics
from shortfinal.llm.tokens import tokenize_documents
from shortfinal.llm.top_k import quantize, top_inner_products

QUALITY_THRESHOLD = 0.3
MIN_LANGUAGE_SCORE = 0.65
EMBEDDING_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16
SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Brute-force DuckDB equivalent of ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor({EMBEDDING_SCALE} * x::DOUBLE) FOR x IN embedding] AS components
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_inner_product(q.components, c.components)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % {QUERY_EVERY} = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER best_first)::INT AS rank, vec_id, score
FROM scores
WINDOW best_first AS (PARTITION BY query_id ORDER BY score DESC, vec_id)
QUALIFY rank <= {NEIGHBOURS}
"""


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    docs = read_table(spark, data_dir)
    spans_df = detect_pii(docs, fit_span_classifier(docs))
    return _span_report(spans_df, pii_candidates.BASE_KINDS)


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of the base spans."""
    return _span_report(
        secret_scan.find_secrets(read_table(spark, data_dir)), secret_scan.BASE_KINDS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on ``labels``, holding out 20%."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(0, folds=5)
    forest = fit_quality_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_quality(docs, forest, QUALITY_THRESHOLD)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    statistics = checkpoint(with_statistics(docs).drop("text"))
    return apply_quality_rules(statistics, fit_rules(statistics)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability", "objections"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", EMBEDDING_SCALE).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, NEIGHBOURS)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_report(read_table(spark, data_dir))


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_documents(docs, tokenizer_file, END_OF_DOCUMENT, SEQUENCE_TOKENS)
    digests = pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
    )
    return pack_pieces(digests, SEQUENCE_TOKENS)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on ``lang``, holding out a third."""
    docs = read_table(spark, data_dir)
    held_out = _in_fold(1, folds=3)
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of similar byte size, co-locating identical texts.

    ``law`` is the balancing metric. ``grown_shard`` is null because adding a shard moves every
    shard boundary.
    """
    records = read_table(spark, data_dir).selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "xxhash64(coalesce(text, '')) AS content",
    )
    sharded = assign_shards(checkpoint(records), SHARDS, col("size"), col("content"))
    return sharded.selectExpr(
        *("doc_id", "size", "text_crc32"),
        *("'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a mix of 1.5 times the corpus size."""
    metrics_df = with_size_and_quality(read_table(spark, data_dir))
    metrics_df = checkpoint(metrics_df.select("doc_id", "source", "size", "quality"))
    return mix_sources(metrics_df, SOURCE_WEIGHTS, BUDGET_SHARE, MAX_EPOCHS).selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id among its near duplicates."""
    components = near_duplicate_components(read_table(spark, data_dir))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _in_fold(fold: int, folds: int) -> Column:
    """Return a predicate for rows whose ``doc_id`` hashes to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def _span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def serialize_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({serialize_spans('filter(spans, s -> s.base)')}, 256) AS base_sha256",
        f"{serialize_spans('spans')} AS spans",
    )
