"""Near-duplicate detection and deduplication with SimHash fingerprints.

Each text is ASCII-lowercased and split into word shingles, keeping duplicates; a text shorter than
the shingle size is a single shingle. A fingerprint bit is set if it is set in more than half of the
shingles' XXH64 hashes, so ties give zero. A text that is null or has no words gets fingerprint
zero, which is matched like any other. A *component* is a connected component of the graph that
links documents whose fingerprints are within Hamming distance ``max_distance``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs
from shortfinal.llm.columns import nest_input_columns, restore_input_columns
from shortfinal.llm.hamming import link_fingerprints
from shortfinal.llm.texts import map_texts, lengths_to_offsets, raw_bytes, split_words
from shortfinal.operators.components import connected_components
from shortfinal.operators.groups import with_group_totals

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Salting spreads the component join for a single fingerprint over at most this many tasks.
NUM_SALT_BUCKETS = 1024

_SHINGLES_PER_CHUNK = 2**18
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of a text as a ``long``."""
    return map_texts(
        text, "long", lambda texts: _compute_fingerprints(texts, shingle_words)
    )


def near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` per row. Texts are read once and not shuffled.

    ``component_id`` is the component's smallest ``doc_id``, or null if all its ids are null.
    """
    fingerprints_df = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    # Salt by partition id, which unlike doc_id spreads duplicate rows. Checkpoint to keep salts stable.
    fingerprints_df = checkpoint(
        with_expr_columns(
            fingerprints_df, salt=f"spark_partition_id() % {NUM_SALT_BUCKETS}"
        )
    )
    agg_exprs = alias_exprs(first="min(doc_id)", salt="collect_set(salt)")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(*agg_exprs)
    components_df = _with_component_roots(checkpoint(distinct_df), max_distance)
    labelled_df = with_group_totals(
        components_df, ["root"], ["fingerprint"], component_id="min(first)"
    )
    salted_labels_df = labelled_df.selectExpr(
        "fingerprint", "component_id", "explode(salt) AS salt"
    )
    joined_df = fingerprints_df.join(salted_labels_df, ["fingerprint", "salt"])
    return joined_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate each component, keeping the row with the smallest ``doc_id`` unchanged.

    Null ids sort last, and ties are broken by a hash of the text. Exact duplicate rows are reduced
    to one. Texts are read twice and shuffled once.
    """
    dedup_key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS content)"
    )
    fingerprints_df = docs.select(
        dedup_key.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    min_key = F.min("identity").alias("identity")
    distinct_df = checkpoint(fingerprints_df.groupBy("fingerprint").agg(min_key))
    canonical_keys_df = (
        _with_component_roots(distinct_df, max_distance).groupBy("root").agg(min_key)
    )

    row_num = row_number().over(Window.partitionBy("identity").orderBy("identity"))
    deduplicated_df = (
        nest_input_columns(docs, identity=dedup_key)
        .withColumn("repeat", row_num)
        .filter("repeat = 1")
    )
    return restore_input_columns(
        deduplicated_df.join(canonical_keys_df, "identity", "left_semi")
    )


def _with_component_roots(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint in its component, to each distinct fingerprint."""
    roots_df = connected_components(link_fingerprints(fingerprints_df, max_distance))
    joined_df = fingerprints_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_expr_columns(joined_df, root="coalesce(root, fingerprint)")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, n_words = split_words(pc.ascii_lower(texts))
    data, word_offsets = raw_bytes(pc.binary_join_element_wise(words, "", " "))
    data, text_offsets = data.tobytes(), lengths_to_offsets(n_words)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    shingle_to_word_shift = (text_offsets - lengths_to_offsets(n_shingles))[:-1]

    digest = xxhash.xxh64_intdigest
    byte_counts = np.zeros((8, len(texts) * 256))
    for chunk_start in range(0, len(text_indices), _SHINGLES_PER_CHUNK):
        chunk_text_indices = text_indices[
            chunk_start : chunk_start + _SHINGLES_PER_CHUNK
        ]
        shingle_starts = (
            chunk_start
            + np.arange(len(chunk_text_indices))
            + shingle_to_word_shift[chunk_text_indices]
        )
        shingle_ends = np.minimum(
            shingle_starts + shingle_words, text_offsets[chunk_text_indices + 1]
        )
        byte_ranges = zip(
            word_offsets[shingle_starts].tolist(),
            (word_offsets[shingle_ends] - 1).tolist(),
        )
        hashes = np.array(
            [digest(data[start:end], SEED) for start, end in byte_ranges], "<u8"
        )
        for counts, byte in zip(byte_counts, hashes.view(np.uint8).reshape(-1, 8).T):
            counts += np.bincount(chunk_text_indices << 8 | byte, minlength=len(counts))
    bit_counts = (
        (byte_counts.reshape(8, -1, 256) @ _BYTE_TO_BITS).swapaxes(0, 1).reshape(-1, 64)
    )
    majority_bits = np.packbits(
        2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())
