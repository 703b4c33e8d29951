"""Helpers for vectorised text processing over Arrow batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20
SLICE_ROWS = 4096


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already configures it.

    Spark buffers each batch several times off-heap, and the default limit is 64 MB.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    text: Column | str, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Apply ``func`` to a text column via ``slice_batches``. It must return one value per text."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches))

    use_small_batches(SparkSession.active())
    return process_batches(sanitize_text(text))


def slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split batches into slices of whole texts to limit per-task memory usage.

    A slice has at most ``SLICE_ROWS`` texts and ``SLICE_BYTES`` bytes, or is one oversized text.
    """
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch).to_numpy())
        start = 0
        while start < len(batch):
            rows_within_limit = (
                np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows).cast(pa.string())
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to zero."""
    sums = np.zeros(len(offsets) - 1, np.int64)
    is_non_empty = offsets[:-1] < offsets[1:]
    sums[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=np.int64
    )
    return sums


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array that has no nulls."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of the given ASCII characters."""
    lookup_table = bytes(byte in characters for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), np.bool_)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return words.flatten(), words.value_lengths().fill_null(0).to_numpy().astype(
        np.int64
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
