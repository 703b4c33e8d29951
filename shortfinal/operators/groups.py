"""Grouped operations that avoid sending a large group to a single task."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, xxhash64

from shortfinal.functions.expressions import with_expr_columns, alias_exprs

SALT_BITS = 10
MAX_SKEWED_KEYS = 2**16

_SAMPLES_PER_BLOCK = 32


def with_group_totals(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Add group aggregates to each row, like ``OVER (PARTITION BY keys)`` but salted.

    Totals are partially aggregated before the shuffle and joined back on the key and a salt hashed
    from the ``salt_by`` columns. Each total is replicated only for the salts present in its group,
    so small groups add no overhead. Keys must not be null. ``df`` is read twice.
    """
    salted = with_expr_columns(
        df, _salt=f"hash({', '.join(salt_by)}) & {2**SALT_BITS - 1}"
    )
    totals = salted.groupBy(*keys).agg(
        *alias_exprs(_salt="collect_set(_salt)", **aggregates)
    )
    return salted.join(
        with_expr_columns(totals, _salt="explode(_salt)"), [*keys, "_salt"]
    ).drop("_salt")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Inner join two DataFrames, distributing keys that are skewed on both sides across tasks.

    Such keys have small inputs but produce many pairs, so adaptive execution would not split them.
    Both sides are hashed into blocks of about ``block_rows``, and each pair of blocks is joined
    independently. The ``MAX_SKEWED_KEYS`` most frequent keys in a sample of ``right`` are
    broadcast, so keys must be short. Sampling only affects partitioning, never the result.
    """
    sample_modulus = max(1, block_rows // _SAMPLES_PER_BLOCK)
    sample = right.where(xxhash64(*right.columns) % sample_modulus == 0)
    block_counts = sample.groupBy(*keys).agg(
        *alias_exprs(_blocks=f"ceil(count(*) * {sample_modulus} / {block_rows})")
    )
    skewed_keys = (
        block_counts.where("_blocks > 1")
        .orderBy(desc("_blocks"), *keys)
        .limit(MAX_SKEWED_KEYS)
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return df.join(broadcast(skewed_keys), list(keys), "left").selectExpr(
            *df.columns,
            f"pmod(hash({', '.join(df.columns)}), coalesce(_blocks, 1)) AS {salt_col}",
            f"explode(sequence(0L, coalesce(_blocks, 1) - 1)) AS {replica_col}",
        )

    block_cols = ["_left_block", "_right_block"]
    return (
        salt_and_replicate(left, *block_cols)
        .join(salt_and_replicate(right, *block_cols[::-1]), [*keys, *block_cols])
        .drop(*block_cols)
    )


def map_groups_in_batches(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
) -> DataFrame:
    """Apply ``func`` to sorted batches of many small groups, never splitting a group.

    ``applyInPandas`` has about a millisecond of overhead per group; this incurs it per batch. The
    caller must bound the group size. The result has the same schema as ``df``.
    """
    key_names = list(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for batch in batches:
            last_key = batch[key_names].iloc[-1]
            in_last_group = (batch[key_names] == last_key).all(axis=1)
            if in_last_group.all() and (
                not buffer or buffer[-1][key_names].iloc[0].equals(last_key)
            ):
                buffer.append(batch)
            else:
                yield func(
                    pd.concat([*buffer, batch[~in_last_group]], ignore_index=True)
                )
                buffer = [batch[in_last_group]]
        if buffer:
            yield func(pd.concat(buffer, ignore_index=True))

    partitioned = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return partitioned.mapInPandas(process_partition, df.schema)
