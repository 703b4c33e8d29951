"""Incremental updates to stored tables."""

from pyspark.sql import DataFrame

from shortfinal.cluster import checkpoint
from shortfinal.functions.expressions import with_expr_columns, alias_exprs, struct_of
from shortfinal.sources.store import Store, Table, match_affected_partitions


def replace_rows(
    store: Store, table: Table, old_rows: DataFrame, new_rows: DataFrame
) -> None:
    """Replace the stored ``old_rows`` with ``new_rows``. Neither may contain duplicates.

    Only the partitions in which the two differ are rewritten.
    """
    if not store.has(table):
        store.replace(table, new_rows)
        return
    row_struct = struct_of(new_rows.columns)
    signed = with_expr_columns(new_rows, _sign="1").unionByName(
        with_expr_columns(old_rows, _sign="-1")
    )
    net_counts = signed.groupBy(*new_rows.columns).agg(*alias_exprs(_sign="sum(_sign)"))
    changes = checkpoint(net_counts.filter("_sign != 0"))
    partitions = match_affected_partitions(table, changes)
    existing = with_expr_columns(store.read(table, partitions), _row=row_struct)
    deleted = changes.filter("_sign < 0").selectExpr(f"{row_struct} AS _row")
    unchanged = existing.join(deleted, "_row", "left_anti").select(*new_rows.columns)
    store.replace(
        table, unchanged.union(changes.filter("_sign > 0").drop("_sign")), partitions
    )
