"""Helpers for adding result columns to an input DataFrame without column name collisions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, transform


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns. The struct is evaluated once, even with a downstream filter."""
    return explode_structs(rows, array(struct))


def explode_structs(rows: DataFrame, structs: Column) -> DataFrame:
    """Explode an array of structs into one row per struct, adding its fields as columns."""
    struct_fields = inline(structs)
    passthrough_columns = _exclude_columns(
        rows.columns, rows.select(struct_fields).columns
    )
    return rows.select(
        *(col("`" + name.replace("`", "``") + "`") for name in passthrough_columns),
        struct_fields
    )


def nest_input_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct to avoid name collisions, and add ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("doc"), *(c.alias(name) for name, c in temp_columns.items())
    )


def restore_input_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Unnest the input columns from ``doc`` and append the named result columns."""
    passthrough_columns = _exclude_columns(
        rows.schema["doc"].dataType.names, result_columns
    )
    return rows.select(
        *(col("doc")[name].alias(name) for name in passthrough_columns), *result_columns
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def _exclude_columns(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]
