"""Shorthands for using SQL expression text with the DataFrame API."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def alias_exprs(**expressions: str) -> list[Column]:
    """Expressions as columns named by their keywords, for ``agg`` and ``select``."""
    return [expr(f"{text} AS `{name}`") for name, text in expressions.items()]


def with_expr_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """``withColumns`` for expression text."""
    return rows.withColumns({name: expr(text) for name, text in expressions.items()})


def over(partition: Iterable[str], order: Iterable[str] = (), frame: str = "") -> str:
    """The ``OVER`` clause of a window function."""
    clauses = {"PARTITION BY": ", ".join(partition), "ORDER BY": ", ".join(order)}
    text = " ".join(f"{keyword} {terms}" for keyword, terms in clauses.items() if terms)
    return f"OVER ({text} {frame})"


def struct_of(columns: Iterable[str]) -> str:
    """A struct whose fields are the given columns."""
    return f"struct({', '.join(columns)})"


def prevent_inlining(expression: str) -> str:
    """An expensive expression that a later filter must not copy and evaluate again."""
    return f"explode(array({expression}))"


def bigint_array_literal(numbers: Iterable[int]) -> str:
    """Whole numbers as a sorted ``ARRAY<BIGINT>`` literal without repeats."""
    return f"array({', '.join(f'{number:d}L' for number in sorted(set(numbers)))})"


def double(number: float) -> str:
    """A number as a ``DOUBLE`` literal; SQL would read ``0.1`` as a decimal."""
    return f"({float(number)!r}D)"
