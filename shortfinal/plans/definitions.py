"""Reference implementations of the queries in plain DuckDB SQL.

These definitions deliberately ignore skew and scale: they use whole-track windows, self-joins and
recursion, and compute every distance with Vincenty's iterative formula. They are short enough to
review by hand and share no algorithms with the Spark code, which makes them a good test oracle.

In a SQL file, ``${name}`` includes another file in parentheses, and ``${name(a, b)}`` also
substitutes the arguments for its ``$1`` and ``$2``. Files in ``sql/shared`` are only used as
includes.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)(?:\((.*?)\))?\}")


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(
        entry.name[:-4] for entry in _SQL_DIR.iterdir() if entry.name.endswith(".sql")
    )


def definition(name: str, *arguments: str) -> str:
    """Render the named definition as a single SQL statement over views of the input tables."""
    directory = _SQL_DIR if name in list_defined_queries() else _SQL_DIR / "shared"
    template = (directory / f"{name}.sql").read_text(encoding="utf-8")
    return expand_includes(
        re.sub(r"\$(\d)", lambda match: arguments[int(match[1]) - 1], template)
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${...}`` include with its SQL definition."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{definition(match[1], *(match[2] or '').split(','))})", sql
    )
