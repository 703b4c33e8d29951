"""SQL predicates and missing-value handling for the eight weather measures."""

from shortfinal.schemas import MEASURES

# The value that the weather service reports in place of a missing reading.
MISSING_SENTINEL = -99


def null_if_sentinel(measure: str) -> str:
    """Return a SQL expression that replaces the missing-value sentinel with null."""
    return f"IF({measure} = {MISSING_SENTINEL}, NULL, {measure})"


def _any_measure(condition: str) -> str:
    return f"coalesce({' OR '.join(f'{measure} {condition}' for measure in MEASURES)}, false)"


# Coverage counts the sentinel as weather data; only HAS_READING requires a non-sentinel value.
HAS_WEATHER = _any_measure("IS NOT NULL")
HAS_READING = _any_measure(f"!= {MISSING_SENTINEL}")
HAS_SENTINEL = _any_measure(f"= {MISSING_SENTINEL}")
