"""UTC time arithmetic on epoch seconds, independent of the session time zone."""

MINUTE = 60
HOUR = 3600
DAY = 86400

# Epoch-second bounds for the years 1 to 9999.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_TIME_KEY_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"


def floor_to(number: str, step: int) -> str:
    """Round an integer down to a multiple of ``step``, towards negative infinity."""
    return f"({number} - pmod({number}, {step}))"


def utc_date(seconds: str) -> str:
    """Convert epoch seconds to a UTC date."""
    return f"date_from_unix_date(int({floor_to(seconds, DAY)} div {DAY}))"


def partition_day(seconds: str) -> str:
    """Return the UTC partition date, clamping out-of-range times to the years 1 to 9999."""
    return utc_date(
        f"least(greatest({seconds}, {MIN_EPOCH_SECOND}), {MAX_EPOCH_SECOND})"
    )


def utc_hour(seconds: str) -> str:
    """Convert epoch seconds to a timestamp truncated to the UTC hour."""
    return f"timestamp_seconds({floor_to(seconds, HOUR)})"


def hour_of_day(seconds: str) -> str:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return f"(pmod({seconds}, {DAY}) div {HOUR})"


def parse_time_key(text: str) -> str:
    """Parse ``yyyy-MM-ddTHH:mm`` as UTC, returning null for other formats or invalid times."""
    return f"IF({text} RLIKE r'{_TIME_KEY_PATTERN}', try_cast({text} || ':00Z' AS TIMESTAMP_LTZ), NULL)"


def format_capture_label(seconds: str) -> str:
    """Format epoch seconds as the UTC ``yyyyMMdd_HHmmss`` label used for archived documents."""
    return (
        f"format_string('%s_%02d%02d%02d', replace(string({utc_date(seconds)}), '-'), "
        f"{hour_of_day(seconds)}, pmod({seconds}, {HOUR}) div 60, pmod({seconds}, 60))"
    )


def parse_capture_time(file_name: str) -> str:
    """Parse the capture label in a file name as a UTC timestamp, or return null if there is none."""
    label = rf"regexp_extract({file_name}, r'\d{{8}}_\d{{6}}', 0)"
    return f"try_to_timestamp({label} || 'Z', 'yyyyMMdd_HHmmssX')"
