"""Cleaning and classifying callsigns."""

# The characters with the Unicode property White_Space, as SQL escapes.
_WHITE_SPACE = "".join(
    f"\\u{code_point:04x}"
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def strip_whitespace(expression: str) -> str:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` only removes spaces."""
    return f"btrim(trim({expression}), '{_WHITE_SPACE}')"


def operator_code(callsign: str) -> str:
    """Extract a callsign's three-letter prefix in upper case if a digit follows it, else null."""
    return (
        f"IF({callsign} RLIKE '^[A-Za-z]{{3}}[0-9]', upper(left({callsign}, 3)), NULL)"
    )


def is_flight_callsign(callsign: str) -> str:
    """Check whether a stripped callsign is an operator code followed by a flight number."""
    return rf"({callsign} RLIKE r'^[A-Za-z]{{3}}[0-9][A-Za-z0-9]{{0,4}}\z')"
