"""Secret scanning using only built-in Spark functions.

Three regexes produce the *base* spans. In addition, a long run of token characters is reported if
any sliding window has high Shannon entropy for its character class and is not covered by the
allow-list. Each row is processed independently, so there is no shuffle.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    char,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    ifnull,
    least,
    left,
    length,
    lit,
    log2,
    overlay,
    regexp_extract,
    regexp_extract_all,
    repeat,
    rpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from shortfinal.llm.columns import let, with_struct_fields

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 6
ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
HEX_KEY = "[0-9a-f]{24,}"
# Prefilter: all spans except assignments fall inside a token run, so only these runs are searched.
TOKEN_RUN = "[A-Za-z0-9+/_-]{20,}"


class CharacterClass(NamedTuple):
    """A subset of ``TOKEN_RUN`` characters and its entropy threshold, in bits per character."""

    characters: str
    min_bits: float
    window: int = 20


# Random 20-character windows average 3.4, 3.8 and 4.0 bits per character in these classes.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 3.0),
    CharacterClass("A-Z0-9", 3.5),
    CharacterClass("A-Za-z0-9+/_-", 3.8),
)

# 300 frequent bigrams in English prose and code, grouped by first letter.
_COMMON_BIGRAMS = "|".join("""
    a[bcdfgiklmnprstuvwxy] b[aceijlorsuy] c[acehiklmorstu] d[adeilorstu] e[abcdefgiklmnopqrstvwxy]
    f[aefilorstu] g[aeghilnorsu] h[aeiortu] i[abcdefglmnoprstvxz] j[eu] k[eilsw] l[acdefilnopstuy]
    m[abdeimopstu] n[acdefgiklnopstuvy] o[abcdfgiklmnoprstuvw] p[adehiloprstuy] q[u]
    r[acdefgiklmnoprstuvwy] s[acefghiklmoprstuy] t[acdefhilmnoprstuwy] u[abcdefgilmnoprst] v[aeio]
    w[aehinors] x[aceipt] y[eimnpst] z[e]
    """.split())
# Matches the first letter of an uncommon bigram, excluding camelCase word boundaries.
_RARE_BIGRAM_PATTERN = f"(?:[a-z](?=[A-Z](?![a-z]{{2}}))|(?![a-z][A-Z]|(?i:{_COMMON_BIGRAMS}))[A-Za-z](?=[A-Za-z]))"
_NON_WORD_PATTERN = (
    rf"[0-9][A-Za-z]|{_RARE_BIGRAM_PATTERN}(?:\S{{0,7}}?{_RARE_BIGRAM_PATTERN}){{2}}"
)
_PLACEHOLDER_PATTERN = "example|sample|dummy|placeholder|changeme|abcdefgh|01234567"
ALLOW_LIST = (
    # UUIDs and Subresource Integrity hashes, which are high-entropy but public.
    r"[/_-]?\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}[/_-]?",
    r"^sha(1-\S{1,27}|256-\S{1,43}|384-\S{1,64}|512-\S{1,86})[/_-]?",
    # Placeholders and sequential characters, up to the surrounding separators.
    rf"(?i)[/_-]?(?<![a-z0-9])(?=[a-z0-9]*?({_PLACEHOLDER_PATTERN}))[a-z0-9]+[/_-]?",
    # Words, paths and numbers: any remaining segment with no ``_NON_WORD_PATTERN`` match.
    rf"(?<!\S)(?!\S*?(?:{_NON_WORD_PATTERN}))\S+",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add ``spans``, an array of ``kind, start, end, base`` structs with code point offsets.

    Spans are sorted by start offset and then by ``KINDS`` order; null and empty texts have none.
    Base spans may overlap across kinds and are never suppressed. An entropy span is dropped if
    another span contains it. The Java regexes in ``allow_list`` are applied in order, masking their
    matches in each token run with spaces, and entropy is computed on the remainder.
    """

    def scan_run(run: Column) -> Column:
        def find_entropy_spans(masked: Column) -> Column:
            matches = (
                _find_high_entropy_strings(masked, char_class) for char_class in classes
            )
            return concat(
                *(_build_spans("entropy", strings, run.start) for strings in matches)
            )

        return concat(
            _build_spans("access", _find_matches(run.value, ACCESS_KEY), run.start),
            _build_spans("hex", _find_matches(run.value, HEX_KEY), run.start),
            *(
                [let(reduce(_mask_matches, allow_list, run.value), find_entropy_spans)]
                if classes
                else []
            ),
        )

    text = coalesce("text", lit(""))
    run_spans = flatten(transform(_find_matches(text, TOKEN_RUN), scan_run))
    spans = concat(_build_spans("assign", _find_assignments(text), lit(0)), run_spans)
    return with_struct_fields(docs, struct(_finalize_spans(spans).alias("spans")))


def max_window_entropy(value: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of a printable ASCII string, in bits per character.

    The entropy of a window is ``log2(window) - sum(c * log2(c)) / window`` over its character
    counts. Each step changes two counts, so the sum is updated incrementally. The counts are stored
    as the code points of a string, which ``overlay`` can update by position. The window is
    initialised with a padding character. Values shorter than the window have zero entropy.
    """
    padding = "\x01"

    def xlog2x(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def update_count(histogram: Column, character: Column, delta: int) -> Column:
        index = F.ascii(character)
        count = F.ascii(substring(histogram.counts, index, 1))
        return struct(
            overlay(histogram.counts, char(count + delta), index).alias("counts"),
            (histogram.mass - xlog2x(count) + xlog2x(count + delta)).alias("mass"),
        )

    def slide_window(state: Column, step: Column) -> Column:
        def update_min(histogram: Column) -> Column:
            is_full = F.ascii(histogram.counts) == 0
            min_sum = least(state.lowest, when(is_full, histogram.mass))
            return struct(histogram.alias("tally"), min_sum.alias("lowest"))

        decremented = update_count(state.tally, step.leaving, -1)
        return let(
            let(decremented, lambda hist: update_count(hist, step.entering, 1)),
            update_min,
        )

    lagged = left(concat(lit(padding * window), value), length(value))
    steps = zip_with(
        split(value, ""),
        split(lagged, ""),
        lambda entering, leaving: struct(
            entering.alias("entering"), leaving.alias("leaving")
        ),
    )
    max_sum = lit(window * math.log2(window))
    empty = struct(
        rpad(char(lit(window)), 127, "\0").alias("counts"), max_sum.alias("mass")
    )
    initial = struct(empty.alias("tally"), max_sum.alias("lowest"))
    return aggregate(
        steps, initial, slide_window, lambda state: (max_sum - state.lowest) / window
    )


def _find_assignments(text: Column) -> Column:
    def is_long_enough(match: Column) -> Column:
        return length(regexp_extract(match.value, ASSIGNMENT, 2)) >= MIN_ASSIGNED_LENGTH

    prefiltered = when(text.contains("=") | text.contains(":"), text).otherwise("")
    return F.filter(_find_matches(prefiltered, ASSIGNMENT), is_long_enough)


def _mask_matches(text: Column, pattern: str) -> Column:
    """Replace each matched character with a space, preserving the offsets of the remaining text."""

    def append_mask(gap: Column, match: Column) -> Column:
        return concat_ws("", gap, repeat(lit(" "), length(match)))

    def mask(value: Column) -> Column:
        matches = regexp_extract_all(value, lit(pattern), 0)
        parts = zip_with(split(value, pattern), matches, append_mask)
        return when(value.rlike(pattern), array_join(parts, "")).otherwise(value)

    return let(text, mask)


def _find_high_entropy_strings(run: Column, char_class: CharacterClass) -> Column:
    characters, min_bits, window = char_class
    matches = _find_matches(run, f"[{characters}]{{{window},}}")
    return F.filter(
        matches, lambda match: max_window_entropy(match.value, window) >= min_bits
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return leftmost, non-overlapping matches as ``start, end, value`` structs."""

    def add_offsets(values: Column) -> Column:
        gaps = when(size(values) > 0, F.slice(split(text, pattern), 1, size(values)))
        strides = zip_with(
            gaps.otherwise(values), values, lambda a, b: length(a) + length(b)
        )
        return zip_with(
            values,
            _prefix_scan(strides, lambda a, b: a + b),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, doubling the stride each pass to scale to long arrays."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, index: merge(x, ifnull(get(acc, index - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(exponents, array, scan_step)

    return let(numbers, scan)


def _build_spans(kind: str, matches: Column, offset: Column) -> Column:
    """Build span structs that sort by start offset, then length descending, then kind."""
    return transform(
        matches,
        lambda match: struct(
            (offset + match.start).alias("start"),
            (-offset - match.end).alias("minus_end"),
            lit(KINDS.index(kind)).alias("kind"),
        ),
    )


def _finalize_spans(spans: Column) -> Column:
    """Drop entropy spans contained in another span and convert the rest to the output schema."""

    def drop_contained(sorted_spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(
                sorted_spans,
                lambda span, index: (span.kind < len(BASE_KINDS))
                | (-span.minus_end > ifnull(get(max_ends, index - 1), lit(0))),
            )

        ends = transform(sorted_spans, lambda span: -span.minus_end)
        return let(_prefix_scan(ends, greatest), filter_by_end)

    sort_keys = transform(
        let(sort_array(spans), drop_contained),
        lambda span: struct(
            *(span[name].alias(name) for name in ("start", "kind", "minus_end"))
        ),
    )
    return transform(
        sort_array(sort_keys),
        lambda span: struct(
            lit(list(KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            (-span.minus_end).alias("end"),
            (span.kind < len(BASE_KINDS)).alias("base"),
        ),
    )
