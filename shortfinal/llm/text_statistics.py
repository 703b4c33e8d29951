"""Per-document text statistics for the quality rules and the quality classifier.

Words are delimited by ASCII whitespace. Lines are delimited by line feeds and are counted only if
they contain a word. All statistics are zero for an empty or null text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shortfinal.llm.columns import with_struct_fields
from shortfinal.llm.texts import (
    is_one_of,
    map_texts,
    lengths_to_offsets,
    raw_bytes,
    split_words,
    struct_array,
    segment_sums,
)

STATISTICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_digits": "ASCII digits",
    "n_exclamations": "exclamation marks",
    "n_plain_words": "words of letters only, apart from PUNCTUATION around them",
    "n_stop_words": "words among STOP_WORDS, in any case and punctuation",
    "n_upper_words": "words whose letters are all capitals",
    "n_distinct_words": "different words",
    "n_top_word": "uses of the most frequent word",
    "n_stutter_words": "words equal to the word before",
    "n_repeat_words": "words inside a three-word window that occurs twice or more",
    "n_lines": "lines",
    "n_dup_lines": "lines equal to an earlier line",
    "n_closed_lines": "lines that end like a sentence",
}

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = ".,;:!?\"'()«»“”‘’¿¡"
SENTENCE_TERMINATORS = b".!?\"'"
# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it with for was "
    "der die und das den von zu mit ist nicht ein "
    "le la les de des et un une est que en "
    "el los las y del por con se para"
).split()


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``long`` column for each of ``STATISTICS``, without a shuffle."""
    schema = ", ".join(f"{name} long" for name in STATISTICS)
    counts = map_texts(
        "text", schema, lambda texts: struct_array(**compute_statistics(texts))
    )
    return with_struct_fields(docs, counts)


def compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the statistics for each text, with keys in the order of ``STATISTICS``."""
    words, n_words = split_words(texts)
    terms = _TermIndex(words, n_words)
    counts = {
        "n_words": n_words,
        **_word_counts(terms),
        **_repetition_counts(terms.ids, n_words),
        **_line_counts(texts),
    }
    return {name: counts[name].astype(np.int64) for name in STATISTICS}


class _TermIndex:
    """An index of the distinct words or lines in each text. A term is a (text, string) pair.

    This lets a metric be computed once per distinct string in a batch, then summed over terms.
    """

    def __init__(self, strings: pa.Array, strings_per_text: np.ndarray) -> None:
        encoded = strings.dictionary_encode()
        self.strings = encoded.dictionary
        text_indices = np.repeat(np.arange(len(strings_per_text)), strings_per_text)
        self.ids, keys = _factorize(text_indices << 32 | encoded.indices.to_numpy())
        self.uses = np.bincount(self.ids)
        self.text = keys >> 32
        self.string = keys & 0xFFFFFFFF
        self.offsets = np.searchsorted(self.text, np.arange(len(strings_per_text) + 1))

    def total(
        self, string_values: np.ndarray | pa.Array, repeats: bool = True
    ) -> np.ndarray:
        """Sum a metric of ``strings`` per text, weighted by term frequency if ``repeats``."""
        term_values = np.asarray(string_values)[self.string]
        return segment_sums(
            term_values * self.uses if repeats else term_values, self.offsets
        )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the distinct keys in order of first appearance."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def _word_counts(terms: _TermIndex) -> dict[str, np.ndarray]:
    data, offsets = raw_bytes(terms.strings)
    stripped_words = pc.utf8_trim(terms.strings, PUNCTUATION)
    max_frequency = np.zeros(len(terms.offsets) - 1, np.int64)
    np.maximum.at(max_frequency, terms.text, terms.uses)

    def count_characters(characters: bytes) -> np.ndarray:
        return terms.total(segment_sums(is_one_of(data, characters), offsets))

    return {
        "word_chars": terms.total(pc.utf8_length(terms.strings)),
        "n_symbols": count_characters(SYMBOLS),
        "n_digits": count_characters(b"0123456789"),
        "n_exclamations": count_characters(b"!"),
        "n_plain_words": terms.total(pc.utf8_is_alpha(stripped_words)),
        "n_stop_words": terms.total(
            pc.is_in(pc.ascii_lower(stripped_words), pa.array(STOP_WORDS))
        ),
        "n_upper_words": terms.total(pc.utf8_is_upper(stripped_words)),
        "n_distinct_words": np.diff(terms.offsets),
        "n_top_word": max_frequency,
    }


def _repetition_counts(
    term_ids: np.ndarray, n_words: np.ndarray
) -> dict[str, np.ndarray]:
    """Count repeated words. Term ids are unique to a text, so cross-text trigrams never repeat."""
    bigram_ids, _ = _factorize(term_ids[:-1] << 32 | term_ids[1:])
    trigram_ids, _ = _factorize(bigram_ids[:-1] << 32 | term_ids[2:])
    repeated_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    in_repeated_trigram, equals_previous = np.zeros((2, len(term_ids)), bool)
    for i in range(3):
        in_repeated_trigram[repeated_starts + i] = True
    equals_previous[1:] = term_ids[1:] == term_ids[:-1]
    offsets = lengths_to_offsets(n_words)
    return {
        "n_repeat_words": segment_sums(in_repeated_trigram, offsets),
        "n_stutter_words": segment_sums(equals_previous, offsets),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    terms = _TermIndex(lines.flatten(), lines.value_lengths().to_numpy())
    data, offsets = raw_bytes(pc.ascii_trim_whitespace(terms.strings))
    has_word = np.diff(offsets) > 0
    has_terminator = has_word.copy()
    has_terminator[has_word] = is_one_of(
        data[offsets[1:][has_word] - 1], SENTENCE_TERMINATORS
    )
    n_lines = terms.total(has_word)
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines - terms.total(has_word, repeats=False),
        "n_closed_lines": terms.total(has_terminator),
    }
