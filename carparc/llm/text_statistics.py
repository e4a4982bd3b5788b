"""Text counts and ratio features for rule-based quality filtering."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from carparc.llm.arrays import hash_pairs, hash_spans
from carparc.llm.columns import with_text_columns
from carparc.llm.texts import TextBatch, byte_lookup_table

REPEAT_WINDOW = 5
_SYMBOLS = byte_lookup_table(b"#*$%&|<>")

COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # code points in words
    "n_symbols",  # characters in the set #*$%&|<>
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by a 5-gram that occurs more than once
    "n_lines",  # non-blank lines
    "n_capitals",  # uppercase ASCII letters
    "n_marks",  # non-alphanumeric ASCII characters in words
    "n_odd_words",  # words that end in two such characters or consist of a single one
    "n_echo_words",  # words that repeat one of the previous two words
)

# Feature name -> (numerator column, denominator column, prior: the typical value in prose).
RATIO_FEATURES = {
    "word_length": ("word_chars", "n_words", 5.0),
    "symbols": ("n_symbols", "n_words", 0.0),
    "dup_lines": ("n_dup_lines", "n_lines", 0.0),
    "repeat_words": ("n_repeat_words", "n_words", 0.0),
    "capitals": ("n_capitals", "word_chars", 0.03),
    "marks": ("n_marks", "word_chars", 0.03),
    "odd_words": ("n_odd_words", "n_words", 0.0),
    "echo_words": ("n_echo_words", "n_words", 0.0),
}

# Pseudocounts that shrink each ratio towards its prior, so that short texts do not get extreme values by chance.
_SMOOTHING_COUNTS = {"n_words": 20, "word_chars": 100, "n_lines": 2}


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS``, computed over each full text. Null text is treated as empty."""
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return with_text_columns(
        docs, lambda texts: compute_text_counts(TextBatch(texts)), schema
    )


def compute_ratios(counts: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Compute the smoothed ``RATIO_FEATURES`` from the given counts. Empty texts get the priors."""
    return {
        name: (counts[numer] + prior * _SMOOTHING_COUNTS[denom])
        / (counts[denom] + _SMOOTHING_COUNTS[denom])
        for name, (numer, denom, prior) in RATIO_FEATURES.items()
    }


def compute_text_counts(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_COLUMNS`` for each text in a batch."""
    starts, ends = texts.word_spans
    is_upper = texts.between("A", "Z")
    is_punct = (
        texts.in_word
        & (texts.data < 128)
        & ~(is_upper | texts.between("a", "z") | texts.between("0", "9"))
    )
    punct_positions = np.flatnonzero(is_punct)
    has_punct_suffix = is_punct[ends - 1] & is_punct[np.maximum(ends - 2, starts)]
    word_bytes = texts.count(texts.word_texts, ends - starts).astype(np.int64)
    line_text_ids, is_duplicate = _flag_duplicate_lines(texts)
    return {
        "n_words": texts.n_words,
        "word_chars": word_bytes - texts.count_bytes(texts.between("\x80", "\xbf")),
        "n_symbols": texts.count(
            texts.text_at(punct_positions[_SYMBOLS[texts.data[punct_positions]]])
        ),
        "n_dup_lines": texts.count(line_text_ids[is_duplicate]),
        "n_repeat_words": texts.count(texts.word_texts[_in_repeated_window(texts)]),
        "n_lines": texts.count(line_text_ids),
        "n_capitals": texts.count_bytes(is_upper),
        "n_marks": texts.count_bytes(is_punct),
        "n_odd_words": texts.count(texts.word_texts[has_punct_suffix]),
        "n_echo_words": texts.count(texts.word_texts[flag_repeated_words(texts)]),
    }


def flag_repeated_words(texts: TextBatch) -> np.ndarray:
    """Return a mask of the words that repeat one of the previous two words in the same text."""
    hashes = texts.word_hashes
    text_ids = texts.word_texts
    is_repeat = np.zeros(len(hashes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            text_ids[lag:] == text_ids[:-lag]
        )
    return is_repeat


def _flag_duplicate_lines(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-blank line's text index and whether it duplicates an earlier line in that text."""
    ends = np.flatnonzero(texts.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(texts.word_spans[0], ends), prepend=0) > 0
    starts, ends = starts[has_word], ends[has_word]
    line_text_ids = texts.text_at(starts)
    return (
        line_text_ids,
        pd.Index(
            hash_pairs(line_text_ids, hash_spans(texts.data, starts, ends))
        ).duplicated(),
    )


def _in_repeated_window(texts: TextBatch) -> np.ndarray:
    starts, hashes = texts.ngrams(REPEAT_WINDOW)
    repeated_starts = starts[
        pd.Index(hash_pairs(texts.word_texts[starts], hashes)).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(texts.word_texts), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered
