"""Accent folding, normalisation and tokenisation helpers."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    upper,
    when,
)

# ASCII transliterations of Latin letters that have no Unicode decomposition.
TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ð": "d",
    "đ": "d",
    "þ": "th",
    "ł": "l",
    "ẞ": "SS",
    "Æ": "AE",
    "Œ": "OE",
    "Ø": "O",
    "Ð": "D",
    "Đ": "D",
    "Þ": "TH",
    "Ł": "L",
}

COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))

# A run of anything but ASCII letters and digits. Java matches this several times faster than [^A-Za-z0-9]+.
_SEPARATORS = r"\P{Alnum}+"

# Every precomposed Latin letter lies in this range of code points.
_LATIN_RANGE = range(0x00C0, 0x2200)


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented Latin letter to its base letter using canonical decomposition (NFD)."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _LATIN_RANGE)
    }
    latin_letters = {*string.ascii_letters, *TRANSLITERATIONS}
    return {
        letter: base
        for letter, base in base_letters.items()
        if base != letter and base in latin_letters
    }


_TRANSLATION = {
    letter: replacement
    for letter, replacement in TRANSLITERATIONS.items()
    if len(replacement) == 1
}
_TRANSLATION |= {
    letter: _TRANSLATION.get(base, base)
    for letter, base in _build_base_letter_map().items()
}


def fold_accents(text: Column) -> Column:
    """Transliterate Latin letters to ASCII and drop combining accents, preserving case and punctuation."""
    folded = translate(
        text, "".join(_TRANSLATION) + COMBINING_ACCENTS, "".join(_TRANSLATION.values())
    )
    for letter, replacement in TRANSLITERATIONS.items():
        if letter not in _TRANSLATION:
            folded = replace(folded, lit(letter), lit(replacement))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, text).otherwise(folded)


def normalize(text: Column) -> Column:
    """Normalise text for matching: words of A-Z and 0-9 separated by single spaces. Nulls are preserved."""
    # Upper-case last, because doing it earlier would turn some non-Latin letters into ASCII ones.
    return upper(trim(regexp_replace(fold_accents(text), _SEPARATORS, " ")))


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def words(text: Column) -> Column:
    """Split text on spaces, dropping empty tokens."""
    return array_remove(split(text, " "), "")


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams, or an empty array for text shorter than three characters."""
    return array_distinct(regexp_extract_all(text, lit("(?s)(?=(...))"), 1))
