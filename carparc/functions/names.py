"""Extract the brand, model and model key from vehicle names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    instr,
    lit,
    ltrim,
    regexp_extract,
    replace,
    substr,
    substring_index,
    when,
)

from carparc.functions.text import normalize
from carparc.rules import STANDARD, Rules


def before_slash(name: Column) -> Column:
    """Return the text before the first slash, or the whole string if there is no slash."""
    return substring_index(name, "/", 1)


def after_slash(name: Column) -> Column:
    """Return the text after the first slash, or the whole string if there is no slash."""
    return substr(name, instr(name, "/") + 1)


def first_word(normalized: Column) -> Column:
    """Return the text before the first space."""
    return substring_index(normalized, " ", 1)


def after_first_word(normalized: Column) -> Column:
    """Return the text after the first space, or null if there is no space."""
    space_pos = instr(normalized, " ")
    return when(space_pos > 0, substr(normalized, space_pos + 1))


def repair_compounds(normalized: Column, rules: Rules = STANDARD) -> Column:
    """Rejoin compound model names such as CR-V that normalisation split into two words."""
    repaired = concat(lit(" "), normalized)
    for compound, replacement in rules.name_repairs:
        repaired = replace(repaired, lit(compound), lit(replacement))
    return ltrim(repaired)


def model_key_from_normalized(normalized: Column, rules: Rules = STANDARD) -> Column:
    """Derive the model key from already normalised text.

    The key is the first word after compound names are repaired. For a prefix such as GRAND, it also
    includes the next word if that word has at least three characters and starts with a letter.
    """
    repaired = repair_compounds(normalized, rules)
    two_word_key = regexp_extract(repaired, "^[^ ]*(?: [A-Z][^ ]{2,})?", 0)
    return when(
        first_word(repaired).isin(*rules.two_word_prefixes), two_word_key
    ).otherwise(first_word(repaired))


def model_key(model_name: Column, rules: Rules = STANDARD) -> Column:
    """Derive the join key used to match registered names to catalog versions."""
    return model_key_from_normalized(normalize(model_name), rules)
