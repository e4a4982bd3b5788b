"""Parse numbers from raw text. Invalid input yields null and never fails a job.

These expressions run on every fleet row, so common formats (2010, 7.0) take a fast path that skips the regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    octet_length,
    substring_index,
    when,
)

from carparc.rules import STANDARD, Rules

_SMALL_INTEGER = r"\A0*[0-9]{1,9}\z"
_DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def parse_year(text: Column, rules: Rules = STANDARD) -> Column:
    """Parse the build year, returning null unless it is all ASCII digits and within the valid range."""
    year = text.try_cast("int")
    is_four_digits = (octet_length(text) == 4) & (year >= 1000)
    is_in_range = (year >= rules.min_year) & (year <= rules.max_year)
    return when(is_four_digits | text.rlike(_SMALL_INTEGER), when(is_in_range, year))


def parse_quantity(text: Column) -> Column:
    """Parse a decimal number and round half away from zero. Return null on invalid input or 64-bit overflow."""
    integer_part = substring_index(text, ".", 1).try_cast("bigint")
    is_integer = text.endswith(".0") & (
        ltrim(text) == concat(integer_part.cast("string"), lit(".0"))
    )
    # Detect near-zero values as doubles: rounding 1e-99999999 as an exact decimal would take minutes.
    is_near_zero = F.abs(text.try_cast("double")) < 0.25
    rounded = when(is_near_zero, 0).otherwise(
        text.try_cast("decimal(38,0)").try_cast("bigint")
    )
    return when(is_integer, integer_part).when(text.rlike(_DECIMAL_NUMBER), rounded)
