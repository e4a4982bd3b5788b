"""Extract engine size, power and fuel type, which the catalog provides only within version names."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, regexp_substr, when

from carparc.functions.text import fold_accents, null_if_empty
from carparc.rules import STANDARD, Rules

# Displacement in litres, such as 1.6, and power in metric horsepower, such as 113cv.
ENGINE_PATTERN = r"[0-9]\.[0-9]"
POWER_PATTERN = r"(?i)([0-9]{2,3})\s*cv"


def extract_engine_size(version_name: Column) -> Column:
    """Extract the first engine displacement in the name, such as ``1.6``, as a string."""
    return regexp_substr(version_name, lit(ENGINE_PATTERN))


def extract_power_cv(version_name: Column) -> Column:
    """Extract metric horsepower from the first two or three digits followed by "cv"."""
    return null_if_empty(regexp_extract(version_name, POWER_PATTERN, 1)).cast("int")


def fuel(version_name: Column, rules: Rules = STANDARD) -> Column:
    """Return the first fuel type in ``rules.fuel_patterns`` whose pattern matches the name."""
    name = fold_accents(version_name) if rules.fold_fuel_accents else version_name
    return coalesce(
        *[
            when(name.rlike(f"(?i){pattern}"), label)
            for label, pattern in rules.fuel_patterns
        ]
    )
