"""Calendar arithmetic on month labels such as ``abril_2026``, which do not sort chronologically."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    floor,
    format_string,
    get,
    lit,
    make_date,
    substring_index,
    when,
)

# Month names as spelled in registry labels, in calendar order.
MONTH_NAMES = (
    "janeiro",
    "fevereiro",
    "marco",
    "abril",
    "maio",
    "junho",
    "julho",
    "agosto",
    "setembro",
    "outubro",
    "novembro",
    "dezembro",
)

_MONTH_LABEL_PATTERN = rf"\A(?:{'|'.join(MONTH_NAMES)})_(?:19|[2-9][0-9])[0-9]{{2}}\z"


def _month_names() -> Column:
    return lit(list(MONTH_NAMES))


def label_year(label: Column) -> Column:
    """Return the year of a month label, or null if the label is invalid."""
    return when(
        label.rlike(_MONTH_LABEL_PATTERN),
        substring_index(label, "_", -1).try_cast("int"),
    )


def month_number(label: Column) -> Column:
    """Convert a label to a sequential month index (months since year zero), or null if the label is invalid."""
    month_of_year = array_position(_month_names(), substring_index(label, "_", 1))
    return (label_year(label) * 12 + month_of_year - 1).cast("int")


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def month_label(month_index: Column) -> Column:
    """Format a month index as a label."""
    return format_string(
        "%s_%d", get(_month_names(), month_index % 12), floor(month_index / 12)
    )
