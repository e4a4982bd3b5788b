"""The manually maintained mapping from registered brand spellings to catalog brands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carparc.functions.text import normalize
from carparc.operators.lookups import with_columns_once
from carparc.rules import STANDARD, Rules


def clean_aliases(aliases: DataFrame) -> DataFrame:
    """Normalise spellings and targets, drop blanks and keep the alphabetically first target per spelling."""
    normalized = with_columns_once(
        aliases,
        marca_bruta=normalize(col("marca_bruta")),
        marca_padrao=normalize(col("marca_padrao")),
    )
    return (
        normalized.filter("marca_bruta <> '' AND marca_padrao <> ''")
        .groupBy("marca_bruta")
        .agg(F.min("marca_padrao").alias("marca_padrao"))
    )


def prepare_aliases(aliases: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Prepare aliases for staging. By default, targets are not normalised and duplicates are kept."""
    if rules.clean_aliases:
        return clean_aliases(aliases)
    return with_columns_once(aliases, marca_bruta=normalize(col("marca_bruta")))
