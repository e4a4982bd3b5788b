"""Infer model generations from labelled vehicles.

A new generation usually keeps the model name and follows the previous one without a gap, so it cannot be
detected from the registry alone. Instead, its start is taken as the build year that best separates the labels
of earlier generations from the rest. This is robust to a few mislabelled vehicles and to transition-year overlap.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, struct

from carparc.matching.trims import VARIANT

# No model has more generations than there are valid build years; a higher value is a labelling error.
_VALID_GENERATION_FILTER = "checked_generation BETWEEN 1 AND 128"


def infer_generation_starts(labels_df: DataFrame) -> DataFrame:
    """Infer the ``first_year`` of each variant's generations from rows with ``ano`` and ``checked_generation``.

    A candidate start year for generation g is scored on the labels from that year onwards: +1 for generation g
    or later, -1 otherwise. Generations with no positive score are dropped as label noise.
    """
    label_counts_df = (
        labels_df.filter(_VALID_GENERATION_FILTER)
        .groupBy(*VARIANT, "ano", "checked_generation")
        .count()
    )
    generations_df = label_counts_df.select(
        *VARIANT, col("checked_generation").alias("generation")
    ).distinct()
    year_desc_window = Window.partitionBy(*VARIANT, "generation").orderBy(desc("ano"))
    score = F.sum(
        expr("sum(if(checked_generation >= generation, count, -count))")
    ).over(year_desc_window)
    candidates_df = (
        label_counts_df.join(generations_df, list(VARIANT))
        .groupBy(*VARIANT, "generation", "ano")
        .agg(score.alias("points"))
    )
    best_year = F.max(struct("points", "ano")).getField("ano").alias("first_year")
    return (
        candidates_df.filter("points > 0")
        .groupBy(*VARIANT, "generation")
        .agg(best_year)
    )


def with_generation(df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Add the variant's latest ``generation`` as of ``ano``, falling back to its earliest, or null if none is known."""
    generation = coalesce(
        expr("max(generation) FILTER (WHERE first_year <= ano)"), F.min("generation")
    )
    candidates_df = df.select(*VARIANT, "ano").distinct().join(starts_df, list(VARIANT))
    generation_by_year_df = candidates_df.groupBy(*VARIANT, "ano").agg(
        generation.alias("generation")
    )
    return df.drop("generation").join(generation_by_year_df, [*VARIANT, "ano"], "left")


def generation_accuracy(labels_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Compute the accuracy of the predicted generations and of a baseline that always predicts generation 1."""
    return with_generation(
        labels_df.filter(_VALID_GENERATION_FILTER), starts_df
    ).selectExpr(
        "count(*) AS tested",
        "avg(int(generation <=> checked_generation)) AS accuracy",
        "avg(int(checked_generation = 1)) AS baseline_accuracy",
    )
