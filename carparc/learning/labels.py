"""Build training labels from vehicle checks, resolving conflicting labels for a name by majority vote."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull

from carparc.learning.training import assign_split
from carparc.operators.ordering import first_per_group


def label_names_by_vote(
    fleet_df: DataFrame, labels_df: DataFrame, votes_df: DataFrame
) -> DataFrame:
    """Return each distinct registered or labelled name with its most frequent label and its ``split``.

    ``votes_df`` contains ``marca_modelo`` and the label columns; ties go to the lowest label. A fifth of the
    labelled names is held out based on each name's first ``label_id``, so new labels never change its split.
    """
    label_cols = [column for column in votes_df.columns if column != "marca_modelo"]
    majority_labels_df = first_per_group(
        votes_df.groupBy(*votes_df.columns).count(),
        ["marca_modelo"],
        [desc("count"), *label_cols],
    )
    names_df = (
        labels_df.select("marca_modelo", "label_id")
        .unionByName(fleet_df.select("marca_modelo").dropna(), allowMissingColumns=True)
        .groupBy("marca_modelo")
        .agg(F.min("label_id").alias("first_check"))
    )
    split = assign_split(isnotnull("count"), col("first_check") % 5 == 0)
    return names_df.join(majority_labels_df, "marca_modelo", "left").select(
        "marca_modelo", *label_cols, split.alias("split")
    )
