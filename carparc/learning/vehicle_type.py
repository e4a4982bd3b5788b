"""Predict the vehicle type, which the registry dump lacks, with a model trained on manually labelled names."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    zeroifnull,
)

from carparc.functions.aggregates import percent, sum_positive
from carparc.functions.numbers import parse_quantity
from carparc.functions.text import normalize, words
from carparc.learning.labels import label_names_by_vote
from carparc.learning.training import classify, load_or_train, train_classifier
from carparc.operators.lookups import with_columns_once
from carparc.operators.scratch import materialize
from carparc.rules import LIGHT_VEHICLE_TYPES
from carparc.schemas import MONTH
from carparc.sources.warehouse import Warehouse

TYPE_MODEL_NAME = "vehicle_type"


def build_type_examples(fleet: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each registered or labelled name with its majority-vote vehicle type as ``label``, and its ``split``."""
    return label_names_by_vote(
        fleet, labels, labels.selectExpr("marca_modelo", "tipo_veiculo AS label")
    )


def _with_normalized(names: DataFrame) -> DataFrame:
    return with_columns_once(names, normalized=normalize(col("marca_modelo")))


def _name_terms() -> Column:
    """Extract words and word-shape bigrams from the normalised name.

    Words identify known models. Shapes generalise to unseen ones: motorcycle names include displacement
    in cc, truck names weight and power, and car names displacement in litres.
    """
    name = col("normalized")
    shapes = regexp_replace(regexp_replace(name, "[A-Z]{4,}", "w"), "[0-9]", "d")
    shape_bigrams = regexp_extract_all(
        concat(lit(" ^ "), shapes, lit(" $")), lit(" (?=([^ ]* [^ ]*))"), 1
    )
    return concat(words(name), shape_bigrams)


def train_type_model(examples: DataFrame) -> PipelineModel | None:
    """Train a vehicle type classifier on the names in the train split of ``build_type_examples``."""
    train_df = _with_normalized(examples.filter("split = 'train'")).select(
        "label", _name_terms().alias("terms")
    )
    return train_classifier(
        materialize(train_df, "type-examples"), "label", penalty=1e-4
    )


def predict_type(model: PipelineModel | None, names: DataFrame) -> DataFrame:
    """Add ``predicted_type``, based only on the normalised form of ``marca_modelo``."""
    return classify(
        model, _with_normalized(names), _name_terms(), "predicted_type"
    ).drop("normalized")


def load_or_train_type_model(
    warehouse: Warehouse, fleet: DataFrame, labels: DataFrame
) -> PipelineModel | None:
    """Load the latest vehicle type model, or train and save one if none exists."""
    return load_or_train(
        warehouse,
        TYPE_MODEL_NAME,
        lambda: train_type_model(build_type_examples(fleet, labels)),
    )


def other_vehicles(model: PipelineModel | None, names: DataFrame) -> DataFrame:
    """Return the ``marca_modelo`` values classified as motorcycles, trucks, buses or trailers."""
    predictions = predict_type(model, names.select("marca_modelo"))
    return predictions.filter(~col("predicted_type").isin(*LIGHT_VEHICLE_TYPES)).select(
        "marca_modelo"
    )


def vehicles_by_type(
    model: PipelineModel | None, fleet: DataFrame, official_totals: DataFrame
) -> DataFrame:
    """Count all registered vehicles by month, state and predicted type, alongside the official totals.

    The type is null for vehicles whose name is missing or has no alphanumeric characters.
    """
    vehicles = sum_positive(parse_quantity(col("qtd_veiculos"))).alias("vehicles")
    name_counts = (
        fleet.fillna({"marca_modelo": ""})
        .groupBy(MONTH, "uf", "marca_modelo")
        .agg(vehicles)
    )
    name_counts = materialize(name_counts, "state-names")
    valid_names = (
        name_counts.select("marca_modelo")
        .distinct()
        .filter(normalize(col("marca_modelo")) != "")
    )
    estimated = name_counts.join(
        predict_type(model, valid_names).toDF("marca_modelo", "tipo_veiculo"),
        "marca_modelo",
        "left",
    )
    return (
        estimated.unionByName(official_totals, allowMissingColumns=True)
        .groupBy(MONTH, "uf", "tipo_veiculo")
        .agg(
            zeroifnull(F.sum("vehicles")).alias("estimated_vehicles"),
            zeroifnull(F.sum("quantidade")).alias("official_vehicles"),
        )
        .withColumn(
            "coverage_pct", percent(col("estimated_vehicles"), col("official_vehicles"))
        )
    )
