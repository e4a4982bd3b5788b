"""Entry points that train, save, evaluate and apply each model, given a directory of input tables.

Models and reports are written to ``output_dir``, which defaults to a session scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from carparc.learning import generations, imputation, segments, vehicle_type
from carparc.learning.name_matcher import (
    NameMatcher,
    find_candidates,
    matcher_accuracy,
    build_matcher_examples,
    with_recovered_cars,
)
from carparc.learning.training import accuracy_by_class, load_or_train, save_model
from carparc.matching import trims
from carparc.models.catalog import stage_catalog
from carparc.models.layers import Layers
from carparc.models.marts import sum_vehicles_by
from carparc.operators.scratch import materialize
from carparc.schemas import MONTH
from carparc.sources.tables import read_table
from carparc.sources.warehouse import Warehouse


def impute_power(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict engine power for every catalog version, training on versions with a known value.

    Many version names omit the power. Saves the model and its error metrics on held-out versions.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = imputation.build_power_examples(
        stage_catalog(read_table(spark, data_dir, "catalog_versions"))
    )
    model = imputation.train_power_model(examples)
    save_model(warehouse, "power", model)
    predictions = warehouse.store(
        "imputed_power", imputation.predict_power(model, examples)
    )
    warehouse.replace(
        "imputed_power_errors", imputation.evaluate_power_predictions(predictions)
    )
    return predictions


def impute_fuel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the fuel type for every catalog version, training on versions with a known value.

    Many version names omit the fuel. Saves the model and its accuracy per fuel type on held-out versions.
    """
    warehouse = Warehouse(spark, output_dir)
    examples = imputation.build_fuel_examples(
        stage_catalog(read_table(spark, data_dir, "catalog_versions"))
    )
    model = imputation.train_fuel_model(examples)
    save_model(warehouse, "fuel", model)
    predictions = warehouse.store(
        "imputed_fuel", imputation.predict_fuel(model, examples)
    )
    warehouse.replace(
        "imputed_fuel_accuracy",
        accuracy_by_class(predictions, "combustivel", "predicted_fuel"),
    )
    return predictions


def consolidated_with_imputed_specs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the national fleet with missing fuel and power values imputed. Reuses saved models.

    Has the same grain as the consolidated mart. Existing values are preserved and imputed ones are flagged.
    """
    warehouse = Warehouse(spark, output_dir)
    layers = Layers.read(spark, data_dir)
    versions = layers.staged_catalog.filter("modelo_nome IS NOT NULL")
    power_model = load_or_train(
        warehouse,
        "power",
        lambda: imputation.train_power_model(imputation.build_power_examples(versions)),
    )
    fuel_model = load_or_train(
        warehouse,
        "fuel",
        lambda: imputation.train_fuel_model(imputation.build_fuel_examples(versions)),
    )
    predictions = imputation.predict_fuel(
        fuel_model, imputation.predict_power(power_model, versions)
    )
    return imputation.impute_missing_specs(layers.consolidated_mart, predictions)


def classify_vehicle_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the vehicle type of every registered name, to separate unmatched cars from motorcycles and trucks.

    Trains on labelled vehicles. Saves the model and its accuracy per type on held-out names.
    """
    warehouse = Warehouse(spark, output_dir)
    fleet = read_table(spark, data_dir, "fleet_landed")
    labels = read_table(spark, data_dir, "name_labels")
    examples = materialize(vehicle_type.build_type_examples(fleet, labels), "examples")
    model = vehicle_type.train_type_model(examples)
    save_model(warehouse, vehicle_type.TYPE_MODEL_NAME, model)
    predictions = warehouse.store(
        "vehicle_types", vehicle_type.predict_type(model, examples)
    )
    warehouse.replace(
        "vehicle_type_accuracy",
        accuracy_by_class(predictions, "label", "predicted_type"),
    )
    return predictions


def fleet_by_vehicle_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count all registered vehicles by predicted type, alongside the official totals. Reuses a saved model.

    Returns one row per month, state and type, including the motorcycles, trucks and buses that the marts exclude.
    """
    warehouse = Warehouse(spark, output_dir)
    fleet = read_table(spark, data_dir, "fleet_landed")
    model = vehicle_type.load_or_train_type_model(
        warehouse, fleet, read_table(spark, data_dir, "name_labels")
    )
    return vehicle_type.vehicles_by_type(
        model, fleet, read_table(spark, data_dir, "official_totals")
    )


def learn_name_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a matcher on labelled vehicles and predict a catalog model, or null, for every registered name.

    Handles the typos and missing slashes that the rules cannot. Saves the matcher, along with matcher
    and rule-based accuracy on held-out names.
    """
    warehouse = Warehouse(spark, output_dir)
    layers = Layers.read(spark, data_dir)
    examples = materialize(
        build_matcher_examples(layers, read_table(spark, data_dir, "name_labels")),
        "examples",
    )
    candidates = find_candidates(examples, layers)
    matcher = NameMatcher.train(examples, candidates, layers)
    matcher.save(warehouse)
    predictions = warehouse.store(
        "matched_names", matcher.predict(examples, candidates)
    )
    warehouse.replace("name_matcher_accuracy", matcher_accuracy(predictions, layers))
    return predictions


def fleet_with_recovered_cars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the national counts alongside the cars matched only by the trained matcher. Reuses saved models.

    Returns one row per month, model and build year, showing which models account for the gap to the official totals.
    The matcher is trained only on cars, so names classified as other vehicle types are filtered out first.
    """
    warehouse = Warehouse(spark, output_dir)
    layers = Layers.read(spark, data_dir)
    labels = read_table(spark, data_dir, "name_labels")
    examples = materialize(build_matcher_examples(layers, labels), "examples")
    candidates = find_candidates(examples, layers)
    matcher = NameMatcher.load_or_train(warehouse, examples, candidates, layers)
    non_cars = vehicle_type.other_vehicles(
        vehicle_type.load_or_train_type_model(warehouse, layers.fleet, labels), examples
    )
    return with_recovered_cars(
        matcher.predict(
            examples.join(non_cars, "marca_modelo", "left_anti"), candidates
        ),
        layers,
    )


def fleet_by_generation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the national fleet by model variant and generation, inferring generation years from labelled cars.

    Returns one row per month, key, variant and generation (null for unlabelled variants). Parts compatibility depends
    on the generation, not just the name. Saves the start years and their accuracy on a 20% holdout of the labels.
    """
    warehouse = Warehouse(spark, output_dir)
    layers = Layers.read(spark, data_dir)
    enriched = materialize(
        trims.enrich_cars(layers.cars, layers.staged_catalog), "described"
    )
    checks = materialize(
        trims.join_vehicle_checks(
            enriched, read_table(spark, data_dir, "trim_labels"), layers
        ),
        "checks",
    )
    start_years = warehouse.store(
        "generation_starts",
        generations.infer_generation_starts(checks.filter("check_id % 5 <> 0")),
    )
    warehouse.replace(
        "generation_accuracy",
        generations.generation_accuracy(checks.filter("check_id % 5 = 0"), start_years),
    )
    return sum_vehicles_by(
        generations.with_generation(enriched, start_years),
        MONTH,
        *trims.VARIANT,
        "generation"
    )


def segment_municipalities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster municipalities into five segments by fleet age and import share, for peer comparison.

    Returns one row per municipality; segment 0 has the oldest fleets. Saves the
    centroid and size of each segment.
    """
    segmented = segments.segment_places(
        segments.build_place_features(Layers.read(spark, data_dir).cars)
    )
    Warehouse(spark, output_dir).replace(
        "segment_centres", segments.segment_centres(segmented)
    )
    return segmented
