"""Trained models must beat their baselines on held-out rows, without target leakage."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, when

from carparc.functions.sql import total
from carparc.learning import (
    imputation,
    queries,
    segments,
    sharded_regression,
    training,
    vehicle_type,
)
from carparc.learning.name_matcher import NameMatcher, find_candidates
from carparc.learning.training import (
    DRIVER_MODEL_LIMIT_SETTING,
    classify,
    load_model,
    list_model_versions,
    save_model,
    train_classifier,
)
from carparc.matching.queries import coverage_gap_remedies
from carparc.models.layers import Layers
from carparc.models.sql import CONSOLIDATED_MART
from carparc.quality.sql import SCOPE_SHARE
from carparc.rules import LIGHT_VEHICLE_TYPES
from tests import awkward_tables
from tests.comparison import assert_matches_sql, rows


def count_model_and_baseline_errors(predictions_df, label_col, prediction_col):
    """Count misclassified held-out rows for the model and for a majority-class baseline."""
    pdf = predictions_df.toPandas()
    train = pdf[pdf.split == "train"]
    held_out = pdf[pdf.split == "test"]
    assert set(pdf[prediction_col]) <= set(train[label_col])
    return (held_out[prediction_col] != held_out[label_col]).sum(), (
        held_out[label_col] != train[label_col].mode()[0]
    ).sum()


def create_versions_df(spark, *version_names):
    return spark.createDataFrame(
        [("ARVO", name) for name in version_names], "marca string, modelo_nome string"
    )


def names(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "marca_modelo string")


@pytest.fixture
def small_and_large_model(spark, awkward_dir, setting, monkeypatch):
    """Return a function that collects a query's rows after a short driver-based training run, then a sharded one."""
    monkeypatch.setattr(training, "_STEPS", 3)

    def run(query):
        driver_rows = rows(query(spark, awkward_dir))
        setting(DRIVER_MODEL_LIMIT_SETTING, 0)
        monkeypatch.setattr(
            LogisticRegression,
            "fit",
            lambda *_: pytest.fail("every step went through the driver"),
        )
        return driver_rows, rows(query(spark, awkward_dir))

    return run


def test_power_model_halves_median_baseline_error_without_target_leakage(
    spark, small_dir, warehouse
):
    pdf = queries.impute_power(spark, small_dir, warehouse.root.path).toPandas()
    held_out = pdf[pdf.split == "test"]
    model_mae = (held_out.predicted_cv - held_out.potencia_cv).abs().mean()
    baseline_mae = (
        (pdf[pdf.split == "train"].potencia_cv.median() - held_out.potencia_cv)
        .abs()
        .mean()
    )
    assert model_mae <= baseline_mae / 2 and pdf.predicted_cv.between(20, 1000).all()
    assert rows(warehouse.read("imputed_power_errors")) == [
        pytest.approx((len(held_out), model_mae, baseline_mae))
    ]
    versions_df = create_versions_df(
        spark, "Lumo 1.6 70cv Flex", "Lumo 1.6 1900 CV Flex", "Lumo 1.6 Flex"
    )
    assert (
        len(
            {
                row[-1]
                for row in rows(
                    imputation.predict_power(
                        load_model(warehouse, "power"), versions_df
                    )
                )
            }
        )
        == 1
    )


def test_fuel_model_halves_majority_baseline_error_without_target_leakage(
    spark, small_dir, warehouse
):
    predictions_df = queries.impute_fuel(spark, small_dir, warehouse.root.path)
    model_errors, baseline_errors = count_model_and_baseline_errors(
        predictions_df, "combustivel", "predicted_fuel"
    )
    assert model_errors <= baseline_errors / 2
    metrics = rows(warehouse.read("imputed_fuel_accuracy"))
    assert sum(
        test_count * (1 - accuracy) for _, test_count, accuracy in metrics
    ) == pytest.approx(model_errors)
    versions_df = create_versions_df(
        spark,
        "Lumo 1.6 DuoFlex",
        "TDI Lumo 1.6 diesel",
        "Lumo 100% 1.6 Gas.",
        "Lumo 1.6",
    )
    assert (
        len(
            {
                row[-1]
                for row in rows(
                    imputation.predict_fuel(load_model(warehouse, "fuel"), versions_df)
                )
            }
        )
        == 1
    )


def test_vehicle_type_model_halves_majority_baseline_error_and_handles_unseen_names(
    spark, medium_dir, warehouse
):
    predictions_df = queries.classify_vehicle_type(
        spark, medium_dir, warehouse.root.path
    )
    model_errors, baseline_errors = count_model_and_baseline_errors(
        predictions_df, "label", "predicted_type"
    )
    assert model_errors <= baseline_errors / 2
    unseen_df = names(spark, "REB/NEVERSEEN MADEUP 2E", "réb - neverseen\tmadeup 2e")
    classified_df = vehicle_type.predict_type(
        load_model(warehouse, "vehicle_type"), unseen_df
    )
    assert {row[-1] for row in rows(classified_df)} == {"REBOQUE"}

    held_out_df = predictions_df.where("split = 'test'").select("marca_modelo", "label")
    non_cars_df = vehicle_type.other_vehicles(
        load_model(warehouse, "vehicle_type"), held_out_df
    )
    predicted_cars = held_out_df.join(
        non_cars_df, "marca_modelo", "left_anti"
    ).collect()
    assert (
        np.mean([row.label not in LIGHT_VEHICLE_TYPES for row in predicted_cars])
        <= 0.03
    )


def test_classifier_learns_rare_terms_among_many_more_frequent_terms(spark):
    train_df = spark.range(200).selectExpr(
        "if(id % 2 = 0, 'even', 'odd') AS label",
        "array_append(transform(sequence(1, 700), n -> concat(id DIV 2, '-', n)), concat('only ', id)) AS terms",
    )
    model = train_classifier(train_df.coalesce(2), "label", penalty=1e-4)
    assert (
        classify(model, train_df, F.slice("terms", -1, 1), "guess")
        .where("guess <> label")
        .isEmpty()
    )


def test_large_model_trains_on_executors_and_matches_driver_model(
    spark, setting, monkeypatch, warehouse
):
    train_df = spark.range(0, 600, 1, 2).selectExpr(
        "string(if(id % 11 = 0, 0, id % 3)) AS label",
        "array('everywhere', 'common ' || id % 6, 'rare ' || id % 97, 'only ' || id) AS terms",
    )
    driver_model = train_classifier(train_df, "label", penalty=1e-4)

    setting(DRIVER_MODEL_LIMIT_SETTING, 1000)
    monkeypatch.setattr(sharded_regression, "_SHARD_WEIGHTS", 1000)
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("every step went through the driver"),
    )
    save_model(warehouse, "large", train_classifier(train_df, "label", penalty=1e-4))
    sharded_model = load_model(warehouse, "large")

    def predict_probabilities(model):
        single_terms_df = (
            train_df.select(explode("terms").alias("term"))
            .distinct()
            .selectExpr("array(term) AS terms")
        )
        scored_df = model.transform(
            single_terms_df.union(train_df.select("terms"))
        ).orderBy("terms")
        return [row.probability.toArray() for row in scored_df.collect()]

    np.testing.assert_allclose(
        predict_probabilities(sharded_model),
        predict_probabilities(driver_model),
        atol=1e-6,
    )


def test_sharded_training_does_not_change_fleet_by_vehicle_type(small_and_large_model):
    driver_rows, sharded_rows = small_and_large_model(queries.fleet_by_vehicle_type)
    assert driver_rows and sharded_rows == driver_rows


def test_sharded_training_does_not_change_coverage_gap_remedies(small_and_large_model):
    driver_rows, sharded_rows = small_and_large_model(coverage_gap_remedies)
    assert driver_rows and sharded_rows == driver_rows


def test_sharded_training_does_not_change_recovered_cars(small_and_large_model):
    driver_rows, sharded_rows = small_and_large_model(queries.fleet_with_recovered_cars)
    assert driver_rows and sharded_rows == driver_rows


def test_name_matcher_beats_rule_baseline_and_can_be_reloaded(
    spark, medium_dir, warehouse
):
    layers = Layers.read(spark, medium_dir)
    predictions_df = queries.learn_name_matcher(spark, medium_dir, warehouse.root.path)
    ((test_count, accuracy, rule_accuracy),) = rows(
        warehouse.read("name_matcher_accuracy")
    )
    correct_df = predictions_df.where(
        "split = 'test' AND predicted_marca = label_marca AND predicted_base = label_base"
    )
    assert correct_df.count() == round(test_count * accuracy)
    assert 1 - accuracy <= 0.75 * (1 - rule_accuracy)
    matches_df = predictions_df.select(
        "marca_modelo", "predicted_marca", "predicted_base"
    )
    assert {row[1:] for row in rows(matches_df)} - {
        row[:2] for row in rows(layers.specs)
    } == {(None, None)}
    unlabelled_df = predictions_df.select("marca_modelo")
    assert rows(
        NameMatcher.load(warehouse).predict(
            unlabelled_df, find_candidates(unlabelled_df, layers)
        )
    ) == rows(matches_df)


def test_labels_use_majority_vote_and_first_annotation_determines_split(
    spark, awkward_dir
):
    types_df = queries.classify_vehicle_type(spark, awkward_dir)
    assert ("ARVO/LUMO GZ 1.0", "AUTOMOVEL", "train") in rows(
        types_df.drop("predicted_type")
    )
    assert types_df.where(isnull("predicted_type")).isEmpty()
    matches_df = queries.learn_name_matcher(spark, awkward_dir)
    assert rows(matches_df.select("marca_modelo")) == rows(
        types_df.select("marca_modelo").distinct()
    )
    assert [row[:4] for row in rows(matches_df.where("split <> 'unlabelled'"))] == [
        ("ARVO/LUMO GZ 1.0", "ARVO", "LUMO", "train"),
        ("ARVO/VELMARA", "ARVO", "VELMORA", "train"),
        ("BRENN/LUMO", "BRENN", "LUMO", "train"),
        ("KEL-VOS/DOVU", "KEL VOS", "DOVU", "test"),
    ]


@pytest.mark.parametrize(
    "code, learns", [(5, False), (6, True)], ids=["no train row", "one train row"]
)
@pytest.mark.parametrize(
    "query, answer",
    [
        (queries.impute_power, pytest.approx(70)),
        (queries.impute_fuel, "Flex"),
        (queries.classify_vehicle_type, "AUTOMOVEL"),
        (queries.learn_name_matcher, "LUMO"),
    ],
)
def test_handles_zero_or_one_training_row(spark, tmp_path, query, answer, code, learns):
    data_dir = awkward_tables.write(
        tmp_path,
        catalog_versions=[("1", "Arvo", str(code), "Lumo 1.0 70cv Flex")],
        name_labels=[(code, "ARVO/LUMO", "AUTOMOVEL", "1", str(code))],
    )
    assert [row[-1] for row in rows(query(spark, data_dir))] == [
        answer if learns else None
    ]


def test_imputation_fills_all_null_specs_and_preserves_existing_values(
    spark, awkward_dir
):
    imputed_df = queries.consolidated_with_imputed_specs(spark, awkward_dir)
    flags_by_spec = {
        "combustiveis": "fuel_imputed",
        "potencia_cv_mediana": "power_imputed",
    }
    assert all(None not in row for row in rows(imputed_df.select(*flags_by_spec)))
    assert not imputed_df.where("fuel_imputed AND power_imputed").isEmpty()
    observed_df = imputed_df.withColumns(
        {spec: when(~col(flag), col(spec)) for spec, flag in flags_by_spec.items()}
    )
    assert_matches_sql(
        observed_df.drop(*flags_by_spec.values()), CONSOLIDATED_MART, awkward_dir
    )


def test_saved_model_assigns_one_type_per_registered_vehicle(
    spark, awkward_dir, warehouse
):
    queries.classify_vehicle_type(spark, awkward_dir, warehouse.root.path)
    by_type_df = queries.fleet_by_vehicle_type(spark, awkward_dir, warehouse.root.path)
    totals_df = by_type_df.groupBy("mes_referencia").agg(
        F.sum("estimated_vehicles").alias("registered"),
        F.sum("official_vehicles").alias("official"),
    )
    expected_sql = f"""
    SELECT mes_referencia, coalesce(max(raw_vehicles), 0) AS registered, {total("quantidade")} AS official
    FROM ({SCOPE_SHARE}) FULL JOIN official_totals USING (mes_referencia) GROUP BY ALL
    """
    assert_matches_sql(totals_df, expected_sql, awkward_dir)
    assert len(list_model_versions(warehouse, "vehicle_type")) == 1


def test_unnamed_vehicles_get_null_type(spark, tmp_path):
    data_dir = awkward_tables.write(
        tmp_path,
        name_labels=[(1, "ARVO/LUMO", "AUTOMOVEL", None, None)],
        fleet_landed=[
            ("VZ", "PORTO", name, "2010", "2", "m")
            for name in ("ARVO/LUMO", None, " / ")
        ],
    )
    by_type_df = queries.fleet_by_vehicle_type(spark, data_dir)
    assert rows(by_type_df.select("tipo_veiculo", "estimated_vehicles")) == [
        (None, 4),
        ("AUTOMOVEL", 2),
    ]


def test_recovers_misspelt_cars_once_and_excludes_other_vehicles(spark, tmp_path):
    vehicle_counts = {
        "ARVO/LUMORA GZ": 50,
        "ARVO/LUMRA": 4,
        "ARVOO/LUMORA": 3,
        "MOTO/CG 125": 20,
        None: 9,
    }
    vehicle_counts |= {"ARVO/HEVENA 30.130 6X2": 70}
    data_dir = awkward_tables.write(
        tmp_path,
        brand_aliases=[("ARVO", "ARVO")],
        catalog_versions=[
            ("1", "Arvo", "1", "Lumora 1.0"),
            ("1", "Arvo", "2", "130 1.0"),
        ],
        name_labels=[
            (1, "ARVO/LUMORA", "AUTOMOVEL", "1", "1"),
            (2, "ARV/LUMORAS", "AUTOMOVEL", "1", "1"),
            (3, "ARVO/HEVENA 24.250 6X2", "CAMINHAO", None, None),
        ],
        fleet_landed=[
            ("VZ", "PORTO", name, year, str(count), "m")
            for name, count in vehicle_counts.items()
            for year in ("2010", "0")
        ],
    )
    assert rows(queries.fleet_with_recovered_cars(spark, data_dir)) == [
        ("m", "ARVO", "LUMORA", 2010, 50, 7)
    ]


def test_segmentation_converges_to_five_compact_clusters(spark, medium_dir, warehouse):
    pdf = queries.segment_municipalities(
        spark, medium_dir, warehouse.root.path
    ).toPandas()
    points = pdf[list(segments.SHARE_CONDITIONS)].to_numpy()
    centroid_rows = rows(warehouse.read("segment_centres"))
    assert [row[:2] for row in centroid_rows] == [
        (segment, (pdf.segment == segment).sum()) for segment in range(5)
    ]
    centroids = np.array([row[2:] for row in centroid_rows])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert ((points - centroids[pdf.segment]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


@pytest.mark.parametrize("places, kinds", [(0, 1), (1, 1), (9, 3)])
def test_small_input_gets_one_segment_per_distinct_feature_vector(spark, places, kinds):
    share_exprs = [f"{kinds} - 1 - id % {kinds}", "0", f"id % {kinds}", "0"]
    features_df = (
        spark.range(places)
        .selectExpr("id", *[f"({x}) / 2" for x in share_exprs])
        .toDF("id", *segments.SHARE_CONDITIONS)
    )
    assert rows(segments.segment_places(features_df).select("id", "segment")) == [
        (n, n % kinds) for n in range(places)
    ]
