"""Impute power and fuel type for catalog versions whose names omit them.

Both models are trained on versions whose names include the value. It is first removed from each name
to prevent target leakage, so the test error reflects performance on versions where it is missing.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    median,
    regexp_replace,
    translate,
    upper,
    zeroifnull,
)

from carparc.functions.names import model_key
from carparc.functions.text import fold_accents, words
from carparc.functions.versions import extract_engine_size
from carparc.learning.training import (
    classify,
    assign_split,
    build_term_stages,
    train_classifier,
)
from carparc.models.catalog import model_specs
from carparc.operators.scratch import materialize
from carparc.rules import STANDARD, Rules
from carparc.schemas import MODEL

_POWER_PATTERN = r"(?i)[0-9]+(?:[.,][0-9]+)?\s*cv"


def _distinct_versions(
    staged_catalog_df: DataFrame, target_col: str, is_labelled: Column
) -> DataFrame:
    """Deduplicate versions with a non-null name and hold out a fifth of the labelled ones by model code."""
    versions_df = staged_catalog_df.filter("modelo_nome IS NOT NULL").select(
        "marca", "modelo_codigo", "modelo_nome", target_col
    )
    return versions_df.distinct().withColumn(
        "split", assign_split(is_labelled, col("modelo_codigo").rlike(r"[05]\z"))
    )


def _version_terms(name: Column) -> Column:
    """Build feature terms for the brand, the model, the model with its engine size, and each word of the name."""
    name = translate(name, ",", ".")
    brand_term = concat_ws(" ", lit("brand"), "marca")
    model_term = concat_ws(" / ", brand_term, model_key(name))
    model_engine_term = concat_ws(
        " / ", model_term, coalesce(extract_engine_size(name), lit("?"))
    )
    return concat(
        array(brand_term, model_term, model_engine_term),
        words(upper(fold_accents(name))),
    )


def build_fuel_examples(staged_catalog_df: DataFrame) -> DataFrame:
    """Return the distinct versions with their staged fuel type and ``split``."""
    return _distinct_versions(
        staged_catalog_df, "combustivel", isnotnull("combustivel")
    )


def _fuel_terms(rules: Rules) -> Column:
    fuel_pattern = "|".join(pattern for _, pattern in rules.fuel_patterns)
    return _version_terms(
        regexp_replace("modelo_nome", f"(?i)(?<![^ ])[^ ]*(?:{fuel_pattern})[^ ]*", "")
    )


def train_fuel_model(
    examples_df: DataFrame, rules: Rules = STANDARD
) -> PipelineModel | None:
    """Train a fuel classifier on the train split of ``build_fuel_examples``."""
    train_df = examples_df.filter("split = 'train'").select(
        "combustivel", _fuel_terms(rules).alias("terms")
    )
    return train_classifier(
        materialize(train_df, "fuel-examples"), "combustivel", penalty=1e-4
    )


def predict_fuel(
    model: PipelineModel | None, versions_df: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add ``predicted_fuel`` to rows with ``marca`` and ``modelo_nome``."""
    return classify(model, versions_df, _fuel_terms(rules), "predicted_fuel")


def build_power_examples(
    staged_catalog_df: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Return the distinct versions with their staged power and ``split``. Out-of-range power counts as unlabelled."""
    is_in_range = col("potencia_cv").between(rules.min_power_cv, rules.max_power_cv)
    return _distinct_versions(staged_catalog_df, "potencia_cv", is_in_range)


def _with_power_features(versions_df: DataFrame) -> DataFrame:
    name = regexp_replace("modelo_nome", _POWER_PATTERN, "")
    litres = extract_engine_size(translate(name, ",", ".")).cast("double")
    return versions_df.withColumns(
        {
            "terms": _version_terms(name),
            "log_litres": zeroifnull(log(litres)),
            "has_litres": litres.isNotNull(),
        }
    )


def train_power_model(examples_df: DataFrame) -> PipelineModel | None:
    """Train a power regression model on the train split of ``build_power_examples``.

    The target is log-transformed because displacement, turbocharging and car model affect power multiplicatively.
    """
    train_df = _with_power_features(examples_df.filter("split = 'train'")).withColumn(
        "log_power", log("potencia_cv")
    )
    train_df = materialize(train_df, "power-examples")
    if train_df.isEmpty():
        return None
    assembler = VectorAssembler(
        inputCols=["features", "log_litres", "has_litres"], outputCol="inputs"
    )
    regression = LinearRegression(
        featuresCol="inputs",
        labelCol="log_power",
        regParam=1e-4,
        standardization=False,
        solver="l-bfgs",
        maxIter=60,
    )
    return Pipeline(stages=[*build_term_stages(), assembler, regression]).fit(train_df)


def predict_power(
    model: PipelineModel | None, versions_df: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Add ``predicted_cv`` to rows with ``marca`` and ``modelo_nome``.

    Predictions are clamped to the valid power range, and are null if ``model`` is None.
    """
    if model is None:
        return versions_df.withColumn("predicted_cv", lit(None).cast("double"))
    clamped_power = least(
        greatest(exp("prediction"), lit(rules.min_power_cv)), lit(rules.max_power_cv)
    )
    return model.transform(_with_power_features(versions_df)).select(
        *versions_df.columns, clamped_power.alias("predicted_cv")
    )


def evaluate_power_predictions(predictions_df: DataFrame) -> DataFrame:
    """Compute the test-set mean absolute error of the model and of a baseline that predicts the training median."""
    train_median = (
        predictions_df.filter("split = 'train'").agg(median("potencia_cv")).first()[0]
    )
    actual_power = col("potencia_cv")
    return predictions_df.filter("split = 'test'").agg(
        count("*").alias("tested"),
        avg(F.abs(actual_power - col("predicted_cv"))).alias("model_error_cv"),
        avg(F.abs(actual_power - lit(train_median))).alias("median_error_cv"),
    )


def impute_missing_specs(
    consolidated_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Fill missing fuel types and power in the consolidated mart with per-model predictions.

    Existing values are preserved; ``fuel_imputed`` and ``power_imputed`` flag the imputed ones.
    ``predictions_df`` is the staged catalog after ``predict_fuel`` and ``predict_power``.
    """
    predicted_catalog_df = predictions_df.withColumns(
        {"combustivel": col("predicted_fuel"), "potencia_cv": F.round("predicted_cv")}
    )
    predicted_specs_df = model_specs(predicted_catalog_df).selectExpr(
        *MODEL, "combustiveis AS fuels", "potencia_cv_mediana AS power"
    )
    imputed_cols = {
        "combustiveis": coalesce("combustiveis", "fuels"),
        "potencia_cv_mediana": coalesce("potencia_cv_mediana", "power"),
    }
    flag_cols = {
        "fuel_imputed": isnull("combustiveis") & isnotnull("fuels"),
        "power_imputed": isnull("potencia_cv_mediana") & isnotnull("power"),
    }
    flagged_df = consolidated_df.join(
        predicted_specs_df, list(MODEL), "left"
    ).withColumns(flag_cols)
    return flagged_df.withColumns(imputed_cols).select(
        *consolidated_df.columns, *flag_cols
    )
