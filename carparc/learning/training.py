"""Shared training utilities: train/test splits, text classification and model persistence."""

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizer,
    IndexToString,
    SQLTransformer,
    StringIndexer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, equal_null, lit, unwrap_udt, when

from carparc.learning.sharded_regression import fit_sharded_regression
from carparc.operators.scratch import new_scratch_path
from carparc.sources.files import Folder
from carparc.sources.warehouse import Warehouse

# Number of buckets for feature hashing, which bounds the model size while still giving every term a weight.
TERM_BUCKETS = 1 << 20

# Weights up to this size may pass through the driver on every iteration. Larger models are sharded across executors.
DRIVER_MODEL_LIMIT_SETTING = "spark.carparc.driverModelLimitBytes"
DEFAULT_DRIVER_MODEL_LIMIT = 2 * 1024 * 1024

_STEPS = 40


def assign_split(is_labelled: Column, is_held_out: Column) -> Column:
    """Assign each row to the ``train``, ``test`` or ``unlabelled`` split."""
    return when(is_labelled, when(is_held_out, "test").otherwise("train")).otherwise(
        "unlabelled"
    )


def build_term_stages() -> list[SQLTransformer | CountVectorizer]:
    """Build stages that encode the ``terms`` array as a ``features`` vector with one dimension per used hash bucket."""
    buckets_sql = (
        f"transform(terms, term -> string(pmod(xxhash64(term), {TERM_BUCKETS})))"
    )
    return [
        SQLTransformer(statement=f"SELECT *, {buckets_sql} AS buckets FROM __THIS__"),
        CountVectorizer(
            inputCol="buckets",
            outputCol="features",
            vocabSize=TERM_BUCKETS,
            binary=True,
        ),
    ]


def train_classifier(
    examples: DataFrame, label_col: str, penalty: float
) -> PipelineModel | None:
    """Fit a multinomial logistic regression that predicts a string label from the ``terms`` array.

    Returns None if there are no examples.
    """
    if examples.isEmpty():
        return None
    label_indexer = StringIndexer(inputCol=label_col, outputCol="class").fit(examples)
    indexed = label_indexer.transform(examples)
    featurizer = Pipeline(stages=build_term_stages()).fit(indexed)
    regression = _fit_regression(
        featurizer.transform(indexed), len(label_indexer.labels), penalty
    )
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=label_indexer.labels
    )
    model = PipelineModel([*featurizer.stages, regression, decoder])
    if len(label_indexer.labels) > 2:
        return model
    # A binary model's training summary references its session, which Spark 4.1 cannot serialise for tasks
    # once that session has observed any metrics. Saving and reloading the model drops the summary.
    path = new_scratch_path(examples.sparkSession, "classifier")
    model.save(path)
    return PipelineModel.load(path)


def _fit_regression(
    examples: DataFrame, num_classes: int, penalty: float
) -> LogisticRegressionModel:
    limit_bytes = int(
        examples.sparkSession.conf.get(
            DRIVER_MODEL_LIMIT_SETTING, str(DEFAULT_DRIVER_MODEL_LIMIT)
        )
    )
    (num_features,) = examples.select(unwrap_udt("features")["size"]).first()
    if num_classes > 1 and 8 * num_features * num_classes > limit_bytes:
        return fit_sharded_regression(examples, num_features, penalty, _STEPS)
    regression = LogisticRegression(
        labelCol="class",
        family="multinomial",
        regParam=penalty,
        standardization=False,
        maxIter=_STEPS,
    )
    return regression.fit(examples)


def classify(
    model: PipelineModel | None, rows: DataFrame, terms: Column, output: str
) -> DataFrame:
    """Add the class that a ``train_classifier`` model predicts from ``terms``, or null if ``model`` is None."""
    if model is None:
        return rows.withColumn(output, lit(None).cast("string"))
    return model.transform(rows.withColumn("terms", terms)).select(
        *rows.columns, col("predicted").alias(output)
    )


def accuracy_by_class(
    predictions: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the held-out row count and accuracy for each true class."""
    is_correct = equal_null(label_col, prediction_col).cast("int")
    held_out = predictions.filter("split = 'test'")
    return held_out.groupBy(label_col).agg(
        count("*").alias("tested"), avg(is_correct).alias("accuracy")
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel | None) -> None:
    """Save a model as a new version under ``name``, retaining earlier versions."""
    if model is not None:
        _model_folder(warehouse, name).publish_version(model.save)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    folder = _model_folder(warehouse, name)
    versions = list_model_versions(warehouse, name)
    if not versions:
        raise FileNotFoundError(f"no trained model in {folder.path}")
    return PipelineModel.load(f"{folder.path}/{versions[-1]}")


def load_or_train(
    warehouse: Warehouse, name: str, train_fn: Callable[[], PipelineModel | None]
) -> PipelineModel | None:
    """Load the latest version of the named model, or train and save one if none exists."""
    if list_model_versions(warehouse, name):
        return load_model(warehouse, name)
    model = train_fn()
    save_model(warehouse, name, model)
    return model


def list_model_versions(warehouse: Warehouse, name: str) -> list[str]:
    """List the saved versions of a model, oldest first."""
    return _model_folder(warehouse, name).versions()


def _model_folder(warehouse: Warehouse, name: str) -> Folder:
    return warehouse.root / f"trained_models/{name}"
