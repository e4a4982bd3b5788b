"""Match registered names to catalog models where the alias and key rules fail.

Candidates are generated from name fragments that match a catalog key exactly, within one edit, or by prefix or suffix.
A logistic regression then scores each candidate on model and brand similarity. It is trained on labelled
names, which also provide the brand distribution of each spelling and the frequency of each model.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_union,
    bool_or,
    col,
    collect_set,
    desc,
    explode,
    expr,
    length,
    lit,
    log1p,
    zeroifnull,
)

from carparc.functions.text import normalize, words
from carparc.learning.labels import label_names_by_vote
from carparc.learning.training import load_model, list_model_versions, save_model
from carparc.models.aliases import clean_aliases
from carparc.models.catalog import VERSION_KEY
from carparc.models.fleet import is_countable
from carparc.models.layers import Layers
from carparc.models.marts import sum_vehicles_by
from carparc.models.names import match_count, split_names
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize
from carparc.operators.similarity import edit_distance_join
from carparc.schemas import MODEL, MODEL_YEAR, MONTH
from carparc.sources.warehouse import Warehouse

# Minimum length for fuzzy matching: shorter fragments produce too many chance edit-distance and substring matches.
MIN_INEXACT_LENGTH = 3

_FEATURES = (
    "is_exact",
    "is_typo",
    "is_glued",
    "is_rule_key",
    "is_rule_match",
    "key_length",
    "brand_likeness",
    "spelling_share",
    "model_frequency",
)
_MODEL_NAME = "name_matcher"
_TRAINING_STATS_TABLE = "name_matcher_sightings"


def _catalog_models(layers: Layers) -> DataFrame:
    return layers.staged_catalog.filter("marca IS NOT NULL AND modelo_base <> ''")


def build_matcher_examples(layers: Layers, labels: DataFrame) -> DataFrame:
    """Label each name with a catalog model by majority vote and assign its ``split``."""
    versions = _catalog_models(layers).select(*VERSION_KEY, *MODEL).distinct()
    votes = labels.join(versions, list(VERSION_KEY)).select("marca_modelo", *MODEL)
    return label_names_by_vote(
        layers.fleet, labels, votes.toDF("marca_modelo", "label_marca", "label_base")
    )


def _match_fragments_to_keys(fragments: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all matching ``piece`` and ``key`` pairs. ``how`` is exact, typo or glued (a prefix or suffix match)."""
    fragments = materialize(fragments.select("piece").distinct(), "pieces")
    exact_matches = fragments.selectExpr("piece", "piece AS key", "'exact' AS how")
    long_fragments = fragments.filter(length("piece") >= MIN_INEXACT_LENGTH)
    typo_matches = edit_distance_join(long_fragments, keys, "piece", "key", 1).filter(
        "distance = 1"
    )
    affix_matches = (
        long_fragments.selectExpr(
            "piece", f"explode(sequence({MIN_INEXACT_LENGTH}, length(piece))) AS size"
        )
        .selectExpr(
            "piece",
            "explode(array(left(piece, size), right(piece, size))) AS key",
            "'glued' AS how",
        )
        .filter("key <> piece")
    )
    return (
        exact_matches.union(typo_matches.selectExpr("piece", "key", "'typo'"))
        .union(affix_matches)
        .join(keys, "key")
    )


def _brand_spellings(layers: Layers) -> DataFrame:
    """Collect the spellings of each catalog brand: its full name, each word in it, and their aliases."""
    brands = _catalog_models(layers).select("marca").distinct()
    canonical_names = brands.withColumn(
        "marca_padrao", explode(array_append(words(col("marca")), col("marca")))
    )
    by_brand = canonical_names.join(
        clean_aliases(layers.aliases), "marca_padrao", "left"
    ).groupBy("marca")
    return by_brand.agg(
        array_union(collect_set("marca_padrao"), collect_set("marca_bruta")).alias(
            "spellings"
        )
    )


def find_candidates(names: DataFrame, layers: Layers) -> DataFrame:
    """Generate candidate catalog models for distinct names, with text-matching features for each pair."""
    resolved = layers.match(names.select("marca_modelo")).withColumnRenamed(
        "modelo_base", "rule_key"
    )
    resolved = materialize(
        resolved.withColumn("words", words(normalize(col("marca_modelo")))), "names"
    )
    # Keys are compared without spaces, so concatenated word bigrams also count as fragments.
    bigrams_sql = "transform(words, (word, i) -> word || get(words, i + 1))"
    fragments_sql = f"array_compact(array_distinct(concat(words, {bigrams_sql}, array(replace(rule_key, ' ')))))"
    fragments = resolved.select(
        "marca_modelo", "rule_key", expr(f"explode({fragments_sql})").alias("piece")
    )

    keys = (
        _catalog_models(layers)
        .selectExpr(*MODEL, "replace(modelo_base, ' ') AS key")
        .distinct()
    )
    match_flags = (
        fragments.join(
            materialize(
                _match_fragments_to_keys(fragments, materialize(keys, "keys")),
                "spelt-keys",
            ),
            "piece",
        )
        .groupBy("marca_modelo", *MODEL)
        .agg(
            *[
                bool_or(col("how") == match_type).alias(f"is_{match_type}")
                for match_type in ("exact", "typo", "glued")
            ],
            expr("bool_or(piece <=> replace(rule_key, ' '))").alias("is_rule_key"),
        )
    )
    similarity_sql = "1 - levenshtein(spelling, marca_bruta) / greatest(length(spelling), length(marca_bruta), 1)"
    candidates = (
        match_flags.join(resolved, "marca_modelo")
        .join(_brand_spellings(layers), "marca")
        .selectExpr(
            *match_flags.columns,
            "marca_bruta",
            "(modelo_base = rule_key AND array_contains(catalog_brands, marca)) <=> true AS is_rule_match",
            "ln(length(modelo_base)) AS key_length",
            f"array_max(transform(spellings, spelling -> {similarity_sql})) AS brand_likeness",
        )
    )
    return materialize(candidates, "candidates")


def _with_training_stats(candidates: DataFrame, training_stats: DataFrame) -> DataFrame:
    """Add brand and model frequency features from the training set to each candidate.

    Counts are leave-one-out for training names, which have ``own_marca`` and ``own_base`` set. Otherwise
    target leakage would make the model rely on these counts far more than is justified for unseen names.
    """

    def count_names_by(alias: str, *keys: str) -> DataFrame:
        return training_stats.groupBy(*keys).agg(F.sum("names").alias(alias))

    with_counts = (
        candidates.join(
            count_names_by("with_spelling", "marca_bruta"), "marca_bruta", "left"
        )
        .join(
            count_names_by("with_brand", "marca_bruta", "marca"),
            ["marca_bruta", "marca"],
            "left",
        )
        .join(count_names_by("with_model", *MODEL), list(MODEL), "left")
    )
    spelling_count = expr("zeroifnull(with_spelling) - int(own_marca IS NOT NULL)")
    brand_count = expr("zeroifnull(with_brand) - int(own_marca <=> marca)")
    model_count = expr(
        "zeroifnull(with_model) - int(own_marca <=> marca AND own_base <=> modelo_base)"
    )
    spelling_share = brand_count / (spelling_count + 1)
    return with_counts.withColumns(
        {"spelling_share": spelling_share, "model_frequency": log1p(model_count)}
    )


@dataclass(frozen=True, eq=False)
class NameMatcher:
    """A trained matcher: the regression model and training name counts by brand spelling and catalog model."""

    scorer: PipelineModel | None
    sightings: DataFrame

    @classmethod
    def train(
        cls, examples: DataFrame, candidates: DataFrame, layers: Layers
    ) -> "NameMatcher":
        """Fit a matcher on the train split of ``build_matcher_examples``, using candidates from ``find_candidates``."""
        train_df = examples.filter("split = 'train'").selectExpr(
            "marca_modelo", "label_marca AS own_marca", "label_base AS own_base"
        )
        training_stats = (
            split_names(train_df, layers.rules)
            .groupBy("marca_bruta", "own_marca", "own_base")
            .count()
        )
        training_stats = materialize(
            training_stats.toDF("marca_bruta", *MODEL, "names"), "sightings"
        )
        is_match = expr("double(own_marca = marca AND own_base = modelo_base)").alias(
            "label"
        )
        pairs = _with_training_stats(
            candidates.join(train_df, "marca_modelo"), training_stats
        ).select(*_FEATURES, is_match)
        pairs = materialize(pairs, "matcher-examples")
        if pairs.isEmpty():
            return cls(None, training_stats)
        regression = GeneralizedLinearRegression(
            family="binomial", predictionCol="chance", regParam=1e-3, maxIter=10
        )
        assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
        return cls(Pipeline(stages=[assembler, regression]).fit(pairs), training_stats)

    def predict(
        self, names: DataFrame, candidates: DataFrame, min_probability: float = 0.25
    ) -> DataFrame:
        """Add ``predicted_marca`` and ``predicted_base`` from the top candidate, if it reaches ``min_probability``."""
        null_string = lit(None).cast("string")
        if self.scorer is None:
            return names.withColumns(
                {"predicted_marca": null_string, "predicted_base": null_string}
            )
        unlabelled = candidates.withColumns(
            {"own_marca": null_string, "own_base": null_string}
        )
        features_df = _with_training_stats(unlabelled, self.sightings)
        above_threshold = self.scorer.transform(features_df).filter(
            col("chance") >= min_probability
        )
        best = first_per_group(
            above_threshold, ["marca_modelo"], [desc("chance"), *MODEL]
        ).select("marca_modelo", *MODEL)
        return names.join(
            best.toDF("marca_modelo", "predicted_marca", "predicted_base"),
            "marca_modelo",
            "left",
        )

    def save(self, warehouse: Warehouse) -> None:
        """Save the matcher for reuse in later months."""
        if self.scorer is not None:
            warehouse.replace(_TRAINING_STATS_TABLE, self.sightings)
            save_model(warehouse, _MODEL_NAME, self.scorer)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "NameMatcher":
        """Load the latest saved matcher."""
        return cls(
            load_model(warehouse, _MODEL_NAME), warehouse.read(_TRAINING_STATS_TABLE)
        )

    @classmethod
    def load_or_train(
        cls,
        warehouse: Warehouse,
        examples: DataFrame,
        candidates: DataFrame,
        layers: Layers,
    ) -> "NameMatcher":
        """Load the latest saved matcher, or train and save one if none exists."""
        if list_model_versions(warehouse, _MODEL_NAME):
            return cls.load(warehouse)
        matcher = cls.train(examples, candidates, layers)
        matcher.save(warehouse)
        return matcher


def matcher_accuracy(predictions: DataFrame, layers: Layers) -> DataFrame:
    """Compute the accuracy of the matcher and of the rule-based baseline on held-out names."""
    rule_correct_sql = (
        "modelo_base = label_base AND array_contains(catalog_brands, label_marca)"
    )
    return layers.match(predictions.filter("split = 'test'")).selectExpr(
        "count(*) AS tested",
        "avg(int(predicted_marca <=> label_marca AND predicted_base <=> label_base)) AS matcher_accuracy",
        f"avg(int(({rule_correct_sql}) <=> true)) AS rule_accuracy",
    )


def with_recovered_cars(predictions: DataFrame, layers: Layers) -> DataFrame:
    """Return the marts' ``rule_vehicles`` and the ``recovered_vehicles`` by month, model and build year.

    Recovered vehicles have names that the rules leave unmatched but that have a match in
    ``predictions``. They are pre-aggregated by name before the join.
    """
    unmatched = layers.matched_fleet.filter(is_countable() & (match_count() == 0))
    matches = predictions.selectExpr(
        "marca_modelo", "predicted_marca AS marca", "predicted_base AS modelo_base"
    ).dropna()
    recovered = sum_vehicles_by(
        unmatched, MONTH, "marca_modelo", "ano", name="recovered"
    ).join(matches, "marca_modelo")
    return (
        sum_vehicles_by(layers.cars, MONTH, *MODEL_YEAR, name="rule")
        .unionByName(recovered, allowMissingColumns=True)
        .groupBy(MONTH, *MODEL_YEAR)
        .agg(
            *[
                zeroifnull(F.sum(source)).alias(f"{source}_vehicles")
                for source in ("rule", "recovered")
            ]
        )
    )
