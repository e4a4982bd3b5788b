"""Break down model keys into variants, generations and trims.

A key is split by three attributes:

- ``variant``: the actual model. The key NEW covers both NEW 418 and NEW 206, and CRV both CR-V and HR-V.
  A rare spelling such as NEW 4188 is treated as a typo and mapped to NEW 418.
- ``generation``: a range of build years, separated from the next by a production gap. Generations without a
  gap cannot be detected from the registry; ``learning.generations`` learns those from vehicle checks.
- ``trim_name``: the trim level. Catalog names put it right after the model, so a token that usually
  appears there is treated as a trim at any position in a registered name.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    equal_null,
    get,
    greatest,
    lag,
    levenshtein,
    lit,
    percentile,
    posexplode,
    row_number,
    struct,
    when,
)

from carparc.functions.names import repair_compounds
from carparc.functions.text import normalize, words
from carparc.models.layers import Layers
from carparc.models.marts import sum_vehicles_by
from carparc.operators.lookups import with_columns_once
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize
from carparc.rules import CORRECTED_NAME_REPAIRS, STANDARD, Rules
from carparc.schemas import MODEL, MONTH

VARIANT = (*MODEL, "variant")


def _with_variant(df: DataFrame, normalized_name: Column, rules: Rules) -> DataFrame:
    """Add ``variant`` (all tokens that contribute to the model key) and ``details`` (the remaining tokens)."""
    repaired_name = repair_compounds(
        normalized_name, replace(rules, name_repairs=CORRECTED_NAME_REPAIRS)
    )
    # The standard repairs also merge tokens that only contain a compound as a substring, such as SCR VUNDO.
    is_merged = ~repair_compounds(
        array_join(F.slice("_words", 1, 2), " "), rules
    ).contains(" ")
    key_token_count = when(
        get("_words", 0).isin(*rules.two_word_prefixes) | is_merged, 2
    ).otherwise(1)
    return with_columns_once(df, _words=words(repaired_name)).select(
        *df.columns,
        array_join(F.slice("_words", 1, key_token_count), " ").alias("variant"),
        F.slice("_words", key_token_count + 1, array_size("_words")).alias("details"),
    )


def resolve_canonical_variants(
    fleet_variants: DataFrame,
    catalog_variants: DataFrame,
    min_share: float = 0.05,
    max_edits: int = 2,
) -> DataFrame:
    """Map each registered variant, given with its ``vehicles`` count, to a canonical ``real_variant``.

    A variant is canonical if it is in the catalog or has at least ``min_share`` of its key's vehicles, so each
    key has only a few. Any other maps to the nearest one that is within ``max_edits`` or is its prefix, if any.
    """
    totals = fleet_variants.groupBy(*MODEL).agg(F.sum("vehicles").alias("total"))
    frequent = fleet_variants.join(totals, list(MODEL)).filter(
        col("vehicles") >= min_share * col("total")
    )
    canonical = (
        frequent.select(*VARIANT)
        .union(catalog_variants.select(*VARIANT))
        .distinct()
        .toDF(*MODEL, "candidate")
    )
    variant = col("variant")
    distance = levenshtein("variant", "candidate")
    is_match = (distance <= max_edits) | variant.startswith(col("candidate"))
    nearest = F.min(when(is_match, struct(distance, "candidate"))).getField("candidate")
    candidates = fleet_variants.join(canonical, list(MODEL), "left")
    return candidates.groupBy(*VARIANT).agg(
        coalesce(nearest, variant).alias("real_variant")
    )


def extract_catalog_trims(versions: DataFrame) -> DataFrame:
    """Extract each variant's catalog trims: tokens that start with a letter and usually come first in ``details``."""
    details = versions.select(
        *VARIANT, posexplode("details").alias("place", "trim_name")
    )
    trim_tokens = (
        details.filter(col("trim_name").rlike("^[A-Z]"))
        .groupBy("trim_name")
        .agg(avg((col("place") == 0).cast("int")).alias("leads"))
        .filter("leads >= 0.5")
    )
    return (
        details.filter("place = 0")
        .join(trim_tokens, "trim_name", "left_semi")
        .drop("place")
        .distinct()
    )


def match_trims(names: DataFrame, catalog_trims: DataFrame) -> DataFrame:
    """Return the trim of each name that has one, preferring trims that the catalog lists for the same variant."""
    trim_tokens = (
        names.select(
            *VARIANT, "modelo_norm", posexplode("details").alias("place", "trim_name")
        )
        .join(catalog_trims.select("trim_name").distinct(), "trim_name")
        .join(
            catalog_trims.withColumn("in_catalog", lit(True)),
            [*VARIANT, "trim_name"],
            "left",
        )
    )
    return first_per_group(
        trim_tokens, ["marca", "modelo_norm"], [desc("in_catalog"), "place"]
    ).drop("place")


def assign_generations(
    yearly_counts: DataFrame,
    min_gap_years: int = 3,
    min_missing_spellings: int = 10,
    min_share: float = 0.05,
    min_vehicles: int = 30,
) -> DataFrame:
    """Assign each variant's build years to numbered generations, using yearly ``vehicles`` and ``spellings`` counts.

    A year counts as out of production if both counts are below ``min_share`` of their peaks, so that one
    bulk order cannot create false gaps around it. A gap of at least ``min_gap_years`` ends a production run.
    Rare models skip years by chance, so at the variant's usual density the gap must also be expected to
    contain at least ``min_missing_spellings`` spellings.

    Apart from the largest, a run is a generation only if it spans several years and has at least ``min_vehicles``
    and ``min_share`` of the variant's vehicles. Remaining years are assigned to the nearest generation.
    """
    variant_window = Window.partitionBy(*VARIANT)
    year_window = variant_window.orderBy("ano")
    year = col("ano")
    vehicles = col("vehicles")
    gap_years = col("step") - 1
    density = avg("spellings").over(variant_window) / percentile("step", 0.5).over(
        variant_window
    )
    peak_ratios = [
        col(measure) / F.max(measure).over(variant_window)
        for measure in ("vehicles", "spellings")
    ]
    production_runs = (
        yearly_counts.withColumn("of_best", greatest(*peak_ratios))
        .filter(col("of_best") >= min_share)
        .withColumn("step", year - lag(year).over(year_window))
        .withColumn(
            "resumes",
            (gap_years >= min_gap_years)
            & (gap_years * density >= min_missing_spellings),
        )
        .withColumn("stretch", count_if("resumes").over(year_window))
        .groupBy(*VARIANT, "stretch")
        .agg(
            F.min(year).alias("first_year"),
            F.max(year).alias("last_year"),
            F.sum(vehicles).alias("built"),
        )
    )
    run_vehicles = col("built")
    first_year = col("first_year")
    last_year = col("last_year")
    meets_thresholds = (
        (last_year > first_year)
        & (run_vehicles >= min_vehicles)
        & (run_vehicles >= min_share * F.sum(run_vehicles).over(variant_window))
    )
    generations = (
        production_runs.withColumn(
            "counts",
            meets_thresholds
            | (run_vehicles == F.max(run_vehicles).over(variant_window)),
        )
        .filter("counts")
        .withColumn("generation", row_number().over(variant_window.orderBy(first_year)))
    )
    distance = greatest(first_year - year, year - last_year)
    nearest = first_per_group(
        yearly_counts.join(generations, list(VARIANT)),
        [*VARIANT, "ano"],
        [distance, "generation"],
    )
    return nearest.select(*VARIANT, "ano", "generation", first_year, last_year)


def enrich_cars(
    cars: DataFrame, staged_catalog: DataFrame, rules: Rules = STANDARD
) -> DataFrame:
    """Sum vehicles by month, normalised name and build year, and add their variant, generation and trim.

    Names without a trim token get a null trim. Generations are computed over all months together, so their
    numbering is consistent across months.
    """
    counts = materialize(
        sum_vehicles_by(cars, MONTH, *MODEL, "modelo_norm", "ano", name="qtd_veiculos"),
        "name-years",
    )
    versions = materialize(
        _with_variant(staged_catalog, normalize(col("modelo_nome")), rules), "versions"
    )
    vehicles_by_name = sum_vehicles_by(
        counts, *MODEL, "modelo_norm", name="qtd_veiculos"
    )
    raw_variants = materialize(
        _with_variant(vehicles_by_name, col("modelo_norm"), rules), "spellings"
    )
    names = raw_variants.join(
        resolve_canonical_variants(sum_vehicles_by(raw_variants, *VARIANT), versions),
        list(VARIANT),
    )
    names = materialize(
        names.selectExpr(*MODEL, "modelo_norm", "real_variant AS variant", "details"),
        "names",
    )

    counts = counts.join(names.drop("details"), [*MODEL, "modelo_norm"])
    yearly_counts = counts.groupBy(*VARIANT, "ano").agg(
        F.sum("qtd_veiculos").alias("vehicles"),
        count_distinct("modelo_norm").alias("spellings"),
    )
    return (
        counts.join(assign_generations(yearly_counts), [*VARIANT, "ano"])
        .join(
            match_trims(names, extract_catalog_trims(versions)),
            [*VARIANT, "modelo_norm"],
            "left",
        )
        .fillna({"in_catalog": False})
    )


def summarize_model_breakdown(enriched_cars: DataFrame) -> DataFrame:
    """Sum ``enrich_cars`` output by month, variant, generation and trim, with each group's ``share`` of its key."""
    breakdown = sum_vehicles_by(
        enriched_cars,
        MONTH,
        *VARIANT,
        "generation",
        "first_year",
        "last_year",
        "trim_name",
        "in_catalog",
    )
    return breakdown.withColumn(
        "share",
        col("vehicles") / F.sum("vehicles").over(Window.partitionBy(MONTH, *MODEL)),
    )


def join_vehicle_checks(
    enriched_cars: DataFrame, checks: DataFrame, layers: Layers
) -> DataFrame:
    """Inner join vehicle checks to the attributes inferred by ``enrich_cars``, on name and build year."""
    column_mapping = {
        name: f"checked_{name}" for name in ("variant", "generation", "trim")
    }
    cars = replace(
        layers,
        fleet=checks.withColumnsRenamed(column_mapping).withColumn(
            "qtd_veiculos", lit("1")
        ),
    ).cars
    join_keys = [*MODEL, "modelo_norm", "ano"]
    inferred_attributes = enriched_cars.select(
        *join_keys, "variant", "generation", "trim_name"
    ).distinct()
    return (
        cars.select("check_id", *join_keys, *column_mapping.values())
        .distinct()
        .join(inferred_attributes, join_keys)
    )


def compute_check_agreement(joined_checks: DataFrame) -> DataFrame:
    """Compute the ``tested`` row count and ``accuracy`` per ``attribute`` from ``join_vehicle_checks`` output."""

    def text_matches(inferred_column: str, checked_column: str) -> Column:
        return equal_null(
            *[
                F.replace(normalize(col(name)), lit(" "))
                for name in (inferred_column, checked_column)
            ]
        )

    agreements = joined_checks.select(
        text_matches("variant", "checked_variant").alias("variant"),
        (col("generation") == col("checked_generation")).alias("generation"),
        text_matches("trim_name", "checked_trim").alias("trim"),
    )
    by_attribute = agreements.unpivot([], None, "attribute", "agrees").groupBy(
        "attribute"
    )
    return by_attribute.agg(
        count("agrees").alias("tested"),
        avg(col("agrees").cast("int")).alias("accuracy"),
    )
