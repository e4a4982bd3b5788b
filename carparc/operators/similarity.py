"""Text similarity joins. Candidates are generated by blocking on signatures to avoid comparing all pairs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    levenshtein,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
    zeroifnull,
)

from carparc.functions.text import trigrams
from carparc.operators.lookups import with_columns_once
from carparc.operators.partitioning import spread
from carparc.operators.scratch import materialize

# Signatures with more rows than this on the right side are salted across multiple tasks.
ROWS_PER_TILE = 1000


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays without duplicates, or 0 if both are empty."""
    intersection_size = array_size(array_intersect(left, right))
    return zeroifnull(
        try_divide(
            intersection_size, array_size(left) + array_size(right) - intersection_size
        )
    )


def join_on_signature(
    left: DataFrame, right: DataFrame, rows_per_tile: int = ROWS_PER_TILE
) -> DataFrame:
    """Return the distinct pairs of rows that share a ``signature``.

    Skewed signatures are salted: right rows are hashed into buckets (tiles) and left rows are
    replicated to every bucket, which distributes the work without losing any pairs.
    """
    required_tiles = ceil(count("*") / rows_per_tile).alias("tiles")
    skewed_signatures = materialize(
        right.groupBy("signature").agg(required_tiles).filter("tiles > 1"),
        "common-signatures",
    )
    tile_count = coalesce("tiles", lit(1))
    salted_right = right.join(skewed_signatures, "signature", "left").withColumn(
        "tile", pmod(xxhash64(*right.columns), tile_count)
    )
    replicated_left = left.join(skewed_signatures, "signature", "left").withColumn(
        "tile", explode(sequence(lit(0), tile_count - 1))
    )
    # Force a sort-merge join: Spark estimates the signatures at the size of their source text and would broadcast them.
    pairs = replicated_left.drop("tiles").join(
        salted_right.drop("tiles").hint("merge"), ["signature", "tile"]
    )
    return pairs.drop("signature", "tile").distinct()


def _generate_deletion_signatures(
    df: DataFrame, text_col: str, keys: Sequence[str], max_deletions: int
) -> DataFrame:
    """Generate one signature row for each way to delete up to ``max_deletions`` characters, from left to right."""
    variants = df.withColumns({"_variant": col(text_col), "_from": lit(1)})
    for _ in range(max_deletions):
        variants = variants.withColumn(
            "_from", expr("explode(sequence(_from, length(_variant) + 1))")
        )
        variants = variants.withColumn(
            "_variant", expr("left(_variant, _from - 1) || substr(_variant, _from + 1)")
        )
    return variants.select(*df.columns, xxhash64(*keys, "_variant").alias("signature"))


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    max_distance: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return all string pairs with equal ``keys`` and a Levenshtein ``distance`` of at most ``max_distance``.

    Uses symmetric deletion: matching strings share a variant with at most ``max_distance`` characters
    deleted from each, so joining on those variants finds every pair.
    """
    candidates = right.select(*keys, right_col).dropna().distinct()
    right_length = length(right_col)
    allowed_lengths = candidates.select(
        explode(
            sequence(right_length - max_distance, right_length + max_distance)
        ).alias("_length")
    )
    # Filter by length first to avoid generating variants for strings that cannot match.
    queries = left.select(*keys, left_col).dropna().distinct()
    queries = queries.join(
        allowed_lengths.distinct(), length(left_col) == col("_length"), "left_semi"
    )

    right_keys = [f"_right_{key}" for key in keys]
    pairs = join_on_signature(
        _generate_deletion_signatures(spread(queries), left_col, keys, max_distance),
        _generate_deletion_signatures(
            candidates.toDF(*right_keys, right_col), right_col, right_keys, max_distance
        ),
    )
    for key, right_key in zip(keys, right_keys):
        pairs = pairs.filter(col(key) == col(right_key))
    distance = levenshtein(left_col, right_col, max_distance)
    return pairs.select(*keys, left_col, right_col, distance.alias("distance")).filter(
        "distance >= 0"
    )


def build_single_edit_edges(
    df: DataFrame, text_col: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges (``a``, ``b``) between ``id`` values so that all distinct strings one edit apart are connected.

    Two strings are one edit apart exactly when they share a pattern with one wildcard substituted or
    inserted. Each pattern matches at most one string per letter of the alphabet, and these are linked
    to their minimum ``id`` rather than pairwise. Strings must not contain ``*``.
    """
    positions = df.select(
        "*", expr(f"explode(sequence(1, length({text_col}) + 1))").alias("_at")
    )
    substitution, insertion = (
        f"overlay({text_col} PLACING '*' FROM _at FOR {width})" for width in (1, 0)
    )
    patterns = positions.select(
        "id",
        *keys,
        expr(f"explode(array({substitution}, {insertion}))").alias("_pattern"),
    )
    min_id = F.min("id").over(Window.partitionBy(*keys, "_pattern"))
    return patterns.select(col("id").alias("a"), min_id.alias("b")).filter("a <> b")


def _build_trigram_sets(df: DataFrame, text_col: str, side: str) -> DataFrame:
    """Return each distinct string with its ``<side>_trigrams`` and a compact ``<side>_id`` to reduce shuffle size."""
    distinct_texts = spread(df.select(text_col).distinct())
    trigram_sets = distinct_texts.withColumns(
        {f"{side}_id": xxhash64(text_col), f"{side}_trigrams": trigrams(col(text_col))}
    )
    return materialize(trigram_sets, "trigrams")


def _compute_minhash_signatures(
    trigram_sets: DataFrame, side: str, num_bands: int, band_size: int
) -> DataFrame:
    """Return one signature per ID and LSH band by hashing the band's ``band_size`` MinHash values."""
    id_col = f"{side}_id"
    min_hashes = [
        F.min(xxhash64("piece", "band", lit(hash_index)))
        for hash_index in range(band_size)
    ]
    return (
        spread(trigram_sets, id_col)
        .select(id_col, explode(f"{side}_trigrams").alias("trigram"))
        .select(id_col, xxhash64("trigram").alias("piece"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy(id_col, "band")
        .agg(xxhash64(*min_hashes).alias("signature"))
        .drop("band")
    )


def trigram_similarity_join(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    min_similarity: float,
    band_size: int = 6,
    miss_rate: float = 0.01,
) -> DataFrame:
    """Return string pairs whose trigram sets have a Jaccard ``similarity`` of at least ``min_similarity``.

    Candidates come from MinHash LSH, with enough bands to limit the false negative rate at the threshold
    to ``miss_rate``. Each candidate is then scored exactly, so there are no false positives.
    """
    collision_probability = min_similarity**band_size
    num_bands = (
        1
        if collision_probability >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))
    )
    left_sets = _build_trigram_sets(left, left_col, "left")
    right_sets = _build_trigram_sets(right, right_col, "right")
    candidates = join_on_signature(
        _compute_minhash_signatures(left_sets, "left", num_bands, band_size),
        materialize(
            _compute_minhash_signatures(right_sets, "right", num_bands, band_size),
            "signatures",
        ),
    )
    pairs = spread(candidates).join(left_sets, "left_id").join(right_sets, "right_id")
    scored_pairs = with_columns_once(
        pairs, similarity=jaccard(col("left_trigrams"), col("right_trigrams"))
    )
    return scored_pairs.filter(col("similarity") >= min_similarity).select(
        left_col, right_col, "similarity"
    )
