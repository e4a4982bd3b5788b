"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame functions.

1. Each source gets a target size: its weighted share of the budget, capped at a maximum number of epochs.
2. The mix is a sequence of fixed-size word blocks (the seats). Each block is allocated to the source with
   the highest quotient ``target / (2 * allocated blocks + 1)``. Shards are contiguous ranges of that
   sequence, so each has integer quotas and follows the overall source distribution.
3. Each source's documents are shuffled by seed and split into blocks. Quotas consume those blocks in order,
   so no document is repeated until its whole source has been sampled once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    equal_null,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from carparc.llm.columns import unique_column_name
from carparc.llm.texts import WORD_PATTERN
from carparc.operators.lookups import broadcast_if_small, join_null_safe
from carparc.operators.ordering import with_running_totals
from carparc.operators.scratch import materialize, materialize_with_metrics

# The block size is reduced until sources average this many blocks, which keeps rounding error small.
_BLOCKS_PER_SOURCE = 1000


def assign_round_robin_weights(
    docs: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign ``weights`` round-robin to the distinct sources, sorted by code point with nulls last."""
    ranked_sources = with_running_totals(
        docs.select("source").distinct(), [], [asc_nulls_last("source")], number=lit(1)
    )
    weight_index = ((col("number") - 1) % len(weights)).cast("int")
    return ranked_sources.select(
        "source", get(lit(list(weights)), weight_index).alias("weight")
    )


def with_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` column to a DataFrame of ``source``, ``source_size`` and ``weight``.

    The budget, ``budget_share`` of the total size, is split by weight. Each target is capped at ``max_epochs``
    times its source's size, and any excess is redistributed. Sources reach their caps in order of cap / weight,
    so the final words per unit of weight is the maximum left for the rest over all prefixes of capped sources.
    """
    cap = col("source_size") * max_epochs
    weight = col("weight")
    sources, metrics = materialize_with_metrics(
        sources, "sources", size=F.sum("source_size")
    )
    running_totals = with_running_totals(
        sources.filter(weight > 0),
        [],
        [cap / weight, "source"],
        caps=cap,
        weights=weight,
    )
    remaining_budget = float(budget_share * (metrics["size"] or 0)) - (
        col("caps") - cap
    )
    words_per_weight = running_totals.agg(
        F.max(remaining_budget / (col("weights_total") - col("weights") + weight))
    ).first()[0]
    return sources.withColumn(
        "target", least(cap, weight * (words_per_weight or 0.0)).cast("double")
    )


def apportion(targets: DataFrame, total_seats: int, shards: int) -> DataFrame:
    """Compute each source's Sainte-Laguë ``quota`` per ``shard`` and its cumulative ``seats`` through that shard.

    ``targets`` has a ``target`` per ``source``; sources without a positive target are dropped. Ties are broken
    by source order. With n sources, one with share p gets between p(h - n/2) and p(h + n/2) of the first h
    seats, after rounding, so only about 3n quotients are ranked per shard regardless of the seat count.
    """
    targets = targets.select("source", "target").filter("target > 0")
    n_sources, total_target = targets.agg(count("*"), F.sum("target")).first()
    share = col("target") / (total_target or 1.0)
    candidates = (
        targets.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
        .withColumn("house", expr(f"(shard + 1) * {total_seats}L DIV {shards}"))
        .withColumn(
            "sure", greatest(floor(share * (col("house") - n_sources / 2)), lit(0))
        )
        .withColumn(
            "held",
            explode(sequence("sure", floor(share * (col("house") + n_sources / 2)))),
        )
    )
    shard_window = Window.partitionBy("shard")
    quotient = col("target") / (2 * col("held") + 1)
    rank = row_number().over(
        shard_window.orderBy(quotient.desc(), asc_nulls_last("source"))
    )
    remaining_seats = col("house") - F.sum(
        when(col("held") == col("sure"), col("sure"))
    ).over(shard_window)
    grouped = candidates.withColumn("won", rank <= remaining_seats).groupBy(
        "source", "shard"
    )
    cumulative_seats = grouped.agg((F.min("sure") + count_if("won")).alias("seats"))
    previous_seats = lag("seats", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    return cumulative_seats.withColumn("quota", col("seats") - previous_seats)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shards: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Build a per-document sampling plan from a ``weight`` per ``source``.

    Returns one row per input row, including ``doc_id``, ``source``, ``size`` in words, ``source_size``,
    ``target``, ``taken`` (words sampled) and ``takes`` (the ``epoch``, ``shard``, first ``block`` and ``words``
    of each occurrence). Only the document at the end of a source's last block is partially sampled.

    A null text has size 0 and is never sampled. A null source is treated as its own source. Sources without a
    positive weight are not sampled, and multiple weights for a source are summed. Duplicate rows and null ids
    get no special handling. The plan is deterministic for a given seed, regardless of partitioning. Other
    columns are ignored.
    """
    size = (
        zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long").alias("size")
    )
    # The row id is only a tie-breaker for otherwise identical rows, so that duplicates can be distributed too.
    row_id = monotonically_increasing_id().alias("row")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", size, _sampling_hash(seed).alias("draw"), row_id
        ),
        "sizes",
    )

    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    weighted_sources = join_null_safe(source_sizes, weights, ["source"], "left").fillna(
        {"weight": 0.0}
    )
    targets = with_capped_targets(weighted_sources, budget_share, max_epochs)
    budget, n_sources = targets.agg(zeroifnull(F.sum("target")), count("*")).first()
    block_size = max(
        1, min(block_words, round(budget) // (_BLOCKS_PER_SOURCE * max(n_sources, 1)))
    )

    quotas = apportion(targets, math.ceil(round(budget) / block_size), shards)
    shard_ends = quotas.groupBy("source").agg(
        sort_array(collect_list(col("seats") * block_size)).alias("shard_ends")
    )
    sources = broadcast_if_small(
        join_null_safe(targets, shard_ends, ["source"], "left")
    )

    doc_offsets = with_running_totals(
        doc_sizes, ["source"], ["draw", "doc_id", "size", "row"], end=col("size")
    )
    plan = join_null_safe(doc_offsets, sources, ["source"]).withColumn(
        "takes", _epoch_spans(max_epochs, block_size)
    )
    sampled_words = aggregate(
        "takes", lit(0).cast("long"), lambda acc, span: acc + span["words"]
    )
    return plan.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "takes",
        "draw",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, seed: int = 0, **options
) -> DataFrame:
    """Return the documents sampled by ``plan_mix``, one row per occurrence, with its ``epoch`` and ``shard``.

    Documents are never truncated: one that overruns its source's last block is included if at least half of
    it fits. Exact duplicates are included or excluded together. Existing ``epoch`` and ``shard`` columns are
    replaced; other columns pass through. Text is never shuffled: each source is sorted by a seeded hash, so
    the plan reduces to an upper hash bound per shard.
    """
    spans = plan_mix(docs, weights, seed=seed, **options).select(
        "source", "size", "draw", inline("takes")
    )
    upper_bounds = (
        spans.filter("2 * words >= size")
        .groupBy("source", "epoch", "shard")
        .agg(F.max("draw").alias("last"))
    )
    ranges = upper_bounds.withColumn(
        "after",
        lag("last").over(Window.partitionBy("source", "epoch").orderBy("shard")),
    )
    join_key = unique_column_name(docs, "mixed_source")
    ranges_col = unique_column_name(docs, "ranges")
    ranges_by_source = ranges.groupBy(col("source").alias(join_key)).agg(
        collect_list(
            struct("after", "last", struct("epoch", "shard").alias("place"))
        ).alias(ranges_col)
    )

    hash_col = unique_column_name(docs, "draw")
    hashed_docs = (
        docs.drop("epoch", "shard")
        .filter(col("text").rlike(WORD_PATTERN))
        .withColumn(hash_col, _sampling_hash(seed))
    )
    joined = hashed_docs.join(
        broadcast_if_small(ranges_by_source), equal_null("source", join_key)
    )
    matches = F.filter(
        ranges_col,
        lambda r: (r["after"].isNull() | (r["after"] < col(hash_col)))
        & (col(hash_col) <= r["last"]),
    )
    return joined.select("*", inline(matches["place"])).drop(
        join_key, ranges_col, hash_col
    )


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _epoch_spans(max_epochs: int, block_size: int) -> Column:
    """Return the document's span in each epoch, clipped to the blocks allocated to its source."""

    def build_span(epoch: Column) -> Column:
        start = epoch * col("source_size") + col("end") - col("size")
        return struct(
            epoch.alias("epoch"),
            F.size(F.filter("shard_ends", lambda shard_end: shard_end <= start)).alias(
                "shard"
            ),
            floor(start / block_size).alias("block"),
            least(
                "size", zeroifnull(try_element_at("shard_ends", lit(-1))) - start
            ).alias("words"),
        )

    return F.filter(
        transform(sequence(lit(0), lit(max_epochs - 1)), build_span),
        lambda span: span["words"] > 0,
    )
