"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Identical texts are deduplicated first, so many copies cost no more than a single document.
2. Texts are shuffled on their MinHash band hashes. Texts that share a bucket are candidates.
3. Candidate pairs are never enumerated. Each text is a resident of one size-limited block of its largest
   bucket, and probes the other blocks that contain its candidates. A task processes a tile (one block and
   one batch of probe texts) and intersects their full n-gram sets with a matrix product.
4. Tasks emit link counts and spanning trees, whose connected components are the duplicate classes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from carparc.llm.arrays import hash_pairs, to_list_array, lengths_to_offsets, mix64
from carparc.llm.columns import quoted_col, unique_column_name, with_text_columns
from carparc.llm.texts import TextBatch
from carparc.operators.graphs import connected_components
from carparc.operators.lookups import prefilter
from carparc.operators.ordering import first_per_group
from carparc.operators.scratch import materialize

# Each text counts as at least this many bytes, which bounds a block's row count as well as its size.
_MIN_TEXT_BYTES = 4096
_NGRAM_BATCH_SIZE = 4096

_Links = tuple[np.ndarray, np.ndarray, np.ndarray]


def choose_banding(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band for a pair at ``threshold`` to collide with probability ``recall``.

    More rows per band give fewer false positives, so the largest number that fits in ``max_hashes`` is chosen.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")
    for rows_per_band in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** n_bands >= recall:
                return n_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Every link is verified exactly. A pair at the threshold is found with probability ``recall``, and more similar
    pairs with higher probability. Words are not normalized. A text shorter than an n-gram yields one shingle of
    all its words, so null, empty and blank texts are all linked. Ids do not affect the comparison and may
    be null or duplicated. Other columns are ignored, and empty input produces empty output.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    max_hashes: int = 160
    block_bytes: int = 2 << 20
    seed: int = 0

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, ``class_id``, ``n_links`` and ``text_id``.

        A class is a connected component, identified by its lowest ``doc_id``. ``n_links`` counts the other
        directly linked rows, including exact duplicates. ``text_id`` is the lowest id with the same text.
        """
        doc_digests, texts = self._distinct_texts(docs)
        classified = materialize(self._classify(docs, texts), "classified-texts")
        return doc_digests.join(classified, "digest").select(
            "doc_id", "class_id", "n_links", "text_id"
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return linked pairs of distinct texts: ``left_id``, ``right_id`` (each a ``text_id``) and ``jaccard``."""

        def build_pairs(tile: pa.Table, links: _Links) -> pa.Table:
            left, right, similarity = links
            return pa.table(
                [tile["text_id"].take(left), tile["text_id"].take(right), similarity],
                list("abj"),
            )

        links = self._verify(
            docs, self._distinct_texts(docs)[1], build_pairs, "a long, b long, j double"
        )
        return links.selectExpr(
            "if(a > b, b, a) AS left_id", "if(a > b, a, b) AS right_id", "j AS jaccard"
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the lowest ``doc_id`` in each class, preserving all columns."""
        classified = self._classify(docs, self._distinct_texts(docs)[1])
        representatives = first_per_group(
            classified, ["component"], [asc_nulls_last("text_id"), "digest"]
        )
        key_col = unique_column_name(docs, "row_key")
        keyed_docs = docs.withColumn(key_col, _row_key(_text_digest(), col("doc_id")))
        representative_keys = representatives.select(
            _row_key(col("digest"), col("text_id")).alias(key_col)
        )
        return (
            _deduplicate_by_key(keyed_docs, key_col)
            .join(representative_keys, key_col, "left_semi")
            .drop(key_col)
        )

    def _distinct_texts(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's ``digest``, and the ``node`` id, ``copies`` and ``buckets`` of each digest."""
        n_bands, rows_per_band = choose_banding(
            self.threshold, self.recall, self.max_hashes
        )
        multipliers = mix64(
            np.arange(n_bands * rows_per_band) + (self.seed << 32)
        ).astype(np.uint32) | np.uint32(1)
        ngram = self.ngram

        def compute_band_hashes(batch: pa.Array) -> dict[str, pa.Array]:
            text_indices, hashes = TextBatch(batch).shingles(ngram)
            values = hashes.astype(np.uint32) | np.uint32(1)
            starts = lengths_to_offsets(np.bincount(text_indices))[:-1]
            signatures = np.array(
                [
                    np.minimum.reduceat(values * multiplier, starts)
                    for multiplier in multipliers
                ]
            )
            buckets = np.arange(n_bands)[:, None]
            for row in signatures.reshape(rows_per_band, n_bands, -1):
                buckets = hash_pairs(buckets, row)
            return {
                "buckets": to_list_array(
                    buckets.T.ravel().view(np.int64), np.full(len(batch), n_bands)
                )
            }

        sketches = with_text_columns(
            docs.select("doc_id", "text"), compute_band_hashes, "buckets array<long>"
        ).select(
            col("doc_id").cast("long"),
            _text_digest().alias("digest"),
            greatest(octet_length("text"), lit(_MIN_TEXT_BYTES)).alias("weight"),
            monotonically_increasing_id().alias("node"),
            "buckets",
        )
        sketches = materialize(sketches, "sketches")
        texts = sketches.groupBy("digest", "weight").agg(
            F.min("node").alias("node"),
            F.min("doc_id").alias("text_id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
        return sketches.select("doc_id", "digest"), materialize(texts, "distinct-texts")

    def _tiles(self, texts: DataFrame) -> DataFrame:
        """Assign each ``node`` that shares a bucket to tiles, given as ``block``, ``batch`` and a ``resident`` flag."""
        node_buckets = texts.select("node", explode("buckets").alias("bucket"))
        shared_buckets = materialize(
            node_buckets.groupBy("bucket").count().where("count > 1"), "crowds"
        )
        candidates = materialize(
            node_buckets.join(shared_buckets, "bucket"), "bucket-mates"
        )

        primary_buckets = candidates.groupBy("node").agg(
            F.max(struct("count", "bucket")).alias("home")
        )
        primary_buckets = primary_buckets.join(
            texts.select("node", "weight", xxhash64("digest").alias("draw")), "node"
        )
        primary_buckets, _ = self._cut(primary_buckets, "home")
        node_blocks = primary_buckets.select(
            "node",
            "weight",
            "draw",
            struct("home.count", "home.bucket", "part").alias("block"),
        )

        # For each pair of blocks, replicate texts from the smaller bucket to the larger one to reduce shuffle volume.
        assigned_candidates = materialize(
            candidates.join(node_blocks, "node"), "placed-mates"
        )
        target_blocks = materialize(
            assigned_candidates.select("bucket", col("block").alias("host")).distinct(),
            "hosts",
        )
        probes = assigned_candidates.join(target_blocks, "bucket").where("host > block")
        batched_probes, batch_counts = self._cut(
            probes.selectExpr("node", "weight", "draw", "host AS block").distinct(),
            "block",
        )

        batch_ids = explode(
            sequence(lit(0).cast("long"), coalesce("parts", lit(1)) - 1)
        ).alias("batch")
        resident_rows = node_blocks.join(batch_counts, "block", "left").select(
            "node", "block", batch_ids
        )
        probe_rows = batched_probes.selectExpr(
            "node", "block", "part AS batch", "false AS resident"
        )
        return resident_rows.withColumn("resident", lit(True)).unionByName(probe_rows)

    def _cut(self, texts: DataFrame, group_col: str) -> tuple[DataFrame, DataFrame]:
        """Hash-partition each group into ``parts`` of about ``block_bytes``. Also return the part count per group."""
        texts = materialize(texts, "grouped-texts")
        part_counts = texts.groupBy(group_col).agg(
            ceil(F.sum("weight") / self.block_bytes).alias("parts")
        )
        part_counts = materialize(part_counts, "parts")
        return (
            texts.join(part_counts, group_col).withColumn(
                "part", pmod("draw", "parts")
            ),
            part_counts,
        )

    def _verify(
        self,
        docs: DataFrame,
        texts: DataFrame,
        build_output: Callable[[pa.Table, _Links], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join candidate texts to their tiles and apply ``build_output`` to each tile's verified links."""
        keyed_nodes = texts.select(
            "node",
            "text_id",
            "copies",
            _row_key(col("digest"), col("text_id")).alias("key"),
        )
        tiles = materialize(self._tiles(texts).join(keyed_nodes, "node"), "tiles")
        keyed_docs = docs.select(
            col("text").cast("string"),
            _row_key(_text_digest(), col("doc_id")).alias("key"),
        )
        candidates = _deduplicate_by_key(
            prefilter(keyed_docs, tiles.where("resident AND batch = 0").select("key")),
            "key",
        )
        ngram, threshold = self.ngram, self.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("resident", "descending")])
            return build_output(tile, _find_links(tile, ngram, threshold))

        tile_texts = tiles.join(candidates, "key").select(
            "block.*", "batch", "resident", "node", "text_id", "copies", "text"
        )
        return tile_texts.groupBy("bucket", "part", "batch").applyInArrow(
            verify_tile, schema
        )

    def _classify(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each distinct text with its ``component``, ``class_id`` and ``n_links``."""
        trees = self._verify(
            docs,
            texts,
            _spanning_trees,
            "node long, text_id long, root long, links long",
        )
        trees = materialize(trees, "spanning-trees")
        components = connected_components(trees.selectExpr("node AS a", "root AS b"))
        linked = trees.groupBy("node").agg(
            F.min("text_id").alias("text_id"), F.sum("links").alias("links")
        )
        linked = linked.join(components, "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
        linked = materialize(linked, "linked-texts")
        class_ids = materialize(
            linked.groupBy("component").agg(F.min("text_id").alias("class_id")),
            "class-ids",
        )
        return texts.join(
            linked.drop("text_id").join(class_ids, "component"), "node", "left"
        ).select(
            "digest",
            "text_id",
            coalesce("component", "node").alias("component"),
            coalesce("class_id", "text_id").alias("class_id"),
            (col("copies") - 1 + zeroifnull("links")).alias("n_links"),
        )


def _text_digest() -> Column:
    return unhex(F.left(sha2(coalesce("text", lit("")), 256), lit(32)))


def _row_key(digest: Column, doc_id: Column) -> Column:
    """Build a join key from the text digest and id. Including the id avoids join skew from duplicate texts."""
    return concat(digest, coalesce(doc_id.cast("string"), lit("")).cast("binary"))


def _deduplicate_by_key(df: DataFrame, key_col: str) -> DataFrame:
    """Keep one row per key, chosen by a hash of the non-text columns. Tasks deduplicate locally before the shuffle."""
    tiebreaker = struct(
        *[quoted_col(name) for name in df.columns if name != "text"]
    ).cast("string")
    rank_col = unique_column_name(df, "rank")
    ranked_df = df.withColumn(
        rank_col,
        row_number().over(Window.partitionBy(key_col).orderBy(xxhash64(tiebreaker))),
    )
    return ranked_df.where(col(rank_col) == 1).drop(rank_col)


def _find_links(tile: pa.Table, ngram: int, threshold: float) -> _Links:
    """Find linked row pairs in a tile sorted residents first. Pairs of residents are emitted only in batch 0."""
    n_residents = np.count_nonzero(tile["resident"].to_numpy())
    set_sizes, intersections = _intersection_sizes(
        *TextBatch(tile["text"]).shingles(ngram), n_residents
    )
    similarity = intersections / (
        set_sizes[:n_residents, None] + set_sizes - intersections
    )
    left, right = np.nonzero(similarity >= threshold)
    is_new_pair = right >= n_residents if tile["batch"][0].as_py() else right > left
    return (
        left[is_new_pair],
        right[is_new_pair],
        similarity[left[is_new_pair], right[is_new_pair]],
    )


def _intersection_sizes(
    text_indices: np.ndarray, hashes: np.ndarray, n_left: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size, and the intersection sizes of the first ``n_left`` sets with every set."""
    n_texts = text_indices[-1] + 1
    flat_indices = np.sort(pd.factorize(hashes)[0] * n_texts + text_indices)
    ngram_ids, text_indices = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_texts
    )
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(ngram_ids) > 1
    text_indices = text_indices[is_shared[ngram_ids]]
    col_indices = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    intersections = np.zeros((n_left, n_texts))
    for chunk in range(math.ceil(is_shared.sum() / _NGRAM_BATCH_SIZE)):
        start, end = np.searchsorted(
            col_indices, [chunk * _NGRAM_BATCH_SIZE, (chunk + 1) * _NGRAM_BATCH_SIZE]
        )
        chunk_cols = col_indices[start:end] % _NGRAM_BATCH_SIZE
        incidence_matrix = np.zeros((n_texts, chunk_cols[-1] + 1), np.float32)
        incidence_matrix[text_indices[start:end], chunk_cols] = 1
        intersections += incidence_matrix[:n_left] @ incidence_matrix.T
    return set_sizes, intersections


def _spanning_trees(tile: pa.Table, links: _Links) -> pa.Table:
    """Return each linked text's component ``root`` within the tile, and its number of linked rows as ``links``."""
    left, right, _ = links
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    roots = np.arange(tile.num_rows)
    while (roots[left] != roots[right]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    link_counts = np.bincount(
        src, tile["copies"].to_numpy()[dst], tile.num_rows
    ).astype(np.int64)
    columns = {
        "node": tile["node"],
        "text_id": tile["text_id"],
        "root": tile["node"].take(roots),
        "links": link_counts,
    }
    return pa.table(columns).filter(link_counts > 0)
