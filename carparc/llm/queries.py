"""Queries that run each operator on a full corpus table with its production parameters."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, sha2, size

from carparc.llm import bpe
from carparc.llm.jaccard_join import JaccardJoin
from carparc.llm.mixing import assign_round_robin_weights, plan_mix
from carparc.llm.pseudonyms import pseudonymize
from carparc.llm.quality_classifier import fit_quality_classifier
from carparc.llm.quality_rules import apply_quality_rules
from carparc.llm.secret_scan import (
    LEARNED_KIND,
    RULES,
    format_spans,
    fit_secret_scanner,
    bootstrap_findings,
)
from carparc.llm.suffix_tree import score_by_suffix_tree
from carparc.llm.tables import read_corpus_table
from carparc.llm.top_k import quantize, top_k_search
from carparc.llm.toxicity import fit_toxicity_model

log = logging.getLogger(__name__)

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PSEUDONYM_KEY_SETTING = "spark.carparc.pseudonyms.secret"
PUBLIC_TRIAL_KEY = "public key for trial runs"


def load_production_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.read_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as held out, using a CRC32 of the id so other tools can reproduce the split."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with the weakly supervised classifier and flag whether it is kept."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return (
        fit_quality_classifier(docs)
        .score(docs)
        .select("doc_id", "quality_score", "kept")
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a checksum of rule-based spans, and all spans including learned ones."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scanned = fit_secret_scanner(bootstrap_findings(docs)).scan(docs)

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("secrets", lambda span: span["kind"] != LEARNED_KIND)
    return scanned.select(
        "doc_id",
        *[count_findings(rule.kind) for rule in RULES],
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings(LEARNED_KIND),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and shard assignments for a mix the size of the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).withColumn(
        "shards", col("takes.shard")
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "shards"
    )


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document using the key configured in ``PSEUDONYM_KEY_SETTING``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so a public key is used and anyone can undo the pseudonyms",
            PSEUDONYM_KEY_SETTING,
        )
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pseudonymize(docs, key or PUBLIC_TRIAL_KEY).select(
        "doc_id", "text", "n_pii", "pii_kinds"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by inner product for every 100th embedding, at 10 bits of precision."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    return top_k_search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and their decoded bytes."""
    vocabulary = load_production_vocabulary()
    token_ids = col("token_ids")
    return bpe.encode(read_corpus_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        "n_tokens",
        bpe.ids_sha256(token_ids).alias("ids_sha256"),
        sha2(bpe.decode(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels for evaluation."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    labels = read_corpus_table(spark, sf_dir, "labels")
    scored = fit_toxicity_model(docs, labels.filter(~_is_held_out(4))).score(docs)
    return scored.select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained with a seventh of them held out."""
    return score_by_suffix_tree(
        read_corpus_table(spark, sf_dir, "documents"), training=~_is_held_out(7)
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, returning each document's cluster id and link count."""
    return (
        JaccardJoin()
        .classes(read_corpus_table(spark, sf_dir, "documents"))
        .select("doc_id", "class_id", "n_links")
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes both the fixed rules and the isolation forest."""
    scored = apply_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "anomaly_score")
