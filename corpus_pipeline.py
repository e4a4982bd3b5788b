"""Build a tokenized training mix from raw documents: filter, deduplicate, redact, mix and tokenize.

Each stage consumes the full output of the previous one, and all but the last preserve their input
columns. This module belongs to ``carparc.llm``, whose operators document how nulls, empty texts and
duplicate rows are handled. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from carparc.llm import bpe
from carparc.llm.columns import apply_preserving_columns
from carparc.llm.jaccard_join import JaccardJoin
from carparc.llm.mixing import assign_round_robin_weights, mix_documents
from carparc.llm.quality_classifier import fit_quality_classifier
from carparc.llm.queries import SOURCE_WEIGHTS, load_production_vocabulary
from carparc.llm.secret_scan import fit_secret_scanner, bootstrap_findings
from carparc.llm.tables import read_corpus_table
from carparc.operators.scratch import materialize


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects, including those with no words."""
    classifier = fit_quality_classifier(docs)
    return apply_preserving_columns(
        docs, lambda df: classifier.score(df).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().drop_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and recompute ``n_chars`` for the redacted texts. No rows are dropped."""
    scanner = fit_secret_scanner(bootstrap_findings(docs))

    def redact(df: DataFrame) -> DataFrame:
        n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("n_chars"))
        return scanner.redact(df).withColumns(
            {"n_chars": n_chars} if "n_chars" in df.columns else {}
        )

    return apply_preserving_columns(docs, redact)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document is dropped, kept, or repeated up to three times."""
    return apply_preserving_columns(
        docs,
        lambda df: mix_documents(df, assign_round_robin_weights(df, SOURCE_WEIGHTS)),
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, replacing ``text`` with ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs, load_production_vocabulary()).drop("text")


STAGES = [
    ("quality_classifier", keep_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output as Parquet in the shared checkpoint folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
