"""Test that each pipeline stage is applied to the previous stage's output. The credential is fake."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from carparc.llm import bpe
from carparc.llm.queries import load_production_vocabulary
from tests.llm.corpus import (
    VOCABULARY,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
    words,
)


def test_stages_handle_injected_cases_and_keep_clean_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, 120) for _ in range(180)]
    clean_texts[2] += ' token = "0123456789abcdef0123456789abcdef"'
    low_quality_texts = [f"{word} " * 90 for word in VOCABULARY[:10]] + [
        " | ".join(words(text)) for text in clean_texts[:10]
    ]
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[1] + " Fin.",
        *low_quality_texts,
        None,
        "",
    ]
    sources = [["a", "b", None][i % 3] for i in range(len(texts))]
    docs_df = create_documents_df(spark, texts, sources=sources)
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df.filter("doc_id = 5")),
        "kept",
        "n_secrets",
        "epoch",
        "shard",
        "size",
    )

    outputs, input_df = {}, docs_df
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs_df.collect()
        assert all(
            row.kept == row.n_secrets == row.shard == "extra" for row in outputs[name]
        )

    assert sorted(row.doc_id for row in outputs["quality_classifier"]) == sorted(
        [*range(182), 5]
    )
    assert sorted(row.doc_id for row in outputs["ngram_jaccard_join"]) == list(
        range(180)
    )
    clean_texts[2] = clean_texts[2].replace("0123456789abcdef" * 2, "[REDACTED]")
    assert {(row.doc_id, row.text, row.n_chars) for row in outputs["secret_scan"]} == {
        (doc_id, text, len(text)) for doc_id, text in enumerate(clean_texts)
    }
    assert Counter(row.source for row in outputs["source_mix"]) == pytest.approx(
        {"a": 30, "b": 60, None: 90}, abs=1
    )
    decoded = docs_df.select(
        "doc_id",
        bpe.decode(col("token_ids"), load_production_vocabulary()).cast("string"),
    ).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (row.doc_id, clean_texts[row.doc_id]) for row in outputs["source_mix"]
    )


def test_returns_no_rows_when_first_stage_drops_all_documents(spark, tmp_path):
    create_documents_df(spark, [None, " "], ids=[None, 1]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        tokens_df.columns
        == ["doc_id", "lang", "source", "n_chars", "token_ids", "n_tokens"]
        and tokens_df.isEmpty()
    )
