"""Test the BPE tree encoder for parity with tiktoken, monoid laws and lossless round trips."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from carparc.llm import bpe
from carparc.llm.queries import load_production_vocabulary, token_round_trip
from carparc.llm.tables import read_corpus_table
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
    with_conflicting_columns,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return load_production_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.TreeEncoder(vocabulary)


def make_tiktoken_encoder(vocabulary):
    pattern = vocabulary.pattern
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    text=st.text(st.characters(exclude_categories=["Cs", "Cn"]))
    | st.text("ab 'st\n\t1.é\x1c\x85 ")
)
def test_token_ids_match_tiktoken(encoder, expected_ids, text):
    assert encoder.encode(text).tolist() == expected_ids(text)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.tuples(*[st.text("ab", max_size=25)] * 3),
)
def test_join_satisfies_monoid_laws_for_any_rank_order(tokens, parts):
    vocabulary = bpe.Vocabulary(
        SINGLE_BYTE_RANKS | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    )
    encoder = bpe.TreeEncoder(vocabulary)
    text = "".join(parts)
    a, b, c = (encoder.reduce(part.encode()) for part in parts)
    assert (
        encoder.join(encoder.join(a, b), c)
        == encoder.join(a, encoder.join(b, c))
        == encoder.merge(text.encode())
    )
    assert encoder.join(a, "") == encoder.join("", a) == a
    assert encoder.encode(text).tolist() == make_tiktoken_encoder(vocabulary)(text)


@pytest.mark.parametrize("memo_bytes", [0, 1000, 50_000])
def test_token_ids_are_independent_of_cache_size(vocabulary, expected_ids, memo_bytes):
    text = f"{generate_text(random.Random(0), 1500)} {'lo' * 400} {generate_text(random.Random(1), 1500)}"
    assert bpe.TreeEncoder(vocabulary, memo_bytes).encode(
        text
    ).tolist() == expected_ids(text)


def test_edge_cases_and_long_pretokens_round_trip(spark, vocabulary, expected_ids):
    long_word = "".join(random.Random(0).choices("etaoinshré", k=30_000))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        long_word,
        " " + "a" * 20_001,
        " " * 9999 + "x",
        "<|endoftext|>",
        "twice",
        "twice",
    ]
    encoded_df = bpe.encode(
        with_conflicting_columns(
            create_documents_df(spark, texts), "token_ids", "N_TOKENS"
        ),
        vocabulary,
    )
    results = rows(
        encoded_df.select(
            "doc_id", "token_ids", "n_tokens", bpe.decode(col("token_ids"), vocabulary)
        )
    )
    for (_, ids, n_tokens, decoded), text in zip(results, texts, strict=True):
        assert (ids, n_tokens, decoded) == (
            expected_ids(text or ""),
            len(ids),
            (text or "").encode(),
        )
    assert bpe.encode(create_documents_df(spark, []), vocabulary).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    ids_df = create_df(
        spark,
        [([104, 105],), ([],), (None,), ([None],), ([-7],), ([256],), ([10**6],)],
        "ids array<int>",
    )
    decoded_df = ids_df.select(
        bpe.decode(col("ids"), bpe.Vocabulary(SINGLE_BYTE_RANKS))
    )
    assert [value for value, in rows(decoded_df)] == [*[None] * 5, b"", b"hi"]
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_query_checksums_match_tiktoken_ids_and_original_text(
    spark, small_dir, expected_ids
):
    def build_expected_row(doc_id, text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    doc_rows = rows(
        read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert rows(token_round_trip(spark, small_dir)) == [
        build_expected_row(*row) for row in doc_rows
    ]
