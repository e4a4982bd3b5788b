"""Test that pseudonyms are format-preserving, consistent, valid and reversible with the key. All PII is fake."""

import datetime
import ipaddress
import random
import re

import pytest
from pyspark.sql.functions import array, col, expr, lit

from carparc.llm.pseudonyms import Feistel, pseudonymize, restore
from carparc.llm.queries import PSEUDONYM_KEY_SETTING, pseudonymized_documents
from carparc.llm.tables import read_corpus_table
from tests.comparison import plan_of, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

PII_TYPE_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "ssn",
    "192.0.2.45": "ipv4",
    "+1 (017) 555-7713": "phone",
    "017.555.7713": "phone",
    "+44 20 7946 0958": "phone",
    "Zoé.Doe42@mail7.example.com": "email",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "3/4/2021": "date",
}
INVALID_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-29 1850-01-01 v4.0 12 a@b"


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", value)))


def extract_digits(value):
    return re.sub(r"\D", "", value)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def collect_texts(docs_df):
    return [text for _, text in rows(docs_df.select("doc_id", "text"))]


def test_pseudonyms_are_valid_format_preserving_and_consistent_across_formats(spark):
    results = sorted(
        pseudonymize(
            create_documents_df(spark, [f"({value})!" for value in PII_TYPE_BY_VALUE]),
            "key",
        ).collect()
    )
    assert [row.pii_kinds for row in results] == [
        [kind] for kind in PII_TYPE_BY_VALUE.values()
    ]
    pseudonyms = {
        value: row.text[1:-2] for value, row in zip(PII_TYPE_BY_VALUE, results)
    }
    assert all(
        pseudonyms[value] != value and shape(pseudonyms[value]) == shape(value)
        for value in PII_TYPE_BY_VALUE
    )

    assert all(
        passes_luhn(extract_digits(pseudonyms[value]))
        for value, kind in PII_TYPE_BY_VALUE.items()
        if kind == "card"
    )
    for iban in (
        pseudonyms[value].replace(" ", "")
        for value, kind in PII_TYPE_BY_VALUE.items()
        if kind == "iban"
    ):
        assert (
            int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4]))
            % 97
            == 1
        )
    assert ipaddress.ip_address(pseudonyms["192.0.2.45"])
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (017) 555-7713"]) == "1" + extract_digits(
        pseudonyms["017.555.7713"]
    )
    day = datetime.date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )


def test_feistel_network_is_a_key_dependent_permutation(spark):
    symbols = array(col("id") % 7, expr("id DIV 7 % 10"), expr("id DIV 70"))
    radices = lit([7, 10, 3])
    encrypted = Feistel("one", "test").permute(symbols, radices)
    other_encrypted, decrypted = Feistel("two", "test").permute(
        symbols, radices
    ), Feistel("one", "test", True).permute(encrypted, radices)
    original, encrypted, other_encrypted, decrypted = zip(
        *spark.range(210)
        .select(symbols, encrypted, other_encrypted, decrypted)
        .collect()
    )
    assert (
        sorted(encrypted) == sorted(other_encrypted) == sorted(original)
        and decrypted == original
    )
    assert (
        sum(a == b for a, b in zip(original, encrypted)) < 8
        and sum(a == b for a, b in zip(other_encrypted, encrypted)) < 8
    )


def test_edge_cases_and_date_formats_round_trip_with_key(spark):
    rng = random.Random(0)
    days = [
        datetime.date(1900, 1, 1) + datetime.timedelta(rng.randrange(73_049))
        for _ in range(150)
    ]
    pii_texts = [
        " and ".join(PII_TYPE_BY_VALUE),
        f"{generate_text(rng, 60_000)} 4111111111111111 010.001.2.255 2099-12-31T23:59 {'x' * 500}@example.org",
        *[f"{day} {day:%m/%d/%Y} {day.day}.{day.month}.{day.year}" for day in days],
    ]
    clean_texts = [*EDGE_CASE_TEXTS, INVALID_PII_TEXT, "7" * 100_000]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*clean_texts, *pii_texts, *pii_texts]),
        "n_pii",
        "fields",
    )
    pseudonymized_df = pseudonymize(docs_df, "key")
    assert "Python" not in plan_of(pseudonymized_df) and "Exchange" not in plan_of(
        pseudonymized_df
    )

    texts = collect_texts(pseudonymized_df)
    assert texts[: len(clean_texts)] == clean_texts
    assert texts[len(clean_texts) : -len(pii_texts)] == texts[
        -len(pii_texts) :
    ] and not set(texts) & set(pii_texts)
    assert collect_texts(restore(create_documents_df(spark, texts), "key")) == [
        *clean_texts,
        *pii_texts,
        *pii_texts,
    ]
    assert pseudonymize(create_documents_df(spark, []), "key").isEmpty()
    with pytest.raises(ValueError, match="need a key"):
        pseudonymize(docs_df, "")


def test_query_replaces_all_valid_pii_and_preserves_other_text(
    spark, medium_dir, setting
):
    setting(PSEUDONYM_KEY_SETTING, "made-up key")
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    before = collect_texts(read_corpus_table(spark, medium_dir, "documents"))
    after = collect_texts(pseudonymized_documents(spark, medium_dir))
    assert sum(len(pii_pattern.findall(text)) for text in before) > 20
    for old, new in zip(before, after, strict=True):
        assert pii_pattern.split(old) == pii_pattern.split(new)
        assert all(
            (value in new) == (value.isdigit() and not passes_luhn(value))
            for value in pii_pattern.findall(old)
        )
    assert (
        collect_texts(restore(create_documents_df(spark, after), "made-up key"))
        == before
    )
