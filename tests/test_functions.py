"""Tests for column expressions against worked examples and pure-Python references. All inputs are synthetic."""

import csv
import itertools
import re
import sys
import unicodedata
from datetime import date

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct, transform, when

from carparc.functions import delimited, months, names, numbers, text, versions
from carparc.rules import REVISED, Rules


def evaluate(spark, expression, inputs):
    """Return a dict mapping each input string to the expression's result."""
    df = spark.createDataFrame(
        pa.table({"input": pa.array(list(inputs), pa.string())})
    ).repartition(1)
    return dict(df.select("input", expression(col("input"))).collect())


def assert_evaluates_to(spark, expression, expected):
    assert evaluate(spark, expression, expected) == expected


def normalize_in_python(value):
    unaccented = re.sub("[\u0300-\u036f]", "", unicodedata.normalize("NFD", value))
    transliterated = "".join(
        text.TRANSLITERATIONS.get(char, char) for char in unaccented
    )
    return " ".join(re.findall("[A-Za-z0-9]+", transliterated)).upper()


def test_normalize_examples(spark):
    expected = {
        "CITY Sedan EX 1.5 Flex": "CITY SEDAN EX 1 5 FLEX",
        "  Citroën C3 ": "CITROEN C3",
        "Névoa\xa0\t_x": "NEVOA X",
        "Straße Œuf Ørn Þór Łódź ǽ": "STRASSE OEUF ORN THOR LODZ AE",
        "改装🚗": "",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, text.normalize, expected)


def test_normalize_matches_reference_for_all_assigned_code_points(spark):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    texts = ["7".join(batch) for batch in itertools.batched(assigned_chars, 500)]
    assert_evaluates_to(
        spark, text.normalize, {value: normalize_in_python(value) for value in texts}
    )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(st.characters(max_codepoint=0x3FF)), min_size=50))
def test_normalize_is_idempotent(spark, texts):
    normalized_twice = evaluate(
        spark, lambda column: text.normalize(text.normalize(column)), texts
    )
    assert normalized_twice == {value: normalize_in_python(value) for value in texts}


def test_fold_accents_keeps_case_and_punctuation(spark):
    assert_evaluates_to(
        spark,
        text.fold_accents,
        {"Elétrico 100% Gas.": "Eletrico 100% Gas.", "Æß改": "AEss改"},
    )


def test_model_key(spark):
    expected = {
        "CITY Sedan EX 1.5 Flex": "CITY",
        "CR-V EXL": "CRV",
        "HR-V Touring": "CRV",
        "T-Cross TSI": "TCROSS",
        "HB 20 Comfort": "TCROSS",
        "HB20 Comfort": "HB20",
        "Grand Siena": "GRAND SIENA",
        "GRAND C4 Picasso": "GRAND",
        "New Civic LXS": "NEW CIVIC",
        "NEW 206": "NEW",
        "NEWS Civic": "NEWS",
        "PT Cruiser": "PT CRUISER",
        "Scr Van": "SCRVAN",
        "GREAT CROSS": "GREATCROSS",
        "GRAND": "GRAND",
        "": "",
        None: None,
    }
    assert_evaluates_to(spark, names.model_key, expected)


def test_revised_model_key_merges_compounds_only_at_word_starts(spark):
    expected = {
        "HR-V": "HRV",
        "HB 20Q": "HB20Q",
        "SCR VUNDO": "SCR",
        "GREAT CROSS": "GREAT CROSS",
        "T-Cross": "TCROSS",
    }
    assert_evaluates_to(
        spark, lambda column: names.model_key(column, REVISED), expected
    )


def test_engine_power_and_fuel(spark):
    def extract_specs(name):
        return struct(
            versions.extract_engine_size(name),
            versions.extract_power_cv(name),
            versions.fuel(name),
            versions.fuel(name, REVISED),
        )

    expected = {
        "MARRUA 2.8 12V 132cv TDI Diesel": ("2.8", 132, "Diesel", "Diesel"),
        "Integra GS 1.8": ("1.8", None, None, None),
        "Leaf EV": (None, None, None, "Eletrico"),
        "Nevada EV_2": (None, None, None, None),
        "Dolphin 100% 95cv": (None, 95, "Eletrico", "Eletrico"),
        "Corolla 1.8 Hybrid Flex": ("1.8", None, "Hibrido", "Hibrido"),
        "Elétrico X 150 CV": (None, 150, None, "Eletrico"),
        "Gol 1.0 Gas. 50 cv": ("1.0", 50, "Gasolina", "Gasolina"),
        "Gol 1.6 Álcool": ("1.6", None, None, "Alcool"),
        "Uno 1.5 Etanol": ("1.5", None, "Alcool", "Alcool"),
        "Kwid 12.5": ("2.5", None, None, None),
        "Monza 7cv": (None, None, None, None),
        "Duster DCI 1.5 110CV Flex": ("1.5", 110, "Diesel", "Diesel"),
        "V 1132cv": (None, 132, None, None),
    }
    assert_evaluates_to(spark, extract_specs, expected)


def test_parse_year(spark):
    invalid = [
        "1899",
        "2028",
        "20.0",
        "+2012",
        "+201",
        "19x0",
        " 2010",
        "2010\n",
        "２０１０",
    ]
    invalid += ["Sem Informação", "", "99999999999", None]
    assert_evaluates_to(
        spark,
        numbers.parse_year,
        {"1900": 1900, "2027": 2027, "0" * 30 + "2010": 2010} | dict.fromkeys(invalid),
    )
    assert_evaluates_to(
        spark,
        lambda column: numbers.parse_year(column, Rules(max_year=2030)),
        {"2030": 2030, "2031": None},
    )


def test_parse_quantity(spark):
    expected = {
        " 7.0": 7,
        "-7.0": -7,
        "+07.0": 7,
        ".0": 0,
        "7. ": 7,
        "0.4": 0,
        "+.5": 1,
        "2.5": 3,
        "-2.5": -3,
        "1e3": 1000,
        "25E-1": 3,
        "0e50": 0,
        "1e-99999999": 0,
        "2.4" + "9" * 50: 2,
        "0" * 50 + "7": 7,
        "9007199254740993": 9007199254740993,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "9223372036854775807.5",
        "1e99999999",
        "4,0",
        "1.234.0",
        "NaN",
        "1d",
        "0x1",
        "\t7",
        ".",
        "",
        " ",
        None,
    ]
    invalid += ["\t7.0", "7 .0", "x.0", "9223372036854775808.0"]
    assert_evaluates_to(
        spark, numbers.parse_quantity, expected | dict.fromkeys(invalid)
    )


def test_month_labels(spark):
    def get_start_date_and_next_label(label):
        month_number = months.month_number(label)
        return when(
            month_number.isNotNull(),
            struct(
                months.month_start(month_number), months.month_label(month_number + 1)
            ),
        )

    expected = {
        "marco_2026": (date(2026, 3, 1), "abril_2026"),
        "dezembro_1900": (date(1900, 12, 1), "janeiro_1901"),
    }
    invalid = [
        "março_2026",
        "Abril_2026",
        "abr_2026",
        "abril2026",
        "abril_1899",
        "abril_20261",
        "abril_2026\n",
        "",
    ]
    assert_evaluates_to(
        spark, get_start_date_and_next_label, expected | dict.fromkeys(invalid)
    )


def test_split_fields_matches_strict_csv_reader_on_all_short_records(spark):
    def parse_strict_csv(record):
        try:
            return next(csv.reader([record], delimiter=";", strict=True))
        except csv.Error:
            return None

    records = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a;"', repeat=length)
    ]
    expected = {record: parse_strict_csv(record) for record in records}
    assert_evaluates_to(
        spark,
        lambda column: transform(delimited.split_fields(column), delimited.unquote),
        expected,
    )


def test_landed_value(spark):
    expected = {
        "\xa0\t a b \r": "a b",
        '" a ""b"" "': 'a "b"',
        '""': None,
        " ": None,
        "\u200b": "\u200b",
    }
    assert_evaluates_to(spark, delimited.landed_value, expected)


def test_ascii_fast_path_matches_general_path(spark):
    padding_chars = [*map(chr, range(256)), "\u2003", "\u3000"]
    padded = [
        (f"{char} {inner} {char}",) for char in padding_chars for inner in ("", "a")
    ]
    fields_df = spark.createDataFrame(padded, "text string")
    text_col = col("text")
    fast_path_value = delimited.landed_value(
        text_col, delimited.is_plain_ascii(text_col)
    )
    assert fields_df.filter(
        ~fast_path_value.eqNullSafe(delimited.landed_value(text_col))
    ).isEmpty()
    assert not fields_df.filter(delimited.is_plain_ascii(text_col)).isEmpty()
