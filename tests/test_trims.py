"""Tests that splitting model keys recovers known variants, generations and trims and preserves vehicle totals."""

from pyspark.sql import functions as F

from carparc.learning.queries import fleet_by_generation
from carparc.matching.queries import discover_model_trims, trim_discovery_accuracy
from carparc.models.sql import MUNICIPALITY_MART
from tests import awkward_tables
from tests.comparison import assert_matches_sql, rows


def test_discovers_known_variants_generations_and_trims(spark, tmp_path):
    versions = [
        "Lumo GZ 1.0 Flex",
        "Lumo Sport 1.6 Flex",
        "Lumo Flex",
        "New 418 Urbe",
        "CR-V GZ",
    ]
    build_years = {
        "ARVO/LUMO 1.0 GZ FLEX": range(1980, 1986),
        "ARVO/LUMO URBE SPORT": [2010, 2011, 2013],
        "ARVO/LUMO URBE": [2014],
        "ARVO/LUMO FLEX": [1900, 2027],
        "ARVO/NEW 418 URBE": [2020],
        "ARVO/NEW 206": [2001],
        "ARVO/CR-V": [2005],
        "ARVO/HR-V GZ": [2018],
    }
    data_dir = awkward_tables.write(
        tmp_path,
        brand_aliases=[("ARVO", "ARVO")],
        catalog_versions=[
            ("1", "Arvo", str(code), name) for code, name in enumerate(versions)
        ],
        fleet_landed=[
            ("VZ", "PORTO", name, str(year), "10", "m")
            for name, years in build_years.items()
            for year in years
        ],
    )
    assert rows(
        discover_model_trims(spark, data_dir).drop("mes_referencia", "marca", "share")
    ) == [
        ("CRV", "CRV", 1, 2005, 2005, None, False, 10),
        ("CRV", "HRV", 1, 2018, 2018, "GZ", False, 10),
        ("LUMO", "LUMO", 1, 1980, 1985, None, False, 10),
        ("LUMO", "LUMO", 1, 1980, 1985, "GZ", True, 60),
        ("LUMO", "LUMO", 2, 2010, 2014, None, False, 10),
        ("LUMO", "LUMO", 2, 2010, 2014, "SPORT", True, 30),
        ("LUMO", "LUMO", 2, 2010, 2014, "URBE", False, 10),
        ("NEW", "NEW 206", 1, 2001, 2001, None, False, 10),
        ("NEW", "NEW 418", 1, 2020, 2020, "URBE", True, 10),
    ]


def test_rare_typos_and_sparse_years_do_not_create_variants_or_generations(
    spark, tmp_path
):
    vehicle_counts = {
        "NEW 418": 500,
        "NEW 419": 400,
        "NEW 4188": 2,
        "NEW 418SPORT": 1,
        "NEW 7ZZ": 3,
        "NEW 417": 1,
    }
    sparse_years = (1980, 1983, 1986, 1993, 1995, 1998)
    data_dir = awkward_tables.write(
        tmp_path,
        brand_aliases=[("ARVO", "ARVO")],
        catalog_versions=[
            ("1", "Arvo", name, name) for name in ("New 418", "New 417", "Rara")
        ],
        fleet_landed=[
            *[
                ("VZ", "PORTO", f"ARVO/{name}", "2020", str(count), "m")
                for name, count in vehicle_counts.items()
            ],
            *[
                ("VZ", "PORTO", "ARVO/RARA", str(year), "20", "m")
                for year in sparse_years
            ],
        ],
    )
    assert rows(
        discover_model_trims(spark, data_dir).select(
            "variant", "generation", "vehicles"
        )
    ) == [
        ("NEW 417", 1, 1),
        ("NEW 418", 1, 503),
        ("NEW 419", 1, 400),
        ("NEW 7ZZ", 1, 3),
        ("RARA", 1, 120),
    ]


def test_variant_spans_entire_model_key_and_outlier_year_does_not_start_generation(
    spark, tmp_path
):
    vehicle_counts = {year: 1 for year in range(2017, 2023)} | {
        2015: 150,
        2016: 150,
        2023: 150,
        2024: 1000,
    }
    trims = ("LQ", "GZS", "XV")
    data_dir = awkward_tables.write(
        tmp_path,
        brand_aliases=[("ARVO", "ARVO")],
        catalog_versions=[
            ("1", "Arvo", trim, f"SCR Vundo {trim} 1.0") for trim in trims
        ],
        fleet_landed=[
            ("VZ", "PORTO", f"ARVO/SCR VUNDO {trim}", str(year), str(count), "m")
            for trim in trims
            for year, count in vehicle_counts.items()
        ],
    )
    trims_df = discover_model_trims(spark, data_dir).select(
        "variant", "first_year", "last_year", "trim_name"
    )
    assert rows(trims_df) == [("SCR VUNDO", 2015, 2024, trim) for trim in sorted(trims)]


def test_variant_and_trim_accuracy_on_held_out_labels(spark, medium_dir):
    accuracy = {
        row.attribute: row.accuracy
        for row in trim_discovery_accuracy(spark, medium_dir).collect()
    }
    assert accuracy["variant"] >= 0.9 and accuracy["trim"] >= 0.9


def test_generations_are_learned_despite_unlabeled_years_and_noisy_labels(
    spark, tmp_path
):
    labels = [
        (2001, 1),
        (2001, 1),
        (2001, 3),
        (2002, 1),
        (2003, 2),
        (2003, 2),
        (2003, 1),
        (2005, 2),
        (2005, None),
    ]
    data_dir = awkward_tables.write(
        tmp_path,
        brand_aliases=[("ARVO", "ARVO")],
        catalog_versions=[("1", "Arvo", name, name) for name in ("Lumo", "Rara")],
        fleet_landed=[
            ("VZ", "PORTO", f"ARVO/{name}", str(year), "1", "m")
            for name in ("LUMO", "RARA")
            for year in range(2000, 2008)
        ],
        trim_labels=[
            (5 * i + 1, "ARVO/LUMO", str(year), "Lumo", gen, None)
            for i, (year, gen) in enumerate(labels)
        ],
    )
    generations_df = fleet_by_generation(spark, data_dir).select(
        "variant", "generation", "vehicles"
    )
    assert rows(generations_df) == [("LUMO", 1, 3), ("LUMO", 2, 5), ("RARA", None, 8)]


def test_learned_generations_halve_first_generation_baseline_error(
    spark, medium_dir, warehouse
):
    fleet_by_generation(spark, medium_dir, warehouse.root.path)
    ((test_set_size, accuracy, baseline_accuracy),) = rows(
        warehouse.read("generation_accuracy")
    )
    assert test_set_size > 100 and 1 - accuracy <= (1 - baseline_accuracy) / 2


def test_trim_counts_sum_to_mart_total_per_model_key(spark, any_dir):
    grouped_trims = discover_model_trims(spark, any_dir).groupBy(
        "mes_referencia", "marca", "modelo_base"
    )
    totals_df = grouped_trims.agg(
        F.sum("vehicles").alias("vehicles"), F.sum("share").alias("share")
    )
    columns = "mes_referencia, marca, modelo_base, sum(qtd_veiculos)::BIGINT AS vehicles, 1::DOUBLE AS share"
    assert_matches_sql(
        totals_df, f"SELECT {columns} FROM ({MUNICIPALITY_MART}) GROUP BY ALL", any_dir
    )
