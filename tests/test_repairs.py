"""Tests that faults and gaps injected into synthetic tables are detected and, where possible, repaired."""

from carparc.matching.queries import coverage_gap_remedies
from carparc.matching.sql import VEHICLES_BY_REMEDY
from carparc.models.queries import wheel_nearest_year
from carparc.quality import queries
from tests import awkward_tables
from tests.comparison import assert_matches_sql, rows

MONTHS = [
    "novembro_2025",
    "dezembro_2025",
    "janeiro_2026",
    "fevereiro_2026",
    "marco_2026",
]
SINGLE_MODEL_TABLES = {
    "brand_aliases": [("ARVO", "ARVO")],
    "catalog_versions": [("1", "Arvo", "1", "Lumora 1.0")],
}


def make_fleet_rows(municipality, month, size=12, quantity="3.0"):
    return [
        ("VZ", municipality, "ARVO/LUMORA", str(2000 + offset), quantity, month)
        for offset in range(size)
    ]


def test_repairs_duplicated_and_truncated_months(spark, tmp_path):
    november, december, january, february, march = MONTHS
    fleet = [
        *[
            row
            for month in (november, december, december, february, march)
            for row in make_fleet_rows(None, month)
        ],
        *make_fleet_rows(None, january, size=2),
        *[
            row
            for month in (december, january, march)
            for row in make_fleet_rows("LATE", month)
        ],
        *make_fleet_rows("TINY", march, size=2) * 2,
    ]
    data_dir = awkward_tables.write(tmp_path, fleet_landed=fleet, **SINGLE_MODEL_TABLES)
    assert rows(queries.delivery_faults(spark, data_dir).drop("uf", "median_rows")) == [
        (None, december, "doubled", 24, december, 2),
        (None, january, "cut_short", 2, december, 2),
        ("LATE", february, "cut_short", 0, january, 1),
        ("LATE", november, "cut_short", 0, None, None),
        ("TINY", march, "suspected", 4, march, 1),
    ]
    assert rows(queries.municipality_volume_alerts(spark, data_dir).drop("uf")) == [
        (None, december, 24, 12, "high"),
        (None, january, 2, 12, "low"),
        ("LATE", february, 0, 12, "low"),
        ("LATE", november, 0, 12, "low"),
    ]
    repaired_df = queries.repaired_municipality_mart(spark, data_dir)
    assert set(
        rows(repaired_df.groupBy("municipio", "mes_referencia").sum("qtd_veiculos"))
    ) == {
        *[(None, month, 36) for month in MONTHS],
        *[("LATE", month, 36) for month in MONTHS[1:]],
        ("TINY", march, 12),
    }
    assert set(rows(repaired_df.filter("municipio = 'TINY'").select("fault"))) == {
        ("suspected",)
    }


def test_partial_redelivery_is_detected_and_deduplicated_per_row(spark, tmp_path):
    def make_resent_rows(municipality, size):
        return make_fleet_rows(municipality, MONTHS[0], size=20) + make_fleet_rows(
            municipality, MONTHS[0], size
        )

    fleet = [
        *make_resent_rows("NEARLY ALL", 19),
        *make_resent_rows("HALF", 10),
        *make_resent_rows("A FEW", 3),
    ]
    data_dir = awkward_tables.write(tmp_path, fleet_landed=fleet, **SINGLE_MODEL_TABLES)
    repaired_df = queries.repaired_municipality_mart(spark, data_dir)
    assert rows(repaired_df.groupBy("municipio", "fault").sum("qtd_veiculos")) == [
        ("A FEW", None, 69),
        ("HALF", "doubled", 60),
        ("NEARLY ALL", "doubled", 60),
    ]


def test_rows_differing_only_in_null_position_are_not_duplicates(spark, tmp_path):
    fleet = [
        ("VZ", "PORTO", "X", *pair, MONTHS[0])
        for n in "123456"
        for pair in ((n, None), (None, n))
    ]
    assert queries.delivery_faults(
        spark, awkward_tables.write(tmp_path, fleet_landed=fleet)
    ).isEmpty()


def test_spike_requires_large_increase_over_both_adjacent_months(spark, tmp_path):
    series = {"SPIKE": [4, 4, 50, 5, 5], "STEP": [4, 4, 90, 90, 90]}
    series |= {"SMALL": [1, 1, 20, 1, 1], "GAP": [4, 0, 90, 4, 90]}
    fleet = [
        row
        for municipality, counts in series.items()
        for month, count in zip(MONTHS, counts)
        for row in make_fleet_rows(municipality, month, size=1, quantity=str(count))
    ]
    spikes_df = queries.fleet_count_spikes(
        spark, awkward_tables.write(tmp_path, fleet_landed=fleet, **SINGLE_MODEL_TABLES)
    )
    assert rows(spikes_df) == [
        ("ARVO", "LUMORA", 2000, "VZ", "SPIKE", 50, "janeiro_2026", 4, 5, 45)
    ]


def test_each_unmatched_name_is_attributed_to_its_safest_remedy(spark, tmp_path):
    vehicle_counts = {
        "I/TOR HAL FALIN": 1,
        "OLD/LUMORA": 2,
        "ARVOO/LUMORA": 3,
        "ARVO/LUMRA": 4,
    }
    vehicle_counts |= {"MOTO/CG": 10, "ARVO/LUMORA": 99, "ARVO/LUMORA GZ": 99}
    data_dir = awkward_tables.write(
        tmp_path,
        brand_aliases=[
            ("ARVO", "ARVO"),
            ("OLD", "AV"),
            ("AV", "ARVO"),
            ("TOR HAL", "TOR-HAL"),
        ],
        catalog_versions=[
            ("1", "Arvo", "1", "Lumora 1.0"),
            ("2", "Tor-Hal", "2", "Falin 2.8"),
        ],
        fleet_landed=[
            ("VZ", "PORTO", name, "2010", str(count), "m")
            for name, count in vehicle_counts.items()
        ],
    )
    assert rows(
        coverage_gap_remedies(spark, data_dir).select("vehicles", "remedy", "share")
    ) == [
        (1, "revised_rules", 0.05),
        (2, "alias_chain", 0.1),
        (3, "proposed_alias", 0.15),
        (4, "nearest_model", 0.2),
        (10, "none", 0.5),
    ]


def test_motorcycle_fuzzy_matching_a_car_model_is_not_counted_as_recoverable(
    spark, tmp_path
):
    row_counts = {
        "ARVO/LUMORA 1.0": 3,
        "ARVO/LUMRA 1.0": 1,
        "ARVO/LUMOREX 125": 2,
        "ARVO/LUMIRO 150": 9,
    }
    vehicle_types = {"ARVO/LUMORA 1.0": "AUTOMOVEL", "ARVO/LUMOREX 125": "MOTOCICLETA"}
    data_dir = awkward_tables.write(
        tmp_path,
        fleet_landed=[
            ("VZ", str(i), name, "2010", "10", "m")
            for name in row_counts
            for i in range(row_counts[name])
        ],
        name_labels=[
            (label_id, *label, None, None)
            for label_id, label in enumerate(vehicle_types.items(), start=1)
        ],
        **SINGLE_MODEL_TABLES,
    )
    remedies = {
        row.remedy: row for row in coverage_gap_remedies(spark, data_dir).collect()
    }
    assert (
        remedies["nearest_model"].vehicles,
        remedies["nearest_model"].other_vehicles,
    ) == (10, 20)
    assert remedies["none"].vehicles + remedies["none"].other_vehicles == 90


def test_cars_and_other_vehicles_sum_to_total_per_remedy(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        remedies_df = coverage_gap_remedies(spark, data_dir)
        totals_df = remedies_df.selectExpr(
            "mes_referencia", "remedy", "vehicles + other_vehicles AS vehicles"
        )
        assert_matches_sql(totals_df, VEHICLES_BY_REMEDY, data_dir)


def test_missing_tyre_sizes_are_filled_from_nearest_listed_year(spark, tmp_path):
    fitments = [
        ("arvo", "lumora", year, None, tyre)
        for year, tyre in ((2001, "A"), (2002, " "), (2005, "B"))
    ]
    data_dir = awkward_tables.write(
        tmp_path,
        fleet_landed=make_fleet_rows("X", "m", 10),
        wheel_fitments=fitments,
        **SINGLE_MODEL_TABLES,
    )
    tyres_by_year = rows(wheel_nearest_year(spark, data_dir).select("ano", "pneus"))
    assert [tyre for _, tyre in tyres_by_year] == [*"AAAABBBBB", None]
