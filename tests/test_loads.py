"""Tests for the side outputs, reported metrics and idempotency of the load jobs."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from carparc.matching.queries import suggest_brand_aliases
from carparc.models.marts import CONSOLIDATED_MART
from carparc.plans import catalog_loads, queries
from carparc.plans.monthly import read_delivery
from carparc.sources.aliases import read_alias_csv, write_alias_csv
from carparc.sources.catalog import get_latest_versions, read_catalog_files
from carparc.sources.dump_records import sample_records
from carparc.sources.sql import LATEST_VERSIONS
from carparc.sources.tables import read_table
from tests import awkward_tables
from tests.comparison import assert_matches_sql, create_input_df, rows


@pytest.fixture
def records(spark, awkward_dir):
    return read_table(spark, awkward_dir, "dump_records")


@pytest.fixture
def documents(spark, awkward_dir):
    return read_table(spark, awkward_dir, "catalog_documents")


def test_latest_sample_is_written_in_dump_format(
    spark, warehouse, records, awkward_dir
):
    queries.sample_fleet_dump(spark, awkward_dir, warehouse.root.path, one_in=2)
    sample_df = queries.sample_fleet_dump(
        spark, awkward_dir, warehouse.root.path, one_in=4
    )
    may_filter = "mes_referencia = 'maio_2026' AND record_no > 1"
    written_df = read_delivery(spark, warehouse.root.path, "sample")
    assert rows(written_df.filter(may_filter).drop("record_no")) == rows(
        sample_df.filter(may_filter).drop("record_no")
    )
    assert rows(sample_records(records, 1)) == rows(records)


def test_catalog_load_reports_unreadable_documents(warehouse, documents, awkward_dir):
    catalog_loads.load_catalog(warehouse, documents)
    write_result = catalog_loads.load_catalog(warehouse, documents)
    versions_df = warehouse.read(catalog_loads.CATALOG_VERSIONS)
    assert_matches_sql(versions_df, LATEST_VERSIONS, awkward_dir)
    assert write_result.rows == versions_df.count()
    assert [
        row[0] for row in rows(warehouse.read(catalog_loads.UNREADABLE_DOCUMENTS))
    ] == [4, 5, 6, 7, 8, 9]


def test_uses_most_recently_modified_json_file(spark, tmp_path):
    for name, mtime in (("a", 2e9), ("b", 1e9)):
        snapshot = {
            "marcas": [{"codigo": "1", "nome": "Brënn"}],
            "modelos": {"1": [{"codigo": 7, "nome": name}]},
        }
        (tmp_path / f"{name}.json").write_text(
            json.dumps(snapshot, indent=2, ensure_ascii=False), "utf-8"
        )
        os.utime(tmp_path / f"{name}.json", (mtime, mtime))
    assert rows(get_latest_versions(read_catalog_files(spark, tmp_path))) == [
        ("1", "Brënn", "7", "a")
    ]


def test_merging_same_snapshot_again_leaves_names_unchanged(
    spark, warehouse, documents, awkward_dir
):
    warehouse.replace(
        catalog_loads.CATALOG_VERSIONS,
        read_table(spark, awkward_dir, "catalog_versions"),
    )
    counts = catalog_loads.merge_catalog(warehouse, get_latest_versions(documents))
    assert counts == {"inserted": 3, "updated": 3, "unchanged": 3, "retired": 11}
    first_merge_rows = rows(
        warehouse.read(catalog_loads.CATALOG_VERSIONS).drop("status", "previous_nome")
    )
    counts = catalog_loads.merge_catalog(warehouse, get_latest_versions(documents))
    assert counts == {"inserted": 0, "updated": 0, "unchanged": 9, "retired": 11}
    assert (
        rows(
            warehouse.read(catalog_loads.CATALOG_VERSIONS).drop(
                "status", "previous_nome"
            )
        )
        == first_merge_rows
    )


def test_assembled_catalog_is_cached_and_reused(
    spark, warehouse, documents, awkward_dir
):
    assembled_df = queries.assemble_catalog(spark, awkward_dir, warehouse.root.path)
    (cache_file,) = Path(warehouse.path("catalog")).glob("*.json")
    assert sorted(json.loads(cache_file.read_text("utf-8"))["modelos"]) == [
        "1",
        "2",
        "3",
    ]
    assert rows(warehouse.read(catalog_loads.UNANSWERED_BRANDS)) == [("6",), ("8",)]
    empty_responses_df = create_input_df(spark, "brand_responses", [])
    assert rows(
        catalog_loads.assemble_catalog(
            warehouse, documents, empty_responses_df, cache_file.parent
        )
    ) == rows(assembled_df)


def test_unusable_responses_are_quarantined_unchanged(spark, warehouse, awkward_dir):
    queries.unwrap_brand_responses(spark, awkward_dir, warehouse.root.path)
    quarantine_df = warehouse.read(catalog_loads.RESPONSE_QUARANTINE)
    assert rows(quarantine_df.groupBy("reason").count()) == [
        ("failed", 2),
        ("throttled", 2),
        ("unreadable", 10),
    ]
    assert set(rows(quarantine_df.drop("reason"))) < set(
        rows(read_table(spark, awkward_dir, "brand_responses"))
    )


def test_aliases_round_trip_through_csv(spark, awkward_dir, tmp_path):
    aliases_df = read_table(spark, awkward_dir, "brand_aliases")
    write_alias_csv(aliases_df, tmp_path / "aliases.csv")
    assert rows(read_alias_csv(spark, tmp_path / "aliases.csv")) == rows(aliases_df)


@pytest.mark.parametrize(
    "content", ["brand,target\nA,B\n", "marca_bruta,marca_padrao\nA,B,C\n"]
)
def test_malformed_alias_csv_is_rejected(spark, warehouse, tmp_path, content):
    (tmp_path / "aliases.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        catalog_loads.load_aliases(
            warehouse, read_alias_csv(spark, tmp_path / "aliases.csv")
        )
    assert not warehouse.exists(catalog_loads.BRAND_ALIASES)


def test_alias_proposals_are_readable_as_alias_csv_after_rerun(
    spark, warehouse, awkward_dir, empty_dir
):
    suggest_brand_aliases(spark, empty_dir, warehouse.root.path)
    proposals_df = suggest_brand_aliases(spark, awkward_dir, warehouse.root.path)
    written_rows = rows(read_alias_csv(spark, warehouse.path("alias_proposals/000002")))
    assert written_rows == rows(proposals_df.select("marca_bruta", "suggested_marca"))
    assert ("ARVOO", "ARVO") in written_rows


def test_response_body_must_be_exactly_one_json_object(spark, tmp_path):
    # The synthetic suffixes mimic extra members of any JSON envelope that a parser might wrap the body in.
    valid_body = '{"modelos":[{"codigo":1,"nome":"A"}]}'
    suffixes = [
        "",
        " \n",
        ',"anos":[]',
        ",{}",
        "}",
        '],"anos":[1',
        ',{"_seal":1}]}',
        f'],"values":[{{}},{valid_body}',
    ]
    responses = [
        (i, datetime(2026, 5, 1), "1", 200, valid_body + suffix)
        for i, suffix in enumerate(suffixes)
    ]
    entries_df = queries.unwrap_brand_responses(
        spark, awkward_tables.write(tmp_path, brand_responses=responses)
    )
    assert rows(entries_df.select("response_id")) == [(0,), (1,)]
