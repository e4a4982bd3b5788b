"""Tests for the monthly job and its CLI, using a small synthetic delivery."""

import json
import zipfile

import pytest

from carparc import cli
from carparc.models.marts import CONSOLIDATED_MART, MUNICIPALITY_MART
from carparc.plans import monthly
from carparc.plans.monthly import run_monthly_build
from carparc.plans.run_log import RunLog
from carparc.sources.warehouse import Warehouse
from tests.awkward_tables import HEADER
from tests.comparison import rows

DUMPS = {
    "maio_2026": [
        "VZ;PORTO;AV/LUMO GZ 1.0;2010; 7.0",
        'KT;VILA;"I/ARVO LUMO\nBLINDADO";2010; 2.0',
        "VZ;PORTO;AV/MOTO 125;2010; 50.0",
        "VZ;PORTO;AV/LUMO;Sem Informação; 9.0",
        "VZ;PORTO;AV/LUMO;2010",
    ],
    "junho_2026": ["VZ;PORTO;AV/MINO;2020; 4.0"],
}
VERSIONS = [
    "Lumo GZ 1.0 70cv Flex",
    "Lumo Sport 1.6 101cv Gasolina",
    "Mino 0.5 15cv Gasolina",
]
EXPECTED_MAY_ROW = (
    "ARVO",
    "LUMO",
    2010,
    9,
    "1.0; 1.6",
    "Flex; Gasolina",
    85.5,
    "maio_2026",
)
EXPECTED_JUNE_ROW = ("ARVO", "MINO", 2020, 4, "0.5", "Gasolina", 15.0, "junho_2026")
ALL_TASKS = ("load_fleet", "load_catalog", "load_aliases", "build_marts", "test_marts")


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    for name in ("dumps", "archives", "catalog"):
        (source_dir / name).mkdir(parents=True)
    for month, records in DUMPS.items():
        dump_path = source_dir / "dumps" / f"fleet_{month}.TXT"
        dump_path.write_text("\n".join([HEADER, *records, ""]), "utf-8")
        with zipfile.ZipFile(
            source_dir / "archives" / f"fleet_{month}.zip", "w"
        ) as archive:
            archive.write(dump_path, dump_path.name)
    versions = [{"codigo": code, "nome": name} for code, name in enumerate(VERSIONS)]
    catalog_payload = {
        "marcas": [{"codigo": "1", "nome": "Arvo"}],
        "modelos": {"1": versions},
    }
    (source_dir / "catalog" / "pull.json").write_text(json.dumps(catalog_payload))
    (source_dir / "aliases.csv").write_text(
        "marca_bruta,marca_padrao\nARVO,ARVO\nAV,ARVO\n"
    )
    return source_dir


@pytest.fixture
def build(spark, source, warehouse):
    def run(months=("maio_2026",), **options):
        return run_monthly_build(
            spark, months, str(source), warehouse.root.path, retry_wait=0, **options
        )

    return run


def test_run_builds_and_validates_marts_and_registers_views(spark, build, warehouse):
    result = build()
    assert result.tasks_run == ALL_TASKS
    assert rows(warehouse.read(CONSOLIDATED_MART)) == [EXPECTED_MAY_ROW]
    assert rows(warehouse.read(MUNICIPALITY_MART).select("uf", "qtd_veiculos")) == [
        ("KT", 2),
        ("VZ", 7),
    ]
    assert result.tests.passed and result.tests.report.count() == 10
    views = ("staged_fleet", "staged_catalog", "model_specs", "fleet_in_scope")
    assert [spark.table(view).count() for view in views] == [4, 3, 2, 2]


def test_resuming_after_each_stage_runs_each_task_once(build, warehouse):
    tasks_per_run = [build(stop_after=stage).tasks_run for stage in monthly.STAGES]
    assert tasks_per_run == list(monthly.STAGES.values())
    final_result = build()
    assert final_result.tasks_run == () and final_result.tests.passed
    assert rows(warehouse.read(CONSOLIDATED_MART)) == [EXPECTED_MAY_ROW]


def test_failure_between_mart_writes_is_retried_twice_then_resumed(
    build, warehouse, monkeypatch
):
    attempts, original_replace = [], Warehouse.replace

    def fail_on_consolidated_mart(self, table, *args, **kwargs):
        if table == CONSOLIDATED_MART:
            attempts.append(table)
            raise OSError("made-up outage")
        return original_replace(self, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up outage"):
        patch.setattr(Warehouse, "replace", fail_on_consolidated_mart)
        build()
    assert len(attempts) == 3 and not warehouse.exists(CONSOLIDATED_MART)
    assert build().tasks_run == ("build_marts", "test_marts")
    assert rows(warehouse.read(CONSOLIDATED_MART)) == [EXPECTED_MAY_ROW]


def test_failed_fleet_load_still_loads_catalog_and_skips_downstream_tasks(
    build, warehouse
):
    with pytest.raises(FileNotFoundError, match="julho_2026"):
        build(["julho_2026"])
    assert warehouse.tables() == ["catalog_versions", "unreadable_documents"]


def test_changed_source_files_rerun_landing_stage(build, source):
    build(stop_after="landing")
    (source / "dumps" / "more_maio_2026.TXT").write_text(f"{HEADER}\n", "utf-8")
    assert build(stop_after="landing").tasks_run == ("load_fleet", "load_catalog")


def test_run_log_records_attempts_and_resets_after_finish(warehouse):
    errors = [OSError("made-up outage")]

    def flaky_task():
        if errors:
            raise errors.pop()

    assert RunLog(warehouse.root, "same").run_once(
        "task", flaky_task, retries=2, retry_wait=0
    )
    resumed_log = RunLog(warehouse.root, "same")
    assert [attempt["outcome"] for attempt in resumed_log.attempts("task")] == [
        "failed",
        "succeeded",
    ]
    assert not resumed_log.run_once("task", flaky_task, retries=2, retry_wait=0)
    resumed_log.finish()
    assert RunLog(warehouse.root, "same").attempts("task") == []


def test_cli_samples_builds_checks_and_queries(spark, source, tmp_path, capsys):
    output_dir = str(tmp_path / "tables")
    save_path = str(tmp_path / "saved")
    assert cli.main(["profile", str(source / "dumps")]) == 0
    assert "Sem Informação" in capsys.readouterr().out
    assert cli.main(["sample", str(source), "--one-in", "2"]) == 0
    assert cli.main(["build", str(source), output_dir, "--dump", "sample"]) == 1
    assert cli.main(["check", output_dir]) == 1
    capsys.readouterr()
    assert (
        cli.main(
            [
                "sql",
                output_dir,
                "SELECT sum(qtd_veiculos) AS cars FROM consolidated_mart",
            ]
        )
        == 0
    )
    assert "|11 " in capsys.readouterr().out
    assert cli.main(["query", "top_models", output_dir, "--save", save_path]) == 0
    assert rows(
        spark.read.parquet(save_path).select("modelo_base", "qtd_veiculos")
    ) == [("LUMO", 7), ("MINO", 4)]


def test_cli_refreshes_one_month_and_lists_superseded_folders(
    spark, source, warehouse, capsys
):
    output_dir = warehouse.root.path
    assert (
        cli.main(
            ["build", str(source), output_dir, "--months", "maio_2026", "--by-header"]
        )
        == 0
    )
    may_files = warehouse.read(CONSOLIDATED_MART).inputFiles()
    lines_with_extra_column = [
        f"{record};Extra\n" for record in (HEADER, *DUMPS["junho_2026"])
    ]
    (source / "dumps" / "fleet_junho_2026.TXT").write_text(
        "".join(lines_with_extra_column), "utf-8"
    )
    assert (
        cli.main(
            [
                "refresh",
                str(source),
                output_dir,
                "--months",
                "junho_2026",
                "--by-header",
            ]
        )
        == 1
    )
    assert rows(warehouse.read(CONSOLIDATED_MART)) == [
        EXPECTED_MAY_ROW,
        EXPECTED_JUNE_ROW,
    ]
    assert warehouse.read(CONSOLIDATED_MART, ["maio_2026"]).inputFiles() == may_files
    capsys.readouterr()
    assert cli.main(["superseded", output_dir]) == 0
    replaced_tables = {
        folder.split("/")[-3] for folder in capsys.readouterr().out.splitlines()
    }
    assert replaced_tables == {"dump_layouts", "mart_test_failures", "mart_test_report"}


def test_missing_source_exit_code_differs_from_data_test_failure(
    spark, tmp_path, caplog
):
    assert cli.main(["build", str(tmp_path / "nowhere"), str(tmp_path / "tables")]) == 2
    assert "source not found" in caplog.text
