"""End-to-end runs produce the same tables regardless of batching, interruptions and reruns."""

from dataclasses import replace
from datetime import date

import pytest

from hexleaf import cli
from hexleaf.config import Interval
from hexleaf.jobs import ingest, silver
from hexleaf.operators.runs import parse_stage_runs
from hexleaf.plans import statements
from hexleaf.sources.inputs import InputTables
from tests.builders import collect_tuples
from tests.comparison import run_sql

RUN_INTERVAL = Interval(date(2026, 9, 1), date(2026, 9, 4))


@pytest.fixture
def inputs(spark, odd_data_dir) -> InputTables:
    return InputTables(spark, odd_data_dir)


def run_reference_sql(query_name: str, inputs: InputTables):
    return run_sql(statements.load()[query_name], inputs.folder)


def get_logged_stage_runs(lake, stage: str, *columns: str) -> list[tuple]:
    return collect_tuples(
        parse_stage_runs(lake.log.lines()).filter(f"stage = '{stage}'"), *columns
    )


def test_cli_builds_lake_from_scratch(spark, lake, inputs, tmp_path, capsys):
    def run_cli(*command: str) -> int:
        return cli.main(
            [
                "--inputs",
                inputs.folder,
                "--lake",
                lake.root,
                "--today",
                "2026-09-05",
                *command,
            ],
            spark,
        )

    assert run_cli("catalog") == 0
    assert (
        run_cli("gate", "--start", "2026-09-02", "--end", "2026-09-03")
        == cli.EXIT_NOTHING_TO_DO
    )
    for command in (
        ["ingest"],
        ["grid", "--tile", "T"],
        ["measure"],
        ["merge"],
        ["compact"],
        ["models"],
        ["history"],
    ):
        assert run_cli(*command) == 0
    assert run_cli("check") == 0
    assert run_cli("export", str(tmp_path / "maps")) == 0
    assert (tmp_path / "maps/grid/tile=T/zones.tif").exists()
    assert (
        run_cli(
            "sql", "SELECT count(DISTINCT scene_id) || ' scenes' FROM fact_measurement"
        )
        == 0
    )
    measurement = (
        lake.silver.read().filter("year_month = '2026-08' AND valid_count > 0").first()
    )
    assert run_cli("series", str(measurement.cell_idx), "2026", "--version", "0") == 0
    output = capsys.readouterr().out
    assert (
        "3 scenes" in output
        and "|silver_merge|0 " in output
        and "|2026-08-01 |S2A_T_20260801_0_L2A|" in output
    )
