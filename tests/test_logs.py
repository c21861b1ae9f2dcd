"""Tests for the run log and commit logs. All lines are synthetic, and many are intentionally malformed."""

import json
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from hexleaf.jobs.warehouse import write_stage_runs
from hexleaf.operators import commit_log, runs
from tests.builders import at, cell, make_df, collect_dicts, collect_tuples


def test_parses_valid_json_objects_and_quarantines_other_lines(spark, lake):
    valid = ['{"stage": "a"}', "{}", ' {"stage": "x", "stage": "a"}\n']
    invalid = [
        "",
        '{"stage": "a", ',
        '{"stage": "a"}{"stage": "b"}',
        '{"stage": "a"} x',
        '{"stage": "a"},{}',
        "null",
        "5",
    ]
    invalid += [
        '[{"stage": "a"}]',
        "{'stage': 'a'}",
        '{"seconds": NaN}',
        '{"stage": "a"}]',
        '{"stage": "a",}',
    ]
    stage_runs = write_stage_runs(
        lake, make_df(spark, "stage_log", enumerate(valid + invalid))
    )
    assert collect_tuples(stage_runs, "line_id", "stage") == [
        (0, "a"),
        (1, None),
        (2, "a"),
    ]
    assert collect_tuples(lake.quarantine("log_lines").read()) == list(
        enumerate(invalid, len(valid))
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    entry = {
        "ts": "2026-09-01",
        "run_id": 7,
        "Stage": "x",
        "seconds": 3,
        "status": " ok\té",
        "start": "2026-09-01",
    }
    entry |= {
        "end": "2026-9-2",
        "scenes": 2.5,
        "bands_written": 4.0,
        "bands_skipped": "1",
        "rows_out": 2**63,
    }
    entry |= {"rows_updated": True, "rows_inserted": 2**63 - 1, "detail": {"nested": 1}}
    (row,) = collect_dicts(
        runs.parse_stage_runs(make_df(spark, "stage_log", [(1, json.dumps(entry))]))
    )
    assert {name: value for name, value in row.items() if value is not None} == {
        "line_id": 1,
        "seconds": 3.0,
        "status": " ok\té",
        "interval_start": date(2026, 9, 1),
        "bands_written": 4,
        "rows_inserted": 2**63 - 1,
    }


def test_failed_stage_logs_counters_and_reraises(lake):
    assert lake.log.lines().isEmpty()
    lake.log.record("ingest", 12.34, "ok", scenes=3)
    scheduled_log = replace(lake, run_id="daily/2026-09-01T12:00").log
    with pytest.raises(ZeroDivisionError), scheduled_log.stage("silver_merge") as entry:
        entry["rows_updated"] = 1
        raise ZeroDivisionError

    actual = collect_tuples(
        runs.parse_stage_runs(lake.log.lines()),
        "stage",
        "run_id",
        "status",
        "seconds",
        "rows_updated",
    )
    assert actual == [
        ("ingest", "manual", "ok", 12.3, None),
        ("silver_merge", scheduled_log.run_id, "error", 0.0, 1),
    ]
    assert list(scheduled_log.last_entries()) == ["silver_merge"]


def test_latest_attempt_determines_outcome_when_timestamps_tie(
    spark, lake, monkeypatch
):
    log = replace(lake, run_id="nightly").log
    fixed_metadata = {
        "ts": "2026-09-01T00:00:00Z",
        "run_id": "nightly",
        "stage": "ingest",
    }
    monkeypatch.setattr(type(log), "_stamp", lambda *_: fixed_metadata)
    log.record("ingest", 0, "ok")
    log.record_each(
        "ingest",
        spark.range(50, numPartitions=3).selectExpr(
            "'skip' AS status", "id % 40 AS scenes"
        ),
    )
    log.record("ingest", 0, "error", detail="a much longer line " * 50)
    stage_runs = runs.parse_stage_runs(log.lines())
    assert [
        status for _, status in collect_tuples(stage_runs, "line_id", "status")
    ] == ["ok", *["skip"] * 50, "error"]
    assert stage_runs.select("line_id").distinct().count() == 52
    assert collect_tuples(runs.summarize_runs(stage_runs), "outcome") == [("error",)]


def test_alerts_use_inclusive_seven_day_lookback_and_require_both_duration_thresholds(
    spark,
):
    def make_line(stage, seconds, ts="2026-09-24T00:00:00Z", status="ok"):
        return json.dumps(
            {"ts": ts, "stage": stage, "seconds": seconds, "status": status}
        )

    lines = [
        make_line("slow", 90.4),
        make_line("slow", 90.3),
        make_line("slow", 500, "2026-09-23T23:59:59Z"),
        make_line("quick", 60),
    ]
    lines += [
        make_line("x", 1, status="error"),
        make_line("x", 1, "2026-09-24T00:59:59+01:00", "error"),
    ]
    lines += [make_line("slow", 30.1), make_line("quick", 1)] * 9
    stage_runs = runs.parse_stage_runs(make_df(spark, "stage_log", enumerate(lines)))
    assert collect_tuples(runs.slow_stages(stage_runs), "line_id", "med_seconds") == [
        (0, 30.1)
    ]
    assert collect_tuples(runs.failed_stages(stage_runs), "line_id") == [(4,)]


def test_long_commit_log_replay_matches_sequential_reference(spark):
    rng = np.random.default_rng(9)
    lines, live_files, expected_totals = [], {}, []
    for commit_no in np.unique(rng.integers(0, 9000, 120)).tolist():
        for line_no in range(3):
            path = f"f{rng.choice([0, 0, 0, *range(9)])}"
            min_cell, max_cell = (
                None if rng.random() < 0.1 else int(rng.integers(0, 10)) * 9000
                for _ in range(2)
            )
            if rng.random() < 0.7:
                stats = json.dumps(
                    {
                        "minValues": {"cell_idx": min_cell},
                        "maxValues": {"cell_idx": max_cell},
                    }
                )
                live_files[path] = (commit_no, min_cell, max_cell)
                action = {"add": {"path": path, "size": commit_no, "stats": stats}}
            else:
                live_files.pop(path, None)
                action = {"remove": {"path": path}, "add": {"path": path}}
            lines.append(("T", commit_no, line_no, json.dumps(action)))
        expected_totals.append(
            (commit_no, len(live_files), sum(size for size, *_ in live_files.values()))
        )
    actions = commit_log.parse_actions(make_df(spark, "commit_log", lines))
    assert (
        collect_tuples(
            commit_log.summarise_commits(actions),
            "commit_no",
            "live_after",
            "bytes_after",
        )
        == expected_totals
    )

    cells = range(0, 90_000, 4500)
    file_sizes = {
        n: [
            size
            for size, *bounds in live_files.values()
            if None in bounds or bounds[0] <= n <= bounds[1]
        ]
        for n in cells
    }
    actual = commit_log.count_files_to_read(
        commit_log.get_live_files(actions),
        make_df(spark, "grid_cells", map(cell, cells)),
    )
    assert collect_tuples(actual) == [
        (n, "T", len(live_files), len(sizes), sum(sizes))
        for n, sizes in file_sizes.items()
    ]


def test_malformed_and_no_op_actions_are_counted_without_changing_table_state(spark):
    lines = [
        '{"commitInfo": {}}',
        '{"commitInfo": {"operation": "LATER"}}',
        '{"add": {"path": 5}}',
        '{"add": null}',
    ]
    lines += [
        '{"add": {"path": "a.parquet", "size": 1.5, "stats": "{\\"minValues\\""}}',
        "{}",
        "",
        '{"remove": {"pa',
    ]
    lines += ['{"remove": {"path": "b.parquet"}}']
    actions = commit_log.parse_actions(
        make_df(
            spark, "commit_log", [("T", 0, n, line) for n, line in enumerate(lines)]
        )
    )
    assert collect_tuples(commit_log.summarise_commits(actions)) == [
        ("T", 0, "?", 3, 1, 2, 3, 1, 0)
    ]
    assert collect_tuples(commit_log.get_live_files(actions)) == [
        ("T", "a.parquet", 0, None, None, None)
    ]

    object_keys = [
        "silver/tile=T/a.parquet",
        "silver/tile=T/b.parquet",
        "silver/tile=U/b.parquet",
    ]
    listing = make_df(
        spark, "object_listing", [(key, 1, at("2026-09-30")) for key in object_keys]
    )
    assert collect_tuples(
        commit_log.find_orphan_files(listing, actions, at("2026-10-01")), "reason"
    ) == [("uncommitted",)]
    assert commit_log.find_orphan_files(
        listing, actions, at("2026-10-01"), timedelta(days=1)
    ).isEmpty()
