"""Tests for table versioning, schema evolution, merges and compaction, including failed writes."""

from datetime import date
from pathlib import Path

import pytest

from hexleaf.files import Folder, SequentialJsonFiles
from hexleaf.jobs import compaction, warehouse
from hexleaf.jobs.lake import Lake
from hexleaf.jobs.merging import merge_into, overwrite_changed_partitions
from hexleaf.operators.silver import MEASUREMENT_KEY, get_current_silver
from hexleaf.sources.tables import Partitioning, SchemaMismatchError
from tests.builders import make_df, load, collect_dicts, collect_tuples
from tests.comparison import assert_same_rows


def silver(spark, *loads):
    return get_current_silver(make_df(spark, "measurement_loads", loads)).checkpoint()


def test_append_rejects_type_conflicts_and_adds_new_columns_when_allowed(spark, lake):
    table = lake.table("t")
    table.append(make_df(spark, "k int, v double", [(1, 0.5)]))
    files_before = set(Path(table.path).rglob("*.parquet"))
    new_column_df = make_df(spark, "note string, k int", [("new", 3)])
    with pytest.raises(SchemaMismatchError, match="column v is double"):
        table.append(
            make_df(spark, "k int, v string", [(2, "text")]), allow_new_columns=True
        )
    with pytest.raises(SchemaMismatchError, match="column note"):
        table.append(new_column_df)
    assert set(Path(table.path).rglob("*.parquet")) == files_before
    assert collect_tuples(table.append(new_column_df, allow_new_columns=True)) == [
        (1, 0.5, None),
        (3, None, "new"),
    ]
    assert collect_tuples(table.read(version=0)) == [(1, 0.5)]


def test_failed_write_keeps_previous_version_current(spark, lake):
    table = lake.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id")
        )
    assert collect_tuples(table.read()) == [(0,), (1,), (2,)]


def test_merge_upserts_across_partitions_and_preserves_unaffected_partitions(
    spark, lake
):
    table = lake.silver
    initial_df = silver(
        spark,
        load("a", 1, "2025-05-01"),
        load("b", 1, "2025-06-30"),
        load("c", 1, "2025-07-01"),
    )
    assert merge_into(table, initial_df, MEASUREMENT_KEY).counts == (0, 3)
    may_folders = table.version().folders["2025-05"]

    updates_df = silver(
        spark, load("b", 1, "2025-07-01", ndvi=None), load("b", 2, "2025-07-01")
    )
    assert merge_into(table, updates_df, MEASUREMENT_KEY).counts == (1, 1)
    assert merge_into(table, updates_df, MEASUREMENT_KEY).counts == (2, 0)
    assert merge_into(table, updates_df.limit(0), MEASUREMENT_KEY).counts == (0, 0)
    with pytest.raises(ValueError, match="repeat a key"):
        merge_into(table, updates_df.union(initial_df), MEASUREMENT_KEY)

    assert collect_tuples(
        table.read(), "scene_id", "cell_idx", "year_month", "ndvi_mean"
    ) == [
        ("a", 1, "2025-05", 0.5),
        ("b", 1, "2025-07", None),
        ("b", 2, "2025-07", 0.5),
        ("c", 1, "2025-07", 0.5),
    ]
    assert table.version().folders["2025-05"] == may_folders
    assert table.version().number == 1


def test_merge_returns_changed_keys_and_rewrites_only_their_partitions(spark, lake):
    table = lake.table("t", Partitioning("tens", "string(k div 10)"))
    schema = "k int, v string"
    table.replace(
        make_df(
            spark,
            schema,
            [(1, None), (2, "a"), (10, "a"), (20, "a"), (21, "a"), (30, "a")],
        )
    )
    batch_df = make_df(
        spark,
        schema,
        [(1, None), (2, "a"), (10, None), (20, "drop"), (31, "a"), (99, "drop")],
    )
    result = merge_into(table, batch_df, ["k"], delete_where="v <=> 'drop'")
    changes_df = result.changes.selectExpr(
        "k", "before.k AS a", "before.v AS b", "after.k AS c", "after.v AS d"
    )
    assert collect_tuples(changes_df) == [
        (10, 10, "a", 10, None),
        (20, 20, "a", None, None),
        (31, None, None, 31, "a"),
    ]
    assert collect_tuples(table.read(), "k") == [(1,), (2,), (10,), (21,), (30,), (31,)]
    assert table.version().folders_of() & table.version(
        0
    ).folders_of() == table.version(0).folders_of(["0", "3"])
    files_before = set(Path(table.path).rglob("*"))
    assert (
        merge_into(table, batch_df, ["k"], delete_where="v <=> 'drop'").rows_changed
        == 0
    )
    assert set(Path(table.path).rglob("*")) == files_before


def test_noop_updates_and_deletes_supersede_earlier_loads(spark, lake):
    def merge_load(ndvi: float, load_no: int, delete_where: str = "false") -> int:
        df = silver(spark, load("a", 1, ndvi=ndvi, load_no=load_no)).selectExpr(
            "*", f"{load_no}L AS load_no"
        )
        return merge_into(
            lake.silver, df, MEASUREMENT_KEY, "load_no", delete_where
        ).rows_changed

    assert [merge_load(0.5, 1), merge_load(0.5, 3), merge_load(0.25, 2)] == [
        1,
        0,
        0,
    ] and lake.silver.version().number == 0
    assert [merge_load(0.5, 1, "true"), merge_load(0.5, 3), merge_load(0.75, 4)] == [
        1,
        0,
        1,
    ]
    assert collect_tuples(lake.silver.read(), "ndvi_mean", "load_no") == [(0.75, 4)]


def test_only_changed_partitions_are_overwritten(spark, lake):
    table = lake.table("t", Partitioning("tens", "string(k div 10)"))
    old_rows = [(1, None), (10, "a"), (11, "a"), (20, "a"), (30, "a")]
    new_rows = [(1, None), (10, "a"), (11, None), (20, "a"), (20, "a"), (40, "a")]
    overwrite_changed_partitions(table, make_df(spark, "k int, v string", old_rows))
    for _ in range(2):
        assert (
            collect_tuples(
                overwrite_changed_partitions(
                    table, make_df(spark, "k int, v string", new_rows)
                )
            )
            == new_rows
        )
    assert table.version().number == 1
    assert table.version().folders_of() & table.version(
        0
    ).folders_of() == table.version(0).folders_of(["0"])
    assert collect_tuples(
        overwrite_changed_partitions(table, make_df(spark, "k int, v int", [(1, 2)]))
    ) == [(1, 2)]
    assert overwrite_changed_partitions(
        table, make_df(spark, "k int, v int", [])
    ).isEmpty()


def test_single_day_merge_does_not_read_data_files_in_other_partitions(spark, lake):
    history = [
        load(f"s{n}", cell, f"{2025 + n // 12}-{n % 12 + 1:02d}-05")
        for n in range(20)
        for cell in (1, 2)
    ]
    lake.silver.replace(silver(spark, *history))
    data_files = Path(lake.silver.path).glob("data/*/*/*.parquet")
    file_backups = {
        path: path.read_bytes()
        for path in data_files
        if "2026-08" not in path.parent.name
    }
    assert len(file_backups) == 19
    for path in file_backups:
        path.write_bytes(b"corrupted on purpose")

    reloaded_df = silver(spark, load("s19", 1, "2026-08-05", 0.25))
    assert merge_into(lake.silver, reloaded_df, MEASUREMENT_KEY).counts == (1, 0)
    folders_before = lake.silver.version().folders_of()
    assert merge_into(
        lake.silver, silver(spark, load("new", 1, "2026-08-06")), MEASUREMENT_KEY
    ).counts == (0, 1)
    assert folders_before < lake.silver.version().folders_of()

    for path, content in file_backups.items():
        path.write_bytes(content)
    assert lake.silver.read().count() == 41
    assert collect_tuples(
        lake.silver.read().filter("ndvi_mean = 0.25"), *MEASUREMENT_KEY
    ) == [("s19", 1)]


def test_merge_writes_one_file_per_partition_when_broadcast_is_disabled(
    spark, tmp_path
):
    no_broadcast_spark = spark.newSession()
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = Lake(no_broadcast_spark, str(tmp_path)).silver
    rows = [
        load(f"s{month}", cell, f"2025-0{month}-01")
        for month in (5, 6)
        for cell in range(200)
    ]
    table.replace(silver(no_broadcast_spark, *rows))
    assert merge_into(
        table, silver(no_broadcast_spark, *rows[::2]), MEASUREMENT_KEY
    ).counts == (200, 0)
    assert table.read().count() == 400 and len(table.read().inputFiles()) == 2


def test_latest_version_is_found_for_any_file_count(spark, tmp_path):
    version_files = SequentialJsonFiles(Folder(spark, str(tmp_path)))
    for version in range(18):
        assert version_files.count() == version
        version_files.add(version, "{}")


def test_rows_before_lookback_cutoff_are_skipped_until_full_refresh(spark, lake):
    def get_scene_ids(fact_df):
        return [scene_id for (scene_id,) in collect_tuples(fact_df, "scene_id")]

    initial_loads = [
        load("newest", 1, "2025-07-31"),
        load("clouded later", 1, "2025-07-30"),
    ]
    assert get_scene_ids(warehouse.update_fact(lake, silver(spark))) == []
    assert get_scene_ids(
        warehouse.update_fact(lake, silver(spark, *initial_loads))
    ) == ["clouded later", "newest"]
    assert warehouse.get_lookback_cutoff(lake) == date(2025, 7, 1)

    late_loads = [load("clouded later", 1, "2025-07-30", counts=(20, 20, 0), load_no=2)]
    late_loads += [
        load("on the cutoff", 1, "2025-07-01"),
        load("too old", 1, "2025-06-30"),
    ]
    current_df = silver(spark, *initial_loads, *late_loads).selectExpr(
        "*", "'added' AS note"
    )
    assert collect_tuples(
        warehouse.update_fact(lake, current_df), "scene_id", "note"
    ) == [
        ("clouded later", None),
        ("newest", "added"),
        ("on the cutoff", "added"),
    ]
    assert get_scene_ids(
        warehouse.update_fact(lake, current_df, full_refresh=True)
    ) == ["newest", "on the cutoff", "too old"]


@pytest.fixture
def fragmented(spark, lake):
    large_month_loads = (
        load(f"s{scene}", cell, ndvi=hash((scene, cell)) % 997 / 997)
        for scene in range(40)
        for cell in range(300)
    )
    df = silver(spark, *large_month_loads, load("quiet", 1, "2025-01-01"))
    return lake.silver.replace(df.repartition(6, "scene_id"), rebalance=False)


def test_compaction_splits_large_partition_into_disjoint_cell_ranges(lake, fragmented):
    small_month, large_month = collect_dicts(
        compaction.compact(lake.silver, target_file_bytes=20_000).orderBy("year_month")
    )
    assert_same_rows(lake.silver.read(), fragmented)
    assert (
        small_month["files_after"]
        == 1
        < large_month["files_after"]
        < large_month["files_before"]
    )
    assert (
        large_month["n_rows"],
        large_month["n_cells"],
        large_month["max_files_per_cell"],
    ) == (12_000, 300, 1)


def test_compacting_one_partition_does_not_rewrite_other_partitions(lake, fragmented):
    july_folders = lake.silver.version().folders["2025-07"]
    assert collect_tuples(
        compaction.compact(lake.silver, months=["2025-01"]), "year_month"
    ) == [("2025-01",)]
    assert lake.silver.version().folders["2025-07"] == july_folders
    assert_same_rows(lake.silver.read(), fragmented)


def test_compaction_keeps_each_cells_rows_in_one_file_per_partition(
    spark, lake, fragmented
):
    cells_df = make_df(spark, "cell_idx bigint", [(1,), (999,)])
    counts_by_cell = {
        row[0]: row[1:]
        for row in collect_tuples(
            compaction.compact_and_count(lake.silver, cells_df, 20_000)
        )
    }
    assert len(counts_by_cell) == 301 and counts_by_cell[999] == (0, 0, 0, 0, 0)
    assert (counts_by_cell[0], counts_by_cell[1]) == (
        (40, 40, 1, 6, 1),
        (41, 41, 2, 7, 2),
    )
    assert compaction.count_cell_rows(lake.silver, 1) == 41


def test_compaction_handles_empty_table(spark, lake):
    lake.silver.replace(silver(spark))
    assert compaction.compact(lake.silver).isEmpty()


def test_compaction_aborts_if_rows_would_be_lost(lake, fragmented, monkeypatch):
    monkeypatch.setattr(
        compaction,
        "_clustered",
        lambda table, files: table.read().filter("scene_id != 's7'"),
    )
    with pytest.raises(RuntimeError, match="would change its rows"):
        compaction.compact(lake.silver)
    assert lake.silver.version().number == 0
