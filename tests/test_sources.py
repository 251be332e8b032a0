import json
import random
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from canlake import schemas, session, workspace
from canlake.operators import joins
from canlake.operators.values import collect_distinct_values
from canlake.sources import listing, logs, snapshots, store, tables, text_files
from canlake.sources.filesystem import Locations
from canlake.sources.served import PublishedStore
from canlake.sources.store import FileStore, KeyedStore, Store
from tests.support import (
    SimulatedCrash,
    get_physical_plan,
    collect_sorted_rows,
    stop_in_load,
)

ROW_SCHEMA = schemas.make_schema(file_name=schemas.STRING, value=schemas.BIGINT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), ROW_SCHEMA)


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_store_starts_empty_and_supports_append_and_overwrite(
    spark, tmp_path, rows, table_format
):
    table = Store(spark, str(tmp_path), ROW_SCHEMA, ["file_name"], table_format)
    assert collect_sorted_rows(table.read()) == []
    table.append(rows(("007", 1), ("a b/c=d", 2)))
    table.append(rows())
    load = table.append(rows(("007", 1)))
    assert collect_sorted_rows(table.read()) == [("007", 1), ("007", 1), ("a b/c=d", 2)]
    assert collect_sorted_rows(table.read_load(load)) == [("007", 1)]
    table.overwrite(table.read().distinct())
    assert collect_sorted_rows(table.read()) == [("007", 1), ("a b/c=d", 2)]


def test_format_with_transaction_log_is_written_as_single_table(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(store, "LOGGED_FORMATS", {"orc"})
    table = FileStore(spark, str(tmp_path), ROW_SCHEMA, table_format="orc")
    table.append(rows(("a", 1)))
    table.overwrite(rows(("b", 2)))
    table.append(rows(("c", 3)))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.orc(f"{tmp_path}/table"), *ROW_SCHEMA.names)
        == [("b", 2), ("c", 3)]
    )


@pytest.mark.parametrize("write", ["append", "overwrite", "replace_files"])
def test_uncommitted_load_leaves_store_unchanged(spark, tmp_path, rows, write):
    table = FileStore(spark, str(tmp_path), ROW_SCHEMA)
    table.append(rows(("a", 1)))
    with stop_in_load(table.path), pytest.raises(SimulatedCrash):
        getattr(table, write)(rows(("a", 2), ("b", 2)))
    table.append(rows(("c", 3)))
    assert collect_sorted_rows(table.read()) == [("a", 1), ("c", 3)]
    assert collect_sorted_rows(table.files()) == [("a", 1), ("c", 1)]


def test_load_becomes_obsolete_only_after_later_load_commits(spark, tmp_path, rows):
    table = Store(spark, str(tmp_path), ROW_SCHEMA)
    table.append(rows(("a", 1)))
    with stop_in_load(table.path), pytest.raises(SimulatedCrash):
        table.overwrite(rows(("b", 2)))
    assert table.obsolete_folders() == []
    table.overwrite(rows(("b", 2)))
    assert table.obsolete_folders() == [
        f"{tmp_path}/_loads/load_no={load_no}" for load_no in (1, 2)
    ]


def test_append_is_idempotent_per_token(spark, tmp_path, rows):
    table = Store(spark, str(tmp_path), ROW_SCHEMA)
    assert table.append(rows(("a", 1)), "batch.1") == table.append(
        rows(("a", 2)), "batch.1"
    )
    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_rejects_missing_column(spark, tmp_path, rows):
    with pytest.raises(AnalysisException):
        Store(spark, str(tmp_path), ROW_SCHEMA).append(rows(("a", 1)).drop("value"))


def test_replace_files_replaces_whole_files_and_allows_later_appends(
    spark, tmp_path, rows
):
    table = FileStore(spark, str(tmp_path), ROW_SCHEMA)
    table.append(rows(("a", 1), ("a", 2), ("b", 3)))
    table.replace_files(rows(("a", 4), ("c", 5)))
    table.append(rows(("a", 6)))
    assert collect_sorted_rows(table.read()) == [("a", 4), ("a", 6), ("b", 3), ("c", 5)]
    assert collect_sorted_rows(table.files()) == [("a", 2), ("b", 1), ("c", 1)]
    assert collect_sorted_rows(
        table.read_files(rows(("a", 0), ("a", 0), ("x", 0)))
    ) == [("a", 4), ("a", 6)]
    assert collect_sorted_rows(table.read_files(rows(("x", 0)))) == []


def test_read_files_prunes_unrelated_loads(spark, tmp_path, rows):
    table = FileStore(spark, str(tmp_path), ROW_SCHEMA)
    for name in "abc":
        table.append(rows((name, 1)))
    assert {
        file.split("/")[-2] for file in table.read_files(rows(("b", 0))).inputFiles()
    } == {"load_no=2"}


def test_incremental_read_uses_key_lookup_only_for_shared_loads(spark, tmp_path, rows):
    table = FileStore(spark, str(tmp_path), ROW_SCHEMA)

    def read_changed_values(load_no):
        changed_df = table.read_files(table.changed_since(load_no), since=load_no)
        assert collect_sorted_rows(changed_df) == collect_sorted_rows(
            table.read_keys(table.changed_since(load_no))
        )
        return [value for _, value in collect_sorted_rows(changed_df)]

    def uses_key_lookup(load_no):
        with mock.patch.object(table, "read_keys") as mock_read_keys:
            table.read_files(table.changed_since(load_no), since=load_no)
        return mock_read_keys.called

    table.append(rows(("a", 1), ("a", 1), ("", 2), (None, 3), ("b", 4)))
    assert read_changed_values(0) == [2, 1, 1, 4] and not uses_key_lookup(0)
    table.append(rows(("c", 5), (None, 6)))
    assert read_changed_values(1) == [5] and not uses_key_lookup(1)
    table.append(rows(("a", 7)))
    assert read_changed_values(2) == [1, 1, 7] and uses_key_lookup(2)
    table.replace_files(rows(("a", 8), ("d", 9)), cleared=rows(("b", 0)))
    assert read_changed_values(3) == [8, 9] and not uses_key_lookup(3)
    assert read_changed_values(1) == [8, 5, 9] and not uses_key_lookup(1)
    table.replace_files(rows(), cleared=rows(("d", 0)))
    assert read_changed_values(3) == [8] and uses_key_lookup(3)
    assert read_changed_values(4) == read_changed_values(5) == []


def test_published_store_incremental_read_finds_moved_files(spark, tmp_path, rows):
    table = PublishedStore(
        spark,
        str(tmp_path),
        ROW_SCHEMA,
        ["file_name"],
        database="shelf",
        table="changed",
    )
    table.append(rows(("a", 1)))
    table.append(rows(("b", 2)))
    assert collect_sorted_rows(table.read_files(table.changed_since(1), since=1)) == [
        ("b", 2)
    ]


def test_read_overlapping_prunes_loads_by_file_and_time_range(spark, tmp_path, rows):
    table = FileStore(spark, str(tmp_path), ROW_SCHEMA, time="value")
    table.append(rows(("a", 1), ("a", 5), ("b", None)))
    table.append(rows(("a", 6), ("a", 9), ("b", 7)))
    assert collect_sorted_rows(table.read_overlapping(rows(("a", 9), ("a", 12)))) == [
        ("a", 6),
        ("a", 9),
    ]
    assert collect_sorted_rows(table.read_overlapping(rows(("b", None)))) == [
        ("b", None)
    ]
    assert (
        collect_sorted_rows(table.read_overlapping(rows(("a", 10))))
        == collect_sorted_rows(table.read_overlapping(rows()))
        == []
    )


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, tmp_path, rows):
    table = KeyedStore(spark, str(tmp_path), ROW_SCHEMA, keys=["file_name"])
    table.upsert(rows(("a", 1), ("a", 2), (None, 3), ("b", 4)))
    table.upsert(rows(("a", 5), (None, 6)))
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5), ("b", 4)]
    table.upsert(rows(("b", 7)))
    assert collect_sorted_rows(table.read()) == [(None, 6), ("a", 5), ("b", 7)]
    assert table.obsolete_folders() == [f"{tmp_path}/_loads/load_no=1"]
    assert "Exchange hashpartitioning" not in get_physical_plan(table.read(), "simple")


def test_index_compaction_preserves_change_history(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(store, "INDEX_FAN_IN", 2)
    table, expected = FileStore(spark, str(tmp_path), ROW_SCHEMA), {}
    for i, (name, removed) in enumerate(zip("abacdbefa", "xxxxcxxdx")):
        table.replace_files(rows((name, i)), cleared=rows((removed, 0)))
        expected = {
            key: value
            for key, value in (expected | {name: i}).items()
            if key != removed
        }
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert collect_sorted_rows(table.changed_since(6)) == [(name,) for name in "adefx"]
    assert {file.split("/")[-2] for file in table.files().inputFiles()} == {"8", "9"}


def test_store_with_many_snapshots_opens_with_few_filesystem_calls(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_snapshots").mkdir()
    for version in range(1, 3_001):
        (tmp_path / "_snapshots" / f"{version}.json").write_text(
            json.dumps({"last": version // 2})
        )
    mock_exists = mock.Mock(wraps=snapshots.exists)
    monkeypatch.setattr(snapshots, "exists", mock_exists)
    loads = Store(spark, str(tmp_path), ROW_SCHEMA).loads()
    assert (
        len(loads) == 1_500
        and mock_exists.call_count < 25
        and len(store._get_index_segments(loads)) < 20
    )


@pytest.mark.parametrize("limit", [1, 100])
def test_filter_by_values_uses_predicate_pushdown(
    spark, tmp_path, rows, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_PUSHED_VALUES", limit)
    path = tables.write_table(
        rows(("a'\\", 1), ("b", 2), ("ü", 3), (None, 4)), str(tmp_path / "plain")
    )
    filtered_df = joins.filter_by_values(
        spark.read.parquet(path), rows(("a'\\", 0), ("ü", 0), (None, 0)), "file_name"
    )
    assert collect_sorted_rows(filtered_df, "value") == [(1,), (3,)]
    assert (
        "In(file_name" if limit > 1 else "GreaterThanOrEqual(file_name"
    ) in get_physical_plan(filtered_df)


def test_external_readers_of_published_store_see_current_snapshot(
    spark, tmp_path, rows
):
    def open_store():
        return PublishedStore(
            spark,
            f"{tmp_path}/it's",
            ROW_SCHEMA,
            ["file_name"],
            database="shelf",
            table="served",
        )

    def read_visible_rows():
        parquet_rows = collect_sorted_rows(
            spark.read.parquet(open_store().current_folder()), *ROW_SCHEMA.names
        )
        assert collect_sorted_rows(spark.table("shelf.served")) == parquet_rows
        return parquet_rows

    open_store().append(rows(("", 1), ("007", 2)))
    with stop_in_load(open_store().path), pytest.raises(SimulatedCrash):
        open_store().append(rows(("007", 3)))
    assert read_visible_rows() == [("", 1), ("007", 2)]
    with stop_in_load(open_store().path, once_visible=True), pytest.raises(
        SimulatedCrash
    ):
        open_store().append(rows(("007", 4), ("a/b c", 5)))
    assert read_visible_rows() == [("", 1), ("007", 2), ("007", 4), ("a/b c", 5)]
    open_store().replace_files(rows(("007", 6)), cleared=rows(("a/b c", 0)))
    open_store().replace_files(rows(("new", 7)))
    assert read_visible_rows() == [("", 1), ("007", 6), ("new", 7)]
    assert "PartitionFilters" in get_physical_plan(
        spark.table("shelf.served").filter("file_name = 'new'")
    )


@pytest.mark.parametrize("partition_by", [None, "file_name", ["file_name"]])
def test_write_table_appends_by_default(spark, tmp_path, rows, partition_by):
    for _ in range(2):
        path = tables.write_table(rows(("a", 1)), str(tmp_path / "plain"), partition_by)
    assert collect_sorted_rows(spark.read.parquet(path), *ROW_SCHEMA.names) == [
        ("a", 1),
        ("a", 1),
    ]
    assert (tmp_path / "plain" / "file_name=a").exists() == bool(partition_by)


def test_catalog_filter_treats_quotes_as_literals(spark, awkward_dir):
    tables.read_table(spark, awkward_dir, "published_metrics").write.saveAsTable(
        "default.metrics"
    )
    assert collect_sorted_rows(
        tables.read_distinct_catalog_values(
            spark, "default.metrics", "o'rchard", 2024, "machine_vin"
        )
    ) == [("VIN0",)]
    assert (
        collect_sorted_rows(
            tables.read_distinct_catalog_values(
                spark, "default.metrics", "x' OR '1'='1", 2024
            )
        )
        == []
    )


def test_collect_distinct_values_raises_above_limit(rows):
    df = rows(("b", 1), ("a", 2), ("b", 3))
    assert collect_distinct_values(df, "file_name", at_most=2) == ["a", "b"]
    with pytest.raises(ValueError):
        collect_distinct_values(df, "value", at_most=2)


def test_list_folder_is_non_recursive_and_skips_markers(spark, tmp_path):
    for folder in ("filename=a.asc", "_delta_log"):
        (tmp_path / folder).mkdir()
    for file, text in {
        "ü b.asc": "12345",
        "empty.asc": "",
        "_SUCCESS": "",
        "filename=a.asc/part": "1",
    }.items():
        (tmp_path / file).write_text(text)
    assert collect_sorted_rows(listing.list_folder(spark, f"file:{tmp_path}/")) == [
        (f"file:{tmp_path}/empty.asc", "empty.asc", 0),
        (f"file:{tmp_path}/filename=a.asc/", "a.asc", 0),
        (f"file:{tmp_path}/ü b.asc", "b.asc", 5),
    ]
    assert collect_sorted_rows(listing.list_folder(spark, f"{tmp_path}/absent")) == []


def test_paths_to_worklist_extracts_file_names(spark):
    worklist_df = listing.paths_to_worklist(spark, ["/x/a.asc", "x/filename=b.asc/"])
    assert collect_sorted_rows(worklist_df, "file_name") == [("a.asc",), ("b.asc",)]
    assert collect_sorted_rows(listing.paths_to_worklist(spark, [])) == []


def test_read_log_lines_treats_paths_as_literals_and_handles_crlf(spark, tmp_path):
    (tmp_path / "a+[1]*%20ü.asc").write_bytes(b"one\r\ntwo\r\n")
    (tmp_path / "a+1x%20ü.asc").write_text("matched by a pattern only")
    lines_df = logs.read_log_lines(spark, [f"{tmp_path}/a+[1]*%20ü.asc"])
    actual = [
        (path.rsplit("/")[-1], value) for path, value in collect_sorted_rows(lines_df)
    ]
    assert actual == [("a+[1]*%20ü.asc", "one"), ("a+[1]*%20ü.asc", "two")]


@pytest.mark.parametrize("paths_per_scan", [1, 100])
def test_read_log_lines_handles_any_file_name_and_count(
    spark, tmp_path, monkeypatch, paths_per_scan
):
    monkeypatch.setattr(logs, "MAX_PATHS_PER_SCAN", paths_per_scan)
    (tmp_path / "_below").mkdir()
    names = [".c.asc", "_b.asc", "_below/d.asc", "a.asc", "at 10:30.asc"]
    for name in names:
        (tmp_path / name).write_text(name)
    assert collect_sorted_rows(
        logs.read_log_lines(spark, [str(tmp_path)]), "value"
    ) == [(name,) for name in names]
    with pytest.raises(FileNotFoundError):
        logs.read_log_lines(spark, [f"{tmp_path}/absent"])


@pytest.mark.parametrize("line_end", [None, "\n", "\r\n"])
def test_lines_are_read_once_and_in_order_across_blocks(
    spark, tmp_path, monkeypatch, line_end
):
    monkeypatch.setattr(text_files, "BLOCK_BYTES", 7)
    text = (
        "".join(
            random.Random(1).choices(["a", "ü", "x" * 20, "\r", "\n", "\r\n"], k=300)
        )
        + "end"
    )
    (tmp_path / "log").write_bytes(text.encode())
    lines_df = text_files.read_numbered_lines(
        listing.list_files_recursive(spark, [f"{tmp_path}/log"]), line_end=line_end
    )
    expected = text.split(line_end) if line_end else text.splitlines()
    assert collect_sorted_rows(lines_df, "line_no", "value") == list(
        enumerate(expected, 1)
    )


def test_write_lines_preserves_order_across_tasks(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    lines_df = spark.range(5_000).selectExpr(
        "if(id < 9, '_small', 'large.gz') AS path", "-id AS rank", "string(id) AS value"
    )
    sizes_df = text_files.write_lines(lines_df, ["rank"], f"{tmp_path}/out")
    assert collect_sorted_rows(sizes_df) == sorted(
        (file.name, file.stat().st_size) for file in (tmp_path / "out").iterdir()
    )
    assert (tmp_path / "out" / "large.gz").read_text().split() == [
        str(line) for line in range(4_999, 8, -1)
    ]


def test_path_without_scheme_resolves_to_default_filesystem(spark):
    hdfs_locations = Locations("hdfs://names:8020/user/me")
    assert (
        hdfs_locations.qualified("/lake/raw/at 10:30")
        == "hdfs://names:8020/lake/raw/at 10:30"
    )
    assert hdfs_locations.qualified("logs") == "hdfs://names:8020/user/me/logs"
    assert hdfs_locations.qualified("s3a://bucket/a") == "s3a://bucket/a"
    assert (
        hdfs_locations.qualified("file:/a")
        == Locations.of(spark).qualified("/a")
        == "file:///a"
    )


def test_scratch_dir_and_contents_are_deleted_on_exit(spark):
    with workspace.scratch(spark) as scratch_dir:
        result_df = workspace.checkpoint(
            workspace.materialize(spark.range(3), "numbers")
        )
        assert list(Path(scratch_dir).iterdir())
    assert not Path(scratch_dir).exists() and result_df.count() == 3


def test_scratch_path_uses_session_checkpoint_dir(spark):
    assert workspace.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)


def test_recommended_settings_respect_app_config_and_are_session_scoped(
    spark, monkeypatch
):
    monkeypatch.setitem(
        session.RECOMMENDED_SETTINGS, "spark.sql.shuffle.partitions", "3"
    )
    tuned_session = session.create_tuned_session(spark)
    assert tuned_session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert tuned_session.conf.get(
        "spark.sql.files.maxPartitionBytes"
    ) != spark.conf.get("spark.sql.files.maxPartitionBytes")
