"""Tests that heavily partitioned tables are written and listed without per-directory overhead."""

import uuid
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import AnalysisException

from canlake import schemas
from canlake.plans.lake import Lake
from canlake.plans.maintenance import rescale_published
from canlake.sources.folders import (
    LISTING_TASKS_PER_CORE,
    LISTING_TASKS_SETTING,
    write_partitioned_parquet,
)
from canlake.sources.logs import read_log_lines
from canlake.sources.tables import MAX_CONCURRENT_WRITERS_CONF, write_table
from tests.support import make_frame, get_physical_plan, collect_sorted_rows, table


@contextmanager
def tasks_by_stage(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    task_counts += [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]


@pytest.fixture
def many_names(spark):
    return [
        f"{index}.asc"
        for index in range(
            40 + LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
    ]


def test_partition_directories_and_rows_match_spark_writer(spark, tmp_path, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    names = [
        None,
        "",
        "größe 1.asc",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    df = table(
        spark,
        schemas.FRAMES,
        [
            make_frame(ats, [1], file_name=name)
            for ats, name in enumerate(names + ["a"] * 200)
        ],
    )
    write_partitioned_parquet(df.coalesce(1), f"{tmp_path}/own", "file_name")
    df.coalesce(1).write.partitionBy("file_name").parquet(f"{tmp_path}/plain")
    actual_entries, expected_entries = (
        {entry.name for entry in (tmp_path / name).glob("[!.]*")}
        for name in ("own", "plain")
    )
    assert actual_entries == expected_entries
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/own")
    ) == collect_sorted_rows(spark.read.parquet(f"{tmp_path}/plain"))
    with pytest.raises(AnalysisException):
        write_partitioned_parquet(df, f"{tmp_path}/own", "file_name")


def test_listing_logs_and_frames_uses_fewer_tasks_than_files(
    spark, tmp_path, many_names
):
    (tmp_path / "logs").mkdir()
    for name in many_names:
        (tmp_path / "logs" / name).write_text("line\n")
    frame_store = Lake(spark, f"{tmp_path}/lake").frames
    with tasks_by_stage(spark) as task_counts:
        frame_store.append(
            table(
                spark,
                schemas.FRAMES,
                [make_frame(0, file_name=name) for name in many_names],
            )
        )
        assert (
            read_log_lines(spark, [f"{tmp_path}/logs"]).count()
            == frame_store.read().count()
            == len(many_names)
        )
    assert (
        max(task_counts) < len(many_names)
        and spark.conf.get(LISTING_TASKS_SETTING, None) is None
    )


@pytest.mark.parametrize("chosen, used", [(None, "16"), ("0", "0")])
def test_write_enables_concurrent_writers_unless_overridden(
    spark, setting, chosen, used
):
    if chosen:
        setting(MAX_CONCURRENT_WRITERS_CONF, chosen)
    mock_df = mock.Mock(sparkSession=spark)
    observed_values = []
    mock_df.write.save = lambda path, **options: observed_values.append(
        spark.conf.get(MAX_CONCURRENT_WRITERS_CONF)
    )
    write_table(mock_df, "table", ["project_name"])
    assert (
        observed_values == [used]
        and spark.conf.get(MAX_CONCURRENT_WRITERS_CONF, None) == chosen
    )


def test_rescales_served_table_in_one_scan(spark, tmp_path):
    program = {"software_program": "p", "software_version": "1"}
    metric = {
        **program,
        "project_name": "grain",
        "data_year": 2024,
        "metric_name": "load",
        "metric_value_raw": 2.0,
    }
    records = [
        {**metric, "file_name": name, "metric_value": value}
        for name, value in [("a", 2.0), ("b", 6.0)]
    ]
    signal_definition = {
        **program,
        "common_signal_name": "load",
        "scale_factor": 3.0,
        "scale_offset": 0.0,
    }
    published_table = Lake(
        spark, str(tmp_path), publish_as="rescaled_in_one_scan"
    ).published
    published_table.append(table(spark, schemas.PUBLISHED, records))
    with mock.patch(
        "canlake.sources.served.write_table", wraps=write_table
    ) as mock_write:
        rescale_published(
            published_table,
            table(spark, schemas.TABLES["signal_dictionary"], [signal_definition]),
        )
    assert (
        get_physical_plan(mock_write.call_args.args[0], "simple").count("FileScan") == 1
    )
    assert collect_sorted_rows(published_table.read(), "file_name", "metric_value") == [
        ("a", 6.0),
        ("b", 6.0),
    ]


def test_adopted_store_is_listed_once_with_fewer_tasks_than_partitions(
    spark, tmp_path, many_names
):
    external_path = f"{tmp_path}/theirs"
    frame_store = Lake(spark, f"{tmp_path}/lake").frames
    reader_cls = type(spark.read)
    external_df = table(
        spark, schemas.FRAMES, [make_frame(0, file_name=name) for name in many_names]
    )
    write_partitioned_parquet(
        external_df.withColumn("filename", external_df["file_name"]),
        external_path,
        "filename",
    )
    with mock.patch.object(
        reader_cls, "load", autospec=True, side_effect=reader_cls.load
    ) as mock_load:
        with tasks_by_stage(spark) as task_counts:
            frame_store.adopt(external_path)
            frame_store.append(
                table(spark, schemas.FRAMES, [make_frame(0, file_name="new.asc")])
            )
            assert collect_sorted_rows(frame_store.read(), "file_name") == [
                (name,) for name in sorted([*many_names, "new.asc"])
            ]
    assert [call.args[1] for call in mock_load.call_args_list].count(
        external_path
    ) == 1 and max(task_counts) < len(many_names)
