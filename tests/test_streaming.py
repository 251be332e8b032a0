"""Check that each streaming job recovers correctly from a mid-batch crash that occurs after its rows are written."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from canlake import schemas
from canlake.operators.decode import decode_frames
from canlake.plans.lake import read_fleet
from canlake.sources.tables import read_table
from canlake.streaming import fleet, jobs
from tests.support import (
    SECOND,
    create_arrow_table,
    assert_same_rows,
    make_frame,
    collect_sorted_rows,
    sample,
    stop_in_load,
    utc,
)


@pytest.fixture(
    params=[False, True],
    ids=["stop before the load counts", "stop after the load counts"],
)
def feed(request, spark, tmp_path):
    """Return a runner that restarts the job for each batch and injects one crash during the second batch."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_batches(job_factory, schema, batches, **job_kwargs):
        def create_job():
            return job_factory(spark, str(tmp_path / "job"), **job_kwargs)

        for batch_id, records in enumerate(batches):
            if schema:
                pq.write_table(
                    create_arrow_table(schema, records),
                    landing_dir / f"{batch_id}.parquet",
                )
            else:
                (landing_dir / str(batch_id)).mkdir()
                (landing_dir / str(batch_id) / "a b.asc").write_text("\n".join(records))
            if batch_id == 1:
                simulated_crash = stop_in_load(
                    create_job().result.path, once_visible=request.param
                )
                with simulated_crash, pytest.raises(StreamingQueryException):
                    create_job().start(str(landing_dir)).awaitTermination()
            create_job().start(str(landing_dir)).awaitTermination()
        return create_job().result.read()

    return run_batches


def test_logs_with_same_name_are_aligned_independently(feed):
    # Synthetic logs: two with a clock tick in 1985 and one without.
    clock_line = "{} 1 18FEE61Cx Rx d 6 00 00 00 01 04 00"
    data_line = "9.0 1 0CF00400x Rx d 1 01"
    result_df = feed(
        jobs.extraction,
        None,
        [
            [clock_line.format(1.0), data_line],
            [clock_line.format(2.0), data_line],
            [data_line],
        ],
    )
    start = int(utc(1985, 1, 1).timestamp())
    assert collect_sorted_rows(result_df, "file_name", "ats") == [
        ("b.asc", (start + offset) * SECOND) for offset in (0, 0, 7, 8)
    ]


def test_logs_with_any_file_name_are_streamed_in_bounded_batches(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    for name in ("a.asc", "_b.asc", ".c.asc", "at 10:30.asc", "d.asc._COPYING_"):
        # Synthetic log with a single clock tick.
        (tmp_path / "landing" / name).write_text(
            "1.0 1 18FEE61Cx Rx d 6 00 00 00 01 04 00"
        )
    job = jobs.extraction(spark, f"{tmp_path}/job")
    for _ in range(2):
        job.start(f"{tmp_path}/landing", files_per_batch=3).awaitTermination()
    assert collect_sorted_rows(job.result.read(), "file_name") == [
        (".c.asc",),
        ("30.asc",),
        ("_b.asc",),
        ("a.asc",),
    ]
    assert len(job.result.loads()) == 2


def test_streamed_decoding_equals_batch_decoding(spark, feed, awkward_dir):
    records = pq.read_table(f"{awkward_dir}/can_frames.parquet").to_pylist()
    fleet_tables = read_fleet(spark, awkward_dir)
    result_df = feed(
        jobs.decoding,
        schemas.FRAMES,
        [records[i::3] for i in range(3)],
        tables=fleet_tables,
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        collect_sorted_rows(
            decode_frames(read_table(spark, awkward_dir, "can_frames"), fleet_tables)
        ),
    )


def test_duplicates_are_dropped_regardless_of_lateness(feed):
    batches = [
        [make_frame(10**15), make_frame(None)] * 2,
        [make_frame(None), make_frame(1), make_frame(1, [7])],
        [make_frame(10**15), make_frame(1, [7])],
    ]
    result_df = feed(jobs.deduplication, schemas.FRAMES, batches)
    assert collect_sorted_rows(result_df, "ats", "b1") == [
        (None, None),
        (1, None),
        (1, 7),
        (10**15, None),
    ]


def test_late_samples_update_per_second_aggregates(feed):
    batches = [
        [
            sample(None, ats, value, downsample_mode=mode)
            for ats, value in points
            for mode in ("median", "mode")
        ]
        for points in (
            [(5, 1.0), (6, 1.0), (9 * SECOND, 8.0)],
            [(7, 3.0)],
            [(1, 4.0), (None, 9.0), (2, None)],
        )
    ]
    batches[0].append(sample("never revised", 3, 5.0))
    result_df = feed(jobs.downsampling, schemas.SIGNALS, batches)
    expected = [
        (0, "max", 5.0),
        (0, "median", 2.0),
        (0, "mode", 1.0),
        (9, "median", 8.0),
        (9, "mode", 8.0),
    ]
    assert (
        collect_sorted_rows(result_df, "epoch_second", "downsample_mode", "value")
        == expected
    )


def test_latitude_and_longitude_are_joined_across_batches(feed):
    batches = [
        [sample("latitude", 1, 50.0), sample("latitude", 2, 52.0)],
        [
            sample("longitude", 1, 8.0),
            sample("latitude", 1, 50.0),
            sample("longitude", 2, 9.0, raw_value=4294967295),
        ],
        [sample("latitude", 1, 51.0), sample("longitude", 1, 8.0)],
    ]
    result_df = feed(jobs.pairing, schemas.SIGNALS, batches)
    assert collect_sorted_rows(result_df) == [
        ("a.asc", 1, 50.0, 8.0),
        ("a.asc", 1, 51.0, 8.0),
    ]


def test_file_ledger_keeps_earliest_timestamp_per_stage(feed):
    def make_entry(stage, path, day):
        return {"stage": stage, "path": path, "modified_at": utc(2024, 1, day)}

    batches = [
        [make_entry("raw", "/1/a.asc", 5), make_entry("raw", "/1/_SUCCESS", 1)],
        [make_entry("raw", "/2/a.asc", 3), make_entry("archived", "/3/b.asc", 1)],
        [make_entry("parsed", "/4/filename=a.asc/", 9)],
    ]
    result_df = feed(jobs.file_ledger, schemas.LISTING, batches)
    assert collect_sorted_rows(result_df) == [
        ("a.asc", utc(2024, 1, 3), None, utc(2024, 1, 9), 2, "parsed")
    ]


def make_metric(epoch, value, vin="V"):
    source_fields = {"machine_vin": vin, "file_name": "f"}
    return {
        **source_fields,
        "metric_name": "ground_speed",
        "utc_epoch": epoch,
        "metric_value": value,
    }


def test_late_record_does_not_overwrite_newer_state(feed):
    batches = [
        [make_metric(5, 1.0)],
        [make_metric(7, 2.0), make_metric(7, 3.0), make_metric(9, None)],
        [make_metric(6, 9.0)],
    ]
    result_df = feed(jobs.machine_state, schemas.PUBLISHED, batches)
    assert collect_sorted_rows(result_df) == [("V", "ground_speed", 7, 3.0, "f")]


def test_state_partition_count_is_independent_of_session_config(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    pq.write_table(
        create_arrow_table(schemas.PUBLISHED, [make_metric(5, 1.0)]),
        tmp_path / "landing" / "0.parquet",
    )
    jobs.machine_state(spark, f"{tmp_path}/job").start(
        f"{tmp_path}/landing", state_partitions=2
    ).awaitTermination()
    assert len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_record_merges_two_sessions(feed):
    gap = fleet.SESSION_GAP_US
    batches = [
        [make_metric(0, 4.0), make_metric(2 * gap, 6.0), make_metric(0, None, "W")],
        [make_metric(3 * gap + 1, 1.0)],
        [make_metric(gap, None), make_metric(gap, None)],
    ]
    result_df = feed(jobs.work_sessions, schemas.PUBLISHED, batches)
    expected = [
        ("V", 0, 2 * gap, 4, 6.0),
        ("V", 3 * gap + 1, 3 * gap + 1, 1, 1.0),
        ("W", 0, 0, 1, None),
    ]
    assert collect_sorted_rows(result_df) == expected
