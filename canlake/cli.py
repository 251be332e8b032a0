"""Command-line interface. See `python -m canlake --help` for usage."""

import argparse
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from canlake.functions.times import epoch_micros
from canlake.plans import export, maintenance, stages
from canlake.plans.lake import WIDE_SIGNALS, Lake, read_fleet
from canlake.plans.nightly import get_file_outcomes, run_nightly
from canlake.queries import get_query_registry
from canlake.session import create_tuned_session
from canlake.sources.listing import list_landing_folders
from canlake.sources.logs import LogFiles, read_log_lines
from canlake.sources.tables import read_table, write_table
from canlake.streaming import jobs
from canlake.workspace import scratch

MAX_DISPLAY_ROWS = 40

STREAMS = (
    jobs.extraction,
    jobs.deduplication,
    jobs.decoding,
    jobs.downsampling,
    jobs.pairing,
    jobs.file_ledger,
    jobs.machine_state,
    jobs.work_sessions,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command on the cluster configured by `spark-submit` or Spark's defaults."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(get_query_registry().items()):
            print(f"{name:30}{query.__doc__}")
        return
    spark = create_tuned_session(
        SparkSession.builder.appName(f"canlake {options.command}").getOrCreate()
    )
    with scratch(spark):
        report_df = options.run(spark, options)
        if report_df is None:
            return
        if options.output:
            write_table(report_df, options.output, mode="errorifexists")
        else:
            report_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _nightly(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract, decode, downsample and publish pending logs."""
    return run_nightly(
        _open_lake(spark, options),
        options.data,
        options.year,
        options.rate,
        options.batch_size,
        logs=LogFiles(options.log_root),
        retry_failed=options.retry_failed,
        listing=(
            list_landing_folders(spark, options.landing, options.project, options.year)
            if options.landing
            else None
        ),
    )


def _update(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the signal, wide and published stores from the frame store."""
    lake = _open_lake(spark, options)
    tz_rings_df = read_table(spark, options.data, "tz_rings")
    stages.update_downstream(
        lake, read_fleet(spark, options.data), tz_rings_df, options.year, options.rate
    )
    return get_file_outcomes(lake)


def _status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report the processing status of every attempted file."""
    return get_file_outcomes(_open_lake(spark, options))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Rebuild the signal store from raw logs."""
    signal_store = _open_lake(spark, options).signals
    maintenance.backfill_signals(
        read_log_lines(spark, options.logs),
        read_fleet(spark, options.data),
        signal_store,
    )
    return signal_store.files()


def _redeliver(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Extract redelivered logs and replace their stored frames."""
    return maintenance.replace_redelivered(
        read_log_lines(spark, options.logs), _open_lake(spark, options).frames
    )


def _adopt(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Register externally written frames in the frame store without moving them."""
    frame_store = _open_lake(spark, options).frames
    return frame_store.files(frame_store.adopt(options.frames))


def _repair_clocks(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Correct the timestamps of files whose clock reset to 1985, using the time in the file name."""
    return maintenance.repair_reset_clocks(_open_lake(spark, options).frames)


def _redecode(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Re-decode the files affected by changes in the dictionary history."""
    lake = _open_lake(spark, options)
    history_df = read_table(spark, options.data, "dictionary_history")
    decoded_at = epoch_micros(options.decoded_at) if options.decoded_at else None
    return maintenance.redecode_changed(
        lake.frames,
        lake.signals,
        history_df,
        read_fleet(spark, options.data),
        decoded_at,
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export the stored frames as one ASC log per recording."""
    return export.export_logs(
        _open_lake(spark, options).frames.read(), options.to, options.quarantine
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compact and deduplicate the published table."""
    return maintenance.compact_published(_open_lake(spark, options).published)


def _rescale(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the signal dictionary's scaling to the published table."""
    dictionary_df = read_table(spark, options.data, "signal_dictionary")
    return maintenance.rescale_published(
        _open_lake(spark, options).published, dictionary_df
    )


def _obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the lake folders that are no longer used by any reader."""
    for folder in _open_lake(spark, options).obsolete_folders():
        print(folder)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    return get_query_registry()[options.name](spark, options.data)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that ingests files from a landing folder."""
    reference_tables = [read_fleet(spark, options.data)] if "data" in options else []
    job = options.job(spark, options.folder, *reference_tables)
    job.start(
        options.landing,
        options.interval,
        options.files_per_batch,
        options.state_partitions,
    ).awaitTermination()


def _open_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(
        spark,
        options.lake,
        options.format,
        options.wide_signals,
        not options.flat_frames,
        options.publish_as,
    )


def _build_parser() -> argparse.ArgumentParser:
    data, lake, logs, output, report, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    lake.add_argument("--lake", required=True, help="folder of the output stores")
    lake.add_argument(
        "--format", default="parquet", help="format of the stores after the frames"
    )
    lake.add_argument(
        "--wide-signals",
        nargs="+",
        default=WIDE_SIGNALS,
        help="columns of the wide table",
    )
    lake.add_argument(
        "--flat-frames",
        action="store_true",
        help="store frames without a folder for each log",
    )
    lake.add_argument(
        "--publish-as",
        metavar="DATABASE.TABLE",
        help="keep the published table under a catalog name",
    )
    output.add_argument(
        "--year", type=int, required=True, help="data year to publish under"
    )
    output.add_argument(
        "--rate", type=float, default=1, help="rows per second of the wide table"
    )
    logs.add_argument(
        "--logs", nargs="+", required=True, help="ASC files, or folders of them"
    )
    report.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    stream.add_argument(
        "--landing", required=True, help="folder in which the input files arrive"
    )
    stream.add_argument(
        "--folder", required=True, help="folder for the job's stores and progress"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it the job stops once it has caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        help="partitions of the state, fixed at the first start",
    )

    parser = argparse.ArgumentParser(prog="canlake")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    nightly_parser = add_command("nightly", _nightly, data, lake, output, report)
    nightly_parser.add_argument(
        "--batch-size", type=int, default=0, help="logs to extract; 0 for all"
    )
    nightly_parser.add_argument(
        "--retry-failed",
        action="store_true",
        help="try the files in the failure ledger again",
    )
    nightly_parser.add_argument(
        "--project",
        default="unknown",
        help="project to record failures from --landing under",
    )
    source_group = nightly_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--landing",
        nargs="+",
        help="folders of raw logs, listed in place of the listing table",
    )
    source_group.add_argument(
        "--log-root",
        default="",
        help="what to put in front of the listing table's paths",
    )

    add_command("update", _update, data, lake, output, report)
    add_command("status", _status, lake, report)
    add_command("backfill", _backfill, data, lake, logs, report)
    add_command("redeliver", _redeliver, lake, logs, report)
    add_command("adopt", _adopt, lake, report).add_argument(
        "--frames", required=True, help="the other program's folder"
    )
    add_command("repair-clocks", _repair_clocks, lake, report)
    redecode_parser = add_command("redecode", _redecode, data, lake, report)
    redecode_parser.add_argument(
        "--decoded-at",
        type=datetime.fromisoformat,
        help="the first time: when the store was decoded",
    )
    export_parser = add_command("export", _export, lake, report)
    export_parser.add_argument("--to", required=True, help="folder for the logs")
    export_parser.add_argument(
        "--quarantine",
        required=True,
        help="new folder for the frames that no line can state",
    )
    add_command("compact", _compact, lake, report)
    add_command("rescale", _rescale, data, lake, report)
    add_command("obsolete", _obsolete, lake)
    add_command("query", _query, data, report).add_argument(
        "name", choices=sorted(get_query_registry()), metavar="name"
    )

    stream_subparsers = add_command("stream", _stream).add_subparsers(
        dest="name", required=True
    )
    for job in STREAMS:
        parents = [stream, data] if job is jobs.decoding else [stream]
        stream_subparsers.add_parser(
            job.__name__, parents=parents, help=job.__doc__
        ).set_defaults(job=job)
    return parser
