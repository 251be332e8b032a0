"""Frame timing analysis: cycle times, dropouts, forwarding delays and logger clock drift."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.analytics.traffic import MESSAGE_KEYS
from canlake.functions.j1939 import CLOCK_BYTES, clock_seconds
from canlake.functions.names import last_stamp_of
from canlake.functions.times import SECOND_US, epoch_second
from canlake.operators.clock import ClockConfig, find_second_rollovers
from canlake.operators.joins import join_lookup
from canlake.operators.quantiles import describe_integers
from canlake.operators.series import SeriesSpec
from canlake.schemas import PAYLOAD_BYTES
from canlake.workspace import materialize

BUS_KEYS = ("file_name", "net")


def clock_audit(frames: DataFrame, tolerance_seconds: int = 86_400) -> DataFrame:
    """Return each file's time range and a `status` comparing its start with the timestamp in the file name.

    The status is untimed, unstamped, early, late or ok. Early files typically come from a machine whose clock
    reset to 1985 after a flat battery. The default tolerance allows for loggers that run on local time.
    """
    seconds_ahead = F.col("seconds_ahead")
    status = (
        F.when(F.col("first_ats").isNull(), "untimed")
        .when(seconds_ahead.isNull(), "unstamped")
        .when(seconds_ahead < -tolerance_seconds, "early")
        .when(seconds_ahead > tolerance_seconds, "late")
        .otherwise("ok")
    )
    return (
        frames.groupBy("file_name")
        .agg(
            F.count("*").alias("frame_rows"),
            F.min("ats").alias("first_ats"),
            F.max("ats").alias("last_ats"),
        )
        .withColumn(
            "seconds_ahead", epoch_second("first_ats") - last_stamp_of("file_name")
        )
        .withColumn("status", status)
    )


def clock_drift(
    frames: DataFrame, clock_config: ClockConfig = ClockConfig()
) -> DataFrame:
    """Measure the error and drift of `ats` per file, sampled at the machine clock's second rollovers."""
    readings = frames.filter(clock_config.sent_frame()).dropna(
        subset=["ats", *CLOCK_BYTES]
    )
    sort_key = F.struct("ats", *CLOCK_BYTES, "error_us")
    return (
        find_second_rollovers(readings, ["file_name"], "ats")
        .withColumn("error_us", F.try_subtract(clock_seconds() * SECOND_US, "ats"))
        .dropna(subset="error_us")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("turnovers"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            F.max(F.abs("error_us")).alias("max_abs_error_us"),
        )
        .selectExpr(
            "file_name",
            "turnovers",
            "first.error_us AS first_error_us",
            "last.error_us AS last_error_us",
            "max_abs_error_us",
            "try_divide(1e6 * try_subtract(last.error_us, first.error_us), try_subtract(last.ats, first.ats))"
            " AS drift_ppm",
        )
    )


def message_gaps(frames: DataFrame) -> DataFrame:
    """Return the gaps (`gap_end_ats`, `gap_us`) between consecutive distinct timestamps per file, bus and message."""
    timestamps = (
        frames.filter(F.col("ats").isNotNull()).select(*MESSAGE_KEYS, "ats").distinct()
    )
    return (
        SeriesSpec(MESSAGE_KEYS)
        .with_previous(timestamps)
        .select(
            *MESSAGE_KEYS,
            F.col("ats").alias("gap_end_ats"),
            F.try_subtract("ats", "previous.ats").alias("gap_us"),
        )
        .filter(F.col("gap_us").isNotNull())
    )


def cycle_times(frames: DataFrame) -> DataFrame:
    """Compute exact statistics of the gaps between frames per message type and sender, across all files."""
    return describe_integers(
        message_gaps(frames), ["pgn", "sa"], "gap_us", p99=Fraction(99, 100)
    ).selectExpr(
        "pgn",
        "sa",
        "total AS gaps",
        "least AS min_gap_us",
        "median AS median_gap_us",
        "p99 AS p99_gap_us",
        "greatest AS max_gap_us",
    )


def dropouts(frames: DataFrame, factor: float = 1.5, min_gaps: int = 5) -> DataFrame:
    """Find gaps longer than `factor` times the message's median gap, for messages with at least `min_gaps` gaps.

    `other_instants` counts the distinct timestamps of other traffic on the bus during the gap, so 0 suggests
    a bus or logger fault rather than a sender fault.
    """
    gaps = materialize(message_gaps(frames), "gaps")
    threshold = factor * F.col("median_gap_us")
    messages_with_dropouts = (
        describe_integers(gaps, MESSAGE_KEYS, "gap_us")
        .withColumnRenamed("median", "median_gap_us")
        .filter((F.col("total") >= min_gaps) & (F.col("greatest") > threshold))
        .select(*MESSAGE_KEYS, "median_gap_us")
    )
    gap_boundaries = (
        join_lookup(gaps, messages_with_dropouts, MESSAGE_KEYS)
        .filter(F.col("gap_us") > threshold)
        .withColumn("gap_start_ats", F.col("gap_end_ats") - F.col("gap_us"))
        .withColumn("ats", F.explode(F.array("gap_start_ats", "gap_end_ats")))
    )
    # Union the gap boundaries with the bus timestamps and take a running count of the latter to avoid a range join.
    bus_timestamps = (
        frames.filter(F.col("ats").isNotNull()).select(*BUS_KEYS, "ats").distinct()
    )
    timeline = bus_timestamps.unionByName(gap_boundaries, allowMissingColumns=True)
    is_bus_timestamp = F.col("gap_us").isNull()
    return (
        SeriesSpec(BUS_KEYS, ties=["gap_start_ats", "pgn", "sa"])
        .with_running(timeline, F.sum, instants=is_bus_timestamp.cast("int"))
        .filter(~is_bus_timestamp)
        .groupBy(*MESSAGE_KEYS, "gap_start_ats", "gap_end_ats", "median_gap_us")
        .agg((F.max("instants") - F.min("instants") - 1).alias("other_instants"))
    )


def forwarding_delays(frames: DataFrame, max_delay_us: int = 2000) -> DataFrame:
    """Compute the count and latency of gateway-forwarded frames per file, message type and bus pair.

    A frame's origin is the latest earlier frame with the same content on another bus.
    """
    sender_keys = ["file_name", "pgn", "sa"]
    valid_frames = frames.filter(F.col("ats").isNotNull() & F.col("b1").isNotNull())
    multi_bus = (
        valid_frames.groupBy(sender_keys)
        .agg(F.count_distinct("net").alias("buses"))
        .filter("buses > 1")
    )
    candidates = join_lookup(
        valid_frames.select(*sender_keys, *PAYLOAD_BYTES, "ats", "net"),
        multi_bus.select(sender_keys),
        sender_keys,
        "semi",
    )
    payload_series = SeriesSpec([*sender_keys, *PAYLOAD_BYTES])

    def with_origin(block: DataFrame) -> DataFrame:
        # The lowest `net` breaks ties between origins with the same timestamp, so it must sort last.
        window = payload_series.within_block.orderBy("ats", F.desc("net"))

        def get_last_before_change(column: str, value: Column) -> Column:
            """Return `value` from the nearest preceding frame whose `column` differs from the current frame's."""
            at_change = F.when(
                F.lag(column).over(window) != F.col(column), F.lag(value).over(window)
            )
            return F.last(at_change, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )

        frame = F.struct("ats", "net")
        # The origin is the frame at the previous timestamp or, if that is on the same bus, the last frame
        # before it on another bus.
        return (
            block.withColumn("elsewhere", get_last_before_change("net", frame))
            .withColumn(
                "earlier",
                get_last_before_change(
                    "ats", F.struct(frame.alias("itself"), "elsewhere")
                ),
            )
            .withColumn(
                "origin",
                F.expr(
                    "if(earlier.itself.net <> net, earlier.itself, earlier.elsewhere)"
                ),
            )
        )

    delay = F.col("ats") - F.col("origin.ats")
    return (
        payload_series.apply_with_margin(
            candidates.distinct(), with_origin, before=max_delay_us
        )
        .filter(delay <= max_delay_us)
        .groupBy(
            "file_name",
            "pgn",
            F.col("origin.net").alias("from_net"),
            F.col("net").alias("to_net"),
        )
        .agg(
            F.count("*").alias("forwarded_frames"),
            F.min(delay).alias("min_delay_us"),
            F.avg(delay).alias("mean_delay_us"),
            F.max(delay).alias("max_delay_us"),
        )
    )
