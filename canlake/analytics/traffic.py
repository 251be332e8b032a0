"""CAN traffic analysis: bus load, senders and receivers, and payload bit activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.functions.j1939 import destination_address
from canlake.functions.numeric import LEAST_BIGINT, sum_columns, shift_right
from canlake.functions.payload import NO_COMMAND, are_bytes, big_endian, little_endian
from canlake.functions.times import epoch_second
from canlake.operators.series import SeriesSpec
from canlake.schemas import PAYLOAD_BYTES

MESSAGE_KEYS = ("file_name", "net", "pgn", "sa")

# Non-payload bits in an extended frame, and the usual J1939 bit rate.
FRAME_OVERHEAD_BITS = 67
BIT_RATE = 250_000

# 2^14 registers give a standard error of 0.8% at about 8 kB per sketch.
SKETCH_PRECISION = 14


def bus_load(frames: DataFrame, bit_rate: int = BIT_RATE) -> DataFrame:
    """Compute the frame count, payload bytes and load percentage per bus and second, after deduplicating rows."""
    payload_bytes = sum_columns(
        F.col(byte).isNotNull().cast("int") for byte in PAYLOAD_BYTES
    )
    total_bits = FRAME_OVERHEAD_BITS * F.col("frame_rows") + 8 * F.col("payload_bytes")
    return (
        frames.filter(F.col("ats").isNotNull())
        .distinct()
        .groupBy("file_name", "net", epoch_second("ats").alias("epoch_second"))
        .agg(
            F.count("*").alias("frame_rows"),
            F.sum(payload_bytes).alias("payload_bytes"),
        )
        .withColumn("load_percent", 100 * total_bits / bit_rate)
    )


def traffic_matrix(frames: DataFrame) -> DataFrame:
    """Count frames, message types and files per sender-receiver pair, with its share of the sender's frames."""
    sender_total = F.sum("frame_rows").over(Window.partitionBy("sa"))
    return (
        frames.groupBy("sa", "pgn", "file_name")
        .count()
        .groupBy("sa", destination_address("pgn").alias("da"))
        .agg(
            F.sum("count").alias("frame_rows"),
            F.count_distinct("pgn").alias("message_types"),
            F.count_distinct("file_name").alias("files"),
        )
        .withColumn("share_of_source", F.col("frame_rows") / sender_total)
    )


def frequent_commands(frames: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the three-byte commands that account for at least `min_share` of all frames with a command.

    Counts are exact: partial aggregation already shrinks the shuffle, so a sketch would add no benefit.
    """
    commands = frames.filter(F.col("cmd3") != NO_COMMAND)
    return (
        commands.groupBy("pgn", "sa", "cmd3")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", commands.select(F.count("*")).scalar())
        .filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))
    )


def payload_sketches(frames: DataFrame) -> DataFrame:
    """Compute a row count and a HyperLogLog sketch of the payloads per file and message type.

    Sketches for new files can be appended incrementally.
    """
    # xxhash64 skips nulls, so replace missing bytes with a sentinel outside the byte range.
    payload = [F.coalesce(byte, F.lit(LEAST_BIGINT)) for byte in PAYLOAD_BYTES]
    return frames.groupBy("file_name", "pgn").agg(
        F.count("*").alias("frame_rows"),
        F.hll_sketch_agg(F.xxhash64(*payload), SKETCH_PRECISION).alias("sketch"),
    )


def distinct_payloads(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct payload count per message type, plus a grand total row with a null `pgn`."""
    return sketches.rollup("pgn").agg(
        F.sum("frame_rows").alias("frame_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_payloads"),
    )


def payload_transitions(frames: DataFrame) -> DataFrame:
    """Pair each frame's 64-bit payload (`word`) with the previous payload of the same message (`previous_word`).

    Only distinct frames with a timestamp and eight valid bytes are included.
    """
    # Flipping the sign bit makes a big-endian word sort in lexicographic byte order.
    sort_key = big_endian(PAYLOAD_BYTES).bitwiseXOR(LEAST_BIGINT)
    payloads = (
        frames.filter(F.col("ats").isNotNull() & are_bytes())
        .select(
            *MESSAGE_KEYS,
            "ats",
            sort_key.alias("byte_order"),
            little_endian().alias("word"),
        )
        .distinct()
    )
    transitions = SeriesSpec(MESSAGE_KEYS, ties=["byte_order"]).with_previous(payloads)
    return transitions.select(
        *MESSAGE_KEYS, "ats", "word", F.col("previous.word").alias("previous_word")
    )


def bit_activity(frames: DataFrame) -> DataFrame:
    """Count how often each payload bit is set and how often it flips in `payload_transitions`, per message type."""
    return count_bits(
        payload_transitions(frames), ones=F.col("word"), flips=flipped_bits()
    )


def flipped_bits() -> Column:
    """Return a mask of the bits that changed since the previous payload, or 0 for a message's first frame."""
    return F.coalesce(F.col("word").bitwiseXOR(F.col("previous_word")), F.lit(0))


def count_bits(transitions: DataFrame, **words: Column) -> DataFrame:
    """Count all rows (`frame_rows`) and the rows with the bit set in each named 64-bit word, per `pgn` and `bit_index`."""
    first_bit = F.col("first_bit")
    bit_counts = [
        F.struct(
            F.lit(bit).alias("bit"),
            *[F.expr(f"sum(getbit({name}, {bit})) AS {name}") for name in words],
        )
        for bit in range(8)
    ]
    # Explode to one row per byte, since 64 sums per word would be too many for whole-stage codegen.
    return (
        transitions.withColumn("first_bit", F.explode(F.lit(list(range(0, 64, 8)))))
        .withColumns(
            {name: shift_right(word, first_bit) for name, word in words.items()}
        )
        .groupBy("pgn", "first_bit")
        .agg(F.count("*").alias("frame_rows"), F.array(*bit_counts).alias("counts"))
        .select("*", F.inline("counts"))
        .select(
            "pgn", (first_bit + F.col("bit")).alias("bit_index"), "frame_rows", *words
        )
    )
