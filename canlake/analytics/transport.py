"""Reassembly of multi-packet J1939 broadcast (BAM) messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canlake.functions.payload import (
    are_bytes,
    big_endian,
    extract_byte,
    hex_pairs,
    little_endian,
)
from canlake.operators.series import SeriesSpec
from canlake.schemas import PAYLOAD_BYTES

# Transport protocol PGNs (TP.CM and TP.DT), and the control byte of a broadcast announcement.
ANNOUNCEMENT_PGN = "0xECFF"
PACKET_PGN = "0xEBFF"
BROADCAST_CONTROL = 32

SENDER_KEYS = ("file_name", "net", "sa")
DATA_BYTES = PAYLOAD_BYTES[1:]


def multi_packet_messages(frames: DataFrame) -> DataFrame:
    """Return one row per announced message, with its received packet count and, if complete, its `payload_hex`.

    Each packet is assigned to its sender's latest announcement. Duplicate packets are dropped, keeping the earliest.
    """
    # Give announcements sequence number 0 so they sort before data packets with the same timestamp.
    is_announcement = (F.col("pgn") == ANNOUNCEMENT_PGN) & (
        F.col("b1") == BROADCAST_CONTROL
    )
    is_packet = (F.col("pgn") == PACKET_PGN) & (F.col("b1") > 0)
    sequence_number = F.when(is_packet, F.col("b1")).otherwise(0)
    packets = (
        frames.filter(
            (is_announcement | is_packet) & F.col("ats").isNotNull() & are_bytes()
        )
        .groupBy(*SENDER_KEYS, "ats", sequence_number.alias("number"))
        .agg(F.min(big_endian(DATA_BYTES)).alias("data"))
    )
    # Sequence numbers are a single byte, so each collected list has at most 256 entries.
    messages = (
        SeriesSpec(SENDER_KEYS, ties=["number"])
        .with_running(
            packets, F.max, announced_at=F.when(F.col("number") == 0, F.col("ats"))
        )
        .dropna(subset="announced_at")
        .groupBy(*SENDER_KEYS, "announced_at", "number")
        .agg(F.min_by("data", "ats").alias("data"))
        .groupBy(*SENDER_KEYS, F.col("announced_at").alias("ats"))
        .agg(F.sort_array(F.collect_list(F.struct("number", "data"))).alias("packets"))
    )

    header = F.col("packets")[0]["data"]
    header_bytes = {
        name: extract_byte(header, i) for i, name in enumerate(DATA_BYTES[::-1])
    }
    size = F.col("size_bytes")
    packets_expected = F.col("packets_expected")
    is_complete = (F.size("found") == packets_expected) & size.between(
        1, len(DATA_BYTES) * packets_expected
    )
    data_hex = F.array_join(
        F.transform("found", lambda packet: hex_pairs(packet["data"], len(DATA_BYTES))),
        "",
    )
    return (
        messages.withColumns(
            {
                "target_pgn": little_endian(
                    [header_bytes[name] for name in ("b6", "b7", "b8")]
                ).cast("int"),
                "size_bytes": little_endian(
                    [header_bytes["b2"], header_bytes["b3"]]
                ).cast("int"),
                "packets_expected": header_bytes["b4"],
            }
        )
        .withColumn(
            "found",
            F.filter(
                "packets", lambda packet: packet["number"].between(1, packets_expected)
            ),
        )
        .withColumns(
            {
                "packets_found": F.size("found"),
                "payload_hex": F.when(is_complete, F.left(data_hex, 2 * size)),
            }
        )
        .drop("packets", "found")
    )
