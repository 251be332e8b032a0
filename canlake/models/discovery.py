"""Infer candidate signal definitions for message types missing from the dictionary.

Within a little-endian field, each bit flips less often than the next lower bit, and usually at the same time.
Field boundaries are placed where that pattern breaks (based on Marchetti and Stabili, 2019). Each candidate field is
then decoded across all frames and classified by how its value changes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canlake.analytics.traffic import count_bits, flipped_bits, payload_transitions
from canlake.analytics.transport import ANNOUNCEMENT_PGN, PACKET_PGN
from canlake.functions.j1939 import CLOCK_PGN
from canlake.functions.numeric import sum_columns
from canlake.functions.payload import extract_bits, extract_byte
from canlake.operators.joins import join_lookup
from canlake.workspace import materialize

# Protocol-level messages have a known layout and need no definitions.
PROTOCOL_PGNS = (CLOCK_PGN, ANNOUNCEMENT_PGN, PACKET_PGN)

MAX_FIELD_BITS = 32

# A bit starts a new field if it flips significantly more often than the next lower bit, or rarely flips with it.
FLIP_RATE_JUMP_FACTOR = 1.3
JOINT_FLIP_THRESHOLD = 0.2
MIN_FLIPS = 8
ALWAYS_FLIPS_THRESHOLD = 0.85

# Fractions of transitions: a counter's minimum increment rate, a checksum's minimum change rate, and a state's maximum.
COUNTER_THRESHOLD = 0.7
CHECKSUM_THRESHOLD = 0.8
STATE_THRESHOLD = 0.5
MAX_STATES = 16

_FIELD_KEYS = ["pgn", "start_bit", "size_bits"]


def discover_signals(
    frames: DataFrame, dictionary: DataFrame, min_transitions: int = 8
) -> DataFrame:
    """Return one row per candidate field of each unknown message type, or a null-field row if the type has none.

    `kind` is counter, checksum, state or measurement; constant for a type whose bits never vary; or undetermined for
    a type with fewer than `min_transitions` transitions. `steps`, `change_share` and the raw range are the supporting
    statistics. Constant bits are not assigned to any field, so the actual field may be wider than the candidate.
    """
    known_pgns = dictionary.select(_normalize_pgn("wire_pgn").alias("pgn"))
    candidates = frames.withColumn("pgn", _normalize_pgn("pgn")).filter(
        ~F.col("pgn").isin(*PROTOCOL_PGNS)
    )
    unknown_frames = candidates.join(known_pgns, "pgn", "anti")
    transitions = materialize(
        payload_transitions(unknown_frames).select("pgn", "word", "previous_word"),
        "steps",
    )
    message_types = transitions.unionByName(
        unknown_frames.select("pgn").distinct(), allowMissingColumns=True
    )
    message_types = message_types.groupBy("pgn").agg(
        F.count("previous_word").alias("steps")
    )
    fields = _describe_fields(transitions, _propose_fields(transitions))
    kind = F.when(F.col("steps") < min_transitions, "undetermined").otherwise(
        F.coalesce("kind", F.lit("constant"))
    )
    return (
        message_types.join(fields.drop("steps"), "pgn", "left")
        .withColumn("kind", kind)
        .select(fields.columns)
    )


def _normalize_pgn(pgn: str) -> Column:
    """Uppercase the hex digits of a PGN, leaving the `0x` prefix unchanged."""
    return F.concat(F.substring(pgn, 1, 2), F.upper(F.substr(pgn, F.lit(3))))


def _propose_fields(transitions: DataFrame) -> DataFrame:
    flip_mask = flipped_bits()
    bit_counts = count_bits(
        transitions,
        ones=F.col("word"),
        flips=flip_mask,
        joint_flips=flip_mask.bitwiseAND(F.shiftleft(flip_mask, 1)),
    )

    bit_window = Window.partitionBy("pgn").orderBy("bit_index")
    index = F.col("bit_index")
    flips = F.col("flips")
    lower_bit_flips = F.lag("flips").over(bit_window)
    follows_constant_bit = ~(F.lag(index).over(bit_window) + 1).eqNullSafe(index)
    # Bits below a field's typical step size flip randomly in about half of the frames, so cap counts at that rate,
    # except for a counter's lowest bit, which always flips. The noise in a count scales with its square root.
    frame_count = F.col("frame_rows")
    capped_flips = F.when(
        flips > ALWAYS_FLIPS_THRESHOLD * frame_count, flips
    ).otherwise(F.least(flips, frame_count / 2))
    has_flip_rate_jump = (
        capped_flips
        > FLIP_RATE_JUMP_FACTOR * lower_bit_flips + 2 * F.sqrt(flips + lower_bit_flips)
    )
    has_few_joint_flips = (flips >= MIN_FLIPS) & (
        F.col("joint_flips") < JOINT_FLIP_THRESHOLD * flips
    )
    is_field_start = follows_constant_bit | has_flip_rate_jump | has_few_joint_flips
    return (
        bit_counts.filter(F.col("ones").between(1, F.col("frame_rows") - 1))
        .withColumn("run_start", F.max(F.when(is_field_start, index)).over(bit_window))
        .groupBy(
            "pgn",
            (index - (index - F.col("run_start")) % MAX_FIELD_BITS).alias("start_bit"),
        )
        .agg(F.count("*").cast("int").alias("size_bits"))
        .withColumn(
            "is_last",
            F.lead("start_bit")
            .over(Window.partitionBy("pgn").orderBy("start_bit"))
            .isNull(),
        )
    )


def _describe_fields(transitions: DataFrame, fields: DataFrame) -> DataFrame:
    def extract_field(word_col: str, signed: bool = False) -> Column:
        return extract_bits(
            F.col(word_col), F.col("start_bit"), F.col("size_bits"), signed
        )

    raw = extract_field("word")
    signed_raw = extract_field("word", signed=True)
    modulus = F.pow(2, "size_bits")
    delta = raw - extract_field("previous_word")
    previous_signed = extract_field("previous_word", signed=True)
    # J1939 encodes "not available" as all bits set, so exclude those transitions when inferring signedness.
    is_available = (signed_raw != -1) & (previous_signed != -1)
    payload = [extract_byte("word", i) for i in range(8)]
    # With a sum or XOR checksum, one of these residues is constant across all frames.
    residues = [
        (sum_columns(payload) - 2 * raw).bitwiseAND(255),
        reduce(Column.bitwiseXOR, payload),
    ]
    field_stats = (
        join_lookup(transitions, fields, ["pgn"])
        .groupBy(*_FIELD_KEYS, "is_last")
        .agg(
            F.count(delta).alias("steps"),
            F.avg((delta != 0).cast("int")).alias("change_share"),
            F.avg(delta.isin(1, 1 - modulus).cast("int")).alias("increment_share"),
            F.avg(F.when(is_available, F.abs(delta))).alias("unsigned_step"),
            F.avg(F.when(is_available, F.abs(signed_raw - previous_signed))).alias(
                "signed_step"
            ),
            F.approx_count_distinct(raw, 0.1).alias("distinct_values"),
            F.array(*[F.min(residue) == F.max(residue) for residue in residues]).alias(
                "balances"
            ),
            F.array(F.min(raw), F.max(raw)).alias("unsigned_range"),
            F.array(F.min(signed_raw), F.max(signed_raw)).alias("signed_range"),
        )
    )
    size = F.col("size_bits")
    change_rate = F.col("change_share")
    matches_checksum = (
        F.col("is_last") & (size == 8) & F.array_contains("balances", True)
    )
    is_noise_like = (F.least("unsigned_step", "signed_step") > modulus / 4) & (
        change_rate > CHECKSUM_THRESHOLD
    )
    kind = (
        F.when(matches_checksum, "checksum")
        .when((size > 1) & (F.col("increment_share") >= COUNTER_THRESHOLD), "counter")
        .when((size >= 4) & is_noise_like, "checksum")
        .when(
            (F.col("distinct_values") <= MAX_STATES)
            & ((change_rate < STATE_THRESHOLD) | (size <= 2)),
            "state",
        )
        .otherwise("measurement")
    )
    # A signed value that oscillates around zero wraps across its full range when decoded as unsigned.
    return (
        field_stats.withColumn("kind", kind)
        .withColumn(
            "is_signed",
            F.expr(
                "kind = 'measurement' AND (signed_step < unsigned_step / 2) IS TRUE"
            ),
        )
        .withColumn("raw_range", F.expr("if(is_signed, signed_range, unsigned_range)"))
        .selectExpr(
            *_FIELD_KEYS,
            "is_signed",
            "kind",
            "steps",
            "change_share",
            "raw_range[0] AS min_raw",
            "raw_range[1] AS max_raw"
        )
    )
