"""Schema definitions for the data lake tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
SAMPLE_TIME = DecimalType(12, 1)

PAYLOAD_BYTES = ("b1", "b2", "b3", "b4", "b5", "b6", "b7", "b8")

# The partition column that stores add to every table.
LOAD_COLUMN = "load_no"


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LOG_LINES = make_schema(path=STRING, line_no=BIGINT, value=STRING)

FRAMES = make_schema(
    file_name=STRING,
    ats=BIGINT,
    net=STRING,
    prty=STRING,
    pgn=STRING,
    cmd1=STRING,
    cmd2=STRING,
    cmd3=STRING,
    sa=STRING,
    dir=STRING,
    dlc=STRING,
    **dict.fromkeys(PAYLOAD_BYTES, INT),
)

SIGNALS = make_schema(
    file_name=STRING,
    ats=BIGINT,
    common_signal_name=STRING,
    downsample_mode=STRING,
    raw_value=BIGINT,
    value=DOUBLE,
    native_bus=INT,
    alias=STRING,
    sa=STRING,
    da=STRING,
    software_version=STRING,
)

PUBLISHED = make_schema(
    project_name=STRING,
    data_year=INT,
    machine_vin=STRING,
    machine_build_version=STRING,
    software_program=STRING,
    software_version=STRING,
    file_name=STRING,
    utc_epoch=BIGINT,
    utc_ts=TIMESTAMP,
    local_ts=TimestampNTZType(),
    local_tz=STRING,
    logger_mac_address=STRING,
    machine_name=STRING,
    machine_model=STRING,
    metric_name=STRING,
    metric_value_raw=DOUBLE,
    metric_value=DOUBLE,
    source_address=STRING,
    destination_address=STRING,
    bus_number=INT,
    bus_alias=STRING,
    ingest_ts=TIMESTAMP,
)

LISTING = make_schema(
    path=STRING,
    stage=STRING,
    project_name=STRING,
    data_year=INT,
    size=BIGINT,
    modified_at=TIMESTAMP,
)

FAILURES = make_schema(
    project_name=STRING,
    data_year=INT,
    file_name=STRING,
    mac_address=STRING,
    log_ts=TIMESTAMP,
    file_size=BIGINT,
    failure_type=STRING,
    ingest_ts=TIMESTAMP,
)

ACTIVITY_LABELS = make_schema(
    label_id=BIGINT, file_name=STRING, start_ats=BIGINT, end_ats=BIGINT, activity=STRING
)

ASSIGNMENTS = make_schema(
    mac_address=STRING,
    project_name=STRING,
    machine_vin=STRING,
    machine_name=STRING,
    machine_model=STRING,
    machine_build_version=STRING,
    software_program=STRING,
    start_ts=TIMESTAMP,
    end_ts=TIMESTAMP,
)

BUS_ALIASES = make_schema(
    project_name=STRING,
    machine_vin=STRING,
    machine_build_version=STRING,
    bus_number=INT,
    bus_alias=STRING,
    start_ts=STRING,
    end_ts=BIGINT,
    comments=STRING,
    ingest_ts=STRING,
)

DICTIONARY = make_schema(
    wire_pgn=STRING,
    wire_cmd_bytes=STRING,
    std_cmd_bytes=STRING,
    software_program=STRING,
    software_version=STRING,
    bus_alias=STRING,
    start_ts=BIGINT,
    end_ts=BIGINT,
    start_bit=INT,
    size_bits=INT,
    scale_offset=DOUBLE,
    scale_factor=DOUBLE,
    is_signed=BOOLEAN,
    common_signal_name=STRING,
    downsample_mode=STRING,
)

DICTIONARY_HISTORY = StructType(
    [
        *make_schema(
            revision_id=BIGINT,
            definition_id=BIGINT,
            changed_at=TIMESTAMP,
            is_deleted=BOOLEAN,
        ),
        *DICTIONARY,
    ]
)

ZONE_RINGS = make_schema(
    ring_id=BIGINT,
    tz=STRING,
    is_hole=BOOLEAN,
    points=ArrayType(make_schema(lon=DOUBLE, lat=DOUBLE)),
)

TABLES = {
    "asc_lines": LOG_LINES,
    "can_frames": FRAMES,
    "diagnostic_frames": FRAMES,
    "signal_values": SIGNALS,
    "published_metrics": PUBLISHED,
    "file_listing": LISTING,
    "failed_files": FAILURES,
    "activity_labels": ACTIVITY_LABELS,
    "logger_assignments": ASSIGNMENTS,
    "bus_aliases": BUS_ALIASES,
    "signal_dictionary": DICTIONARY,
    "dictionary_history": DICTIONARY_HISTORY,
    "tz_rings": ZONE_RINGS,
}
