"""Helpers for building small test inputs and comparing results regardless of row order."""

import contextlib
import io
import itertools
import math
from collections import defaultdict
from datetime import UTC, datetime
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from canlake import schemas
from canlake.queries.definitions import load_sql
from canlake.sources.store import Store

SECOND = 1_000_000
MAC = "02-00-00-00-00-01"

FRAME_DEFAULTS = {
    "file_name": "a.asc",
    "net": "1",
    "prty": "6",
    "pgn": "0xF004",
    "cmd1": "None",
    "cmd2": "None",
    "cmd3": "None",
    "sa": "0x00",
    "dir": "R",
    "dlc": "8",
}


def utc(*fields):
    return datetime(*fields, tzinfo=UTC)


def log_name(counter=1, stamp="2024-05-01_100000", mac=MAC):
    return f"Logger{mac}_{stamp}_{counter:05}_can.asc"


def create_arrow_table(schema, records):
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def table(spark, schema, records):
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return spark.createDataFrame(create_arrow_table(schema, records), schema)


def make_frame(ats, payload=(), **columns):
    return {
        **FRAME_DEFAULTS,
        "ats": ats,
        **dict(zip(schemas.PAYLOAD_BYTES, payload)),
        **columns,
    }


def sample(name, ats, value, **columns):
    defaults = {
        "file_name": "a.asc",
        "sa": "0x00",
        "raw_value": 1,
        "downsample_mode": "max",
    }
    return {
        **defaults,
        "common_signal_name": name,
        "ats": ats,
        "value": value,
        **columns,
    }


def arrow_to_tuples(arrow_table):
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_sorted_rows(df, *columns):
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        arrow_to_tuples((df.select(*columns) if columns else df).toArrow()),
        key=_row_sort_key,
    )


def run_sql(data_dir, query):
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in schemas.TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def read_signal_series(data_dir):
    """Return a time-ordered list of (ats, value) points for each file and signal."""
    series = defaultdict(list)
    for file_name, signal, ats, value in sorted(
        arrow_to_tuples(run_sql(data_dir, load_sql("signal_points")))
    ):
        series[file_name, signal].append((ats, value))
    return series


def assert_matches_sql(df, data_dir, query):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert expected.num_rows, "the tables do not exercise this query"
    assert_same_rows(arrow_to_tuples(actual), arrow_to_tuples(expected))


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual = sorted(actual, key=_doubles_last_sort_key)
    expected = sorted(expected, key=_doubles_last_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def get_physical_plan(df, mode="formatted"):
    """Return the DataFrame's physical plan as text."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextlib.contextmanager
def stop_in_load(store_path, after=0, once_visible=False):
    """Let a store commit `after` loads, then simulate a crash during the next one.

    The crash occurs just before the load becomes visible, or just after if `once_visible` is set.
    """
    original_finish = Store.finish
    load_counter = itertools.count()

    def finish_or_crash(store, load):
        should_crash = store.path == store_path and next(load_counter) == after
        if once_visible or not should_crash:
            original_finish(store, load)
        if should_crash:
            raise SimulatedCrash

    with mock.patch.object(Store, "finish", finish_or_crash):
        yield


def _normalize_type(kind):
    return ("timestamp", kind.tz is not None) if pa.types.is_timestamp(kind) else kind


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-7) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _value_sort_key(value):
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (1, value)


def _row_sort_key(row):
    return [_value_sort_key(value) for value in row]


def _doubles_last_sort_key(row):
    return [
        _value_sort_key(None if isinstance(value, float) else value) for value in row
    ] + _row_sort_key(row)
