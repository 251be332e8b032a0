import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def stored_texts(recorded_dir):
    """Return the text of each stored document, keyed by document ID."""
    table = pq.read_table(f"{recorded_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def nothing_is_broadcast(setting):
    """Disable broadcast joins so that size-aware lookups take the large-corpus code path."""
    setting("spark.canlake.broadcastLimitBytes", "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
