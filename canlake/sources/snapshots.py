"""Store metadata, persisted as versioned JSON snapshots. Only the latest snapshot is ever read."""

import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from canlake.sources.filesystem import create_small_file, exists, read_small_file


@dataclass(frozen=True)
class Snapshot:
    """The state of a store. Its size does not depend on the number of loads."""

    claimed: int = 0
    """The highest load number reserved by a writer."""
    first: int = 1
    """Loads before this one have been overwritten."""
    last: int = 0
    """The latest committed load."""
    abandoned: list[int] = field(default_factory=list)
    last_replacing: int = 0
    tokens: dict[str, int] = field(default_factory=dict)
    """The latest token, mapped to its load number."""
    adopted: dict[str, int] = field(default_factory=dict)
    """Externally written folders, mapped to their load numbers."""
    notes: dict = field(default_factory=dict)


class Snapshots:
    """A snapshot log in a folder. Versions are consecutive, so the latest is found without listing the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._number, self._snapshot = 0, Snapshot()

    def latest(self) -> Snapshot:
        """Return the latest snapshot, using one request if nothing changed or O(log n) for n new versions."""
        version, step = self._number, 1
        while exists(self._spark, self._file(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * exists(self._spark, self._file(version + step))
        if version != self._number:
            content = json.loads(read_small_file(self._spark, self._file(version)))
            self._number, self._snapshot = version, Snapshot(**content)
        return self._snapshot

    def advance(self, **changes) -> None:
        """Commit `changes` on top of the cached snapshot as the next version. Fail if another writer committed first."""
        snapshot = replace(self._snapshot, **changes)
        create_small_file(
            self._spark, self._file(self._number + 1), json.dumps(asdict(snapshot))
        )
        self._number, self._snapshot = self._number + 1, snapshot

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version}.json"
