"""Reference DuckDB SQL that defines each query's expected result, written for clarity rather than scale.

The tests validate the Spark queries against it. A `{{name}}` placeholder expands to the statement in `name.sql`.
"""

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def find_sql_files(extra_folders: Sequence[Path] = ()) -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {
        file.stem: file
        for folder in (SQL_FOLDER, *extra_folders)
        for file in folder.rglob("*.sql")
    }


def load_sql(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Load the statement in `<name>.sql`, recursively expanding its placeholders into subqueries."""
    files = find_sql_files(extra_folders)

    def expand(statement_name: str) -> str:
        sql = files[statement_name].read_text(encoding="utf-8")
        return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(match[1])})", sql)

    return expand(name)
