"""Reference DuckDB SQL that defines each job's expected output from the input tables.

The statements are stored in the `sql` folders next to the jobs, one file per job. They are an independent
implementation that the tests compare each job against. A `{{name}}` placeholder expands to another statement or
to the contents of a file in `plans/sql/shared`.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load the SQL statement of every job that has one, keyed by job name."""
    return {
        name: load_statement(name)
        for name in sorted({**_read("plans/sql"), **_read("streaming/sql")})
    }


def load_statement(name: str) -> str:
    """Load a job's SQL statement, expanding placeholders recursively."""
    templates = {
        **_read("plans/sql/shared"),
        **_read("plans/sql"),
        **_read("streaming/sql"),
    }
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_statement(match[1]), templates[name]
    )


@cache
def _read(folder: str) -> dict[str, str]:
    sql_files = (
        entry
        for entry in files("zonelens").joinpath(folder).iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8").strip()
        for entry in sql_files
    }
