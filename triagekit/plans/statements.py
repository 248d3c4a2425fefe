"""What the queries return, stated a second time in DuckDB SQL over the same tables.

The statements are written for clarity, not for scale, and the tests hold the queries to them.
``{{name}}`` in a statement stands for the file of that name in ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """The complete statement of a query."""
    text = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda shared: "\n" + load_statement(f"shared/{shared[1]}"),
        text,
    )
