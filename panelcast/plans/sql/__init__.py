"""Reference implementations of the jobs in plain DuckDB SQL, used by the tests to verify results.

Each statement reads the input tables through views of the same name. ``{{name}}`` is a placeholder for
the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expand_subqueries(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``statement`` with the corresponding subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", statement
    )


def list_statement_names() -> set[str]:
    return {
        entry.name.removesuffix(".sql")
        for entry in files(__package__).iterdir()
        if entry.name.endswith(".sql")
    }


def load_sql(name: str) -> str:
    return expand_subqueries(
        files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
