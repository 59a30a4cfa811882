"""DuckDB SQL reference implementations, used to test the jobs that have exact results.

Statements reference the input tables by name. ``${name}`` expands to another statement as a subquery.
"""

from __future__ import annotations

import re
from importlib import resources

_FOLDER = resources.files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _FOLDER.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load the SQL for a job or a step such as ``steps/valid_sales``, expanding placeholders recursively."""
    template = _FOLDER.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
