"""DuckDB reference queries, stored alongside the jobs, that independently define each job's expected result.

Each SQL file is named after its job and may include another as ``${name}``. Files that start with an underscore are
include-only fragments.
"""

from __future__ import annotations

import re
from pathlib import Path


def duckdb_statements() -> dict[str, str]:
    """Return the expanded SQL for every job that has a query. The queries read views named after the input tables."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parents[1].rglob("*.sql"))
    }

    def expand_includes(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}",
            lambda match: f"(\n{expand_includes(match[1])})",
            templates[name],
        )

    return {
        name: expand_includes(name) for name in templates if not name.startswith("_")
    }
