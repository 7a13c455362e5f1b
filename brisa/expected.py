"""Load the DuckDB reference queries stored next to the jobs, which independently define their expected output.

The queries read the input tables through views with the same names. A ``{{name}}`` placeholder expands
to the query in ``name.sql``, as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path


def read_expected_sql(name: str) -> str:
    """Return the query in ``<name>.sql`` with its placeholders expanded recursively."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    query = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{read_expected_sql(match[1])})", query
    )
