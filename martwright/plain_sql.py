"""Reference implementations of the jobs in plain DuckDB SQL, used by tests to verify results.

Each package stores these statements in its ``sql`` directory. A statement can include another as
a subquery with ``${name}``. Surrogate keys and error messages are omitted, since their values
are arbitrary.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_statements() -> set[str]:
    """Return all statement names. A statement named after a job computes that job's result."""
    return set(_files())


def render_sql(name: str) -> str:
    """Return the named statement with its subquery placeholders expanded recursively."""
    template = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{render_sql(match[1])})", template)
