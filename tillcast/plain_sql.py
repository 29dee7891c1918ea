"""DuckDB reference queries for the jobs' expected output.

The queries live in the ``sql`` directories next to the jobs. They favour clarity over scalability
and give the tests an independent cross-check. They expect the input tables as views, and
``{{name}}`` expands to another statement as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("tillcast.plans", "tillcast.streaming")


def _read_sql_files() -> dict[str, str]:
    return {
        path.name.removesuffix(".sql"): path.read_text(encoding="utf-8")
        for package in _PACKAGES
        for path in (files(package) / "sql").iterdir()
    }


def load_statements() -> dict[str, str]:
    """Return all SQL statements by name, with subquery placeholders expanded."""
    templates = _read_sql_files()

    def expand(sql: str) -> str:
        return re.sub(
            r"\{\{(\w+)\}\}", lambda match: f"(\n{expand(templates[match[1]])})", sql
        )

    return {name: expand(sql) for name, sql in sorted(templates.items())}
