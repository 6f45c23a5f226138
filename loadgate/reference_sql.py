"""DuckDB reference SQL for independently verifying query results.

Each statement is in the `sql` folder of the package that defines its query. A statement can include
another with `$name`. Names that start with an underscore are shared fragments, not queries.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def statement_names() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(name for name in _load_sql_files() if not name.startswith("_"))


def statement(name: str) -> str:
    """Return a query's reference SQL, which reads from views named after the input tables."""
    template = Template(_load_sql_files()[name])
    return template.safe_substitute(
        {ref: statement(ref) for ref in template.get_identifiers()}
    )
