"""DuckDB SQL reference implementations of the jobs, run against the same input tables.

Each ``<job>.sql`` favours readability over scalability; the tests compare job output against it.
A ``$name`` placeholder expands to the contents of ``name.sql``, from this directory or ``shared``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def statement(name: str) -> str:
    """Load a SQL statement by name and recursively expand its placeholders."""
    path = _SQL_DIR / f"{name}.sql"
    template = (path if path.exists() else _SQL_DIR / "shared" / path.name).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$([a-z_]+)", lambda match: statement(match[1]), template).strip()


def load_statements() -> dict[str, str]:
    """Load all reference SQL statements, keyed by job name."""
    return {path.stem: statement(path.stem) for path in sorted(_SQL_DIR.glob("*.sql"))}
