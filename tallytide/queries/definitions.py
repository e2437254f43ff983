"""Reference SQL definitions of the queries, written for clarity rather than for scale."""

from __future__ import annotations

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def has_sql_definition(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Load a query's DuckDB SQL, expanding each `$part` placeholder from sql/parts/part.sql.

    The SQL reads from views named after the input tables.
    """
    return _expand_sql_template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def _expand_sql_template(text: str) -> str:
    template = Template(text)
    subqueries = {
        name: _expand_sql_template(
            (_SQL_DIR / "parts" / f"{name}.sql").read_text(encoding="utf-8")
        )
        for name in template.get_identifiers()
    }
    return template.safe_substitute(
        {name: f"(\n{sql})" for name, sql in subqueries.items()}
    )
