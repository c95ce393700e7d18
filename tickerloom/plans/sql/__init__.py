"""Reference implementations of the queries in plain DuckDB SQL, over views named after the landed tables.

These statements follow the definitions literally rather than optimizing for speed, and share no code with the Spark
plans, so tests can compare the two. `${name}` in a file expands to the contents of `name.sql`. Files prefixed
with `series_` read a `series` table of clean bars, in which `scope` separates independent runs.
"""

from importlib.resources import files
from string import Template


def statement(name: str) -> str:
    """Return the SQL for the named query, with includes expanded recursively."""
    template = Template((files(__name__) / f"{name}.sql").read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: statement(include) for include in template.get_identifiers()}
    )


def has_sql_file(name: str) -> bool:
    """Return whether `<name>.sql` exists in this package."""
    return (files(__name__) / f"{name}.sql").is_file()
