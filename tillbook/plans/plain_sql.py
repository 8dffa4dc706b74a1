"""DuckDB SQL reference implementations that independently verify and precisely define the queries.

The statements use flat joins and plain window functions and share no logic with the Spark code. They
expect each input table as a view of the same name. A ``-- with: a, b`` header on the first line
prepends the CTEs in ``sql/shared/a.sql`` and ``sql/shared/b.sql`` to a statement.
"""

from __future__ import annotations

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_HEADER = "-- with:"


def list_sql_queries() -> list[str]:
    """List the names of queries with a SQL implementation. Estimates, samples and models have none."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def build_sql_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``, including any shared CTEs."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if not sql.startswith(_HEADER):
        return sql
    header, _, body = sql.partition("\n")
    includes = header.removeprefix(_HEADER).split(",")
    ctes = (
        (_SQL_DIR / "shared" / f"{stem.strip()}.sql")
        .read_text(encoding="utf-8")
        .strip()
        for stem in includes
    )
    return "WITH\n{}\nSELECT * FROM (\n{})".format(",\n".join(ctes), body)
