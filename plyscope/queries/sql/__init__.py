"""Reference implementations of the queries in plain DuckDB SQL. The tests compare each query with its reference.

Each SQL file is named after its query and may use the input tables and the views in ``shared_views.sql``.
"""

from importlib.resources import files

_SHARED_VIEWS = "shared_views"


def names() -> list[str]:
    """Return the names of the queries that have a reference SQL file."""
    stems = (
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
    return sorted(set(stems) - {_SHARED_VIEWS})


def build_sql_query(name: str) -> str:
    """Build a self-contained ``SELECT`` over the input tables, which must be registered as views of the same name."""
    shared_sql, query_sql = (
        files(__name__).joinpath(f"{stem}.sql").read_text(encoding="utf-8")
        for stem in (_SHARED_VIEWS, name)
    )
    return f"{shared_sql}SELECT * FROM (\n{query_sql})"
