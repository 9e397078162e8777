"""Reference implementations of the queries in DuckDB SQL, over views named after the input tables.

The statements are written for clarity and share no code with the Spark jobs. The tests compare
the results of both implementations.
"""

from importlib.resources import files

_DEFINITIONS = "definitions"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    sql_files = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in sql_files} - {_DEFINITIONS})


def load_statement(name: str, package: str = __name__) -> str:
    """Load `<name>.sql` from `package` and prepend the shared CTEs."""
    return with_definitions(_read_sql_file(package, name))


def with_definitions(query: str) -> str:
    """Prepend the shared CTEs, such as `feed` and `flagged_rows`, to a SELECT statement."""
    return f"{_read_sql_file(__name__, _DEFINITIONS)}SELECT * FROM (\n{query})"


def _read_sql_file(package: str, name: str) -> str:
    return files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
