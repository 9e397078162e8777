"""Reference implementations of the corpus queries in DuckDB SQL, over views named after the tables.

The statements enumerate every window and every pair, so they are only suitable for small tables.
They share no code with the operators, and the tests compare the results of the two.
"""

from importlib.resources import files


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    filenames = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(name.removesuffix(".sql") for name in filenames)


def load_statement(name: str) -> str:
    """Read the SQL statement from `<name>.sql`."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
