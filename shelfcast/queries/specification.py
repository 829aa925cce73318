"""DuckDB SQL specifications of the queries, over views named after the five input tables."""

from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"
_SHARED_DEFINITIONS_NAME = "shared_definitions"


def prepend_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to `query` to form a complete SQL statement."""
    return f"{_read(_SHARED_DEFINITIONS_NAME)}\nSELECT * FROM (\n{query}\n)"


def load_specification_sql(name: str) -> str:
    """Load the complete SQL statement for the named query."""
    return prepend_shared_definitions(_read(name))


def list_specified_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL specification."""
    names = (file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())
    return sorted(name for name in names if name != _SHARED_DEFINITIONS_NAME)


def _read(name: str) -> str:
    return (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
