"""DuckDB reference SQL for the corpus queries, written against views named after the tables."""

from importlib import resources


def load_specification_sql(name: str) -> str:
    """Load the named reference query. These queries favour readability over performance."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
