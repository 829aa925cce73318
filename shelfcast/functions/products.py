"""Column expressions for product attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from shelfcast.schemas import CATEGORY_LEVELS


def category_path(levels: Sequence[str] = CATEGORY_LEVELS) -> Column:
    """Join the category levels with '_'. Null levels become 'nan', so the path is never null."""
    levels_sql = ", ".join(
        f"coalesce(CAST({level} AS STRING), 'nan')" for level in levels
    )
    return expr(f"concat_ws('_', {levels_sql})")


def season_factor(season: str, factors: Mapping[int, float]) -> Column:
    """Look up the demand factor for a season code, defaulting to 1 for unmapped or null codes."""
    cases = [
        expr(f"IF({season} = {code}, {float(factor)!r}D, NULL)")
        for code, factor in factors.items()
    ]
    return coalesce(*cases, lit(1.0))
