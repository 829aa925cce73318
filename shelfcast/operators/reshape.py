"""Reshape array series into wide (one column per week) or long (one row per week) format."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def arrays_to_columns(df: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Replace each array column with one `<name>_<label>` column per element."""
    columns = []
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            columns += [
                f"{name}[{i}] AS `{name}_{label}`" for i, label in enumerate(labels)
            ]
        else:
            columns.append(name)
    return df.selectExpr(*columns)


def explode_arrays(
    df: DataFrame,
    id_cols: Sequence[str],
    array_cols: Sequence[str],
    index_col: str,
    labels: range,
) -> DataFrame:
    """Explode equal-length arrays to one row per position, numbered by `labels` in `index_col`."""
    names = ", ".join(array_cols)
    zipped = f"arrays_zip(sequence({labels[0]}, {labels[-1]}), {names})"
    return df.selectExpr(*id_cols, f"inline({zipped}) AS ({index_col}, {names})")
