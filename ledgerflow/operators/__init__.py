"""Generic DataFrame operators with no business logic. All remain parallel under heavy key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

ColumnNames = str | Sequence[str]


def as_column_names(names: ColumnNames) -> list[str]:
    """Normalize one or more column names to a list."""
    return [names] if isinstance(names, str) else list(names)


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `dfs`, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name
