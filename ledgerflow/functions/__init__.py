"""Column expressions that use only built-in Spark functions and run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name like Spark's built-in functions do."""
    return F.col(col) if isinstance(col, str) else col
