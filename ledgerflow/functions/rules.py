"""Convert predicates to flags, labels and lists of matched rules. A null predicate is treated as false."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions import ColumnOrName, as_column

Label = Column | str | int | None


def holds(condition: ColumnOrName) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return F.when(condition, 1).otherwise(0)


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deep nesting when there are hundreds."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def first_match(*rules: tuple[Column, Label], default: Label = None) -> Column:
    """Return the label of the first matching (condition, label) rule, or `default` if none matches."""
    if not rules:
        return F.lit(default)
    case_expr = F.when(*rules[0])
    for condition, label in rules[1:]:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def explode_matches(*rules: tuple[Column, Label]) -> Column:
    """Generator expression: emit one row per matching (condition, label) rule, containing its label."""
    return F.explode(
        F.array_compact(
            F.array(*(F.when(condition, label) for condition, label in rules))
        )
    )


def decode(
    code: ColumnOrName,
    labels: Mapping[str, Label] | Mapping[int, Label],
    default: Label = None,
) -> Column:
    """Map a code to its label using a small static lookup table."""
    code = as_column(code)
    return first_match(
        *((code == key, label) for key, label in labels.items()), default=default
    )
