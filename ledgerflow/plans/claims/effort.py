"""Limits on the search for groups of claims that cover a deposit."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields


@dataclass(frozen=True)
class SearchBudget:
    """Search limits. A batch is reported as optimal only if no limit could have reduced its group count.

    Attributes:
        partial_sums: Approximate number of partial sums enumerated per subproblem (`hand`). A batch that needs more
            is split into several subproblems.
        ways: Maximum subsets of a group's larger members to try per sum when a subproblem is too large to enumerate.
        candidates: Maximum covering groups considered per subproblem, smallest first.
        branches: Maximum consecutive dead ends before branch and bound stops looking for a better packing.
        swaps: Maximum consecutive swaps without improvement before a subproblem's local search stops.
        passes: Maximum number of times a batch is split. Stops early once no split strategy adds a group.
    """

    partial_sums: float = 2**25
    ways: float = 4
    candidates: float = 2**13
    branches: float = 64
    swaps: float = 100
    passes: float = 24

    @classmethod
    def exact(cls) -> SearchBudget:
        """Return an unlimited budget, which maximizes each batch's group count in time exponential in its size."""
        return cls(*(math.inf for _ in fields(cls)))

    def amounts_per_hand(self, subset_size: int | None) -> float:
        """Return how many amounts fit the budget when enumerating subsets of `subset_size`, or all subsets if None."""
        if subset_size is None:
            return math.log2(self.partial_sums) - 1
        return (self.partial_sums * math.factorial(subset_size)) ** (1 / subset_size)
