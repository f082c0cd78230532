"""Solve set packing for one subproblem: select as many covering groups as possible without reusing a claim."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np

from ledgerflow.operators.components import merge_roots
from ledgerflow.plans.claims.effort import SearchBudget

Group = tuple[int, ...]


class PackingProblem:
    """Candidate groups and the `supply` of each amount. A packing is an array of selection counts, one per group."""

    def __init__(
        self,
        groups: Iterable[Group],
        supply: Counter[int],
        target_range: range,
        budget: SearchBudget,
    ) -> None:
        self._groups = sorted(groups, key=lambda group: (len(group), group))
        entries = (
            (index, *amount_count)
            for index, group in enumerate(self._groups)
            for amount_count in Counter(group).items()
        )
        self._group, cents, self._need = np.array(list(entries)).T
        self._cents, self._amount = np.unique(cents, return_inverse=True)
        self._supply = np.array([supply[cents] for cents in self._cents.tolist()])
        self._sizes = np.array([len(group) for group in self._groups])
        self._covering = target_range
        self._effort = budget

    def improve(self, initial_groups: Counter[Group]) -> tuple[Counter[Group], bool]:
        """Return the best packing found and whether it is proven optimal.

        An initial group is replaced only if that increases the group count.
        """
        initial = np.array([initial_groups[group] for group in self._groups])
        rebuilt, is_optimal = self._fill(0 * initial, self._sizes)
        best = (
            self._gains(self._fill(initial, self._sizes)[0], rebuilt)
            if initial_groups
            else rebuilt
        )
        if not is_optimal:
            # Prefer exact sums: claims on one deposit usually match it to the cent, unlike coincidental matches.
            deposit = self._covering[len(self._covering) // 2]
            is_inexact = np.array([sum(group) != deposit for group in self._groups])
            best = self._swap(self._gains(best, self._fill(0 * initial, is_inexact)[0]))
        return (
            +Counter(dict(zip(self._groups, self._gains(initial, best).tolist()))),
            is_optimal,
        )

    def _swap(self, packing: np.ndarray) -> np.ndarray:
        """Run a local search that removes a few random groups and refills the packing until improvement stalls."""
        rng, stall_count = np.random.default_rng(0), 0
        while stall_count < min(
            self._effort.swaps, packing.sum()
        ) and packing.sum() + 1 <= self._worth(self._supply):
            partial = packing.copy()
            partial[
                rng.permutation(np.flatnonzero(packing))[: rng.integers(4, 64)]
            ] -= 1
            candidate = self._gains(
                packing, self._fill(partial, 0 * partial)[0], least=0
            )
            packing, stall_count = candidate, (
                0 if candidate.sum() > packing.sum() else stall_count + 1
            )
        return self._fill(packing, self._sizes)[0]

    def _fill(self, packing: np.ndarray, cost: np.ndarray) -> tuple[np.ndarray, bool]:
        """Extend `packing` by branch and bound, returning the best result and whether the search completed.

        The first branch adds a minimum-cost group containing the amount in lowest demand among those groups.
        """
        group = self._group
        amount = self._amount
        required = self._need
        remaining = self._supply - np.bincount(
            amount, required * packing[group]
        ).astype(np.int64)
        best = packing
        stack = [(packing, remaining, np.arange(len(group)))]
        dead_ends = 0
        while stack and dead_ends < self._effort.branches:
            packing, remaining, active = stack.pop()
            active = active[
                np.bincount(
                    group[active],
                    required[active] > remaining[amount[active]],
                    len(packing),
                )[group[active]]
                == 0
            ]
            if packing.sum() > best.sum():
                best, dead_ends = packing, 0
            usable = remaining * (
                np.bincount(amount[active], minlength=len(remaining)) > 0
            )
            max_gain = (
                min(usable.sum() / self._sizes[group[active[0]]], self._worth(usable))
                if len(active)
                else 0
            )
            if packing.sum() + max_gain < best.sum() + 1:
                dead_ends += 1
                continue
            cheapest = active[cost[group[active]] == cost[group[active]].min()]
            demand = (
                np.bincount(amount[cheapest], required[cheapest], len(remaining))
                / np.maximum(remaining, 1)
            )[amount[cheapest]]
            candidates = group[cheapest[demand == demand.min()]]
            selected = candidates[
                np.bincount(group[cheapest], demand)[candidates].argmin()
            ]
            selected_entries = active[group[active] == selected]
            one_hot = np.arange(len(packing)) == selected
            consumed = np.zeros_like(remaining)
            consumed[amount[selected_entries]] = required[selected_entries]
            stack += [
                (packing, remaining, active[group[active] != selected]),
                (packing + one_hot, remaining - consumed, active),
            ]
            if (
                copies := (
                    remaining[amount[selected_entries]] // required[selected_entries]
                ).min()
                // 4
            ) > 1:
                stack.append(
                    (packing + copies * one_hot, remaining - copies * consumed, active)
                )
        return best, not stack

    def _worth(self, counts: np.ndarray) -> float:
        """Return an upper bound on the number of deposits these claims can cover."""
        min_total = self._covering[0]
        return (
            counts @ np.maximum(self._cents, 0.0) / min_total + 1e-6
            if min_total > 0
            else np.inf
        )

    def _gains(self, old: np.ndarray, new: np.ndarray, least: int = 1) -> np.ndarray:
        """Split the change from `old` to `new` into independent swaps and apply those that add `least` or more groups."""
        changed = (old != new)[self._group]
        nodes = np.arange(len(old) + len(self._cents))
        component_ids = merge_roots(
            nodes, self._group[changed], len(old) + self._amount[changed]
        )[: len(old)]
        return np.where(
            np.bincount(component_ids, new - old)[component_ids] >= least, new, old
        )
