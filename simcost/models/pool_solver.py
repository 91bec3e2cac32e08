"""Allocate one invoice's usage classes to tariffs. Runs inside a Spark task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

_MAX_PIVOTS = 5_000
_RELATIVE_GAP = 1e-5
_MAX_MOVES = 2_000


@dataclass(frozen=True)
class Pools:
    """Per-SIM costs for usage class `c` on tariff `t`, and the number of `sims` in each class.

    `fixed[c, t]` is the fee plus any unpooled charges. `excess[c, t]` is the SIM's usage in MB
    minus the allowance it contributes to the pool, and may be negative. Pool overage costs
    `rates[t]` per MB. A plan is a matrix of SIM counts by class and tariff.
    """

    sims: np.ndarray
    fixed: np.ndarray
    excess: np.ndarray
    rates: np.ndarray

    def overdrafts(self, plan: np.ndarray) -> np.ndarray:
        return (plan * self.excess).sum(axis=0)

    def bill(self, plan: np.ndarray) -> float:
        return (plan * self.fixed).sum() + self.rates @ np.maximum(
            self.overdrafts(plan), 0
        )

    def whole_classes(self, assignment: np.ndarray) -> np.ndarray:
        return np.eye(len(self.rates), dtype=np.int64)[assignment] * self.sims[:, None]

    def cheapest_plan(self, current_assignment: np.ndarray) -> tuple[np.ndarray, float]:
        """Return a plan costing no more than `current_assignment`, and a lower bound on cost."""
        assignments, weights, lower_bound = self._relax(current_assignment)
        plans = [self.whole_classes(assignment) for assignment in assignments]
        cum_counts = np.rint(np.tensordot(weights, plans, 1).cumsum(axis=1)).astype(
            np.int64
        )
        cum_counts[:, -1] = self.sims
        candidates = [
            self.whole_classes(current_assignment),
            np.diff(cum_counts, axis=1, prepend=0),
            *plans,
        ]
        return (
            min(
                map(self._polish, sorted(candidates, key=self.bill)[:3]), key=self.bill
            ),
            lower_bound,
        )

    def _relax(
        self, current_assignment: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, float]:
        """Solve the LP relaxation as a convex combination of whole-class assignments.

        Classes are coupled only through the pools. Given a shadow price per MB for each pool, each
        class can be assigned independently, which yields a lower bound. Column generation adds such
        assignments to a simplex basis of one row per pool until the objective reaches the bound.
        """
        num_pools = len(self.rates)
        total_sims = self.sims.sum()
        # The initial columns represent each pool's paid overage and unused allowance.
        columns = [
            *-np.eye(num_pools, num_pools + 1),
            *np.eye(num_pools, num_pools + 1),
        ]
        costs = [*self.rates, *np.zeros(num_pools)]
        assignments = {}

        def add_column(assignment: np.ndarray) -> int:
            plan = self.whole_classes(assignment) / total_sims
            assignments[len(columns)] = assignment
            columns.append(np.append(self.overdrafts(plan), 1))
            costs.append((plan * self.fixed).sum())
            return len(columns) - 1

        first_plan_idx = add_column(current_assignment)
        basis = np.append(
            np.arange(num_pools) + num_pools * (columns[first_plan_idx][:-1] < 0),
            first_plan_idx,
        )
        lower_bound = -np.inf
        for _ in range(_MAX_PIVOTS):
            column_matrix = np.array(columns)
            cost_vector = np.array(costs)
            basis_inverse = np.linalg.inv(column_matrix[basis].T)
            solution_basis, basic_values = basis.copy(), np.maximum(
                basis_inverse[:, -1], 0
            )
            duals = cost_vector[basis] @ basis_inverse
            reduced_costs = cost_vector - column_matrix @ duals
            tolerance = _RELATIVE_GAP * abs(duals[-1]) + 1e-12
            entering = reduced_costs.argmin()
            if reduced_costs[entering] > -1e-4 * tolerance:
                lagrangian_costs = (
                    self.fixed + np.clip(-duals[:-1], 0, self.rates) * self.excess
                )
                lower_bound = max(
                    lower_bound, self.sims @ lagrangian_costs.min(axis=1) / total_sims
                )
                if duals[-1] - lower_bound <= tolerance:
                    break
                entering = add_column(lagrangian_costs.argmin(axis=1))
            direction = basis_inverse @ columns[entering]
            pivot_rows = np.flatnonzero(direction > 1e-9 * np.abs(direction).max())
            if not len(pivot_rows):
                break
            basis[
                pivot_rows[(basic_values[pivot_rows] / direction[pivot_rows]).argmin()]
            ] = entering
        plan_rows = np.flatnonzero(solution_basis >= first_plan_idx)
        return (
            [assignments[c] for c in solution_basis[plan_rows]],
            basic_values[plan_rows] / basic_values[plan_rows].sum(),
            lower_bound * total_sims,
        )

    def _polish(self, plan: np.ndarray) -> np.ndarray:
        """Correct for rounding by greedily moving one SIM at a time while the bill decreases."""
        plan = plan.copy()
        tolerance = 1e-9 * (1 + np.abs(self.fixed).max())
        for _ in range(_MAX_MOVES):
            classes, tariffs = np.nonzero(plan)
            pool_excess = self.overdrafts(plan)
            overage = np.maximum(pool_excess, 0)
            overage_reduction = overage[tariffs] - np.maximum(
                pool_excess[tariffs] - self.excess[classes, tariffs], 0
            )
            removal_savings = (
                self.fixed[classes, tariffs] + self.rates[tariffs] * overage_reduction
            )
            added_overage_cost = self.rates * (
                np.maximum(pool_excess + self.excess[classes], 0) - overage
            )
            savings = (
                removal_savings[:, None] - self.fixed[classes] - added_overage_cost
            )
            savings[np.arange(len(classes)), tariffs] = 0
            source, target = np.unravel_index(savings.argmax(), savings.shape)
            if savings[source, target] <= tolerance:
                break
            plan[classes[source], tariffs[source]] -= 1
            plan[classes[source], target] += 1
        return plan


def share_classes(classes: pd.DataFrame, prices: pd.DataFrame) -> pd.DataFrame:
    """Return the range of SIM ranks in each usage class allocated to each `best_tariff`.

    `divided` marks classes that are split across more than one tariff.
    """
    if classes.empty:
        return pd.DataFrame()
    classes = classes.sort_values(["tariff", "mb_band", "sms_band"], ignore_index=True)
    prices = prices.sort_values("tariff", ignore_index=True)
    current_assignment = pd.Index(prices.tariff).get_indexer(classes.tariff)

    rates = prices.per_mb.to_numpy()
    is_pooled = prices.pooled.to_numpy()
    excess = classes.mb.to_numpy()[:, None] - prices.allowance.to_numpy()
    fixed_costs = prices.fee.to_numpy() + np.outer(classes.messages, prices.per_sms)
    fixed_costs += ~is_pooled * rates * np.maximum(excess, 0)
    plan, _ = Pools(
        classes.sims.to_numpy(), fixed_costs, excess * is_pooled, rates
    ).cheapest_plan(current_assignment)

    rows, tariffs = np.nonzero(plan)
    last_ranks = plan.cumsum(axis=1)[rows, tariffs]
    return (
        classes.iloc[rows]
        .drop(columns=["sims", "mb", "messages"])
        .assign(
            best_tariff=prices.tariff.to_numpy()[tariffs],
            first_place=last_ranks - plan[rows, tariffs] + 1,
            last_place=last_ranks,
            divided=np.count_nonzero(plan, axis=1)[rows] > 1,
        )
    )
