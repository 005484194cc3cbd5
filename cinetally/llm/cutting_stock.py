"""Cutting-stock solver that plans sequence packing from a histogram of piece lengths.

A *configuration* is a multiset of lengths that fits in one sequence. The linear program minimizes
the number of sequences needed to cover the demand for every length (Gilmore and Gomory, 1961). It
is solved by multiplicative weights (Plotkin, Shmoys and Tardos, 1995): each length has a dual price
that falls as its demand is covered, and a knapsack subproblem finds the highest-value
configurations at those prices.

``demand[n]`` is the number of pieces of length n, up to the sequence capacity. Runtime depends on
that capacity, not on the number of pieces.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np

Configuration = tuple[int, ...]

ROUNDING_ERROR = 1e-6


class StepSchedule(NamedTuple):
    """Parameters of the multiplicative-weights update.

    One update covers at most the fraction ``step`` of a length's demand. Covering the full demand
    scales its price by exp(-rate). A configuration is used if its value is within ``slack`` of the
    best.
    """

    step: float
    rate: float
    slack: float


# Finer schedules are slower. Try them in order until a plan is provably within the optimality gap.
STEP_SCHEDULES = (
    StepSchedule(0.5, 0.01, 0.005),
    StepSchedule(0.05, 0.5, 0.02),
    StepSchedule(0.02, 2.0, 0.02),
)
OPTIMALITY_GAP = 1e-4


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences to build per configuration to cover the demand exactly."""
    plans = []
    for schedule in STEP_SCHEDULES:
        amounts, lower_bound = solve_relaxation(demand, schedule)
        plans.append(round_solution(amounts, demand))
        if plans[-1].total() <= math.ceil(lower_bound - ROUNDING_ERROR) * (
            1 + OPTIMALITY_GAP
        ):
            break
    return min(plans, key=Counter.total)


def solve_relaxation(
    demand: np.ndarray, schedule: StepSchedule
) -> tuple[dict[Configuration, float], float]:
    """Return a fractional solution that covers the demand, and a dual lower bound on the optimum."""
    capacity = len(demand) - 1
    remaining_demand = demand.astype(float).tolist()
    scales = np.maximum(demand, 1 / schedule.step).tolist()
    prices = np.where(demand > 0, np.arange(capacity + 1.0), 0).tolist()
    amounts, lower_bound = defaultdict(float), 0.0
    while any(prices):
        price_snapshot = np.array(prices)
        best_values, best_configurations = solve_knapsack(price_snapshot)
        # A single knapsack solve gives the best configuration containing each length.
        values = np.where(price_snapshot > 0, price_snapshot + best_values[::-1], 0)
        lower_bound = max(lower_bound, price_snapshot @ demand / values.max())
        threshold = values.max() * (1 - schedule.slack)
        for length in np.argsort(-values, kind="stable")[
            : (values >= threshold).sum()
        ].tolist():
            configuration = tuple(
                sorted((length, *best_configurations[capacity - length]), reverse=True)
            )
            current_prices = [prices[item] for item in configuration]
            if sum(current_prices) < threshold or not all(current_prices):
                continue
            item_counts = Counter(configuration).items()
            amount = min(
                min(remaining_demand[i], max(schedule.step * scales[i], n)) / n
                for i, n in item_counts
            )
            amounts[configuration] += amount
            for item, count in item_counts:
                remaining_demand[item] -= amount * count
                decay = math.exp(-schedule.rate * amount * count / scales[item])
                prices[item] *= decay if remaining_demand[item] > ROUNDING_ERROR else 0
    return amounts, lower_bound


def solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[Configuration]]:
    """Solve the unbounded knapsack, returning the best value and configuration for each capacity."""
    best_values = np.zeros(len(prices))
    best_configurations = [()]
    for capacity in range(1, len(prices)):
        candidates = best_values[:capacity] + prices[capacity:0:-1]
        remainder = int(candidates.argmax())
        best_values[capacity] = candidates[remainder]
        best_configurations.append(
            (capacity - remainder, *best_configurations[remainder])
            if prices[capacity - remainder]
            else best_configurations[remainder]
        )
    return best_values, best_configurations


def round_solution(amounts: dict[Configuration, float], demand: np.ndarray) -> Counter:
    """Round the fractional solution down, then pack the remaining pieces by best-fit decreasing."""
    capacity = len(demand) - 1
    remaining_demand = demand.tolist()
    groups = (
        []
    )  # (free_space, configuration, num_sequences), sorted by ascending free space.

    def add_group(configuration: Configuration, num_sequences: int) -> None:
        if configuration and num_sequences:
            insort(
                groups, (capacity - sum(configuration), configuration, num_sequences)
            )

    for configuration, amount in amounts.items():
        item_counts = Counter(configuration).items()
        num_sequences = min(
            int(amount + ROUNDING_ERROR),
            *(remaining_demand[item] // n for item, n in item_counts)
        )
        add_group(configuration, num_sequences)
        for item, count in item_counts:
            remaining_demand[item] -= num_sequences * count

    for length in range(capacity, 0, -1):
        while remaining_demand[length]:
            best_fit = bisect_left(groups, (length,))
            empty_group = (capacity, (), remaining_demand[length])
            free_space, configuration, num_sequences = (
                groups.pop(best_fit) if groups[best_fit:] else empty_group
            )
            pieces_per_sequence = min(free_space // length, remaining_demand[length])
            num_filled = min(
                num_sequences, remaining_demand[length] // pieces_per_sequence
            )
            add_group(configuration + (length,) * pieces_per_sequence, num_filled)
            add_group(configuration, num_sequences - num_filled)
            remaining_demand[length] -= num_filled * pieces_per_sequence

    plan = Counter()
    for _, configuration, num_sequences in groups:
        plan[configuration] += num_sequences
    return plan
