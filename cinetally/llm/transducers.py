"""Weighted finite-state transducers with lazy composition and union.

An arc has an input symbol, an output symbol and a cost (a negative log probability). Costs are
summed along a path. Alternative paths are combined by taking the minimum cost (the tropical
semiring) or by summing their probabilities (the log semiring).
"""

import math
from collections.abc import Callable, Hashable, Iterable
from functools import cache, reduce

Arc = tuple[str, float, Hashable]

REJECT_COST = math.inf


def either(cost: float, other: float) -> float:
    """Add two costs in the log semiring, returning the cost of their summed probabilities."""
    low, high = sorted((cost, other))
    return low if high == REJECT_COST else low - math.log1p(math.exp(low - high))


class Transducer:
    """A lazily evaluated weighted finite-state transducer.

    ``arcs(state, symbol)`` yields (output, cost, next state), and ``final(state)`` returns the cost
    of ending in that state.
    """

    def __init__(
        self,
        starts: Iterable[Hashable],
        arcs: Callable[[Hashable, str], Iterable[Arc]],
        final: Callable[[Hashable], float] = lambda state: 0.0,
    ):
        self.starts, self.final = tuple(starts), final
        self.arcs = cache(lambda state, symbol: tuple(arcs(state, symbol)))

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def arcs(states, symbol):
            for intermediate, cost, state in self.arcs(states[0], symbol):
                for output, other_cost, other_state in other.arcs(
                    states[1], intermediate
                ):
                    yield output, cost + other_cost, (state, other_state)

        starts = [(left, right) for left in self.starts for right in other.starts]
        return Transducer(
            starts, arcs, lambda pair: self.final(pair[0]) + other.final(pair[1])
        )

    def union(self, other: "Transducer") -> "Transducer":
        """Return a transducer containing the paths of both this one and ``other``."""

        def arcs(tagged_state, symbol):
            fst, state = tagged_state
            for output, cost, next_state in fst.arcs(state, symbol):
                yield output, cost, (fst, next_state)

        starts = [(fst, state) for fst in (self, other) for state in fst.starts]
        return Transducer(
            starts, arcs, lambda tagged_state: tagged_state[0].final(tagged_state[1])
        )

    def cost(
        self, symbols: Iterable[str], plus: Callable[[float, float], float] = min
    ) -> float:
        """Combine the costs of paths accepting ``symbols`` with ``plus``.

        Return ``REJECT_COST`` if there is no accepting path.
        """
        costs = dict.fromkeys(self.starts, 0.0)
        for symbol in symbols:
            prev_costs, costs = costs, {}
            for state, path_cost in prev_costs.items():
                for _, cost, next_state in self.arcs(state, symbol):
                    costs[next_state] = plus(
                        costs.get(next_state, REJECT_COST), path_cost + cost
                    )
        return reduce(
            plus,
            (cost + self.final(state) for state, cost in costs.items()),
            REJECT_COST,
        )
