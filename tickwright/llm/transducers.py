"""Small weighted finite-state transducers with one input and one output symbol per transition.

Weights are multiplied along a path, and the highest-weight path determines the result.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple

# A transition: (output symbol, weight, next state).
Arc = tuple[str, float, Hashable]
# The alternative (symbol, weight) pairs at one input position.
Readings = Sequence[tuple[str, float]]


class Transducer(NamedTuple):
    """A ``start`` state, the ``arcs`` for a state and symbol, and each state's ``final`` weight."""

    start: Hashable
    arcs: Callable[[Hashable, str], Iterable[Arc]]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def arcs(state: tuple, symbol: str) -> Iterator[Arc]:
            for intermediate, weight, target in self.arcs(state[0], symbol):
                for output, other_weight, other_target in other.arcs(
                    state[1], intermediate
                ):
                    yield output, weight * other_weight, (target, other_target)

        def final(state: tuple) -> float:
            return self.final(state[0]) * other.final(state[1])

        return Transducer((self.start, other.start), arcs, final)


class Automaton:
    """A transition table of a transducer's reachable states, precomputed for fast scoring."""

    def __init__(self, transducer: Transducer, alphabet: Sequence[str]) -> None:
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._steps = []
        for state in states:
            self._steps.append({symbol: [] for symbol in alphabet})
            for symbol in alphabet:
                for _, weight, target in transducer.arcs(state, symbol):
                    if state_ids.setdefault(target, len(states)) == len(states):
                        states.append(target)
                    self._steps[-1][symbol].append((state_ids[target], weight))
        self._finals = [transducer.final(state) for state in states]

    def best_weight(self, lattice: Iterable[Readings]) -> float:
        """Return the weight of the best path through the lattice, or zero if there is no path."""
        scores = {0: 1.0}
        for alternatives in lattice:
            prev_scores, scores = scores, {}
            for state, path_weight in prev_scores.items():
                for symbol, symbol_weight in alternatives:
                    for target, weight in self._steps[state][symbol]:
                        scores[target] = max(
                            scores.get(target, 0.0),
                            path_weight * symbol_weight * weight,
                        )
        return max(
            (weight * self._finals[state] for state, weight in scores.items()),
            default=0.0,
        )
