"""Weighted finite-state transducers that emit one output symbol per input symbol.

Weights use the max-plus semiring: they are summed along a path, and the maximum-weight path wins.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass

Arc = tuple[int, float, Hashable]


@dataclass(frozen=True)
class Transducer:
    """A transducer where `arcs[state][symbol]` lists `(output, weight, next state)` transitions.

    State 0 is the start state, and all states are accepting.
    """

    arcs: list[list[list[Arc]]]

    @classmethod
    def unfold(
        cls,
        num_symbols: int,
        start: Hashable,
        transition: Callable[[Hashable, int], Iterable[Arc]],
    ) -> "Transducer":
        """Build a transducer by expanding `transition(state, symbol)` breadth-first from `start`."""
        states, state_ids = [start], {start: 0}

        def index_arc(arc: Arc) -> Arc:
            output, weight, target = arc
            if target not in state_ids:
                state_ids[target] = len(states)
                states.append(target)
            return int(output), weight, state_ids[target]

        arcs = []
        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                [
                    list(map(index_arc, transition(state, symbol)))
                    for symbol in range(num_symbols)
                ]
            )
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state: tuple[int, int], symbol: int) -> Iterator[Arc]:
            for intermediate, weight, target in self.arcs[state[0]][symbol]:
                for output, other_weight, other_target in other.arcs[state[1]][
                    intermediate
                ]:
                    yield output, weight + other_weight, (target, other_target)

        return Transducer.unfold(len(self.arcs[0]), (0, 0), transition)

    def best_weight(self, symbols: Iterable[int]) -> float:
        """Return the maximum path weight (Viterbi score) for the input symbols."""
        scores = {0: 0.0}
        for symbol in symbols:
            next_scores = {}
            for state, score in scores.items():
                for _, weight, target in self.arcs[state][symbol]:
                    if (
                        target not in next_scores
                        or score + weight > next_scores[target]
                    ):
                        next_scores[target] = score + weight
            scores = next_scores
        return max(scores.values(), default=float("-inf"))
