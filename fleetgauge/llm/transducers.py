"""Weighted finite-state transducers with one input tag and one output tag per arc.

Weights are multiplied along a path and summed across paths.
"""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from typing import NamedTuple

# (output tag, weight, target state)
Arc = tuple[str, float, Hashable]


class Transducer(NamedTuple):
    """A transducer with start state 0. `arcs[state][tag]` lists the arcs for an input tag."""

    arcs: list[dict[str, list[Arc]]]
    finals: frozenset[int]

    @classmethod
    def explore(
        cls,
        tags: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> "Transducer":
        """Build a transducer by breadth-first search of the states reachable from `start`."""
        state_ids, states, table = {start: 0}, [start], []
        for state in states:
            row = {tag: [] for tag in tags}
            for tag, arcs in row.items():
                for output_tag, weight, target in transition(state, tag):
                    if target not in state_ids:
                        state_ids[target] = len(states)
                        states.append(target)
                    arcs.append((output_tag, weight, state_ids[target]))
            table.append(row)
        return cls(
            table, frozenset(state_ids[state] for state in states if is_final(state))
        )

    def then(self, other: "Transducer") -> "Transducer":
        """Compose with `other`, using this transducer's output as its input."""

        def transition(state: tuple[int, int], tag: str) -> Iterable[Arc]:
            for intermediate_tag, left_weight, left_target in self.arcs[state[0]][tag]:
                for output_tag, right_weight, right_target in other.arcs[state[1]][
                    intermediate_tag
                ]:
                    yield output_tag, left_weight * right_weight, (
                        left_target,
                        right_target,
                    )

        def is_final(state: tuple[int, int]) -> bool:
            return state[0] in self.finals and state[1] in other.finals

        return self.explore(self.arcs[0], (0, 0), transition, is_final)

    def union(self, other: "Transducer") -> "Transducer":
        """Return a transducer containing the paths of both operands."""
        operands = (self, other)

        def transition(state: tuple, tag: str) -> Iterable[Arc]:
            for idx, substate in state:
                for output_tag, weight, target in operands[idx].arcs[substate][tag]:
                    yield output_tag, weight, ((idx, target),)

        def is_final(state: tuple) -> bool:
            return any(substate in operands[idx].finals for idx, substate in state)

        return self.explore(self.arcs[0], ((0, 0), (1, 0)), transition, is_final)

    def weigh(self, tagged_words: Iterable[tuple[str, float]]) -> float:
        """Sum the weights of all accepting paths.

        A word's weight is applied only on arcs that rewrite its tag.
        """
        state_weights = {0: 1.0}
        for tag, word_weight in tagged_words:
            prev_weights, state_weights = state_weights, defaultdict(float)
            for state, total in prev_weights.items():
                for output_tag, weight, target in self.arcs[state][tag]:
                    state_weights[target] += (
                        total * weight * (1.0 if output_tag == tag else word_weight)
                    )
        return sum(
            (total for state, total in state_weights.items() if state in self.finals),
            0.0,
        )
