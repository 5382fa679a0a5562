"""Weighted finite-state transducers that emit one output symbol per input symbol.

Arcs store weight names instead of numeric values, so the same composed transducer can be used for both scoring
and fitting. Weights are summed along a path, and the highest-weighted path is selected (max-plus semiring).
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    output: str
    state: Hashable
    weights: tuple[str, ...] = ()


@dataclass(frozen=True)
class Transducer:
    """A transducer whose `arcs` are indexed by state id and input symbol. State 0 is the start state."""

    arcs: Sequence[Mapping[str, Sequence[Arc]]]
    final: frozenset[int]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[str],
        start: Hashable,
        transition: Callable[[Hashable, str], Iterable[Arc]],
        is_final: Callable[[Hashable], bool] = lambda state: True,
    ) -> Transducer:
        """Build a transducer from the states reachable from `start` via `transition`."""
        states, state_ids, arcs = [start], {start: 0}, []

        def assign_state_id(arc: Arc) -> Arc:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return arc._replace(state=state_ids[arc.state])

        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    symbol: [assign_state_id(arc) for arc in transition(state, symbol)]
                    for symbol in alphabet
                }
            )
        return cls(
            arcs,
            frozenset(
                state_id for state, state_id in state_ids.items() if is_final(state)
            ),
        )

    def compose(self, other: Transducer) -> Transducer:
        """Return the composed transducer that applies `other` to this transducer's output."""

        def transition(pair: tuple[int, int], symbol: str) -> Iterable[Arc]:
            for first in self.arcs[pair[0]][symbol]:
                for second in other.arcs[pair[1]][first.output]:
                    yield Arc(
                        second.output,
                        (first.state, second.state),
                        first.weights + second.weights,
                    )

        return Transducer.explore(
            list(self.arcs[0]),
            (0, 0),
            transition,
            lambda pair: pair[0] in self.final and pair[1] in other.final,
        )

    def best_path(
        self, symbols: Iterable[str], weights: Mapping[str, float]
    ) -> tuple[float, tuple[str, ...]]:
        """Return the total weight and weight names of the highest-weighted accepting path for `symbols` (Viterbi)."""
        paths = {0: (0.0, ())}
        for symbol in symbols:
            next_paths = {}
            for state, path in paths.items():
                for _, next_state, names in self.arcs[state][symbol]:
                    candidate = (
                        (path[0] + sum(map(weights.get, names)), path[1] + names)
                        if names
                        else path
                    )
                    if (
                        next_state not in next_paths
                        or candidate > next_paths[next_state]
                    ):
                        next_paths[next_state] = candidate
            paths = next_paths
        return max(path for state, path in paths.items() if state in self.final)
