"""A state machine for chat role transitions, with minimum-cost repair of invalid sequences.

The state is the role of the most recent message. Each turn causes a state transition whose cost is
that of the edits it requires, so a turn can be represented as a cost matrix. A repair is a shortest
path through these matrices, and their min-plus product summarises any run of consecutive turns.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import inf
from operator import add
from typing import NamedTuple

START = "start"

ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant",),
}

# Maps alternative role names used in chat datasets to the canonical roles.
ROLE_ALIASES = {
    "ai": "assistant",
    "bot": "assistant",
    "developer": "system",
    "function": "tool",
    "gpt": "assistant",
    "human": "user",
    "model": "assistant",
}

Matrix = list[list[float]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. ``label`` assigns a role to a turn with a missing or unknown one."""

    label: int = 1
    merge: int = 2
    relabel: int = 3
    insert: int = 4


class TurnEdit(NamedTuple):
    """The repair for one turn: empty messages ``inserted`` before it, and any merge or relabel."""

    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


class TurnAutomaton:
    """An automaton for conversations that follow ``transitions`` and end with ``last_role``.

    Turns can only be relabelled to one of the ``assignable_roles``, so that a repair never promotes
    user content to a system prompt.
    """

    def __init__(
        self,
        transitions: Mapping[str, Sequence[str]] = ALLOWED_TRANSITIONS,
        last_role: str = "assistant",
        assignable_roles: Sequence[str] = ("user", "assistant"),
        costs: EditCosts = EditCosts(),
    ) -> None:
        self.states = [START, *(role for role in transitions if role != START)]
        self._legal_turns = transitions
        self._assignable = assignable_roles
        self._costs = costs
        self._edits = {
            role: [
                [self._best_edit(role, source, target) for target in self.states]
                for source in self.states
            ]
            for role in [None, *self.states[1:]]
        }
        self._matrices = {
            role: [[edit.cost for edit in row] for row in table]
            for role, table in self._edits.items()
        }
        self.endings = [self._ending(state, last_role) for state in self.states]

    def edit(self, role: str | None, source: int, target: int) -> TurnEdit:
        """Return the cheapest edit that takes a ``role`` turn from state ``source`` to ``target``."""
        return self._edits.get(role, self._edits[None])[source][target]

    def matrices(self, roles: Sequence[str | None]) -> list[Matrix]:
        """Return the cost matrix for each turn."""
        return [self._matrices.get(role, self._matrices[None]) for role in roles]

    def cheapest_path(
        self, matrices: Sequence[Matrix], start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state sequence through ``matrices`` (Viterbi algorithm).

        The path includes the state before and after each matrix. If ``end_state`` is None, the
        conversation ends here and the final state is chosen with its ending cost included.
        """
        totals = [
            0 if state == start_state else inf for state in range(len(self.states))
        ]
        backpointers = []
        for matrix in matrices:
            incoming_costs = [list(map(add, totals, column)) for column in zip(*matrix)]
            totals = [min(costs) for costs in incoming_costs]
            backpointers.append(
                [costs.index(total) for costs, total in zip(incoming_costs, totals)]
            )
        if end_state is None:
            final_costs = [
                total + ending.cost for total, ending in zip(totals, self.endings)
            ]
            end_state = final_costs.index(min(final_costs))
        path = [end_state]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return path[::-1]

    def _route(self, source: str, target: str) -> tuple[str, ...] | None:
        """Return the shortest non-empty role sequence from ``source`` to ``target``, if any."""
        queue = deque((role,) for role in self._legal_turns[source])
        visited = set()
        while queue:
            route = queue.popleft()
            if route[-1] == target:
                return route
            if route[-1] not in visited:
                visited.add(route[-1])
                queue.extend((*route, role) for role in self._legal_turns[route[-1]])
        return None

    def _best_edit(self, role: str | None, source: str, target: str) -> TurnEdit:
        costs, relabelled = self._costs, role != target
        if relabelled and target not in self._assignable:
            return TurnEdit(inf)
        label_cost = relabelled * (costs.relabel if role else costs.label)
        candidates = [TurnEdit(inf)]
        if source == target:
            candidates.append(TurnEdit(label_cost + costs.merge, (), True, relabelled))
        if route := self._route(source, target):
            inserted = route[:-1]
            candidates.append(
                TurnEdit(
                    label_cost + costs.insert * len(inserted),
                    inserted,
                    False,
                    relabelled,
                )
            )
        return min(candidates)

    def _ending(self, state: str, last_role: str) -> TurnEdit:
        inserted = () if state == last_role else self._route(state, last_role)
        return (
            TurnEdit(inf)
            if inserted is None
            else TurnEdit(self._costs.insert * len(inserted), inserted)
        )


def min_plus_product(matrices: Sequence[Matrix]) -> Matrix:
    """Return the minimum cost between each pair of states after applying ``matrices`` in order."""

    def multiply(left: Matrix, right: Matrix) -> Matrix:
        columns = list(zip(*right))
        return [[min(map(add, row, column)) for column in columns] for row in left]

    return reduce(multiply, matrices)
