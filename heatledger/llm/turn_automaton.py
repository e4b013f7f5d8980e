"""Valid chat role transitions, and the minimum-cost edits that make a sequence of turns conform to them.

A state is the role of the current turn, as its index in ``ROLES``. Each turn has a matrix of
state transition costs, so the minimum-cost repair is a shortest path through a sequence of matrices.
"""

import math
from collections import deque
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant", "tool")
SYSTEM, USER, ASSISTANT, TOOL = range(len(ROLES))

# Sentinel for both the initial state (no turn yet) and a missing or unknown role.
NO_ROLE = len(ROLES)

ALLOWED_TRANSITIONS = {
    NO_ROLE: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER, TOOL),
    TOOL: (ASSISTANT,),
}
FINAL_STATE = ASSISTANT
STATES = range(len(ALLOWED_TRANSITIONS))


class RepairCosts(NamedTuple):
    """Costs of merging a turn into the previous one, inserting an empty turn, changing a role and filling a missing role."""

    merge: float = 3
    insert: float = 4
    relabel: float = 5
    label: float = 1


class Edit(NamedTuple):
    """An edit for one turn: either ``merged`` into the previous turn, or appended after the ``inserted`` empty turns."""

    cost: float
    merged: bool
    inserted: tuple[int, ...]


class TurnAutomaton:
    """Role state machine: ``edits[state][role]`` is a transition's edit; ``closings[state]`` lists the empty turns to end with."""

    def __init__(self, costs: RepairCosts):
        self.edits = [
            [_min_cost_edit(state, role, costs) for role in STATES] for state in STATES
        ]
        self.closings = [
            (
                ()
                if state == FINAL_STATE
                else (*_find_roles_to_insert(state, FINAL_STATE), FINAL_STATE)
            )
            for state in STATES
        ]
        self._closing_costs = np.array(
            [costs.insert * len(roles) for roles in self.closings]
        )
        transition_costs = np.array([[edit.cost for edit in row] for row in self.edits])
        self._steps = [
            transition_costs
            + [
                (
                    0
                    if role == observed_role
                    else costs.label if observed_role == NO_ROLE else costs.relabel
                )
                for role in STATES
            ]
            for observed_role in STATES
        ]

    def steps(self, roles: Iterable[int]) -> list[np.ndarray]:
        """Return the transition cost matrix for each turn."""
        return [self._steps[role] for role in roles]

    def cheapest_path(
        self, steps: Sequence, start_state: int, end_state: int | None
    ) -> tuple[list[int], float]:
        """Return the Viterbi path, including both endpoints, and its cost; an ``end_state`` of None ends the conversation.

        Ties are broken in ``ROLES`` order, from the last state backwards.
        """
        costs = np.where(np.array(STATES) == start_state, 0.0, math.inf)
        backpointers = []
        for step in steps:
            candidate_costs = costs[:, None] + step
            backpointers.append(candidate_costs.argmin(axis=0))
            costs = candidate_costs.min(axis=0)
        if end_state is None:
            costs = costs + self._closing_costs
            end_state = int(costs.argmin())
        path = [end_state]
        for predecessors in reversed(backpointers):
            path.append(int(predecessors[path[-1]]))
        return path[::-1], float(costs[end_state])


def combined(steps: Sequence) -> list[list[float]]:
    """Combine consecutive cost matrices into one using the min-plus product."""
    return reduce(
        lambda left, right: (left[:, :, None] + right).min(axis=1),
        map(np.asarray, steps),
    ).tolist()


def _min_cost_edit(state: int, role: int, costs: RepairCosts) -> Edit:
    inserted_roles = _find_roles_to_insert(state, role)
    new_turn_edit = (
        Edit(math.inf, False, ())
        if inserted_roles is None
        else Edit(costs.insert * len(inserted_roles), False, inserted_roles)
    )
    return (
        min(new_turn_edit, Edit(costs.merge, True, ()))
        if state == role != NO_ROLE
        else new_turn_edit
    )


def _find_roles_to_insert(state: int, role: int) -> tuple[int, ...] | None:
    """Return the shortest role sequence to insert between ``state`` and ``role``, or None if ``role`` is unreachable."""
    queue, visited = deque([(state, ())]), set()
    while queue:
        current_role, inserted_roles = queue.popleft()
        if role in ALLOWED_TRANSITIONS[current_role]:
            return inserted_roles
        visited.add(current_role)
        queue.extend(
            (next_role, (*inserted_roles, next_role))
            for next_role in ALLOWED_TRANSITIONS[current_role]
            if next_role not in visited
        )
    return None
