"""Linear-space minimum-cost path search over a sequence of steps with few states (based on Hirschberg, 1975)."""

import math
from collections.abc import Sequence

# A step is a list of (source state, target state, cost, label) transitions, with at most one per state pair.
# Ties go to the lexicographically smallest label sequence. Transitions from the same state must have distinct labels.
Transition = tuple[int, int, int, str | int]
Step = Sequence[Transition]


def find_min_cost_path(
    steps: Sequence[Step], start_state: int, closing_costs: dict[int, int]
) -> list[int]:
    """Return the state after each step on the minimum-cost path from `start_state` to a state in `closing_costs`.

    A forward pass and a backward pass meet at the midpoint. The optimal path goes through the state with the
    lowest combined cost, with ties broken by the smallest label sequence leading to it. Both halves are then
    solved recursively, so no backpointer table is needed.
    """
    if not steps:
        return []
    middle = (len(steps) + 1) // 2
    forward = _forward_pass(steps[:middle], start_state)
    backward = _backward_pass(steps[middle:], closing_costs)
    scores = {
        state: (cost + backward[state], rank)
        for state, (cost, rank) in forward.items()
        if state in backward
    }
    middle_state = min(scores, key=scores.get)
    if len(steps) == 1:
        return [middle_state]
    return find_min_cost_path(
        steps[:middle], start_state, {middle_state: 0}
    ) + find_min_cost_path(steps[middle:], middle_state, closing_costs)


def as_one_step(steps: Sequence[Step], states: Sequence[int]) -> list[Transition]:
    """Collapse `steps` into one step that preserves the optimal path's boundary states within a longer sequence."""
    return [
        (source, target, *score)
        for source in states
        for target, score in _forward_pass(steps, source).items()
    ]


def _forward_pass(
    steps: Sequence[Step], start_state: int
) -> dict[int, tuple[int, int]]:
    """Map each reachable state to the cost of its optimal path and that path's rank by label sequence."""
    frontier = {start_state: (0, 0)}
    for step in steps:
        best_by_state = {}
        for source, target, cost, label in step:
            if source in frontier:
                candidate = (frontier[source][0] + cost, frontier[source][1], label)
                best_by_state[target] = min(
                    candidate, best_by_state.get(target, candidate)
                )
        sorted_by_labels = sorted(
            (rank, label, state, cost)
            for state, (cost, rank, label) in best_by_state.items()
        )
        frontier = {
            state: (cost, rank)
            for rank, (_, _, state, cost) in enumerate(sorted_by_labels)
        }
    return frontier


def _backward_pass(
    steps: Sequence[Step], closing_costs: dict[int, int]
) -> dict[int, int]:
    """Map each state that can reach a final state to its minimum remaining cost."""
    remaining_costs = closing_costs
    for step in reversed(steps):
        next_costs, remaining_costs = remaining_costs, {}
        for source, target, cost, _ in step:
            if target in next_costs:
                remaining_costs[source] = min(
                    cost + next_costs[target], remaining_costs.get(source, math.inf)
                )
    return remaining_costs
