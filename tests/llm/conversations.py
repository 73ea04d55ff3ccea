"""Brute-force reference implementation of conversation repair, used to verify the operator."""

import heapq
import re
from itertools import pairwise

WHITESPACE = " \t\n\x0b\x0c\r"


def repair_by_brute_force(rows) -> dict:
    """Return the metrics, audit string and repaired messages for one conversation's sorted (turn, role, text) rows."""
    defects, seen = [], set()
    for _, role, text in rows:
        checks = {
            "blank": not text.strip(WHITESPACE),
            "duplicate": (role, text) in seen,
            "truncated": not text.rstrip(WHITESPACE).endswith((".", "!", "?")),
        }
        defects.append(
            next((name for name, has_defect in checks.items() if has_defect), None)
        )
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, messages = _find_min_cost_edits(rows, defects)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{name: defects.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            prev[1][:1] + curr[1][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        ),
        "cost": cost,
        "audit": audit,
        "messages": list(messages),
    }


def _find_min_cost_edits(rows, defects):
    """Search edit scripts in (cost, audit) order. Among those with the same role prefix, only the first is needed."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, row_idx, messages = heapq.heappop(queue)
        role_initials = "".join(role[:1] or "?" for role, _ in messages)
        if (row_idx, role_initials, len(audit)) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        visited.add((row_idx, role_initials, len(audit)))
        if row_idx == len(rows) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, audit, messages
        edits = [(3, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if row_idx < len(rows):
            (_, role, text), truncation_cost = rows[row_idx], 3 * (
                defects[row_idx] == "truncated"
            )
            edits.append((4, "D", 1, []))
            if defects[row_idx] not in ("blank", "duplicate"):
                edits.append((truncation_cost, "K", 1, [(role, text)]))
                edits += [
                    (3 + truncation_cost, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, op_code, consumed, new_messages in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op_code,
                    row_idx + consumed,
                    (*messages, *new_messages),
                ),
            )
