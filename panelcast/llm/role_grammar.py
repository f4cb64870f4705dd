"""Minimum-cost repair of a role sequence into a well-formed chat, using generalised LR (GLR) parsing.

For each row, every stack forks to keep the row, delete it or change its role; insertions fork stacks between rows.
Stacks share their tails, forming a graph-structured stack. In this grammar the top state alone determines what may
follow, so stacks with the same top state merge into the one with the lowest (cost, edit script), and only a few
are active at a time.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

# The terminals are the initials of system, user and assistant.
GRAMMAR_RULES = (
    ("Chat", ()),
    ("Chat", ("Dialogue",)),
    ("Chat", ("s", "Dialogue")),
    ("Dialogue", ("Exchange",)),
    ("Dialogue", ("Dialogue", "Exchange")),
    ("Exchange", ("u", "a")),
)
# Roles that an edit may assign, keyed by initial.
SPEAKER_ROLES = {"u": "user", "a": "assistant"}

# The initial parser state, and a sentinel state for a complete chat.
START, END = 0, -1

Stack = tuple[int, "Stack | None"]
StackTops = dict[int, tuple[int, str, Stack]]


class EditCosts(NamedTuple):
    """Cost of each edit, plus the penalty for a truncated row that is not deleted. Keeping a row is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class RoleParser:
    """LR(0) automaton for ``GRAMMAR_RULES``, with a search for minimum-cost repairs."""

    def __init__(self, costs: EditCosts = EditCosts()):
        if min(costs) < 0 or not costs.insert:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )
        self.costs, self._moves = costs, []
        states = [
            _closure(
                {(head, body, 0) for head, body in GRAMMAR_RULES if head == "Chat"}
            )
        ]
        for items in states:
            transitions = {}
            for symbol in sorted(
                {body[dot] for _, body, dot in items if dot < len(body)}
            ):
                target = _closure(
                    {
                        (head, body, dot + 1)
                        for head, body, dot in items
                        if symbol in body[dot : dot + 1]
                    }
                )
                if target not in states:
                    states.append(target)
                transitions[symbol] = states.index(target)
            self._moves.append(transitions)
        completed_rules = [
            {head: len(body) for head, body, dot in items if dot == len(body)}
            for items in states
        ]
        self._accepts = [
            rules.pop("Chat", None) is not None for rules in completed_rules
        ]
        self._reductions = [list(rules.items()) for rules in completed_rules]
        # Edits of the shortest full chat reach every top state, and stacks with the same top state are equivalent.
        reachable = self._read(
            {START: (0, "", (START, None))},
            [(role_initial, None) for role_initial in "sua"],
        )
        self.stacks = {state: stack for state, (_, _, stack) in reachable.items()}

    def repairs(
        self, rows: Iterable[tuple[str, str | None]], entry_state: int = START
    ) -> dict[int, tuple[int, str]]:
        """Return the lowest (cost, edit script) for ``rows`` from ``entry_state`` to each reachable state and ``END``.

        Each row is a role initial and its defect, if any. An edit script lists the initial of every edit, in order.
        """
        tops = self._read({entry_state: (0, "", self.stacks[entry_state])}, rows)
        best_accepted = min(
            path[:2]
            for state, path in self._with_insertions(tops).items()
            if self._accepts[state]
        )
        return {state: path[:2] for state, path in tops.items()} | {END: best_accepted}

    def awaits_answer(self, state: int) -> bool:
        return "a" in self._moves[state]

    def _read(
        self, tops: StackTops, rows: Iterable[tuple[str, str | None]]
    ) -> StackTops:
        for role_initial, defect in rows:
            prev_tops, tops = self._with_insertions(tops), {}
            for state, (cost, edits, stack) in prev_tops.items():
                self._merge(tops, cost + self.costs.delete, edits + "D", stack)
                if defect in ("blank", "duplicate"):
                    continue
                cost += self.costs.truncated if defect else 0
                for symbol, target in self._moves[state].items():
                    if symbol == role_initial:
                        self._merge(tops, cost, edits + "K", (target, stack))
                    elif symbol in SPEAKER_ROLES:
                        self._merge(
                            tops, cost + self.costs.rerole, edits + "R", (target, stack)
                        )
        return tops

    def _with_insertions(self, tops: StackTops) -> StackTops:
        frontier = tops.values()
        while frontier:
            prev_tops, tops = tops, dict(tops)
            for cost, edits, stack in frontier:
                for symbol in SPEAKER_ROLES.keys() & self._moves[stack[0]].keys():
                    self._merge(
                        tops,
                        cost + self.costs.insert,
                        edits + "I",
                        (self._moves[stack[0]][symbol], stack),
                    )
            frontier = [
                path for state, path in tops.items() if path is not prev_tops.get(state)
            ]
        return tops

    def _merge(self, tops: StackTops, cost: int, edits: str, stack: Stack) -> None:
        """Merge a stack and its reductions into ``tops``, keeping the cheapest for each state that can shift."""
        state = stack[0]
        if self._moves[state] and (
            state not in tops or (cost, edits) < tops[state][:2]
        ):
            tops[state] = cost, edits, stack
        for head, length in self._reductions[state]:
            tail = stack
            for _ in range(length):
                tail = tail[1]
            self._merge(tops, cost, edits, (self._moves[tail[0]][head], tail))


def _closure(items: set[tuple[str, tuple[str, ...], int]]) -> frozenset:
    next_symbols = {body[dot] for _, body, dot in items if dot < len(body)}
    new_items = {
        (head, body, 0) for head, body in GRAMMAR_RULES if head in next_symbols
    } - items
    return _closure(items | new_items) if new_items else frozenset(items)
