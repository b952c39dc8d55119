"""Find the minimum-cost edits that make conversation roles alternate, by dynamic programming over the turns.

Role initials must match ``(s?(ua)+)?``, which a four-state automaton recognizes. The algorithm tracks the cheapest path
to each state, sorted in ASCII order of the paths' audit strings. No such string is a prefix of another, as each ends
with the edit of the latest turn, so this order breaks all later ties and the strings themselves need not be stored.

An edit script encodes edits together with the roles they assign: ``K`` keeps a turn and ``D`` deletes it, ``U`` and
``A`` reassign it to the user or the assistant, and ``u`` and ``a`` insert an empty user or assistant turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

_KEEP_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_ROLE_TO_STATE = {"u": AFTER_USER, "a": AFTER_ASSISTANT}

# Candidate edits for a turn, in audit string order: D, IK, IR, K, R. An insertion before a deletion is equivalent to
# one after it, and two consecutive insertions are only useful at the end of the conversation.
_MOVES = [
    (state, script)
    for state in STATES
    for script in (
        ("D", "aK", "aU", "K", "A")
        if state == AFTER_USER
        else ("D", "uK", "uA", "K", "U")
    )
]
_CLOSING_SCRIPTS = {START: "", AFTER_SYSTEM: "ua", AFTER_USER: "a", AFTER_ASSISTANT: ""}

# (state, cost of the best path to it) pairs, sorted by the paths' audit strings.
Frontier = Sequence[tuple[int, int]]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit and the penalty for retaining a truncated turn. Keeping a valid turn costs nothing."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                f"Edits must cost something, and truncation cannot earn anything: {self}"
            )

    def of(self, op: str) -> int:
        return {"K": 0, "D": self.delete}.get(
            op, self.insert if op.islower() else self.rerole
        )


class TransitionTable(dict):
    """Memoized mapping from (frontier, role initial, defect) to (next frontier, added cost, backpointer per state).

    Costs are relative to the cheapest state, and states too costly to ever become optimal are pruned. This leaves few
    distinct frontiers, so each transition is computed once and cached.
    """

    def __init__(self, costs: EditCosts):
        super().__init__()
        self.costs = costs

    def __missing__(
        self, key: tuple[Frontier, str, str | None]
    ) -> tuple[Frontier, int, bytes]:
        frontier, role, defect = key
        next_frontier, moves = _advance_frontier(
            frontier, lambda state: self._moves(state, role, defect)
        )
        min_cost = min(cost for _, cost in next_frontier)
        max_cost_gap = 3 * self.costs.insert + self.costs.delete
        pruned_frontier = tuple(
            (state, cost - min_cost)
            for state, cost in next_frontier
            if cost - min_cost <= max_cost_gap
        )
        self[key] = (
            pruned_frontier,
            min_cost,
            bytes(moves.get(state, 0) for state in STATES),
        )
        return self[key]

    def _moves(
        self, from_state: int, role: str, defect: str | None
    ) -> Iterator[tuple[int, int, int]]:
        for move_index, (state, script) in enumerate(_MOVES):
            if state != from_state or (
                defect in ("blank", "duplicate") and script != "D"
            ):
                continue
            for op in script.replace("D", ""):
                state = (
                    _KEEP_TRANSITIONS.get((state, role))
                    if op == "K"
                    else _ROLE_TO_STATE[op.lower()]
                )
            if state is not None:
                penalty = (
                    self.costs.truncated
                    if defect == "truncated" and script != "D"
                    else 0
                )
                yield state, penalty + sum(map(self.costs.of, script)), move_index


class Trellis:
    """Viterbi state for a chunk of consecutive turns: the frontier and four bytes of backpointers per turn."""

    def __init__(self, transitions: TransitionTable, entry: int = START):
        self._transitions = transitions
        self._frontier: Frontier = ((entry, 0),)
        self._spent = 0
        self.backpointers = bytearray()

    def add(self, role: str, defect: str | None) -> None:
        self._frontier, added_cost, pointers = self._transitions[
            self._frontier, role, defect
        ]
        self._spent += added_cost
        self.backpointers += pointers

    def frontier(self) -> Frontier:
        return [(state, self._spent + cost) for state, cost in self._frontier]

    def finish(self) -> list[str]:
        """Return each turn's edit script, assuming the conversation ends here."""
        return trace_back(
            self.backpointers,
            _best_final_state(self._frontier, self._transitions.costs),
            is_last=True,
        )


def trace_back(backpointers: bytes, state: int, is_last: bool) -> list[str]:
    """Return each turn's edit script on the best path to ``state``. The last chunk also gets the closing insertions."""
    closing_script = _CLOSING_SCRIPTS[state] if is_last else ""
    scripts = []
    for offset in reversed(range(0, len(backpointers), len(STATES))):
        state, script = _MOVES[backpointers[offset + state]]
        scripts.append(script)
    scripts[0] += closing_script
    return scripts[::-1]


def resolve_boundary_states(
    chunks: Iterable[Sequence[Frontier]], costs: EditCosts
) -> list[int]:
    """Return the states before, between and after consecutive chunks, given each chunk's frontier per entry state."""
    frontier, backpointers = [(START, 0)], []
    for chunk in chunks:
        frontier, entry_by_exit = _advance_frontier(
            frontier,
            lambda entry, chunk=chunk: ((*path, entry) for path in chunk[entry]),
        )
        backpointers.append(entry_by_exit)
    states = [_best_final_state(frontier, costs)]
    for entry_by_exit in reversed(backpointers):
        states.append(entry_by_exit[states[-1]])
    return states[::-1]


def _advance_frontier(
    frontier: Frontier, get_moves: Callable[[int], Iterable[tuple[int, int, int]]]
) -> tuple[Frontier, dict[int, int]]:
    """Return the next frontier and the label of the best move into each state.

    ``get_moves`` must yield (target, cost, label) tuples in audit string order.
    """
    paths = (
        (target, base + cost, label)
        for state, base in frontier
        for target, cost, label in get_moves(state)
    )
    best: dict[int, tuple[int, int]] = {}
    for target, cost, label in paths:
        if target not in best or cost < best[target][0]:
            best.pop(target, None)
            best[target] = cost, label
    return [(state, cost) for state, (cost, _) in best.items()], {
        state: label for state, (_, label) in best.items()
    }


def _best_final_state(frontier: Frontier, costs: EditCosts) -> int:
    return min(
        frontier,
        key=lambda path: path[1] + len(_CLOSING_SCRIPTS[path[0]]) * costs.insert,
    )[0]
