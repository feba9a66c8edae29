"""The cheapest edits that give a conversation's turns a legal order of roles.

A legal order is nothing, or an optional system turn and then pairs of user and
assistant. Turns are symbols: the role's initial and whether the turn must go
(``!``), ends too early (``~``) or is fine (``.``).
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FAR = 1 << 60
#: The state that a turn of each role leads to, from the states that allow it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The state that a user or assistant turn leads to, whichever is due.
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INSERT, REROLE, DELETE, CUT_SHORT = 2, 2, 3, 1

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]


def _apply(m: Matrix, v: Vector) -> Vector:
    return tuple(min(a + b for a, b in zip(row, v)) for row in m)


def _product(a: Matrix, b: Matrix) -> Matrix:
    columns = tuple(zip(*b))
    return tuple(tuple(min(x + y for x, y in zip(row, c)) for c in columns) for row in a)


@lru_cache
def _inserts() -> Matrix:
    """Cost to get from one state to another by inserted turns alone."""
    step = tuple(tuple(0 if s == t else INSERT if DUE[s] == t else FAR for t in STATES) for s in STATES)
    return _product(step, _product(step, step))


def _options(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may be done with a turn: the edit's letter, its cost and the state after it."""
    role, fault = symbol
    found = [("D", DELETE, state)]
    if fault != "!":
        extra = CUT_SHORT if fault == "~" else 0
        if state in AFTER.get(role, ()):
            found.append(("K", extra, AFTER[role][state]))
        found.append(("R", REROLE + extra, DUE[state]))
    return found


@lru_cache
def _power(symbol: str, k: int) -> Matrix:
    """Costs of 2**k turns with one symbol, inserted turns before each of them included."""
    if k:
        half = _power(symbol, k - 1)
        return _product(half, half)
    turn = [[FAR] * len(STATES) for _ in STATES]
    for s in STATES:
        for _, cost, t in _options(symbol, s):
            turn[s][t] = min(turn[s][t], cost)
    return _product(_inserts(), tuple(map(tuple, turn)))


def _advance(symbol: str, length: int, v: Vector) -> Vector:
    """Costs to the end from before a run of equal symbols, given those from after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            v = _apply(_power(symbol, k), v)
    return v


@lru_cache(maxsize=100_000)
def _unroll(symbol: str, k: int, after: Vector, state: int) -> tuple[str, int]:
    """Edits of 2**k equal turns, and the state they lead to: of the cheapest, the least in ASCII order.

    ``after`` has the costs from behind these turns on, less the smallest of them.
    """
    if k:
        first, state = _unroll(symbol, k - 1, _level(_apply(_power(symbol, k - 1), after)), state)
        second, state = _unroll(symbol, k - 1, after, state)
        return first + second, state
    costs, edits = _apply(_power(symbol, 0), after), ""
    while True:
        for letter, cost, t in sorted([*_options(symbol, state), ("I", INSERT, DUE[state])]):
            if cost + (costs if letter == "I" else after)[t] == costs[state]:
                break
        edits, state = edits + letter, t
        if letter != "I":
            return edits, state


def _level(v: Vector) -> Vector:
    return tuple(x - min(v) for x in v)


def repair_roles(pieces: list[tuple[str, str]]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of the cheapest edits, and for each piece the state before it and its edits.

    ``pieces`` are consecutive parts of a conversation: the initials of its
    roles and its faults, one character for each turn. Edits are K (keep), R
    (give it the role that is due), D (delete) and I (insert an empty turn of the role that is due).
    """
    runs = [[(symbol, len(list(same))) for symbol, same in groupby(map("".join, zip(*p)))] for p in pieces]
    after = _apply(_inserts(), (0, FAR, FAR, 0))
    ends = []
    for piece in reversed(runs):
        for symbol, length in reversed(piece):
            ends.append(after)
            after = _advance(symbol, length, after)
    cost, state, found = after[START], START, []
    for piece in runs:
        edits, before = [], state
        for symbol, length in piece:
            end, done = ends.pop(), 0
            for k in range(length.bit_length()):  # blocks of 2**k turns, the smallest first
                if length >> k & 1:
                    done += 1 << k
                    text, state = _unroll(symbol, k, _level(_advance(symbol, length - done, end)), state)
                    edits.append(text)
        found.append((before, "".join(edits)))
    if state in (SYSTEM, USER):  # only an assistant's turn can end a conversation
        missing = "I" if state == USER else "II"
        found[-1] = (found[-1][0], found[-1][1] + missing)
    return cost, found


def apply_edits(state: int, edits: str, turns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The repaired role and text of some turns, given the state before them."""
    names = {USER: "user", ASSISTANT: "assistant"}
    rows, repaired = iter(turns), []
    for e in edits:
        if e == "I":
            state = DUE[state]
            repaired.append((names[state], ""))
            continue
        role, text = next(rows)
        if e != "D":
            state = AFTER[role[0]][state] if e == "K" else DUE[state]
            repaired.append((role if e == "K" else names[state], text))
    return repaired
