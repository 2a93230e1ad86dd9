"""Compile regular expressions over bytes into one minimal deterministic
automaton, held as a flat array of transitions.

Supported: literals, ``\\xHH`` and escaped characters, ``[...]`` sets with
ranges, groups, ``|``, ``?``, ``*``, ``+`` and ``{n}``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def parse(pattern: str) -> tuple:
    """The pattern as nested ("set", bytes), ("cat", parts), ("alt", parts)
    and ("rep", part, least, unbounded) tuples."""
    at = 0

    def char() -> int:
        nonlocal at
        c, at = pattern[at], at + 1
        if c == "\\":
            c, at = pattern[at], at + 1
            if c == "x":
                at += 2
                return int(pattern[at - 2 : at], 16)
        return ord(c)

    def atom() -> tuple:
        nonlocal at
        if pattern[at] == "(":
            at += 1
            inner = choice()
            at += 1
            return inner
        if pattern[at] != "[":
            return "set", frozenset([char()])
        at += 1
        members = set()
        while pattern[at] != "]":
            low = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                members.update(range(low, char() + 1))
            else:
                members.add(low)
        at += 1
        return "set", frozenset(members)

    def sequence() -> tuple:
        nonlocal at
        parts = []
        while at < len(pattern) and pattern[at] not in "|)":
            part = atom()
            while at < len(pattern) and pattern[at] in "?*+{":
                sign, at = pattern[at], at + 1
                if sign == "{":
                    end = pattern.index("}", at)
                    part, at = ("cat", (part,) * int(pattern[at:end])), end + 1
                elif sign == "?":
                    part = "alt", (part, ("cat", ()))
                else:
                    part = "rep", part, int(sign == "+")
            parts.append(part)
        return "cat", tuple(parts)

    def choice() -> tuple:
        nonlocal at
        parts = [sequence()]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            parts.append(sequence())
        return ("alt", tuple(parts)) if len(parts) > 1 else parts[0]

    return choice()


def reverse(node: tuple) -> tuple:
    """The expression that matches the same strings read backwards."""
    if node[0] == "set":
        return node
    if node[0] == "rep":
        return "rep", reverse(node[1]), node[2]
    parts = tuple(map(reverse, node[1]))
    return node[0], parts[::-1] if node[0] == "cat" else parts


@dataclass
class _Nfa:
    free: list[list[int]] = field(default_factory=list)  # moves without input
    moves: list[tuple[frozenset, int] | None] = field(default_factory=list)

    def state(self) -> int:
        self.free.append([])
        self.moves.append(None)
        return len(self.free) - 1

    def add(self, node: tuple, start: int) -> int:
        """Add the states of ``node`` behind ``start``; return its last state."""
        kind = node[0]
        if kind == "cat":
            for part in node[1]:
                start = self.add(part, start)
            return start
        end = self.state()
        if kind == "set":
            here = self.state()
            self.free[start].append(here)
            self.moves[here] = node[1], end
        elif kind == "alt":
            for part in node[1]:
                first = self.state()
                self.free[start].append(first)
                self.free[self.add(part, first)].append(end)
        else:
            first = self.state()
            self.free[start].append(first)
            last = self.add(node[1], first)
            self.free[last] += [first, end]
            if not node[2]:
                self.free[start].append(end)
        return end


@dataclass(frozen=True)
class Automaton:
    """``step[state + byte]`` is the next state; states are multiples of 256.
    Those from ``accepting`` on end a match of the rules in ``rules[state]``.
    State 0 is the start, unless nothing can follow: then it is ``dead``."""

    step: list[int]
    start: int
    accepting: int
    rules: dict[int, tuple[int, ...]]
    dead: int


def compile_rules(nodes: list[tuple], anywhere: bool = False) -> Automaton:
    """Subset construction over all rules at once, then minimisation by
    splitting states until all of a class move alike. With ``anywhere``, a
    match may begin at any byte."""
    nfa = _Nfa()
    root = nfa.state()
    ends = {}
    for rule, node in enumerate(nodes):
        first = nfa.state()
        nfa.free[root].append(first)
        ends[nfa.add(node, first)] = rule

    def closure(states: set[int]) -> frozenset[int]:
        stack, seen = list(states), set(states)
        while stack:
            for other in nfa.free[stack.pop()]:
                if other not in seen:
                    seen.add(other)
                    stack.append(other)
        return frozenset(s for s in seen if nfa.moves[s] or s in ends)

    # Bytes that no set tells apart share a column.
    sets = {move[0] for move in nfa.moves if move}
    column_of = [tuple(b in s for s in sets) for b in range(256)]
    columns = {c: i for i, c in enumerate(dict.fromkeys(column_of))}
    sample = [column_of.index(c) for c in columns]

    begin = closure({root})
    number, table, todo = {begin: 0}, [], [begin]
    for subset in todo:
        row = []
        for byte in sample:
            after = closure({nfa.moves[s][1] for s in subset if nfa.moves[s] and byte in nfa.moves[s][0]})
            after = after | begin if anywhere else after
            if after not in number:
                number[after] = len(number)
                todo.append(after)
            row.append(number[after])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in subset if s in ends)) for subset in todo]

    group = [sorted(set(accepts)).index(a) for a in accepts]
    while True:
        keys = [(group[i], *(group[j] for j in row)) for i, row in enumerate(table)]
        names = {k: i for i, k in enumerate(dict.fromkeys(keys))}
        finer = [names[k] for k in keys]
        if len(names) == len(set(group)):
            break
        group = finer
    found = {g: i for i, g in reversed(list(enumerate(finer)))}
    order = sorted(found, key=lambda g: (bool(accepts[found[g]]), g))
    place = {g: 256 * i for i, g in enumerate(order)}
    step = [place[finer[table[found[g]][columns[column_of[b]]]]] for g in order for b in range(256)]
    plain = [g for g in order if not accepts[found[g]]]
    dead = next((place[g] for g in plain if all(finer[j] == g for j in table[found[g]])), -1)
    rules = {place[g]: accepts[found[g]] for g in order if accepts[found[g]]}
    return Automaton(step, place[finer[0]], 256 * len(plain), rules, dead)
