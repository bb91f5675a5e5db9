"""Sorting the suffixes of a string in linear time by grouping them."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_order(text: Sequence) -> list[int]:
    """The start places of all suffixes of ``text`` (bytes, or a list of words) in order; a suffix that is a prefix of another comes first.

    Every suffix starts with a longest Lyndon word. First the suffixes are grouped by these words: the groups,
    first formed by single bytes, are worked off from the highest down. Each member points to the nearest
    suffix before it in a lower group, and a suffix that is pointed to moves up into a new group just above
    its old one, for its word now goes on with the group's word. Then the suffixes are listed from the
    smallest up: what follows a suffix's Lyndon word is a smaller suffix, listed already, so each
    group receives its members in their order.
    """
    size = len(text)
    letters = {letter: at for at, letter in enumerate(sorted(set(text)))}
    group = [letters[b] for b in text]
    members: list[list[int]] = [[] for _ in letters]
    for at, g in enumerate(group):
        members[g].append(at)
    alive = [len(m) for m in members]
    lower = list(range(-1, len(letters) - 1))
    upper = list(range(1, len(letters) + 1))
    if upper:
        upper[-1] = -1
    before = [-1] * size
    settled = bytearray(size)
    free = [0] * len(letters)  # where a group's next member will be listed
    end, current = size, len(letters) - 1
    while current >= 0:
        here = members[current]
        if len(here) != alive[current]:
            here = [at for at in here if group[at] == current]
        members[current] = []
        for at in here:
            settled[at] = 1
        end -= len(here)
        free[current] = end
        pointed: dict[int, int] = {}
        for at in here:
            near = at - 1
            while near >= 0 and settled[near]:
                near = before[near]
            before[at] = near
            if near >= 0:
                pointed[near] = pointed.get(near, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for at, times in pointed.items():
            moves.setdefault((group[at], times), []).append(at)
        # Of one old group, those pointed to more often go higher: they are put in last-first, each just above the old group.
        for old, times in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            moved = moves[old, times]
            if len(moved) == alive[old]:
                continue  # all that is left of the old group: it stands for the new one
            new = len(members)
            members.append(moved)
            alive.append(len(moved))
            alive[old] -= len(moved)
            free.append(0)
            for at in moved:
                group[at] = new
            above = upper[old]
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above >= 0:
                lower[above] = new
        current = lower[current]
    order = [0] * size
    for listed in range(-1, size):
        suffix = order[listed] if listed >= 0 else size
        at, stop = suffix - 1, before[suffix] if listed >= 0 else -1
        while at != stop:
            g = group[at]
            order[free[g]] = at
            free[g] += 1
            at = before[at]
    return order
