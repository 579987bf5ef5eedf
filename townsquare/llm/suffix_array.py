"""Suffix arrays of many short texts at once, by grouping suffixes with equal Lyndon prefixes.

The first phase goes through the groups from the largest down. The suffixes just before a group's
members that belong to smaller groups (found with previous-smaller pointers) have Lyndon prefixes
that the group extends, so they move to new groups right behind their old ones. The second phase
goes up again: members of a group are ordered by the suffixes that follow their Lyndon prefixes,
whose places are known by then. Nothing is renamed or sorted recursively.

Both phases take one group of every text in each step, so that array operations do the work.
"""

from __future__ import annotations

import numpy as np


def ranges(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All integers of the ranges, and the number of the range that each is from."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - ends + sizes, sizes), np.repeat(np.arange(len(sizes)), sizes)


def firsts(*columns: np.ndarray) -> np.ndarray:
    """True where a row of sorted columns differs from the one before."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return new


def suffix_arrays(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of `data` such that each text's own range lists its suffixes in order.

    `starts` are the first positions of the texts, in ascending order; a text ends where the next
    one starts, and its end sorts before every byte.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    ends = np.append(starts[1:], n)
    text = np.repeat(np.arange(len(starts)), ends - starts)

    # order: suffixes by group; slot: its inverse; group: first slot of a suffix's group; size: members by first slot.
    order = np.lexsort((data, text))
    slot = np.empty(n, np.int64)
    slot[order] = np.arange(n)
    new = firsts(text[order], data[order])
    heads = np.flatnonzero(new)
    size = np.zeros(n, np.int64)
    size[heads] = np.diff(np.append(heads, n))
    group = heads[np.cumsum(new) - 1][slot]
    length = np.ones(n, np.int64)  # of the Lyndon prefix
    before = np.arange(n) - 1
    before[starts] = -1

    top = ends.copy()
    active = np.flatnonzero(top > starts)
    while len(active):
        first = group[order[top[active] - 1]]
        slots, which = ranges(first, top[active] - first)
        members = order[slots]
        top[active] = first
        # The nearest suffix before each member that is in a smaller group.
        found, bound = before[members], first[which]
        while len(open_ := np.flatnonzero((found >= 0) & (group[found] >= bound))):
            found[open_] = before[found[open_]]
        before[members] = found
        grown = members[found >= 0]
        found = found[found >= 0]
        if len(found):
            # How often a suffix was found is how often the group's prefix follows its own.
            by_place = np.argsort(found, kind="stable")
            found, grown = found[by_place], grown[by_place]
            new = firsts(found)
            heads = np.flatnonzero(new)
            times, moved = np.diff(np.append(heads, len(found))), found[heads]
            length[moved] += times * length[grown[heads]]
            old = group[moved]
            by_group = np.lexsort((times, old))
            moved, times, old = moved[by_group], times[by_group], old[by_group]
            # They take the last slots of their old group, those found more often further back.
            heads = np.flatnonzero(firsts(old))
            counts = np.diff(np.append(heads, len(old)))
            targets, _ = ranges(old[heads] + size[old[heads]] - counts, counts)
            size[old[heads]] -= counts
            left = slot[moved]
            slot[moved] = -1
            residents = order[targets]
            stay = slot[residents] >= 0
            cut = np.repeat(old[heads] + size[old[heads]], counts)
            free = left[left < cut]
            order[free] = residents[stay]
            slot[residents[stay]] = free
            order[targets] = moved
            slot[moved] = targets
            new = firsts(old, times)
            heads = np.flatnonzero(new)
            group[moved] = targets[heads][np.cumsum(new) - 1]
            size[targets[heads]] = np.diff(np.append(heads, len(moved)))
        active = active[top[active] > starts[active]]

    # Upwards: the groups with several members, the k-th of each text in step k.
    heads = np.flatnonzero((size > 1) & (group[order] == np.arange(n)))
    owner = text[order[heads]]
    turn = np.arange(len(heads)) - np.searchsorted(owner, owner)
    by_turn = np.argsort(turn, kind="stable")
    for heads_now in np.split(heads[by_turn], np.cumsum(np.bincount(turn))[:-1]) if len(heads) else []:
        slots, which = ranges(heads_now, size[heads_now])
        members = order[slots]
        # Where the prefix repeats, fewer repeats come first, since something smaller follows the last.
        after, end, repeats = members + length[members], ends[text[members]], np.zeros(len(members), np.int64)
        again = np.arange(len(members))
        while len(again := again[after[again] < end[again]]) and len(again := again[group[after[again]] == heads_now[which[again]]]):
            repeats[again] += 1
            after[again] += length[members[again]]
        rank = np.where(after < end, slot[np.minimum(after, n - 1)], -1)
        members = members[np.lexsort((rank, repeats, which))]
        order[slots] = members
        slot[members] = slots
    return order
