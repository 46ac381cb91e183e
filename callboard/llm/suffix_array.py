"""Suffix sorting in linear time by grouping.

The first phase sorts suffixes into groups with the same longest Lyndon prefix.
It takes the groups from the highest to the lowest.  Each member points to the
previous smaller suffix, the nearest one before it in a group not taken yet,
and the suffixes pointed at move up within their own groups, further for more
pointers.  The second phase reads the suffixes in their final order: each one
places those that continue with it at the next free place of their groups.
"""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of a byte array, in lexicographic order."""
    n = len(text)
    group = text.tolist()
    by_byte = np.argsort(text, kind="stable")
    count = np.bincount(text, minlength=256)
    members = [part.tolist() for part in np.split(by_byte, np.cumsum(count)[:-1])]
    size = count.tolist()
    below = list(range(-1, 255))
    above = list(range(1, 257))
    above[255] = -1
    previous = [-1] * n
    taken = bytearray(n + 1)  # the last one stands for the place before the text
    final: list[int] = []

    current = 255
    while current >= 0:
        if not size[current]:
            current = below[current]
            continue
        found = [i for i in members[current] if group[i] == current]
        members[current] = found
        final.append(current)
        if len(found) == 1:
            i = found[0]
            taken[i] = 1
            p = i - 1
            while taken[p]:
                p = previous[p]
            previous[i] = p
            moves = {1: [p]} if p >= 0 and size[group[p]] > 1 else {}
        else:
            found.sort()
            for i in found:
                taken[i] = 1
            pointers: dict[int, int] = {}
            for i in found:
                p = i - 1
                while taken[p]:
                    p = previous[p]
                previous[i] = p
                pointers[p] = pointers.get(p, 0) + 1
            pointers.pop(-1, None)
            moves = {}
            for p, times in pointers.items():
                if size[group[p]] > 1:
                    moves.setdefault(times, []).append(p)
        for times in sorted(moves, reverse=True) if len(moves) > 1 else moves:
            parts: dict[int, list[int]] = {}
            for p in moves[times]:
                parts.setdefault(group[p], []).append(p)
            for old, moved in parts.items():
                if len(moved) == size[old]:
                    continue
                new = len(size)
                size[old] -= len(moved)
                size.append(len(moved))
                members.append(moved)
                for p in moved:
                    group[p] = new
                over = above[old]
                below.append(old)
                above.append(over)
                above[old] = new
                if over >= 0:
                    below[over] = new
        current = below[current]

    free = [0] * len(size)
    at = n
    for g in final:
        at -= size[g]
        free[g] = at
    order = [0] * n
    suffix = n
    for place in range(n + 1):
        p = suffix - 1
        while taken[p]:  # from here on: not placed yet
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            taken[p] = 0
            p = previous[p]
        if place < n:
            suffix = order[place]
    return np.array(order, dtype=np.int64)
