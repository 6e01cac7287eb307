"""Linear-time suffix sorting by groups of suffixes that share their Lyndon prefix."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def suffix_array(letters: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in ascending order.

    Suffixes start out grouped by first letter. Groups are taken from the highest to the
    lowest; each member points to the nearest earlier suffix of a lower group, and the
    suffixes pointed at are split off their group into a higher one, those with most pointers
    highest. Each group then holds the suffixes with one longest Lyndon prefix. A second pass
    in ascending order places every suffix in its group by following the same pointers.
    Nothing is renamed or sorted recursively.
    """
    n = len(letters) + 1  # with an end mark below all letters
    if n < 3:
        return list(range(n - 1))
    text = np.append(np.unique(np.asarray(letters), return_inverse=True)[1] + 1, 0)
    by_letter = np.argsort(text, kind="stable")
    firsts = np.flatnonzero(np.diff(text[by_letter], prepend=-1)).tolist()
    head, previous, size = [0] * n, [-1] * n, [0] * (n + 1)
    starts, members = [0] * (n + 1), {}  # starts: of a group by where it ends
    for start, end in zip(firsts, [*firsts[1:], n], strict=True):
        members[start] = by_letter[start:end].tolist()
        size[start], starts[end] = end - start, start
        for i in members[start]:
            head[i] = start

    end = n
    while end > 0:
        start = starts[end]
        pointed: dict[int, int] = {}
        group = [i for i in members.pop(start) if head[i] == start]
        if len(group) > 1:
            group.sort()
        for i in group:
            p = i - 1
            while p >= 0 and head[p] >= start:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                pointed[p] = pointed.get(p, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for p, times in pointed.items():
            moves.setdefault((-times, head[p]), []).append(p)
        for (_, old), moved in sorted(moves.items()) if len(moves) > 1 else moves.items():
            if len(moved) < size[old]:
                until = old + size[old]
                new = until - len(moved)
                size[old] -= len(moved)
                size[new], starts[until], starts[new], members[new] = len(moved), new, old, moved
                for p in moved:
                    head[p] = new
        end = start

    order, slot = [-1] * n, list(range(n))
    order[0], placed = n - 1, bytearray(n)
    placed[n - 1] = 1
    for rank in range(n):
        i = order[rank] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            order[slot[head[i]]] = i
            slot[head[i]] += 1
            i = previous[i]
    return order[1:]
