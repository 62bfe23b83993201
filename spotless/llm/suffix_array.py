"""Suffix arrays in linear time by grouping suffixes after their Lyndon prefixes."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of an integer array in lexicographic order.

    First, suffixes are grouped by their longest Lyndon prefix. All start in the group
    of their first symbol. Groups are taken in descending order; each suffix in one is
    appended to the nearest earlier suffix of a smaller group, which moves to a new
    group behind its old one, further back the more it was appended to. Then the order
    within groups follows from one pass over the result itself: a placed suffix places
    the one before it, and that one's chain of previous smaller suffixes.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.append(np.asarray(text, np.int64) + 1 - np.min(text), 0)
    by_symbol = np.argsort(ends, kind="stable")
    at = np.empty(n + 1, np.int64)
    at[by_symbol] = np.arange(n + 1)
    first = np.searchsorted(ends[by_symbol], ends)
    order, place, group = by_symbol.tolist(), at.tolist(), first.tolist()
    size = np.bincount(first, minlength=n + 1).tolist()
    smaller = [-1] * (n + 1)
    end = n + 1
    while end:
        start = group[order[end - 1]]
        appended: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else order[start:end]:
            j = i - 1
            while j >= 0 and group[j] >= start:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                appended[j] = appended.get(j, 0) + 1
        end = start
        times = set(appended.values())
        for count in sorted(times, reverse=True):
            moved = [j for j, c in appended.items() if c == count] if len(times) > 1 else list(appended)
            for j in moved:
                g = group[j]
                size[g] -= 1
                last, here = g + size[g], place[j]
                other = order[last]
                order[here], order[last] = other, j
                place[other], place[j] = here, last
            behind = [group[j] + size[group[j]] for j in moved]
            for j, g in zip(moved, behind):
                group[j] = g
                size[g] = 0
            for g in behind:
                size[g] += 1
    result, free = [-1] * (n + 1), list(range(n + 1))
    placed = bytearray(n + 1)
    result[0] = n
    placed[n] = 1
    for i in range(n + 1):
        j = result[i] - 1
        while j >= 0 and not placed[j]:
            g = group[j]
            result[free[g]] = j
            free[g] += 1
            placed[j] = 1
            j = smaller[j]
    return np.array(result[1:], np.int64)
