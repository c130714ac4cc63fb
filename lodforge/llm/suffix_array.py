"""Suffix arrays by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations

from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in lexicographic order; takes time in proportion to its length.

    First the suffixes are grouped by their longest Lyndon prefix. They start in one group per symbol, and
    groups are processed from the highest down. The prefix of the nearest earlier suffix in a lower group
    ends with those of the members at hand, so that suffix rises above its group: the further, the more
    members point to it. Then one pass over the order itself places each suffix: when a suffix is reached,
    those whose Lyndon prefix ends before it take the next places of their groups.
    """
    n = len(text)
    members: list[list[int]] = []
    below: list[int] = []
    above: list[int] = []
    group = [0] * n
    by_symbol: dict[int, list[int]] = {}
    for i, c in enumerate(text):
        if c in by_symbol:
            by_symbol[c].append(i)
        else:
            by_symbol[c] = [i]
    for g, c in enumerate(sorted(by_symbol)):
        members.append(by_symbol[c])
        below.append(g - 1)
        above.append(g + 1)
        for i in by_symbol[c]:
            group[i] = g
    if not members:
        return []
    size = [len(m) for m in members]
    above[-1] = -1
    previous = [-2] * n  # -2: in a group not yet processed

    g = len(members) - 1
    while g >= 0:
        own = members[g]
        if len(own) != size[g]:
            own = members[g] = [i for i in own if group[i] == g]
        counts: dict[int, int] = {}
        for i in own:
            p = i - 1
            while p >= 0 and previous[p] != -2:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                counts[p] = counts.get(p, 0) + 1
        if len(counts) == 1:
            (p, _), = counts.items()
            h = group[p]
            if size[h] > 1:
                new = len(members)
                members.append([p])
                size[h] -= 1
                size.append(1)
                group[p] = new
                a = above[h]
                above.append(a)
                below.append(h)
                below[a] = new
                above[h] = new
        elif counts:
            moved: dict[tuple[int, int], list[int]] = {}
            for p, k in counts.items():
                key = (k, group[p])
                if key in moved:
                    moved[key].append(p)
                else:
                    moved[key] = [p]
            for k, h in sorted(moved, reverse=True) if len(moved) > 1 else moved:
                rising = moved[k, h]
                if len(rising) == size[h]:
                    continue
                new = len(members)
                rising.sort()
                members.append(rising)
                size[h] -= len(rising)
                size.append(len(rising))
                for p in rising:
                    group[p] = new
                # Fewer pointers come later and land between the group and those that rose further.
                a = above[h]
                above.append(a)
                below.append(h)
                below[a] = new
                above[h] = new
        g = below[g]

    free = [0] * len(members)
    g, place = group[0], 0
    while below[g] >= 0:
        g = below[g]
    while g >= 0:
        free[g] = place
        place += size[g]
        g = above[g]
    order = [-1] * n
    placed = [False] * n

    def settle(p: int) -> None:
        while p >= 0 and not placed[p]:
            placed[p] = True
            g = group[p]
            order[free[g]] = p
            free[g] += 1
            p = previous[p]

    settle(n - 1)  # the empty suffix comes first
    for k in range(n):
        settle(order[k] - 1)
    return order
