"""Plain, slow versions of the operators' rules."""

from __future__ import annotations

import re

_WORD = re.compile("[^\x20\x09-\x0d]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def shingles(text: str | None, size: int) -> frozenset:
    w = words(text)
    return frozenset(tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))) if w \
        else frozenset()


def groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Per id: size of its set and smallest id reachable by links."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    low = {i: i for i in sets}

    def top(i):
        while low[i] != i:
            i = low[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            both, either = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if both and 100 * both >= percent * either:
                a, b = top(i), top(j)
                low[max(a, b)] = min(a, b)
    return {i: (len(sets[i]), top(i)) for i in ids}


def fewest_edits(item: str, text: str) -> int:
    """Smallest edit distance between the item and any substring of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (c != d))
    return min(row)
