"""Sorted runs of byte strings with shared prefixes left out, and merging them without comparing those again."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are known to share ``known`` bytes."""
    n = min(len(a), len(b))
    if a[known:n] == b[known:n]:
        return n
    differ = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (differ.bit_length() + 7) // 8


def encode(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For sorted strings, how much each shares with the one before, and the rest of it."""
    shared, last = [], b""
    for s in strings:
        shared.append(common_prefix(last, s))
        last = s
    return shared, [s[n:] for n, s in zip(shared, strings)]


def merge(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded runs with a loser tree.

    Yields (run, place in the run, string, length shared with the string before). Every waiting string knows what it
    shares with the last winner. Of two, the one that shares more is smaller; only if both share the same are they
    compared, from there on, and the loser then knows what it shares with the one that beat it.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    strings: list[bytes | None] = [r[1][0] if r[1] else None for r in runs] + [None] * (size - len(runs))
    shared, place = [0] * size, [0] * size
    losers = [-1] * size

    def smaller(a: int, b: int) -> tuple[int, int]:
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        n = common_prefix(x, y, shared[a])
        if x[n : n + 1] > y[n : n + 1]:
            a, b = b, a
        shared[b] = n
        return a, b

    winners = list(range(size))
    for node in range(size - 1, 0, -1):
        left = winners[2 * node - size] if 2 * node >= size else losers[2 * node] >> 32
        right = winners[2 * node + 1 - size] if 2 * node + 1 >= size else losers[2 * node + 1] >> 32
        won, lost = smaller(left, right)
        losers[node] = won << 32 | lost
    top = losers[1] >> 32 if size > 1 else 0
    losers = [x & 0xFFFFFFFF for x in losers]
    while (won := strings[top]) is not None:
        yield top, place[top], won, shared[top]
        place[top] += 1
        lengths, rests = runs[top]
        if place[top] < len(rests):
            n = lengths[place[top]]
            strings[top], shared[top] = won[:n] + rests[place[top]], n
        else:
            strings[top] = None
        node = (top + size) >> 1
        while node:
            top, losers[node] = smaller(losers[node], top)
            node >>= 1
