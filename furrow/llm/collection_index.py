"""Burrows-Wheeler transform and common prefixes of a collection of short strings, built column by column.

Every round prepends one symbol to each string's current suffix and inserts
the result among the suffixes known so far. The transform itself says where:
the suffixes that start with a symbol lie in the order of that symbol's
occurrences in the transform. So the transform is kept by symbol, then by row,
and a round adds its symbols to it instead of sorting it again.
"""

from __future__ import annotations

import numpy as np

#: An entry of the transform has its row in the lower bits and its symbol above them.
_BITS = 40
_ROW = (1 << _BITS) - 1


def sorted_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All suffixes of the strings in order, equal ones by string.

    Returns for each the number of its string, its offset there, and the
    length of the prefix that it shares with the suffix before it (255 if longer).
    """
    return sorted_symbols(np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings], np.int64))


def sorted_symbols(symbols: np.ndarray, lengths: np.ndarray,
                   ends_share: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for strings of small numbers, which lie one after the other in ``symbols``.

    Strings that are the beginnings of longer ones come in the order of what
    follows them; ``ends_share`` then says how much of that each shares with the one before.
    """
    m = len(lengths)
    ends = np.cumsum(lengths)
    # Round 0 holds the empty suffixes. A string that still has symbols enters the transform in the next round.
    alive = place = np.arange(m)  # where each living string's latest suffix lies
    transform = np.zeros(0, np.int64)
    common = np.zeros(m, np.uint8) if ends_share is None else ends_share
    taken = 0
    while True:
        going = lengths[alive] > taken
        alive, place = alive[going], place[going]
        if not len(alive):
            break
        taken += 1
        new = symbols[ends[alive] - taken].astype(np.int64) << _BITS | place
        order = np.argsort(new)
        alive, new = alive[order], new[order]
        at = np.searchsorted(transform, new) + np.arange(len(new))
        old = np.ones(m + len(transform) + len(new), bool)
        place = at + m
        old[place] = False
        transform = _insert(transform, old[m:], at, new)

        # A new suffix shares one symbol more than the rows that it and its neighbour come from.
        # From back to front, no range between two pairs of edges is read.
        touched = np.zeros(len(transform) + 1, bool)
        touched[at] = touched[at + 1] = True
        touched = np.flatnonzero(touched[1:-1])[::-1] + 1
        here, above = transform[touched], transform[touched - 1]
        same = here >> _BITS == above >> _BITS
        shared = np.zeros(len(touched), np.uint8)
        if same.any():
            edges = np.stack([above[same] & _ROW, here[same] & _ROW], 1).ravel() + 1
            least = np.minimum.reduceat(np.append(common, np.uint8(255)), edges)[::2]
            shared[same] = np.minimum(least, 254) + np.uint8(1)
        common = _insert(common, old, place, 0)
        common[touched + m] = shared
        moved = np.flatnonzero(old) - np.arange(len(old) - len(new))
        transform += moved.take(transform & _ROW)

    # Each suffix leads to the one that is a symbol longer.
    longer = np.zeros(len(common), np.int64)
    longer[transform & _ROW] = np.arange(m, len(common))
    owner, offset = np.zeros(len(common), np.int32), np.zeros(len(common), np.int32)
    alive = place = np.arange(m)
    taken = 0
    while len(alive):
        owner[place], offset[place] = alive, lengths[alive] - taken
        going = lengths[alive] > taken
        alive, place = alive[going], longer[place[going]]
        taken += 1
    return owner, offset, common


def _insert(rows: np.ndarray, old: np.ndarray, at: np.ndarray, new) -> np.ndarray:
    """``rows`` at the places marked in ``old`` and ``new`` at the places ``at`` between them."""
    out = np.empty(len(old), rows.dtype)
    out[old] = rows
    out[at] = new
    return out
