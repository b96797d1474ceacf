"""Greedy string tiling of token sequences, seeded by Karp-Rabin fingerprints."""

from __future__ import annotations

import heapq

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """A Karp-Rabin fingerprint for every window of ``length`` tokens."""
    if len(ids) < length:
        return np.empty(0, np.uint64)
    ids = ids.astype(np.uint64)
    total = np.zeros(len(ids) - length + 1, np.uint64)
    for k in range(length):
        total = total * _BASE + ids[k:len(ids) - length + 1 + k] + np.uint64(1)
    return total


def tiles(pattern: np.ndarray, text: np.ndarray, starts: np.ndarray, places: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches (start in pattern, start in text, tokens), longest first.

    ``starts`` and ``places`` are the positions of equal windows of
    ``length`` tokens in the pattern and the text. Windows that follow each
    other on one diagonal make one match. The longest match is marked first;
    what others overlap of it is cut off, and they wait for their turn again.
    """
    same = np.ones(len(starts), bool)
    for k in range(length):  # fingerprints can collide
        same &= pattern[starts + k] == text[places + k]
    starts, places = starts[same], places[same]
    order = np.lexsort((starts, places - starts))
    starts, places = starts[order], places[order]
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(places - starts) != 0)) + 1
    waiting = [(-(len(run) + length - 1), int(starts[run[0]]), int(places[run[0]]))
               for run in np.split(np.arange(len(starts)), breaks) if len(run)]
    heapq.heapify(waiting)
    in_pattern, in_text = np.zeros(len(pattern), bool), np.zeros(len(text), bool)
    marked = []
    while waiting:
        size, start, place = heapq.heappop(waiting)
        size = -size
        taken = in_pattern[start:start + size] | in_text[place:place + size]
        if not taken.any():
            in_pattern[start:start + size] = in_text[place:place + size] = True
            marked.append((start, place, size))
            continue
        edges = np.flatnonzero(np.diff(np.concatenate(([True], taken, [True])).astype(np.int8)))
        for first, last in edges.reshape(-1, 2):
            if last - first >= length:
                heapq.heappush(waiting, (int(first - last), int(start + first), int(place + first)))
    return marked
