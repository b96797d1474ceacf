"""Sampling texts at the positions of a difference cover, for use inside tasks.

A difference cover of period v is a set of remainders such that any two
positions have a common distance below v to sampled positions. Of two equal
strings of at least v bytes, wherever they start, one sampled pair thus lies at
the same place in both.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import numpy as np
import xxhash

SEGMENT_BITS = 21        # longer texts are cut into segments of about as many positions
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64, endpoint=False)


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2**64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return factors.cumprod(dtype=np.uint64)


def string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes at every position."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=total[1:])
    return (total[length:] - total[:-length]) * _powers(pow(_BASE, -1, 1 << 64), len(total) - length)


class Cover(NamedTuple):
    period: int
    remainders: tuple[int, ...]


@lru_cache
def difference_cover(longest: int) -> Cover:
    """The perfect difference set with the largest period up to ``longest``, of those over a prime field.

    For a prime q the zeros of a suitable linear recurrence of order three
    modulo q repeat every q*q + q + 1 places, and there are q + 1 of them: no
    cover of that period has fewer.
    """
    primes = [q for q in range(2, longest) if q * q + q + 1 <= longest and all(q % d for d in range(2, q))]
    for q in reversed(primes):
        period = q * q + q + 1
        for a, b, c in product(range(q), range(q), range(1, q)):
            values = [0, 0, 1]
            while len(values) < period:
                values.append((a * values[-1] + b * values[-2] + c * values[-3]) % q)
            zeros = tuple(k for k, value in enumerate(values) if value == 0)
            if len(zeros) == q + 1 and len({(x - y) % period for x in zeros for y in zeros}) == period:
                return Cover(period, zeros)
    return Cover(1, (0,))


def cover_for(length: int) -> Cover:
    """A cover for strings of ``length`` bytes that leaves at least a fifth of them behind every shared position."""
    return difference_cover(length * 4 // 5)


def sampled_places(data: bytes, length: int, cover: Cover) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sampled positions of a text and, as int64, the hashes of the bytes there that two equal strings share."""
    shared = length - cover.period + 1
    step = max(1, (1 << SEGMENT_BITS) // cover.period) * cover.period
    if len(data) < length:
        return
    for offset in range(0, len(data) - shared + 1, step):
        piece = np.frombuffer(data, np.uint8)[offset:offset + step + shared - 1]
        places = np.add.outer(np.arange(0, len(piece), cover.period), cover.remainders).ravel()
        places = places[places <= len(piece) - shared]
        yield places + offset, string_hashes(piece, shared)[places].view(np.int64)


class Runs(NamedTuple):
    first: np.ndarray  # start of the run's first window
    last: np.ndarray   # start of its last window
    gram: np.ndarray   # hash of the bytes at the sampled position, as int64
    span: np.ndarray   # hash of all bytes that the run covers, as int64


def window_runs(data: bytes, length: int, cover: Cover, places: np.ndarray) -> Runs:
    """The windows of ``length`` bytes around each of the given sampled positions.

    A window belongs to every sampled position among its first ``period``
    bytes, but only to the first of those with equal bytes, so that no window
    occurs twice under one hash.
    """
    found = [np.empty((2, 0), np.int64), *(np.stack(part) for part in sampled_places(data, length, cover))]
    place, gram = np.concatenate(found, 1)
    wanted = np.isin(place, places)
    place, gram = place[wanted], gram[wanted]
    order = np.lexsort((place, gram))
    place, gram = place[order], gram[order]
    first = np.maximum(place - cover.period + 1, 0)
    again = np.flatnonzero(gram[1:] == gram[:-1]) + 1
    first[again] = np.maximum(first[again], place[again - 1] + 1)
    last = np.minimum(place, len(data) - length)
    some = first <= last
    first, last, gram = first[some], last[some], gram[some]
    spans = [xxhash.xxh3_64_intdigest(data[a:b + length]) for a, b in zip(first.tolist(), last.tolist())]
    return Runs(first, last, gram, np.array(spans, np.uint64).view(np.int64))
