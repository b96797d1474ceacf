"""SimHash fingerprints of texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

HASH_SEED = 42
# Row b holds the bits of byte value b, lowest first.
_BYTE_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def shingle_hashes(text: str | None, words_per_shingle: int) -> np.ndarray:
    """XXH64 of each word shingle: ASCII lower case, words split at ASCII white space.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(words_per_shingle))))
    digest = xxhash.xxh64_intdigest
    return np.array([digest(s, HASH_SEED) for s in shingles], np.uint64)


def simhash(text: str | None, words_per_shingle: int = 3) -> int:
    """64-bit fingerprint, as a signed integer: a bit is set if over half of the shingle hashes set it."""
    hashes = shingle_hashes(text, words_per_shingle)
    if not len(hashes):
        return 0
    columns = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    counts = np.array([np.bincount(columns[:, k], minlength=256) @ _BYTE_BITS for k in range(8)]).ravel()
    bits = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])
