"""Hashed word shingles of whole texts."""

from __future__ import annotations

import numpy as np

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
CHUNK = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
BYTE_VALUES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = (_powers(b, 2) for b in (BASE, pow(BASE, -1, 2**64)))


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if len(_UP) < n:
        _UP, _DOWN = (_powers(b, 2 * n) for b in (BASE, pow(BASE, -1, 2**64)))
    return _UP, _DOWN


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_hashes(text: str | bytes | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles of ``words`` words; bytes are read as UTF-8.

    A-Z count as a-z; words are parted by ASCII white space.  A text with fewer
    words is one shingle; without words there is none.  Long texts are hashed
    in pieces of about a megabyte.
    """
    raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text or b""
    parts = raw.translate(LOWER).split()
    if not parts:
        return np.zeros(0, dtype=np.uint64)
    size = min(words, len(parts))
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    ends = np.cumsum(lengths + 1)  # each with one space
    found, at, total = [], 0, len(parts) - size + 1
    while at < total:
        base = ends[at] - lengths[at] - 1
        stop = min(total, max(at + 1, int(np.searchsorted(ends, base + CHUNK))))
        raw = np.frombuffer(b" ".join(parts[at : stop + size - 1]), dtype=np.uint8)
        up, down = _tables(len(raw) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[raw] * up[: len(raw)])])
        first = ends[at:stop] - lengths[at:stop] - 1 - base
        last = ends[at + size - 1 : stop + size - 1] - 1 - base
        found.append((sums[last] - sums[first]) * down[first])
        at = stop
    hashes = np.sort(mix(np.concatenate(found)))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]
