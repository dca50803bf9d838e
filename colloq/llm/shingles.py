"""Word-shingle sets as sorted arrays of 64-bit hashes, computed on raw bytes.

Words are maximal runs of characters other than space and the control
characters 9 to 13; A-Z count as a-z. All of that is ASCII, so UTF-8 bytes can
be read without decoding, and whole batches are hashed with a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 250_000  # texts are hashed together up to about this size

_WHITE = np.zeros(256, bool)
_WHITE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RANDOM = np.random.default_rng(20_240_607)
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_CODE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, n at least."""
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES * 2)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers


def word_hashes(data: bytes, breaks: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of ``data`` and the byte at which it starts.

    ``breaks`` tells for each byte value whether it separates words.
    """
    raw = _LOWER[np.frombuffer(data, np.uint8)]
    inside = np.concatenate(([False], ~breaks[raw], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[raw] * powers[: len(raw)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts]), starts


def _shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    words, starts = word_hashes(b"\n".join(texts))
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    full = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        full += words[k : k + len(full)] * _PLACE_CODE[k]
    full = mix(full)
    for low, high in zip(bounds[:-1], bounds[1:]):
        n = high - low
        if n >= width:
            yield np.unique(full[low : high - width + 1])
        elif n:
            parts = np.append(words[low:high] * _PLACE_CODE[:n], _PLACE_CODE[-n])
            yield mix(parts.sum(dtype=np.uint64, keepdims=True))
        else:
            yield np.zeros(0, np.uint64)


def shingle_sets(texts: Iterable[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``width`` words has its whole word sequence as its
    one shingle; a null text or one without words has an empty set.
    """
    held: list[bytes] = []
    size = 0
    for text in texts:
        held.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(held[-1])
        if size >= CHUNK_BYTES:
            yield from _shingle_sets(held, width)
            held, size = [], 0
    if held:
        yield from _shingle_sets(held, width)
