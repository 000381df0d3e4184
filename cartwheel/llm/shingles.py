"""Sets of word shingles, hashed in bulk."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2 ** 64."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        table = np.full(size, base, U64)
        table[0] = 1
        out.append(np.multiply.accumulate(table))
    return out[0], out[1]


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of every word; ASCII blanks and controls 9 to 13 separate words."""
    codes = np.frombuffer(data, np.uint8)
    letter = (codes != 32) & ((codes < 9) | (codes > 13))
    edges = np.diff(np.concatenate([[0], letter.view(np.int8), [0]]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    up, down = powers(1 << max(len(codes) - 1, 1 << 18).bit_length())
    sums = np.concatenate([np.zeros(1, U64), np.cumsum((codes.astype(U64) + U64(1)) * up[:len(codes)], dtype=U64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64)), starts


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    ASCII letters count as lower case. A text with fewer words than a shingle
    is one shingle as a whole; one without words has none.
    """
    encoded = [text.encode().lower() if text else b"" for text in texts]
    ends = np.cumsum([len(e) + 1 for e in encoded])
    words, starts = word_hashes(b"\n".join(encoded))
    cuts = np.concatenate([[0], np.searchsorted(starts, ends)])
    rolled = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), U64)
    for i in range(SHINGLE_WORDS):
        rolled = rolled * U64(BASE) + words[i:i + len(rolled)]
    rolled = mix(rolled)
    out = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a >= SHINGLE_WORDS:
            out.append(np.unique(rolled[a:b - SHINGLE_WORDS + 1]))
        elif b > a:
            short = np.full(1, b - a, U64)
            for word in words[a:b]:
                short = short * U64(BASE) + word
            out.append(mix(short + U64(7)))
        else:
            out.append(np.zeros(0, U64))
    return out
