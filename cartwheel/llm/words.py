"""Words of many texts at once, as hashes."""

from __future__ import annotations

import numpy as np

from cartwheel.llm.shingles import U64, mix, powers, word_hashes


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in a row, and where each text's words begin and end.

    Words are what ``bytes.split()`` gives. Text ``i`` has the words from
    ``cuts[i]`` to ``cuts[i + 1]``.
    """
    words, starts = word_hashes(b"\n".join(texts))
    ends = np.cumsum([len(text) + 1 for text in texts])
    return words, np.concatenate([[0], np.searchsorted(starts, ends)])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each place on, for all places with enough of them."""
    if len(words) < width:
        return np.zeros(0, U64)
    up, down = powers(1 << max(len(words), 1 << 20).bit_length())
    sums = np.concatenate([np.zeros(1, U64), np.cumsum(words * up[:len(words)], dtype=U64)])
    return mix((sums[width:] - sums[:-width]) * down[:len(words) - width + 1])
