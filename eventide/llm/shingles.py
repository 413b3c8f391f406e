"""Word and shingle hashes of many texts at once, in numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

POWER_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(texts: list[str], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts in a row, and where each text's words begin and end.

    Without ``fold`` upper-case letters stay as they are.
    """
    encoded = [t.encode().lower() if fold else t.encode() for t in texts]
    data = np.frombuffer(b"\n".join(encoded) + b"\n", np.uint8)
    inside = np.empty(len(data) + 1, bool)
    inside[0], inside[1:] = False, (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    powers = np.cumprod(np.full(int(lengths.max()), POWER_BASE))
    letters = data[inside[1:]].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    letters *= powers[np.arange(len(letters)) - np.repeat(firsts, lengths)]
    return mix(np.add.reduceat(letters, firsts)), bounds


def shingle_hashes(texts: list[str], width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``width`` words.

    A text of fewer words is one run; one without words has none.
    """
    words, bounds = word_hashes(texts)
    factors = np.cumprod(np.full(width, POWER_BASE | np.uint64(2)))
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k:k + len(runs)] * factors[k]
    runs = mix(runs)
    found = []
    for start, end in zip(bounds, bounds[1:]):
        if end - start >= width:
            found.append(np.unique(runs[start:end - width + 1]))
        else:
            found.append(mix((words[start:end] * factors[:end - start]).sum(keepdims=True)) if end > start else runs[:0])
    return found
