"""Hashed word shingles of whole texts, computed on arrays of bytes.

Words are maximal runs of bytes other than the space and the controls 0x09 to
0x0D, after lower-casing A to Z. A text's shingles are its runs of ``width``
words; a text with fewer words has one shingle, the whole sequence.
"""

from __future__ import annotations

import numpy as np

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE, _INVERSE = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SEGMENT = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSES = _powers(_BASE, _SEGMENT * 2), _powers(_INVERSE, _SEGMENT * 2)


def word_hashes(text: bytes, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and the byte offset of every word, in order.

    With ``lower=False`` the words are taken as they are. Long texts are hashed
    in segments cut between words, so memory follows the number of words and
    the longest word.
    """
    hashes, places, at = [], [], 0
    data = np.frombuffer(text.translate(_LOWER) if lower else text, dtype=np.uint8)
    while at < len(data):
        end = min(len(data), at + _SEGMENT)
        while end < len(data) and not _SPACE[data[end]]:
            gap = np.flatnonzero(_SPACE[data[end:end + _SEGMENT]])
            end = end + int(gap[0]) if len(gap) else min(len(data), end + _SEGMENT)
        part = data[at:end]
        edge = np.diff(np.concatenate(([False], ~_SPACE[part], [False])).astype(np.int8))
        start, stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        power, inverse = _POWERS, _INVERSES
        if len(part) > len(power):
            power, inverse = _powers(_BASE, len(part)), _powers(_INVERSE, len(part))
        total = np.concatenate(([np.uint64(0)], np.add.accumulate(_BYTE[part] * power[:len(part)])))
        hashes.append(mix((total[stop] - total[start]) * inverse[start]))
        places.append(start + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; empty without words."""
    words, places = word_hashes(b" ".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(places, ends)))
    if len(words) >= width:
        runs = np.zeros(len(words) - width + 1, np.uint64)
        for j in range(width):
            runs = mix(runs + words[j:len(words) - width + 1 + j])
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        n = last - first
        if n >= width:
            out.append(np.unique(runs[first:last - width + 1]))
        elif n:
            whole = np.full(1, n, np.uint64)
            for w in words[first:last]:
                whole = mix(whole + w)
            out.append(whole)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def in_groups(texts: list[bytes], size: int = 1 << 20):
    """Slices of the list whose texts hold about ``size`` bytes together."""
    start = total = 0
    for i, t in enumerate(texts):
        total += len(t)
        if total >= size:
            yield texts[start:i + 1]
            start, total = i + 1, 0
    if start < len(texts):
        yield texts[start:]
