"""Hashes of words and word shingles, computed for many texts at once.

Words are runs of letters and digits in lower case; every character outside
ASCII counts as a letter.  A text of fewer words than a shingle has is one
shingle of all its words; a null text or one without words has no shingles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_GAP = re.compile(r"[^0-9A-Za-z\x80-\U0010ffff]")
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: Sequence[str | None], chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive texts holding about ``chars`` characters, one text at least."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text or "")
        if total >= chars:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base % 2**64))
    out[0] = 1
    return np.multiply.accumulate(out)


def _pieces(texts: Sequence[str | None], chars: int = 1 << 21) -> Iterator[tuple[list[str], list[int]]]:
    """Texts in lower case with their indexes, about ``chars`` characters at a time; long ones are cut between words."""
    pieces, owners, total = [], [], 0
    for i, text in enumerate(texts):
        text, start = (text or "").lower(), 0
        while start < len(text) or not text:
            gap = _GAP.search(text, start + chars) if len(text) > start + chars else None
            end = gap.end() if gap else len(text)
            pieces.append(text[start:end])
            owners.append(i)
            total += end - start
            if total >= chars:
                yield pieces, owners
                pieces, owners, total = [], [], 0
            start = end
            if not text:
                break
    if pieces:
        yield pieces, owners


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every word, in order.

    A word's hash is the difference of two running sums of byte values times
    powers of a base, shifted back to position zero.  It does not depend on
    what stands before, so very long texts are hashed piece by piece.
    """
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for pieces, owners in _pieces(texts):
        encoded = [p.encode("utf-8", "replace") for p in pieces]
        data = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
        ends_of_piece = np.cumsum([len(e) + 1 for e in encoded])
        edges = np.flatnonzero(np.diff(np.concatenate(([False], _IS_WORD[data], [False])).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, len(data)), out=sums[1:])
        back = _powers(pow(_BASE, -1, 2**64), len(data))
        found.append((mix((sums[ends] - sums[starts]) * back[starts]),
                      np.array(owners)[np.searchsorted(ends_of_piece, starts, side="right")]))
    return tuple(np.concatenate(x) for x in zip(*found))


def shingle_hashes(texts: Sequence[str | None],
                   words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hash, text index) of every shingle of ``words`` consecutive words, in order."""
    hashes, owner = word_hashes(texts)
    if not len(hashes):
        return hashes, owner
    counts = np.bincount(owner, minlength=len(texts))
    total = np.zeros(len(hashes), np.uint64)
    ends = np.cumsum(counts)[owner]
    place = np.arange(len(hashes))
    for k in range(words):
        at = place + k
        there = at < ends
        total[there] += hashes[at[there]]
        total = mix(total)
    whole = place + words <= ends
    short = (counts[owner] < words) & (place == ends - counts[owner])
    keep = whole | short
    return total[keep], owner[keep]
