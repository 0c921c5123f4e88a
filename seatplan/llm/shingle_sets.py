"""Sets of word-shingle hashes for many texts at once, in numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower
case.  A word's hash is a polynomial over its bytes, taken as the difference of
two running sums, so no word is ever a Python object.
"""

from __future__ import annotations

import numpy as np

U = np.uint64
_BASE = U(0x9E3779B97F4A7C15)
_INVERSE = U(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Bytes hashed at a time; bounds the memory of the arrays.
PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (an invertible step)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


_lowered = np.arange(256, dtype=np.uint64)
_lowered[65:91] += U(32)
_VALUE = mix(_lowered + U(1)) | U(1)
_IS_BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word, in order."""
    array = np.frombuffer(data, np.uint8)
    hashes, starts, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    while at < len(array):
        piece = array[at : at + PIECE]
        blank = _IS_BLANK[piece]
        if at + len(piece) < len(array):  # end the piece after its last blank, if it has one
            last = np.flatnonzero(blank)
            if len(last):
                piece, blank = piece[: last[-1] + 1], blank[: last[-1] + 1]
            else:  # one very long word
                rest = np.flatnonzero(_IS_BLANK[array[at:]])
                piece = array[at : at + rest[0] + 1] if len(rest) else array[at:]
                blank = _IS_BLANK[piece]
        edge = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]])))
        first, end = edge[::2], edge[1::2]
        power = np.full(len(piece) + 1, _BASE)
        power[0] = 1
        power = np.cumprod(power, dtype=np.uint64)
        total = np.concatenate([[U(0)], np.cumsum(_VALUE[piece] * power[:-1], dtype=np.uint64)])
        power[:] = _INVERSE
        power[0] = 1
        back = np.cumprod(power, dtype=np.uint64)
        hashes.append(mix((total[end] - total[first]) * back[first]))
        starts.append(first + at)
        at += len(piece)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_sets(texts: list[str | None], width: int = 5) -> list[np.ndarray]:
    """Ascending distinct shingle hashes of each text; a text of fewer words is one shingle, one of none has none."""
    raw = [(t or "").encode() for t in texts]
    words, starts = word_hashes(b"\n".join(raw))
    ends = np.cumsum([len(r) + 1 for r in raw]) if raw else np.empty(0, np.int64)
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)]).tolist()
    powers = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(width)], np.uint64)
    n = max(len(words) - width + 1, 0)
    rolled = np.zeros(n, np.uint64)
    for k, p in enumerate(powers):
        rolled += words[k : k + n] * p
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= width:
            out.append(np.unique(rolled[a : b - width + 1]))
        elif b > a:  # its number of words keeps it apart from longer texts' shingles
            whole = np.append(words[a:b] * powers[: b - a], U(b - a)).sum(dtype=np.uint64, keepdims=True)
            out.append(mix(whole))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit hash of a whole set, whatever its order."""
    return int(mix(np.array([mix(shingles ^ _BASE).sum(dtype=np.uint64) + U(len(shingles))], np.uint64)).view(np.int64)[0])
