"""Exact bin packing of classmate blocks into classes of ``M`` seats.

Runs per cell inside ``mapInPandas``.  A cell is its block sizes with their
counts, at most ``M`` of them, and so is every step here: blocks are never
listed one by one, and a filling that suits many classes is used for all of
them at once.

The least number of classes is found in steps, each tried only if those before
leave a gap between the best packing and the best lower bound:

1. fill class after class with the largest block left and what leaves the fewest
   seats empty, or largest first; bound the number by seats and by the
   Martello-Toth L2 bound;
2. relax the problem to fractions of class patterns (column generation, as in
   cutting stock).  Its value, rounded up, is nearly always the answer;
3. use each pattern as often as its fraction's whole part says, and search for
   the few blocks left over;
4. search over all patterns, cutting off what the relaxation rules out.

The last search has no limit, so the answer is always exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np


def lower_bound(sizes: Sequence[int] | dict[int, int], capacity: int) -> int:
    """Largest of ceil(total / capacity) and the L2 bound of Martello and Toth; ``sizes`` may have counts."""
    counts = Counter(sizes)
    if not counts:
        return 0
    best = math.ceil(sum(s * n for s, n in counts.items()) / capacity)
    half = capacity / 2
    for alpha in sorted({s for s in counts if s <= half} | {0}):
        alone = sum(n for s, n in counts.items() if s > capacity - alpha)
        large = {s: n for s, n in counts.items() if half < s <= capacity - alpha}
        spare = sum((capacity - s) * n for s, n in large.items())
        small = sum(s * n for s, n in counts.items() if alpha <= s <= half)
        best = max(best, alone + sum(large.values()) + max(0, math.ceil((small - spare) / capacity)))
    return best


def fillings(counts: dict[int, int], capacity: int) -> Iterator[Counter]:
    """Ways to fill one class with the largest block and others so that no further block fits, fullest first.

    Some best packing has only such classes: any block that still fits can
    move in from another class.
    """
    sizes = sorted((s for s, n in counts.items() if n), reverse=True)
    found: list[tuple[int, tuple[int, ...]]] = []
    stack = [(0, capacity - sizes[0], (1,))]  # sizes decided so far (the first, at least once), seats left, numbers taken
    while stack:
        i, room, taken = stack.pop()
        spare = counts[sizes[i]] - taken[i]
        if i == 0 and spare and room >= sizes[0]:
            stack.append((0, room - sizes[0], (taken[0] + 1,)))
        if i + 1 == len(sizes):
            if not any(s <= room and counts[s] > n for s, n in zip(sizes, taken)):
                found.append((room, taken))
            continue
        nxt = sizes[i + 1]
        for n in range(min(counts[nxt], room // nxt) + 1):
            stack.append((i + 1, room - n * nxt, (*taken, n)))
    for _, taken in sorted(found, key=lambda f: (f[0], [-n for n in f[1]])):
        yield Counter({s: n for s, n in zip(sizes, taken) if n})


def _largest_first(counts: dict[int, int], capacity: int) -> Counter:
    """One class filled with the largest block that fits, again and again."""
    filling: Counter = Counter()
    for s in sorted((s for s, n in counts.items() if n), reverse=True):
        n = min(counts[s], capacity // s)
        if n:
            filling[s], capacity = n, capacity - n * s
    return filling


def _fill_all(counts: dict[int, int], capacity: int, choose: Callable[[dict[int, int], int], Counter]) -> list[tuple[Counter, int]]:
    """Fill classes as ``choose`` says until no block is left, using each filling as often as it goes."""
    left, classes = Counter(counts), []
    while +left:
        best = choose(left, capacity)
        times = min(left[s] // n for s, n in best.items())
        classes.append((best, times))
        for s, n in best.items():
            left[s] -= n * times
    return classes


def _fullest(sizes: list[int], most: list[int], worth: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of one class with the greatest worth: a knapsack with at most ``most`` blocks of each size."""
    best = np.zeros(capacity + 1)
    taken = np.zeros((capacity + 1, len(sizes)), np.int64)
    for i, (size, n) in enumerate(zip(sizes, most)):
        if worth[i] <= 0:
            continue
        old, held = best.copy(), taken.copy()
        for k in range(1, min(n, capacity // size) + 1):
            gain = old[: capacity + 1 - k * size] + k * worth[i]
            at = np.flatnonzero(gain > best[k * size :] + 1e-12)
            best[at + k * size] = gain[at]
            taken[at + k * size] = held[at]
            taken[at + k * size, i] = k
    end = int(best.argmax())
    return float(best[end]), taken[end]


def relaxation(counts: dict[int, int], capacity: int) -> tuple[int, list[tuple[Counter, float]]]:
    """Lower bound on the classes from fractional use of patterns, and the patterns with their amounts.

    The bound holds for any worth of the blocks, so it is right even if the
    search for better patterns is cut short.
    """
    sizes = sorted((s for s, n in counts.items() if n), reverse=True)
    if not sizes:
        return 0, []
    need = np.array([counts[s] for s in sizes], float)
    most = [counts[s] for s in sizes]
    patterns = np.diag([min(n, capacity // s) for s, n in zip(sizes, most)]).astype(float)
    bound, amounts = 0, np.zeros(len(sizes))
    for _ in range(50 * len(sizes)):
        amounts = np.linalg.solve(patterns, need)
        worth = np.linalg.solve(patterns.T, np.ones(len(sizes)))
        value, pattern = _fullest(sizes, most, worth, capacity)
        useful = np.maximum(worth, 0)
        top = value if (worth >= 0).all() else _fullest(sizes, most, useful, capacity)[0]
        bound = max(bound, math.ceil(float(need @ useful) / max(top, 1e-9) - 1e-6))
        if value <= 1 + 1e-9:
            break
        change = np.linalg.solve(patterns, pattern.astype(float))
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        patterns[:, int(ratio.argmin())] = pattern
    used = [(Counter({s: int(n) for s, n in zip(sizes, column) if n}), float(x)) for column, x in zip(patterns.T, amounts)]
    return bound, [(p, x) for p, x in used if x > 0]


def _fits_in(counts: dict[int, int], capacity: int, k: int, steps: int | None = None) -> list[tuple[Counter, int]] | None:
    """Fillings of ``k`` classes that hold all blocks, or None when there are none or none turned up in ``steps``.

    Without ``steps`` the search ends only with an answer, and the relaxation cuts off what can't be completed.
    """
    sizes = sorted((s for s, n in counts.items() if n), reverse=True)
    dead: set[tuple[int, ...]] = set()
    # classes filled so far: blocks left before each, the ways to fill it that are yet to try, and the way taken
    path: list[tuple[tuple[int, ...], Iterator[Counter], Counter]] = []
    state, tried = tuple(counts[s] for s in sizes), 0
    while any(state):
        left, blocks = k - len(path), dict(zip(sizes, state))
        hopeless = (left, *state) in dead or lower_bound({s: n for s, n in blocks.items() if n}, capacity) > left
        if not hopeless and steps is None:
            hopeless = relaxation(blocks, capacity)[0] > left
        if hopeless:
            dead.add((left, *state))
        else:
            path.append((state, fillings(blocks, capacity), Counter()))
        tried += 1
        if steps is not None and tried > steps:
            return None
        while path:
            before, options, _ = path.pop()
            option = next(options, None)
            if option is not None:
                path.append((before, options, option))
                state = tuple(n - option[s] for s, n in zip(sizes, before))
                break
            dead.add((k - len(path), *before))
        else:
            return None
    return [(taken, 1) for *_, taken in path]


def _round_down(counts: dict[int, int], capacity: int, k: int, used: list[tuple[Counter, float]]) -> list[tuple[Counter, int]] | None:
    """``k`` classes made of whole amounts of the patterns ``used``, less a few of each, and a short search for the rest."""
    for fewer in range(4):
        left, classes = Counter(counts), []
        for pattern, amount in used:
            times = min([int(amount + 1e-9) - fewer, *(left[s] // n for s, n in pattern.items())])
            if times > 0:
                classes.append((pattern, times))
                left.subtract({s: n * times for s, n in pattern.items()})
        rest = _fits_in(+left, capacity, k - sum(times for _, times in classes), steps=300)
        if rest is not None:
            return classes + rest
    return None


def pack_counts(counts: dict[int, int], capacity: int) -> list[tuple[Counter, int]] | None:
    """Fewest classes holding every block whole, as (blocks of each size, number of such classes).

    None when a block exceeds ``capacity``.
    """
    counts = {int(s): int(n) for s, n in counts.items() if n}
    if not counts:
        return []
    if max(counts) > capacity:
        return None
    size = lambda classes: sum(times for _, times in classes)
    rules = (lambda left, room: next(fillings(left, room)), _largest_first)
    good = min((_fill_all(counts, capacity, rule) for rule in rules), key=size)
    least = lower_bound(counts, capacity)
    if least == size(good):
        return good
    bound, used = relaxation(counts, capacity)
    for k in range(max(least, bound), size(good)):
        found = _round_down(counts, capacity, k, used) or _fits_in(counts, capacity, k)
        if found is not None:
            return found
    return good


def pack(sizes: Sequence[int], capacity: int) -> list[list[int]] | None:
    """:func:`pack_counts` for a plain list of sizes, one list per class."""
    packed = pack_counts(Counter(int(s) for s in sizes), capacity)
    return None if packed is None else [sorted(f.elements(), reverse=True) for f, times in packed for _ in range(times)]
