"""A bidirectional LSTM that tells a page's main text from everything around it.

It reads a page as the sequence of its text blocks, each given by the names on
its tag path, its hashed words, its length, its share of links and where it
stands to the part of the page that holds most text, and so judges a block by
the whole page before and after it.

The network is trained on practice pages put together here, so that the right
label of every block is known; their words come from the pages at hand.  Many
practice pages have made-up class names or none, so that it learns to go by the
page's build where it doesn't know the names.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from seatplan.llm.page_blocks import Block

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 16
INPUT = PATH_SIZE + WORD_SIZE + 6
#: Elements that divide a page into parts.
PARTS = frozenset("html body main article section div center".split())

#: Usual tag paths of main text, and of what surrounds it: (container, inner elements).
MAIN = ("article", "main", "div .content", "div .article", "div .post", "section .entry", "div .story", "main article", "article div .body", "div .text", "div")
MAIN_INNER = ("h1", "h2", "p", "p", "p", "p", "p b", "p", "ul li", "blockquote", "blockquote p", "pre", "table tr td", "p em", "ul li a", "")
BEFORE = (
    ("nav", "ul li a"), ("nav", "a"), ("header", "p"), ("header", "h1 a"), ("header nav", "ul li a"), ("div .menu", "ul li a"),
    ("div .navigation", "a"), ("div .header", "div"), ("div .cookie .notice", "p"), ("div .banner", "p"), ("div .ad", ""),
    ("div .advert", "p"), ("form .search", "label"), ("div .breadcrumbs", "a"), ("aside", "p"), ("div .notice", ""), ("dialog", "p"),
)
INSIDE = (("aside", "p"), ("div .ad", ""), ("div .ads", "p"), ("form .newsletter", "label"), ("nav .toc", "ul li a"), ("div .share", "a"), ("div .promo", "p"), ("div .related", "ul li a"))
AFTER = (
    ("footer", ""), ("footer", "p"), ("footer", "ul li a"), ("div .footer", "p"), ("aside .sidebar", "ul li a"), ("aside", "p"),
    ("div .sidebar", "p"), ("section .comments", "p"), ("div .comments", "div .comment p"), ("ol .comment .list", "li p"),
    ("div .related", "a"), ("div .tags", "a"), ("div .categories", "a"), ("div .pages", "a"), ("form", "label"), ("form", "button"), ("div .ad", ""), ("div .cookie .consent", "p"), ("section .reviews", "article .comment p"),
)


def standing(blocks: list[Block]) -> np.ndarray:
    """How each block stands to the page's heaviest part, found by going down while one part holds most unlinked text.

    Three columns: whether the block lies in that part; the share of the
    page's text in the branch that leads to the block where it parts from the
    way down; and how far up that is.
    """
    nodes: dict[tuple[int, tuple[str, ...]], int] = {}
    weight, parent, ways = [0.0], [0], []
    for b in blocks:
        node, way, at = 0, [0], 0
        while at < len(b.path) and b.path[at] in PARTS:
            end = at + 1
            while end < len(b.path) and b.path[end][0] == ".":
                end += 1
            key = node, b.path[at:end]
            if key not in nodes:
                nodes[key] = len(weight)
                weight.append(0.0)
                parent.append(node)
            node, at = nodes[key], end
            way.append(node)
        ways.append(way)
        for n in way:
            weight[n] += len(b.text) * (1 - b.linked)
    heaviest: dict[int, int] = {}
    for n in range(1, len(weight)):
        if weight[n] > weight[heaviest.get(parent[n], n)] or parent[n] not in heaviest:
            heaviest[parent[n]] = n
    down = [0]
    while (n := heaviest.get(down[-1])) is not None and weight[n] > 0.5 * weight[down[-1]]:
        down.append(n)
    out = np.zeros((len(blocks), 3), np.float32)
    for row, way in zip(out, ways):
        shared = next((k for k, (a, b) in enumerate(zip(way, down)) if a != b), min(len(way), len(down)))
        branch = way[min(shared, len(way) - 1)]
        row[:] = shared == len(down), weight[branch] / max(1.0, weight[0]), min(1.0, (len(down) - shared) / 4)
    return out


def inputs(blocks: list[Block]) -> np.ndarray:
    """One row of features per block."""
    x = np.zeros((len(blocks), INPUT), np.float32)
    x[:, -6:-3] = 2 * standing(blocks)
    for row, b in zip(x, blocks):
        for name in b.path:
            row[zlib.crc32(name.encode()) % PATH_SIZE] = 1
        words = b.text.lower().split()
        for w in words:
            row[PATH_SIZE + zlib.crc32(w.encode()) % WORD_SIZE] += 1
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] /= max(1, len(words))
        row[-3:] = np.log1p(len(b.text)) / 8, b.linked, b.text[-1] in ".!?:\"”"
    return x


def practice_page(texts: list[str], rng: np.random.Generator) -> tuple[list[Block], list[int]]:
    """A page of known layout: its blocks, and 1 for each that is main text."""
    blocks: list[Block] = []
    labels: list[int] = []
    pick = lambda options: options[rng.integers(len(options))]
    made_up = lambda: "." + "".join(chr(97 + k) for k in rng.integers(0, 26, 6))

    def renamed(part: str, share: float) -> str:
        """The element under names that say nothing, for this share of elements."""
        if rng.random() >= share:
            return part
        tags = [n for n in part.split() if n[0] != "."]
        return " ".join([*tags, *(made_up() for _ in range(rng.integers(0 if tags != ["div"] else 1, 3)))])

    def add(outer: str, inner: str, main: int, short: bool) -> None:
        text = pick(texts)
        if short or "a" in inner.split():
            text = " ".join(text.split()[: rng.integers(1, 12)])
        elif not main and rng.random() < 0.7:  # what surrounds a text is mostly shorter than it
            text = " ".join(text.split()[: rng.integers(5, 50)])
        path = ("html", "body", *outer.split(), *inner.split())
        blocks.append(Block(path, text, 1.0 if "a" in inner.split() else 0.0))
        labels.append(main)

    def around(kinds: tuple, most: int) -> None:
        for _ in range(rng.integers(0, most + 1)):
            outer, inner = pick(kinds)
            hidden = renamed(outer, 0.5 if outer.startswith("div") else 0)
            for _ in range(rng.integers(1, 8 if hidden == outer else 4)):
                add(f"{wrapper} {hidden}" if inside else hidden, inner, 0, rng.random() < 0.5)

    wrapper = pick(("", "", "", "div .page", "div .wrapper .container", "div"))
    inside = rng.random() < 0.5
    around(BEFORE, 4)
    outer = f"{wrapper} {renamed(pick(MAIN), 0.4)}"
    for k in range(rng.integers(1, 25)):
        if k and rng.random() < 0.04:
            aside, inner = pick(INSIDE)
            for _ in range(rng.integers(1, 4)):
                add(f"{outer} {aside}", inner, 0, rng.random() < 0.5)
        add(outer, "h1" if k == 0 and rng.random() < 0.7 else pick(MAIN_INNER), 1, rng.random() < 0.2)
    around(AFTER, 4)
    return blocks, labels


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Labeller:
    """Weights: for each direction input, recurrent and bias; then those of the output."""

    weights: list[np.ndarray]

    def _forward(self, x: np.ndarray, real: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """x: (steps, pages, inputs); real: (steps, pages), 0 where a shorter page is filled up."""
        steps, pages, _ = x.shape
        outs, trace = [], []
        for d in (0, 1):
            w, u, b = self.weights[3 * d : 3 * d + 3]
            given = (x.reshape(-1, INPUT) @ w + b).reshape(steps, pages, 4 * HIDDEN)
            h = c = np.zeros((pages, HIDDEN), np.float32)
            out, seen = np.zeros((steps, pages, HIDDEN), np.float32), []
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                z = given[t] + h @ u
                gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
                i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
                m = real[t][:, None]
                before_h, before_c = h, c
                c = (f * c + i * new) * m
                th = np.tanh(c)
                h = o * th * m
                out[t] = h
                if keep:
                    seen.append((t, i, f, o, new, before_h, before_c, th, m))
            outs.append(out)
            trace.append(seen)
        both = np.concatenate(outs, 2)
        return _sigmoid(both @ self.weights[6] + self.weights[7]), [both, trace]

    def gradients(self, x: np.ndarray, real: np.ndarray, y: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean logistic loss over all blocks, and its slope in each weight."""
        p, (both, trace) = self._forward(x, real, keep=True)
        n = real.sum()
        error = (p - y) * real / n
        loss = -float((real * np.log(np.where(y > 0, p, 1 - p) + 1e-9)).sum() / n)
        slopes: list[np.ndarray] = []
        back = error[..., None] * self.weights[6]
        for d in (0, 1):
            u = self.weights[3 * d + 1]
            dz_all, du = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), np.zeros_like(u)
            dh_next = dc_next = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, i, f, o, new, before_h, before_c, th, m in reversed(trace[d]):
                dh = (back[t][:, d * HIDDEN : (d + 1) * HIDDEN] + dh_next) * m
                dc = (dc_next + dh * o * (1 - th * th)) * m
                dz = np.concatenate([dc * new * i * (1 - i), dc * before_c * f * (1 - f), dh * th * o * (1 - o), dc * i * (1 - new * new)], 1)
                dz_all[t] = dz
                du += before_h.T @ dz
                dh_next, dc_next = dz @ u.T, dc * f
            slopes += [x.reshape(-1, INPUT).T @ dz_all.reshape(-1, 4 * HIDDEN), du, dz_all.sum((0, 1))]
        return loss, [*slopes, (both * error[..., None]).sum((0, 1)), error.sum()]

    def main_text(self, pages: list[np.ndarray], cells: int = 100_000) -> list[np.ndarray]:
        """For each page's features, the chance of each block to be main text.  Pages of like length run together."""
        out: list[np.ndarray] = [np.empty(0)] * len(pages)
        order = sorted(range(len(pages)), key=lambda k: len(pages[k]))
        while order:
            longest = max(1, len(pages[order[-1]]))
            group = order[-max(1, cells // longest) :]
            del order[-len(group) :]
            x, real = fill_up([pages[k] for k in group])
            p, _ = self._forward(x, real)
            for column, k in enumerate(group):
                out[k] = p[: len(pages[k]), column]
        return out


def fill_up(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), INPUT), np.float32)
    real = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[: len(page), k] = page
        real[: len(page), k] = 1
    return x, real


def train(texts: list[str], pages: int = 3_000, epochs: int = 6, batch: int = 50, seed: int = 7) -> Labeller:
    """Train on practice pages with words from ``texts``."""
    rng = np.random.default_rng(seed)
    texts = [t for t in texts if t] or ["text"]
    made = [practice_page(texts, rng) for _ in range(pages)]
    made = [(inputs(b), np.array(y, np.float32)) for b, y in made]
    made.sort(key=lambda p: len(p[1]))
    shape = lambda *s: rng.normal(0, 0.15, s).astype(np.float32)
    bias = np.zeros(4 * HIDDEN, np.float32)
    bias[HIDDEN : 2 * HIDDEN] = 1  # remember at first
    weights = [shape(INPUT, 4 * HIDDEN), shape(HIDDEN, 4 * HIDDEN), bias, shape(INPUT, 4 * HIDDEN), shape(HIDDEN, 4 * HIDDEN), bias.copy()]
    model = Labeller([*weights, shape(2 * HIDDEN), np.zeros((), np.float32)])
    mean, square, step = [0.0] * 8, [0.0] * 8, 0
    groups = [made[k : k + batch] for k in range(0, len(made), batch)]
    for epoch in range(epochs):
        for k in rng.permutation(len(groups)):
            x, real = fill_up([p for p, _ in groups[k]])
            y = np.zeros_like(real)
            for column, (_, labels) in enumerate(groups[k]):
                y[: len(labels), column] = labels
            _, slopes = model.gradients(x, real, y)
            step += 1
            rate = 0.02 * 0.5**epoch if epoch > 2 else 0.02
            for j, g in enumerate(slopes):
                mean[j] = 0.9 * mean[j] + 0.1 * g
                square[j] = 0.99 * square[j] + 0.01 * g * g
                move = rate * (mean[j] / (1 - 0.9**step)) / (np.sqrt(square[j] / (1 - 0.99**step)) + 1e-8)
                model.weights[j] = (model.weights[j] - move).astype(np.float32)
    return model
