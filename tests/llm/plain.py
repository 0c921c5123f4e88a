"""Plain one-machine versions of the text operators, to hold their results against."""

import hashlib
import itertools
import math
import re
import zlib
from collections import defaultdict


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


SECRETS = (
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def base_secrets(text):
    """Spans of the known forms as kind:start:end."""
    spans = []
    for k, (name, pattern, group, least) in enumerate(SECRETS):
        for m in re.finditer(pattern, text or ""):
            if len(m[group]) >= least:
                spans.append((m.start(), k, f"{name}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(spans)]


def shingles(text, width=5):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def benchmark_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def filter_orders(rows):
    """[(id, text, part, good, toxic)] -> {(part, order, step): [kept, removed, redundant, unique, good, toxic, shapley]}"""
    first, parts, out = {}, defaultdict(list), {}
    for i, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        if i is not None:
            first.setdefault(text or "", i)
    for i, text, part, good, toxic in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": i is not None and first[text] < i,
        }
        parts[part or ""].append(({k for k, v in fails.items() if v}, good == 1, toxic == 1))
    for part, docs in parts.items():
        removals = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, letter in enumerate(order):
                gone, left = [d for d in left if letter in d[0]], [d for d in left if letter not in d[0]]
                removals[letter] += len(gone)
                out[part, "".join(order), step + 1] = [
                    len(left), len(gone), sum(letter in d[0] for d in docs) - len(gone), sum(d[0] == {letter} for d in docs),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                ]
        for order in itertools.permutations("ABCDE"):
            for step, letter in enumerate(order):
                out[part, "".join(order), step + 1].append(removals[letter])
    return out
