"""Find and cut out benchmark passages in training documents.

Each batch of documents is a shard with an FM-index of its own, in which all
benchmark phrases are searched at once.  A phrase can only lie where the text
uses nothing but benchmark words for as long as the shortest phrase, so only
such runs are indexed; nothing else can match.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from seatplan.llm.fm_index import FMIndex

#: Words in a phrase; a shorter benchmark text is one phrase.
WIDTH = 10
#: Benchmark words searched in one pass over the documents; larger benchmarks take more passes.
BLOCK_WORDS = 1_000_000
#: Documents and bytes of text in a shard, at most (but one document at least).
SHARD_ROWS, SHARD_BYTES = 2_000, 8 << 20

#: A-Z become lower case, and ASCII characters other than letters and digits become blanks.
_WORDS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS_ONLY).split()


class Phrases:
    """The phrases of some benchmark texts, by length, with the items that hold each."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.number: dict[bytes, int] = {}
        by_length: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, text in zip(ids, texts):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text)]
            for i in range(max(1, len(words) - WIDTH + 1) if words else 0):
                phrase = tuple(words[i : i + WIDTH])
                by_length.setdefault(len(phrase), {}).setdefault(phrase, set()).add(item)
        self.groups = [(np.array(list(g), np.int64), [sorted(x) for x in g.values()]) for _, g in sorted(by_length.items())]
        self.shortest = min(by_length, default=0)

    def find(self, documents: list[list[bytes]]) -> list[tuple[list[int], set[int]]]:
        """For each document, merged spans of hit words (start, end, start, end, ...) and the items found."""
        found: list[tuple[list[int], set[int]]] = [([], set()) for _ in documents]
        if not self.groups:
            return found
        known = self.number.get
        numbers = np.concatenate([np.fromiter((known(w, 0) for w in [*d, b""]), np.int64, len(d) + 1) for d in documents])
        first = np.cumsum([0, *(len(d) + 1 for d in documents)])
        edge = np.flatnonzero(np.diff(np.concatenate([[False], numbers > 0, [False]])))
        start, end = edge[::2], edge[1::2]
        long_ = end - start >= self.shortest
        start, size = start[long_], end[long_] - start[long_] + 1  # with the zero after each run
        if not len(start):
            return found
        shift = np.cumsum(size) - size
        at = np.repeat(start - shift, size) + np.arange(size.sum())
        index = FMIndex(numbers[at])
        for phrases, items in self.groups:
            which, place = index.search(phrases)
            place = at[place]
            document = np.searchsorted(first, place, "right") - 1
            for k in np.lexsort((place, document)):
                spans, held = found[document[k]]
                a = int(place[k] - first[document[k]])
                spans += [a, a + phrases.shape[1]]
                held.update(items[which[k]])
        return [(merge_spans(s), i) for s, i in found]


def merge_spans(flat: list[int]) -> list[int]:
    """Spans (start, end, start, end, ...) in order, with those that touch or overlap made one."""
    out: list[int] = []
    for a, b in sorted(zip(flat[::2], flat[1::2])):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _shards(texts: list[str | None]) -> Iterator[slice]:
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= SHARD_BYTES or i + 1 - start >= SHARD_ROWS:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", cut: bool = False
) -> DataFrame:
    """Find phrases of benchmark texts in every whole text.

    A phrase is ``WIDTH`` words in a row of a benchmark text, or the whole of a
    shorter one.  Words are runs of letters, digits and non-ASCII characters,
    with A-Z in lower case.  Returns ``doc`` (the input row as a struct),
    ``n_words long``, ``hits array<int>`` (spans of words inside found phrases,
    as start, end, start, end, ...) and ``items array<long>`` (items found).

    Null and empty texts have no words, on either side; benchmark rows without
    an id are passed over.  The benchmark is taken in blocks of about
    ``BLOCK_WORDS`` words, each searched in all documents.  With ``cut``, a
    column ``text`` has the text without the found passages.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    items = items.dropna().distinct()
    size = items.agg(F.sum(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")))).first()[0] or 0
    blocks = 1 + size // BLOCK_WORDS
    empty = [F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hits"), F.array().cast("array<long>").alias("items")]
    found = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_col).cast("string").alias("text"), *empty)
    schema = StructType([StructField(f.name, f.dataType) for f in found.schema])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        found = found.mapInArrow(_finder(docs.sparkSession.sparkContext.broadcast((part["id"].tolist(), part["text"].tolist())), cut and block == blocks - 1), schema)
    return found if cut else found.drop("text")


def _finder(sent, cut: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(*sent.value)
        for batch in batches:
            texts, known = batch.column(1).to_pylist(), list(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()))
            for rows in _shards(texts):
                words = [words_of(t) for t in texts[rows]]
                both = [(merge_spans(h + hits), sorted({*i, *items})) for (h, i), (hits, items) in zip(known[rows], phrases.find(words))]
                part = batch.slice(rows.start, rows.stop - rows.start)
                left = [cut_words(t, h) if h else t for t, (h, _) in zip(texts[rows], both)] if cut else None
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(left, part.column(1).type) if cut else part.column(1),
                        pa.array(map(len, words), pa.int64()),
                        pa.array([h for h, _ in both], pa.list_(pa.int32())),
                        pa.array([i for _, i in both], pa.list_(pa.int64())),
                    ],
                    ["doc", "text", "n_words", "hits", "items"],
                )

    return run


def cut_words(text: str, hits: list[int]) -> str:
    """The text without the given spans of words, and without the signs and blanks inside them."""
    places = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for a, b in zip(hits[::2], hits[1::2]):
        kept.append(text[at : places[a][0]])
        at = places[b - 1][1]
    return "".join([*kept, text[at:]])


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with the passages that :func:`find_passages` finds cut out of their texts.

    Texts are cut where they are searched, so a task needs one Python process.
    """
    found = find_passages(docs, benchmark, text_col, cut=True)
    return found.select(*[F.col("text" if c == text_col else f"doc.`{c}`").alias(c) for c in docs.columns])
