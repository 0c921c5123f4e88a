"""Byte-level BPE in numpy matrices: many words are merged side by side, one pair each a round.

A text is split by the vocabulary's pattern.  The distinct words of a few
megabytes of text become rows of matrices, one matrix for each range of lengths,
padded on the right.  In every round each row merges its leftmost pair of lowest
rank, so all rows get shorter by one column and only the two pairs beside the
merge have to be looked up again.  Rows without a pair left leave the matrix.
"""

from __future__ import annotations

import base64
import functools
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.batches import by_size

#: How byte-level BPE splits a text before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text whose words a task encodes together.
CHARS_AT_ONCE = 6_000_000
#: Cells of one matrix, at most.
MATRIX_CELLS = 1 << 20
#: Words of more bytes than this are merged one by one, with many merges a round.
LONG_WORD = 1024

NO_PAIR = np.iinfo(np.int32).max


class PairTable:
    """Ranks of pairs of tokens in a hash table of numpy arrays, with open addressing."""

    def __init__(self, pairs: dict[tuple[int, int], int]):
        keys = np.array([(a << 32) | b for a, b in pairs], np.uint64)
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        bits = max(4, int(2 * len(pairs)).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.empty = np.uint64(2**64 - 1)
        self.keys = np.full(1 << bits, self.empty)
        self.ranks = np.full(1 << bits, NO_PAIR, np.int32)
        place = self._place(keys)
        while len(keys):
            free = self.keys[place] == self.empty
            self.keys[place[free]] = keys[free]  # of several keys for one place the last one stays
            settled = self.keys[place] == keys
            self.ranks[place[settled]] = ranks[settled]
            keys, ranks, place = keys[~settled], ranks[~settled], (place[~settled] + 1) & self.last

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of every pair; ``NO_PAIR`` where the two tokens make none."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)
        place = self._place(keys)
        held = self.keys[place]
        found = np.where(held == keys, self.ranks[place], NO_PAIR)
        open_ = np.flatnonzero((held != keys) & (held != self.empty))
        while len(open_):
            place[open_] = (place[open_] + 1) & self.last
            held = self.keys[place[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.ranks[place[open_[hit]]]
            open_ = open_[~hit & (held != self.empty)]
        return found


class MatrixEncoder:
    """Encoder for a table of token bytes and ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = dict(zip(ranks.values(), ranks))
        self.pad = max(self.token_bytes) + 1
        self.single = np.array([ranks[bytes([b])] for b in range(256)] + [self.pad], np.int32)
        self.pairs = PairTable({
            (ranks[t[:i]], ranks[t[i:]]): rank
            for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        })
        # A word that is a token stands for itself, even where merging would not arrive at it.
        tokens = list(ranks)
        self.whole: dict[bytes, int] = {}
        starts, flat = self.words(tokens)
        self.whole = {t: ranks[t] for t, a, b in zip(tokens, starts, starts[1:]) if b - a != 1 or flat[a] != ranks[t]}

    def words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one word after another, and where each word's begin (one bound more than words)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        rows: list[np.ndarray] = []  # numbers of words, in the order in which their ids come
        counts: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        kinds = np.frexp(np.maximum(sizes - 1, 0).astype(float))[1]  # 1, 2, 3-4, 5-8, 9-16, ... bytes
        kinds[sizes > LONG_WORD] = -1
        for kind in np.unique(kinds):
            chosen = np.flatnonzero(kinds == kind)
            if kind < 0:
                for i in chosen.tolist():
                    found = self._long(self.single[np.frombuffer(words[i], np.uint8)])
                    rows.append(np.array([i])), counts.append(np.array([len(found)])), ids.append(found)
                continue
            width = int(sizes[chosen].max())
            step = max(1, MATRIX_CELLS // max(width, 1))
            for part in (chosen[k : k + step] for k in range(0, len(chosen), step)):
                matrix = np.full((len(part), width), 256, np.int16)
                matrix[np.arange(width) < sizes[part][:, None]] = np.frombuffer(b"".join([words[i] for i in part.tolist()]), np.uint8)
                for numbers, found in self._matrix(self.single[matrix]):
                    real = found != self.pad
                    rows.append(part[numbers]), counts.append(real.sum(1)), ids.append(found[real])
        starts = np.zeros(len(words) + 1, np.int64)
        if not rows:
            return starts, np.empty(0, np.int32)
        order, count, flat = np.concatenate(rows), np.concatenate(counts), np.concatenate(ids)
        begin = np.cumsum(count) - count
        back = np.argsort(order)
        count, begin = count[back], begin[back]
        for i, word in enumerate(words) if self.whole else ():
            if word in self.whole:
                flat[begin[i]], count[i] = self.whole[word], 1
        starts[1:] = np.cumsum(count)
        return starts, flat[ranges(begin, count)]

    def _matrix(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge all rows; yields numbers of finished rows with their ids, still padded."""
        numbers = np.arange(len(ids))
        ranks = self.pairs(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            width = ids.shape[1]
            if width < 2:
                yield numbers, ids
                return
            at = ranks.argmin(1)  # the first of equal ranks
            best = ranks[np.arange(len(ids)), at]
            done = best == NO_PAIR
            if done.any():
                yield numbers[done], ids[done]
                numbers, ids, ranks, at, best = (x[~done] for x in (numbers, ids, ranks, at, best))
            row = np.arange(len(ids))
            ids[row, at] = best
            ids = _without(ids, at + 1)
            ranks = _without(ranks, at)
            for side in (at - 1, at):  # the pairs that the new token makes with its neighbours
                there = np.flatnonzero((side >= 0) & (side < width - 2))
                ranks[there, side[there]] = self.pairs(ids[there, side[there]], ids[there, side[there] + 1])

    def _long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long word.  A round makes all merges of the lowest rank that would follow each other anyway."""
        ranks = self.pairs(ids[:-1], ids[1:])
        while len(ranks) and (best := ranks.min()) != NO_PAIR:
            at = np.flatnonzero(ranks == best)
            begins = np.diff(at, prepend=-2) > 1
            at = at[(np.arange(len(at)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]) % 2 == 0]  # pairs may not overlap
            new = np.full(len(at), best)
            before = np.where(np.diff(at, prepend=-9) == 2, best, ids[at - 1])
            beside = np.concatenate([self.pairs(before, new)[at > 0], self.pairs(new, ids[np.minimum(at + 2, len(ids) - 1)])[at + 2 < len(ids)]])
            if (beside <= best).any():  # such a pair would come first
                at = at[:1]
            ids[at] = best
            ids = np.delete(ids, at + 1)
            ranks = np.delete(ranks, at)
            at = at - np.arange(len(at))
            for side in (at - 1, at):
                side = side[(side >= 0) & (side < len(ranks))]
                ranks[side] = self.pairs(ids[side], ids[side + 1])
        return ids

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one text after another, and where each text's begin (one bound more than texts)."""
        number = defaultdict(count().__next__)
        split = regex.compile(SPLIT).findall
        words = [np.fromiter(map(number.__getitem__, split(t)), np.int32) for t in texts]
        starts, flat = self.words([w.encode() for w in number])
        order = np.concatenate(words) if words else np.empty(0, np.int32)
        sizes = np.diff(starts)[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, words)])]
        return ends, flat[ranges(starts[order], sizes)]


def ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers begin[0], begin[0] + 1, ... (count[0] of them), then those from begin[1] on, and so forth."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def _without(matrix: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The matrix with one cell of each row taken out."""
    keep = np.ones(matrix.shape, bool)
    keep[np.arange(len(matrix)), at] = False
    return matrix[keep].reshape(len(matrix), matrix.shape[1] - 1)


@functools.lru_cache(maxsize=2)
def load(ranks_path: str) -> MatrixEncoder:
    """The encoder of a rank file: a line for each token, with its bytes in base64 and its rank."""
    with open(ranks_path, "rb") as f:
        return MatrixEncoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, without special tokens; their strings are ordinary text.

    Returns ``id_col`` and ``ids array<int>``, one row per input row, in any
    order.  A null text is an empty one and has no ids; null and repeated keys
    are kept as they are.  Other columns are left out.  ``ranks_path`` must lie
    where every executor can open it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load(ranks_path)
        for batch in batches:
            for part, texts in by_size(batch, 1, CHARS_AT_ONCE):
                ends, ids = encoder.texts(texts)
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["_key", "ids"])

    source = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("string").alias("_text"))
    schema = f"_key {source.schema['_key'].dataType.simpleString()}, ids array<int>"
    return source.mapInArrow(run, schema).withColumnRenamed("_key", id_col)


def decode_ids(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The bytes of every row's token ids: ``id_col`` and ``bytes binary``.

    Null and empty id lists give no bytes; an id that the vocabulary lacks
    fails the job.  Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load(ranks_path).token_bytes.__getitem__
        for batch in batches:
            rows = (r.values for r in batch.column(1))
            raw = [b"" if ids is None else b"".join(map(token, ids.to_numpy().tolist())) for ids in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], ["_key", "bytes"])

    source = encoded.select(F.col(id_col).alias("_key"), F.col(ids_col).alias("_ids"))
    schema = f"_key {source.schema['_key'].dataType.simpleString()}, bytes binary"
    return source.mapInArrow(run, schema).withColumnRenamed("_key", id_col)
