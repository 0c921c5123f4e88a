"""BPE encoding with content-defined chunk reuse, and decoding.

A rolling hash over the last 32 bytes cuts every text where its own content
says so, so a passage that many documents share is cut at the same places in
each of them.  A chunk is encoded once per task, just as it was cut, and its
ids are used again wherever it recurs.

A token can reach over a cut, and a chunk's first and last ids may be those of
half a word.  Each join is therefore repaired: the text around the cut is
encoded again, and its ids must agree with the chunk's own over one whole
stretch on either side.  Stretches are bounded by places where BPE always
splits, a blank or line feed after a letter, digit or sign, so agreement there
holds for the rest of the chunk.  Where the ids disagree, or a chunk has no
such place, the repair takes in more text.  The result equals encoding each
text whole.

No step shuffles: sharing chunks between tasks would move every chunk's text
and ids, which costs more than encoding them.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.vocabulary import Codec, Vocabulary, load_codec

#: A cut falls where this many low bits of the rolling hash are zero: every 1,024 bytes on average.
CUT_BITS = 10
#: Bytes of chunk text that a task remembers before it starts afresh.
REMEMBERED_BYTES = 24 << 20
#: Bytes of text hashed at a time; bounds the memory of the hash arrays.
SLICE_BYTES = 4 << 20

# one pseudo-random 32-bit weight per byte value
_GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(29)).astype(np.uint32)


def content_cuts(data: np.ndarray) -> np.ndarray:
    """Positions, each the start of a character, at which the hash of the 32 bytes before asks for a cut."""
    found = []
    for start in range(0, len(data), SLICE_BYTES):
        first = max(0, start - 31)
        h = _GEAR[data[first : start + SLICE_BYTES]]
        for shift in (1, 2, 4, 8, 16):  # doubles the number of bytes that each hash covers
            h[shift:] = h[shift:] + (h[:-shift] << np.uint32(shift))
        cuts = np.flatnonzero(h[start - first :] >> np.uint32(32 - CUT_BITS) == 0)
        found.append(cuts + start + 1)
    cuts = np.concatenate(found) if found else np.empty(0, np.int64)
    for _ in range(3):  # never inside a character
        cuts = cuts[cuts < len(data)]
        cuts = cuts + (data[cuts] & 0xC0 == 0x80)
    return np.unique(cuts)


def agreeing_places(data: np.ndarray) -> np.ndarray:
    """Positions of a blank or line feed right after a character that is surely no white space."""
    before, here = data[:-1], data[1:]
    solid = (before > 32) & (before < 127)
    # second bytes of two-byte characters from U+00C0 on, none of which is white space
    solid[1:] |= (before[1:] >= 128) & (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    return np.flatnonzero(solid & ((here == 32) | (here == 10))) + 1


class Encoded(NamedTuple):
    """Ids of a stretch of text, and how many of its bytes are done after each."""

    ids: np.ndarray
    ends: np.ndarray

    def tokens_before(self, size: int) -> int:
        """How many tokens the first ``size`` bytes have; -1 if a token reaches over that point."""
        if not size:
            return 0
        k = bisect_left(self.ends, size)
        return k + 1 if k < len(self.ends) and self.ends[k] == size else -1

    def between(self, low: int, high: int) -> np.ndarray | None:
        """Ids of the bytes from low to high; None if a token reaches over either."""
        first, last = self.tokens_before(low), self.tokens_before(high)
        return None if first < 0 or last < 0 else self.ids[first:last]


def agree(a: Encoded, a_start: int, b: Encoded, b_start: int, low: int, high: int) -> bool:
    """Whether two encodings, which start at different places of a text, have the same tokens from low to high."""
    one = a.between(low - a_start, high - a_start)
    other = None if one is None else b.between(low - b_start, high - b_start)
    return other is not None and one.tobytes() == other.tobytes()


class ChunkEncoder:
    """Encodes texts given as UTF-8, remembering the ids of the chunks it has seen."""

    def __init__(self, vocabulary: Codec | Vocabulary):
        self.fast = vocabulary.fast
        self.sizes = np.array([len(raw) for raw in vocabulary.token_bytes], np.int32)
        #: A special string may hold a blank, so a chunk is believed only where it goes on for the longest one's length.
        self.margin = max([1, *(len(s.encode()) for s in self.fast.special_tokens_set)])
        self.seen: dict[bytes, Encoded] = {}
        self.room = REMEMBERED_BYTES

    def encode(self, raw: bytes) -> Encoded:
        ids = self.fast.encode_to_numpy(raw.decode(), allowed_special="all").astype(np.int32)
        return Encoded(ids, self.sizes[ids].cumsum(dtype=np.int32))

    def chunk(self, raw: bytes) -> Encoded:
        found = self.seen.get(raw)
        if found is None:
            found = self.encode(raw)
            self.room -= len(raw) + found.ids.nbytes + found.ends.nbytes + 400
            if self.room < 0:
                self.seen, self.room = {}, REMEMBERED_BYTES
            self.seen[raw] = found
        return found

    def text(self, data: bytes, start: int, end: int, cuts: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
        """Ids of data[start:end] in parts: chunks cut at ``cuts``, with every join between them repaired.

        ``places`` are the agreeing places inside the text.
        """
        bounds = [start, *cuts.tolist(), end]
        chunks = [self.chunk(data[a:b]) for a, b in zip(bounds, bounds[1:])]
        if len(chunks) == 1:
            return [chunks[0].ids]
        before = np.minimum(places.searchsorted(cuts, "right") - 2, places.searchsorted(cuts - self.margin, "right") - 1)
        after = (places.searchsorted(cuts, "left") + 1).tolist()
        out, done, join = [], start, 0
        while join < len(cuts):
            last, left, right, step = join, int(before[join]), after[join], 1
            while True:
                low = max(done, int(places[left])) if left >= 0 else done
                while last + 1 < len(cuts) and (
                    right >= len(places) or places[right] + self.margin > bounds[last + 2]
                ):
                    last += 1  # that chunk is too short to agree on anything: repair both its joins at once
                    right = after[last]
                high = int(places[right]) if right < len(places) else end
                new = self.encode(data[low:high])
                left_fits = low == done or agree(new, low, chunks[join], bounds[join], low, int(places[left + 1]))
                right_fits = high == end or agree(
                    new, low, chunks[last + 1], bounds[last + 1], int(places[right - 1]), high
                )
                if left_fits and right_fits:
                    break
                left, right, step = left - step * (not left_fits), right + step * (not right_fits), 2 * step
            if low > done:
                out.append(chunks[join].between(done - bounds[join], low - bounds[join]))
            out.append(new.ids)
            done, join = high, last + 1
        if done < end:
            out.append(chunks[-1].between(done - bounds[-2], end - bounds[-2]))
        return out

    def texts(self, data: bytes, offsets: np.ndarray) -> list[list[np.ndarray]]:
        """For each text, data[offsets[i]:offsets[i + 1]], its ids in parts."""
        array = np.frombuffer(data, np.uint8)
        cuts, places = content_cuts(array), agreeing_places(array)
        out = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            inner = [x[np.searchsorted(x, start, "right") : np.searchsorted(x, end, "left")] for x in (cuts, places)]
            out.append(self.text(data, start, end, *inner) if end > start else [])
        return out


def _utf8(column: pa.Array) -> tuple[bytes, np.ndarray]:
    """All texts of a column as one UTF-8 string, with their bounds; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or bounds[-1] == bounds[0]:
        return b"", np.zeros(len(column) + 1, np.int64)
    return column.buffers()[2].slice(int(bounds[0]), int(bounds[-1] - bounds[0])).to_pybytes(), bounds - bounds[0]


def _slices(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``most`` bytes of text each, and at least one row."""
    sizes = np.cumsum(batch.column(column).cast(pa.large_string()).fill_null("").cast(pa.large_binary())
                      .to_pandas().str.len().to_numpy(np.int64)) if batch.num_rows else np.empty(0)
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + most, "right")))
        yield batch.slice(start, end - start)
        start = end


def encode_texts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns ``id_col`` and ``ids array<int>``, one row per input row, in any
    order.  A null text is an empty one and has no ids; null and repeated keys
    are kept as they are.  Special strings inside a text become their own
    token, as the ``tokenizers`` library does by default.  Other columns are
    left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(load_codec(tokenizer_path))
        for batch in batches:
            for part in _slices(batch, 1, SLICE_BYTES):
                rows = encoder.texts(*_utf8(part.column(1)))
                flat = [ids for row in rows for ids in row]
                ends = np.cumsum([0, *(sum(map(len, row)) for row in rows)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(ends, np.concatenate(flat) if flat else np.empty(0, np.int32))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["_key", "ids"])

    source = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("string").alias("_text"))
    schema = f"_key {source.schema['_key'].dataType.simpleString()}, ids array<int>"
    return source.mapInArrow(run, schema).withColumnRenamed("_key", id_col)


def decode_texts(encoded: DataFrame, tokenizer_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The text of every row's token ids, special tokens included.

    Returns ``id_col`` and ``text string``.  Null and empty id lists give an
    empty text; bytes that form no character become U+FFFD; an id that the
    vocabulary lacks fails the job.  Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_codec(tokenizer_path).token_bytes.__getitem__
        for batch in batches:
            texts = [b"".join(map(token, ids or ())).decode(errors="replace") for ids in map(_as_list, batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["_key", "text"])

    source = encoded.select(F.col(id_col).alias("_key"), F.col(ids_col).alias("_ids"))
    schema = f"_key {source.schema['_key'].dataType.simpleString()}, text string"
    return source.mapInArrow(run, schema).withColumnRenamed("_key", id_col)


def _as_list(ids: pa.ListScalar) -> list[int] | None:
    return None if ids.values is None else ids.values.to_numpy(zero_copy_only=False).tolist()
