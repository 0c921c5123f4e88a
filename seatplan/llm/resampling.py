"""Draw documents that resemble a target collection, by importance resampling on hashed word runs.

Each word and each pair of neighbouring words is a feature, hashed to one of
``BUCKETS`` buckets by its CRC.  How much more often the target texts use a
bucket than all documents do is its gain; a document's weight is the mean gain
of its features.  Random noise of Gumbel form on top of the weights makes the
highest scores a draw without replacement in which weight decides the odds.

No pair of words is ever built as a string.  The distinct words of a few
megabytes of text, each with a blank on both sides, form an Aho-Corasick
automaton whose matches stand for a word's CRC and length.  One scan of a text gives these
for all its words, and the CRC of a pair follows from those of its two words.
"""

from __future__ import annotations

import functools
import math
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.batches import by_size
from seatplan.operators.ordering import materialize, number_within, scratch_folder

BUCKETS = 10_000
#: Characters of text whose words a task's automaton holds.
CHARS_AT_ONCE = 4_000_000

_UPPER, _DIGITS, _LOWER = range(65, 91), range(48, 58), range(97, 123)
#: Bytes of a text -> bytes of its words, in lower case, with blanks for everything else.
_WORD_BYTES = bytes(b + 32 if b in _UPPER else b if b > 127 or b in _DIGITS or b in _LOWER else 32 for b in range(256))
#: The automaton frees its memory by recursion, so it gets short stand-ins for words longer than this.
_LONG_WORD = re.compile("[^ ]{1000,}")


def _apply(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Multiply bit vectors by a matrix over GF(2), given by its columns."""
    bits = (values[:, None] >> np.arange(len(columns), dtype=np.uint32)) & 1
    return np.bitwise_xor.reduce(np.where(bits == 1, columns, np.uint32(0)), 1)


@functools.lru_cache(maxsize=4096)
def _shift_tables(length: int) -> np.ndarray:
    """How a CRC changes when ``length`` zero bytes follow: a table for each of its four bytes."""
    power = 1 << np.arange(32, dtype=np.uint32)
    for _ in range(8):
        power = (power >> np.uint32(1)) ^ np.where(power & 1 == 1, np.uint32(0xEDB88320), np.uint32(0))
    total = 1 << np.arange(32, dtype=np.uint32)
    while length:
        if length & 1:
            total = _apply(power, total)
        power, length = _apply(power, power), length >> 1
    return np.stack([_apply(total[k : k + 8], np.arange(256, dtype=np.uint32)) for k in (0, 8, 16, 24)])


def crc_of_joined(left: np.ndarray, right: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """CRC of each left string followed by the right one, from the CRCs of both and the right one's bytes."""
    sizes, which = np.unique(right_sizes, return_inverse=True)
    tables = np.stack([_shift_tables(int(s)) for s in sizes]) if len(sizes) else np.zeros((1, 4, 256), np.uint32)
    for k in range(4):
        right = right ^ tables[which, k, (left >> np.uint32(8 * k)) & np.uint32(255)]
    return right


def hashed_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of the pair that each word makes with the next one, and the number of words per text.

    The last word of a text makes no pair and has -1 there.
    """
    plain = [f" {t.encode(errors='replace').translate(_WORD_BYTES).decode()} " for t in texts]
    payloads: dict[str, tuple[int, int]] = {}  # CRC and length of each word

    def payload(raw: bytes) -> tuple[int, int]:
        return zlib.crc32(raw), len(raw)

    def stand_in(word: re.Match) -> str:
        name = f"\x00{len(payloads)}"  # no word has this sign
        payloads[name] = payload(word[0].encode())
        return name

    plain = [_LONG_WORD.sub(stand_in, t) if len(t) > 1000 else t for t in plain]
    for word in {w for t in plain for w in t.split(" ")} - payloads.keys() - {""}:
        payloads[word] = payload(word.encode())
    if not payloads:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    words = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(payloads):
        words.add_word(f" {word} ", number)
    words.make_automaton()
    found = [np.fromiter((number for _, number in words.iter(t)), np.int64) for t in plain]
    counts = np.fromiter(map(len, found), np.int64, len(found))
    crc, size = np.array(list(payloads.values()), np.int64)[np.concatenate(found)].T
    crc = crc.astype(np.uint32)
    blank = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    spaced = crc_of_joined(crc, blank, np.ones(len(crc), np.int64))
    pairs = np.full(len(crc), -1, np.int64)
    pairs[:-1] = crc_of_joined(spaced[:-1], crc[1:], size[1:]) % BUCKETS
    pairs[np.cumsum(counts)[counts > 0] - 1] = -1
    return (crc % BUCKETS).astype(np.int64), pairs, counts


def hash_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_key``, number of ``_words`` and ``_buckets`` of every text: two bytes for each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in by_size(batch, 1, CHARS_AT_ONCE):
                words, pairs, counts = hashed_features(texts)
                both = np.stack([words, pairs], 1).ravel()
                ends = np.cumsum([0, *np.maximum(2 * counts - 1, 0)])
                buffers = [None, pa.py_buffer((2 * ends).astype(np.int32)), pa.py_buffer(both[both >= 0].astype(np.uint16))]
                buckets = pa.Array.from_buffers(pa.binary(), len(texts), buffers)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), buckets], ["_key", "_words", "_buckets"])

    source = docs.select(F.col(id_col).alias("_key"), F.col(text_col).cast("string").alias("_text"))
    return source.mapInArrow(run, f"_key {source.schema['_key'].dataType.simpleString()}, _words long, _buckets binary")


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """Features of all texts in each bucket.  At most ``BUCKETS`` rows a task reach the shuffle, and as many the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for buckets in batch.column(0):
                total += np.bincount(np.frombuffer(buckets.as_buffer(), np.uint16), minlength=BUCKETS)
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["bucket", "n"])

    rows = hashed.select("_buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows.collect():
        counts[bucket] = n
    return counts


def bucket_gains(everything: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target texts, rounded down; one feature is added to every bucket."""
    s_all, t_all = int(everything.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    ratio = lambda s, t: float((t + 1) * s_all) / float((s + 1) * t_all)
    return np.array([math.floor(1000 * math.log(ratio(int(s), int(t)))) for s, t in zip(everything, target)], np.int64)


def draw_like(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words, likelier the more they resemble ``target``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case.  Returns one row per input row: ``id_col``, ``n_features``,
    ``weight``, ``score`` and ``rank`` (1, 2, 3, ... by falling score, then
    rising id; null if not drawn), all ``long``.

    Null and empty texts have no features and weight 0.  Noise depends on the
    id and ``seed`` alone, so rows that repeat an id and its text score alike
    and are ranked one after another; null ids share one noise value.  Without
    documents the result is empty; without target texts every gain compares
    with an even spread over the buckets.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "word-features")
    hash_documents(docs, id_col, text_col).write.parquet(folder)  # scanning the texts again would cost more
    hashed = spark.read.parquet(folder)
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(hash_documents(target, target_text_col, target_text_col)))
    sent = spark.sparkContext.broadcast(gains)  # BUCKETS numbers

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.frombuffer(b.as_buffer(), np.uint16) for b in batch.column(2)]
            n = np.fromiter(map(len, rows), np.int64, len(rows))
            weight = np.fromiter((sent.value[r].sum() for r in rows), np.int64, len(rows)) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(weight)], names)

    names = ["_key", "_words", "n_features", "weight"]
    kind = hashed.schema["_key"].dataType.simpleString()
    weighed = hashed.mapInArrow(run, f"_key {kind}, _words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("_key").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000.0 * F.log(-F.log(chance))).cast("long")
    scored = materialize(weighed.withColumn("score", F.col("weight") + noise))

    long_enough = F.col("_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    pinned: list[DataFrame] = []
    order = [F.col("score").desc(), F.col("_key").asc()]
    ranked = number_within(scored.where(long_enough), [], order, "rank", pinned=pinned)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")).cast("long"))
    rest = scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))
    result = materialize(ranked.unionByName(rest).select(F.col("_key").alias(id_col), "n_features", "weight", "score", "rank"))
    for frame in pinned:
        frame.unpersist()
    return result
