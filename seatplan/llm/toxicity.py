"""Toxicity scores from a factorization machine over hashed terms.

Besides one weight per term, the machine learns a short vector per term; the
product of two terms' vectors is the weight of the pair.  It so learns that an
insult next to the mention of a group is worse than either alone, which a sum
of weights can't express.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows used for training, at most: those whose ids have the smallest hashes.
MAX_TRAINING_ROWS = 20_000
HASH_BITS = 22
#: Terms that tell the classes apart best; the others carry no weight.
MAX_TERMS = 4_096
FACTORS = 8
#: Bytes of a word that stand for its family.
STEM = 4
#: From this score on, a text counts as toxic.
THRESHOLD = 0.3
#: Texts whose terms a task holds at a time.
TEXTS_AT_ONCE = 200

_BLANK = bytes(c if chr(c).isalnum() or c > 127 or c == 39 else 32 for c in range(256))


class _Hashes(dict):
    """Hash of each word, remembered for words seen before."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 50_000:
            self.clear()
        value = self[word] = zlib.crc32(word) >> (32 - HASH_BITS)
        return value


def hashed_terms(text: str | None, hashes: _Hashes) -> set[int]:
    """Hashes of the distinct words of a text and of their first letters, without letter case.

    A word's first letters stand for its other endings and compounds.
    """
    words = set((text or "").lower().encode().translate(_BLANK).split())
    stems = {w[:STEM] + b"*" for w in words if len(w) > STEM}
    return set(map(hashes.__getitem__, words | stems))


@dataclass
class FactorizationMachine:
    """Score of a set of terms: bias + sum of weights + sum over pairs of the product of their vectors."""

    terms: dict[int, int]
    bias: float
    weight: np.ndarray
    vector: np.ndarray

    def places(self, document: set[int]) -> list[int]:
        """Where the terms of a document that the machine knows stand in its tables."""
        return [self.terms[t] for t in document & self.terms.keys()]

    def scores(self, places: list[list[int]]) -> np.ndarray:
        """Chance that each document, given by the places of its terms, belongs to the toxic class."""
        rows = np.repeat(np.arange(len(places)), [len(p) for p in places])
        flat = np.array([p for row in places for p in row], np.int64)
        return 1 / (1 + np.exp(-np.clip(_raw(self.bias, self.weight, self.vector, rows, flat, len(places))[0], -30, 30)))


def _raw(bias, weight, vector, rows, flat, n):
    v = vector[flat]
    total = np.stack([np.bincount(rows, v[:, f], n) for f in range(v.shape[1])], 1)
    square = np.bincount(rows, (v * v).sum(1), n)
    return bias + np.bincount(rows, weight[flat], n) + 0.5 * ((total * total).sum(1) - square), total, v


def choose_terms(terms: np.ndarray, lengths: np.ndarray, toxic: np.ndarray) -> dict[int, int]:
    """The terms whose share of documents differs most between the classes, by z-score; rare ones are left out."""
    in_toxic = np.repeat(toxic.astype(bool), lengths)
    a, b = (np.bincount(terms[part], minlength=1 << HASH_BITS) for part in (in_toxic, ~in_toxic))
    found = np.flatnonzero(a + b >= 4)
    a, b = a[found], b[found]
    n1, n0 = toxic.sum(), len(toxic) - toxic.sum()
    share = (a + b) / (n0 + n1)
    z = np.abs(a / n1 - b / n0) / np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n1 + 1 / n0))
    z[z < 3] = 0
    best = np.argsort(-z, kind="stable")[:MAX_TERMS]
    return {int(found[i]): k for k, i in enumerate(best[z[best] > 0])}


def train(flat_terms: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, epochs: int = 30, seed: int = 1) -> FactorizationMachine:
    """Fit by adaptive gradient steps on the logistic loss.  With one class only, every text gets its share.

    ``flat_terms`` has the terms of all documents one after another, ``lengths`` their number per document.
    """
    n1 = int(toxic.sum())
    rate = (n1 + 0.5) / (len(toxic) + 1) if n1 else 0.0
    start = float(np.log(rate / (1 - rate))) if n1 else -30.0
    terms = choose_terms(flat_terms, lengths, toxic) if 0 < n1 < len(toxic) else {}
    rng = np.random.default_rng(seed)
    weight, vector = np.zeros(len(terms)), rng.normal(0, 0.05, (len(terms), FACTORS))
    if not terms:
        return FactorizationMachine(terms, start, weight, vector)
    place = np.full(1 << HASH_BITS, -1, np.int32)
    place[list(terms)] = list(terms.values())
    place = place[flat_terms]
    kept = np.concatenate([[0], np.cumsum(place >= 0, dtype=np.int32)])[np.cumsum(lengths)]
    places = np.split(place[place >= 0].astype(np.int64), kept[:-1])
    bias, gw, gv, gb = start, np.full(len(terms), 1e-2), np.full(vector.shape, 1e-2), 1e-2
    for _ in range(epochs):
        order = rng.permutation(len(places))
        for part in np.array_split(order, max(1, len(order) // 256)):
            chosen = [places[i] for i in part]
            rows, flat = np.repeat(np.arange(len(part)), [len(p) for p in chosen]), np.concatenate(chosen)
            raw, total, v = _raw(bias, weight, vector, rows, flat, len(part))
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - toxic[part]) / len(part)
            step = error[rows]
            dw = np.bincount(flat, step, len(terms)) + 1e-5 * weight
            pair = step[:, None] * (total[rows] - v)
            dv = np.stack([np.bincount(flat, pair[:, f], len(terms)) for f in range(FACTORS)], 1) + 1e-4 * vector
            gw += dw * dw
            gv += dv * dv
            gb += error.sum() ** 2
            weight -= 0.3 * dw / np.sqrt(gw)
            vector -= 0.03 * dv / np.sqrt(gv)
            bias -= 0.1 * error.sum() / np.sqrt(gb)
    return FactorizationMachine(terms, float(bias), weight, vector)


def held_out(doc_id) -> F.Column:
    """Rows kept out of training, a quarter of all ids."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> FactorizationMachine:
    """Train on labelled documents: columns ``id_col`` and ``toxic`` (0 or 1) of ``labels``.

    Uses at most ``MAX_TRAINING_ROWS`` of them and none that is held out.
    Labels that are null or belong to no document are passed over.
    """
    known = labels.select(F.col(id_col).alias("_id"), F.col("toxic").cast("int").alias("_toxic")).dropna()
    sample = known.where(~held_out(F.col("_id"))).orderBy(F.xxhash64("_id"), "_id", "_toxic").limit(MAX_TRAINING_ROWS)

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = _Hashes()
        for b in batches:
            for start in range(0, len(b), TEXTS_AT_ONCE):
                part = b.iloc[start : start + TEXTS_AT_ONCE]
                found = [np.fromiter(hashed_terms(t, hashes), np.int32) for t in part["_text"]]
                yield pd.DataFrame({"toxic": part["_toxic"].to_numpy(), "terms": [np.sort(f) for f in found]})

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    # the sample has a fixed size at most, so it can go to every task
    rows = texts.join(F.broadcast(sample), "_id").select("_toxic", "_text").mapInPandas(terms, "toxic int, terms array<int>")
    found = rows.toArrow()  # one flat array; an object for each row would take several times its memory
    lists = found.column("terms").combine_chunks()
    return train(lists.flatten().to_numpy(), lists.value_lengths().to_numpy(), found.column("toxic").to_numpy().astype(np.float64))


def score(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with ``toxicity double`` from 0 to 1 (a column of this name is replaced).

    Null and empty texts have no terms and get the model's base score.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = _Hashes()
        for batch in texts:
            found = np.empty(len(batch))
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                found[start : start + len(part)] = sent.value.scores([sent.value.places(hashed_terms(t, hashes)) for t in part])
            yield pd.Series(found)

    return docs.withColumn("toxicity", toxicity(F.col(text_col).cast("string")))
