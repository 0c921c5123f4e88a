"""Token counts without encoding most of the text.

Nearly all pre-tokens of a text are themselves vocabulary entries.  Which
entries encode, alone, as one token is proven once per vocabulary
(:attr:`Vocabulary.whole_tokens`); such a pre-token counts as one without any
merging.  Only the other pre-tokens go through the library, each distinct one
once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.vocabulary import PRE_TOKEN, Vocabulary, load

#: Merged pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 200_000
#: Longer pre-tokens are merged each time, so that what is remembered stays small.
LONGEST_REMEMBERED = 64


class TokenCounter:
    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary = vocabulary
        self.split = regex.compile(PRE_TOKEN).findall
        self.one = dict.fromkeys(vocabulary.whole_tokens, 1)
        self.known = dict(self.one)

    def merged(self, words: list[str]) -> dict[str, int]:
        found = self.vocabulary.library.encode_batch(words, add_special_tokens=False)
        return {w: len(e) for w, e in zip(words, found)}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(s in text for s in self.vocabulary.specials):  # these are cut out before pre-tokens are
            return len(self.vocabulary.library.encode(text, add_special_tokens=False))
        words = self.split(text)
        counts = list(map(self.known.get, words))
        if None not in counts:
            return sum(counts)
        rest = [w for w, n in zip(words, counts) if n is None]
        new = self.merged(list(dict.fromkeys(rest)))
        if len(self.known) + len(new) > len(self.one) + REMEMBERED:
            self.known = dict(self.one)
        self.known.update((w, n) for w, n in new.items() if len(w) <= LONGEST_REMEMBERED)
        return sum(filter(None, counts)) + sum(map(new.__getitem__, rest))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every whole text.

    Returns ``id_col``, ``n_bytes long`` (UTF-8) and ``n_tokens long``, one row
    per input row.  Null and empty texts have none; null and repeated keys are
    kept as they are.  Special strings inside a text count as one token each,
    as in the ``tokenizers`` library.  Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(load(tokenizer_path))
        for batch in batches:
            counts = pa.array([counter.count(x.as_py()) for x in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], ["_key", "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    source = docs.select(
        F.col(id_col).alias("_key"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("_text")
    )
    schema = f"_key {source.schema['_key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    return source.mapInArrow(run, schema).withColumnRenamed("_key", id_col)
