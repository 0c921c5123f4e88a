"""Main text of web pages, as a trained block labeller sees it."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.llm.block_labeller import Labeller, inputs, train
from seatplan.llm.page_blocks import page_blocks

#: Pages whose words fill the labeller's practice pages, and characters of text after which no more blocks of one are drawn.
PRACTICE_PAGES, PRACTICE_CHARS = 200, 20_000
#: Pages that a task labels at a time.
ROWS = 500
#: Blank line between two blocks.
BETWEEN = "\n\n"


def practice_texts(page: str) -> list[str]:
    """Texts of blocks drawn from all parts of a page."""
    texts = [b.text[:PRACTICE_CHARS] for b in page_blocks(page)]
    drawn, size = [], 0
    for text in random.Random(0).sample(texts, len(texts)):
        if size >= PRACTICE_CHARS:
            break
        drawn.append(text)
        size += len(text)
    return drawn


def fit(pages: DataFrame, html_col: str = "html") -> Labeller:
    """Train a labeller on practice pages with words from a fixed number of pages."""

    @F.pandas_udf("array<string>")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([practice_texts(p) for p in batch], dtype="object")

    html = F.col(html_col).cast("string")
    known = pages.where(html.isNotNull()).select(F.xxhash64(html).alias("order"), html.alias("html"))
    first = known.select("order").orderBy("order").limit(PRACTICE_PAGES).collect()
    if not first:
        return train([])
    some = known.where(F.col("order") <= max(r["order"] for r in first)).select("order", texts("html").alias("texts"))
    return train([t for r in some.orderBy("order", "texts").limit(PRACTICE_PAGES).collect() for t in r["texts"]])


def main_text(pages: list[str | None], labeller: Labeller) -> list[str]:
    """The main text of each page: its blocks in order with a blank line between them; empty if it has none."""
    blocks = [page_blocks(p) for p in pages]
    chances = labeller.main_text([inputs(b) for b in blocks])
    return [BETWEEN.join(b.text for b, c in zip(page, chance) if c > 0.5) for page, chance in zip(blocks, chances)]


def extract(pages: DataFrame, labeller: Labeller, html_col: str = "html") -> DataFrame:
    """All rows and columns of ``pages``, with ``main_text string`` (a column of this name is replaced).

    Null and empty pages have an empty text.
    """
    sent = pages.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found: list[str] = []
            for at in range(0, len(batch), ROWS):
                found += main_text(batch.iloc[at : at + ROWS].tolist(), sent.value)
            yield pd.Series(found, dtype="object")

    return pages.withColumn("main_text", text(F.col(html_col).cast("string")))
