"""Arrow batches in parts that fit a task's memory."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def by_size(batch: pa.RecordBatch, column: int, most: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Parts of a batch with their texts, null as empty: about ``most`` characters each, and at least one row."""
    start = size = 0
    texts: list[str] = []
    for row in batch.column(column):
        texts.append(row.as_py() or "")
        size += len(texts[-1])
        if size >= most:
            yield batch.slice(start, len(texts)), texts
            start, size, texts = start + len(texts), 0, []
    if texts:
        yield batch.slice(start, len(texts)), texts
