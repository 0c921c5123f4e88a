"""Classmate blocks: students who share this year's class and next year's cell.

A block must sit in one class next year.  Blocks are found with one
aggregation; the least number of classes per cell (``k0``) comes from an
exact bin packing run per cell over the multiset of block sizes, which has at
most ``M`` distinct values, so no group grows with the number of students.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .classes import CELL
from .ordering import spread
from .packing import pack_counts


def cohort_blocks(enrolled: DataFrame, max_students: int) -> DataFrame:
    """One row per block (cell, previous class): its size and whether it exceeds a class."""
    return (
        enrolled.groupBy(*CELL, "cluster")
        .agg(F.count(F.lit(1)).alias("tamanho"))
        .withColumn("excede", F.col("tamanho") > F.lit(max_students))
    )


def classmate_pairs(enrolled: DataFrame) -> DataFrame:
    """Ordered pairs of roster rows in the same block, each row paired with itself too.

    The output has sum(block size^2) rows; blocks hold at most one previous
    class, so the pairs per block are bounded by the class size squared.
    """
    left = enrolled.select("cod", "cluster", *CELL)
    right = enrolled.select(F.col("cod").alias("cod_colega"), "cluster", *CELL)
    return left.join(right, ["cluster", *CELL], "inner").select("cod", "cod_colega", "cluster", *CELL)


_SLOT_SCHEMA = "escola_id bigint, serie_id bigint, tamanho bigint, primeira bigint, blocos bigint, slot bigint, k0 bigint"


def _pack_cells(capacity: int):
    """For each cell one row per class and block size: the blocks of that size, by number, that the class holds."""

    def pack(counts: dict[int, int]) -> list[tuple]:
        packed = pack_counts(counts, capacity)
        if packed is None:
            return [(size, 1, n, None, None) for size, n in counts.items()]
        rows, given, slot, k0 = [], dict.fromkeys(counts, 0), 0, sum(times for _, times in packed)
        for filling, times in packed:
            for _ in range(times):
                slot += 1
                for size, n in filling.items():
                    rows.append((size, given[size] + 1, n, slot, k0))
                    given[size] += n
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["escola_id", "serie_id", "tamanho", "primeira", "blocos", "slot", "k0"]
        for cells in batches:
            rows = [
                (school, grade, *row)
                for school, grade, sizes, numbers in zip(cells["escola_id"], cells["serie_id"], cells["sizes"], cells["numbers"])
                for row in pack(dict(zip(map(int, sizes), map(int, numbers))))
            ]
            yield pd.DataFrame(rows, columns=columns).astype("Int64")

    return run


def packings(blocks: DataFrame, max_students: int) -> DataFrame:
    """A least packing of each cell: which blocks of each size, by number, go to which class slot."""
    sizes = blocks.groupBy(*CELL, "tamanho").agg(F.count(F.lit(1)).alias("blocos"))
    by_size = F.sort_array(F.collect_list(F.struct("tamanho", "blocos")))
    cells = spread(sizes, CELL).groupBy(*CELL).agg(by_size.alias("_s")).select(
        *CELL, F.col("_s.tamanho").alias("sizes"), F.col("_s.blocos").alias("numbers")
    )
    return cells.mapInPandas(_pack_cells(max_students), _SLOT_SCHEMA)


def block_slots(blocks: DataFrame, max_students: int) -> DataFrame:
    """Each block's class slot (1..k0) in a least packing of its cell, plus the cell's ``k0``.

    ``slot`` and ``k0`` are NULL in a cell where some block exceeds a class.
    """
    packed = packings(blocks, max_students)
    last = F.col("primeira") + F.col("blocos") - 1
    packed = packed.select(*CELL, "tamanho", "slot", "k0", F.explode(F.sequence("primeira", last)).alias("ordem"))
    # Blocks of one size within a cell are interchangeable; number them by cluster.
    ordinal = Window.partitionBy(*CELL, "tamanho").orderBy("cluster")
    numbered = blocks.withColumn("ordem", F.row_number().over(ordinal).cast("bigint"))
    return numbered.join(packed, [*CELL, "tamanho", "ordem"], "inner").select(
        *CELL, "cluster", "tamanho", "slot", "k0"
    )


def block_packing(slots: DataFrame, cell_classes: DataFrame) -> DataFrame:
    """Per cell with blocks: blocks, students, least classes ``k0``, candidate classes and whether they suffice."""
    per_cell = slots.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("blocos"),
        F.sum("tamanho").cast("bigint").alias("alunos"),
        F.when(F.count("slot") == F.count(F.lit(1)), F.max("k0")).cast("bigint").alias("k0"),
    )
    joined = per_cell.join(cell_classes.select(*CELL, "candidatas"), CELL, "left").withColumn(
        "candidatas", F.coalesce(F.col("candidatas"), F.lit(0)).cast("bigint")
    )
    return joined.withColumn(
        "cabe", F.coalesce(F.col("k0").isNotNull() & (F.col("k0") <= F.col("candidatas")), F.lit(False))
    ).select(*CELL, "blocos", "alunos", "k0", "candidatas", "cabe")
