"""Turning per-cell choices into seats: who sits in which candidate class.

A cell's classes are the contiguous ids ``primeira_turma .. primeira_turma +
K - 1``; the plan opens slots ``1..k`` of them.  Blocks go to the slot the
packing gave them (``1..k0``); admitted applicants ``1..n`` of the waiting
list fill the free seats slot by slot.  Seats are matched to applicants with
an equi-join on (cell, position), so no task holds a whole cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .classes import CELL


def enrolled_seats(choices: DataFrame, slots: DataFrame, enrolled: DataFrame) -> DataFrame:
    """Every enrolled roster row with the class of its block."""
    first = choices.select(*CELL, "primeira_turma")
    return (
        enrolled.join(slots.select(*CELL, "cluster", "slot"), [*CELL, "cluster"], "inner")
        .join(first, CELL, "inner")
        .select(
            "cod",
            "id",
            *CELL,
            F.lit("matriculado").alias("origem"),
            (F.col("primeira_turma") + F.col("slot") - F.lit(1)).alias("turma_id"),
        )
    )


def applicant_seats(choices: DataFrame, slots: DataFrame, seatable: DataFrame, max_students: int) -> DataFrame:
    """The first ``n`` applicants of each cell, each with a class that has a free seat."""
    taken = slots.groupBy(*CELL, "slot").agg(F.sum("tamanho").alias("ocupados"))
    opened = choices.where(F.col("n") > 0).select(
        *CELL, "n", "primeira_turma", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("abertas"))).alias("slot")
    )
    # One row per opened class of a cell that admits applicants; a cell has
    # as many rows as it opens classes.
    by_slot = Window.partitionBy(*CELL).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    free = (
        opened.join(taken, [*CELL, "slot"], "left")
        .withColumn("livres", F.lit(max_students) - F.coalesce(F.col("ocupados"), F.lit(0)))
        .withColumn("antes", F.coalesce(F.sum("livres").over(by_slot), F.lit(0)))
        .where((F.col("antes") < F.col("n")) & (F.col("livres") > 0))
    )
    seats = free.select(
        *CELL,
        "primeira_turma",
        "slot",
        F.explode(
            F.sequence(F.col("antes") + F.lit(1), F.least(F.col("antes") + F.col("livres"), F.col("n")))
        ).alias("posicao"),
    )
    return seatable.join(seats, [*CELL, "posicao"], "inner").select(
        "cod",
        "id",
        *CELL,
        F.lit("formulario").alias("origem"),
        (F.col("primeira_turma") + F.col("slot") - F.lit(1)).alias("turma_id"),
    )


def seat_assignment(
    choices: DataFrame, slots: DataFrame, enrolled: DataFrame, seatable: DataFrame, max_students: int
) -> DataFrame:
    """Enrolled and admitted applicants together: ``cod, id, escola_id, serie_id, origem, turma_id``."""
    return enrolled_seats(choices, slots, enrolled).unionByName(
        applicant_seats(choices, slots, seatable, max_students)
    )
