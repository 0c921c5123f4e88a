"""Demand per school and grade, and next year's candidate classes.

A *cell* is one (``escola_id``, ``serie_id``) pair.  Demand is counted with
plain aggregations (partial aggregation on the map side, so a school with a
large share of the forms costs one row per map task).  Each cell yields a
bounded number of candidate rooms; rooms are numbered 1..n with a skew-safe
global numbering ordered by school, grade, existing class and room, which
keeps every cell's classes on one contiguous id range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import class_name
from ..sources.parameters import RunSettings
from .ordering import number_within, spread

CELL = ["escola_id", "serie_id"]
CANDIDATE_COLUMNS = [
    "turma_id", "nome", "escola_id", "serie_id", "aprova",
    "qtd_max_alunos", "qtd_professores_acd", "qtd_professores_pedagogico",
]
PEOPLE_IN_BUNDLE = 500


def cell_demand(enrolled: DataFrame, applicants: DataFrame, settings: RunSettings) -> DataFrame:
    """People needing a seat per cell: ``matriculados``, ``formulario`` and ``demanda``.

    Applicants count only when new classes may open for them
    (``possibilita_abertura_novas_turmas = 1``) and their grade is at most 100.
    Rows without a school belong to no cell.
    """
    e = enrolled.where(F.col("escola_id").isNotNull()).select(*CELL, F.lit(1).alias("m"), F.lit(0).alias("f"))
    a = (
        applicants.where(
            F.col("escola_id").isNotNull()
            & F.lit(settings.possibilita_abertura_novas_turmas == 1)
            & (F.col("serie_id") <= 100)
        )
        .select(*CELL, F.lit(0).alias("m"), F.lit(1).alias("f"))
    )
    counts = e.unionByName(a).groupBy(*CELL).agg(
        F.sum("m").cast("bigint").alias("matriculados"), F.sum("f").cast("bigint").alias("formulario")
    )
    return counts.withColumn("demanda", F.col("matriculados") + F.col("formulario")).where(F.col("demanda") > 0)


def existing_class_capacity(turma: DataFrame, settings: RunSettings) -> DataFrame:
    """This year's classes and seats per cell."""
    return (
        turma.where(F.col("escola_id").isNotNull() & F.col("serie_id").isNotNull())
        .groupBy(*CELL)
        .agg(F.count(F.lit(1)).alias("quantidade"))
        .withColumn("capacidade", F.col("quantidade") * F.lit(settings.qtd_max_alunos))
    )


def cell_room_plan(demand: DataFrame, turma: DataFrame, settings: RunSettings) -> DataFrame:
    """Candidate rooms each existing class yields per cell with demand.

    A cell without an existing class gets two rooms, whatever its demand;
    otherwise every existing class of the cell gives ``demanda div M + 1``.
    """
    existing = turma.where(F.col("escola_id").isNotNull() & F.col("serie_id").isNotNull()).select(
        *CELL, F.col("turma_id").alias("turma_atual")
    )
    joined = demand.select(*CELL, "demanda").join(existing, CELL, "left")
    m = settings.qtd_max_alunos
    salas = F.when(F.col("turma_atual").isNull(), F.lit(2).cast("bigint")).otherwise(
        F.expr(f"demanda div {m}") + F.lit(1) if m != 0 else F.raise_error(F.lit("qtd_max_alunos is 0"))
    )
    return joined.select(*CELL, "turma_atual", "demanda", salas.cast("bigint").alias("salas"))


def candidate_classes(
    room_plan: DataFrame,
    escola: DataFrame,
    serie: DataFrame,
    regiao: DataFrame,
    settings: RunSettings,
    pinned: list[DataFrame] | None = None,
) -> DataFrame:
    """One row per candidate room with a name, the per-class constants and ids 1..n."""
    rooms = room_plan.select(*CELL, "turma_atual", F.explode(F.sequence(F.lit(1).cast("bigint"), "salas")).alias("sala"))
    numbered = number_within(
        rooms,
        [],
        [F.col("escola_id").asc(), F.col("serie_id").asc(), F.col("turma_atual").asc_nulls_first(), F.col("sala").asc()],
        "turma_id",
        pinned=pinned,
    )
    grade = F.broadcast(serie.select("serie_id", F.col("nome").alias("serie_nome")))
    region = F.broadcast(regiao.select("regiao_id", F.col("nome").alias("regiao_nome")))
    named = (
        numbered.join(escola.select("escola_id", "regiao_id"), "escola_id", "left")
        .join(grade, "serie_id", "left")
        .join(region, "regiao_id", "left")
    )
    return named.select(
        "turma_id",
        class_name(F.col("regiao_nome"), F.col("serie_nome"), F.col("sala")).alias("nome"),
        *CELL,
        F.lit(None).cast("int").alias("aprova"),
        F.lit(settings.qtd_max_alunos).cast("bigint").alias("qtd_max_alunos"),
        F.lit(settings.qtd_professores_acd).cast("bigint").alias("qtd_professores_acd"),
        F.lit(settings.qtd_professores_pedagogico).cast("bigint").alias("qtd_professores_pedagogico"),
    )


def cell_classes(candidates: DataFrame) -> DataFrame:
    """Per cell: number of candidate classes ``K`` and the first class id of its contiguous range."""
    return candidates.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("candidatas"), F.min("turma_id").alias("primeira_turma")
    )


def grade_weights(candidates: DataFrame) -> DataFrame:
    """Objective weight per grade: ``(S - serie_id) / (5 S)``, ``S`` = 1 + largest candidate grade."""
    # One row per distinct grade: the grade list is a fixed, small dimension,
    # so the whole-table window below spans a handful of rows.
    grades = candidates.select("serie_id").distinct()
    top = F.max("serie_id").over(Window.partitionBy()) + F.lit(1)
    return grades.withColumn("max_serie", top).select(
        "serie_id",
        F.col("max_serie").cast("bigint").alias("max_serie"),
        ((F.col("max_serie") - F.col("serie_id")) / (F.lit(5.0) * F.col("max_serie"))).alias("peso_serie"),
    )


def person_class_options(enrolled: DataFrame, applicants: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every person paired with each candidate class of their cell (people without a school get none).

    A large cell has far more pairs than people and classes together, so a
    class meets people in bundles that become rows only at the end.  The bundles
    of one cell are dealt over all tasks, and every class repeats a bundle in
    the same order, which files compress to a small part of the size.
    """
    people = enrolled.select("cod", *CELL).unionByName(applicants.select("cod", *CELL))
    people = people.where(F.col("escola_id").isNotNull())
    sizes = people.groupBy(*CELL).agg((-F.count(F.lit(1))).alias("_order"), F.expr(f"count(1) div {PEOPLE_IN_BUNDLE} + 1").alias("_bundles"))
    # The join sorts by its keys, so the largest cells come first: a file stores
    # repeated texts once only until it has met too many different ones.
    keys = ["_order", *CELL, "_bundle"]
    own = F.pmod(F.xxhash64("cod"), F.col("_bundles")).alias("_bundle")
    bundles = people.join(sizes, CELL).groupBy("_order", *CELL, own).agg(F.collect_list("cod").alias("_cods"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_bundles") - 1)).alias("_bundle")
    met = candidates.join(sizes, CELL).select("_order", *CELL, every, "turma_id", "nome")
    return spread(met, keys).join(bundles.hint("merge"), keys).select(F.explode("_cods").alias("cod"), *CELL, "turma_id", "nome")
