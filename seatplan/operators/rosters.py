"""Roster cleaning: one row per person, next year's grade, offered grades only.

A person is the exact ``cpf`` text (all NULL ``cpf`` rows are one person).
Deduplication keeps the person's lowest ``id`` and happens *before* the
offered-grade filter, so a person whose kept row projects to a grade that is
not offered drops out even if another of their rows would have qualified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import next_grade_applicant, next_grade_enrolled, with_signup_time
from ..sources.parameters import RunSettings
from ..sources.tables import CONTACT_COLUMNS
from .ordering import dense_rank_time_desc

ENROLLED_COLUMNS = ["cod", "id", "nome", "cpf", "cluster", "escola_id", "serie_id", *CONTACT_COLUMNS]
APPLICANT_COLUMNS = [
    "cod", "id", "nome", "cpf", "escola_id", "serie_id", "data_inscricao", "status_id",
    "peso_inscricao", *CONTACT_COLUMNS,
]


def lowest_id_per_person(df: DataFrame, person_col: str = "cpf", id_col: str = "id") -> DataFrame:
    """Keep, per ``person_col`` (NULL is one person), the whole row with the lowest ``id_col``.

    One aggregation: ``min(struct(id, ...))`` per person.  The partial
    (map-side) aggregate reduces a hot person - e.g. thousands of NULL ``cpf``
    rows - to one row per map task before the shuffle.  Identical repeated
    rows collapse to one.
    """
    others = [c for c in df.columns if c not in (person_col, id_col)]
    packed = F.min(F.struct(F.col(id_col), *[F.col(c) for c in others])).alias("_row")
    return df.groupBy(person_col).agg(packed).select(
        person_col, *[F.col(f"_row.{c}").alias(c) for c in [id_col, *others]]
    ).select(*df.columns)


def active_grades(serie: DataFrame) -> DataFrame:
    """Grades offered next year (``ativa = 1``); a small dimension, broadcast by size."""
    return serie.where(F.col("ativa") == 1).select("serie_id").distinct()


def _offered(df: DataFrame, serie: DataFrame) -> DataFrame:
    # The grade list is a fixed-size dimension (one row per school grade).
    return df.join(F.broadcast(active_grades(serie)), "serie_id", "left_semi")


def continuing_people(aluno: DataFrame) -> DataFrame:
    """Continuing students (``continua = 1``), one row per person, lowest id kept."""
    return lowest_id_per_person(aluno.where(F.col("continua") == 1))


def enrolled_projection(aluno_kept: DataFrame, turma: DataFrame, settings: RunSettings) -> DataFrame:
    """Attach school and projected grade of the kept enrolled rows (no grade filter)."""
    classes = turma.select("turma_id", "escola_id", F.col("serie_id").alias("serie_atual"))
    return aluno_kept.join(classes, "turma_id", "left").withColumn(
        "serie_id",
        next_grade_enrolled(F.col("serie_atual"), F.col("reprova"), settings.otimiza_dentro_do_ano),
    )


def enrolled_roster(aluno: DataFrame, turma: DataFrame, serie: DataFrame, settings: RunSettings) -> DataFrame:
    """Next year's enrolled roster: continuing, one row per person, projected grade, offered only."""
    projected = enrolled_projection(continuing_people(aluno), turma, settings)
    return _offered(projected, serie).select(
        F.concat(F.lit("matriculado_"), F.col("id").cast("string")).alias("cod"),
        "id",
        "nome",
        "cpf",
        F.col("turma_id").alias("cluster"),
        "escola_id",
        "serie_id",
        *CONTACT_COLUMNS,
    )


def applicant_projection(formulario: DataFrame, settings: RunSettings) -> DataFrame:
    """Kept forms (lowest id per person) with their projected grade (no grade filter)."""
    kept = lowest_id_per_person(formulario)
    return kept.withColumn("serie_bruta", F.col("serie_id")).withColumn(
        "serie_id",
        next_grade_applicant(
            F.col("serie_id"), F.col("ano_referencia"), settings.ano_planejamento, settings.otimiza_dentro_do_ano
        ),
    )


def applicant_base(formulario: DataFrame, serie: DataFrame, settings: RunSettings) -> DataFrame:
    """The applicants as planning needs them: ``id``, cell and parsed sign-up time, one row per person, offered grades.

    Names and contacts are most of a form's bytes and would pass through the
    sort by person; :func:`with_form_details` looks them up where they are shown.
    """
    needed = formulario.select("id", "cpf", "escola_id", "serie_id", "ano_referencia", "data_inscricao")
    timed = with_signup_time(needed).drop("data_inscricao").withColumnRenamed("data_inscricao_ts", "data_inscricao")
    return _offered(applicant_projection(timed, settings), serie).select("id", "escola_id", "serie_id", "data_inscricao")


def with_form_details(applicants: DataFrame, formulario: DataFrame) -> DataFrame:
    """Add name, number and contacts from the applicants' forms, by ``id``; repeated rows of a form are copies."""
    details = formulario.select("id", "nome", "cpf", *CONTACT_COLUMNS)
    return applicants.join(details, "id").dropDuplicates(["id"]).withColumn("status_id", F.lit(None).cast("int"))


def applicant_code() -> Column:
    """``cod`` of an applicant, unique among applicants and enrolled students."""
    return F.concat(F.lit("formulario_"), F.col("id").cast("string"))


def signup_weight(total: int) -> Column:
    """``peso_inscricao``: ``rank_inscricao`` by the roster's row count, so the earliest sign-up weighs most; an unparseable time weighs 0."""
    return F.coalesce(F.col("rank_inscricao").cast("double") / F.lit(float(max(total, 1))), F.lit(0.0))


def add_signup_priority(applicants: DataFrame, total: int) -> DataFrame:
    """Add ``rank_inscricao`` (dense rank of sign-up time, latest = 1) and ``peso_inscricao`` for a roster of ``total`` rows."""
    ranked = dense_rank_time_desc(applicants, "data_inscricao", "rank_inscricao")
    return ranked.withColumn("peso_inscricao", signup_weight(total))
