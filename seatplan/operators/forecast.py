"""Forecasting who continues next year from this year's stay-on flags.

Each student's chance to continue is estimated from the students like them
that already answered: same school, current grade and repeat status, shrunk
towards the same grade and repeat status in the school's region, then in the
whole charity, then the overall rate (empirical Bayes with ``strength``
pseudo-observations per level).  Every level is one aggregation over the
roster, so hot schools cost one row per map task.

The forecast per school and next year's grade adds the students who said they
continue to the estimated chances of those who did not answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _answered(aluno: DataFrame, turma: DataFrame, escola: DataFrame) -> DataFrame:
    classes = turma.select("turma_id", "escola_id", F.col("serie_id").alias("serie_atual"))
    return (
        aluno.join(classes, "turma_id", "left")
        .join(escola.select("escola_id", "regiao_id"), "escola_id", "left")
        .select(
            "id",
            "escola_id",
            "regiao_id",
            "serie_atual",
            F.coalesce(F.col("reprova"), F.lit(-1)).alias("reprova_k"),
            F.when(F.col("continua").isNotNull(), (F.col("continua") == 1).cast("double")).alias("y"),
        )
    )


def continuation_chances(aluno: DataFrame, turma: DataFrame, escola: DataFrame, strength: float = 10.0,
                         train: DataFrame | None = None) -> DataFrame:
    """Every aluno row with ``chance``: the estimated probability that it continues.

    ``train`` (default: the same rows) gives the answered rows to learn from,
    so a held-out part can be scored.
    """
    rows = _answered(aluno, turma, escola)
    learn = _answered(train, turma, escola) if train is not None else rows
    known = learn.where(F.col("y").isNotNull())
    overall = known.agg(F.avg("y").alias("p0")).first()["p0"]
    p0 = 0.5 if overall is None else float(overall)
    a = float(strength)

    grade = (
        known.groupBy("serie_atual", "reprova_k")
        .agg(F.sum("y").alias("k"), F.count(F.lit(1)).alias("n"))
        .select("serie_atual", "reprova_k", ((F.col("k") + F.lit(a * p0)) / (F.col("n") + F.lit(a))).alias("p_grade"))
    )
    region_stats = known.groupBy("regiao_id", "serie_atual", "reprova_k").agg(
        F.sum("y").alias("k"), F.count(F.lit(1)).alias("n")
    )
    region = region_stats.join(grade, ["serie_atual", "reprova_k"], "left").select(
        "regiao_id", "serie_atual", "reprova_k",
        ((F.col("k") + F.lit(a) * F.coalesce(F.col("p_grade"), F.lit(p0))) / (F.col("n") + F.lit(a))).alias("p_region"),
    )
    school_stats = known.groupBy("escola_id", "regiao_id", "serie_atual", "reprova_k").agg(
        F.sum("y").alias("k"), F.count(F.lit(1)).alias("n")
    )
    school_prior = F.coalesce(F.col("p_region"), F.col("p_grade"), F.lit(p0))
    school = (
        school_stats.join(region, ["regiao_id", "serie_atual", "reprova_k"], "left")
        .join(grade, ["serie_atual", "reprova_k"], "left")
        .select(
            "escola_id", "serie_atual", "reprova_k",
            ((F.col("k") + F.lit(a) * school_prior) / (F.col("n") + F.lit(a))).alias("p_school"),
        )
    )
    joined = (
        rows.join(school, ["escola_id", "serie_atual", "reprova_k"], "left")
        .join(region, ["regiao_id", "serie_atual", "reprova_k"], "left")
        .join(grade, ["serie_atual", "reprova_k"], "left")
    )
    return joined.select(
        "id", "escola_id", "serie_atual", "y",
        # up one grade unless known to repeat the year
        (F.col("serie_atual") + F.when(F.col("reprova_k") == 1, 0).otherwise(1)).alias("serie_id"),
        F.coalesce(F.col("p_school"), F.col("p_region"), F.col("p_grade"), F.lit(p0)).alias("chance"),
    )


STRENGTHS = (2.0, 10.0, 50.0, 250.0, 1e6)


def log_loss(chances: DataFrame) -> float:
    """Mean log loss of ``chance`` against the answered flag ``y``."""
    p = F.least(F.greatest(F.col("chance"), F.lit(1e-6)), F.lit(1 - 1e-6))
    loss = -(F.col("y") * F.log(p) + (F.lit(1.0) - F.col("y")) * F.log(F.lit(1.0) - p))
    value = chances.where(F.col("y").isNotNull()).agg(F.avg(loss)).first()[0]
    return float("inf") if value is None else float(value)


def choose_strength(aluno: DataFrame, turma: DataFrame, escola: DataFrame, strengths=STRENGTHS) -> float:
    """Pick the shrinkage strength with the lowest log loss on a held-out fifth of the answered rows."""
    held = (F.xxhash64("id") % 5) == 0
    train, valid = aluno.where(~held), aluno.where(held)
    scores = {a: log_loss(continuation_chances(valid, turma, escola, a, train=train)) for a in strengths}
    return min(scores, key=lambda a: (scores[a], -a))


def continuation_forecast(aluno: DataFrame, turma: DataFrame, escola: DataFrame, strength: float | None = None) -> DataFrame:
    """Per school and grade of next year: students headed there, answers, estimated rate and expected continuing students.

    ``strength`` defaults to the one chosen on held-out rows (:func:`choose_strength`).
    """
    if strength is None:
        strength = choose_strength(aluno, turma, escola)
    chances = continuation_chances(aluno, turma, escola, strength)
    return chances.groupBy("escola_id", "serie_id").agg(
        F.count(F.lit(1)).alias("alunos"),
        F.count("y").alias("com_resposta"),
        F.sum(F.coalesce(F.col("y"), F.lit(0.0))).cast("bigint").alias("continuam"),
        F.avg("chance").alias("taxa_estimada"),
        (F.sum(F.coalesce(F.col("y"), F.lit(0.0))) + F.sum(F.when(F.col("y").isNull(), F.col("chance")).otherwise(0.0))).alias(
            "previsao"
        ),
        F.sum("chance").alias("previsao_sem_respostas"),
    )
