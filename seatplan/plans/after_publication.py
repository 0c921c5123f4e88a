"""Jobs on published plans, each a function of ``(spark, data_dir)``.

Besides the inputs of a planning run, ``data_dir`` holds what earlier runs
published (``execucao``, ``pub_turmas``, ``pub_alunos``, ``pub_formulario``) and
what happened since (``desistencia``, ``historico_aluno``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import keeping, published
from ..operators.ordering import scratch_folder, store
from ..sources.tables import read_table
from .context import planning_run
from .publish import publish, read_published

CALL_COLUMNS = ["nome", "email_aluno", "telefone_aluno", "nome_responsavel", "telefone_responsavel"]


def _seats(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.all_seats(read_table(spark, data_dir, "pub_alunos"), read_table(spark, data_dir, "pub_formulario"))


def _newest(spark: SparkSession, data_dir: str) -> tuple[tuple | None, DataFrame]:
    """The newest complete run (None if there is none) and its seats."""
    run = next(iter(published.newest_runs(read_table(spark, data_dir, "execucao"))), None)
    return run, published.seats_of(_seats(spark, data_dir), run)


def class_size_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unevenly the newest plan fills the open classes of each school and grade, and how many moves would even them out."""
    return published.size_balance(_newest(spark, data_dir)[1], read_table(spark, data_dir, "pub_turmas"))


def plan_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose class changed between the two newest plans, with their contacts; nobody without two plans."""
    runs = published.newest_runs(read_table(spark, data_dir, "execucao"), 2)
    after, before = (runs[0], runs[1]) if len(runs) == 2 else (None, None)
    seats = _seats(spark, data_dir)
    people = published.contacts_of(read_table(spark, data_dir, "aluno"), read_table(spark, data_dir, "formulario_inscricao"), CALL_COLUMNS)
    turmas = read_table(spark, data_dir, "pub_turmas")
    return published.compare_plans(published.seats_of(seats, before), published.seats_of(seats, after), people, turmas)


def waitlist_offer_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applicants to offer the seats of students who left since the newest plan, in waiting-list order."""
    run, seats = _newest(spark, data_dir)
    plan = planning_run(spark, data_dir)
    left = published.leavers(read_table(spark, data_dir, "desistencia"), run[1] if run else None)
    pinned: list[DataFrame] = []
    offers = published.offer_freed_seats(seats, left, read_table(spark, data_dir, "pub_turmas"), plan.applicants, plan.settings, pinned)
    result = store(offers.select("escola_id", "serie_id", "ordem", "id", "peso_inscricao", *CALL_COLUMNS))
    for frame in pinned:
        frame.unpersist()
    return result


def published_plan_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, cost and rule breaches of every published plan, hand edits included."""
    plan = planning_run(spark, data_dir)
    runs = read_table(spark, data_dir, "execucao").where(F.col("completa") == 1).select("execucao_id")
    turmas = read_table(spark, data_dir, "pub_turmas")
    return published.review_plans(runs, _seats(spark, data_dir), turmas, plan.enrolled, plan.signups, plan.applicants_total, plan.settings)


def year_rollover(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write next year's ``aluno``, ``turma`` and ``formulario_inscricao`` from the newest plan; returns the students.

    The three tables are published together under ``out_dir`` (default: a new
    folder under the checkpoint folder), so a reader never sees a mixed set.
    """
    inputs = [read_table(spark, data_dir, name) for name in ("pub_turmas", "desistencia", "aluno", "formulario_inscricao")]
    target = out_dir or scratch_folder(spark, "next-year")
    publish(spark, target, published.next_year_tables(store(_newest(spark, data_dir)[1]), *inputs))
    return read_published(spark, target, "aluno")


def retention_by_entry_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many students of each school and entry year were still enrolled after one, two and more years."""
    return published.retention(read_table(spark, data_dir, "historico_aluno"))


def seat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who held a seat in which class from when to when, over all published plans and withdrawals."""
    runs = read_table(spark, data_dir, "execucao").where(F.col("completa") == 1)
    history = published.seat_history(runs, _seats(spark, data_dir), read_table(spark, data_dir, "desistencia"))
    return history.select("origem", "id", "turma_id", "desde", "ate")


REPLAN_ROW = "status string, objective double, mantidos bigint, mudaram bigint, entraram bigint, sairam bigint"


def replan_keep_seats(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best plan for the published classes in which the most people keep the class they have; returns its figures.

    Writes the plan, every seated person with their class, as table ``lugares``
    under ``out_dir`` (default: a new folder under the checkpoint folder), and
    nothing when no plan is possible.  Where the budget limits the plan, people
    keep their classes within the number of admissions per school and grade
    that the budget search settled on; another split of equal value is not tried.
    """
    classes = read_table(spark, data_dir, "pub_turmas").select("turma_id", "escola_id", "serie_id")
    run = planning_run(spark, data_dir).with_classes(classes)
    if run.packing.where(~F.col("cabe")).isEmpty() and run.plan.status != "infeasible":
        before = store(_newest(spark, data_dir)[1])
        unlimited = run.plan.value_scaled == run.model.unlimited[1]["value"]
        money = run.settings.limite_custo - run.plan.total_cost if unlimited else -1
        options = store(keeping.equal_choices(run.model, run.plan.choices, money))
        m = run.settings.qtd_max_alunos
        after = keeping.seats_keeping_most(options, run.blocks, run.enrolled, run.line, run.candidates, before, m)
        target = out_dir or scratch_folder(spark, "replan")
        publish(spark, target, {"lugares": after})
        old, new = before.withColumnRenamed("turma_id", "_old"), read_published(spark, target, "lugares")
        both = new.join(old, ["origem", "id"], "full")
        same = F.col("turma_id") == F.col("_old")
        here, there = F.col("turma_id").isNotNull(), F.col("_old").isNotNull()
        counts = both.agg(*[F.count(F.when(c, 1)) for c in (same, ~same, here & ~there, there & ~here)]).first()
        row = ("optimal", run.plan.objective, *counts)
    else:
        row = ("infeasible", *[None] * 5)
    run.release()
    return spark.createDataFrame([row], REPLAN_ROW)
