"""The plan's published tables and summary rows, built from a :class:`PlanningRun`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import classes, rosters
from ..operators.allocation import Allocation, choices_at_price
from ..sources.tables import CONTACT_COLUMNS
from .context import PlanningRun

PLAN_ROW_SCHEMA = (
    "status string, objective double, seated_enrolled bigint, seated_applicants bigint, "
    "open_classes bigint, total_cost bigint"
)


def plan_row(run: PlanningRun, plan: Allocation) -> DataFrame:
    """One row: status, objective and the plan's size and cost (NULLs when infeasible)."""
    row = (plan.status, plan.objective, plan.seated_enrolled, plan.seated_applicants, plan.open_classes, plan.total_cost)
    return run.spark.createDataFrame([row], PLAN_ROW_SCHEMA)


def placed_enrolled(run: PlanningRun, seats: DataFrame | None = None) -> DataFrame:
    """Result table ``sol_alunos``: every enrolled roster row with its class."""
    seats = seats if seats is not None else run.seated
    mine = seats.where(F.col("origem") == "matriculado").select("cod", "turma_id")
    return run.enrolled.join(mine, "cod", "inner").select("id", "cpf", "nome", *CONTACT_COLUMNS, "turma_id")


def admitted_applicants(run: PlanningRun, seats: DataFrame | None = None) -> DataFrame:
    """Result table ``sol_priorizacao_formulario``: admitted applicants with their class."""
    seats = seats if seats is not None else run.seated
    mine = seats.where(F.col("origem") == "formulario").select("id", "turma_id")
    return rosters.with_form_details(mine, run.inputs.formulario_inscricao).select(
        "id", "cpf", "nome", *CONTACT_COLUMNS, "turma_id", "status_id"
    )


def opened_classes(run: PlanningRun, seats: DataFrame | None = None) -> DataFrame:
    """Result table ``sol_turmas``: open classes that seat someone, with their headcount."""
    seats = seats if seats is not None else run.seated
    headcount = seats.groupBy("turma_id").agg(F.count(F.lit(1)).alias("qtd_alunos"))
    return run.candidates.join(headcount, "turma_id", "inner").select(
        "turma_id", "nome", "escola_id", "serie_id", "qtd_alunos",
        "qtd_max_alunos", "qtd_professores_acd", "qtd_professores_pedagogico", "aprova",
    )


def plan_kpis(run: PlanningRun, seats: DataFrame | None = None) -> DataFrame:
    """Result view ``indicadores``: the plan's eight indicators from its actual seats."""
    s = run.settings
    seats = seats if seats is not None else run.seated
    counts = seats.agg(
        F.sum(F.when(F.col("origem") == "matriculado", 1).otherwise(0)).alias("e"),
        F.sum(F.when(F.col("origem") == "formulario", 1).otherwise(0)).alias("a"),
        F.countDistinct("turma_id").alias("t"),
    )
    e = F.coalesce(F.col("e"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("a"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("t"), F.lit(0)).cast("bigint")
    return counts.select(
        e.alias("qtd_alunos_matriculados"),
        a.alias("qtd_alunos_formulario"),
        (e + a).alias("qtd_alunos"),
        t.alias("qtd_turmas_abertas"),
        (t * F.lit(s.qtd_max_alunos) - e - a).alias("qtd_vagas_remanescentes"),
        ((e + a) * F.lit(s.custo_aluno)).alias("custo_alunos"),
        (t * F.lit(s.class_cost)).alias("custo_professores"),
        ((e + a) * F.lit(s.custo_aluno) + t * F.lit(s.class_cost)).alias("custo_total"),
    )


def slack_class_opening(run: PlanningRun) -> DataFrame:
    """Best choice per cell when the budget is ignored: applicants admitted, classes opened, value, cost."""
    model = run.model
    per_cell = choices_at_price(model, 0.0)
    ok = F.col("k0").isNotNull() & (F.col("k0") <= F.col("candidatas"))
    return per_cell.select(
        *classes.CELL,
        F.col("E").alias("matriculados"),
        "candidatas",
        F.when(ok, F.col("n")).alias("admitidos"),
        F.when(ok, F.col("abertas")).alias("abertas"),
        F.when(ok, F.col("value").cast("double") / F.lit(float(model.scale))).alias("valor"),
        F.when(ok, F.col("cost")).cast("bigint").alias("custo"),
    )
