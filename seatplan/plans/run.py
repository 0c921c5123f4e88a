"""The yearly planning run end to end: plan, publish, report."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators.ordering import scratch_folder
from . import reports, results
from .context import PlanningRun, planning_run
from .publish import publish, read_published

log = logging.getLogger(__name__)


def run_and_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, run: PlanningRun | None = None
) -> DataFrame:
    """Plan the year and, when a plan exists, publish its four result tables.

    ``out_dir`` defaults to a new folder under the session's checkpoint
    folder.  The published ``indicadores`` table is also registered as the
    temporary view ``indicadores``.  An infeasible run writes nothing; its
    causes are logged and stand in the temporary view ``causas``, as
    :func:`~seatplan.plans.reports.feasibility_report` gives them.  Returns
    the one-row plan summary.
    """
    run = run or planning_run(spark, data_dir)
    plan = run.plan
    if plan.status != "infeasible":
        publish_plan(run, out_dir or scratch_folder(spark, "plan-results"))
    else:
        causes = reports.feasibility_report(run)
        causes.createOrReplaceTempView("causas")
        # a fixed handful of causes in total, whatever the input
        log.warning("no plan is possible: %s", "; ".join(str(r.asDict()) for r in causes.limit(20).collect()))
    return results.plan_row(run, plan)


_TABLES = {
    "sol_alunos": results.placed_enrolled,
    "sol_priorizacao_formulario": results.admitted_applicants,
    "sol_turmas": results.opened_classes,
    "indicadores": results.plan_kpis,
}


def publish_plan(run: PlanningRun, target: str) -> None:
    """Write all result tables as one complete run under ``target`` and register the view ``indicadores``."""
    publish(run.spark, target, {name: rows(run) for name, rows in _TABLES.items()})
    read_published(run.spark, target, "indicadores").createOrReplaceTempView("indicadores")


def publish_table(run: PlanningRun, name: str, out_dir: str | None = None) -> DataFrame:
    """Publish the plan under ``out_dir`` and return one of its tables as written.

    All tables are written, so that readers of the folder find every table and
    all of the same plan.  An infeasible plan writes nothing and gives an empty table.
    """
    if run.plan.status == "infeasible":
        return _TABLES[name](run)
    target = out_dir or scratch_folder(run.spark, name)
    publish_plan(run, target)
    return read_published(run.spark, target, name)


VIEW_NAMES = ("base_matriculados", "base_formulario", "turmas", "indicadores")


def register_views(run: PlanningRun) -> None:
    """Publish the run's rosters and candidate classes as temporary views for SQL users.

    ``base_matriculados`` (next year's enrolled roster), ``base_formulario``
    (the applicant roster with weights) and ``turmas`` (candidate classes);
    for example ``spark.sql("SELECT escola_id, count(*) FROM base_formulario
    WHERE serie_id = :grade GROUP BY escola_id", args={"grade": 5})``.
    """
    run.enrolled.createOrReplaceTempView("base_matriculados")
    run.applicants.createOrReplaceTempView("base_formulario")
    run.candidates.createOrReplaceTempView("turmas")


def drop_views(spark: SparkSession) -> None:
    """Remove the views a run registered (rosters, classes and indicators)."""
    for name in VIEW_NAMES:
        spark.catalog.dropTempView(name)
