"""Named jobs, one function per question a planner asks, each taking ``(spark, data_dir)``.

``data_dir`` holds the seven inputs as ``<name>.parquet``.  Every job reads
whole tables and returns a lazy DataFrame (some steps, such as the
allocation, run Spark jobs while the DataFrame is built).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import blocks, classes, quality
from ..operators.ordering import scratch_folder
from ..sources.parameters import load_parameters as _load_parameters
from ..sources.tables import read_table
from ..streaming.intake import SignupIntake, stream_table
from ..streaming.person_table import PersonTable
from . import results
from .context import PlanningRun, planning_run
from .run import publish_table


# -- settings and rosters ------------------------------------------------------


def load_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine run settings as one typed row; fails on a missing, repeated or non-integer setting."""
    return _load_parameters(read_table(spark, data_dir, "parametro"))


def enrolled_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's enrolled roster: continuing students, one row per person, projected grade, offered grades."""
    return planning_run(spark, data_dir).enrolled


def applicant_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's applicant roster with projected grade, parsed sign-up time and priority weight."""
    return planning_run(spark, data_dir).applicants.drop("rank_inscricao")


def signup_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned applicant's sign-up rank (latest = 1) and weight (earlier = heavier)."""
    return planning_run(spark, data_dir).signups.select(
        "id", "data_inscricao", F.col("rank_inscricao").cast("bigint"), "peso_inscricao"
    )


# -- demand and classes ---------------------------------------------------------


def cell_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """People needing a seat next year per school and grade, enrolled and applicants apart."""
    return planning_run(spark, data_dir).demand


def existing_class_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """This year's classes and seats per school and grade."""
    run = planning_run(spark, data_dir)
    return classes.existing_class_capacity(run.inputs.turma, run.settings)


def cell_room_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rooms each existing class yields next year, per school and grade with demand."""
    return planning_run(spark, data_dir).room_plan


def candidate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next year's candidate classes with names, constants and ids 1..n."""
    return planning_run(spark, data_dir).candidates.select(*classes.CANDIDATE_COLUMNS)


def grade_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective weight of each candidate grade; younger grades weigh more."""
    return planning_run(spark, data_dir).weights


def person_class_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every person of either roster paired with each candidate class of their cell."""
    run = planning_run(spark, data_dir)
    return classes.person_class_options(run.enrolled, run.signups, run.candidates)


# -- blocks and waiting lists -----------------------------------------------------


def cohort_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks of continuing classmates that must sit together, with their size."""
    return planning_run(spark, data_dir).blocks


def classmate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs of continuing classmates moving to the same school and grade."""
    return blocks.classmate_pairs(planning_run(spark, data_dir).enrolled)


def block_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least classes holding every block whole, per school and grade, against the candidates."""
    return planning_run(spark, data_dir).packing


def waitlist_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cell's waiting list in priority order with the value of seating each applicant."""
    return planning_run(spark, data_dir).ranked.select(
        "escola_id", "serie_id", "id", "peso_inscricao", "posicao", "ganho"
    )


# -- allocation -------------------------------------------------------------------


def slack_class_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best admissions and class openings per cell when the budget does not bind."""
    return results.slack_class_opening(planning_run(spark, data_dir))


def allocation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole yearly plan; publishes the result tables to ``out_dir`` when the plan is feasible."""
    from .run import run_and_publish

    return run_and_publish(spark, data_dir, out_dir)


def placed_enrolled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return result table sol_alunos: every continuing enrolled student with their class."""
    return publish_table(planning_run(spark, data_dir), "sol_alunos", out_dir)


def admitted_applicants(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return result table sol_priorizacao_formulario: admitted applicants with their class."""
    return publish_table(planning_run(spark, data_dir), "sol_priorizacao_formulario", out_dir)


def opened_classes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return result table sol_turmas: opened classes with their headcount."""
    return publish_table(planning_run(spark, data_dir), "sol_turmas", out_dir)


def plan_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan's eight indicators, also published as the temporary view ``indicadores``."""
    kpis = results.plan_kpis(planning_run(spark, data_dir))
    kpis.createOrReplaceTempView("indicadores")
    return kpis


def seat_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan as one list: every seated person's cod, origin and class."""
    return planning_run(spark, data_dir).seated.select("cod", "origem", "turma_id")


# -- budgets and what-ifs -------------------------------------------------------------


def within_year_replan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replan the current year: nobody changes grade, then allocate as usual."""
    run = planning_run(spark, data_dir, otimiza_dentro_do_ano=1)
    return results.plan_row(run, run.plan)


def closed_intake_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan where applicants create no rooms but may fill spare seats."""
    run = planning_run(spark, data_dir, possibilita_abertura_novas_turmas=0)
    return results.plan_row(run, run.plan)


# -- published plan views ----------------------------------------------------------------


# -- data quality ---------------------------------------------------------------------------


def raw_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data check, per input table."""
    run = planning_run(spark, data_dir)
    i = run.inputs
    return quality.raw_input_check(i.aluno, i.formulario_inscricao, i.turma, i.escola, i.regiao, i.serie, run.settings)


def signup_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sign-up forms that cannot be placed or prioritised, with the first reason.

    Writes the quarantined forms and the usable forms (once each) as two
    tables under ``out_dir`` (default: a new folder under the checkpoint
    folder) and returns the quarantine table.
    """
    run = planning_run(spark, data_dir)
    i = run.inputs
    flagged = quality.signup_quarantine(i.formulario_inscricao, i.escola, i.serie, run.settings)
    target = out_dir or scratch_folder(spark, "signup-quarantine")
    flagged.where(F.col("motivo").isNotNull()).select(
        "id", "motivo", "serie_id", "ano_referencia", "data_inscricao"
    ).write.mode("overwrite").parquet(f"{target}/quarantine")
    flagged.where(F.col("motivo").isNull()).drop("motivo").write.mode("overwrite").parquet(f"{target}/clean")
    return spark.read.parquet(f"{target}/quarantine")


def cpf_layout_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """National numbers written in different layouts across both rosters."""
    i = planning_run(spark, data_dir).inputs
    return quality.cpf_layout_duplicates(i.aluno, i.formulario_inscricao)


def duplicate_person_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """People registered more than once in a roster, with the row deduplication keeps."""
    i = planning_run(spark, data_dir).inputs
    return quality.duplicate_person_report(i.aluno, i.formulario_inscricao)


def roster_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each raw roster row is left out of next year's rosters."""
    run = planning_run(spark, data_dir)
    i = run.inputs
    return quality.roster_exclusions(i.aluno, i.formulario_inscricao, i.turma, i.serie, run.settings)


def applicant_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who are both continuing students and applicants."""
    run = planning_run(spark, data_dir)
    return quality.applicant_overlap(run.enrolled, run.applicant_details)


def late_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms typed in late: signed up over 30 days before a form numbered earlier."""
    return quality.late_forms(read_table(spark, data_dir, "formulario_inscricao"))


def projected_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw roster row's grade now, next year, and whether it is offered."""
    run = planning_run(spark, data_dir)
    i = run.inputs
    return quality.projected_grades(i.aluno, i.formulario_inscricao, i.turma, i.serie, run.settings)


def grade_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How this year's students flow into next year per school and grade."""
    run = planning_run(spark, data_dir)
    i = run.inputs
    return quality.grade_flow(i.aluno, i.turma, i.serie, run.settings)


def distinct_people_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheap estimate of distinct people per region across both raw rosters."""
    i = planning_run(spark, data_dir).inputs
    return quality.distinct_people_estimate(i.aluno, i.formulario_inscricao, i.turma, i.escola, i.regiao)


def applicant_person_merge(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the sign-up forms into the persistent person table and return it."""
    target = table_dir or scratch_folder(spark, "applicant-people")
    table = PersonTable(spark, target)
    table.merge(read_table(spark, data_dir, "formulario_inscricao"))
    return table.read()


# -- streaming intake --------------------------------------------------------------------------


def _intake(spark: SparkSession, data_dir: str, out_dir: str | None, output: str) -> SignupIntake:
    run = planning_run(spark, data_dir)
    # each result has its own state and checkpoint, so jobs that share a folder all see every form
    target = f"{out_dir or scratch_folder(spark, 'signup-stream')}/{output}"
    intake = SignupIntake(spark, target, run.inputs.serie, run.inputs.escola, run.settings, outputs=(output,))
    landing, glob = stream_table(spark, data_dir)
    intake.run(landing, glob)
    return intake


def signup_stream_intake(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applicant roster kept current from a stream of sign-up forms."""
    return _intake(spark, data_dir, out_dir, "roster").table("roster")


def signup_stream_demand(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of waiting applicants per school and grade from the form stream."""
    return _intake(spark, data_dir, out_dir, "demand").table("demand")


def signup_stream_waitlist(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each cell's ranked waiting list kept current from the form stream."""
    return _intake(spark, data_dir, out_dir, "waitlist").table("waitlist")


def signup_daily_volume(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forms and people per sign-up day from the form stream, late forms included."""
    return _intake(spark, data_dir, out_dir, "daily").table("daily")


def continuation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected continuing students per school and grade, learned from this year's stay-on flags."""
    from ..operators.forecast import continuation_forecast as forecast

    i = planning_run(spark, data_dir).inputs
    return forecast(i.aluno, i.turma, i.escola)
