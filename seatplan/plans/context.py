"""A planning run: the shared intermediate tables of one set of inputs and settings.

Each property is built once and written to the session's checkpoint
folder (see :func:`seatplan.operators.ordering.store`), because most
tables feed several later steps; this also cuts the lineage, so a
lost executor recomputes one step, not the whole run.  The sorted rows that
skew-safe numbering persists are tracked so that :meth:`PlanningRun.release`
can give their memory back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import allocation, blocks, classes, rosters, seating, waitlist
from ..operators.ordering import store
from ..sources.parameters import RunSettings, read_settings
from ..sources.tables import Inputs, read_inputs


class PlanningRun:
    """Inputs, settings and the derived tables of one planning run."""

    def __init__(self, spark: SparkSession, data_dir: str | None = None, inputs: Inputs | None = None, **overrides: int):
        self.spark = spark
        self._kept: list[DataFrame] = []
        self.inputs = inputs if inputs is not None else read_inputs(spark, data_dir)
        self.settings: RunSettings = read_settings(self.inputs.parametro).with_overrides(**overrides)

    def release(self) -> None:
        """Unpersist the frames this run persisted (checkpointed tables stay readable)."""
        for df in self._kept:
            df.unpersist()
        self._kept.clear()

    def with_classes(self, classes: DataFrame) -> PlanningRun:
        """A run for the same people that may open only the given classes (``turma_id``, ``escola_id``, ``serie_id``)."""
        other = PlanningRun(self.spark, inputs=self.inputs)
        other.settings = self.settings
        other.enrolled, other.forms, other.applicants_total = self.enrolled, self.forms, self.applicants_total
        other.line = self.line
        other.candidates = store(classes)
        return other

    # -- rosters ---------------------------------------------------------
    @cached_property
    def enrolled(self) -> DataFrame:
        i = self.inputs
        return store(rosters.enrolled_roster(i.aluno, i.turma, i.serie, self.settings))

    @cached_property
    def forms(self) -> DataFrame:
        """What planning needs of each applicant: id, cell and sign-up time."""
        i = self.inputs
        return store(rosters.applicant_base(i.formulario_inscricao, i.serie, self.settings))

    @cached_property
    def applicants_total(self) -> int:
        return self.forms.count()

    @cached_property
    def signups(self) -> DataFrame:
        """The applicants with their sign-up rank and weight, without contacts."""
        return rosters.add_signup_priority(self.forms.withColumn("cod", rosters.applicant_code()), self.applicants_total)

    @cached_property
    def applicant_details(self) -> DataFrame:
        """The applicants with their contacts, without sign-up weights."""
        coded = self.forms.withColumn("cod", rosters.applicant_code())
        return rosters.with_form_details(coded, self.inputs.formulario_inscricao)

    @cached_property
    def applicants(self) -> DataFrame:
        """The whole applicant roster."""
        whole = rosters.with_form_details(self.signups, self.inputs.formulario_inscricao)
        return whole.select(*rosters.APPLICANT_COLUMNS, "rank_inscricao")

    # -- demand and classes ------------------------------------------------
    @cached_property
    def demand(self) -> DataFrame:
        return classes.cell_demand(self.enrolled, self.forms, self.settings)

    @cached_property
    def room_plan(self) -> DataFrame:
        return classes.cell_room_plan(self.demand, self.inputs.turma, self.settings)

    @cached_property
    def candidates(self) -> DataFrame:
        i = self.inputs
        return store(
            classes.candidate_classes(self.room_plan, i.escola, i.serie, i.regiao, self.settings, pinned=self._kept)
        )

    @cached_property
    def cell_classes(self) -> DataFrame:
        return store(classes.cell_classes(self.candidates))

    @cached_property
    def weights(self) -> DataFrame:
        return classes.grade_weights(self.candidates)

    @cached_property
    def max_serie(self) -> int:
        top = self.candidates.agg(F.max("serie_id")).first()[0]
        return int(top) + 1 if top is not None else 1

    # -- blocks --------------------------------------------------------------
    @cached_property
    def blocks(self) -> DataFrame:
        return blocks.cohort_blocks(self.enrolled, self.settings.qtd_max_alunos)

    @cached_property
    def slots(self) -> DataFrame:
        return store(blocks.block_slots(self.blocks, self.settings.qtd_max_alunos))

    @cached_property
    def packing(self) -> DataFrame:
        return blocks.block_packing(self.slots, self.cell_classes)

    # -- waiting list and allocation ------------------------------------------
    @cached_property
    def line(self) -> DataFrame:
        """The waiting lists as bare numbers, since every byte of a row is sorted, shuffled and stored; the rest follows from them."""
        pinned: list[DataFrame] = []
        line = store(waitlist.rank_waitlist(self.signups.select("id", *classes.CELL, "rank_inscricao"), pinned=pinned))
        for frame in pinned:
            frame.unpersist()
        return line

    @cached_property
    def ranked(self) -> DataFrame:
        weighted = self.line.withColumns({"cod": rosters.applicant_code(), "peso_inscricao": rosters.signup_weight(self.applicants_total)})
        return waitlist.with_gain(weighted, self.weights)

    @cached_property
    def model(self) -> allocation.AllocationModel:
        return allocation.build_model(
            self.settings, self.max_serie, self.applicants_total, self.cell_classes,
            self.enrolled, self.packing, self.line,
        )

    def allocate(self, budget: int | None = None, mode: str = "exact") -> allocation.Allocation:
        """Solve the plan for ``budget`` (default: the ``limite_custo`` setting)."""
        key = (budget if budget is not None else self.settings.limite_custo, mode)
        cache = self.__dict__.setdefault("_plans", {})
        if key not in cache:
            cache[key] = allocation.solve(self.model, key[0], mode)
        return cache[key]

    def compare_budgets(self, budgets: list[int]) -> None:
        """Search the prices of all binding budgets together, before :meth:`allocate` solves them one by one."""
        binding = [b for b in budgets if allocation.binds(self.model, b)]
        if binding:
            allocation.search_prices(self.model, binding)

    @cached_property
    def plan(self) -> allocation.Allocation:
        return self.allocate()

    def seats(self, plan: allocation.Allocation | None = None) -> DataFrame:
        """Seat assignment of a plan (default: the run's plan); empty when it is infeasible."""
        plan = plan or self.plan
        if plan.choices is None:
            return self.spark.createDataFrame(
                [], "cod string, id bigint, escola_id bigint, serie_id bigint, origem string, turma_id bigint"
            )
        return seating.seat_assignment(
            plan.choices, self.slots, self.enrolled, self.model.seatable, self.settings.qtd_max_alunos
        )

    @cached_property
    def seated(self) -> DataFrame:
        return store(self.seats())


def input_fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Size and modification time of every input table (file-system metadata only, no Spark job)."""
    from ..sources.tables import INPUT_TABLES

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            marks.append((name, None))
            continue
        status = fs.getFileStatus(path)
        if status.isDirectory():
            summary = fs.getContentSummary(path)
            latest = max((s.getModificationTime() for s in fs.listStatus(path)), default=0)
            marks.append((name, summary.getLength(), summary.getFileCount(), latest))
        else:
            marks.append((name, status.getLen(), status.getModificationTime()))
    return tuple(marks)


_RUNS: dict = {}
_MAX_RUNS = 4


def planning_run(spark: SparkSession, data_dir: str, **overrides: int) -> PlanningRun:
    """The planning run of ``data_dir`` with ``overrides``, shared by every report of the same session.

    Reports of one plan (class lists, summaries, indicators...) need the same
    rosters, classes and allocation; building them once per session and input
    version avoids recomputing the plan for each report.  The inputs'
    size and modification time are part of the key, so changed inputs give a
    new run.  The few most recently used runs are kept; older ones unpersist
    their tables.
    """
    key = (
        spark.sparkContext.applicationId,
        data_dir,
        tuple(sorted(overrides.items())),
        input_fingerprint(spark, data_dir),
    )
    run = _RUNS.pop(key, None)
    if run is None:
        run = PlanningRun(spark, data_dir, **overrides)
    _RUNS[key] = run
    # keep the most recently used runs; older ones give back their memory
    while len(_RUNS) > _MAX_RUNS:
        oldest = next(iter(_RUNS))
        _RUNS.pop(oldest).release()
    return run
