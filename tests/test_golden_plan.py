import pytest
from pyspark.sql import functions as F

from cases import golden
from seatplan.plans import results
from seatplan.plans.context import PlanningRun
from seatplan.sources.tables import CONTACT_COLUMNS


@pytest.fixture(scope="module")
def golden_run(spark, tables_writer):
    return PlanningRun(spark, tables_writer(golden(budget=1000)))


def test_rosters(golden_run):
    enrolled = {r["id"]: r["serie_id"] for r in golden_run.enrolled.collect()}
    assert enrolled == {1: 2, 2: 2, 3: 1, 5: 2}
    applicants = {r["id"]: (r["serie_id"], round(r["peso_inscricao"], 6)) for r in golden_run.applicants.collect()}
    assert applicants == {1: (1, 0.75), 2: (2, 0.5), 3: (1, 0.5), 4: (1, 0.25)}


def test_candidates(golden_run):
    names = sorted(r["nome"] for r in golden_run.candidates.collect())
    assert names == ["Sul_1A", "Sul_1B", "Sul_9A", "Sul_9B"]
    assert sorted(r["turma_id"] for r in golden_run.candidates.collect()) == [1, 2, 3, 4]
    weights = {r["serie_id"]: r["peso_serie"] for r in golden_run.weights.collect()}
    assert weights == pytest.approx({1: 2 / 15, 2: 1 / 15})


@pytest.mark.parametrize(
    "budget, admitted, seated, opened, cost, objective",
    [
        (1000, {1, 2, 3, 4}, 8, 4, 240, 0.526667),
        (140, {1, 3}, 6, 2, 140, 0.5),
        (130, {1}, 5, 2, 130, 0.423333),
    ],
)
def test_budgets(golden_run, budget, admitted, seated, opened, cost, objective):
    plan = golden_run.allocate(budget)
    assert plan.status == "optimal"
    assert plan.objective == pytest.approx(objective, abs=1e-6)
    assert plan.total_cost == cost
    assert plan.seated_enrolled + plan.seated_applicants == seated
    assert plan.open_classes == opened
    seats = golden_run.seats(plan).collect()
    got = {r["id"] for r in seats if r["origem"] == "formulario"}
    assert got == admitted
    per_class = {}
    for r in seats:
        per_class[r["turma_id"]] = per_class.get(r["turma_id"], 0) + 1
    assert max(per_class.values()) <= 3
    assert len(per_class) == opened
    # enrolled 1 and 2 share a block, so they share a class
    cls = {r["id"]: r["turma_id"] for r in seats if r["origem"] == "matriculado"}
    assert cls[1] == cls[2]


def test_infeasible_budget(golden_run):
    plan = golden_run.allocate(119)
    assert plan.status == "infeasible"
    assert plan.objective is None


def test_bounded_mode_is_within_its_bound(golden_run):
    exact = golden_run.allocate(130)
    bounded = golden_run.allocate(130, mode="bounded")
    assert bounded.total_cost <= 130
    assert bounded.objective <= exact.objective + 1e-9
    assert exact.objective <= bounded.upper_bound + 1e-9


def test_kpis(golden_run):
    kpi = results.plan_kpis(golden_run).first().asDict()
    assert kpi["qtd_alunos_matriculados"] == 4
    assert kpi["qtd_alunos_formulario"] == 4
    assert kpi["qtd_turmas_abertas"] == 4
    assert kpi["qtd_vagas_remanescentes"] == 4
    assert kpi["custo_total"] == 240
    opened = results.opened_classes(golden_run)
    assert opened.agg(F.sum("qtd_alunos")).first()[0] == 8


def test_views_and_parameterized_sql(golden_run):
    from seatplan.plans.run import drop_views, register_views

    spark = golden_run.spark
    register_views(golden_run)
    rows = spark.sql(
        "SELECT id FROM base_formulario WHERE serie_id = :grade ORDER BY id", args={"grade": 1}
    ).collect()
    assert [r["id"] for r in rows] == [1, 3, 4]
    assert spark.sql("SELECT count(*) AS n FROM turmas").first()["n"] == 4
    drop_views(spark)
    assert not spark.catalog.tableExists("base_formulario")


def test_publish_only_complete_feasible_runs(spark, tables_writer):
    import tempfile

    from seatplan.plans.publish import latest_complete_run, read_published
    from seatplan.plans.run import run_and_publish

    out = tempfile.mkdtemp(prefix="published-")
    ok_dir = tables_writer(golden(budget=1000))
    row = run_and_publish(spark, ok_dir, out).first()
    assert row["status"] == "optimal"
    first = latest_complete_run(spark, out)
    assert read_published(spark, out, "sol_turmas").count() == 4
    assert read_published(spark, out, "indicadores").first()["custo_total"] == 240
    # an infeasible plan publishes nothing and the earlier results stay current
    bad_dir = tables_writer(golden(budget=119))
    row = run_and_publish(spark, bad_dir, out).first()
    assert row["status"] == "infeasible" and row["objective"] is None
    assert latest_complete_run(spark, out) == first
    # a run that stops before its marker is ignored by readers
    import os

    os.makedirs(os.path.join(out, "runs", "99999999T999999999999-stopped", "sol_alunos"))
    assert latest_complete_run(spark, out) == first


@pytest.mark.parametrize("empty", ["formulario_inscricao", "aluno"])
def test_empty_roster(spark, tables_writer, empty):
    tables = golden(budget=1000)
    tables[empty] = []
    run = PlanningRun(spark, tables_writer(tables))
    plan = run.plan
    assert plan.status == "optimal"
    kpi = results.plan_kpis(run).first()
    if empty == "aluno":
        assert kpi["qtd_alunos_matriculados"] == 0
        assert results.placed_enrolled(run).count() == 0
    else:
        assert kpi["qtd_alunos_formulario"] == 0
        assert results.admitted_applicants(run).count() == 0
        assert kpi["qtd_alunos_matriculados"] == 4
    assert kpi["custo_total"] == plan.total_cost


def test_waiting_lists_are_sorted_without_contacts(golden_run):
    assert not {"nome", "cpf", *CONTACT_COLUMNS} & set(golden_run.ranked.columns)
    assert {"nome", "cpf", *CONTACT_COLUMNS} <= set(golden_run.applicants.columns)
