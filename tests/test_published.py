"""Jobs on published plans: against SQL on given tables, and their laws."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from seatplan.operators import published
from seatplan.plans import after_publication as jobs
from seatplan.plans.context import planning_run
from seatplan.plans.published_sql import STATEMENTS
from seatplan.sources.tables import SCHEMAS, read_table


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_dir, name):
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, STATEMENTS[name])


def test_the_review_scores_a_plan_as_the_allocation_does(spark, data_dir):
    run = planning_run(spark, data_dir)
    seats = run.seated.select(F.lit(1).cast("bigint").alias("execucao_id"), "origem", "id", "turma_id")
    runs = spark.createDataFrame([(1,), (2,)], "execucao_id bigint")
    args = run.candidates, run.enrolled, run.applicants, run.applicants_total, run.settings
    found = {r["execucao_id"]: r.asDict() for r in published.review_plans(runs, seats, *args).collect()}
    own, empty = found[1], found[2]
    assert own["objective"] == pytest.approx(run.plan.objective, abs=1e-9)
    assert (own["total_cost"], own["open_classes"]) == (run.plan.total_cost, run.plan.open_classes)
    breaches = ("desconhecidos", "sem_turma", "blocos_divididos", "fora_da_celula", "turmas_lotadas")
    assert [own[b] for b in breaches] == [0] * 5 and not own["acima_do_orcamento"]
    assert [empty[b] for b in breaches] == [0, run.enrolled.count(), 0, 0, 0] and empty["objective"] == 0


def test_swapping_the_runs_swaps_who_came_and_who_left(spark, data_dir):
    (after, before) = published.newest_runs(read_table(spark, data_dir, "execucao"), 2)
    seats = published.all_seats(read_table(spark, data_dir, "pub_alunos"), read_table(spark, data_dir, "pub_formulario"))
    old, new = published.seats_of(seats, before), published.seats_of(seats, after)
    people, turmas = new.select("origem", "id").distinct(), read_table(spark, data_dir, "pub_turmas")
    swap = {"entrou": "saiu", "saiu": "entrou", "trocou": "trocou"}
    changes = lambda a, b: {(r["origem"], r["id"]): r["mudanca"] for r in published.compare_plans(a, b, people, turmas).collect()}
    forth, back = changes(old, new), changes(new, old)
    assert set(forth.values()) == set(swap) and forth == {k: swap[v] for k, v in back.items()}


def test_next_year_starts_from_the_plan(spark, data_dir, tmp_path):
    students = jobs.year_rollover(spark, data_dir, str(tmp_path))
    again = jobs.year_rollover(spark, data_dir)
    assert students.exceptAll(again).isEmpty() and again.exceptAll(students).isEmpty()
    assert students.count() == students.select("id").distinct().count() == students.select("origem", "id_anterior").distinct().count()
    taken = read_table(spark, data_dir, "aluno").select("id")
    assert students.where("origem = 'formulario'").join(taken, "id", "left_semi").isEmpty()
    from seatplan.plans.publish import read_published

    forms, before = read_published(spark, str(tmp_path), "formulario_inscricao"), read_table(spark, data_dir, "formulario_inscricao")
    admitted = jobs._newest(spark, data_dir)[1].where("origem = 'formulario'").select("id")
    assert forms.count() == before.join(admitted, "id", "left_anti").count() < before.count()
    classes = read_published(spark, str(tmp_path), "turma").select("turma_id")
    assert classes.exceptAll(students.select("turma_id").distinct()).isEmpty()


def test_spans_of_one_person_never_overlap(spark, data_dir):
    rows = jobs.seat_history(spark, data_dir).orderBy("origem", "id", "desde").collect()
    for a, b in zip(rows, rows[1:]):
        if (a["origem"], a["id"]) == (b["origem"], b["id"]):
            assert a["ate"] is not None and a["ate"] <= b["desde"]
            assert a["ate"] < b["desde"] or a["turma_id"] != b["turma_id"]


def test_seat_history_of_a_student_who_leaves_and_returns(spark):
    day = lambda d: datetime.datetime(2021, 1, d)
    runs = spark.createDataFrame([(1, day(1)), (2, day(10)), (3, day(20))], "execucao_id bigint, publicada_em timestamp_ntz")
    seats = spark.createDataFrame([(r, "matriculado", 7, t) for r, t in ((1, 5), (2, 5), (3, 6))], "execucao_id bigint, origem string, id bigint, turma_id bigint")
    left = spark.createDataFrame([(1, 7, day(15)), (2, 7, day(12)), (3, 7, None)], "desistencia_id bigint, aluno_id bigint, saiu_em timestamp_ntz")
    found = published.seat_history(runs, seats, left).orderBy("desde").collect()
    assert [(r["turma_id"], r["desde"], r["ate"]) for r in found] == [(5, day(1), day(12)), (6, day(20), None)]


def test_only_admitted_forms_are_searched_for_contacts(spark, monkeypatch):
    searched = []
    contacts = published.contacts_of
    monkeypatch.setattr(published, "contacts_of", lambda aluno, forms, columns: searched.append(forms) or contacts(aluno, forms, columns))
    rows = lambda name, given: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].fieldNames()) for r in given], SCHEMAS[name])
    students = rows("aluno", [{"id": 1, "nome": "A"}])
    forms = rows("formulario_inscricao", [{"id": i, "nome": f"F{i}"} for i in range(1, 6)])
    seats = spark.createDataFrame([("matriculado", 1, 9), ("formulario", 2, 9)], "origem string, id bigint, turma_id bigint")
    classes = spark.createDataFrame([(9, 1, 1)], "turma_id bigint, escola_id bigint, serie_id bigint")
    nobody = spark.createDataFrame([], "aluno_id bigint")
    tables = published.next_year_tables(seats, classes, nobody, students, forms)
    assert [r["id"] for r in searched[0].collect()] == [2]
    assert sorted((r["nome"], r["id"]) for r in tables["aluno"].collect()) == [("A", 1), ("F2", 3)]
    assert sorted(r["id"] for r in tables["formulario_inscricao"].collect()) == [1, 3, 4, 5]
