"""Replanning so that most people keep their class: brute force on small cells, and the rules on whole tables."""

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from cases import NO_CONTACTS, params
from seatplan.operators import keeping, published
from seatplan.plans import after_publication as jobs
from seatplan.plans import queries as q
from seatplan.plans.context import planning_run
from seatplan.plans.publish import RESULT_TABLES, read_published


def brute_force(blocks, classes, firm, tied, k, spare, seats):
    """Most people that keep their class, over every set of open classes and every seat of every person."""
    best = None
    people = [c for c, n in firm.items() for _ in range(n)]
    drawn = {tuple(sorted(d, key=str)) for d in itertools.combinations([c for c, n in tied.items() for _ in range(n)], spare)}
    for opened in itertools.combinations(classes, k):
        for places in itertools.product(opened, repeat=len(blocks)):
            room = {c: seats - sum(b[0] for b, at in zip(blocks, places) if at == c) for c in opened}
            if min(room.values(), default=0) < 0:
                continue
            kept = sum(b[1].get(at, 0) for b, at in zip(blocks, places))
            for tie in drawn:
                admitted = [*people, *tie]
                for seat in set(itertools.product([*opened], repeat=len(admitted))):
                    if all(seat.count(c) <= room[c] for c in opened):
                        best = max(best or 0, kept + sum(a == b for a, b in zip(admitted, seat)))
    return best


def test_cells_equal_brute_force():
    rng = random.Random(8)
    checked = 0
    while checked < 150:
        seats, classes = rng.randint(2, 4), list(range(1, rng.randint(2, 4)))
        blocks = []
        for _ in range(rng.randint(0, 3)):
            size = rng.randint(1, seats)
            had = [rng.choice([*classes, None]) for _ in range(size)]
            blocks.append((size, {c: had.count(c) for c in classes if c in had}))
        firm, tied = ({c: n for c in [*classes, None] if (n := rng.randint(0, 1))} for _ in range(2))
        spare, k = rng.randint(0, sum(tied.values())), rng.randint(1, len(classes))
        if sum(b[0] for b in blocks) + sum(firm.values()) + spare > k * seats:
            continue
        expected = brute_force(blocks, classes, firm, tied, k, spare, seats)
        own = [{c: n for c, n in x.items() if c} for x in (firm, tied)]
        found = keeping.place_blocks(blocks, classes, *own, k, spare, seats)
        assert (found and found[0]) == expected, (blocks, classes, firm, tied, k, spare, seats)
        checked += 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_new_plan_is_whole_and_breaks_no_rule(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    row = jobs.replan_keep_seats(spark, data_dir, str(tmp_path)).first()
    seats = read_published(spark, str(tmp_path), "lugares")
    before = jobs._newest(spark, data_dir)[1]
    assert row["mantidos"] + row["mudaram"] + row["entraram"] == seats.count() == seats.select("origem", "id").distinct().count()
    assert row["mantidos"] + row["mudaram"] + row["sairam"] == before.count()
    run = planning_run(spark, data_dir)
    classes = spark.read.parquet(f"{data_dir}/pub_turmas.parquet")
    runs = spark.createDataFrame([(1,)], "execucao_id bigint")
    review = published.review_plans(
        runs, seats.withColumn("execucao_id", F.lit(1).cast("bigint")), classes, run.enrolled, run.applicants, run.applicants_total, run.settings
    ).first()
    assert review["objective"] == pytest.approx(row["objective"], abs=1e-9)
    assert [review[c] for c in ("desconhecidos", "sem_turma", "blocos_divididos", "fora_da_celula", "turmas_lotadas")] == [0] * 5


def test_classes_and_applicants_of_equal_value_go_to_those_who_had_them(spark, tmp_path):
    """Made-up forms without a time are worth nothing: a full class of them is as good as none, and all of them tie."""
    forms = [(i, f"Cand {i}", f"c{i}", 1, 1, 2021, None, *NO_CONTACTS) for i in range(1, 6)]
    tables = {
        "regiao": [(1, "Sul")], "escola": [(1, 1)], "serie": [(1, "9 EF", 1)], "turma": [(9, 1, 1)], "aluno": [],
        "formulario_inscricao": forms, "parametro": params(seats=2), "pub_turmas": [(50, 1, 1, "A"), (51, 1, 1, "B"), (52, 1, 1, "C")],
        "execucao": [(1, __import__("datetime").datetime(2021, 1, 1), 1)], "pub_alunos": [],
        "pub_formulario": [(1, 1, 4, 51), (2, 1, 5, 51), (3, 1, 3, 52)],
    }
    from seatplan.sources.tables import HISTORY_SCHEMAS, SCHEMAS

    for name, rows in tables.items():
        spark.createDataFrame(rows, {**SCHEMAS, **HISTORY_SCHEMAS}[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    row = jobs.replan_keep_seats(spark, str(tmp_path)).first()
    assert (row["status"], row["objective"]) == ("optimal", 0.0)
    assert (row["mantidos"], row["mudaram"], row["sairam"]) == (3, 0, 0)


def test_result_jobs_on_one_folder_leave_every_table_of_one_plan(spark, data_root, tmp_path):
    data_dir, folder = os.path.join(data_root, "odd"), str(tmp_path)
    q.allocation_run(spark, data_dir, folder)
    classes = q.opened_classes(spark, data_dir, folder)
    placed = q.placed_enrolled(spark, data_dir, folder)
    tables = {name: read_published(spark, folder, name) for name in RESULT_TABLES}
    assert tables["sol_alunos"].count() == placed.count()
    assert tables["indicadores"].first()["qtd_turmas_abertas"] == tables["sol_turmas"].count() == classes.count()


def test_stream_jobs_on_one_folder_all_see_every_form(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    roster, demand = (job(spark, data_dir, str(tmp_path)) for job in (q.signup_stream_intake, q.signup_stream_demand))
    assert demand.agg(F.sum("applicants")).first()[0] == roster.where("escola_id IS NOT NULL").count() > 0


def test_only_applicants_within_reach_of_a_seat_are_stored(spark, monkeypatch):
    # made up: one class of two seats, one student in it, and fifty applicants of whom one is admitted
    cell = "escola_id long, serie_id long"
    options = spark.createDataFrame([(1, 3, 1, 1)], f"{cell}, n long, k long")
    blocks = spark.createDataFrame([(1, 3, 7, 1)], f"{cell}, cluster long, tamanho long")
    enrolled = spark.createDataFrame([(5, 1, 3, 7)], f"id long, {cell}, cluster long")
    ranked = spark.createDataFrame([(i, 1, 3, i, 51 - i) for i in range(1, 51)], f"id long, {cell}, posicao long, rank_inscricao long")
    classes = spark.createDataFrame([(9, 1, 3)], f"turma_id long, {cell}")
    before = spark.createDataFrame([("matriculado", 5, 9), ("formulario", 2, 9)], "origem string, id long, turma_id long")
    stored, store = [], keeping.store
    monkeypatch.setattr(keeping, "store", lambda df: stored.append(store(df)) or stored[-1])
    seats = keeping.seats_keeping_most(options, blocks, enrolled, ranked, classes, before, 2)
    assert {tuple(r) for r in seats.collect()} == {("matriculado", 5, 9), ("formulario", 1, 9)}
    assert max(df.count() for df in stored) <= 2
