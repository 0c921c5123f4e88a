"""Held-out check of the continuation forecast on the sf0.01 and odd tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from seatplan.operators.forecast import choose_strength, continuation_chances, continuation_forecast
from seatplan.sources.tables import read_table


def _log_loss(rows):
    eps = 1e-6
    total = 0.0
    for y, p in rows:
        p = min(max(p, eps), 1 - eps)
        total -= y * math.log(p) + (1 - y) * math.log(1 - p)
    return total / max(len(rows), 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_not_worse_than_overall_rate(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    aluno, turma, escola = (read_table(spark, d, t) for t in ("aluno", "turma", "escola"))
    # the test fifth differs from the fifth the strength is chosen on
    held = F.xxhash64(F.col("id") + F.lit(7)) % 5 == 0
    train = aluno.where(~held)
    test_rows = aluno.where(held & F.col("continua").isNotNull())
    strength = choose_strength(train, turma, escola)
    scored = continuation_chances(test_rows, turma, escola, strength, train=train).collect()
    base = train.where(F.col("continua").isNotNull()).agg(F.avg((F.col("continua") == 1).cast("double"))).first()[0]
    model = _log_loss([(r["y"], r["chance"]) for r in scored])
    baseline = _log_loss([(r["y"], base) for r in scored])
    assert model <= baseline + 0.02


def test_forecast_totals(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    aluno, turma, escola = (read_table(spark, d, t) for t in ("aluno", "turma", "escola"))
    out = continuation_forecast(aluno, turma, escola).collect()
    assert sum(r["alunos"] for r in out) == aluno.count()
    for r in out:
        assert r["continuam"] <= r["previsao"] + 1e-9 <= r["alunos"] + 1e-6
        assert 0.0 <= r["taxa_estimada"] <= 1.0


def test_demand_is_counted_in_next_years_grade(spark):
    # made-up students: one promoted, one repeating, one whose result isn't known
    rows = [(1, 10, 0, 1), (2, 10, 1, 1), (3, 10, None, 1)]
    aluno = spark.createDataFrame(rows, "id bigint, turma_id bigint, reprova int, continua int")
    turma = spark.createDataFrame([(10, 1, 5)], "turma_id bigint, escola_id bigint, serie_id bigint")
    escola = spark.createDataFrame([(1, 1)], "escola_id bigint, regiao_id bigint")
    found = continuation_forecast(aluno, turma, escola, 10.0).collect()
    assert {r["serie_id"]: r["continuam"] for r in found} == {5: 1, 6: 2}
