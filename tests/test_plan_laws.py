"""Laws the plan reports must satisfy on the sf0.01 and odd tables."""

import os

import pytest

from seatplan.plans import queries as q
from seatplan.plans.context import planning_run


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_replans(spark, data_dir):
    within = q.within_year_replan(spark, data_dir).first()
    closed = q.closed_intake_plan(spark, data_dir).first()
    assert within["status"] in ("optimal", "infeasible")
    assert closed["status"] in ("optimal", "infeasible")
    open_run = planning_run(spark, data_dir)
    closed_run = planning_run(spark, data_dir, possibilita_abertura_novas_turmas=0)
    if closed["status"] == "optimal" and closed_run.max_serie == open_run.max_serie:
        # with the same grade weights, closing intake only removes candidate classes
        assert closed["objective"] <= open_run.plan.objective + 1e-9
