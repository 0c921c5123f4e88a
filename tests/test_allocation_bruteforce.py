"""The allocation against brute force on small random inputs.

The brute force works from the cleaned rosters (which are checked against SQL
elsewhere): per cell it finds the least classes for the blocks by trying
every assignment, lists every (admitted applicants, open classes) choice
allowed by the rules, and tries every combination of cell choices against
the budget.  All rows are made up for the test.
"""

import itertools
import math
import random
from fractions import Fraction

import pytest

from cases import NO_CONTACTS, params
from seatplan.plans.context import PlanningRun


def random_case(seed: int):
    rnd = random.Random(seed)
    seats = rnd.choice([2, 3, 4])
    schools = [1, 2]
    serie = [(1, "6 EF", 1), (2, "7 EF", 1), (3, "8 EF", rnd.choice([0, 1]))]
    turma, tid = [], 10
    for e in schools:
        for g in (1, 2):
            for _ in range(rnd.choice([0, 1, 1, 2])):
                turma.append((tid, e, g))
                tid += 1
    aluno = []
    for i in range(1, rnd.randint(3, 9)):
        cls = rnd.choice(turma)[0] if turma else None
        cpf = rnd.choice(["A", "B", "C", "D", "E", "F", "G", "H", None])
        aluno.append((i, f"Aluno {i}", cpf, cls, rnd.choice([0, 0, 1]), rnd.choice([1, 1, 1, 0]), *NO_CONTACTS))
    forms = []
    for i in range(1, rnd.randint(4, 12)):
        cpf = rnd.choice(["P", "Q", "R", "S", "T", "U", "V", "W", "X", "A", None])
        date = rnd.choice(["01/02/2020", "02/02/2020", "03/02/2020 10:00", "31/02/2020", "", "2020-01-15"])
        forms.append(
            (i, f"Cand {i}", cpf, rnd.choice(schools + [None]), rnd.choice([1, 2, 3]), rnd.choice([2020, 2021]), date, *NO_CONTACTS)
        )
    cs, teacher = rnd.choice([(10, 20), (100, 300), (7, 11)])
    tables = {
        "regiao": [(1, "Sul")],
        "escola": [(1, 1), (2, 1)],
        "serie": serie,
        "turma": turma,
        "aluno": aluno,
        "formulario_inscricao": forms,
        "parametro": params(seats=seats, student=cs, teacher=teacher, budget=10**9),
    }
    return tables


def least_bins(sizes, capacity):
    if not sizes:
        return 0
    if max(sizes) > capacity:
        return None
    for k in range(1, len(sizes) + 1):
        for assign in itertools.product(range(k), repeat=len(sizes)):
            loads = [0] * k
            for s, b in zip(sizes, assign):
                loads[b] += s
            if max(loads) <= capacity:
                return k
    return None


def brute_force(run: PlanningRun, budget: int):
    s = run.settings
    m, cs, ct = s.qtd_max_alunos, s.custo_aluno, s.class_cost
    cand = {}
    for r in run.candidates.collect():
        cand[(r["escola_id"], r["serie_id"])] = cand.get((r["escola_id"], r["serie_id"]), 0) + 1
    if not cand:
        return Fraction(0), 0
    top = max(g for _, g in cand) + 1
    weight = {g: Fraction(top - g, 5 * top) for _, g in cand}
    enrolled, blocks = {}, {}
    for r in run.enrolled.collect():
        key = (r["escola_id"], r["serie_id"])
        enrolled[key] = enrolled.get(key, 0) + 1
        blocks.setdefault(key, {}).setdefault(r["cluster"], 0)
        blocks[key][r["cluster"]] += 1
    total = run.applicants_total
    waiting = {}
    for r in run.applicants.collect():
        if r["escola_id"] is None:
            continue
        w = Fraction(r["rank_inscricao"] or 0, total)
        waiting.setdefault((r["escola_id"], r["serie_id"]), []).append(w)
    if any(key not in cand for key in enrolled):
        return None
    options = []
    for key, k_max in cand.items():
        e = enrolled.get(key, 0)
        k0 = least_bins(list(blocks.get(key, {}).values()), m)
        if k0 is None or k0 > k_max:
            return None
        gains = sorted((w * weight[key[1]] for w in waiting.get(key, [])), reverse=True)
        cell = []
        for n in range(len(gains) + 1):
            k = max(k0, math.ceil((e + n) / m))
            if k > k_max:
                break
            value = e * (weight[key[1]] + Fraction(1, 100)) + sum(gains[:n]) + n * Fraction(1, 100) - Fraction(m, 100) * k
            cell.append((cs * (e + n) + ct * k, value))
        options.append(cell)
    best = None
    for combo in itertools.product(*options):
        cost = sum(c for c, _ in combo)
        if cost <= budget:
            value = sum(v for _, v in combo)
            if best is None or value > best[0]:
                best = (value, cost)
    return best


def check_seats(run, plan):
    seats = run.seats(plan).collect()
    m = run.settings.qtd_max_alunos
    enrolled = {r["cod"]: r for r in run.enrolled.collect()}
    seated = {r["cod"]: r for r in seats}
    assert len(seated) == len(seats)
    assert set(enrolled) <= set(seated)
    cls_cell = {r["turma_id"]: (r["escola_id"], r["serie_id"]) for r in run.candidates.collect()}
    per_class, block_class = {}, {}
    for r in seats:
        assert cls_cell[r["turma_id"]] == (r["escola_id"], r["serie_id"])
        per_class[r["turma_id"]] = per_class.get(r["turma_id"], 0) + 1
    for cod, r in enrolled.items():
        key = (r["escola_id"], r["serie_id"], r["cluster"])
        block_class.setdefault(key, set()).add(seated[cod]["turma_id"])
    assert all(len(v) == 1 for v in block_class.values())
    assert all(v <= m for v in per_class.values())
    assert len(per_class) == plan.open_classes
    assert run.settings.custo_aluno * len(seats) + run.settings.class_cost * len(per_class) == plan.total_cost


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_allocation_matches_brute_force(spark, tables_writer, seed):
    run = PlanningRun(spark, tables_writer(random_case(seed)))
    slack = brute_force(run, 10**12)
    budgets = [10**9]
    if slack is not None:
        # a spread of budgets between the mandatory cost and the unconstrained plan
        low = run.model.mandatory_cost
        budgets += sorted({low, (low + slack[1]) // 2, slack[1] - 1, low - 1})
    for budget in budgets:
        expected = brute_force(run, budget)
        plan = run.allocate(budget)
        if expected is None:
            assert plan.status == "infeasible", (seed, budget)
            continue
        assert plan.status == "optimal", (seed, budget)
        assert plan.objective == pytest.approx(float(expected[0]), abs=1e-9), (seed, budget)
        assert plan.total_cost <= budget
        check_seats(run, plan)
        bounded = run.allocate(budget, mode="bounded")
        assert bounded.total_cost <= budget
        assert bounded.objective <= plan.objective + 1e-9
        assert plan.objective <= bounded.upper_bound + 1e-9
