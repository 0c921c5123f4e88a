"""Small hand-made planning inputs used by several tests.

All people, numbers and dates below are made up for the tests.
"""

from __future__ import annotations

NO_CONTACTS = (None, None, None, None, None)


def params(year=2021, within=0, opening=1, seats=3, acd=1, ped=1, teacher=20, student=10, budget=1000):
    return [
        ("ano_planejamento", str(year)),
        ("otimiza_dentro_do_ano", str(within)),
        ("possibilita_abertura_novas_turmas", str(opening)),
        ("qtd_max_alunos", f" {seats} "),
        ("qtd_professores_acd", str(acd)),
        ("qtd_professores_pedagogico", str(ped)),
        ("custo_professor", str(teacher)),
        ("custo_aluno", str(student)),
        ("limite_custo", str(budget)),
    ]


def golden(budget=1000, **overrides):
    """One school, grades 9 EF and 1 EM offered, 2 EM not; classes of three seats.

    Expected (worked by hand from the rules): at budget 1000 all four
    applicants are admitted, 8 seated, 4 classes, cost 240, value 0.526667;
    at 140 applicants 1 and 3, cost 140, value 0.5; at 130 applicant 1,
    cost 130, value 0.423333; at 119 no plan exists (mandatory cost 120).
    """
    aluno = [
        (1, "Aluno A", "A", 10, 0, 1, *NO_CONTACTS),
        (2, "Aluno B", "B", 10, 0, 1, *NO_CONTACTS),
        (3, "Aluno C", "C", 10, 1, 1, *NO_CONTACTS),
        (4, "Aluno D", "D", 11, 0, 1, *NO_CONTACTS),
        (5, "Aluno E", "E", 11, 1, 1, *NO_CONTACTS),
        (6, "Aluno F", "F", 10, 0, 0, *NO_CONTACTS),
    ]
    forms = [
        (1, "Cand G", "G", 1, 1, 2021, "01/02/2020", *NO_CONTACTS),
        (2, "Cand H", "H", 1, 1, 2020, "02/02/2020", *NO_CONTACTS),
        (3, "Cand I", "I", 1, 1, 2021, "02/02/2020", *NO_CONTACTS),
        (4, "Cand J", "J", 1, 1, 2021, "01/03/2020", *NO_CONTACTS),
        (5, "Cand G", "G", 1, 1, 2021, "05/03/2020", *NO_CONTACTS),
    ]
    p = dict(budget=budget)
    p.update(overrides)
    return {
        "regiao": [(1, "Sul")],
        "escola": [(1, 1)],
        "serie": [(1, "9 EF", 1), (2, "1 EM", 1), (3, "2 EM", 0)],
        "turma": [(10, 1, 1), (11, 1, 2)],
        "aluno": aluno,
        "formulario_inscricao": forms,
        "parametro": params(**p),
    }
