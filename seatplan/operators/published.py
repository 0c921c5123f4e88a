"""Plans after publication: seats of past runs, what changed since, and what can be offered now.

Coordinators edit published plans by hand, so nothing here relies on the
allocation rules.  A *seat* is one person's place in one run: ``execucao_id,
origem, id, turma_id``, with ``origem`` 'matriculado' for enrolled students and
'formulario' for applicants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.parameters import RunSettings
from ..sources.tables import CONTACT_COLUMNS
from .classes import CELL
from .ordering import number_within
from .waitlist import priority_order

PERSON = ["origem", "id"]


def all_seats(pub_alunos: DataFrame, pub_formulario: DataFrame) -> DataFrame:
    """Seats of every run; a person listed again in a run keeps the seat of the lowest ``linha_id``."""
    rows = pub_alunos.select(
        "execucao_id", F.lit("matriculado").alias("origem"), F.col("aluno_id").alias("id"), "linha_id", "turma_id"
    ).unionByName(
        pub_formulario.select("execucao_id", F.lit("formulario").alias("origem"), F.col("formulario_id").alias("id"), "linha_id", "turma_id")
    )
    return rows.groupBy("execucao_id", *PERSON).agg(F.min_by("turma_id", "linha_id").alias("turma_id"))


def newest_runs(execucao: DataFrame, n: int = 1) -> list[tuple]:
    """``execucao_id`` and ``publicada_em`` of the ``n`` newest complete runs, newest first."""
    complete = execucao.where(F.col("completa") == 1).orderBy(F.col("execucao_id").desc()).limit(n)
    return [tuple(r) for r in complete.select("execucao_id", "publicada_em").collect()]


def seats_of(seats: DataFrame, run: tuple | None) -> DataFrame:
    """One run's seats; none without a run."""
    return seats.where(F.col("execucao_id") == F.lit(run[0]) if run else F.lit(False)).drop("execucao_id")


def size_balance(seats: DataFrame, pub_turmas: DataFrame) -> DataFrame:
    """How evenly each cell's open classes are filled, and the fewest moves that leave no two more than one apart.

    Even sizes are ``q`` and ``q + 1``.  Everyone beyond ``q`` has to leave a
    class, but for one person in as many of these classes as have ``q + 1``.
    """
    sizes = seats.groupBy("turma_id").agg(F.count(F.lit(1)).alias("n")).join(pub_turmas.select("turma_id", *CELL), "turma_id")
    cells = sizes.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("turmas"), F.sum("n").alias("alunos"), F.min("n").alias("menor"), F.max("n").alias("maior")
    )
    q = F.expr("alunos div turmas")
    beyond = sizes.join(cells, CELL).where(F.col("n") > q).groupBy(*CELL).agg(
        F.sum(F.col("n") - q).alias("_beyond"), F.count(F.lit(1)).alias("_larger")
    )
    moves = F.col("_beyond") - F.least("_larger", F.col("alunos") % F.col("turmas"))
    return cells.join(beyond, CELL, "left").select(
        *CELL, "turmas", "alunos", "menor", "maior", (F.col("maior") - F.col("menor")).alias("diferenca"), F.coalesce(moves, F.lit(0)).alias("mudancas")
    )


def contacts_of(aluno: DataFrame, formulario: DataFrame, columns: list[str]) -> DataFrame:
    """Each person's ``columns``; sign-up forms are exported repeatedly, and repeated rows are copies."""
    return aluno.select(F.lit("matriculado").alias("origem"), "id", *columns).unionByName(
        formulario.select(F.lit("formulario").alias("origem"), "id", *columns).dropDuplicates(["id"])
    )


def compare_plans(before: DataFrame, after: DataFrame, people: DataFrame, pub_turmas: DataFrame) -> DataFrame:
    """People whose class differs between two plans, or who have a seat in only one, with their contacts."""
    old, new = before.select(*PERSON, F.col("turma_id").alias("turma_antes")), after.select(*PERSON, F.col("turma_id").alias("turma_depois"))
    changed = old.join(new, PERSON, "full").where(~F.col("turma_antes").eqNullSafe(F.col("turma_depois")))
    change = F.when(F.col("turma_antes").isNull(), "entrou").when(F.col("turma_depois").isNull(), "saiu").otherwise("trocou")
    names = pub_turmas.select(F.col("turma_id").alias("turma_depois"), F.col("nome").alias("nome_turma"))
    return changed.join(names, "turma_depois", "left").join(people, PERSON, "left").select(
        *PERSON, change.alias("mudanca"), "turma_antes", "turma_depois", "nome_turma", *[c for c in people.columns if c not in PERSON]
    )


def leavers(desistencia: DataFrame, published_at) -> DataFrame:
    """Students who left after a plan was published, once each."""
    gone = desistencia.where(F.col("saiu_em") > F.lit(published_at).cast("timestamp_ntz"))
    return gone.select(F.lit("matriculado").alias("origem"), F.col("aluno_id").alias("id")).distinct()


def offer_freed_seats(
    seats: DataFrame, left: DataFrame, pub_turmas: DataFrame, applicants: DataFrame, settings: RunSettings, pinned: list[DataFrame] | None = None
) -> DataFrame:
    """The applicants in line for seats that students who left have freed, per cell in waiting-list order.

    A class offers one seat for each student who left it, as far as that keeps
    it within its size.
    """
    gone = seats.join(left.withColumn("_left", F.lit(1)), PERSON, "left")
    per_class = gone.groupBy("turma_id").agg(F.count("_left").alias("_freed"), (F.count(F.lit(1)) - F.count("_left")).alias("_stay"))
    room = F.greatest(F.lit(0), F.least("_freed", F.lit(settings.qtd_max_alunos) - F.col("_stay")))
    offers = per_class.join(pub_turmas, "turma_id").groupBy(*CELL).agg(F.sum(room).alias("_seats")).where(F.col("_seats") > 0)
    seated = seats.where(F.col("origem") == "formulario").select("id")
    waiting = applicants.join(seated, "id", "left_anti").join(offers.select(*CELL), CELL, "left_semi")
    line = number_within(waiting, CELL, priority_order(), "ordem", pinned=pinned)
    return line.join(offers, CELL).where(F.col("ordem") <= F.col("_seats")).drop("_seats")


def review_plans(
    runs: DataFrame, seats: DataFrame, pub_turmas: DataFrame, enrolled: DataFrame, applicants: DataFrame, applicants_total: int, settings: RunSettings
) -> DataFrame:
    """Value, cost and rule breaches of every run in ``runs`` (``execucao_id``), in one pass over all seats.

    Value and cost are those that the allocation maximises and bounds, with the
    published classes as candidates.  Values are summed as whole numbers, as
    the allocation does.  People on no roster count only as ``desconhecidos``.
    """
    m, n = settings.qtd_max_alunos, max(applicants_total, 1)
    top = 1 + (pub_turmas.agg(F.max("serie_id")).first()[0] or 0)
    rank = F.lit(n).cast("bigint")
    people = enrolled.select(F.lit("matriculado").alias("origem"), "id", *CELL, "cluster", rank.alias("_rank")).unionByName(
        applicants.select(
            F.lit("formulario").alias("origem"), "id", *CELL, F.lit(None).cast("bigint").alias("cluster"),
            F.coalesce(F.col("rank_inscricao"), F.lit(0)).cast("bigint").alias("_rank"),
        )
    )
    home = pub_turmas.select("turma_id", *[F.col(c).alias(f"_{c}") for c in CELL])
    known = F.col("_rank").isNotNull()
    there = (F.col("escola_id") == F.col("_escola_id")) & (F.col("serie_id") == F.col("_serie_id"))
    worth = (100 * F.col("_rank") * (F.lit(top) - F.col("serie_id")) + F.lit(5 * top * n)).cast("decimal(38,0)")
    # all seats of a class, or of a block, meet only as counts; a class has at most one row per task and school grade
    placed = seats.join(runs.select("execucao_id"), "execucao_id", "left_semi").join(people, PERSON, "left").join(home, "turma_id", "left")
    is_enrolled = F.col("origem") == "matriculado"
    classes = placed.groupBy("execucao_id", "turma_id").agg(
        F.count(F.when(~known, 1)).alias("desconhecidos"),
        F.count(F.when(known & is_enrolled, 1)).alias("seated_enrolled"),
        F.count(F.when(known & ~is_enrolled, 1)).alias("seated_applicants"),
        F.count(F.when(known & ~F.coalesce(there, F.lit(False)), 1)).alias("fora_da_celula"),
        F.sum(F.when(known, worth)).alias("_value"),
    )
    here = F.col("seated_enrolled") + F.col("seated_applicants")
    totals = classes.groupBy("execucao_id").agg(
        *[F.sum(c).alias(c) for c in ("desconhecidos", "seated_enrolled", "seated_applicants", "fora_da_celula", "_value")],
        F.count(F.when(here > 0, 1)).alias("open_classes"),
        F.count(F.when(here > m, 1)).alias("turmas_lotadas"),
    )
    blocks = placed.where(known & is_enrolled).groupBy("execucao_id", *CELL, "cluster").agg(
        (F.min("turma_id") < F.max("turma_id")).alias("_split")
    )
    split = blocks.groupBy("execucao_id").agg(F.count(F.when(F.col("_split"), 1)).alias("blocos_divididos"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    seated = zero("seated_enrolled") + zero("seated_applicants")
    cost = F.lit(settings.custo_aluno) * seated + F.lit(settings.class_cost) * zero("open_classes")
    value = F.coalesce(F.col("_value"), F.lit(0)) - zero("open_classes").cast("decimal(20,0)") * F.lit(5 * top * n * m)
    return runs.join(totals, "execucao_id", "left").join(split, "execucao_id", "left").select(
        "execucao_id",
        (value.cast("double") / F.lit(float(500 * top * n))).alias("objective"),
        *[zero(c).alias(c) for c in ("seated_enrolled", "seated_applicants", "open_classes")],
        cost.alias("total_cost"),
        zero("desconhecidos").alias("desconhecidos"),
        (F.lit(enrolled.count()) - zero("seated_enrolled")).alias("sem_turma"),
        *[zero(c).alias(c) for c in ("blocos_divididos", "fora_da_celula", "turmas_lotadas")],
        (cost > settings.limite_custo).alias("acima_do_orcamento"),
    )


def next_year_tables(
    seats: DataFrame, pub_turmas: DataFrame, desistencia: DataFrame, aluno: DataFrame, formulario: DataFrame
) -> dict[str, DataFrame]:
    """Next year's ``aluno``, ``turma`` and ``formulario_inscricao``, from the seats of the plan that takes effect.

    An admitted applicant's new id is their form's number counted from above the
    largest student id.  It depends on the tables alone, so a rerun gives the
    same ids, and needs no numbering of the rows.
    """
    top = aluno.agg(F.max("id")).first()[0] or 0
    first = formulario.agg(F.min("id")).first()[0] or 0
    details = ["nome", "cpf", *CONTACT_COLUMNS]
    gone = desistencia.select(F.lit("matriculado").alias("origem"), F.col("aluno_id").alias("id")).distinct()
    admitted = seats.where(F.col("origem") == "formulario").select("id")
    # most forms aren't admitted; their contacts needn't be sorted and joined
    forms = formulario.join(admitted, "id", "left_semi")
    people = seats.join(gone, PERSON, "left_anti").join(contacts_of(aluno, forms, details), PERSON)
    new_id = F.when(F.col("origem") == "matriculado", F.col("id")).otherwise(F.col("id") - F.lit(first) + F.lit(top + 1))
    unknown = F.lit(None).cast("int")
    students = people.select(
        "origem", F.col("id").alias("id_anterior"), new_id.alias("id"), "nome", "cpf", "turma_id",
        unknown.alias("reprova"), unknown.alias("continua"), *CONTACT_COLUMNS,
    )
    return {
        "aluno": students,
        "turma": pub_turmas.select("turma_id", *CELL).join(students.select("turma_id"), "turma_id", "left_semi"),
        "formulario_inscricao": formulario.join(admitted, "id", "left_anti").select(*formulario.columns),
    }


def retention(historico: DataFrame) -> DataFrame:
    """Students of each school and entry year who were still there after one, two and more years without a break."""
    last = historico.agg(F.max("ano")).first()[0] or 0
    year = historico.groupBy("aluno_id", "ano").agg(F.min_by(F.struct("escola_id", "continua"), "historico_id").alias("_y"))
    # a student has one row per calendar year, so the set below is short
    students = year.groupBy("aluno_id").agg(
        F.min(F.struct("ano", "_y.escola_id")).alias("_entry"), F.collect_set(F.when(F.col("_y.continua") == 1, F.col("ano"))).alias("_stayed")
    )
    entry = F.col("_entry.ano")
    first_missed = F.array_min(F.array_except(F.sequence(entry, F.lit(last + 1)), "_stayed"))
    groups = students.groupBy(F.col("_entry.escola_id").alias("escola_id"), entry.alias("ano_entrada"), (first_missed - entry).alias("_years")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    spans = groups.withColumn("anos", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(last + 1) - F.col("ano_entrada"))))
    counts = spans.groupBy("escola_id", "ano_entrada", "anos").agg(
        F.sum("_n").alias("alunos"), F.sum(F.when(F.col("_years") >= F.col("anos"), F.col("_n")).otherwise(0)).alias("ficaram")
    )
    return counts.withColumn("taxa", F.col("ficaram") / F.col("alunos"))


def seat_history(runs: DataFrame, seats: DataFrame, desistencia: DataFrame) -> DataFrame:
    """Who held a seat in which class from when to when: ``desde`` included, ``ate`` excluded, or NULL while it lasts.

    A run's seats hold until the next run is published; a student's end when
    they leave.  Spans of a person in one class that follow each other are one.
    """
    order = Window.orderBy("publicada_em", "execucao_id")  # a row for each run ever published
    spans = seats.join(runs.select("execucao_id", F.col("publicada_em").alias("desde"), F.lead("publicada_em").over(order).alias("_next")), "execucao_id")
    notices = desistencia.select(F.lit("matriculado").alias("origem"), F.col("aluno_id").alias("id"), "saiu_em").dropna()
    left = spans.join(notices, PERSON, "left").groupBy(*PERSON, "execucao_id", "turma_id", "desde", "_next").agg(
        F.min(F.when(F.col("saiu_em") > F.col("desde"), F.col("saiu_em"))).alias("_left")
    )
    ends = left.withColumn("ate", F.least("_next", "_left")).where(F.col("ate").isNull() | (F.col("desde") < F.col("ate")))
    # a person has at most one span per run
    own = Window.partitionBy(*PERSON).orderBy("desde")
    follows = F.lag("turma_id").over(own).eqNullSafe(F.col("turma_id")) & F.lag("ate").over(own).eqNullSafe(F.col("desde"))
    numbered = ends.withColumn("_new", F.when(follows, 0).otherwise(1)).withColumn("_span", F.sum("_new").over(own))
    return numbered.groupBy(*PERSON, "turma_id", "_span").agg(F.min("desde").alias("desde"), F.max_by("ate", "desde").alias("ate")).drop("_span")
