"""Seats for a plan that is already settled in numbers, such that the most people keep their class.

The allocation decides how many applicants each cell (school, grade) admits and
how many classes it opens.  Which classes open, and who sits where, is still
free; so is the choice among applicants who signed up at the same second as the
last one admitted, and whether to open a class whose seats are worth exactly
what it costs.  Each cell's classes are filled in one small task that sees
only counts: blocks of classmates, and people by the class they had.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .allocation import AllocationModel
from .classes import CELL
from .ordering import number_within, store
from .waitlist import priority_order

Block = tuple[int, dict[int, int]]  # size, and members by the class they had


def open_more(rooms: dict[int, int], firm: dict[int, int], tied: dict[int, int], always: set[int], k: int, spare: int) -> tuple[int, tuple[int, ...]]:
    """Which ``k`` classes to open, ``always`` among them, so that most applicants keep theirs: number and classes.

    Of the ``tied`` applicants, ``spare`` are admitted.  For each number of
    classes and of tied applicants kept, the best choice so far is remembered.
    """
    best: dict[tuple[int, int], tuple[int, tuple[int, ...]]] = {(0, 0): (0, ())}
    for c, room in sorted(rooms.items()):
        kept = min(room, firm.get(c, 0))
        more = min(room - kept, tied.get(c, 0))
        new = {} if c in always else dict(best)
        for (n, t), (value, chosen) in best.items():
            key = n + 1, min(spare, t + more)
            if n < k and (key not in new or new[key][0] < value + kept):
                new[key] = value + kept, (*chosen, c)
        best = new
    return max((value + t, chosen) for (n, t), (value, chosen) in best.items() if n == k)


def place_blocks(
    blocks: list[Block], classes: list[int], firm: dict[int, int], tied: dict[int, int], k: int, spare: int, seats: int
) -> tuple[int, list[int], tuple[int, ...]] | None:
    """Put each block in a class and open ``k`` classes so that the most people keep theirs.

    Returns their number, each block's class and the open classes, or None if
    the blocks don't fit.  Goes through all placements, apart from those that
    can't beat the best one found: blocks with the most to keep come first,
    and of classes that nobody had and nobody is in yet only one is tried.
    """
    order = sorted(range(len(blocks)), key=lambda b: (-blocks[b][0], b))
    to_come = [sum(max(blocks[b][1].values(), default=0) for b in order[i:]) for i in range(len(order) + 1)]
    line = sum(min(seats, firm.get(c, 0) + tied.get(c, 0)) for c in classes)
    wanted = {c for _, had in blocks for c in had} | firm.keys() | tied.keys()
    best: tuple[int, list[int], tuple[int, ...]] | None = None
    seen: dict[tuple, int] = {}
    stack: list[tuple[int, dict[int, int], list[int]]] = [(0, {}, [])]  # members kept, people by class, classes so far
    while stack:
        kept, load, placed = stack.pop()
        i = len(placed)
        if best and kept + to_come[i] + line <= best[0]:
            continue
        state = (i, *sorted(load.items()))
        if seen.get(state, -1) >= kept:
            continue
        seen[state] = kept
        if i == len(order):
            rooms = {c: seats - load.get(c, 0) for c in classes}
            more, chosen = open_more(rooms, firm, tied, set(load), k, spare)
            if best is None or kept + more > best[0]:
                by_block = dict(zip(order, placed))
                best = kept + more, [by_block[b] for b in range(len(blocks))], chosen
            continue
        size, had = blocks[order[i]]
        options, fresh = [], False
        for c in classes:
            if load.get(c, 0) + size > seats or (c not in load and len(load) == k):
                continue
            if c not in load and c not in wanted:
                if fresh:
                    continue
                fresh = True
            options.append((had.get(c, 0), c))
        for gain, c in sorted(options, key=lambda o: (o[0], -o[1])):  # the best comes off the stack first
            stack.append((kept + gain, {**load, c: load.get(c, 0) + size}, [*placed, c]))
    return best


_SEATS = "escola_id bigint, serie_id bigint, n bigint, cluster bigint, turma_id bigint, firmes bigint, empatados bigint, livres bigint"


def _fill_cell(seats: int):
    """One row per block with its class, and one per open class: applicants who keep it, and seats for others."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        part = dict(tuple(rows.groupby("kind")))
        classes = sorted(part["class"]["turma_id"].astype(int)) if "class" in part else []
        sizes = {int(r.cluster): int(r.a) for r in part["block"].itertuples()} if "block" in part else {}
        had: dict[int, dict[int, int]] = {c: {} for c in sizes}
        for r in part["had"].itertuples() if "had" in part else ():
            had[int(r.cluster)][int(r.turma_id)] = int(r.a)
        best = None
        for option in part["option"].itertuples():
            n, k = int(option.n), int(option.a)
            line = part["line"][part["line"]["n"] == n] if "line" in part else pd.DataFrame(columns=rows.columns)
            spare = n - int(line["a"].sum())
            own = line[line["turma_id"].notna()]
            firm, tied = (dict(zip(own["turma_id"].astype(int), own[c].astype(int))) for c in "ab")
            found = place_blocks([(sizes[c], had[c]) for c in sizes], classes, firm, tied, k, spare, seats)
            if found and (best is None or found[0] > best[0][0]):
                best = found, n, spare, firm, tied
        (_, placed, chosen), n, spare, firm, tied = best
        out = [(*key, n, cluster, c, None, None, None) for cluster, c in zip(sizes, placed)]
        for c in chosen:
            room = seats - sum(size for size, at in zip(sizes.values(), placed) if at == c)
            kept = min(room, firm.get(c, 0))
            more = min(room - kept, tied.get(c, 0), spare)
            spare -= more
            out.append((*key, n, None, c, kept, more, room - kept - more))
        return pd.DataFrame(out, columns=[c.split()[0] for c in _SEATS.split(", ")]).astype("Int64")

    return run


def equal_choices(model: AllocationModel, choices: DataFrame, money: int) -> DataFrame:
    """Per cell the numbers ``n`` of applicants and ``k`` of classes with the plan's value: ``choices``, and
    the same with classes whose seats are worth just as much as an open class takes off, if ``money`` pays for all of them."""
    own = choices.select(*CELL, "n", F.col("abertas").alias("k"))
    even = model.chunks.where(F.col("flag") & (F.col("sum_av") == F.lit(model.class_penalty).cast("decimal(38,0)")))
    price = F.lit(model.settings.custo_aluno) * F.col("cnt") + F.lit(model.settings.class_cost)
    if money < 0 or (even.agg(F.sum(price)).first()[0] or 0) > money:
        return own
    so_far = Window.partitionBy(*CELL).orderBy("q")
    more = even.select(*CELL, F.sum("cnt").over(so_far).alias("_n"), F.row_number().over(so_far).alias("_k"))
    return own.unionByName(own.join(more, CELL).select(*CELL, (F.col("n") + F.col("_n")).alias("n"), (F.col("k") + F.col("_k")).alias("k")))


def seats_keeping_most(
    options: DataFrame, blocks: DataFrame, enrolled: DataFrame, ranked: DataFrame, classes: DataFrame, before: DataFrame, seats: int
) -> DataFrame:
    """Every seated person with their class: ``origem, id, turma_id``.

    ``options`` are the cells' equally good numbers (:func:`equal_choices`),
    ``ranked`` the waiting lists, ``before`` the seats people have now.
    """
    home = before.join(classes.select("turma_id", *CELL), "turma_id").withColumnRenamed("turma_id", "_had")
    had = lambda people, origin: people.join(home.where(F.col("origem") == origin).select("id", *CELL, "_had"), ["id", *CELL], "left")
    none = F.lit(None).cast("bigint")

    def rows(df: DataFrame, kind: str, **given) -> DataFrame:
        return df.select(*CELL, F.lit(kind).alias("kind"), *[given.get(c, none).cast("bigint").alias(c) for c in ("n", "cluster", "turma_id", "a", "b")])

    time = F.coalesce(F.col("rank_inscricao"), F.lit(0))
    waiting = ranked.select("id", *CELL, "posicao", "rank_inscricao").withColumn("_time", time)
    last = options.join(waiting.select(*CELL, F.col("posicao").alias("n"), F.col("_time").alias("_last")), [*CELL, "n"])
    # the published classes hold few of those waiting; the others need no look at the seats people have
    reached = waiting.join(store(last.select(*CELL, "n", "_last")), CELL).where(F.col("_time") >= F.col("_last"))
    in_line = store(had(reached, "formulario"))
    firm = F.col("_time") > F.col("_last")
    line = in_line.groupBy(*CELL, "n", "_had").agg(F.count(F.when(firm, 1)).alias("_firm"), F.count(F.when(~firm, 1)).alias("_tied"))
    members = had(enrolled.select("id", *CELL, "cluster"), "matriculado")
    wishes = members.where(F.col("_had").isNotNull()).groupBy(*CELL, "cluster", "_had").agg(F.count(F.lit(1)).alias("_n"))
    cells = rows(options, "option", n=F.col("n"), a=F.col("k"))
    for part in (
        rows(classes, "class", turma_id=F.col("turma_id")).join(options.select(*CELL).distinct(), CELL, "left_semi"),
        rows(blocks, "block", cluster=F.col("cluster"), a=F.col("tamanho")),
        rows(wishes, "had", cluster=F.col("cluster"), turma_id=F.col("_had"), a=F.col("_n")),
        rows(line, "line", n=F.col("n"), turma_id=F.col("_had"), a=F.col("_firm"), b=F.col("_tied")),
    ):
        cells = cells.unionByName(part)
    filled = store(cells.groupBy(*CELL).applyInPandas(_fill_cell(seats), _SEATS))

    by_block = filled.where(F.col("cluster").isNotNull()).select(*CELL, "cluster", "turma_id")
    placed = enrolled.join(by_block, [*CELL, "cluster"]).select(F.lit("matriculado").alias("origem"), "id", "turma_id")

    opened = filled.where(F.col("cluster").isNull())
    chosen = opened.select(*CELL, "n").distinct()
    admitted = in_line.join(chosen, [*CELL, "n"]).withColumn("_firm", firm)
    # those who keep their class, up to its seats, in waiting-list order; a class has few former members
    order = Window.partitionBy("_had", "_firm").orderBy("posicao")
    quota = opened.select(F.col("turma_id").alias("_had"), "firmes", "empatados")
    own = admitted.where(F.col("_had").isNotNull()).withColumn("_place", F.row_number().over(order)).join(quota, "_had")
    keep = store(own.where(F.col("_place") <= F.when(F.col("_firm"), F.col("firmes")).otherwise(F.col("empatados"))).select("id", F.col("_had").alias("turma_id")))
    # the others take the seats left, one after another
    pinned: list[DataFrame] = []
    others = number_within(admitted.join(keep, "id", "left_anti"), CELL, priority_order(), "_seat", pinned=pinned)
    free = opened.where(F.col("livres") > 0).withColumn("_free", F.explode(F.sequence(F.lit(1).cast("bigint"), "livres")))
    free = number_within(free.select(*CELL, "turma_id", "_free"), CELL, [F.col("turma_id"), F.col("_free")], "_seat", pinned=pinned)
    kept_by_cell = opened.groupBy(*CELL).agg((F.max("n") - F.sum(F.col("firmes") + F.col("empatados"))).alias("_others"))
    rest = others.join(kept_by_cell, CELL).where(F.col("_seat") <= F.col("_others")).join(free, [*CELL, "_seat"]).select("id", "turma_id")
    result = store(placed.unionByName(keep.unionByName(rest).select(F.lit("formulario").alias("origem"), "id", "turma_id")))
    for frame in pinned:
        frame.unpersist()
    return result
