"""Choosing open classes and seats under capacity, keep-together and budget rules.

The rules (every enrolled person seated, blocks together, at most ``M`` per
open class, ``cs * seated + ct * open <= B``) and the value

    sum over seated of w * g  -  0.01 * sum over open classes of (M - seated)

only link people inside one cell (school, grade); cells are linked by the
budget alone.  Inside a cell, seating the first ``n`` applicants of the
waiting list and opening the fewest classes that hold them is always best, so
a cell's whole choice is one number ``n``:

* the ``k0`` classes the blocks need (exact packing) leave ``f0 = k0*M - E``
  free seats; applicants ``1..f0`` cost one seat each;
* applicants after that come in *chunks* of ``M``, each opening one class.

All values are kept as exact integers scaled by ``U = 500 * S * N``
(``S`` = 1 + largest candidate grade, ``N`` = applicant roster rows): an
enrolled seat is worth ``100 N (S - s) + 5 S N``, an applicant seat
``100 r (S - s) + 5 S N`` (``r`` its sign-up rank), and an open class costs
``5 S N M``.

**Budget not binding.**  Open a chunk's class when its seats are worth more
than the class penalty; chunk values only fall, so this is exact and is a
plain aggregation over chunks.

**Budget binding** (a multiple-choice knapsack over cells):

1. price search - for a price ``p`` per unit of money every chunk decides
   independently, so the Lagrangian bound ``L(p)`` and the money spent are
   one aggregation over the chunk table (evaluated for a grid of prices per
   pass, in Arrow batches);
2. reduction - an option of a cell can only be in an optimal plan if its
   loss against the cell's best at ``p`` is at most ``L(p) - LB``, where
   ``LB`` is the value of the best feasible price plan; almost all options
   and cells drop out;
3. the cells' remaining options are merged pair by pair into one cost/value
   frontier, in rounds of Spark jobs (:mod:`seatplan.operators.frontiers`).

The *bounded* mode stops after step 1 and reports the feasible plan with the
proven bound ``L(p)``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.parameters import RunSettings
from .classes import CELL
from .frontiers import choose_within
from .ordering import keep, number_within, store
from .rosters import applicant_code

DEC = T.DecimalType(38, 0)


@dataclass
class AllocationModel:
    """Everything the allocation needs, per cell and per chunk."""

    settings: RunSettings
    max_serie: int
    applicants_total: int
    scale: int
    cells: DataFrame
    seatable: DataFrame
    chunks: DataFrame
    mandatory_cost: int | None
    mandatory_value: int | None
    oversized_blocks: int
    short_cells: int
    enrolled_total: int
    searches: dict[int, dict] = field(default_factory=dict)

    @property
    def class_penalty(self) -> int:
        return 5 * self.max_serie * max(self.applicants_total, 1) * self.settings.qtd_max_alunos

    @cached_property
    def unlimited(self) -> tuple[DataFrame, dict]:
        """The best plan when money is no limit, and its totals."""
        choices = keep(choices_at_price(self, 0.0))
        return choices, _totals(choices)

    @cached_property
    def numbered_chunks(self) -> DataFrame:
        """The chunks with what comes before them in their cell; every budget uses the same."""
        pinned: list[DataFrame] = []
        numbered = store(_numbered_chunks(self, pinned))
        for frame in pinned:
            frame.unpersist()
        return numbered

    @property
    def structurally_feasible(self) -> bool:
        return self.oversized_blocks == 0 and self.short_cells == 0 and self.mandatory_cost is not None


@dataclass
class Allocation:
    """A solved plan: per-cell choices plus totals."""

    status: str
    budget: int
    choices: DataFrame | None
    value_scaled: int | None
    scale: int
    total_cost: int | None
    seated_enrolled: int | None
    seated_applicants: int | None
    open_classes: int | None
    upper_bound: float | None = None

    @property
    def objective(self) -> float | None:
        return None if self.value_scaled is None else self.value_scaled / self.scale


def build_model(
    settings: RunSettings,
    max_serie: int,
    applicants_total: int,
    cell_classes: DataFrame,
    enrolled: DataFrame,
    packing: DataFrame,
    ranked: DataFrame,
) -> AllocationModel:
    """Assemble the per-cell table and the chunk table of seatable applicants."""
    m, cs, ct = settings.qtd_max_alunos, settings.custo_aluno, settings.class_cost
    s_top, n_all = max_serie, max(applicants_total, 1)
    enrolled_per_cell = enrolled.where(F.col("escola_id").isNotNull()).groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("E")
    )
    cells = (
        cell_classes.select(*CELL, F.col("candidatas"), "primeira_turma")
        .join(enrolled_per_cell, CELL, "left")
        .join(packing.select(*CELL, "k0"), CELL, "left")
        .withColumn("E", F.coalesce(F.col("E"), F.lit(0)).cast("bigint"))
        .withColumn("k0", F.when(F.col("E") == 0, F.lit(0)).otherwise(F.col("k0")).cast("bigint"))
        .withColumn(
            "enrolled_seat",
            F.lit(100 * n_all) * (F.lit(s_top) - F.col("serie_id")) + F.lit(5 * s_top * n_all),
        )
        .withColumn("free0", F.col("k0") * F.lit(m) - F.col("E"))
        .withColumn("seat_limit", F.col("free0") + (F.col("candidatas") - F.col("k0")) * F.lit(m))
        .withColumn("mand_cost", F.lit(cs) * F.col("E") + F.lit(ct) * F.col("k0"))
        .withColumn(
            "mand_value",
            F.col("E").cast(DEC) * F.col("enrolled_seat").cast(DEC)
            - F.col("k0").cast(DEC) * F.lit(5 * s_top * n_all * m).cast(DEC),
        )
    )
    cells = keep(cells)

    summary = cells.agg(
        F.sum(F.when(F.col("k0").isNotNull() & (F.col("k0") > F.col("candidatas")), 1).otherwise(0)).alias("short"),
        F.sum(F.col("mand_cost").cast(DEC)).alias("cost"),
        F.sum("mand_value").alias("value"),
        F.sum(F.when(F.col("k0").isNull(), 1).otherwise(0)).alias("unpacked"),
        F.sum("E").alias("E"),
    ).first()
    unpacked = int(summary["unpacked"] or 0)
    oversized = packing.where(F.col("k0").isNull()).count() if unpacked else 0
    feasible_shape = unpacked == 0
    mand_cost = int(summary["cost"]) if feasible_shape and summary["cost"] is not None else (0 if feasible_shape else None)
    mand_value = int(summary["value"]) if feasible_shape and summary["value"] is not None else (0 if feasible_shape else None)

    applicant_seat = F.lit(100) * F.coalesce(F.col("rank_inscricao"), F.lit(0)) * (
        F.lit(s_top) - F.col("serie_id")
    ) + F.lit(5 * s_top * n_all)
    joined = ranked.select(applicant_code().alias("cod"), "id", *CELL, "posicao", applicant_seat.cast("bigint").alias("av")).join(
        cells.select(*CELL, "free0", "seat_limit").where(F.col("free0").isNotNull()), CELL, "inner"
    )
    seatable = joined.where(F.col("posicao") <= F.col("seat_limit")).withColumn(
        "q",
        F.when(F.col("posicao") <= F.col("free0"), -F.expr(f"(free0 - posicao) div {m}")).otherwise(
            F.expr(f"(posicao - free0 - 1) div {m}") + F.lit(1)
        ),
    )
    chunks = seatable.groupBy(*CELL, "q").agg(
        (F.max("q") > 0).alias("flag"),
        F.count(F.lit(1)).alias("cnt"),
        F.sort_array(F.collect_list("av"), asc=False).alias("gains"),
        F.sum(F.col("av").cast(DEC)).alias("sum_av"),
    )
    chunks = store(chunks)
    return AllocationModel(
        settings=settings,
        max_serie=s_top,
        applicants_total=applicants_total,
        scale=500 * s_top * n_all,
        cells=cells,
        seatable=seatable,
        chunks=chunks,
        mandatory_cost=mand_cost,
        mandatory_value=mand_value,
        oversized_blocks=oversized,
        short_cells=int(summary["short"] or 0),
        enrolled_total=int(summary["E"] or 0),
    )


# --------------------------------------------------------------------------
# Chunk decisions at a price
# --------------------------------------------------------------------------


def _flatten(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    lengths = pdf["gains"].map(len).to_numpy()
    rows = len(pdf)
    if rows and lengths.sum():
        values = np.concatenate([np.asarray(g, dtype=np.float64) for g in pdf["gains"]])
    else:
        values = np.zeros(0)
    row_of = np.repeat(np.arange(rows), lengths)
    return values, row_of, lengths, rows


def _decide(values, row_of, rows, flags, price, cs, ct, penalty):
    d = values - price * cs
    positive = d > 0
    pos = np.bincount(row_of, weights=np.where(positive, d, 0.0), minlength=rows)
    cnt = np.bincount(row_of, weights=positive.astype(np.float64), minlength=rows)
    gain = np.bincount(row_of, weights=np.where(positive, values, 0.0), minlength=rows)
    fee = penalty + price * ct
    take = (~flags) | (pos > fee)
    contrib = np.where(take, np.where(flags, pos - fee, pos), 0.0)
    return take, contrib, cnt, gain


def _price_pass(model: AllocationModel, prices: list[float]) -> list[dict]:
    """For each price: summed chunk contributions, money spent and value of the chunk choices."""
    cs, ct, penalty = model.settings.custo_aluno, model.settings.class_cost, model.class_penalty

    def run(batches):
        for pdf in batches:
            values, row_of, _, rows = _flatten(pdf)
            flags = pdf["flag"].to_numpy().astype(bool)
            out = []
            for i, price in enumerate(prices):
                take, contrib, cnt, gain = _decide(values, row_of, rows, flags, price, cs, ct, penalty)
                spend = float(np.sum(np.where(take, cs * cnt + ct * flags, 0.0)))
                value = float(np.sum(np.where(take, gain - penalty * flags, 0.0)))
                out.append((i, float(contrib.sum()), spend, value))
            yield pd.DataFrame(out, columns=["i", "contrib", "spend", "value"])

    schema = "i int, contrib double, spend double, value double"
    rows = (
        model.chunks.select("flag", "gains")
        .mapInPandas(run, schema)
        .groupBy("i")
        .agg(F.sum("contrib").alias("contrib"), F.sum("spend").alias("spend"), F.sum("value").alias("value"))
        .collect()
    )
    by_i = {r["i"]: r for r in rows}
    result = []
    for i, price in enumerate(prices):
        r = by_i.get(i)
        contrib = r["contrib"] if r else 0.0
        spend = r["spend"] if r else 0.0
        value = r["value"] if r else 0.0
        result.append({"price": price, "contrib": contrib, "spend": spend, "value": value})
    return result


def choices_at_price(model: AllocationModel, price: float = 0.0) -> DataFrame:
    """Per cell the applicants admitted, classes opened, cost and exact value when each chunk decides at ``price``.

    At price 0 this is the best plan of every cell when the budget does not bind.
    """
    cs, ct, penalty = model.settings.custo_aluno, model.settings.class_cost, model.class_penalty

    def run(batches):
        for pdf in batches:
            values, row_of, lengths, rows = _flatten(pdf)
            flags = pdf["flag"].to_numpy().astype(bool)
            take, _, cnt, _ = _decide(values, row_of, rows, flags, price, cs, ct, penalty)
            admitted = np.where(take, cnt, 0).astype(np.int64)
            # exact value of the admitted prefix of each chunk
            exact = []
            for g, k in zip(pdf["gains"], admitted):
                exact.append(Decimal(int(np.asarray(g[:k], dtype=object).sum())) if k else Decimal(0))
            yield pd.DataFrame(
                {
                    "escola_id": pdf["escola_id"],
                    "serie_id": pdf["serie_id"],
                    "n": admitted,
                    "extra": (take & flags & (admitted > 0)).astype(np.int64),
                    "gain": exact,
                }
            )

    schema = "escola_id bigint, serie_id bigint, n bigint, extra bigint, gain decimal(38,0)"
    per_chunk = model.chunks.select(*CELL, "flag", "gains").mapInPandas(run, schema)
    per_cell = per_chunk.groupBy(*CELL).agg(
        F.sum("n").alias("n"), F.sum("extra").alias("extra"), F.sum("gain").alias("gain")
    )
    return _cell_totals(model, per_cell)


def _cell_totals(model: AllocationModel, per_cell: DataFrame) -> DataFrame:
    """Join chosen (n, extra classes, applicant gain) to the cells and add cost and value."""
    cs, ct = model.settings.custo_aluno, model.settings.class_cost
    penalty = model.class_penalty
    full = model.cells.join(per_cell, CELL, "left").select(
        *CELL,
        "E",
        "candidatas",
        "k0",
        "primeira_turma",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        (F.col("k0") + F.coalesce(F.col("extra"), F.lit(0))).cast("bigint").alias("abertas"),
        "mand_value",
        F.coalesce(F.col("gain"), F.lit(0)).cast(DEC).alias("gain"),
    )
    return full.withColumn(
        "cost", F.lit(cs) * (F.col("E") + F.col("n")) + F.lit(ct) * F.col("abertas")
    ).withColumn(
        "value",
        F.col("mand_value") + F.col("gain") - (F.col("abertas") - F.col("k0")).cast(DEC) * F.lit(penalty).cast(DEC),
    ).drop("mand_value", "gain")


def _totals(choices: DataFrame) -> dict:
    row = choices.agg(
        F.sum(F.col("cost").cast(DEC)).alias("cost"),
        F.sum("value").alias("value"),
        F.sum("E").alias("E"),
        F.sum("n").alias("n"),
        F.sum("abertas").alias("k"),
    ).first()
    return {
        "cost": int(row["cost"] or 0),
        "value": int(row["value"] or 0),
        "E": int(row["E"] or 0),
        "n": int(row["n"] or 0),
        "k": int(row["k"] or 0),
    }


def _infeasible(model: AllocationModel, budget: int) -> Allocation:
    return Allocation("infeasible", budget, None, None, model.scale, None, None, None, None, None)


def _finish(model: AllocationModel, budget: int, choices: DataFrame, status: str, upper: float | None = None) -> Allocation:
    choices = keep(choices)
    t = _totals(choices)
    return Allocation(
        status, budget, choices, t["value"], model.scale, t["cost"], t["E"], t["n"], t["k"],
        upper if upper is not None else None,
    )


# --------------------------------------------------------------------------
# Solving
# --------------------------------------------------------------------------


def search_prices(model: AllocationModel, budgets: list[int], grid: int = 100) -> None:
    """For every budget, narrow down the price where spending meets it until it is isolated; keep the best bound and plan seen.

    What the chunks choose at a price doesn't depend on the budget, so each
    pass over them serves all budgets.  ``ends`` has the last prices whose plans
    cost too much and little enough: between them only options that tie at the
    critical price change sides.  Results go to ``model.searches``.
    """
    cs, ct, m = model.settings.custo_aluno, model.settings.class_cost, model.settings.qtd_max_alunos
    c0, v0 = model.mandatory_cost, model.mandatory_value
    top = model.chunks.agg(F.max(F.element_at("gains", 1)).alias("g")).first()["g"] or 0
    # above this price no applicant seat and no class is worth its money
    high = max(float(top) / cs if cs > 0 else 0.0, float(top) * m / ct if ct > 0 else 0.0) * 1.000001 + 1.0
    ends = {b: (0.0, high) for b in budgets if b not in model.searches}
    points: list[dict] = []
    searching = set(ends)
    while searching:
        spans = {ends[b] for b in searching}
        each = max(12, grid // len(spans))  # many budgets share a pass's prices
        points += _price_pass(model, sorted({low + (high - low) * i / (each - 1) for low, high in spans for i in range(each)}))
        for b in list(searching):
            over = [p["price"] for p in points if c0 + p["spend"] > b]
            under = [p["price"] for p in points if c0 + p["spend"] <= b]
            if over and under:
                low = max(over)
                high = min([p for p in under if p >= low], default=low)
                searching -= {b} if high - low <= 1e-11 * high or (low, high) == ends[b] else set()
                ends[b] = low, high
            else:
                searching.remove(b)
    for b in ends:
        bound = lambda p: p["price"] * (b - c0) + v0 + p["contrib"]
        lowest = min(points, key=bound)
        values = [v0 + p["value"] for p in points if c0 + p["spend"] <= b]
        model.searches[b] = {"price": lowest["price"], "bound": bound(lowest), "value": max(values, default=None), "ends": ends[b]}


def _fill_ties(model: AllocationModel, budget: int, ends: tuple[float, float]) -> DataFrame:
    """The affordable plan next to the critical price, with tied cells upgraded in a fixed order while money lasts.

    Every cell stands at one of its best choices for the critical price, so
    the money left over, less than one cell's upgrade costs, is all that
    separates the plan from the bound.
    """
    rich, poor = choices_at_price(model, ends[0]), keep(choices_at_price(model, ends[1]))
    left = budget - _totals(poor)["cost"]
    more = rich.join(poor.select(*CELL, F.col("cost").alias("_poor")), CELL).withColumn("_more", F.col("cost") - F.col("_poor"))
    pinned: list[DataFrame] = [poor]
    in_order = number_within(
        more.where(F.col("_more") > 0), [], [F.col(c) for c in CELL], "_place", sum_cols={"_spent": F.col("_more")}, pinned=pinned
    )
    upgraded = store(in_order.where(F.col("_spent") <= left).select(*poor.columns))
    plan = store(poor.join(upgraded.select(*CELL), CELL, "left_anti").unionByName(upgraded))
    for frame in pinned:
        frame.unpersist()
    return plan


def _numbered_chunks(model: AllocationModel, pinned: list[DataFrame] | None = None) -> DataFrame:
    numbered = number_within(
        model.chunks,
        CELL,
        [F.col("q").asc()],
        "ordem",
        pinned=pinned,
        sum_cols={
            "cum_cnt": F.col("cnt"),
            "cum_av": F.col("sum_av"),
            "cum_flags": F.col("flag").cast("bigint"),
        },
    )
    return numbered.select(
        *CELL,
        "q",
        "flag",
        "cnt",
        "gains",
        (F.col("cum_cnt") - F.col("cnt")).alias("cnt_before"),
        (F.col("cum_av") - F.col("sum_av")).cast(DEC).alias("av_before"),
        (F.col("cum_flags") - F.col("flag").cast("bigint")).alias("flags_before"),
    )


def _surviving_options(model: AllocationModel, price: float, slack_allowed: float) -> DataFrame:
    """Options (cell, n) whose loss against the cell's best at ``price`` is within ``slack_allowed``."""
    cs, ct, penalty = model.settings.custo_aluno, model.settings.class_cost, model.class_penalty
    fee = penalty + price * ct

    def contributions(batches):
        for pdf in batches:
            values, row_of, _, rows = _flatten(pdf)
            flags = pdf["flag"].to_numpy().astype(bool)
            _, contrib, _, _ = _decide(values, row_of, rows, flags, price, cs, ct, penalty)
            yield pd.DataFrame({"escola_id": pdf["escola_id"], "serie_id": pdf["serie_id"], "contrib": contrib})

    best = (
        model.chunks.select(*CELL, "flag", "gains")
        .mapInPandas(contributions, "escola_id bigint, serie_id bigint, contrib double")
        .groupBy(*CELL)
        .agg(F.sum("contrib").alias("best"))
    )
    chunks = model.numbered_chunks.join(best, CELL, "inner").join(
        model.cells.select(*CELL, "E", "k0", "mand_value"), CELL, "inner"
    )

    def options(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                gains = np.asarray(row.gains, dtype=np.float64)
                start = (
                    float(row.av_before) - price * cs * row.cnt_before - fee * row.flags_before
                    - (fee if row.flag else 0.0)
                )
                loss = row.best - (start + np.cumsum(gains - price * cs))
                keep = np.nonzero(loss <= slack_allowed)[0]
                if not len(keep):
                    continue
                exact = np.cumsum(np.asarray(row.gains, dtype=object))
                classes = int(row.k0) + int(row.flags_before) + (1 if row.flag else 0)
                extra = classes - int(row.k0)
                for j in keep:
                    n = int(row.cnt_before) + int(j) + 1
                    cost = cs * (int(row.E) + n) + ct * classes
                    value = int(row.mand_value) + int(row.av_before) + int(exact[j]) - penalty * extra
                    out.append((row.escola_id, row.serie_id, n, extra, cost, Decimal(value)))
            yield pd.DataFrame(out, columns=["escola_id", "serie_id", "n", "extra", "cost", "value"])

    schema = "escola_id bigint, serie_id bigint, n bigint, extra bigint, cost bigint, value decimal(38,0)"
    inner = chunks.mapInPandas(options, schema)
    # n = 0 is an option of every cell; its loss is the cell's whole best contribution.
    zero = (
        model.cells.join(best, CELL, "left")
        .where(F.coalesce(F.col("best"), F.lit(0.0)) <= F.lit(slack_allowed))
        .select(
            *CELL,
            F.lit(0).cast("bigint").alias("n"),
            F.lit(0).cast("bigint").alias("extra"),
            "mand_cost",
            F.col("mand_value").cast(DEC).alias("value"),
        )
        .withColumnRenamed("mand_cost", "cost")
    )
    return inner.unionByName(zero)


def binds(model: AllocationModel, budget: int) -> bool:
    """Whether a plan exists within ``budget``, but not the one that ignores money."""
    if not model.structurally_feasible or model.mandatory_cost > budget:
        return False
    return model.unlimited[1]["cost"] > budget


def solve(model: AllocationModel, budget: int, mode: str = "exact") -> Allocation:
    """Best plan within ``budget``; ``mode`` is ``exact`` or ``bounded``."""
    if not model.structurally_feasible or model.mandatory_cost > budget:
        return _infeasible(model, budget)
    slack, t = model.unlimited
    if t["cost"] <= budget:
        return Allocation("optimal", budget, slack, t["value"], model.scale, t["cost"], t["E"], t["n"], t["k"],
                          upper_bound=t["value"] / model.scale)
    search_prices(model, [budget])
    search = model.searches[budget]
    filled = _fill_ties(model, budget, search["ends"])
    lower_value = max(_totals(filled)["value"], model.mandatory_value if search["value"] is None else search["value"])
    if mode == "bounded":
        choices = filled
        result = _finish(model, budget, choices, "bounded", search["bound"] / model.scale)
        if result.total_cost is not None and result.total_cost > budget:
            raise AssertionError("price plan exceeds the budget")
        gap = result.upper_bound - result.objective
        result.status = "optimal" if gap <= 1e-12 * max(1.0, abs(result.objective)) else "bounded"
        return result

    # exact: reduce the options, then merge what is left
    allowed = (search["bound"] - lower_value) * (1 + 1e-9) + 1e-6 * model.scale + 1.0
    chosen = choose_within(_surviving_options(model, search["price"], allowed), CELL, budget, search["price"], allowed)
    if chosen is None:
        raise AssertionError("the plan that sets the bound isn't among the options")
    choices = _cell_totals(model, _applicant_gain(model, chosen))
    result = _finish(model, budget, choices, "optimal", search["bound"] / model.scale)
    if result.total_cost > budget:
        raise AssertionError("exact plan exceeds the budget")
    return result


def _applicant_gain(model: AllocationModel, chosen: DataFrame) -> DataFrame:
    """The chosen options with the exact value of the applicants they admit: the option's, less what the cell has without them."""
    gain = F.col("value") - F.col("mand_value") + F.col("extra").cast(DEC) * F.lit(model.class_penalty).cast(DEC)
    return chosen.join(model.cells.select(*CELL, "mand_value"), CELL).select(*CELL, "n", "extra", gain.cast(DEC).alias("gain"))
