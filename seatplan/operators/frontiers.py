"""Choose one option per group within a budget, exactly, by merging cost/value frontiers in Spark.

A frontier holds the sums of cost and value that a set of groups can reach and
that nothing cheaper matches.  Groups start with their own options; each round
merges the frontiers of up to ``FAN`` neighbours at a time, until one is left.
Its best affordable point is then traced back, round by round, to the options.

Two rules keep frontiers short.  A point goes if another one costs no more and is
worth at least as much.  And at a price per unit of money every option falls
short of its group's best one by some loss; losses add up, so a point whose loss
exceeds the gap between the bound and a known plan is in no better plan.  The
merge first allows a small part of that gap, which leaves most groups a single
option.  The plan found shows how much loss a better one could have at most; if
that is more than was allowed, a second merge allows it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .ordering import number_within, spread, store

#: Frontiers merged into one in a round.
FAN = 16
#: Sums formed at a time; bounds a task's memory.
SUMS_AT_ONCE = 2_000_000
#: Part of the allowed loss that the first merge goes through; each merge without a plan allows as many times more.
FIRST_PART = 32

_POINTS = "node long, point long, cost long, value long, loss double, picks array<long>"


def undominated(cost: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Places of the points that nothing cheaper or equally cheap matches, by rising cost."""
    order = np.lexsort((-value, cost))
    best = np.maximum.accumulate(value[order])
    return order[np.concatenate([[True], value[order][1:] > best[:-1]])]


def merge_points(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...], allowed: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All useful sums of two frontiers (cost, value, loss): the same three, and the places in both that they come from."""
    found = [np.empty(0, np.int64)] * 2 + [np.empty(0)] + [np.empty(0, np.int64)] * 2
    step = max(1, SUMS_AT_ONCE // max(1, len(left[0])))
    for start in range(0, len(right[0]), step):
        sums = [(a[:, None] + b[None, start : start + step]).ravel() for a, b in zip(left, right)]
        width = min(step, len(right[0]) - start)
        at = np.flatnonzero(sums[2] <= allowed)
        new = [*(s[at] for s in sums), at // width, start + at % width]
        found = [np.concatenate(pair) for pair in zip(found, new)]
        if len(found[0]):
            keep = undominated(found[0], found[1])
            found = [f[keep] for f in found]
    return tuple(found)


def _merger(allowed: float):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(1)
        picks = np.zeros((1, 0), np.int64)
        for _, child in rows.groupby("node", sort=True):
            *total, mine, theirs = merge_points(total, tuple(child[c].to_numpy() for c in ("cost", "value", "loss")), allowed)
            picks = np.column_stack([picks[mine], child["point"].to_numpy()[theirs]])
        columns = dict(zip(("cost", "value", "loss"), total))
        return pd.DataFrame({"node": key[0], "point": np.arange(len(picks)), **columns, "picks": list(picks)})

    return run


def _merge_all(near: DataFrame, keys: list[str], room: int, allowed: float) -> tuple[DataFrame, int, int] | None:
    """The best affordable choice among options ``near`` their group's best: groups that leave it, and its cost and value."""
    several = near.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    pinned: list[DataFrame] = []
    nodes = store(number_within(several, [], [F.col(k) for k in keys], "_node", pinned=pinned))
    for frame in pinned:
        frame.unpersist()
    count = nodes.count()
    if count == 0:
        return (nodes.withColumn("_point", F.lit(1)), 0, 0) if room >= 0 else None
    level = near.join(nodes, keys).select(
        (F.col("_node") - 1).alias("node"), F.col("_point").cast("long").alias("point"), F.col("_more").alias("cost"), F.col("_gain").alias("value"), F.col("_loss").alias("loss")
    )
    rounds = []
    while count > 1 or not rounds:
        count = -(-count // FAN)
        parents = spread(level.withColumn("_parent", F.floor(F.col("node") / FAN)), ["_parent"], count)
        rounds.append(store(parents.groupBy("_parent").applyInPandas(_merger(allowed), _POINTS)))
        level = rounds[-1].drop("picks")
    best = rounds[-1].where(F.col("cost") <= room).orderBy(F.col("value").desc(), "cost").select("node", "point", "cost", "value").first()
    if best is None:
        return None
    chosen = near.sparkSession.createDataFrame([(best["node"], best["point"])], "node long, point long")
    for merged in reversed(rounds):
        picked = merged.join(chosen, ["node", "point"]).select("node", F.posexplode("picks").alias("_at", "point"))
        chosen = picked.select((F.col("node") * FAN + F.col("_at")).alias("node"), "point")
    wanted = chosen.select((F.col("node") + 1).alias("_node"), F.col("point").cast("int").alias("_point"))
    return nodes.join(wanted, "_node"), best["cost"], best["value"]


def choose_within(options: DataFrame, keys: list[str], budget: int, price: float, allowed: float) -> DataFrame | None:
    """One row of ``options`` per group of ``keys``: the most valuable choice whose costs add up to at most ``budget``.

    ``options`` has integer columns ``cost`` and ``value``.  ``allowed`` is the
    total loss, at ``price``, that the best choice may have.  None if no choice
    within both limits exists.
    """
    worth = F.col("value").cast("double") - F.lit(price) * F.col("cost")
    best = Window.partitionBy(*keys).orderBy(worth.desc(), "cost", "value")
    # costs and values as differences from the group's best option, so that their sums stay small
    first = {c: F.first(F.col(c)).over(best) for c in ("cost", "value")}
    leaves = store(
        options.withColumns({"_point": F.row_number().over(best), "_more": (F.col("cost") - first["cost"]).cast("long"), "_gain": (F.col("value") - first["value"]).cast("long")})
        .withColumn("_loss", F.greatest(F.lit(0.0), F.lit(price) * F.col("_more") - F.col("_gain").cast("double")))
    )
    room = budget - int(leaves.where(F.col("_point") == 1).agg(F.sum("cost")).first()[0] or 0)
    limit = allowed / FIRST_PART
    while True:
        found = _merge_all(leaves.where(F.col("_loss") <= limit), keys, room, limit)
        # a choice that is worth more than the one found loses less than this; values are whole numbers
        needed = min(allowed, price * room - found[2] + 1.0 if found else limit * FIRST_PART)
        if needed <= limit:
            break
        limit = needed
    if found is None:
        return None
    wanted = found[0].select(*keys, F.col("_point").alias("_wanted"))
    return leaves.join(wanted, keys, "left").where(F.col("_point") == F.coalesce("_wanted", F.lit(1))).select(*options.columns)
