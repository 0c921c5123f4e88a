"""Merged frontiers against every combination of options, on small made-up groups."""

import itertools
import random

import pytest

from seatplan.operators import frontiers


def brute_force(groups, budget):
    sums = ((sum(c for c, _ in combo), sum(v for _, v in combo)) for combo in itertools.product(*groups))
    return max((v for c, v in sums if c <= budget), default=None)


@pytest.mark.parametrize("seed", [1, 2])
def test_choice_equals_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(frontiers, "FAN", 3)  # several rounds for a few groups
    rng = random.Random(seed)
    groups = [[(rng.randint(0, 9), 10**15 + rng.randint(0, 12)) for _ in range(rng.randint(1, 4))] for _ in range(8)]
    rows = [(g, g % 2, c, v) for g, options in enumerate(groups) for c, v in options]
    options = spark.createDataFrame(rows, "a long, b long, cost long, value long")
    least = sum(min(c for c, _ in g) for g in groups)
    for budget in (least - 1, least, least + 7, 10**6):
        chosen = frontiers.choose_within(options, ["a", "b"], budget, 1.0, 1e9)
        expected = brute_force(groups, budget)
        if expected is None:
            assert chosen is None
            continue
        found = chosen.collect()
        assert sorted(r["a"] for r in found) == list(range(8))
        assert sum(r["cost"] for r in found) <= budget and sum(r["value"] for r in found) == expected


def test_sums_are_formed_in_parts(monkeypatch):
    import numpy as np

    rng = np.random.default_rng(3)
    left, right = ((rng.integers(0, 50, n), rng.integers(0, 90, n), rng.random(n)) for n in (40, 60))
    whole = frontiers.merge_points(left, right, 1.2)
    monkeypatch.setattr(frontiers, "SUMS_AT_ONCE", 100)
    parts = frontiers.merge_points(left, right, 1.2)
    assert [x.tolist() for x in whole[:2]] == [x.tolist() for x in parts[:2]]
    assert (whole[0] == left[0][whole[3]] + right[0][whole[4]]).all()


def test_groups_without_a_choice_are_not_merged(spark, monkeypatch):
    monkeypatch.setattr(frontiers, "FAN", 3)
    rows = [(g, 5, 100) for g in range(30)] + [(1, 4, 98), (2, 4, 97), (3, 4, 10)]
    options = spark.createDataFrame(rows, "a long, cost long, value long")
    stored = []
    store = frontiers.store
    monkeypatch.setattr(frontiers, "store", lambda df: stored.append(df.columns) or store(df))
    chosen = frontiers.choose_within(options, ["a"], 149, 1.0, 64.0)
    found = chosen.collect()
    assert len(found) == 30 and sum(r["cost"] for r in found) == 149 and sum(r["value"] for r in found) == 2998
    assert sum("picks" in columns for columns in stored) == 1  # three groups have a choice: one round


def test_a_better_choice_with_more_loss_is_found(spark):
    # at price 1, group 1 loses 1 and group 2 loses 30; only the second is cheap enough
    rows = [(1, 50, 100), (1, 49, 98), (2, 50, 100), (2, 10, 30)]
    options = spark.createDataFrame(rows, "a long, cost long, value long")
    found = frontiers.choose_within(options, ["a"], 60, 1.0, 64.0).collect()
    assert sorted((r["a"], r["cost"]) for r in found) == [(1, 50), (2, 10)]
