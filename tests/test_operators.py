"""Building blocks: parameters, ordering, packing, parsing.  All rows are made up for the tests."""

import itertools
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatplan.operators.blocks import packings
from seatplan.operators.ordering import dense_rank_desc, dense_rank_time_desc, number_within
from seatplan.operators.packing import lower_bound, pack
from seatplan.sources.parameters import SETTING_KEYS, load_parameters, read_settings


def _params(spark, rows):
    return spark.createDataFrame(rows, "chave string, valor string")


GOOD = [(k, " 7 ") for k in SETTING_KEYS] + [("outra_chave", "x")]


def test_parameters_typed_row(spark):
    row = load_parameters(_params(spark, GOOD)).first().asDict()
    assert row == {k: 7 for k in SETTING_KEYS}
    settings = read_settings(_params(spark, GOOD))
    assert settings.class_cost == (7 + 7) * 7


@pytest.mark.parametrize(
    "rows",
    [
        GOOD[1:],  # a key is missing
        GOOD + [(SETTING_KEYS[0], "8")],  # a key is repeated
        [(k, "1.5" if k == "custo_aluno" else "1") for k in SETTING_KEYS],  # not an integer
        [(k, "" if k == "limite_custo" else "1") for k in SETTING_KEYS],  # empty value
    ],
)
def test_parameters_fail(spark, rows):
    with pytest.raises(Exception):
        load_parameters(_params(spark, rows)).collect()


def test_number_within_matches_window(spark):
    rnd = random.Random(7)
    # one hot group holds most rows, others are small; values repeat
    rows = [(rnd.choice([1] * 8 + [2, 3, None]), rnd.randint(0, 30), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = number_within(
        df, ["g"], [F.col("v").desc(), F.col("id").asc()], "pos", sum_cols={"run": F.col("v")}, num_partitions=7
    )
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), F.col("id").asc())
    want = df.withColumn("pos", F.row_number().over(w)).withColumn(
        "run", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    key = lambda r: r["id"]
    a = sorted(got.select("id", "pos", "run").collect(), key=key)
    b = sorted(want.select("id", "pos", "run").collect(), key=key)
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_dense_rank_desc(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, 5, None, 1, 3, 9])]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r["id"]: r["r"] for r in dense_rank_desc(df, "v", "r", num_partitions=3).collect()}
    assert got == {0: 2, 1: 3, 2: 2, 3: None, 4: 4, 5: 3, 6: 1}


def _brute_bins(sizes, capacity):
    if not sizes:
        return 0
    for k in range(1, len(sizes) + 1):
        for assign in itertools.product(range(k), repeat=len(sizes)):
            loads = [0] * k
            for s, b in zip(sizes, assign):
                loads[b] += s
            if max(loads) <= capacity:
                return k


def test_packing_is_minimal():
    rnd = random.Random(3)
    for _ in range(200):
        capacity = rnd.randint(3, 12)
        sizes = [rnd.randint(1, capacity) for _ in range(rnd.randint(0, 7))]
        bins = pack(sizes, capacity)
        assert sorted(x for b in bins for x in b) == sorted(sizes)
        assert all(sum(b) <= capacity for b in bins)
        assert len(bins) == _brute_bins(sizes, capacity)
        assert len(bins) >= lower_bound(sizes, capacity)


def test_packing_beats_first_fit_decreasing():
    # blocks 4, 4, 3, 3, 3, 3 in classes of 10: two classes suffice
    bins = pack([4, 4, 3, 3, 3, 3], 10)
    assert len(bins) == 2


def test_packing_oversized_block():
    assert pack([5, 11], 10) is None


def test_cells_are_packed_by_many_tasks(spark):
    blocks = spark.createDataFrame([(e, 1, c, 7 + c) for e in range(40) for c in range(3)], "escola_id long, serie_id long, cluster long, tamanho long")
    tasks = packings(blocks, 20).select("escola_id", F.spark_partition_id().alias("task"))
    assert tasks.select("task").distinct().count() > 1
    assert tasks.select("escola_id").distinct().count() == 40


def test_times_are_ranked_without_shuffling_their_rows(spark):
    rng = random.Random(5)
    times = [f"{d} {h:02}:{m:02}:{s:02}" for d in ("1969-12-31", "2020-02-29", "2020-03-01") for h in (0, 2, 23) for m in (0, 59) for s in (0, 3, 4, 59)]
    texts = [None, *times, *rng.choices(times, k=40)]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, t string").withColumn("t", F.col("t").cast("timestamp_ntz"))
    ranked = dense_rank_time_desc(rows, "t", "r")
    order = {t: i for i, t in enumerate(sorted(set(times), reverse=True), 1)}
    assert {r["id"]: r["r"] for r in ranked.collect()} == {i: order.get(t) for i, t in enumerate(texts)}
    # keys of shuffles are spans of the clock, never the times of the rows
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" in plan and "hashpartitioning(t#" not in plan


def test_class_options_of_a_large_cell_take_little_room(spark, tmp_path):
    from seatplan.operators.classes import person_class_options

    cell = (F.lit(7).cast("bigint").alias("escola_id"), F.lit(3).cast("bigint").alias("serie_id"))
    code = lambda kind: F.concat(F.lit(kind), F.col("id").cast("string")).alias("cod")
    enrolled = spark.range(20).select(code("matriculado_"), *cell)
    applicants = spark.range(280).select(code("formulario_"), *cell)
    elsewhere = spark.range(3).select(code("longe_"), F.lit(None).cast("bigint").alias("escola_id"), cell[1])
    candidates = spark.range(1, 12001).select(F.col("id").alias("turma_id"), F.lit(None).cast("string").alias("nome"), *cell)
    folder = tmp_path / "options"
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        person_class_options(enrolled, applicants.unionByName(elsewhere), candidates).write.parquet(str(folder))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    rows = spark.read.parquet(str(folder))
    assert rows.count() == rows.select("cod", "turma_id").distinct().count() == 300 * 12000
    assert rows.select("cod").distinct().count() == 300
    assert sum(f.stat().st_size for f in folder.glob("*.parquet")) < 300 * 12000 / 4
