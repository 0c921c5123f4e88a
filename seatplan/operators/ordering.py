"""Skew-safe ordered numbering: positions, dense ranks and running sums.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task.
When one key (a school, a sign-up day, "all rows") holds a large share of the
data that task becomes the whole job.  The operators here compute the same
numbers with a range-partitioned sort instead:

1. ``repartitionByRange`` on (group keys, order keys) - the sort key includes
   the order columns, so a hot group is split over many partitions;
2. the sorted partitions are persisted, which pins the partition each row
   landed in for both uses below (a recomputed block reuses the same
   range-partitioned shuffle, so rows land in the same partitions again);
3. each row gets its position (and running sums) inside its
   (partition, group) piece;
4. a small table with one row per (partition, group) piece gives each piece
   the count (and sums) of the pieces before it; that table has at most
   ``partitions + groups`` rows and its windows hold at most ``partitions``
   rows per group.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PID = "_piece_partition"
_MID = "_piece_row"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Use the cluster's ``spark.checkpoint.dir``; only a local session may fall back to a private folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="seatplan-checkpoint-")
    sc.setCheckpointDir(folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy (cuts the lineage)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, as Parquet: compressed, and later steps read only the columns they use."""
    folder = scratch_folder(df.sparkSession, "step")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def keep(df: DataFrame) -> DataFrame:
    """Persist ``df`` (memory, spilling to disk) for reuse by several later steps.

    Lazy: it is computed by the first job that needs it.  A lost block is
    recomputed from the lineage, which reuses the same shuffles, so values
    that depend on the partitioning (such as partition ids after a
    range-partitioned exchange) come out the same.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame, keys: Sequence[str], most: int | None = None) -> DataFrame:
    """Deal the groups of ``keys`` over all tasks, at most ``most``.

    For groups that take long for their few bytes: going by size, Spark would
    put all of them into one task.
    """
    n = _partitions(df, None)
    return df.repartition(min(n, most) if most else n, *keys)


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def number_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    out_col: str,
    sum_cols: dict[str, Column] | None = None,
    num_partitions: int | None = None,
    pinned: list[DataFrame] | None = None,
) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within ``group_cols`` in ``order_cols`` order.

    ``order_cols`` must break all ties for the result to be deterministic.
    ``sum_cols`` maps an output name to a numeric column; each output is the
    running (inclusive) sum of that column in the same order.  Equivalent to
    ``row_number()`` / ``sum() ... rowsBetween(unboundedPreceding, currentRow)``
    over ``Window.partitionBy(group_cols).orderBy(order_cols)``.

    The sorted rows are persisted; when ``pinned`` is given the persisted
    frame is appended to it, so a long-running caller (a stream) can
    ``unpersist`` it once the result is written.
    """
    sum_cols = sum_cols or {}
    groups = list(group_cols)
    keys = [F.col(g) for g in groups] + list(order_cols)
    n = _partitions(df, num_partitions)
    base = df
    for name, expr in sum_cols.items():
        base = base.withColumn(f"_v_{name}", expr)
    ranged = (
        base.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    sorted_rows = keep(ranged)
    if pinned is not None:
        pinned.append(sorted_rows)

    piece_aggs = [F.count(F.lit(1)).alias("_cnt"), F.min(_MID).alias("_first")]
    piece_aggs += [F.sum(f"_v_{name}").alias(f"_tot_{name}") for name in sum_cols]
    pieces = sorted_rows.groupBy(_PID, *groups).agg(*piece_aggs)
    spec = Window.partitionBy(*groups) if groups else Window
    before = spec.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select(
        _PID,
        *groups,
        "_first",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sum_cols],
    )

    local = sorted_rows
    if sum_cols:
        running = Window.partitionBy(_PID, *groups).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
        for name in sum_cols:
            local = local.withColumn(f"_loc_{name}", F.sum(f"_v_{name}").over(running))

    joined = _null_safe_join(local, offsets, [_PID, *groups])
    result = joined.withColumn(out_col, F.col(_MID) - F.col("_first") + F.col("_off") + F.lit(1))
    for name in sum_cols:
        result = result.withColumn(name, F.col(f"_loc_{name}") + F.col(f"_off_{name}"))
    helper = [_PID, _MID, "_first", "_off"]
    helper += [f"_{p}_{name}" for name in sum_cols for p in ("v", "loc", "off")]
    return result.drop(*helper)


def running_max_before(
    df: DataFrame, order_col: str, value_col: str, out_col: str, num_partitions: int | None = None, pinned: list[DataFrame] | None = None
) -> DataFrame:
    """Add ``out_col`` = largest ``value_col`` among rows with a smaller ``order_col``, whose values are unique.

    Like :func:`number_within`: a range-partitioned sort, and one row per
    partition that carries the maximum of the partitions before it.
    """
    ranged = df.repartitionByRange(_partitions(df, num_partitions), order_col).withColumn(_PID, F.spark_partition_id())
    rows = keep(ranged)
    if pinned is not None:
        pinned.append(rows)
    earlier = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy(_PID).agg(F.max(value_col).alias("_top")).select(_PID, F.max("_top").over(earlier).alias("_carry"))
    before = Window.partitionBy(_PID).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local", F.max(value_col).over(before))
    return local.join(carried, _PID).withColumn(out_col, F.greatest("_local", "_carry")).drop(_PID, "_local", "_carry")


def dense_rank_time_desc(df: DataFrame, time_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = dense rank of the second-precision timestamp ``time_col``, latest = 1; NULL stays NULL.

    The distinct timestamps are bits of a small table, one row per 64 seconds
    in which some fall: at most 1,350 rows a day, bounded by the clock, not by
    the data.  Each row looks up its rank there, so the rows themselves are
    neither sorted nor shuffled.
    """
    day, span, bits, above = "_rank_day", "_rank_span", "_rank_bits", "_rank_above"
    time = F.col(time_col)
    second = F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)
    date = F.unix_date(F.to_date(time)).cast("bigint")
    place = second.bitwiseAND(F.lit(63))
    spanned = df.withColumn(span, date * 1350 + F.shiftright(second, 6))
    own_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place)
    spans = spanned.where(time.isNotNull()).groupBy(date.alias(day), span).agg(F.bit_or(own_bit).alias(bits))
    per_day = spans.groupBy(day).agg(F.sum(F.bit_count(bits)).alias("_per_day"))
    # one row per calendar day present in the data
    later = Window.orderBy(F.col(day).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(day, F.coalesce(F.sum("_per_day").over(later), F.lit(0)).alias("_day_offset"))
    within = Window.partitionBy(day).orderBy(F.col(span).desc()).rowsBetween(Window.unboundedPreceding, -1)
    in_day = F.coalesce(F.sum(F.bit_count(bits)).over(within), F.lit(0))
    ranks = spans.withColumn("_in_day", in_day).join(offsets, day).select(span, bits, (F.col("_in_day") + F.col("_day_offset")).alias(above))
    up_to_own = F.bit_count(F.call_function("shiftrightunsigned", F.col(bits), place))
    ranked = spanned.join(F.broadcast(ranks), span, "left").withColumn(out_col, (F.col(above) + up_to_own).cast("bigint"))
    return ranked.select(*df.columns, out_col)


def dense_rank_desc(
    df: DataFrame, value_col: str, out_col: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out_col`` = dense rank of ``value_col``, largest value = 1; NULL values get NULL.

    Ranks the distinct values with :func:`number_within` and joins them back,
    so no single task sees all rows.
    """
    values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    ranked = number_within(values, [], [F.col(value_col).desc()], out_col, num_partitions=num_partitions)
    return df.join(ranked, value_col, "left")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """Path of a new folder, under the checkpoint folder, for tables a job writes for itself.  Spark creates it on the first write."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
