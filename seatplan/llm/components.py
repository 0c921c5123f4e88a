"""Connected groups of linked documents, found without gathering the links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatplan.operators.ordering import scratch_folder


def _written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again.

    A checkpoint keeps the size that the planner guessed for its joins, which
    passes would multiply without end; a table has its true size.
    """
    path = scratch_folder(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Smallest node that each linked node can reach: ``node``, ``top``.

    ``links`` has columns ``a`` and ``b``; null ends link nothing.  Each node
    names a top, at first the smallest of itself and its neighbours.  In every
    pass a top that has a link to nodes with a smaller top takes that one, and
    all nodes then follow their top's top.  Minima are aggregated before they
    are shuffled, so a node with many links is no burden to one task.
    """
    links = links.select("a", "b").dropna()
    both = _written(links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    tops = _written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("top")))
    while True:
        own, other = (tops.select(F.col("node").alias(end), F.col("top").alias(f"top_{end}")) for end in "ab")
        lower = both.join(own, "a").join(other, "b").groupBy(F.col("top_a").alias("top")).agg(F.min("top_b").alias("lower"))
        # read from a table it has a shuffle of its own, so the join below can split the members of a large group
        lower = _written(lower.where(F.col("lower") < F.col("top")))
        moved = _written(tops.join(lower, "top", "left").select("node", F.col("top").alias("was"), F.coalesce("lower", "top").alias("top")))
        further = moved.select(F.col("node").alias("top"), F.col("top").alias("further"))
        tops = _written(moved.join(further, "top").select("node", F.col("further").alias("top")))
        if moved.where(F.col("top") < F.col("was")).isEmpty() and tops.exceptAll(moved.select("node", "top")).isEmpty():
            return tops
