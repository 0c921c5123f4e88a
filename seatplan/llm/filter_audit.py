"""How text filters interact: what each one removes in every order in which they could run.

Every document becomes a mask, one bit for each filter that it fails, and
documents are counted by part and mask.  A recursive query then builds the orders:
it starts from the masks, and each level adds one unused filter to every order so
far, with the bits of the filters applied before.  Whether a document of some mask
reaches a filter, and goes there, follows from these bits, so the texts are read
only once whatever the number of orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
_BLANKS = r"[\x20\x09-\x0D]+"


def failures(text: Column) -> list[Column]:
    """Whether a text fails the filters A to D: too short, too repetitive, too many capitals, odd signs."""
    words = F.filter(F.split(text, _BLANKS), lambda w: w != "")
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 2 * F.char_length(text),
        text.rlike(r"[#$%&*|]"),
    ]


def count_masks(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Documents by ``part`` and ``mask`` of failed filters: ``n``, ``good`` and ``toxic``.

    Filter E fails for a text that some document with a smaller id has too.  The
    smallest id of each text is joined by text and id together, so a text with
    many copies is spread over all tasks.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    bits = sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures(text))), F.lit(0))
    same = F.unhex(F.sha2(text.cast("binary"), 256))
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), same.alias("_same"), part.alias("part"), bits.alias("_bits"))
    first = rows.groupBy("_same").agg(F.min("_id").alias("_id")).withColumn("_first", F.lit(True))
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").alias("_good"), F.max("toxic").alias("_toxic"))
    copy = F.col("_first").isNull() & F.col("_id").isNotNull()
    return (
        rows.join(first, ["_same", "_id"], "left")
        .join(marks, "_id", "left")
        .groupBy("part", (F.col("_bits") + F.when(copy, 16).otherwise(0)).alias("mask"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("_good") == 1, 1)).alias("good"),
            F.count(F.when(F.col("_toxic") == 1, 1)).alias("toxic"),
        )
    )


#: Every level of ``steps`` has the orders of that many filters, once for each of the 32 masks: 10,432 rows in all.
ORDERS = """
WITH RECURSIVE filters AS (
    SELECT substring('ABCDE', CAST(id AS INT) + 1, 1) AS letter, shiftleft(1, CAST(id AS INT)) AS bit FROM range(5)
),
steps (prefix, step, letter, bit, applied, mask) AS (
    SELECT '', 0, '', 0, 0, CAST(id AS INT) FROM range(32)
    UNION ALL
    SELECT concat(s.prefix, f.letter), s.step + 1, f.letter, f.bit, s.applied | s.bit, s.mask
    FROM steps s JOIN filters f ON (s.applied | s.bit) & f.bit = 0
)
SELECT * FROM steps WHERE step > 0
"""

#: Figures of each order's steps; an order shares its first steps with all orders that begin alike.
FIGURES = """
WITH figures AS (
    SELECT /*+ BROADCAST(s) */ part, prefix, step, letter,
        sum(IF(mask & (applied | bit) = 0, n, 0)) AS kept,
        sum(IF(mask & applied = 0 AND mask & bit != 0, n, 0)) AS removed,
        sum(IF(mask & applied != 0 AND mask & bit != 0, n, 0)) AS redundant,
        sum(IF(mask = bit, n, 0)) AS unique_fails,
        sum(IF(mask & applied = 0 AND mask & bit != 0, good, 0)) AS good_lost,
        sum(IF(mask & applied = 0 AND mask & bit != 0, toxic, 0)) AS toxic_lost
    FROM {counts} JOIN {steps} s USING (mask)
    GROUP BY part, prefix, step, letter
),
orders AS (
    SELECT filter_order, substring(filter_order, 1, length) AS prefix
    FROM (SELECT prefix AS filter_order, explode(sequence(1, 5)) AS length FROM {steps} WHERE step = 5 AND mask = 0)
)
SELECT /*+ BROADCAST(o) */ part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
    sum(removed) OVER (PARTITION BY part, letter) AS shapley
FROM figures JOIN orders o USING (prefix)
"""


def audit_orders(
    docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What five filters remove per part of the documents, step by step, in all 120 orders.

    A: under 200 words; B: under half of the words distinct; C: over 2 % of the
    characters A-Z; D: any of ``#$%&*|``; E: a copy of a document with a smaller id.

    One row per part, ``filter_order`` and ``step`` (the filter is that letter of
    the order): documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail it, but were gone before), ``unique_fails`` (fail nothing else),
    ``good_lost`` and ``toxic_lost`` (removed here and labelled so), and ``shapley``,
    the filter's removals summed over all orders.

    A null text is an empty one, a null part the part ''.  A null id has no label,
    and neither is a copy nor has any.  Rows that repeat an id count each; a label
    given twice counts if either row sets it.  Without documents there are no rows.
    """
    spark = docs.sparkSession
    counts = count_masks(docs, labels, part_col, id_col, text_col)
    return spark.sql(FIGURES, counts=counts, steps=spark.sql(ORDERS))
