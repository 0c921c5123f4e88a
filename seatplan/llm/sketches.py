"""Document fingerprints: the k smallest shingle hashes of a text.

A fingerprint is an ascending array of distinct 32-bit hashes.  Fingerprints
of parts merge into that of the whole, and two of them estimate resemblance,
containment and the number of distinct shingles.  Up to ``SIZE`` shingles all
figures are exact (but for colliding hashes); beyond, the standard error of a
resemblance r is sqrt(r * (1 - r) / SIZE), at most 0.045.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatplan.operators.ordering import number_within

SIZE = 128
WORDS = 5


def fingerprint(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """Fingerprint of a text's word shingles, in any letter case; empty without words.

    A text with fewer than ``words`` words is one shingle.
    """
    parts = F.split(F.lower(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))), "[ \t\n\x0b\f\r]+", -1)
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1)))
    # a one-element array binds the words once for both uses
    hashes = F.flatten(F.transform(F.array(parts), lambda w: F.transform(starts(w), lambda i: F.hash(F.slice(w, i, words)))))
    blank = F.length(F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))) == 0
    return F.when(blank, F.array().cast("array<int>")).otherwise(smallest(hashes, size))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all of both; 1 for two empty fingerprints."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.greatest(F.size(both), F.lit(1)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles."""
    reach = (F.element_at(a, -1).cast("double") + 2.0**31 + 1) / 2.0**32
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's shingles that b has too; 1 if a is empty."""
    share = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size) / distinct_shingles(a, size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(share, F.lit(1.0)))


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each text, an edited copy of it, and the next document's text, and compare them.

    In the copy, the last quarter of the characters (rounded down) gives way
    to as many from the start of the next document by id, or to all it has;
    the last document is followed by the first.  Returns ``id_col``,
    ``edited``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``, one row per input row.

    A null text is empty.  Of several rows with the next id, the one with the
    least text counts.  Rows with a null id have no next document: their last
    quarter is cut off and ``near_next`` is null.  Other columns are left out.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), text.alias("_text")).withColumn("_print", fingerprint(F.col("_text")))
    ids = (
        docs.where(F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("_for"))
        .agg(F.max(F.floor(F.char_length(text) / 4)).cast("int").alias("_take"), F.count(F.lit(1)).alias("_rows"))
    )
    pinned: list[DataFrame] = []
    numbered = number_within(ids, [], [F.col("_for")], "_place", pinned=pinned)
    n, rows = pinned[0].agg(F.count("_for"), F.sum("_rows")).first()
    after = numbered.select(F.col("_for").alias("_next"), F.col("_place").alias("_at"))
    pairs = numbered.join(after, F.col("_place") % F.lit(max(n, 1)) + 1 == F.col("_at")).select("_for", "_next", "_take")
    following = base.join(pairs, F.col("_id") == F.col("_next")).select(
        "_for", F.left("_text", "_take").alias("_start"), F.col("_print").alias("_next_print")
    )
    if (rows or 0) > n:
        least = F.min(F.struct("_start", "_next_print")).alias("_least")
        following = following.groupBy("_for").agg(least).select("_for", "_least.*")
    quarter = F.floor(F.char_length("_text") / 4).cast("int")
    edited = F.concat(
        F.left("_text", F.char_length("_text") - quarter), F.left(F.coalesce("_start", F.lit("")), quarter)
    )
    # both joins read the same shuffle of the texts; rows without an id take no part in it
    alone = docs.where(F.col(id_col).isNull()).select(F.lit(None).cast(base.schema["_id"].dataType).alias("_id"), text.alias("_text"))
    alone = alone.select("*", fingerprint(F.col("_text")).alias("_print"), *[F.lit(None).cast(t).alias(c) for c, t in following.dtypes])
    return (
        base.join(following, F.col("_id") == F.col("_for"))
        .unionByName(alone)
        .withColumn("edited", edited)
        .withColumn("edited_fingerprint", fingerprint(F.col("edited")))
        .select(
            F.col("_id").alias(id_col),
            F.char_length("_text").cast("long").alias("n_chars"),
            "edited",
            F.col("_print").alias("fingerprint"),
            "edited_fingerprint",
            resemblance(F.col("_print"), F.col("edited_fingerprint")).alias("near_edited"),
            resemblance(F.col("_print"), F.col("_next_print")).alias("near_next"),
        )
    )
