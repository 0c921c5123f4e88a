"""Drop lines that repeat across documents, keeping them in one document.

Two narrow shuffles find the repeated lines: one by line hash, where partial
aggregation folds a hot line to one row per task, and one that joins the lines
with the few keys that repeat, which adaptive execution can split.  Only the
positions of dropped lines meet the documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; ``lower`` does the same to pure ASCII, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10, min_docs: int = 2
) -> DataFrame:
    """Remove repeated lines from all documents but the one with the smallest id.

    A line's key is the line without ASCII white space around it and with A-Z
    in lower case.  A key of at least ``min_chars`` characters that at least
    ``min_docs`` ids hold loses all its lines except those of the smallest id.
    All rows and columns of ``docs`` are kept; ``text_col`` has the remaining
    lines, and ``n_lines`` (before) and ``n_dropped`` are added (columns of
    these names are replaced).

    A null or empty text is one empty line.  Rows with one id count as one
    document and each loses its own lines.  Rows with a null id hold nothing
    and lose nothing.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    row = F.xxhash64(text)  # tells rows of one id apart
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), row.alias("_row"), F.posexplode(F.split(text, "\n", -1)).alias("_at", "_line"))
        .select("_id", "_row", "_at", F.btrim("_line", F.lit(BLANKS)).alias("_line"))
        .where(F.char_length("_line") >= min_chars)
        .withColumn("_line", ascii_lower(F.col("_line")))
        # two hashes with different seeds: 128 bits
        .select("_id", "_row", "_at", F.xxhash64("_line").alias("_h1"), F.xxhash64(F.lit(1), F.col("_line")).alias("_h2"))
    )
    if min_docs == 2:
        held = lines.groupBy("_h1", "_h2").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
        repeated = held.where(F.col("_first") < F.col("_last"))
    else:
        held = lines.select("_h1", "_h2", "_id").distinct().groupBy("_h1", "_h2")
        repeated = held.agg(F.min("_id").alias("_first"), F.count("_id").alias("_n")).where(F.col("_n") >= min_docs)
    key = F.struct("_h1", "_h2").alias("_hashes")
    dropped = (
        lines.select("_id", "_row", "_at", key)
        .join(repeated.select(key, "_first"), "_hashes")
        .where(F.col("_id") > F.col("_first"))
        .groupBy("_id", "_row")
        .agg(F.collect_set("_at").alias("_drop"))
    )
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_all") - 1), "_drop"), lambda i: F.get(F.col("_all"), i)
    )
    # the input row travels as one struct, so its column names can't clash with those used here
    marked = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_key"), row.alias("_hash"))
    joined = marked.join(dropped, (F.col("_key") == F.col("_id")) & (F.col("_hash") == F.col("_row")), "left")
    before = F.coalesce(F.col("_doc")[text_col].cast("string"), F.lit(""))
    after = F.when(F.col("_drop").isNull(), before).otherwise(F.array_join(kept, "\n"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.withColumn("_all", F.split(before, "\n", -1)).select(
        *[(after if c == text_col else F.col("_doc")[c]).alias(c) for c in columns],
        F.size("_all").cast("long").alias("n_lines"),
        F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).cast("long").alias("n_dropped"),
    )
