"""Turn raw documents into token ids for training, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder with the tables ``labels`` and ``benchmark``; it returns documents
again, with the same columns.  The last one returns token ids.  ``run`` writes
every stage's result as Parquet before the next one reads it, so a lost
executor never sets the work back by more than a stage.

Null texts count as empty and stay; so do rows with a null id, which no stage
compares with others.  Rows that repeat an id are judged each by its own text,
but go together if one of them is a near copy.  Of equal documents, the one with the smallest id stays.  An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatplan.llm import chunk_codec, decontamination, jaccard_join, line_dedup, toxicity
from seatplan.llm.queries import table, tokenizer_path
from seatplan.operators.ordering import scratch_folder


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with the length of the text as it is now."""
    length = F.char_length("text").cast("long")
    return docs.select(*[length.alias(c) if c == "n_chars" else c for c in columns])


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic."""
    scored = toxicity.score(docs, toxicity.fit(docs, table(spark, data_dir, "labels")))
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that stand in several documents from all but the first."""
    return _counted(line_dedup.drop_repeated_lines(docs), docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents connected by near copies, keep the one with the smallest id."""
    others = jaccard_join.link_similar(docs).where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _counted(decontamination.remove_passages(docs, table(spark, data_dir, "benchmark")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``ids``, ``n_tokens``."""
    return chunk_codec.encode_texts(docs, tokenizer_path()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmark_passages),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = scratch_folder(spark, "corpus")
    docs = table(spark, data_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
