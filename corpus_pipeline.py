"""From raw documents to a training mix, in five stages.

Each stage takes ``(spark, docs, source_dir)`` and works on everything the stage
before it kept. ``run`` writes each stage's result to the shared folder and
rereads it, so a lost executor never repeats an earlier stage.

Null texts count as empty and go with the first stage, so do texts without words.
Rows that repeat an id are one document in the stages on copies and passages; rows
without an id are never taken for a copy or a leak. Extra columns are kept as they
are. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.llm import decontamination, line_templates, mixing, quality, simhash
from mosaico.llm.text import read_table
from mosaico.session import written


def keep_good_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that recur across documents; ``n_chars`` follows the text."""
    return (line_templates.drop_recurring_lines(docs)
            .withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group. Rows that
    repeat an id are one document and stay together."""
    groups = simhash.near_duplicates(docs, shingle=4, max_distance=4)
    surplus = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = decontamination.find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in the mix, with ``taken``: how many of their words it
    takes, repeats counted. It replaces a column of that name."""
    docs = docs.drop("taken")
    taken = (mixing.words_taken(mixing.mix_sources(docs)).where(F.col("taken") > 0)
             .groupBy(F.col("id").alias("_id")).agg(F.sum("taken").alias("taken")))
    return docs.join(taken, docs["doc_id"].eqNullSafe(F.col("_id"))).select(*docs.columns, "taken")


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_recurring_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
