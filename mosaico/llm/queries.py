"""The operators applied to whole corpus tables, with production parameters.

Each query is a function ``(spark, source_dir) -> DataFrame``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.llm import (byte_pairs, chunks, clusters, decontamination, extraction, line_templates, mixing,
                         quality, simhash, token_counts, toxicity, vector_codes, warc)
from mosaico.llm.text import read_table
from mosaico.session import new_run_dir


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix at the target weights takes."""
    mix = mixing.mix_sources(read_table(spark, source_dir, "documents"))
    return mixing.words_taken(mix).withColumnRenamed("id", "doc_id")


def counted_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of tokens, as token totals take it."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return read_table(spark, source_dir, "documents").select(
        "doc_id", "source", "lang", F.lit("byte_bpe_50k").alias("tokenizer"),
        token_counts.count_tokens(F.col("text"), vocabulary).alias("tokens"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that several documents hold, with their place in each."""
    return chunks.repeated_passages(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and where."""
    return decontamination.find_leaks(read_table(spark, source_dir, "documents"),
                                      read_table(spark, source_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pages' records as read back from a new WARC archive."""
    path = f"{new_run_dir(spark, 'archive')}"
    warc.write_archive(read_table(spark, source_dir, "pages"), path)
    return warc.read_archive(spark, path, with_payload=False).drop("payload", "url")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity and its toxic sentences. A fifth of the ids is
    held out of training, to measure the scores on."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit_sample(docs, labels.where(~held_out))
    return (docs.withColumn("held_out", held_out).withColumn("found", toxicity.score(F.col("text"), model))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.toxic_sentences"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    trees = extraction.train(spark)
    return (read_table(spark, source_dir, "pages")
            .select("page_id", "url", extraction.extract(F.col("html"), trees).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))


def text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements of every text, and whether the quality rules keep it."""
    docs = read_table(spark, source_dir, "documents")
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rules = quality.BASE_RULES + quality.order_rules(docs, quality.RULES)
    base = F.coalesce(F.col("found.rejected_by").isin([r.name for r in quality.BASE_RULES]), F.lit(False))
    return (docs.select("doc_id", quality.judge(F.col("text"), rules, measures).alias("found"))
            .select("doc_id", *[f"found.{m}" for m in measures], base.alias("base_failed"),
                    F.col("found.rejected_by").isNull().alias("kept"), "found.rejected_by"))


def texts_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents."""
    return line_templates.drop_recurring_lines(read_table(spark, source_dir, "documents")).select(
        "doc_id", "text", "lines_dropped")


def vector_compression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, with the error of coding it and its label."""
    packed = vector_codes.compress(read_table(spark, source_dir, "embeddings"))
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return vector_codes.with_label_error(packed.vectors).select(
        F.col("id").alias("vec_id"), F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(packed.digest()).alias("codebooks_sha256"))


def token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's byte-level token ids and of the text they decode to."""
    vocabulary = byte_pairs.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = read_table(spark, source_dir, "documents").select(
        "doc_id", byte_pairs.encode(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's cluster, its distance to the centroid and the clusters' inertia."""
    found = clusters.cluster(read_table(spark, source_dir, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(
        F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))
