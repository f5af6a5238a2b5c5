"""Passages that repeat across documents, by content-defined chunking.

A gear rolling hash runs over the bytes of a text, and a chunk ends wherever
certain bits are zero, and at the end of a line. Whether a chunk ends depends on the last ``WINDOW`` bytes
only,
so text inserted before a passage does not move the cuts inside it: a
passage copied into another document yields the same chunks there.

Each chunk is reduced to a digest. A digest seen in several documents marks its
chunk as repeated, and neighbouring repeated chunks join into a stretch.
Stretches shorter than ``MIN_WORDS`` words are chance or set phrases and left
alone. The others are cut into passages where the document turns from the first
holder of the text into a later one or back, so that each text is kept once. Since the ends of a copied passage fall inside chunks that hold other
text as well, a reported passage lacks up to a few words at each end.

Texts are read once. What is shuffled is a digest and two numbers per chunk; a
chunk in a third of all documents is counted before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mosaico.session import written

WINDOW = 16
MEAN_CHUNK = 32  # a power of two
MIN_WORDS = 20
# One random number for each value of a byte.
GEAR = np.random.default_rng(20240611).integers(0, 1 << 32, 256, dtype=np.uint32)

IS_WHITE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))


def chunk_ends(data: bytes) -> np.ndarray:
    """Where the chunks of ``data`` end; the last is its length."""
    read = np.frombuffer(data, np.uint8)
    h = GEAR[read]
    reach = 1
    while reach < WINDOW:  # h[i] covers twice as many bytes after each step
        h[reach:] += h[:-reach] << np.uint32(reach)
        reach *= 2
    # The top bit of the window's hash depends on all of its bytes.
    cut = (h >> np.uint32(WINDOW - MEAN_CHUNK.bit_length() + 1)) & np.uint32(MEAN_CHUNK - 1) == 0
    ends = np.flatnonzero(cut | (read == 10)) + 1
    return ends if len(ends) and ends[-1] == len(data) else np.append(ends, len(data))


def text_chunks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``start`` and ``length`` in bytes of the
    UTF-8 text, ``words`` that start in it, and ``digest``."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, parts = [], []
            for i, text in zip(batch["id"], batch["text"]):
                data = (text or "").encode("utf-8", "surrogatepass")
                if not data:
                    continue
                ends = chunk_ends(data)
                starts = np.concatenate(([0], ends[:-1]))
                white = IS_WHITE[np.frombuffer(data, np.uint8)]
                begins = ~white & np.concatenate(([True], white[:-1]))
                ids.extend([i] * len(ends))
                parts.append((starts, ends - starts,
                              np.add.reduceat(begins, starts, dtype=np.int64),
                              np.array([xxhash.xxh64_intdigest(data[a:b]) for a, b in
                                        zip(starts.tolist(), ends.tolist())], np.uint64).view(np.int64)))
            if parts:
                columns = [np.concatenate(c) for c in zip(*parts)]
                yield pd.DataFrame({"id": pd.Series(ids, dtype=batch["id"].dtype), **dict(zip(
                    ("start", "length", "words", "digest"), columns))})

    return (docs.where(F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(cut, f"id {id_type}, start int, length int, words int, digest bigint"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage that another document holds too: ``id_col``,
    ``start`` and ``length`` in bytes of the UTF-8 text, ``words``, ``first_id``
    (the smallest id among the documents that hold its first chunk) and
    ``keep`` (this document is the first holder of the whole passage; a passage
    without it can be cut, as every part of it is kept elsewhere). Neighbouring
    passages count together for ``min_words``.

    Repeats within one document do not count. Null and empty texts hold nothing;
    rows without an id are left out, and rows that repeat an id count as one
    document. Other columns are not read. An empty table gives an empty result.
    """
    chunks = written(text_chunks(docs, id_col, text_col), "chunks")
    shared = (chunks.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
              .where(F.col("first_id") != F.col("last_id")).drop("last_id"))
    in_order = Window.partitionBy("id").orderBy("start")
    hits = (chunks.join(shared, "digest").drop("digest")
            .withColumn("before", F.lag("start").over(in_order))
            .where(F.col("before").isNull() | (F.col("before") < F.col("start"))))
    gap = F.lag(F.col("start") + F.col("length"), 1, -1).over(in_order) != F.col("start")
    # A chunk in which no word starts, like a blank line, goes with its neighbours.
    own = F.when(F.col("words") > 0, F.col("first_id") == F.col("id"))
    in_run = Window.partitionBy("id", "run").orderBy("start")
    own_before = F.last("own", ignorenulls=True).over(in_run.rowsBetween(Window.unboundedPreceding, -1))
    turns = F.coalesce(F.col("own") != F.col("own_before"), F.lit(False)).cast("int")
    first = F.min_by("first_id", F.struct(F.col("words") == 0, "start"))
    return (hits.withColumn("gap", gap.cast("int"))
            .withColumn("run", F.sum("gap").over(in_order))
            .withColumn("own", own).withColumn("own_before", own_before)
            .withColumn("part", F.sum(turns).over(in_run))
            .groupBy("id", "run", "part")
            .agg(F.min("start").alias("start"), F.sum("length").alias("length"),
                 F.sum("words").alias("words"), first.alias("first_id"))
            .withColumn("run_words", F.sum("words").over(Window.partitionBy("id", "run")))
            .where(F.col("run_words") >= min_words)
            .select(F.col("id").alias(id_col), "start", "length", "words", "first_id",
                    (F.col("first_id") == F.col("id")).alias("keep")))
