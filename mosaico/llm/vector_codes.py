"""Vectors compressed to one byte-sized code for each of their parts.

Vectors are cut into equal parts. Each part position has a codebook of up to 64
entries, and a part is stored as the number of its nearest entry. Components are
integers with few different values, so distances need no arithmetic on whole
vectors: for each dimension, the different values of a batch form a dictionary, and
the squared differences of every value to all entries are tabulated once. The
distances of a part are then looked up by dictionary code and added over its
dimensions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mosaico.llm.vectors import matrix, refine, whole_numbers
from mosaico.operators.skew import salted_join
from mosaico.session import written

PARTS = 16
ENTRIES = 64
ROUNDS = 2
MAX_BROADCAST_LABELS = 1_000_000


@dataclass(frozen=True)
class Compressed:
    """``codebooks`` (parts, entries, width), and ``vectors``: the kept rows' columns,
    ``codes`` (one number per part) and ``error``, the squared distance between a
    vector and what its codes stand for."""

    codebooks: np.ndarray
    vectors: DataFrame

    def digest(self) -> str:
        """SHA-256 of all entries' components in order, as comma-separated decimals."""
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()


def nearest_entries(rows: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part of every row, the first of equally near ones,
    and its squared distance."""
    n, parts, width = rows.shape
    chosen, error = np.zeros((n, parts), np.int64), np.zeros((n, parts), np.int64)
    for p in range(parts):
        distances = np.zeros((n, codebooks.shape[1]), np.int64)
        for d in range(width):
            values, codes = np.unique(rows[:, p, d], return_inverse=True)
            distances += np.square(values[:, None] - codebooks[p, :, d])[codes]
        chosen[:, p] = distances.argmin(axis=1)
        error[:, p] = distances.min(axis=1)
    return chosen, error


def compress(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             label_col: str = "label", dims: int = 64, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> Compressed:
    """Fit codebooks to all vectors of ``df`` and code every vector.

    Vectors that are null, hold a null or non-finite component or have another
    length than ``dims`` are dropped. The codebooks start from the vectors with the
    smallest ids (of rows that repeat an id, smaller vectors first; null ids last);
    with fewer vectors than ``entries`` they are shorter. Only ``id_col`` and
    ``label_col`` are kept beside the codes. An empty table gives empty codebooks.
    """
    vectors = whole_numbers(df.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                                      F.col(vector_col).alias("vector")), "vector", dims, ["id", "label"])
    first = vectors.orderBy(F.asc_nulls_last("id"), "numbers").limit(entries).collect()
    start = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), parts, dims // parts)
    codebooks = refine(vectors, start.transpose(1, 0, 2), nearest_entries, rounds)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, error = nearest_entries(matrix(batch["numbers"], parts), codebooks)
            codes = pa.FixedSizeListArray.from_arrays(pa.array(chosen.ravel(), pa.int32()), parts)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], codes.cast(pa.list_(pa.int32())), pa.array(error.sum(axis=1))],
                ["id", "label", "codes", "error"])

    types = dict(vectors.dtypes)
    coded = vectors.mapInArrow(code, f"id {types['id']}, label {types['label']}, codes array<int>, error bigint")
    return Compressed(codebooks, written(coded, "vector-codes"))


def with_label_error(vectors: DataFrame, max_broadcast: int = MAX_BROADCAST_LABELS) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors of the same label
    (null is a label; null where the sum exceeds a long). One label may hold any
    share of the vectors."""
    keyed = vectors.withColumn("_label", F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")))
    totals = written(keyed.groupBy("_label").agg(F.try_sum("error").alias("label_error")), "label-errors")
    if totals.count() <= max_broadcast:
        return keyed.join(F.broadcast(totals), "_label").drop("_label")
    return salted_join(keyed, totals, ["_label"]).drop("_label")
