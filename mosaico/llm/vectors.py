"""Embedding vectors as whole numbers, and the round that codebooks and clusters share.

Vectors are scaled, rounded down and written once to the shared folder. After that,
every distance, sum and mean is exact, whatever the order in which Spark adds them up.
A round sends the centres (a fixed number) to all tasks, sums the vectors nearest to
each centre within a task, and adds up those sums in Spark. No vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mosaico.session import written

SCALE = 256
# Larger components are held at this value, so that no squared distance or sum overflows.
LIMIT = 1 << 26

# Takes rows (n, parts, width) and centres (parts, centres, width); returns the
# nearest centre of each part and its squared distance, both (n, parts).
Nearest = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def whole_numbers(df: DataFrame, vector_col: str, dims: int, columns: Sequence[str]) -> DataFrame:
    """``columns`` of ``df`` and ``numbers``, its vectors as integers: 256 times each
    component, rounded down. Vectors that are null, hold a null or non-finite
    component or have another length than ``dims`` are dropped."""
    inf = float("inf")
    unfit = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | x.isin(inf, -inf))
    number = lambda x: F.floor(F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LIMIT))),
                                          F.lit(float(-LIMIT)))).cast("int")
    kept = df.where((F.size(vector_col) == dims) & ~unfit)
    return written(kept.select(*columns, F.transform(vector_col, number).alias("numbers")), "vectors")


def matrix(numbers: pa.Array, parts: int = 1) -> np.ndarray:
    """A column of equally long integer vectors as an array (rows, parts, width)."""
    flat = numbers.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return flat.reshape(len(numbers), parts, -1)


def refine(vectors: DataFrame, centres: np.ndarray, nearest: Nearest, rounds: int) -> np.ndarray:
    """``centres`` after ``rounds`` rounds. In each, every vector part goes to its
    nearest centre, and a centre with any becomes their mean, rounded down."""
    for _ in range(rounds):
        if centres.size:
            centres = next_centres(vectors, centres, nearest)
    return centres


def next_centres(vectors: DataFrame, centres: np.ndarray, nearest: Nearest) -> np.ndarray:
    parts, size, width = centres.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place of each centre counts its rows.
        sums = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            rows = matrix(batch["numbers"], parts)
            chosen, _ = nearest(rows, centres)
            for p in range(parts):
                sums[p, :, width] += np.bincount(chosen[:, p], minlength=size)
                for d in range(width):  # doubles hold the sums of one batch exactly
                    sums[p, :, d] += np.bincount(chosen[:, p], rows[:, p, d], size).astype(np.int64)
        place = np.flatnonzero(np.repeat(sums[:, :, width].ravel() > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

    totals = np.zeros(parts * size * (width + 1), object)
    for row in (vectors.select("numbers").mapInArrow(add_up, "place bigint, total bigint")
                .groupBy("place").agg(F.sum("total").alias("total")).collect()):
        totals[row["place"]] = row["total"]
    totals = totals.reshape(parts, size, width + 1)
    used = totals[:, :, width] > 0
    centres = centres.copy()
    centres[used] = (totals[used][:, :width] // totals[used][:, width:]).astype(np.int64)
    return centres
