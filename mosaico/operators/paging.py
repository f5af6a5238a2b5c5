"""One page of a large ordered table, at a cost that doesn't grow with the page number.

Rows are counted per range of the leading order column. The counts tell which ranges
the page lies in, and only their rows are sorted. A range with too many rows (a key
that holds a large share of the table) is counted once more by its exact keys and
ranges of the second column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = 1 << 16
MAX_SORTED = 1_000_000


def _place(values: list[Column]) -> Column:
    """A sort key in which a null first value comes last."""
    values = [v.cast("bigint") for v in values]
    return F.struct(values[0].isNull().alias("last"), *[v.alias(f"v{i}") for i, v in enumerate(values)])


def page_rows(df: DataFrame, first: str, second: str, page: int, size: int, span: int = RANGE,
              max_sorted: int = MAX_SORTED) -> DataFrame:
    """Rows of ``page`` (from 1) of ``size`` rows each, by the integer columns
    ``first`` (nulls last), then ``second``, with their 1-based position ``pos``.
    ``second`` has no nulls; together they identify a row."""
    start, end = (page - 1) * size, page * size
    part = lambda name: F.floor(F.col(name) / span)
    rows, before = df, 0
    for values in ([part(first)], [F.col(first), part(second)]):
        rows = rows.withColumn("_place", _place(values))
        upto = F.sum("n").over(Window.orderBy("_place"))  # one row for each range
        hit = (rows.groupBy("_place").agg(F.count("*").alias("n")).withColumn("upto", upto + before)
               .where((F.col("upto") > start) & (F.col("upto") - F.col("n") < end))
               .agg(F.min("_place").alias("low"), F.max("_place").alias("high"), F.sum("n").alias("n"),
                    F.min(F.col("upto") - F.col("n")).alias("before")).first())
        if hit["n"] is None:
            return df.limit(0).select(F.lit(0).cast("bigint").alias("pos"), "*")
        low, high = (_place([F.lit(v) for v in list(hit[side])[1:]]) for side in ("low", "high"))
        rows = rows.where(F.col("_place").between(low, high)).drop("_place")
        before = hit["before"]
        if hit["n"] <= max_sorted:
            break
    order = [F.col(first).asc_nulls_last(), F.col(second).asc()]
    return (rows.orderBy(*order).limit(end - before)
            .withColumn("pos", (F.row_number().over(Window.orderBy(*order)) + before).cast("bigint"))
            .where(F.col("pos") > start).select("pos", *df.columns))
