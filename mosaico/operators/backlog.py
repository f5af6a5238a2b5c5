"""How much was open at the end of each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_backlog(items: DataFrame, opened: Column, closed: Column, by: Sequence[str] = ()) -> DataFrame:
    """``by``, ``day``, ``n_open`` at its end, ``n_opened`` and ``n_closed`` that day,
    for every day from a group's first to its last opening.

    ``opened`` and ``closed`` are dates. Items without an opening don't count; those
    without a closing stay open. An item closed before it was opened is open for no
    day. NULL in ``by`` is a group of its own.

    The items are read once: each gives up to three events, and all later steps work
    on one row per group and day with an event. Days without one repeat the row before.
    """
    def event(day: Column, n_opened: int, n_closed: int, n_done: int) -> Column:
        return F.struct(day.alias("day"), F.lit(n_opened).alias("n_opened"),
                        F.lit(n_closed).alias("n_closed"), F.lit(n_done).alias("n_done"))

    done = F.when(F.col("_closed").isNotNull(), F.greatest("_opened", "_closed"))
    per_day = (items.select(*by, opened.alias("_opened"), closed.alias("_closed"))
               .where(F.col("_opened").isNotNull())
               .select(*by, F.explode(F.array(event(F.col("_opened"), 1, 0, 0), event(F.col("_closed"), 0, 1, 0),
                                              event(done, 0, 0, 1))).alias("e"))
               .where(F.col("e.day").isNotNull())
               .groupBy(*by, F.col("e.day").alias("day"))
               .agg(*[F.sum(f"e.{n}").alias(n) for n in ("n_opened", "n_closed", "n_done")]))
    group = Window.partitionBy(*by)
    in_order = group.orderBy("day")
    opening_day = F.when(F.col("n_opened") > 0, F.col("day"))
    last = F.max(opening_day).over(group)
    until = F.least(F.date_sub(F.lead("day").over(in_order), 1), last)
    filled = per_day.select(
        *by, "day", "n_opened", "n_closed", F.sum(F.col("n_opened") - F.col("n_done")).over(in_order).alias("n_open"),
        F.min(opening_day).over(group).alias("_first"), until.alias("_until")).where(
        (F.col("day") >= F.col("_first")) & (F.col("day") <= F.col("_until")))
    on_day = lambda c: F.when(F.col("_day") == F.col("day"), F.col(c)).otherwise(F.lit(0)).cast("bigint").alias(c)
    return (filled.withColumn("_day", F.explode(F.sequence("day", "_until")))
            .select(*by, F.col("_day").alias("day"), F.col("n_open").cast("bigint").alias("n_open"),
                    on_day("n_opened"), on_day("n_closed")))
