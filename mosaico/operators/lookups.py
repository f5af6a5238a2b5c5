"""Audit-log lookups: event times recovered from change records.

The audit log is the largest table and one key holds a large share of it, so
both lookups reduce the log per key *before* it meets anything else whenever
the semantics allow, and otherwise join on the key (never a range or a
nested loop) and reduce right after the join:

* ``first_event`` is a pure per-key minimum: the log is grouped first (a
  map-side combined ``min``/``count``), so the hot key is one row per map task
  before the shuffle, and the small per-key result is joined to the facts.
* ``first_event_after`` depends on each fact's own request time, so the
  filtered log is joined to the facts on the equality key and the time
  condition is a post-join filter; the per-fact ``min`` is combined map-side.
  The fact side holds one row per key, so a hot key is split with a salted
  join (``operators.skew``): its log rows spread over many tasks and its one
  fact row is repeated for each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mosaico.operators.skew import DEFAULT_THRESHOLD, salted_join
from mosaico.session import shared_root


def first_event(facts: DataFrame, log: DataFrame, keys: Sequence[tuple[str, str]],
                where: Column, ts: str, result: str, count_as: str | None = None) -> DataFrame:
    """Add ``result``: the earliest ``ts`` of log rows matching ``where`` whose key
    columns equal the fact's (``keys`` pairs fact column with log column); NULL
    when there is none. ``count_as`` also adds the number of matching rows."""
    log_keys = [lk for _, lk in keys]
    aggs = [F.min(ts).alias(result)]
    if count_as:
        aggs.append(F.count("*").alias(count_as))
    per_key = log.where(where).groupBy(*log_keys).agg(*aggs)
    per_key = per_key.select(*[F.col(lk).alias(fk) for fk, lk in keys],
                             *[a for a in [result, count_as] if a])
    out = facts.join(per_key, [fk for fk, _ in keys], "left")
    if count_as:
        out = out.withColumn(count_as, F.coalesce(F.col(count_as), F.lit(0)).cast("bigint"))
    return out


def first_event_after(facts: DataFrame, log: DataFrame, keys: Sequence[tuple[str, str]],
                      where: Column, after: str, rank_by: str, ts: str,
                      result: str, hot_threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Add ``result``: among log rows matching ``where`` with the fact's key and
    ``ts`` strictly after the fact's ``after`` time, the ``ts`` of the row with
    the smallest ``rank_by`` (binary order; ties go to the earliest ``ts``).
    NULL when there is none, including when ``after`` is NULL.

    ``facts`` must hold one row per key. They are read twice (as the request
    side of the join and as the rows the result is attached to), so they are
    checkpointed to the shared folder first: computed once, lineage cut.
    """
    shared_root(facts.sparkSession)
    facts = facts.checkpoint()
    fact_keys = [fk for fk, _ in keys]
    requests = facts.select(*fact_keys, after).where(F.col(after).isNotNull())
    hits = log.where(where & F.col(rank_by).isNotNull()).select(
        *[F.col(lk).alias(fk) for fk, lk in keys], F.col(rank_by).alias("_rank"),
        F.col(ts).alias("_ts"))
    best = (salted_join(hits, requests, fact_keys, "inner", threshold=hot_threshold)
            .where(F.col("_ts") > F.col(after))
            .groupBy(*fact_keys)
            .agg(F.min(F.struct("_rank", "_ts")).alias("_best"))
            .select(*fact_keys, F.col("_best._ts").alias(result)))
    return facts.join(best, fact_keys, "left")
