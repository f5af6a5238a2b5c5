"""Joins that stay balanced when one key holds a large share of the rows.

Many joins here are many-to-one: a large table (audit-log records, graph
links) meets a table with at most one row per key (exam requests, link
labels). A hash join sends every row of a key to one task, so a key holding
a third of the rows makes one task do a third of the work. ``salted_join``
splits such keys:

1. ``hot_keys`` finds keys with more than ``threshold`` rows, by a grouped
   count that Spark combines map-side. At most ``rows / threshold`` keys can
   qualify, and the set's size is measured before it is broadcast.
2. Rows of a hot key on the many side get a salt ``0..salts-1`` from a hash of
   the row (deterministic, so a retried task salts the same way); the single
   row of that key on the one side is repeated once per salt. All other keys
   keep salt 0 and a single copy.
3. The join runs on ``keys + salt``: a hot key is spread over ``salts`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mosaico.operators.storage import path_exists
from mosaico.session import new_run_dir, written
from mosaico.sources.tables import Sources

DEFAULT_THRESHOLD = 100_000
DEFAULT_SALTS = 32
MAX_BROADCAST_HOT_KEYS = 1_000_000

# Where the hot keys of landed extracts were saved, by session, folder, table, keys and
# threshold. They only decide how rows are spread, never a result, so they may be
# reused even if an extract is landed again in the same folder.
_SAVED: dict[tuple, str] = {}


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Keys of ``df`` holding more than ``threshold`` rows."""
    return df.groupBy(*keys).count().where(F.col("count") > threshold).select(*keys)


def extract_hot_keys(src: Sources, table: str, keys: Sequence[str],
                     threshold: int = DEFAULT_THRESHOLD) -> DataFrame | None:
    """Hot keys of a landed extract, counted once per session. None if ``src`` takes
    the table from elsewhere, such as a micro-batch."""
    if table in src.overrides:
        return None
    name = (src.spark.sparkContext.applicationId, src.source_dir, table, *keys, threshold)
    if name not in _SAVED or not path_exists(src.spark, _SAVED[name]):
        path = new_run_dir(src.spark, "hot-keys")
        hot_keys(src.table(table), keys, threshold).write.parquet(path)
        _SAVED[name] = path
    return src.spark.read.schema(src.table(table).select(*keys).schema).parquet(_SAVED[name])


def salted_join(many: DataFrame, one: DataFrame, keys: Sequence[str], how: str = "inner",
                hot: DataFrame | None = None, threshold: int = DEFAULT_THRESHOLD,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Join ``many`` to ``one`` (at most one row per key) on ``keys``, spreading
    hot keys of ``many`` over ``salts`` tasks. ``how`` is ``inner`` or ``left``
    (rows of ``many`` are kept). ``hot`` may be given when already known."""
    if hot is None:  # saved, since it is read three times and ``many`` may be costly
        hot = written(hot_keys(many, keys, threshold), "hot-keys")
    n_hot = hot.count()
    if n_hot == 0:
        return many.join(one, list(keys), how)
    flagged = hot.withColumn("_hot", F.lit(True))
    if n_hot <= MAX_BROADCAST_HOT_KEYS:
        flagged = F.broadcast(flagged)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in many.columns]), F.lit(salts)).cast("int")
    m = (many.join(flagged, list(keys), "left")
         .withColumn("_salt", F.when(F.col("_hot"), salt).otherwise(F.lit(0)))
         .drop("_hot"))
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(
        F.array(F.lit(0)))
    o = (one.join(flagged, list(keys), "left")
         .withColumn("_salt", F.explode(copies)).drop("_hot"))
    return m.join(o, [*keys, "_salt"], how).drop("_salt")
