"""Reports over the audit log: change summaries, field state as of an instant,
late arrivals, hot keys and daily volume.

The log is the largest table and one key holds a large share of its rows.
Every report here is a keyed aggregate that Spark combines map-side (the hot
key is reduced to one row per map task before any shuffle), or a blocked
prefix scan; none gathers a key's rows into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.operators.scan import running_max_before
from mosaico.sources.tables import Sources

FIELD_KEY = ("ds_source", "ds_table", "cd_key", "ds_field")
DEFAULT_INSTANT = dt.datetime(2021, 1, 1)


def _latest():
    """Latest record of a group: greatest (dt_log, cd_log), payload alongside."""
    return F.max(F.struct("dt_log", "cd_log", "ds_after"))


def audit_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per changed record and field: changes, first and last change, last value."""
    log = Sources(spark, source_dir).audit_log
    return (log.groupBy(*FIELD_KEY).agg(
        F.count("*").alias("n_changes"), F.min("dt_log").alias("first_log"),
        F.max("dt_log").alias("last_log"), _latest().alias("l"))
        .select(*FIELD_KEY, "n_changes", "first_log", "last_log",
                F.col("l.ds_after").alias("last_value")))


def field_state_asof(log: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each logged field's value as of ``instant``: the latest record at or before it."""
    return (log.where(F.col("ds_field").isNotNull() & (F.col("dt_log") <= F.lit(instant)))
            .groupBy(*FIELD_KEY).agg(_latest().alias("l"))
            .select(*FIELD_KEY, F.col("l.ds_after").alias("value_asof"),
                    F.col("l.dt_log").alias("changed_at"), F.col("l.cd_log").alias("cd_log")))


def audit_state_asof(spark: SparkSession, source_dir: str,
                     instant: dt.datetime = DEFAULT_INSTANT) -> DataFrame:
    """Field values reconstructed as of the default instant."""
    return field_state_asof(Sources(spark, source_dir).audit_log, instant)


def audit_late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records logged earlier than a record of the same source that arrived
    (by ``cd_log``) before them, with how late they are."""
    log = Sources(spark, source_dir).audit_log.select("cd_log", "ds_source", "dt_log")
    m = running_max_before(log, ["ds_source"], ["cd_log"], "dt_log", "max_before")
    return (m.where(F.col("dt_log") < F.col("max_before"))
            .select("cd_log", "ds_source", "dt_log", "max_before",
                    F.timestamp_diff("MICROSECOND", "dt_log", "max_before").alias("lateness_us")))


HOT_KEYS = 20


def audit_hot_keys(spark: SparkSession, source_dir: str, top: int = HOT_KEYS) -> DataFrame:
    """The keys with the most change records (a top-k report) and their share of
    the whole log. The ranking is a distributed top-k: each partition keeps its
    best ``top`` groups."""
    from pyspark.sql import Window
    log = Sources(spark, source_dir).audit_log
    total = log.select(F.count("*")).scalar()
    g = log.groupBy("ds_source", "cd_key").agg(F.count("*").alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("ds_source").asc(), F.col("cd_key").asc()]
    best = g.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "ds_source", "cd_key", "n_rows",
                       (F.col("n_rows") / total).alias("share"))


def audit_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change records and distinct keys per source, day, table and operation."""
    log = Sources(spark, source_dir).audit_log
    return (log.groupBy("ds_source", F.to_date("dt_log").alias("day"), "ds_table",
                        "ds_operation")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("cd_key").alias("n_keys")))


def exam_signature_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per exam: signed reports, distinct signature times, first and last."""
    sr = Sources(spark, source_dir).signed_reports
    return sr.groupBy("ds_source", "cd_laudo").agg(
        F.count("*").alias("n_rows"), F.count_distinct("dt_assinado").alias("n_times"),
        F.min("dt_assinado").alias("first_signed"), F.max("dt_assinado").alias("last_signed"))
