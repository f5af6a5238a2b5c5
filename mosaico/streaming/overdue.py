"""Alerts for exams whose report isn't signed in time, kept while the audit log streams.

A streaming aggregation holds, for each exam, when it reached remote reporting and
its best signature record, and for each source the latest log time, which is that
source's "now". All are minimums or maximums, so late records count and their order
doesn't matter.

An exam can become overdue without a record of its own, merely because time passes.
Each micro-batch therefore also looks at the exams that were waiting before it. That
list holds only exams that are neither signed nor overdue yet, so it is as long as the
work of one time limit, not as the log.

Each micro-batch writes three folders: ``now`` (a row per source), ``waiting``, and
``changes``, the alerts raised, corrected or withdrawn. They follow from the state and
from the folders of the batch before. A batch that is repeated after a failure thus
overwrites its folders with the same rows: no alert is lost or given twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.functions.columns import micros_between
from mosaico.operators.storage import path_exists
from mosaico.plans.jobs import table_path
from mosaico.plans.teleradiology import exam_requests, integration_where, signature_where
from mosaico.session import new_run_dir, written
from mosaico.sources.tables import Sources
from mosaico.streaming.refresh import DEFAULT_FILES_PER_BATCH, landed_stream, run_available

ALERTS = "laudos_atrasados"
LIMIT_HOURS = 24
EXAM = ["ds_source", "cd_exame"]
NOW = "ds_source string, now timestamp_ntz"
EXAM_TIMES = ("ds_source string, cd_exame bigint, dt_integracao timestamp_ntz, "
              "dt_primeira_assinatura timestamp_ntz")


def exam_times(log: DataFrame, requests: DataFrame) -> DataFrame:
    """Per exam: ``dt_integracao`` and ``dt_primeira_assinatura``. Rows without an exam
    hold the latest log time of their source, ``now``. ``log`` may be a stream."""
    signature = signature_where() & F.col("ds_after").isNotNull()
    events = (log.where(signature | integration_where())
              .select("ds_source", F.col("cd_key").alias("cd_exame"), "dt_log",
                      F.when(integration_where(), F.col("dt_log")).alias("integrated"),
                      F.when(signature, F.struct("ds_after", "dt_log")).alias("signature"))
              .join(requests, EXAM)
              .withColumn("signature", F.when(F.col("dt_log") > F.col("dt_pedido"), F.col("signature")))
              .select(*EXAM, "integrated", "signature", "dt_assinado", F.lit(None).cast("timestamp_ntz").alias("now")))
    clock = log.select("ds_source", F.col("dt_log").alias("now"))
    return (events.unionByName(clock, allowMissingColumns=True).groupBy(*EXAM)
            .agg(F.min("integrated").alias("dt_integracao"), F.min("signature").alias("signature"),
                 F.max("dt_assinado").alias("dt_assinado"), F.max("now").alias("now"))
            .select(*EXAM, "dt_integracao",
                    F.coalesce("signature.dt_log", "dt_assinado").alias("dt_primeira_assinatura"), "now"))


def stream_overdue_reports(spark: SparkSession, source_dir: str, landing_dir: str, warehouse: str,
                           limit_hours: int = LIMIT_HOURS,
                           files_per_batch: int = DEFAULT_FILES_PER_BATCH) -> None:
    """Bring the alerts up to date with the audit log landed in ``landing_dir``.
    ``overdue_reports`` reads them, also while this runs."""
    path = table_path(warehouse, ALERTS)
    requests = written(exam_requests(Sources(spark, source_dir)), "exam-requests")

    def before(epoch: int, part: str, schema: str) -> DataFrame:
        if epoch == 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{path}/{part}/epoch={epoch - 1}")

    def keep(rows: DataFrame, epoch: int, part: str) -> None:
        rows.write.mode("overwrite").parquet(f"{path}/{part}/epoch={epoch}")

    def apply(changed: DataFrame, epoch: int) -> None:
        changed = changed.persist()
        # One row per source.
        clocks = changed.where(F.col("now").isNotNull()).select("ds_source", "now")
        keep(before(epoch, "now", NOW).unionByName(clocks).groupBy("ds_source").agg(F.max("now").alias("now"))
             .coalesce(1), epoch, "now")
        now = spark.read.schema(NOW).parquet(f"{path}/now/epoch={epoch}")

        exams = changed.where(F.col("cd_exame").isNotNull()).drop("now")
        waiting = before(epoch, "waiting", EXAM_TIMES).join(exams.select(*EXAM), EXAM, "left_anti")
        until = F.coalesce("dt_primeira_assinatura", "now")
        late = until > F.col("dt_integracao") + F.expr(f"INTERVAL {int(limit_hours)} HOURS")
        judged = (exams.withColumn("changed", F.lit(True))
                  .unionByName(waiting.withColumn("changed", F.lit(False)))
                  .join(now, "ds_source").withColumn("overdue", F.coalesce(late, F.lit(False))))
        keep(judged.where(F.col("changed") | F.col("overdue")).drop("changed", "now"), epoch, "changes")
        still = ~F.col("overdue") & F.col("dt_integracao").isNotNull() & F.col("dt_primeira_assinatura").isNull()
        keep(judged.where(still).drop("changed", "now", "overdue"), epoch, "waiting")
        changed.unpersist()

    log = landed_stream(spark, landing_dir, "audit_log", files_per_batch=files_per_batch)
    run_available(exam_times(log, requests), apply, table_path(warehouse, "_checkpoints/overdue_reports"),
                  output_mode="update")


def overdue_reports(spark: SparkSession, warehouse: str) -> DataFrame:
    """The alerts that stand now, with the ``hours`` from integration to the first
    signature, or to now if there is none."""
    path = table_path(warehouse, ALERTS)
    if not path_exists(spark, f"{path}/changes"):
        return spark.createDataFrame([], f"{EXAM_TIMES}, hours double")
    now = (spark.read.schema(f"{NOW}, epoch bigint").parquet(f"{path}/now")
           .groupBy("ds_source").agg(F.max("now").alias("now")))
    changes = spark.read.schema(f"{EXAM_TIMES}, overdue boolean, epoch bigint").parquet(f"{path}/changes")
    last = F.max(F.struct("epoch", "overdue", "dt_integracao", "dt_primeira_assinatura")).alias("last")
    until = F.coalesce("dt_primeira_assinatura", "now")
    return (changes.groupBy(*EXAM).agg(last).select(*EXAM, "last.*").where("overdue").join(now, "ds_source")
            .select(*EXAM, "dt_integracao", "dt_primeira_assinatura",
                    (micros_between("dt_integracao", until) / 3.6e9).alias("hours")))


def overdue_reports_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the audit log into fresh alerts; returns those that stand at its end."""
    warehouse = new_run_dir(spark, "warehouse")
    stream_overdue_reports(spark, source_dir, source_dir, warehouse)
    return overdue_reports(spark, warehouse)
