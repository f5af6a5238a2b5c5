"""The scheduled refresh: all eight warehouse tables, loaded in one run.

Rejected visits, exams and ticket items are kept beside the tables, with reasons.
Running it again over the same extracts changes nothing: loads are keyed or replace
their table, and a load's rejects have one folder that a repeated run overwrites.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.operators.dims import Dimensions
from mosaico.plans import jobs
from mosaico.plans.exams import exam_rejects
from mosaico.plans.visits import visit_rejects
from mosaico.session import new_run_dir
from mosaico.sources.tables import Sources

TABLES = {"visits": jobs.VISITS, "exams": jobs.EXAMS, "patients": jobs.PATIENTS,
          "vaccinations": jobs.VACCINATIONS, "teleradiology": jobs.TELERADIOLOGY,
          "ledger": jobs.LEDGER, "tickets": jobs.TICKETS, "ticket_fields": jobs.TICKET_FIELDS}


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                      load: str = jobs.FULL_LOAD) -> DataFrame:
    """Refresh the whole warehouse and report rows per table and outcome: 'loaded',
    or the reason of rejected records. ``load`` names the run: rejects of another
    name are kept beside its own."""
    warehouse = warehouse or new_run_dir(spark, "warehouse")
    src = Sources(spark, source_dir)
    dims = Dimensions(src)
    jobs.visits_refresh(spark, source_dir, warehouse)
    jobs.quarantine(spark, warehouse, jobs.VISITS.name, visit_rejects(src, dims), load)
    jobs.exams_refresh(spark, source_dir, warehouse)
    jobs.quarantine(spark, warehouse, jobs.EXAMS.name, exam_rejects(src, dims), load)
    jobs.patients_refresh(spark, source_dir, warehouse)
    jobs.vaccinations_refresh(spark, source_dir, warehouse)
    jobs.teleradiology_refresh(spark, source_dir, warehouse)
    jobs.ledger_refresh(spark, source_dir, warehouse)
    jobs.load_tickets(spark, warehouse, src.ticket_pages, load)
    return refresh_report(spark, warehouse)


def refresh_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """What a warehouse holds: rows of each table, and rejected records by reason."""
    parts = [jobs.read_table(spark, warehouse, spec).groupBy().agg(F.count("*").alias("n_rows"))
             .select(F.lit(name).alias("ds_table"), F.lit("loaded").alias("ds_outcome"), "n_rows")
             for name, spec in TABLES.items()]
    parts += [jobs.read_quarantine(spark, warehouse, TABLES[name].name)
              .groupBy(F.col("ds_reason").alias("ds_outcome")).agg(F.count("*").alias("n_rows"))
              .select(F.lit(name).alias("ds_table"), "ds_outcome", "n_rows")
              for name in ("visits", "exams", "tickets")]
    return reduce(DataFrame.unionByName, parts)
