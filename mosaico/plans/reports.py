"""Operational reports over the consolidated visits, exams and patients tables,
and data-quality reports over the raw extracts.

Shares within a tenant are computed on the already aggregated table, whose
partitions are a few rows each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.functions.columns import month_text, seconds_between
from mosaico.operators.dims import Dimensions
from mosaico.operators.relational import share_of
from mosaico.plans.exams import exams_batch, exams_enriched
from mosaico.plans.patients import patients_batch
from mosaico.plans.visits import visits_batch
from mosaico.sources.tables import Sources


def _visits(spark: SparkSession, source_dir: str) -> DataFrame:
    src = Sources(spark, source_dir)
    return visits_batch(src, Dimensions(src))


# -- visits -------------------------------------------------------------------------

def visit_milestone_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seconds between successive patient-flow milestones of each loaded visit."""
    v = _visits(spark, source_dir)
    steps = [("s_senha", "entrada", "senha"), ("s_ficha", "senha", "ficha"),
             ("s_preparo_in", "ficha", "entrada_preparo"),
             ("s_preparo", "entrada_preparo", "saida_preparo"),
             ("s_exame_in", "saida_preparo", "entrada_exame"),
             ("s_exame", "entrada_exame", "saida_exame"), ("s_saida", "saida_exame", "saida"),
             ("s_total", "entrada", "saida")]
    return v.select("cd_empresa", "cd_atendimento",
                    *[seconds_between(a, b).alias(n) for n, a, b in steps])


def visit_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, distinct patients, completed visits and average stay per tenant and day."""
    v = _visits(spark, source_dir)
    stay = seconds_between("entrada", "saida") / F.lit(60.0)
    return v.groupBy("cd_empresa", "dt_data").agg(
        F.count("*").alias("n_visits"), F.count_distinct("cd_paciente").alias("n_patients"),
        F.count("saida").alias("n_completed"), F.avg(stay).alias("avg_stay_min"))


def visit_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per tenant and status, with the status's share of the tenant."""
    g = _visits(spark, source_dir).groupBy("cd_empresa", "ds_status").agg(
        F.count("*").alias("n_visits"))
    return g.withColumn("share", share_of("n_visits", "cd_empresa"))


def visit_booking_lead_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tenant and visit month: visits, visits with a booking time, and the
    average, smallest and largest number of days from booking to visit."""
    v = _visits(spark, source_dir)
    lead = F.datediff("dt_data", F.substring("dt_agendamento", 1, 10).try_cast("date"))
    return (v.withColumn("month", month_text("dt_data")).withColumn("lead", lead)
            .groupBy("cd_empresa", "month")
            .agg(F.count("*").alias("n_visits"), F.count("lead").alias("n_booked"),
                 F.avg("lead").alias("avg_lead_days"),
                 F.min("lead").cast("int").alias("min_lead_days"),
                 F.max("lead").cast("int").alias("max_lead_days")))


def room_hourly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per tenant, room and hour of the request."""
    src = Sources(spark, source_dir)
    rooms = Dimensions(src).room_tenants().select("ds_source", "cd_sala", "ds_sala", "cd_empresa")
    v = (src.visits.select("ds_source", "cd_atendimento", "cd_sala", "dt_hora")
         .dropDuplicates(["ds_source", "cd_atendimento"])
         .join(rooms, ["ds_source", "cd_sala"]))
    # A tenant lives in one source, so (tenant, room) names one room label.
    return (v.groupBy(F.col("cd_empresa").cast("int").alias("cd_empresa"), "cd_sala", "ds_sala",
                      F.floor(F.col("dt_hora") / 3600).cast("int").alias("hour"))
            .agg(F.count("*").alias("n_visits")))


def patient_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits, first and last visit date and distinct visit days per patient and tenant."""
    v = _visits(spark, source_dir).where(F.col("cd_paciente").isNotNull())
    return v.groupBy("cd_empresa", "cd_paciente").agg(
        F.count("*").alias("n_visits"), F.min("dt_data").alias("first_visit"),
        F.max("dt_data").alias("last_visit"), F.count_distinct("dt_data").alias("n_days"))


def patients_distinct_per_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact visits and distinct patients per tenant."""
    return _visits(spark, source_dir).groupBy("cd_empresa").agg(
        F.count("*").alias("n_visits"), F.count_distinct("cd_paciente").alias("n_patients"))


def patients_distinct_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits and approximately distinct patients per tenant and month
    (HyperLogLog++ sketches, merged map-side; relative error about 1%)."""
    v = _visits(spark, source_dir).withColumn("month", month_text("dt_data"))
    return v.groupBy("cd_empresa", "month").agg(
        F.count("*").alias("n_visits"),
        F.approx_count_distinct("cd_paciente", 0.01).alias("n_patients_approx"))


# -- exams --------------------------------------------------------------------------

def exam_revenue_by_payer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exams and private and insured amounts per tenant, payer and visit month."""
    src = Sources(spark, source_dir)
    e = exams_enriched(src, Dimensions(src)).withColumn("month", month_text("dt_data"))
    return e.groupBy("cd_empresa", "ds_convenio", "month").agg(
        F.count("*").alias("n_exams"), F.sum("nr_vl_particular").alias("total_particular"),
        F.sum("nr_vl_convenio").alias("total_convenio"))


def modality_mix_by_tenant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exams per tenant and modality, with the modality's share of the tenant."""
    src = Sources(spark, source_dir)
    g = exams_batch(src, Dimensions(src)).groupBy("cd_empresa", "ds_modalidade").agg(
        F.count("*").alias("n_exams"))
    return g.withColumn("share", share_of("n_exams", "cd_empresa"))


def exam_stock_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock records, exams served and distinct lots per source and material."""
    src = Sources(spark, source_dir)
    g = src.stock_use.groupBy("ds_source", "cd_material").agg(
        F.count("*").alias("n_rows"), F.count_distinct("cd_exame").alias("n_exams"),
        F.count_distinct("ds_lote").alias("n_lots"))
    materials = Dimensions(src).codes("material", "cd_material").select(
        "ds_source", "cd_material", F.col("cd_material_label").alias("ds_material"))
    return (g.join(materials, ["ds_source", "cd_material"], "left")
            .select("ds_source", "cd_material", "ds_material", "n_rows", "n_exams", "n_lots"))


# -- reconciliation and data quality ---------------------------------------------------

def extract_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows each registered tenant contributes to the visits, exams and patients loads."""
    src = Sources(spark, source_dir)
    dims = Dimensions(src)
    tenants = dims.tenants().select(F.col("tenant_id").alias("cd_empresa"))
    loads = {"visits": visits_batch(src, dims), "exams": exams_batch(src, dims),
             "patients": patients_batch(src, dims)}
    parts = []
    for name, df in loads.items():
        counts = df.groupBy("cd_empresa").agg(F.count("*").alias("n_rows"))
        parts.append(tenants.join(counts, "cd_empresa", "left").select(
            F.lit(name).alias("ds_pipeline"), "cd_empresa",
            F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


DUPLICATE_TABLES = ("patients", "visits", "exams", "stock_use", "signed_reports")


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and distinct record keys of each extract."""
    src = Sources(spark, source_dir)
    parts = []
    for name in DUPLICATE_TABLES:
        df = src.table(name)
        first = df.columns[0]
        per_row = df.groupBy(*df.columns).agg(F.count("*").alias("c"))
        per_key = per_row.groupBy("ds_source", first).agg(F.sum("c").alias("r"),
                                                          F.count("*").alias("d"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("n_distinct"),
            F.count("*").alias("n_keys")).select(
            F.lit(name).alias("table_name"), "n_rows", "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_repeated"), "n_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record ids used by several source databases for different records."""
    src = Sources(spark, source_dir)
    parts = []
    for entity, table, col in (("patient", "patients", "cd_paciente"),
                               ("visit", "visits", "cd_atendimento"),
                               ("exam", "exams", "cd_exame")):
        pairs = src.table(table).select(F.col(col).alias("id"), "ds_source").distinct()
        parts.append(pairs.groupBy("id").agg(
            F.count("*").alias("n_sources"),
            F.array_sort(F.collect_list("ds_source")).alias("sources"))
            .where(F.col("n_sources") >= 2)
            .select(F.lit(entity).alias("entity"), "id", "n_sources", "sources"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
