"""Warehouse visits: one labelled row per visit of every registered tenant.

Plan shape: the room -> site -> tenant chain, the performer and the labels are
small dimensions joined map-side (broadcast behind a measured size bound);
the patient check joins the distinct keys of the patients extract, with the
visits of a very frequent patient spread over several tasks; copies of a visit are identical rows and collapse in one hash aggregate, combined
map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.functions.columns import decode_codes, legacy_timestamp_text, timestamp_text
from mosaico.functions.labels import VISIT_STATUS
from mosaico.operators.dims import Dimensions
from mosaico.operators.skew import DEFAULT_THRESHOLD, extract_hot_keys, salted_join
from mosaico.schemas import MILESTONES, VISITS_OUT
from mosaico.sources.tables import Sources

MILESTONE_NAMES = ("entrada", "senha", "ficha", "entrada_preparo", "saida_preparo",
                   "entrada_exame", "saida_exame", "saida")


PATIENT_KEY = ["ds_source", "cd_paciente"]


def visit_rows(src: Sources, dims: Dimensions, where: Column | None = None,
               hot_threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Visits that load, before copies are collapsed, with the warehouse columns
    plus ``ds_source`` and the source booking time ``_agendamento``. A patient
    with more than ``hot_threshold`` visits is spread over several tasks."""
    v = src.visits if where is None else src.visits.where(where)
    rooms = dims.room_tenants().select("ds_source", "cd_sala", "cd_empresa")
    performer = dims.physicians("cd_medico").select("ds_source", "cd_medico", "cd_medico_nome")
    alerts = dims.codes("aviso", "nr_aviso").select("ds_source", "nr_aviso", "nr_aviso_label")
    places = dims.codes("localizacao", "cd_localizacao").select(
        "ds_source", "cd_localizacao", "cd_localizacao_label")
    known = salted_join(v, src.patients.select(PATIENT_KEY).distinct(), PATIENT_KEY,
                        hot=extract_hot_keys(src, "visits", PATIENT_KEY, hot_threshold), threshold=hot_threshold)
    j = (known.join(rooms, ["ds_source", "cd_sala"])
         .join(performer, ["ds_source", "cd_medico"])
         .join(alerts, ["ds_source", "nr_aviso"], "left")
         .join(places, ["ds_source", "cd_localizacao"], "left"))
    return j.select(
        "cd_atendimento", "dt_data", "dt_hora", "nr_controle",
        timestamp_text("dt_agendamento").alias("dt_agendamento"),
        F.col("cd_empresa").cast("int").alias("cd_empresa"),
        F.col("cd_medico_nome").alias("ds_executante"),
        F.col("nr_aviso_label").alias("ds_aviso"),
        *[F.col(m).alias(n) for m, n in zip(MILESTONES, MILESTONE_NAMES)],
        decode_codes("ds_status", VISIT_STATUS).alias("ds_status"),
        "cd_paciente",
        F.col("cd_localizacao_label").alias("ds_localizacao"),
        "ds_source", F.col("dt_agendamento").alias("_agendamento"))


def visits_batch(src: Sources, dims: Dimensions, where: Column | None = None) -> DataFrame:
    """One row per ``(cd_empresa, cd_atendimento)`` in warehouse column order."""
    # Copies of a visit are identical rows, so one hash aggregate over the
    # whole row (combined map-side) collapses them.
    return visit_rows(src, dims, where).distinct().select(*VISITS_OUT.names)


def visits_legacy_booking_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Booking time as the old warehouse rendered it (12-hour clock, month in
    the minutes place), for matching rows loaded by the old system."""
    src = Sources(spark, source_dir)
    rows = visit_rows(src, Dimensions(src)).distinct()
    return rows.select("cd_empresa", "cd_atendimento",
                       legacy_timestamp_text("_agendamento").alias("dt_agendamento_legacy"))


def visit_rejects(src: Sources, dims: Dimensions) -> DataFrame:
    """Every source visit the load skips, with the first check it fails:
    room, site, tenant, performer, patient."""
    v = src.visits.select("ds_source", "cd_atendimento", "cd_sala", "cd_medico",
                          "cd_paciente").dropDuplicates(["ds_source", "cd_atendimento"])
    rooms = dims.codes("sala", "cd_sala").select("ds_source", "cd_sala", "cd_sala_parent")
    sites = dims.codes("empresa", "cd_sala_parent").select(
        "ds_source", "cd_sala_parent", F.lit(True).alias("_site"))
    tenants = dims.tenants().select("ds_source", F.col("cd_local").cast("bigint").alias(
        "cd_sala_parent"), F.lit(True).alias("_tenant")).distinct()
    performer = dims.physicians("cd_medico").select("ds_source", "cd_medico",
                                                    F.lit(True).alias("_performer"))
    patients = (src.patients.select("ds_source", "cd_paciente").distinct()
                .withColumn("_patient", F.lit(True)))
    j = (v.join(rooms.withColumn("_room", F.lit(True)), ["ds_source", "cd_sala"], "left")
         .join(sites, ["ds_source", "cd_sala_parent"], "left")
         .join(tenants, ["ds_source", "cd_sala_parent"], "left")
         .join(performer, ["ds_source", "cd_medico"], "left")
         .join(patients, ["ds_source", "cd_paciente"], "left"))
    reason = (F.when(F.col("_room").isNull(), "room")
              .when(F.col("_site").isNull(), "site")
              .when(F.col("_tenant").isNull(), "tenant")
              .when(F.col("_performer").isNull(), "performer")
              .when(F.col("_patient").isNull(), "patient"))
    return (j.select("ds_source", "cd_atendimento", reason.alias("ds_reason"))
            .where(F.col("ds_reason").isNotNull()))
