"""Vaccination-clinic table: one row per exam at one site of one source whose
visit has a protocol number. The table is fully replaced on every load.

Source and site are parameters; the site id is local to its source (it is
not a warehouse tenant id). Every dimension is filtered to the one source
before it is joined, so the broadcast lookups stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.functions.columns import month_text
from mosaico.operators.dims import Dimensions
from mosaico.schemas import VACCINATIONS_OUT
from mosaico.sources.tables import Sources

DEFAULT_SOURCE = "I"
DEFAULT_SITE = 21


def vaccinations_batch(src: Sources, dims: Dimensions, source: str = DEFAULT_SOURCE,
                       site: int = DEFAULT_SITE) -> DataFrame:
    on_source = F.col("ds_source") == source
    visits = (src.visits.where(on_source & F.col("nr_controle").isNotNull())
              .dropDuplicates(["ds_source", "cd_atendimento"])
              .select("ds_source", "cd_atendimento", "cd_paciente", "cd_sala", "cd_medico",
                      "nr_aviso", "cd_funcionario_marcacao", "cd_funcionario_recepcao",
                      "nr_controle", "dt_data", "dt_hora"))
    rooms = (dims.room_sites(source).where(F.col("cd_site") == site)
             .select("ds_source", "cd_sala", "ds_sala", F.col("ds_site").alias("ds_empresa")))
    performer = dims.physicians("cd_medico", source).select("ds_source", "cd_medico",
                                                            "cd_medico_guerra")
    patients = (src.patients.where(on_source).dropDuplicates(["ds_source", "cd_paciente"])
                .select("ds_source", "cd_paciente", "ds_paciente", "dt_nascimento"))
    alerts = dims.codes("aviso", "nr_aviso", source).select("ds_source", "nr_aviso",
                                                            "nr_aviso_label")
    booking = dims.codes("funcionario", "cd_funcionario_marcacao", source).select(
        "ds_source", "cd_funcionario_marcacao", "cd_funcionario_marcacao_label")
    reception = dims.codes("funcionario", "cd_funcionario_recepcao", source).select(
        "ds_source", "cd_funcionario_recepcao", "cd_funcionario_recepcao_label")
    v = (visits.join(rooms, ["ds_source", "cd_sala"])
         .join(performer, ["ds_source", "cd_medico"])
         .join(patients, ["ds_source", "cd_paciente"])
         .join(alerts, ["ds_source", "nr_aviso"], "left")
         .join(booking, ["ds_source", "cd_funcionario_marcacao"], "left")
         .join(reception, ["ds_source", "cd_funcionario_recepcao"], "left"))
    procs = dims.codes("procedimento", "cd_procedimento", source).select(
        "ds_source", "cd_procedimento", "cd_procedimento_label", "cd_procedimento_parent")
    mods = dims.codes("modalidade", "cd_procedimento_parent", source).select(
        "ds_source", "cd_procedimento_parent", "cd_procedimento_parent_label")
    plans = dims.codes("plano", "cd_plano", source).select("ds_source", "cd_plano")
    e = (src.exams.where(on_source).dropDuplicates(["ds_source", "cd_exame"])
         .select("ds_source", "cd_exame", "cd_atendimento", "cd_procedimento", "cd_plano",
                 "nr_vl_particular")
         .join(procs, ["ds_source", "cd_procedimento"])
         .join(mods, ["ds_source", "cd_procedimento_parent"])
         .join(plans, ["ds_source", "cd_plano"]))
    j = e.join(v, ["ds_source", "cd_atendimento"])
    return j.select(
        month_text("dt_data", "yyyy/MM").alias("data_mes"),
        F.col("nr_aviso_label").alias("ds_aviso"),
        F.col("cd_procedimento_label").alias("ds_procedimento"),
        F.col("cd_procedimento_parent_label").alias("ds_modalidade"),
        "nr_controle", "dt_data", "ds_paciente", "cd_paciente", "dt_nascimento", "ds_sala",
        F.col("cd_medico_guerra").alias("ds_med_solicitante"),
        F.col("cd_funcionario_marcacao_label").alias("ds_fun_marcacao"),
        F.col("cd_funcionario_recepcao_label").alias("ds_fun_recepcao"),
        F.lit("1").alias("nr_qtde"), "nr_vl_particular", "dt_hora", "ds_empresa",
    ).to(VACCINATIONS_OUT)


def vaccination_monthly_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly doses, private revenue and distinct patients per procedure."""
    src = Sources(spark, source_dir)
    v = vaccinations_batch(src, Dimensions(src))
    return v.groupBy("data_mes", "ds_procedimento").agg(
        F.count("*").alias("n_doses"),
        F.sum("nr_vl_particular").alias("total_particular"),
        F.count_distinct("cd_paciente").alias("n_patients"))
