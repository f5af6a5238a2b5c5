"""Questions about patients' care across all sites: which patients a material lot
was used on, which exams repeat a recent one, and how full the sites were."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mosaico.operators.dims import Dimensions
from mosaico.operators.scan import running_total
from mosaico.operators.skew import salted_join
from mosaico.plans.exams import exam_rows
from mosaico.plans.identity import identity_clusters
from mosaico.plans.visits import visits_batch
from mosaico.session import written
from mosaico.sources.tables import Sources

LOOK_BACK_DAYS = 30
HOUR = 3_600_000_000  # microseconds


# -- recalled lots ------------------------------------------------------------------

def lot_patients(src: Sources, dims: Dimensions) -> DataFrame:
    """Every lot of every material with the patients it was used on, their number of
    exams with it, and the first and last day.

    The stock rows keep all lots of an exam, unlike the warehouse, which keeps one.
    Sites without a tenant count too."""
    uses = (src.stock_use.where(F.col("ds_lote").isNotNull())
            .select("ds_source", "cd_exame", "cd_material", "ds_lote").distinct())
    exams = (src.exams.where(F.col("cd_atendimento").isNotNull())
             .select("ds_source", "cd_exame", "cd_atendimento").distinct())
    visits = (src.visits.where(F.col("cd_paciente").isNotNull())
              .select("ds_source", "cd_atendimento", "cd_paciente", "dt_data").distinct())
    # Each exam counts once for a lot: the rows are distinct, and every link is to one row.
    lots = (uses.join(exams, ["ds_source", "cd_exame"]).join(visits, ["ds_source", "cd_atendimento"])
            .groupBy("ds_source", "cd_material", "ds_lote", "cd_paciente")
            .agg(F.count("*").alias("n_exams"), F.min("dt_data").alias("first_use"),
                 F.max("dt_data").alias("last_use")))
    materials = dims.codes("material", "cd_material").select(
        "ds_source", "cd_material", F.col("cd_material_label").alias("ds_material"))
    names = src.patients.select("ds_source", "cd_paciente", "ds_paciente").distinct()
    return (lots.join(materials, ["ds_source", "cd_material"], "left")
            .join(names, ["ds_source", "cd_paciente"], "left")
            .select("ds_source", "cd_material", "ds_lote", "cd_paciente", "ds_material", "ds_paciente",
                    "n_exams", "first_use", "last_use"))


def lot_recall_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """The patients to call when a material lot is recalled."""
    src = Sources(spark, source_dir)
    return lot_patients(src, Dimensions(src))


# -- early repeats --------------------------------------------------------------------

def early_repeats(exams: DataFrame, days: int = LOOK_BACK_DAYS) -> DataFrame:
    """Exams (``person``, ``kind``, ``day``, ``cd_empresa``, ``cd_exame``) whose person
    had one of the same kind 1 to ``days`` days earlier, with the latest such exam.

    Exams are first reduced to one per person, kind and day. What is left of a
    person has at most one row for each day of the calendar, however often they
    came, so looking back is a step to the row before."""
    per_day = exams.groupBy("person", "kind", "day").agg(F.min(F.struct("cd_empresa", "cd_exame")).alias("first"))
    back = Window.partitionBy("person", "kind").orderBy("day")
    repeats = (per_day.select("person", "kind", "day", F.lag("first").over(back).alias("prior"),
                              F.date_diff("day", F.lag("day").over(back)).alias("n_days"))
               .where(F.col("n_days") <= days))
    return (exams.join(repeats, ["person", "kind", "day"])
            .select("cd_empresa", "cd_exame", F.col("prior.cd_empresa").alias("prior_empresa"),
                    F.col("prior.cd_exame").alias("prior_exame"), "n_days"))


def exam_early_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exams that repeat an imaging type the same person had in the last 30 days, at
    any site of the group."""
    src = Sources(spark, source_dir)
    exams = (exam_rows(src, Dimensions(src)).where(F.col("ds_modalidade").isNotNull())
             .select("ds_source", "cd_atendimento", "cd_empresa", "cd_exame",
                     F.lower(F.trim("ds_modalidade")).alias("kind"), F.col("dt_data").alias("day")).distinct())
    patients = (src.visits.where(F.col("cd_paciente").isNotNull())
                .select("ds_source", "cd_atendimento", "cd_paciente").distinct())
    exams = written(exams.join(patients, ["ds_source", "cd_atendimento"]), "exam-patients")
    persons = identity_clusters(src.patients).select(
        "ds_source", "cd_paciente", F.struct("cluster_source", "cluster_id").alias("person"))
    return early_repeats(written(salted_join(exams, persons, ["ds_source", "cd_paciente"]), "exam-persons"))


# -- occupancy ------------------------------------------------------------------------

def peak_occupancy(stays: DataFrame) -> DataFrame:
    """The largest number of a tenant's ``stays`` (``cd_empresa``, ``entrada``, ``saida``)
    under way at an entry of each day, and the first entry at which it is reached.

    Entries count up and exits down, per moment; the running total is the number
    present. It is carried from hour to hour and day to day as one sum each, so no
    task holds more than an hour of a site."""
    stays = stays.where(F.col("saida") > F.col("entrada"))
    moments = (stays.select("cd_empresa", F.explode(F.array(
        F.struct(F.col("entrada").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("saida").alias("at"), F.lit(-1).alias("change")))).alias("e"))
        .groupBy("cd_empresa", F.col("e.at").alias("at"))
        .agg(F.sum("e.change").alias("change"), F.max("e.change").alias("kind")))
    moments = moments.withColumns({
        "day": F.to_date("at"), "micros": F.unix_micros(F.col("at").cast("timestamp"))})
    present = running_total(moments, ["cd_empresa"], ["day", "micros"], "change", "present", block_size=HOUR)
    best = F.max(F.struct("present", (-F.col("micros")).alias("early"), "at"))
    return (present.where(F.col("kind") == 1).groupBy("cd_empresa", "day").agg(best.alias("best"))
            .select("cd_empresa", "day", F.col("best.present").alias("n_peak"), F.col("best.at").alias("peak_at")))


def visit_peak_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The largest number of patients on site at one moment, per tenant and day."""
    src = Sources(spark, source_dir)
    return peak_occupancy(visits_batch(src, Dimensions(src)).select("cd_empresa", "entrada", "saida"))
