"""Helpdesk tickets flattened from landed feed pages.

Each landed page row holds one JSON body ``{"total_itens": n, "data": [...]}``.
Bodies are parsed against a declared schema in which every ticket item stays
raw JSON text; the item's key set (``json_object_keys``) tells a missing key
from a key present with null, and a second parse with the declared ticket
schema reads the 30 fields as text (numbers keep their JSON text). All of it
is built-in JSON handling on the executors.

Arrival order is ``(dt_fetch, page, position)``; "first arriving item per
ticket" is a map-side combined ``min`` over that order, so a ticket repeated
on many pages never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mosaico.functions.columns import hours_between, month_text, parse_time_text
from mosaico.operators.backlog import daily_backlog
from mosaico.schemas import TICKET_FIELDS, TICKET_FIELDS_OUT, TICKETS_OUT
from mosaico.sources.tables import Sources

PAGE_SCHEMA = T.StructType([
    T.StructField("total_itens", T.StringType()),
    T.StructField("data", T.ArrayType(T.StringType())),
])
CUSTOM_FIELD = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "label", "value")])
ITEM_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in TICKET_FIELDS]
    + [T.StructField("campospersonalizados", T.ArrayType(CUSTOM_FIELD))])
ITEM_ORDER = ("dt_fetch", "page", "pos")


# A JSON string, or else a number. The marks around the number become quotes.
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+\-]*+)'
_MARK = "\u0001"  # JSON text never holds it unescaped


def numbers_as_text(body: Column) -> Column:
    """JSON text with every number turned into a string, digit by digit as written."""
    marked = F.regexp_replace(body, _STRING_OR_NUMBER, f"$1{_MARK}$2{_MARK}")
    return F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))


def parse_pages(pages: DataFrame) -> DataFrame:
    """``(page, dt_fetch, data)``; ``data`` is NULL when the body is not exactly
    one JSON object with an array ``data``."""
    body = F.col("body")
    one_value = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return pages.select("page", "dt_fetch", F.when(one_value, F.from_json(
        numbers_as_text(body), PAGE_SCHEMA).getField("data")).alias("data"))


def _missing_key(keys: Column) -> Column:
    reason = None
    for f in TICKET_FIELDS:
        cond = F.coalesce(~F.array_contains(keys, F.lit(f)), F.lit(True))
        label = F.lit(f"missing key: {f}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason


def feed_items(pages: DataFrame) -> DataFrame:
    """Every item of every well-formed page with its check result:
    ``(page, dt_fetch, pos, item, ds_reason)``; ``ds_reason`` is NULL for
    accepted items. ``item`` is the parsed struct of 30 text fields plus the
    custom-field array."""
    p = parse_pages(pages).where(F.col("data").isNotNull())
    items = p.select("page", "dt_fetch", F.posexplode("data").alias("pos", "raw"))
    keys = F.json_object_keys("raw")
    parsed = F.from_json("raw", ITEM_SCHEMA)
    reason = _missing_key(keys).when(parsed.getField("idchamado").isNull(),
                                     F.lit("null idchamado"))
    return items.select("page", "dt_fetch", F.col("pos").cast("int").alias("pos"),
                        parsed.alias("item"), reason.alias("ds_reason"))


def accepted_items(pages: DataFrame) -> DataFrame:
    """Accepted items flattened: arrival columns, the 30 fields and the custom fields."""
    return (feed_items(pages).where(F.col("ds_reason").isNull())
            .select(*ITEM_ORDER, "item.*"))


def tickets_from_items(items: DataFrame) -> DataFrame:
    """One row per ticket id: the first arriving item wins."""
    payload = F.struct(*[F.col(f) for f in TICKET_FIELDS if f != "idchamado"])
    first = F.min(F.struct(*[F.col(c) for c in ITEM_ORDER], payload.alias("v")))
    return (items.groupBy("idchamado").agg(first.alias("f"))
            .select("idchamado", "f.v.*").select(*TICKETS_OUT.names))


def ticket_fields_from_items(items: DataFrame) -> DataFrame:
    """One row per (field id, ticket): the first by item arrival, then array position."""
    f = items.select(*ITEM_ORDER, "idchamado",
                     F.posexplode("campospersonalizados").alias("fpos", "cf"))
    f = f.where(F.col("cf.id").isNotNull())
    first = F.min(F.struct(*[F.col(c) for c in ITEM_ORDER], "fpos", F.col("cf.label").alias(
        "label"), F.col("cf.value").alias("value")))
    return (f.groupBy(F.col("cf.id").alias("id"), "idchamado").agg(first.alias("f"))
            .select("id", "idchamado", "f.label", "f.value"))


def _tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return tickets_from_items(accepted_items(Sources(spark, source_dir).ticket_pages))


def _ticket_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticket_fields_from_items(accepted_items(Sources(spark, source_dir).ticket_pages))


def rejected_from_checked(pages: DataFrame, checked: DataFrame) -> DataFrame:
    """Quarantine rows from the pages and their already checked items
    (``feed_items``): bad pages (``pos`` NULL) and rejected items with a reason."""
    bad = parse_pages(pages).where(F.col("data").isNull()).select(
        "page", "dt_fetch", F.lit(None).cast("int").alias("pos"),
        F.lit(None).cast("string").alias("idchamado"), F.lit("bad page").alias("ds_reason"))
    items = checked.where(F.col("ds_reason").isNotNull()).select(
        "page", "dt_fetch", "pos", F.col("item.idchamado").alias("idchamado"), "ds_reason")
    return bad.unionByName(items)


def rejected_items(pages: DataFrame) -> DataFrame:
    """Quarantine rows: bad pages (``pos`` NULL) and rejected items with a reason."""
    return rejected_from_checked(pages, feed_items(pages))


# -- reports ----------------------------------------------------------------------

def ticket_copy_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets delivered more than once, and whether the copies disagree."""
    items = accepted_items(Sources(spark, source_dir).ticket_pages)
    fields = F.struct(*[F.col(f) for f in TICKET_FIELDS])
    return (items.groupBy("idchamado").agg(
        F.count("*").alias("n_copies"),
        F.count_distinct(fields).alias("n_variants"),
        F.count_distinct(F.struct("page", "dt_fetch")).alias("n_pages"),
        F.min("dt_fetch").alias("first_fetch"), F.max("dt_fetch").alias("last_fetch"))
        .where(F.col("n_copies") >= 2))


def ticket_custom_field_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ticket's custom fields as one label-to-value map (smallest field id
    wins a shared label)."""
    f = _ticket_fields(spark, source_dir)
    per_label = f.groupBy("idchamado", "label").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "value")).alias("first"))
    entry = F.when(F.col("label").isNotNull(),
                   F.struct(F.col("label").alias("key"), F.col("first.value").alias("value")))
    g = per_label.groupBy("idchamado").agg(
        F.sum("n").alias("n_fields"), F.collect_list(entry).alias("entries"))
    return (g.where(F.size("entries") > 0)
            .select("idchamado", F.map_from_entries(F.array_sort("entries")).alias("fields"),
                    F.col("n_fields").cast("bigint")))


def _times(t: DataFrame) -> DataFrame:
    return t.select("*", parse_time_text("data_criacao").alias("created"),
                    parse_time_text("dataprimeiraresposta").alias("first_response"),
                    parse_time_text("dataencerramento").alias("closed"))


def ticket_resolution_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creation, first response and closing times, and hours to each."""
    t = _times(_tickets(spark, source_dir))
    return t.select("idchamado", "created", "first_response", "closed",
                    hours_between("created", "first_response").alias("hours_to_first_response"),
                    hours_between("created", "closed").alias("hours_to_close"))


def ticket_sla_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly tickets opened, closed, and deadlines met or missed per department."""
    t = _times(_tickets(spark, source_dir)).withColumn("month", month_text("created"))
    sla = F.col("sla_deadline_cumprido")
    return t.groupBy("departamento", "month").agg(
        F.count("*").alias("n_tickets"), F.count("closed").alias("n_closed"),
        F.count(F.when(sla == "S", 1)).alias("n_sla_met"),
        F.count(F.when(sla == "N", 1)).alias("n_sla_missed"))


def ticket_open_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets open at the end of each day, from the first to the last creation day."""
    return (daily_backlog(_times(_tickets(spark, source_dir)), F.to_date("created"), F.to_date("closed"))
            .withColumnRenamed("n_opened", "n_created").select("day", "n_open", "n_created", "n_closed"))


__all__ = ["TICKETS_OUT", "TICKET_FIELDS_OUT"]
