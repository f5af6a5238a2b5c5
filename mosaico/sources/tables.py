"""Readers for landed clinic extracts (one Parquet table per source relation)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from mosaico.schemas import SOURCES


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed extract against its declared schema."""
    return spark.read.schema(SOURCES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Sources:
    """Lazily opened source tables of one landing folder.

    Opening a table only builds a scan; Catalyst prunes its columns and pushes
    filters into the Parquet reader for whatever the plan asks of it.
    """

    def __init__(self, spark: SparkSession, source_dir: str,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        return read_source(self.spark, self.source_dir, name)

    def with_table(self, name: str, df: DataFrame) -> "Sources":
        """The same sources with one table taken from ``df`` (for example, one
        micro-batch of a landed extract)."""
        return Sources(self.spark, self.source_dir, {**self.overrides, name: df})

    @cached_property
    def tenants(self) -> DataFrame:
        return self.table("tenants")

    @cached_property
    def codes(self) -> DataFrame:
        return self.table("codes")

    @cached_property
    def physicians(self) -> DataFrame:
        return self.table("physicians")

    @cached_property
    def patients(self) -> DataFrame:
        return self.table("patients")

    @cached_property
    def visits(self) -> DataFrame:
        return self.table("visits")

    @cached_property
    def exams(self) -> DataFrame:
        return self.table("exams")

    @cached_property
    def stock_use(self) -> DataFrame:
        return self.table("stock_use")

    @cached_property
    def signed_reports(self) -> DataFrame:
        return self.table("signed_reports")

    @cached_property
    def audit_log(self) -> DataFrame:
        return self.table("audit_log")

    @cached_property
    def ledger_entries(self) -> DataFrame:
        return self.table("ledger_entries")

    @cached_property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @cached_property
    def ticket_pages(self) -> DataFrame:
        return self.table("ticket_pages")
