"""Dimension lookups: code labels, physicians and the tenant registry.

The three dimension tables are small reference tables (a few thousand rows),
but nothing in the plan takes that for granted: their row counts are measured
once per session (one small job), and a dimension is hinted for broadcast only when it is
under ``max_broadcast_rows``. Beyond that bound the joins stay ordinary
shuffled joins and AQE decides from the measured shuffle sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mosaico.sources.tables import Sources

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

# Measured row counts of dimension tables, by the files they were read from.
# A count only steers the broadcast decision, never a result, so reusing it
# within a session is safe even if a table were replaced in place.
_MEASURED: dict[tuple[str, ...], int] = {}


class Dimensions:
    def __init__(self, src: Sources, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS):
        self.src = src
        self.max_broadcast_rows = max_broadcast_rows
        self._counts: dict[str, int] | None = None

    # -- size check ---------------------------------------------------------
    def _row_counts(self) -> dict[str, int]:
        if self._counts is None:
            names = ("codes", "physicians", "tenants")
            files = {n: tuple(sorted(self.src.table(n).inputFiles())) for n in names}
            todo = [n for n in names if files[n] not in _MEASURED]
            if todo:
                parts = [self.src.table(n).groupBy().count().select(F.lit(n).alias("t"), "count")
                         for n in todo]
                union = parts[0]
                for p in parts[1:]:
                    union = union.unionByName(p)
                for r in union.collect():
                    _MEASURED[files[r["t"]]] = r["count"]
            self._counts = {n: _MEASURED[files[n]] for n in names}
        return self._counts

    def small(self, df: DataFrame, table: str) -> DataFrame:
        """Broadcast ``df`` (derived from ``table``) when the table is within the bound."""
        if self._row_counts()[table] <= self.max_broadcast_rows:
            return F.broadcast(df)
        return df

    # -- lookups ------------------------------------------------------------
    def codes(self, kind: str, name: str, source: str | None = None) -> DataFrame:
        """Codes of one kind as ``(ds_source, {name}, {name}_label, {name}_parent, {name}_flag)``.

        Codes are unique per (source, kind, code), so a lookup never fans out.
        """
        c = self.src.codes.where(F.col("ds_kind") == kind)
        if source is not None:
            c = c.where(F.col("ds_source") == source)
        c = c.select("ds_source", F.col("cd_code").alias(name),
                     F.col("ds_label").alias(f"{name}_label"),
                     F.col("cd_parent").alias(f"{name}_parent"),
                     F.col("sn_flag").alias(f"{name}_flag"))
        return self.small(c, "codes")

    def physicians(self, role: str, source: str | None = None) -> DataFrame:
        """Physicians under a role prefix: ``{role}``, ``{role}_nome``, ``{role}_guerra``,
        ``{role}_crm``, ``{role}_uf``, ``{role}_clinico``."""
        p = self.src.physicians
        if source is not None:
            p = p.where(F.col("ds_source") == source)
        p = p.select("ds_source", F.col("cd_medico").alias(role),
                     F.col("ds_medico").alias(f"{role}_nome"),
                     F.col("ds_guerra").alias(f"{role}_guerra"),
                     F.col("ds_crm_nr").alias(f"{role}_crm"),
                     F.col("ds_crm_uf").alias(f"{role}_uf"),
                     F.col("sn_clinico").alias(f"{role}_clinico"))
        return self.small(p, "physicians")

    def tenants(self) -> DataFrame:
        return self.small(self.src.tenants, "tenants")

    def room_sites(self, source: str | None = None) -> DataFrame:
        """Rooms whose site exists: ``(ds_source, cd_sala, ds_sala, cd_site, ds_site)``."""
        rooms = self.codes("sala", "cd_sala", source)
        sites = self.codes("empresa", "cd_site", source)
        joined = (rooms.join(sites, (rooms.ds_source == sites.ds_source)
                             & (rooms.cd_sala_parent == sites.cd_site))
                  .select(rooms.ds_source, "cd_sala", F.col("cd_sala_label").alias("ds_sala"),
                          "cd_site", F.col("cd_site_label").alias("ds_site")))
        return self.small(joined, "codes")

    def room_tenants(self, source: str | None = None) -> DataFrame:
        """Rooms that belong to a registered tenant:
        ``(ds_source, cd_sala, ds_sala, cd_site, ds_site, cd_empresa, ds_mode)``."""
        t = self.tenants()
        if source is not None:
            t = t.where(F.col("ds_source") == source)
        t = t.select("ds_source", F.col("cd_local").cast("bigint").alias("cd_site"),
                     F.col("tenant_id").alias("cd_empresa"), "ds_mode")
        return self.small(self.room_sites(source).join(t, ["ds_source", "cd_site"]), "codes")
