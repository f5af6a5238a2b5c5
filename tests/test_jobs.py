"""Load jobs against a warehouse folder: a load rewrites only the partitions
of tenants that receive rows, and reports what it did per tenant."""

from pathlib import Path

from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from mosaico.operators.dims import Dimensions
from mosaico.plans import jobs
from mosaico.plans.visits import visits_batch
from mosaico.sources.tables import Sources


def _files(folder: Path) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_load_touches_only_tenants_in_the_batch(spark, scratch):
    src = Sources(spark, data_dir("sf0.01"))
    dims = Dimensions(src)
    everything = visits_batch(src, dims)
    wh = str(Path(scratch) / "wh")
    jobs.load_tenant_table(spark, wh, jobs.VISITS, everything, src.tenants)
    table = Path(wh) / jobs.VISITS.name
    before = _files(table)
    # A second load with the rows of tenant 4 only (a replace-mode tenant).
    batch = everything.where(F.col("cd_empresa") == 4)
    audit = jobs.load_tenant_table(spark, wh, jobs.VISITS, batch, src.tenants)
    after = _files(table)
    untouched = {f: t for f, t in before.items() if "cd_empresa=4/" not in f}
    assert all(after.get(f) == t for f, t in untouched.items())
    assert spark_rows(jobs.read_table(spark, wh, jobs.VISITS)) == spark_rows(everything)
    rows = {r.cd_empresa: r for r in audit.collect()}
    assert rows[4].n_batch == rows[4].n_matched == rows[4].n_before == rows[4].n_after
    assert all(r.n_batch == 0 and r.n_after == r.n_before for t, r in rows.items() if t != 4)
