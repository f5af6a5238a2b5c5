"""The warehouse as a whole: one refresh of all tables, replacements that switch
together, loads that can be repeated, and upserts that rewrite what they touch."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from mosaico.operators import storage
from mosaico.operators.paging import page_rows
from mosaico.plans import jobs, warehouse


def test_refresh_loads_all_tables_and_can_be_repeated(spark, scratch):
    source, wh = data_dir("odd"), f"{scratch}/wh"
    report = {tuple(r) for r in warehouse.warehouse_refresh(spark, source, wh).collect()}
    tables = {name: spark_rows(jobs.read_table(spark, wh, spec)) for name, spec in warehouse.TABLES.items()}
    loaded = {t: n for t, outcome, n in report if outcome == "loaded"}
    assert loaded == {name: sum(rows.values()) for name, rows in tables.items()} and all(loaded.values())
    for name, query in (("visits", jobs.visits_rejects), ("exams", jobs.exams_rejects),
                        ("tickets", jobs.ticket_items_rejected)):
        want = {(name, r.ds_reason, r["count"]) for r in query(spark, source).groupBy("ds_reason").count().collect()}
        assert {r for r in report if r[0] == name and r[1] != "loaded"} == want
    again = {tuple(r) for r in warehouse.warehouse_refresh(spark, source, wh).collect()}
    assert again == report
    for name, spec in warehouse.TABLES.items():
        assert spark_rows(jobs.read_table(spark, wh, spec)) == tables[name]


def test_a_failed_replacement_leaves_all_tables(spark, scratch):
    old, new = spark.range(3), spark.range(5)
    storage.replace_together(spark, scratch, {"parents": old, "children": old})
    broken = new.select(F.raise_error(F.lit("made to fail")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        storage.replace_together(spark, scratch, {"parents": new, "children": broken})
    count = lambda name: spark.read.parquet(storage.current_versions(spark, scratch)[name]).count()
    assert (count("parents"), count("children")) == (3, 3)
    storage.replace_together(spark, scratch, {"parents": new})
    assert (count("parents"), count("children")) == (5, 3)


def test_a_repeated_append_doubles_nothing(spark, scratch):
    rows = spark.createDataFrame([(1,), (1,), (None,)], "n int")
    for load in ("monday", "tuesday", "tuesday"):
        storage.append_load(rows, f"{scratch}/t", load)
    assert spark.read.parquet(f"{scratch}/t").count() == 6


def test_an_upsert_rewrites_only_the_ranges_it_touches(spark, scratch):
    made = lambda keys, account: spark.createDataFrame(
        [(k, k, None, None, None, None, None, None, None, account) for k in keys], jobs.LEDGER.schema)
    jobs.upsert_table(spark, scratch, jobs.LEDGER, made(range(1000), "old"), keys_per_range=100)
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(scratch, jobs.LEDGER.name).rglob("*.parquet")}
    before = files()
    jobs.upsert_table(spark, scratch, jobs.LEDGER, made([205, 210, 1001], "new"), keys_per_range=100)
    after = files()
    changed = {p.parent.name for p in before if after.get(p) != before[p]}
    assert changed == {"key_range=2"} and len({p.parent for p in before}) == 10
    got = {r.cd_pagamento: r.ds_conta for r in jobs.read_table(spark, scratch, jobs.LEDGER).collect()}
    assert got == {k: "old" for k in range(1000)} | {205: "new", 210: "new", 1001: "new"}


def test_pages_match_a_full_sort(spark):
    # Entry 7 holds a third of all payments; some payments have no entry.
    rows = [(7 if i % 3 == 0 else None if i % 11 == 0 else i % 50 - 5, i * 37 % 1009) for i in range(1009)]
    ordered = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    df = spark.createDataFrame(rows, "a long, b long").repartition(5)
    for page, max_sorted in ((1, 1000), (2, 10), (9, 10), (40, 10), (51, 10), (52, 10), (41, 1000)):
        got = page_rows(df, "a", "b", page, 20, span=8, max_sorted=max_sorted).orderBy("pos").collect()
        first = (page - 1) * 20
        assert [tuple(r) for r in got] == [(first + i + 1, *r) for i, r in enumerate(ordered[first:first + 20])]


def test_load_history_counts_every_tenant(spark, scratch):
    registry = spark.createDataFrame([(1, "replace"), (2, "merge"), (3, "merge")], "tenant_id int, ds_mode string")
    made = lambda keys: spark.createDataFrame(
        [(k, None, None, None, None, t, *[None] * 13) for t, k in keys], jobs.VISITS.schema)
    for keys in ([(1, 1), (1, 2), (2, 1), (3, 9)], [(1, 3), (2, 1), (2, 2)], [(2, 1)]):
        jobs.load_tenant_table(spark, scratch, jobs.VISITS, made(keys), registry)
    got = {tuple(r) for r in jobs.load_history(spark, scratch, jobs.VISITS).collect()}
    assert got == {(1, 1, "replace", 0, 2), (1, 2, "merge", 0, 1), (1, 3, "merge", 0, 1),
                   (2, 1, "replace", 2, 1), (2, 2, "merge", 1, 2), (2, 3, "merge", 1, 1),
                   (3, 1, "replace", 1, 1), (3, 2, "merge", 2, 2), (3, 3, "merge", 1, 1)}
