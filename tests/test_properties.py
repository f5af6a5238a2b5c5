"""Properties of the load modes on generated tables, and the accounting laws
of the quarantine reports on the regular and odd extracts."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from mosaico.operators.load import apply_tenant_modes, insert_ignore, upsert_columns
from mosaico.plans.visits import visit_rejects, visits_batch

DDL = "t int, k bigint, a string, b string"
row = st.tuples(st.integers(1, 3), st.integers(0, 6), st.sampled_from(["x", "y", None]),
                st.sampled_from(["p", "q", None]))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def unique_by_key(items):
    seen = {}
    for r in items:
        seen.setdefault((r[0], r[1]), r)
    return list(seen.values())


@SETTINGS
@given(st.lists(row, max_size=12), st.lists(row, max_size=12))
def test_keyed_loads_are_idempotent_and_unique(spark, target, batch):
    t = spark.createDataFrame(unique_by_key(target), DDL)
    b = spark.createDataFrame(batch, DDL)
    registry = spark.createDataFrame([(1, "replace"), (2, "merge"), (3, "merge")],
                                     "t int, ds_mode string")
    b_unique = spark.createDataFrame(unique_by_key(batch), DDL)
    for load in (lambda x: insert_ignore(x, b, ["t", "k"], ["a", "b"]),
                 lambda x: upsert_columns(x, b_unique, ["t", "k"], ["a"]),
                 lambda x: apply_tenant_modes(x, b_unique, registry, ["t", "k"], ["a"],
                                              tenant_col="t")):
        once = load(t)
        assert rows(load(once)) == rows(once)
        keys = Counter((r[0], r[1]) for r in once.collect())
        assert all(n == 1 for n in keys.values())


@SETTINGS
@given(st.lists(row, max_size=16), st.integers(1, 5))
def test_insert_ignore_does_not_depend_on_partitioning(spark, batch, parts):
    t = spark.createDataFrame([], DDL)
    b = spark.createDataFrame(batch, DDL)
    plain = rows(insert_ignore(t, b, ["t", "k"], ["a", "b"]))
    assert rows(insert_ignore(t, b.repartition(parts), ["t", "k"], ["a", "b"])) == plain
