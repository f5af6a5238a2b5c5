"""Load modes on hand-built target and batch tables."""

from collections import Counter


from mosaico.operators.load import (apply_tenant_modes, first_per_key, insert_ignore,
                                    load_counts, replace_table, replace_tenants,
                                    upsert_all_except, upsert_columns)

DDL = "k bigint, t int, a string, b string"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_first_per_key_nulls_last(spark):
    df = spark.createDataFrame([(1, 1, None, "x"), (1, 1, "m", None), (1, 1, "m", "a"),
                                (2, 1, None, None)], DDL)
    got = first_per_key(df, ["k", "t"], ["a", "b"])
    assert rows(got) == Counter({(1, 1, "m", "a"): 1, (2, 1, None, None): 1})


def test_insert_ignore_existing_wins(spark):
    target = spark.createDataFrame([(1, 1, "old", "old")], DDL)
    batch = spark.createDataFrame([(1, 1, "new", "x"), (2, 1, "z", "lot2"), (2, 1, "z", "lot1")],
                                  DDL)
    got = insert_ignore(target, batch, ["k", "t"], ["a", "b"])
    assert rows(got) == Counter({(1, 1, "old", "old"): 1, (2, 1, "z", "lot1"): 1})
    assert rows(insert_ignore(got, batch, ["k", "t"], ["a", "b"])) == rows(got)


def test_upsert_overwrites_with_null_and_keeps_others(spark):
    target = spark.createDataFrame([(1, 1, "old", "keep"), (3, 1, "t-only", "x")], DDL)
    batch = spark.createDataFrame([(1, 1, None, "changed"), (2, 1, "new", "new")], DDL)
    got = upsert_columns(target, batch, ["k", "t"], ["a"])
    assert rows(got) == Counter({(1, 1, None, "keep"): 1, (2, 1, "new", "new"): 1,
                                 (3, 1, "t-only", "x"): 1})
    assert rows(upsert_columns(got, batch, ["k", "t"], ["a"])) == rows(got)


def test_upsert_all_except_keeps_tenant(spark):
    target = spark.createDataFrame([(1, 7, "old", "old")], DDL)
    batch = spark.createDataFrame([(1, 9, "new", "new")], DDL)
    got = upsert_all_except(target, batch, ["k"], ["t"])
    assert rows(got) == Counter({(1, 7, "new", "new"): 1})


def test_replace_tenants(spark):
    target = spark.createDataFrame([(1, 1, "a", "a"), (2, 1, "gone", "a"), (3, 2, "other", "a"),
                                    (4, 5, "t5", "a")], DDL)
    batch = spark.createDataFrame([(1, 1, "a2", "a"), (9, 1, "new", "a")], DDL)
    named = spark.createDataFrame([(1,), (5,)], "t int")
    keep_empty = replace_tenants(target, batch, "t", named, allow_empty=False)
    assert rows(keep_empty) == Counter({(1, 1, "a2", "a"): 1, (9, 1, "new", "a"): 1,
                                        (3, 2, "other", "a"): 1, (4, 5, "t5", "a"): 1})
    cleared = replace_tenants(target, batch, "t", named, allow_empty=True)
    assert rows(cleared) == Counter({(1, 1, "a2", "a"): 1, (9, 1, "new", "a"): 1,
                                     (3, 2, "other", "a"): 1})
    assert rows(replace_tenants(cleared, batch, "t", named, True)) == rows(cleared)


def test_replace_table_empty_batch(spark):
    target = spark.createDataFrame([(1, 1, "a", "a")], DDL)
    empty = spark.createDataFrame([], DDL)
    assert rows(replace_table(target, empty)) == rows(target)
    assert rows(replace_table(target, empty, allow_empty=True)) == Counter()


def test_tenant_modes_and_audit(spark):
    registry = spark.createDataFrame([(1, "replace"), (2, "merge"), (3, "replace")],
                                     "t int, ds_mode string")
    target = spark.createDataFrame([(1, 1, "x", "old"), (2, 1, "y", "old"), (1, 2, "m", "old"),
                                    (2, 2, "n", "old"), (1, 3, "q", "old")], DDL)
    batch = spark.createDataFrame([(1, 1, "x2", "new"), (3, 1, "z", "new"), (1, 2, None, "new"),
                                   (5, 2, "p", "new")], DDL)
    got = apply_tenant_modes(target, batch, registry, ["t", "k"], ["a"], tenant_col="t")
    assert rows(got) == Counter({
        (1, 1, "x2", "new"): 1, (3, 1, "z", "new"): 1,          # replaced
        (1, 2, None, "old"): 1, (2, 2, "n", "old"): 1, (5, 2, "p", "new"): 1,  # merged
        (1, 3, "q", "old"): 1})                                 # untouched
    again = apply_tenant_modes(got, batch, registry, ["t", "k"], ["a"], tenant_col="t")
    assert rows(again) == rows(got)
    audit = {r["t"]: tuple(r)[1:] for r in load_counts(target, batch, registry, ["t", "k"],
                                                       tenant_col="t").collect()}
    assert audit[1] == ("replace", 2, 2, 1, 1, 1, 2)
    assert audit[2] == ("merge", 2, 2, 1, 1, 0, 3)
    assert audit[3] == ("replace", 1, 0, 0, 0, 0, 1)
