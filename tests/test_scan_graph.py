"""Blocked prefix scans and connected components against brute force on
small made-up data, with block sizes small enough to cut many blocks."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from mosaico.operators.graph import connected_components
from mosaico.operators.scan import running_max_before, running_total


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_running_total_matches_window(spark, block):
    rnd = random.Random(7)
    data = [(rnd.choice(["A", "B", None]), rnd.randint(0, 5), i,
             rnd.choice([None, rnd.randint(-9, 9)])) for i in range(200)]
    df = spark.createDataFrame(data, "site string, day int, pay bigint, amount int")
    got = running_total(df, ["site"], ["day", "pay"], "amount", "bal", block_of="pay",
                        block_size=block)
    w = Window.partitionBy("site").orderBy("day", "pay").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("bal", F.sum("amount").over(w))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def test_running_total_with_ids_unrelated_to_dates(spark):
    rnd = random.Random(23)
    ids = rnd.sample(range(100_000), 300)
    df = spark.createDataFrame([("A", rnd.choice([None, *range(9)]), i, rnd.randint(-9, 9)) for i in ids],
                               "site string, day int, pay bigint, amount int")
    got = running_total(df, ["site"], ["day", "pay"], "amount", "bal", block_size=64)
    w = Window.partitionBy("site").orderBy("day", "pay").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("bal", F.sum("amount").over(w))
    assert sorted(map(tuple, got.select("pay", "bal").collect())) == \
        sorted(map(tuple, want.select("pay", "bal").collect()))


@pytest.mark.parametrize("block", [1, 4, 10_000])
def test_running_max_before_matches_window(spark, block):
    rnd = random.Random(3)
    data = [(rnd.choice(["X", "Y", None]), i * 10 + rnd.randint(0, 3), rnd.randint(0, 50))
            for i in range(150)]
    df = spark.createDataFrame(data, "src string, log bigint, t int")
    got = running_max_before(df, ["src"], ["log"], "t", "mb", block_size=block)
    w = Window.partitionBy("src").orderBy("log").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("mb", F.max("t").over(w))
    assert sorted(map(tuple, got.select(*want.columns).collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_link = {}
    for n, link in links:
        by_link.setdefault(link, []).append(n)
    for members in by_link.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(11)
    nodes = [(rnd.choice("AB"), i) for i in range(120)]
    links = [(n, f"k{rnd.randint(0, 60)}") for n in nodes if rnd.random() < 0.8]
    # A long chain, and one hot key shared by many nodes.
    links += [(nodes[i], f"chain{i}") for i in range(40)] + \
             [(nodes[i + 1], f"chain{i}") for i in range(40)]
    links += [(n, "hot") for n in nodes[80:110]]
    nd = spark.createDataFrame(nodes, "s string, id bigint")
    ed = spark.createDataFrame([(s, i, link) for (s, i), link in links],
                               "s string, id bigint, link string")
    got = {(r.s, r.id): (r.label.s, r.label.id)
           for r in connected_components(nd, ed, ["s", "id"]).collect()}
    assert got == _union_find(nodes, links)


def test_salted_join_equals_plain_join(spark):
    from mosaico.operators.skew import salted_join
    rnd = random.Random(5)
    many = spark.createDataFrame(
        [(rnd.choice(["hot"] * 8 + ["a", "b", "c"]), i, rnd.randint(0, 9)) for i in range(300)],
        "k string, i bigint, v int")
    one = spark.createDataFrame([("hot", "H"), ("a", "A"), ("zz", "Z")], "k string, label string")
    for how in ("inner", "left"):
        plain = sorted(map(tuple, many.join(one, "k", how).collect()), key=repr)
        salted = sorted(map(tuple, salted_join(many, one, ["k"], how, threshold=20, salts=7)
                            .select("k", "i", "v", "label").collect()), key=repr)
        assert salted == plain


def test_components_with_salted_hot_link(spark):
    nodes = [("A", i) for i in range(60)]
    links = [(n, "hot") for n in nodes[:50]] + [(nodes[55], "x"), (nodes[56], "x")]
    nd = spark.createDataFrame(nodes, "s string, id bigint")
    ed = spark.createDataFrame([(s, i, link) for (s, i), link in links],
                               "s string, id bigint, link string")
    got = {(r.s, r.id): (r.label.s, r.label.id)
           for r in connected_components(nd, ed, ["s", "id"], hot_threshold=10).collect()}
    assert got == _union_find(nodes, links)


def test_visits_same_with_frequent_patients_spread(spark):
    from tests.conftest import data_dir
    from mosaico.operators.dims import Dimensions
    from mosaico.plans.visits import visit_rows
    from mosaico.sources.tables import Sources
    src = Sources(spark, data_dir("sf0.001"))
    # Made up for the test: every third visit belongs to one patient.
    frequent = src.visits.where("ds_source = 'D'").agg(F.min("cd_paciente")).first()[0]
    visits = src.visits.withColumn("cd_paciente", F.when(
        (F.col("ds_source") == "D") & (F.col("cd_atendimento") % 3 == 0), frequent)
        .otherwise(F.col("cd_paciente")))

    changed = src.with_table("visits", visits)
    dims = Dimensions(src)
    plain = visit_rows(changed, dims)
    spread = visit_rows(changed, dims, hot_threshold=20)
    assert plain.count() > 0
    assert spread.exceptAll(plain).count() == plain.exceptAll(spread).count() == 0
