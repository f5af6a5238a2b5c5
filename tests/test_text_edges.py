"""Text that almost has the asked form, and numbers that must keep theirs.
All rows are made up for these tests."""

import datetime as dt

from pyspark.sql import functions as F

from mosaico.functions.columns import cpf_digits, parse_time_text
from mosaico.operators.graph import connected_components
from mosaico.plans.tickets import numbers_as_text, parse_pages


def test_a_final_line_break_is_not_part_of_the_form(spark):
    df = spark.createDataFrame([("12345678901", "2020-01-02 03:04:05"),
                                ("12345678901\n", "2020-01-02 03:04:05\n")], "a string, b string")
    rows = df.select(cpf_digits("a").alias("a"), parse_time_text("b").alias("b")).collect()
    assert tuple(rows[0]) == ("12345678901", dt.datetime(2020, 1, 2, 3, 4, 5))
    assert tuple(rows[1]) == (None, None)


def test_json_numbers_keep_their_text(spark):
    body = r'{"a": 1.50, "b": [1e5, -0.10], "c": "x \" 7", "d": 12345678901234567890.123}'
    text = spark.createDataFrame([(body,)], "body string").select(numbers_as_text(F.col("body"))).first()[0]
    assert text == (r'{"a": "1.50", "b": ["1e5", "-0.10"], "c": "x \" 7", '
                    r'"d": "12345678901234567890.123"}')


def test_only_one_json_object_is_a_page(spark):
    bodies = ['{"data": []}', '{"data": []} trailing', '{"data": []}, {"data": []}', '{"data": 1}', "", None,
              '{"data": [1.2.3]}']
    df = spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                               "page int, dt_fetch timestamp_ntz, body string")
    assert [r.page for r in parse_pages(df).where("data IS NOT NULL").collect()] == [0]


def test_a_long_chain_is_one_component(spark):
    ids = [(i * 7919) % 400 for i in range(400)]
    edges = [(a, n) for n, pair in enumerate(zip(ids, ids[1:])) for a in pair]
    nodes = spark.createDataFrame([(i,) for i in ids], "id int")
    found = connected_components(nodes, spark.createDataFrame(edges, "id int, link int"), ["id"])
    assert {r.label.id for r in found.collect()} == {0}
