"""Column expressions on hand-built rows, including the odd ones."""

import datetime as dt
from decimal import Decimal


from mosaico.functions.columns import (combine_date_time, concat_strict, cpf_digits,
                                       decode_codes, decode_with_default,
                                       legacy_timestamp_text, parse_time_text, second_piece,
                                       signed_amount, timestamp_text)
from mosaico.functions.labels import MARITAL_STATUS, VISIT_STATUS


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], f"c {ddl}")


def test_timestamp_text_and_legacy(spark):
    df = one_col(spark, [dt.datetime(2021, 3, 5, 14, 47, 9), dt.datetime(2021, 11, 5, 0, 10),
                         dt.datetime(2021, 1, 1, 12, 0, 0, 500), None], "timestamp_ntz")
    got = [tuple(r) for r in df.select(timestamp_text("c"), legacy_timestamp_text("c")).collect()]
    assert got == [("2021-03-05 14:47:09", "2021-03-05 02:03:09"),
                   ("2021-11-05 00:10:00", "2021-11-05 12:11:00"),
                   ("2021-01-01 12:00:00", "2021-01-01 12:01:00"),
                   (None, None)]


def test_timestamp_text_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = one_col(spark, [dt.datetime(2018, 11, 4, 0, 30)], "timestamp_ntz")
        assert df.select(timestamp_text("c")).first()[0] == "2018-11-04 00:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_concat_strict_null(spark):
    df = spark.createDataFrame([("1", None), ("1", "SP")], "a string, b string")
    assert [r[0] for r in df.select(concat_strict("a", "b")).collect()] == [None, "1-SP"]


def test_second_piece(spark):
    df = one_col(spark, ["01 - A", "A", "a - b - c", None, "03 -Segunda"], "string")
    assert [r[0] for r in df.select(second_piece("c")).collect()] == ["A", "", "b ", None, ""]


def test_decode_unknown_and_null(spark):
    df = one_col(spark, [1, 17, 18, None], "int")
    assert [r[0] for r in df.select(decode_codes("c", VISIT_STATUS)).collect()] == \
        ["CANCELADO", "IMPRESSAO PROTOCOLO", None, None]
    df = one_col(spark, ["2", " 2", "X", None], "string")
    assert [r[0] for r in df.select(decode_with_default("c", MARITAL_STATUS, "OUTRO(A)"))
            .collect()] == ["CASADO(A)", "OUTRO(A)", "OUTRO(A)", "OUTRO(A)"]


def test_signed_amount(spark):
    df = spark.createDataFrame([(Decimal("10.00"), True), (Decimal("10.00"), False),
                                (Decimal("10.00"), None), (None, True), (Decimal("0.00"), True)],
                               "a decimal(18,2), f boolean")
    got = [r[0] for r in df.select(signed_amount("a", "f")).collect()]
    assert got == [Decimal("-10.00"), Decimal("10.00"), Decimal("10.00"), None, Decimal("0.00")]
    assert str(got[-1]) == "0.00"


def test_combine_date_time(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), 3661), (dt.date(2020, 1, 1), None),
                                (None, 5)], "d date, s int")
    assert [r[0] for r in df.select(combine_date_time("d", "s")).collect()] == \
        [dt.datetime(2020, 1, 1, 1, 1, 1), None, None]


def test_parse_time_text_is_strict(spark):
    df = one_col(spark, ["2018-03-01 11:07:46", "2018-3-1 11:07:46", "2018-02-30 00:00:00",
                         "2018-03-01T11:07:46", "", None, "2018-03-01 11:07"], "string")
    assert [r[0] for r in df.select(parse_time_text("c")).collect()] == \
        [dt.datetime(2018, 3, 1, 11, 7, 46), None, None, None, None, None, None]


def test_cpf_digits(spark):
    df = one_col(spark, ["123.456.789-09", " 12345678909 ", "1234567890", "1234567890a", None,
                         "123 456 789 09"], "string")
    assert [r[0] for r in df.select(cpf_digits("c")).collect()] == \
        ["12345678909", "12345678909", None, None, None, "12345678909"]
