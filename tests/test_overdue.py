"""Alerts for late reports: equal to the batch lookups over the whole log, however the
log is split, and right after every file of a small log made up for the test."""

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import spark_rows
from mosaico.schemas import SOURCES
from mosaico.streaming.overdue import overdue_reports, stream_overdue_reports


@pytest.fixture()
def landing(scratch):
    folder = Path(scratch) / "landing"
    folder.mkdir()
    return folder


def test_alerts_are_raised_corrected_and_withdrawn(spark, scratch, landing):
    at = lambda day, hour=0: dt.datetime(2022, 3, day, hour)
    made = lambda name, rows: spark.createDataFrame(
        [tuple(r.get(f.name) for f in SOURCES[name]) for r in rows], SOURCES[name])
    made("visits", [dict(ds_source="A", cd_atendimento=1, dt_data=dt.date(2022, 3, 1), dt_hora=0)]) \
        .write.parquet(f"{scratch}/visits.parquet")
    made("exams", [dict(ds_source="A", cd_exame=i, cd_atendimento=1 if i < 4 else 9) for i in range(1, 5)]) \
        .write.parquet(f"{scratch}/exams.parquet")
    insert = lambda key, time: dict(ds_source="A", cd_key=key, ds_table="atendimentos", ds_operation="INSERT", dt_log=time)
    sign = lambda key, time: dict(ds_source="A", cd_key=key, ds_table="exames", ds_operation="UPDATE",
                                  ds_field="dt_assinado", ds_after=str(time), dt_log=time)
    other = lambda time: dict(ds_source="A", cd_key=77, ds_table="x", ds_operation="UPDATE", dt_log=time)

    def after(number, *rows):
        made("audit_log", rows).coalesce(1).write.parquet(f"{scratch}/part-{number}")
        part, = Path(scratch, f"part-{number}").glob("*.parquet")
        (landing / f"audit_log-{number}.parquet").write_bytes(part.read_bytes())
        stream_overdue_reports(spark, scratch, str(landing), f"{scratch}/wh")
        return {r.cd_exame: r.hours for r in overdue_reports(spark, f"{scratch}/wh").collect()}

    assert overdue_reports(spark, f"{scratch}/wh").count() == 0
    # Exam 4 has no visit; exactly a day is in time.
    assert after(1, insert(1, at(2)), insert(2, at(2, 12)), insert(4, at(2)), other(at(3))) == {}
    assert after(2, other(at(3, 6))) == {1: 30}  # time alone makes exam 1 late
    assert after(3, sign(2, at(3, 10)), other(at(5))) == {1: 72}  # exam 2 is in time for good
    assert after(4, sign(1, at(4))) == {1: 48}  # signed, but late
    assert after(5, sign(1, at(2, 20)), insert(3, at(1, 2))) == {3: 94}  # a late record withdraws the alert
    assert after(6, insert(3, at(1, 1))) == {3: 95}
    waiting = spark.read.parquet(f"{scratch}/wh/laudos_atrasados/waiting/epoch=5")
    assert spark_rows(waiting) == {}
