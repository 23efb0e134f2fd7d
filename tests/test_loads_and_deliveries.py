"""Flight loads folded into stored totals, and raw CSV deliveries."""

import datetime as dt

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tarmac.operators import flights as FL
from tarmac.operators import requests as Q
from tarmac.plans import jobs
from tarmac.sources import deliveries
from tarmac.sources import tables as T
from tarmac.sources.loads import FlightLoads
from tests.test_properties import _rows


def test_each_load_counts_once_and_scoring_reads_the_result(spark, odd, tmp_path):
    folder = str(tmp_path / "tables")
    flights = T.read_table(spark, odd, "flights")
    early = F.coalesce(F.col("month"), F.lit(1)) < 5
    flights.where(early).write.parquet(T.table_path(folder, "flights"))
    assert jobs.fold_flight_load(spark, folder, "early", flights.where(early))
    half = _rows(jobs.flight_evidence(spark, folder))
    assert not jobs.fold_flight_load(spark, folder, "early", flights)
    assert _rows(jobs.flight_evidence(spark, folder)) == half
    assert jobs.fold_flight_load(spark, folder, "late", flights.where(~early))
    assert jobs.fold_flight_load(spark, folder, "nothing", flights.where("false"))
    assert _rows(jobs.flight_evidence(spark, folder)) == _rows(FL.build_flight_evidence(flights))
    assert {r.load_id for r in jobs.flight_loads(spark, folder).ledger().collect()} == {"early", "late", "nothing"}


def test_loads_folded_at_once_are_both_kept(spark, odd, tmp_path, monkeypatch):
    flights = T.read_table(spark, odd, "flights")
    one, two = FlightLoads(spark, str(tmp_path / "loads")), FlightLoads(spark, str(tmp_path / "loads"))
    publish, waiting = deliveries.move_new, [True]

    def other_run_first(*args):
        if waiting and waiting.pop():
            assert two.fold("b", flights.where("month > 6"))
        return publish(*args)

    monkeypatch.setattr("tarmac.sources.published.move_new", other_run_first)
    assert one.fold("a", flights.where("month <= 6"))
    assert _rows(one.evidence()) == _rows(FL.build_flight_evidence(flights))
    assert one.ledger().count() == 2


CSV = '''extra,airport,carrier_name,carrier,month,year,airport_name,{rest}
1,QZV,"Air ""Q"", Ltd
second line",QA,3,2024,"",{values}
2,QZV,too many fields,QA,3,2024,x,{values},surplus
3,QZV,no number,QA,March,2024,x,{values}
4, qzv ,,QA,,2023,é,{values}
'''  # made up for this test


def test_deliveries_load_by_header_and_set_broken_records_aside(spark, tmp_path):
    rest = T.DELAY_MEASURES
    landing = tmp_path / "delay_causes.csv"
    landing.write_text(CSV.format(rest=",".join(rest), values=",".join(["", "NaN", *["1.5"] * (len(rest) - 2)])), encoding="utf-8")
    loaded, broken = deliveries.load_delivery(spark, str(landing), "delay_causes", str(tmp_path / "tables"))
    assert loaded.columns == list(T.DELAY_CAUSE_COLUMNS)
    got = sorted((r.year, r.month, r.carrier_name, r.airport, r.airport_name, r.arr_flights, r.security_delay) for r in loaded.collect())
    assert got == [(2023, None, None, " qzv ", "é", None, 1.5), (2024, 3, 'Air "Q", Ltd\nsecond line', "QZV", "", None, 1.5)]
    assert sorted(r.record[:1] for r in broken.collect()) == ["2", "3"]
    report = {r.column_name: r for r in deliveries.column_report("delay_causes", loaded, broken).collect()}
    assert [tuple(report[c])[2:] for c in ("month", "airport_name", "arr_flights", "arr_del15")] == [
        ("int", 2, 2, 1, 3.0), ("string", 2, 2, 2, 1.0), ("double", 2, 2, 0, None), ("double", 2, 2, 2, None)]
    with pytest.raises(FileExistsError):
        deliveries.load_delivery(spark, str(landing), "delay_causes", str(tmp_path / "tables"))
    landing.write_text("year,month\n2024,3\n", encoding="utf-8")
    with pytest.raises(ValueError, match="carrier_name"):
        deliveries.load_delivery(spark, str(landing), "delay_causes", str(tmp_path / "others"))


def test_a_delivery_is_written_without_sorting_it_first(spark, tmp_path, monkeypatch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"  # with two, Spark plans no sort by outcome
    before, seen = spark.conf.get(setting), []
    write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *args, **more: seen.append(spark.conf.get(setting)) or write(*args, **more))
    landing = tmp_path / "delay_causes.csv"
    landing.write_text(CSV.format(rest=",".join(T.DELAY_MEASURES), values=",".join(["1.5"] * len(T.DELAY_MEASURES))), encoding="utf-8")
    loaded, broken = deliveries.load_delivery(spark, str(landing), "delay_causes", str(tmp_path / "tables"))
    assert (seen, spark.conf.get(setting)) == (["2"], before)
    assert (loaded.count(), broken.count()) == (2, 2)
