"""Streams over files that land in batches: restarts, repeats and late rows."""

import datetime as dt


from tarmac.operators import flights as FL
from tarmac.operators import models as M
from tarmac.plans import jobs
from tarmac.sources import tables as T
from tarmac.streaming import jobs as S
from tests.oracle import _key, _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_flight_evidence_stream_restart_counts_each_file_once(spark, odd, tmp_path):
    flights = T.read_table(spark, odd, "flights")
    parts = flights.randomSplit([0.4, 0.35, 0.25], seed=11)
    src = tmp_path / "landing"
    for i, part in enumerate(parts):
        part.write.mode("overwrite").parquet(str(tmp_path / f"stage{i}"))
    schema = flights.schema
    out, ckpt = str(tmp_path / "evidence"), str(tmp_path / "ckpt")

    def land(i):
        part = spark.read.parquet(str(tmp_path / f"stage{i}"))
        part.write.mode("append").parquet(str(src))

    land(0)
    land(1)
    S.run_to_end(S.flight_evidence_stream(
        S.file_stream(spark, str(src), schema, max_files_per_trigger=1), out, ckpt))
    land(2)
    S.run_to_end(S.flight_evidence_stream(
        S.file_stream(spark, str(src), schema, max_files_per_trigger=1), out, ckpt))
    S.run_to_end(S.flight_evidence_stream(
        S.file_stream(spark, str(src), schema), out, ckpt))
    assert _rows(spark.read.parquet(out)) == _rows(FL.build_flight_evidence(flights))


PAYLOAD_SCHEMA = "payload_id bigint, station string, fetched_at timestamp, body string"


def _report(time, wspd):
    # A made-up current-weather payload body.
    return (f'[{{"icaoId":"KAAA","reportTime":"{time}","wspd":{wspd},"visib":"10",'
            f'"fltCat":"VFR","rawOb":"KAAA AUTO"}}]')


def test_latest_report_and_scored_payloads_survive_restart(spark, tmp_path):
    t0 = dt.datetime(2024, 7, 1, 12, 0)
    first = [(1, "KAAA", t0, _report("2024-07-01T11:00:00Z", 5)),
             (2, "KAAA", t0, _report("2024-07-01T12:00:00Z", 30))]
    # A repeat of payload 2 and an older report fetched later.
    second = [(2, "KAAA", t0, _report("2024-07-01T12:00:00Z", 30)),
              (3, "kaaa", t0 + dt.timedelta(hours=1), _report("2024-07-01T09:00:00Z", 1)),
              (4, "KBBB", t0, "")]
    src = str(tmp_path / "payloads")
    latest_out, scored_out = str(tmp_path / "latest"), str(tmp_path / "scored")
    schema = spark.createDataFrame([], PAYLOAD_SCHEMA).schema
    for rows in (first, second):
        spark.createDataFrame(rows, PAYLOAD_SCHEMA).write.mode("append").parquet(src)
        S.run_to_end(S.latest_reports_stream(S.file_stream(spark, src, schema),
                                             latest_out, str(tmp_path / "ck1")))
        S.run_to_end(S.report_risk_stream(S.file_stream(spark, src, schema),
                                          scored_out, str(tmp_path / "ck2")))
    latest = spark.read.parquet(latest_out).collect()
    assert [(r.station, r.payload_id) for r in latest] == [("KAAA", 2)]
    scored = spark.read.parquet(scored_out)
    assert sorted(r.payload_id for r in scored.collect()) == [1, 2, 3, 4]
    assert scored.where("payload_id = 2").first().drivers == ["high_wind"]
    assert scored.where("payload_id = 4").first().level == "Unknown"


REQUEST_SCHEMA = ("request_id bigint, received_at timestamp, session_id bigint, carrier string, "
                  "airport string, month string, arr_flights bigint")


def test_each_request_is_logged_once_across_retries_late_rows_replays_and_restarts(spark, odd, tmp_path):
    history = jobs.history(spark, odd)
    model = M.train_monthly_model(M.split_by_time(history).where("split = 'train'"), num_trees=2, max_depth=3)
    evidence = jobs.evidence(spark, odd)
    carrier, airport = history.select("carrier", "airport").first()
    day = dt.datetime(2025, 2, 1)

    def request(key, hours, month="3", code=carrier):  # made up for this test
        return key, day + dt.timedelta(hours=hours), 1, code, airport, month, None

    batches = [
        [request(1, 0), request(1, 0), request(2, 0, month="x")],                # an exact repeat, a rejected one
        [request(1, 1), request(3, 1), request(4, 1, code="??")],                # a retry in a later batch, an unknown carrier
        [request(5, -90 * 24), request(3, 2), request(6, 2)],                    # a row months late
        [request(1, 0), request(3, 1), request(5, -90 * 24), request(7, 3)],     # earlier rows delivered again
    ]
    source, log, checkpoint = (str(tmp_path / n) for n in ("requests", "log", "checkpoint"))
    schema = spark.createDataFrame([], REQUEST_SCHEMA).schema

    def run():
        S.run_to_end(S.assess_stream(S.file_stream(spark, source, schema, max_files_per_trigger=1), evidence, model, log, checkpoint))
        return sorted(r.id for r in spark.read.parquet(log).collect())

    want = [[1], [1, 3], [1, 3, 5, 6], [1, 3, 5, 6, 7]]
    for rows, ids in zip(batches, want):  # every run is a restart from the checkpoint
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        assert run() == ids
    # A crash between writing the last batch and committing it: the batch runs again.
    last = max((tmp_path / "checkpoint" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    for file in (last, last.with_name(f".{last.name}.crc")):
        file.unlink(missing_ok=True)
    assert run() == want[-1]
    logged = spark.read.parquet(log).where("id = 5").first()
    assert logged.created_at == day - dt.timedelta(days=90) and 0 <= logged.final_risk_score <= 1


def test_streams_read_single_files_and_folders_of_parts(spark, odd, tmp_path):
    from tarmac.streaming import runs
    payloads, flights = (T.read_table(spark, odd, n) for n in ("metar_payloads", "flights"))
    for n, parts in (("one", 1), ("many", 3)):
        for name, table in (("metar_payloads", payloads), ("flights", flights)):
            table.repartition(parts).write.parquet(str(tmp_path / n / f"{name}.parquet"))
    for run in (runs.latest_station_reports, runs.report_risk_stream, runs.flight_evidence_stream):
        whole = _rows(run(spark, odd))
        assert whole and whole == _rows(run(spark, str(tmp_path / "one"))) == _rows(run(spark, str(tmp_path / "many")))


def test_published_versions_follow_their_input(spark, tmp_path):
    from tarmac.sources import published as P
    source = str(tmp_path / "source")
    spark.range(3).write.parquet(source)
    assert P.newest(spark, "numbers", [source]) is None
    first = P.load_or_publish(spark, "numbers", [source], lambda p: spark.read.parquet(source).write.parquet(p))
    assert P.load_or_publish(spark, "numbers", [source], lambda p: 1 / 0) == first
    again = P.publish(spark, "numbers", [source], lambda p: spark.range(9).write.parquet(p))
    assert P.newest(spark, "numbers", [source]) == again and spark.read.parquet(again).count() == 9
    spark.range(1).write.mode("append").parquet(source)
    assert P.newest(spark, "numbers", [source]) is None
