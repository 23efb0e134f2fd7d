"""Literal cases with hand-computed expectations, including every band edge that matters."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import logs as L
from tarmac.operators import requests as Q
from tarmac.operators import weather as W

OBS_SCHEMA = ("station string, valid string, tmpf string, sknt string, gust string, vsby string, "
              "p01i string, skyc1 string, skyl1 string, wxcodes string, metar string")


def test_weather_profile_of_four_observations(spark):
    # Observations made up for this test: one station in February, one of them with snow and a low ceiling.
    rows = [
        ("KQZV", "2024-02-03 04:20", "31", "6", "", "9", "0", "SCT", "4200", "", "KQZV 030420Z"),
        ("kqzv", "2024-02-09 17:45", "28", "27", "", "1.5", "0.04", "OVC", "400", "-SN", "KQZV 091745Z"),
        ("KQZV ", "2024-02-17 23:10", "40", "11", "33", "8", "", "BKN", "1500", "", "KQZV 172310Z"),
        ("KQZV", "2024-02-28 12:00", "37", "4", "", "5", "0", "CLR", "", "", "KQZV 281200Z"),
    ]
    obs = W.clean_weather_observations(spark.createDataFrame(rows, OBS_SCHEMA))
    p = W.weather_profiles(obs).first()
    assert (p.observations, p.month) == (4, 2)
    # One of four in each, but two are gusty: 27 knots of wind, and a gust of 33.
    assert (p.low_visibility_rate, p.low_ceiling_rate, p.gusty_wind_rate) == (0.25, 0.25, 0.5)
    assert (p.precipitation_rate, p.thunderstorm_rate, p.winter_precip_rate) == (0.25, 0.0, 0.25)
    assert (p.avg_wind_speed_kt, p.max_gust_kt) == (12.0, 33.0)
    wx = W.weather_profiles(obs).select(F.struct("*").alias("w")).select(
        W.weather_pressure(F.col("w")).alias("x")).first().x
    # 0.35 x 0.25 + 0.20 x 0.5 + 0.20 x 0.25 + 0.10 x 0.25 = 0.2625
    assert (wx.pressure, wx.level, wx.score, wx.quality) == (0.2625, "High", 0.78, 0.25)


def test_times_do_not_follow_the_session_zone(spark):
    # Made up for this test: late on the last day of a month and of the year, by UTC.
    rows = [("KQZV", "2024-04-30 23:30", *[""] * 9), ("KQZV", "2024-12-31 23:59", *[""] * 9), ("KQZV", "2025-01-01 00:00", *[""] * 9)]
    raw = spark.createDataFrame(rows, OBS_SCHEMA)
    log = spark.createDataFrame([(1, "QA", "QZV", 4, 1, 0, "x", 0.5, 0.5, 1_700_000_000)], "id long, carrier string, airport string, "
                                "month int, arr_flights int, prediction int, prediction_label string, delay_probability double, "
                                "final_risk_score double, t long").withColumn("created_at", F.timestamp_seconds("t"))
    found = set()
    for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            obs = W.clean_weather_observations(raw)
            found.add((tuple(sorted(r.month for r in W.weather_profiles(obs).collect())),
                       obs.agg(F.min(F.unix_seconds("valid"))).first()[0],
                       # 2023-11-14 22:13:20, an hour more than 30 days before the first moment
                       L.search_predictions(log, "2023-12-14 23:13:20", window="30d").count(),
                       L.search_predictions(log, "2023-12-14 22:13:20", window="30d").count()))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == {((4, 12), 1714519800, 0, 1)}


def _profile(spark, observations, rates):
    names = ["low_visibility", "low_ceiling", "gusty_wind", "precipitation", "thunderstorm",
             "winter_precip"]
    cols = [F.lit(observations).alias("observations")] + [
        F.lit(float(r)).alias(f"{n}_rate") for n, r in zip(names, rates)]
    return spark.range(1).select(F.struct(*cols).alias("w"))


def test_weather_pressure_names_its_drivers(spark):
    df = _profile(spark, 160, (0.06, 0.02, 0.05, 0.09, 0.02, 0.5))
    wx = df.select(W.weather_pressure(F.col("w")).alias("x")).first().x
    # 0.35 x 0.06 + 0.20 x 0.05 + 0.20 x 0.09 + 0.15 x 0.02 + 0.10 x 0.5 = 0.102
    assert (wx.pressure, wx.level, wx.score, wx.quality) == (0.102, "Moderate", 0.55, 0.75)
    assert wx.drivers == ["low_visibility", "gusty_wind", "thunderstorm", "winter_precip"]


@pytest.mark.parametrize("pressure_rates,level", [
    ((0.0, 0.0, 0.0, 0.4, 0.0, 0.0), "Moderate"),   # 0.08 exactly
    ((0.0, 0.0, 0.0, 0.9, 0.0, 0.0), "High"),       # 0.18 exactly
    ((0.0, 0.0, 0.0, 0.395, 0.0, 0.0), "Low"),      # 0.079
])
def test_weather_pressure_band_edges(spark, pressure_rates, level):
    wx = _profile(spark, 10, pressure_rates).select(W.weather_pressure(F.col("w")).alias("x")).first().x
    assert wx.level == level and wx.quality == 0.25


def test_weather_pressure_unavailable(spark):
    fields = ",".join(f"{n}_rate:double" for n in ("low_visibility", "low_ceiling", "gusty_wind",
                                                    "precipitation", "thunderstorm", "winter_precip"))
    df = spark.range(1).select(F.lit(None).cast(f"struct<observations:bigint,{fields}>").alias("w"))
    wx = df.select(W.weather_pressure(F.col("w")).alias("x")).first().x
    assert (wx.pressure, wx.level, wx.score, wx.quality, wx.drivers) == (
        None, "Unknown", 0.0, 0.0, ["unavailable"])


def test_station_ids(spark):
    airports = spark.createDataFrame([("QZV",), ("KQZVX",), ("WYY",), ("Q",)], "airport string")
    overrides = spark.createDataFrame([("WYY", "NWYY")], "airport string, station string")
    got = {r.airport: r.icao for r in W.resolve_stations(airports, overrides).collect()}
    assert got["QZV"] == "KQZV" and got["WYY"] == "NWYY" and got["Q"] == "Q"


PAYLOAD_SCHEMA = "payload_id bigint, station string, fetched_at timestamp, body string"


def _payloads(spark, bodies):
    import datetime as dt
    t = dt.datetime(2024, 3, 9, 6, 40)
    return spark.createDataFrame([(i, "kqzv ", t, b) for i, b in enumerate(bodies)], PAYLOAD_SCHEMA)


REQ_SCHEMA = ("request_id bigint, received_at timestamp, session_id bigint, carrier string, "
              "airport string, month string, arr_flights bigint")


def _requests(spark, rows):
    import datetime as dt
    t = dt.datetime(2025, 1, 6)
    return spark.createDataFrame([(i, t, 1, c, a, m, None) for i, (c, a, m) in enumerate(rows)],
                                 REQ_SCHEMA)


def test_validation_first_failure(spark):
    # Requests made up for this test, at least one for each rule.
    cases = [(" qa", "qzv\t", "09", None, 9), ("QA", "QZV", "+11", None, 11), ("QA", "QZV", "\uff12", None, 2),
             ("QA", "QZV", "3.0", "invalid_month", None), ("QA", "QZV", "May", "invalid_month", None),
             ("QA", "QZV", "-1", "month_out_of_range", None), ("QA", "Q", "14", "month_out_of_range", None),
             ("QA", None, "4", "missing_fields", None), ("QA", "QZV", "", "missing_fields", None),
             ("QAQAQ", "QZV", "4", "invalid_carrier", None), ("QA", "QZVQZ", "4", "invalid_airport", None)]
    df = Q.validate_scenarios(_requests(spark, [c[:3] for c in cases]))
    got = {r.request_id: r for r in df.collect()}
    for i, (_, _, _, error, month) in enumerate(cases):
        assert got[i].error == error, cases[i]
        if error is None:
            assert got[i].month == month and got[i].carrier == "QA" and got[i].airport == "QZV"


def test_known_codes_report_both_failures(spark):
    # Codes made up for this test; each occurs in history on its own or with the other.
    history = spark.createDataFrame([("QA", "QZV"), ("WB", "WYY")], "carrier string, airport string")
    req = Q.accepted_requests(_requests(spark, [("QA", "WYY", "2"), ("XX", "QZV", "8"), ("XX", "YYY", "8")]))
    got = {r.request_id: r.errors for r in Q.check_known_codes(req, history).collect()}
    assert got == {0: [], 1: ["unknown_carrier"], 2: ["unknown_carrier", "unknown_airport"]}


def test_lenient_numbers(spark):
    from tarmac.functions import lenient_number
    cases = [(" 12 ", 12.0), ("+5", 5.0), ("10+", 10.0), ("1 2", None), ("M", None), ("", None),
             ("NaN", None), ("1d", None), ("-0.25", -0.25), ("\t3.5", 3.5), ("VRB", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r.v for r in df.select(lenient_number("t").alias("v")).collect()]
    assert got == [v for _, v in cases]
