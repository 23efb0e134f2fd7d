"""Assess scenarios against all evidence layers in one lazy plan.

The evidence tables (history, flight evidence, weather profiles) are
aggregated once. Requests are reduced to their distinct scenarios, which are
scored against them and joined back, so the work of scoring follows the number
of scenarios and only de-duplicating request ids shuffles the requests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import context as C
from tarmac.operators import models as M
from tarmac.operators import reports as R
from tarmac.operators import requests as Q
from tarmac.operators import scoring as S
from tarmac.operators import weather as W


@dataclass
class Evidence:
    """The evidence tables scenarios are scored against; ``history`` is that of ``history_evidence``."""

    history: DataFrame
    flights: DataFrame | None = None
    weather: DataFrame | None = None
    overrides: DataFrame | None = None


def with_evidence(scenarios: DataFrame, evidence: Evidence) -> DataFrame:
    """Add the flight evidence ``flight`` (if that layer was asked for) and the history evidence ``history``."""
    found = S.flight_context(scenarios, evidence.flights) if evidence.flights is not None else scenarios
    return C.with_history(found, evidence.history)


def score_scenarios(scenarios: DataFrame, evidence: Evidence, probability: str = "p") -> DataFrame:
    """Blend all evidence layers of scenarios.

    ``scenarios`` carries carrier, airport, month, what ``with_evidence`` adds
    and the model probability column ``probability``. Adds the history
    context and baselines, reliability and history label, the ``weather``
    struct, the weather pressure ``wx``, the usable ``layers`` and the ``blend``.
    """
    df = C.history_baselines(C.history_context(scenarios)).drop("history")
    df = C.grade_reliability(df)
    df = C.history_risk_label(df, probability)
    df = W.weather_context(df, evidence.overrides, evidence.weather)
    df = df.withColumn("wx", W.weather_pressure(F.col("weather")))
    layers = S.evidence_layers(F.col(probability), F.col("delay_rate"), F.col("reliability"),
                               F.col("flight"), F.col("wx.score"), F.col("wx.quality"))
    return df.withColumn("layers", layers).withColumn("blend", S.blend(F.col("layers")))


def known_scenarios(raw: DataFrame, evidence: Evidence) -> DataFrame:
    """Distinct scenarios of valid requests whose carrier and airport occur in history, with their evidence."""
    return with_evidence(Q.scenarios(raw), evidence).where(F.size(C.unknown_codes()) == 0)


ANALYSIS_COLUMNS = ("request_id", "error", "arr_flights", "prediction", "delay_probability",
                    "context_grain", "context_delay_rate", "month_delay_rate", "rate_vs_month",
                    "reliability", "label")


def analyze_scenarios(raw: DataFrame, evidence: Evidence, model: PipelineModel) -> DataFrame:
    """Analyse every request: validation, known codes, volume, model, history and label.

    Each distinct scenario is analysed once. Rejected rows keep their error and
    nulls elsewhere; nothing is saved.
    """
    found = C.with_history(Q.scenarios(raw), evidence.history).withColumn("unknown", F.get(C.unknown_codes(), 0))
    found = C.history_baselines(C.history_context(C.estimate_arrivals(found)))
    found = C.history_risk_label(C.grade_reliability(M.predict_delay(model, found.drop("history"))), "delay_probability")
    found = found.withColumnRenamed("delay_rate", "context_delay_rate")
    results = [c for c in ANALYSIS_COLUMNS if c not in ("request_id", "error")]
    shown = [F.when(F.col("unknown").isNull(), F.col(c)).alias(c) for c in results]
    joined = Q.with_scenarios(Q.validate_scenarios(raw), found.select("scenario", "unknown", *shown), how="left")
    # A rejected request has no scenario of its own, but its codes may equal those of a valid one.
    valid = F.col("error").isNull()
    return joined.select("request_id", F.coalesce("error", "unknown").alias("error"), *[F.when(valid, F.col(c)).alias(c) for c in results])


def assess_risk(raw: DataFrame, evidence: Evidence, model: PipelineModel, latest: DataFrame | None = None) -> DataFrame:
    """Assess every accepted, known request with the full evidence blend.

    Each distinct scenario is assessed once, however many requests ask for it.
    Returns the wide scored table (one row per request id); ``to_log_rows``
    projects it onto the prediction log. With the ``latest`` station reports,
    ``current_weather`` shows that of the scenario's airport.
    """
    predicted = M.predict_delay(model, C.estimate_arrivals(known_scenarios(raw, evidence)))
    scored = score_scenarios(predicted, evidence, "delay_probability")
    if latest is not None:
        scored = current_weather(scored, evidence.overrides, latest, "current_weather")
    return Q.with_scenarios(Q.accepted_requests(raw), scored)


def to_log_rows(assessed: DataFrame) -> DataFrame:
    """Project assessed requests onto the prediction log's columns."""
    return assessed.select(
        F.col("request_id").alias("id"), "carrier", "airport", "month",
        F.col("arr_flights").cast("int").alias("arr_flights"), "prediction",
        F.col("blend.final_label").alias("prediction_label"), "delay_probability",
        F.col("blend.final_score").alias("final_risk_score"),
        F.col("received_at").alias("created_at"))


def current_weather(airports: DataFrame, overrides: DataFrame, latest: DataFrame, out: str = "report") -> DataFrame:
    """Add the struct ``out``: the latest current-weather report of each row's airport, with its risk.

    Shown next to an assessment only; it never enters the blend.
    """
    side = latest.withColumn("available", F.lit(True)).withColumn("_risk", R.report_risk_struct()).select(
        F.col("station").alias("_station"), "available", "observation_time", "flight_category", "_risk.points", "_risk.level")
    joined = W.with_station_ids(airports, overrides).join(side, F.col("icao") == F.col("_station"), "left")
    return joined.select(*airports.columns, F.struct(
        F.col("icao").alias("station"), F.coalesce("available", F.lit(False)).alias("available"), "observation_time",
        "flight_category", "points", F.coalesce("level", F.lit("Unknown")).alias("level")).alias(out))


def grid_scenarios(history: DataFrame) -> DataFrame:
    """Every carrier-airport pair of history in each of the twelve months."""
    pairs = history.select("carrier", "airport").dropna().distinct()
    return pairs.select("carrier", "airport", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


SCORECARD_COLUMNS = ("airport", "month", "history_delay_rate", "history_arrivals",
                     "flight_delay_rate", "flight_cancellation_rate", "flight_completed",
                     "weather_available", "weather_observations", "weather_pressure",
                     "weather_level")


def airport_month_scorecard(evidence: Evidence) -> DataFrame:
    """One row per airport and month with history, flight and weather evidence."""
    hist = evidence.history.where(F.col("grain") == "AM").select(
        "airport", "month", F.col("delay_rate").alias("history_delay_rate"),
        F.col("arrivals").alias("history_arrivals"))
    fl = evidence.flights.where(F.col("grain") == "AM").select(
        "airport", "month", F.col("delay_rate").alias("flight_delay_rate"),
        F.col("cancellation_rate").alias("flight_cancellation_rate"),
        F.col("completed").alias("flight_completed"))
    both = hist.join(fl, on=["airport", "month"], how="full")
    wx = W.weather_context(both, evidence.overrides, evidence.weather)
    pressure = W.weather_pressure(F.col("weather"))
    return wx.select(
        "airport", "month", "history_delay_rate", "history_arrivals", "flight_delay_rate",
        "flight_cancellation_rate", "flight_completed",
        F.col("weather").isNotNull().alias("weather_available"),
        F.coalesce(F.col("weather.observations"), F.lit(0)).cast("long").alias("weather_observations"),
        pressure["pressure"].alias("weather_pressure"), pressure["level"].alias("weather_level"))
