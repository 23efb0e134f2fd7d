"""Runnable jobs: each reads the landed tables in ``folder`` and returns a DataFrame.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables
as ``<name>.parquet``. Jobs that publish a table write it under the
session's shared work folder (``spark.checkpoint.dir``) and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.config import REFERENCE_YEAR
from tarmac.operators import context as C
from tarmac.operators import flights as FL
from tarmac.operators import history as H
from tarmac.operators import logs as L
from tarmac.operators import models as M
from tarmac.operators import reports as R
from tarmac.operators import requests as Q
from tarmac.operators import scoring as S
from tarmac.operators import weather as W
from tarmac.plans import assessment as A
from tarmac.plans import dashboard as D
from tarmac.sources import published as P
from tarmac.sources import sinks
from tarmac.sources import tables as T
from tarmac.sources.loads import FlightLoads


# Shared inputs -------------------------------------------------------------

def history(spark: SparkSession, folder: str) -> DataFrame:
    """The published history, cleaned and published first if its raw table has changed."""
    path = P.load_or_publish(spark, "history", _inputs(folder, "delay_causes"), lambda p: _write_history(spark, folder, p))
    return _read_history(spark, path)


def _write_history(spark: SparkSession, folder: str, path: str) -> None:
    cleaned = H.clean_delay_history(T.read_delay_causes(spark, folder))
    sinks.write_table(cleaned.select(*H.HISTORY_COLUMNS), path, partition_by=["year"])


def _read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(H.HISTORY_SCHEMA).parquet(path).select(*H.HISTORY_COLUMNS)


def accepted(spark: SparkSession, folder: str) -> DataFrame:
    """Validated requests, one per request id."""
    return Q.accepted_requests(T.read_requests(spark, folder))


def _inputs(folder: str, *names: str) -> list[str]:
    return [T.table_path(folder, n) for n in names]


def _publish_table(spark: SparkSession, folder: str, name: str, table: DataFrame, *inputs: str, **options) -> DataFrame:
    """Publish ``table`` as the newest version for its inputs and read it back."""
    path = P.publish(spark, name, _inputs(folder, *inputs), lambda p: sinks.write_table(table, p, **options))
    return spark.read.parquet(path).select(*table.columns)


def _layer(spark: SparkSession, folder: str, name: str, source: str, build) -> DataFrame:
    """An evidence table: the published one, or a new one if it is missing or older than its source."""
    path = P.load_or_publish(spark, f"evidence_{name}", _inputs(folder, source), lambda p: sinks.write_table(build(), p))
    return spark.read.parquet(path)


def history_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Profile and median arrivals of every history group, as published for the folder's history."""
    return _layer(spark, folder, "history", "delay_causes", lambda: H.history_evidence(history(spark, folder)))


def flight_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The published flight evidence: that of the folded loads where the folder has any, else of the whole flight table."""
    loads = flight_loads(spark, folder)
    if loads.exists():
        return loads.evidence()
    if not P.exists(spark, T.table_path(folder, "flights")):
        return spark.createDataFrame([], sinks.EVIDENCE_SCHEMA)
    path = P.load_or_publish(spark, "flight_evidence", _inputs(folder, "flights"), lambda p: _write_flight_evidence(spark, folder, p))
    return sinks.load_evidence(spark, path)[0]


def _write_flight_evidence(spark: SparkSession, folder: str, path: str) -> None:
    table = FL.build_flight_evidence(T.read_flights(spark, folder))
    sinks.publish_evidence(table, path, source="flights", reference_year=REFERENCE_YEAR)


def flight_loads(spark: SparkSession, folder: str) -> FlightLoads:
    """The flight totals of a folder that grow load by load."""
    return FlightLoads(spark, P.home(spark, "flight_loads", _inputs(folder, "flights")))


def fold_flight_load(spark: SparkSession, folder: str, load_id: str, flights: DataFrame) -> bool:
    """Fold a new load of flight records into the folder's flight evidence, which scoring then reads; false if it was before."""
    return flight_loads(spark, folder).fold(load_id, flights)


def weather_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """The weather profile of every station and month; none without observations."""
    if P.exists(spark, T.table_path(folder, "weather_obs")):
        return _layer(spark, folder, "weather", "weather_obs", lambda: weather_profile_table(spark, folder))
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in T.WEATHER_COLUMNS))
    return W.weather_profiles(W.clean_weather_observations(none))


def evidence(spark: SparkSession, folder: str, layers: tuple[str, ...] = ("flights", "weather")) -> A.Evidence:
    """History evidence and the asked-for ``layers``; a layer whose source table is absent is empty."""
    weather = "weather" in layers
    return A.Evidence(
        history=history_evidence(spark, folder),
        flights=flight_evidence(spark, folder) if "flights" in layers else None,
        weather=weather_evidence(spark, folder) if weather else None,
        overrides=T.read_station_overrides(spark, folder) if weather else None)


def weather_profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return W.weather_profiles(W.clean_weather_observations(T.read_weather_obs(spark, folder)))


# History -------------------------------------------------------------------

def clean_delay_history(spark: SparkSession, folder: str) -> DataFrame:
    """Clean raw delay causes and publish history partitioned by year, for the other jobs to read."""
    path = P.publish(spark, "history", _inputs(folder, "delay_causes"), lambda p: _write_history(spark, folder, p))
    return _read_history(spark, path)


def history_summary(spark, folder):
    return H.history_summary(history(spark, folder))


def monthly_delay_rate(spark, folder):
    return H.monthly_delay_rate(history(spark, folder))


def cause_totals(spark, folder):
    return H.cause_totals(history(spark, folder))


def top_airports(spark, folder):
    return H.top_airports(history(spark, folder), min_flights=50000, k=10)


def top_carriers(spark, folder):
    return H.top_carriers(history(spark, folder), k=10)


def peak_months(spark, folder):
    return H.peak_months(H.monthly_delay_rate(history(spark, folder)), k=3)


def suggest_scenarios(spark, folder):
    return H.suggest_scenarios(history(spark, folder))


def history_profiles(spark, folder):
    return H.history_profiles(history(spark, folder)).select(*H.PROFILE_COLUMNS)


def history_cause_breakdown(spark, folder):
    return H.history_cause_breakdown(history(spark, folder))


def rank_causes(spark, folder):
    return H.rank_causes(H.history_cause_breakdown(history(spark, folder)), k=4)


def arrival_medians(spark, folder):
    return H.arrival_medians(history(spark, folder))


def history_training_profile(spark, folder):
    return H.training_profile(history(spark, folder), "is_delay_heavy", ("carrier", "airport"))


# Requests against history ----------------------------------------------------

def validate_scenarios(spark, folder):
    return Q.validate_scenarios(T.read_requests(spark, folder)).select(
        "request_id", "received_at", "carrier", "airport", "month", "error")


def check_known_codes(spark, folder):
    return Q.check_known_codes(accepted(spark, folder), history_evidence(spark, folder)).select(
        "request_id", "carrier", "airport", "month", "carrier_known", "airport_known", "errors")


def _scenarios(spark, folder):
    """The requests' distinct scenarios with their history evidence."""
    return C.with_history(Q.scenarios(T.read_requests(spark, folder)), history_evidence(spark, folder))


def estimate_arrivals(spark, folder):
    known = _scenarios(spark, folder).where(F.size(C.unknown_codes()) == 0)
    found = C.estimate_arrivals(known).select("scenario", "arr_flights", "source_grain")
    return Q.with_scenarios(accepted(spark, folder), found).select("request_id", "arr_flights", "source_grain")


def _context(spark, folder, *columns):
    """``columns`` of every accepted request's history context."""
    found = C.grade_reliability(C.history_baselines(C.history_context(_scenarios(spark, folder))))
    return Q.with_scenarios(accepted(spark, folder), found.select("scenario", *columns)).select("request_id", *columns)


def history_context(spark, folder):
    return _context(spark, folder, "context_grain", *C.CONTEXT_PAYLOAD)


def history_baselines(spark, folder):
    return _context(spark, folder, "exact_records", "exact_delay_rate", "month_delay_rate",
                    "airport_delay_rate", "carrier_delay_rate", "rate_vs_month")


def grade_reliability(spark, folder):
    return _context(spark, folder, "context_grain", "records", "arrivals", "reliability")


def matched_records(spark, folder):
    newest = C.newest_records(history(spark, folder), k=8)
    found = C.matched_records(Q.scenarios(T.read_requests(spark, folder)), newest).select("scenario", "records")
    return Q.with_scenarios(accepted(spark, folder), found).select("request_id", F.inline("records"))


# Flights -------------------------------------------------------------------

def flight_measures(spark, folder):
    return FL.flight_measures(T.read_flights(spark, folder))


def flight_totals(spark, folder):
    """Build and store the additive totals, replacing the previous ones."""
    totals = FL.flight_totals(FL.flight_measures(T.read_flights(spark, folder)))
    return _publish_table(spark, folder, "flight_totals", totals.select(*FL.TOTAL_COLUMNS), "flights")


def build_flight_evidence(spark, folder):
    """Build, publish (with source, year and row count) and read back flight evidence."""
    path = P.publish(spark, "flight_evidence", _inputs(folder, "flights"), lambda p: _write_flight_evidence(spark, folder, p))
    return sinks.load_evidence(spark, path)[0]


def _flights(spark, folder, *columns):
    """``columns`` made from the flight evidence of every accepted request."""
    found = S.flight_context(Q.scenarios(T.read_requests(spark, folder)), flight_evidence(spark, folder))
    return Q.with_scenarios(accepted(spark, folder), found.select("scenario", *columns)).drop(*T.REQUEST_COLUMNS[1:])


def flight_context(spark, folder):
    return _flights(spark, folder, *S.flight_context_columns(F.col("flight")))


def flight_risk(spark, folder):
    risk = S.flight_risk(F.col("flight"))
    return _flights(spark, folder, *[risk[c].alias(c) for c in ("level", "points", "drivers")])


def departure_features(spark, folder):
    """Build and store the labelled departure table."""
    return _publish_table(spark, folder, "departures", _departures(spark, folder), "flights")


def _departures(spark, folder):
    return FL.departure_features(T.read_flights(spark, folder, T.DEPARTURE_COLUMNS))


def route_exposure(spark, folder):
    routes = _departures(spark, folder).select("origin", "destination", "dep_hour",
                                               "distance").distinct()
    return S.route_exposure(routes, T.read_climate_sets(spark, folder))


def departure_training_profile(spark, folder):
    return H.training_profile(_departures(spark, folder), "delayed",
                              ("airline", "origin", "destination"))


# Weather -------------------------------------------------------------------

def clean_weather_observations(spark, folder):
    return _publish_table(spark, folder, "observations",
                          W.clean_weather_observations(T.read_weather_obs(spark, folder)), "weather_obs")


def build_weather_profiles(spark, folder):
    return _publish_table(spark, folder, "weather_profiles", weather_profile_table(spark, folder), "weather_obs")


def resolve_stations(spark, folder):
    return W.resolve_stations(history(spark, folder), T.read_station_overrides(spark, folder))


def _weather(spark, folder, *columns):
    """``columns`` made from the weather profile of every accepted request."""
    found = W.weather_context(Q.scenarios(T.read_requests(spark, folder)), T.read_station_overrides(spark, folder),
                              weather_evidence(spark, folder)).withColumn("wx", W.weather_pressure(F.col("weather")))
    return Q.with_scenarios(accepted(spark, folder), found.select("scenario", *columns)).drop(*T.REQUEST_COLUMNS[1:])


def weather_context(spark, folder):
    return _weather(spark, folder, F.col("weather").isNotNull().alias("available"),
                    *[F.col(f"weather.{c}").alias(c) for c in ("station", "reference_year", *W.PROFILE_MEASURES)])


def weather_pressure(spark, folder):
    return _weather(spark, folder, "wx.pressure", "wx.level", "wx.score", "wx.quality", "wx.drivers")


def parse_metar_payloads(spark, folder):
    return _publish_table(spark, folder, "reports", R.parse_metar_payloads(T.read_payloads(spark, folder)), "metar_payloads").select(*R.REPORT_COLUMNS)


def report_risk(spark, folder):
    return R.report_risk(R.parse_metar_payloads(T.read_payloads(spark, folder))).select(
        "payload_id", "station", "available", "points", "level", "drivers")


def latest_reports(spark, folder):
    """The newest report of every station, kept for the payloads it was read from."""
    return _layer(spark, folder, "latest_reports", "metar_payloads",
                  lambda: R.latest_reports(R.parse_reports(T.read_payloads(spark, folder))))


def current_weather(spark, folder):
    found = A.current_weather(Q.scenarios(T.read_requests(spark, folder)), T.read_station_overrides(spark, folder),
                              latest_reports(spark, folder)).select("scenario", "report.*")
    return Q.with_scenarios(accepted(spark, folder), found).drop(*T.REQUEST_COLUMNS[1:])


# Blend ---------------------------------------------------------------------

def compare_to_baseline(spark, folder):
    found = A.known_scenarios(T.read_requests(spark, folder), evidence(spark, folder, layers=("flights",)))
    found = C.history_baselines(C.history_context(found))
    cmp = S.compare_to_baseline(F.col("delay_rate"), F.col("month_delay_rate"),
                                F.col("flight.delay_rate"), F.col("minutes_per_delay"))
    columns = ("context_gap_pp", "context_direction", "recent_gap_pp", "recent_direction", "frequency_n", "impact")
    found = found.select("scenario", *[cmp[c].alias(c) for c in columns])
    return Q.with_scenarios(accepted(spark, folder), found).select("request_id", *columns)


def airport_month_scorecard(spark, folder):
    return A.airport_month_scorecard(evidence(spark, folder))


# Models --------------------------------------------------------------------

def split_by_time(spark, folder):
    return M.split_by_time(history(spark, folder)).select(
        "carrier", "airport", "month", "arr_flights", "is_delay_heavy", "period_date", "split")


def encode_features(spark, folder):
    return M.encode_features(M.split_by_time(history(spark, folder)))


def balance_classes(spark, folder):
    split = M.split_by_time(history(spark, folder))
    return M.balance_classes(split.where(F.col("split") == "train"), "is_delay_heavy")


def split_stratified(spark, folder):
    return M.split_stratified(_departures(spark, folder), "delayed", 0.2, 42)


# Bumped whenever the feature encoding or fitting changes, so older models are not reused.
MODEL_FORMAT = "3"


def _save_model(spark, folder, name: str, source: str, model: PipelineModel, params: str = "") -> PipelineModel:
    """Save a fitted model with its encoders as the newest version and reload the saved copy."""
    return PipelineModel.load(P.publish(spark, name, _inputs(folder, source), lambda p: model.write().save(p),
                                        MODEL_FORMAT + params))


def _saved_model(spark, folder, name: str, source: str, params: str = "") -> PipelineModel | None:
    path = P.newest(spark, name, _inputs(folder, source), MODEL_FORMAT + params)
    return PipelineModel.load(path) if path else None


def train_monthly(spark, folder, balanced: bool = True) -> tuple[PipelineModel, DataFrame]:
    """Train on the pre-2025 rows, save with its encoders and reload the saved copy."""
    split = M.split_by_time(history(spark, folder))
    model = M.train_monthly_model(split.where(F.col("split") == "train"), balanced=balanced)
    return _save_model(spark, folder, "monthly_forest", "delay_causes", model, f"balanced={balanced}"), split


def fit_monthly_model(spark, folder, balanced: bool = True) -> PipelineModel:
    """The newest monthly model trained on this input; trained first if there is none."""
    return (_saved_model(spark, folder, "monthly_forest", "delay_causes", f"balanced={balanced}")
            or train_monthly(spark, folder, balanced)[0])


def _metrics(model, split, label, numeric):
    train_rows = split.where(F.col("split") == "train").count()
    test = split.where(F.col("split") == "test")
    # Held, so that the metrics' passes score each row once.
    scored = M.score_labelled(model, test, label, numeric).cache()
    metrics = M.evaluate(scored, label, "probability_1", "prediction", "rows")
    scored.unpersist()
    return metrics.select(F.lit(train_rows).cast("long").alias("train_rows"),
                          F.col("rows").alias("test_rows"), "accuracy", "roc_auc")


def train_monthly_model(spark, folder):
    model, split = train_monthly(spark, folder)
    return _metrics(model, split, "is_delay_heavy", M.MONTHLY_NUMERIC)


def _departure_split(spark, folder):
    return M.split_stratified(_departures(spark, folder), "delayed", 0.2, 42)


def train_departure_baseline(spark, folder):
    split = _departure_split(spark, folder)
    model = M.train_departure_baseline(split.where(F.col("split") == "train"))
    model = _save_model(spark, folder, "departure_baseline", "flights", model)
    return _metrics(model, split, "delayed", M.DEPARTURE_NUMERIC)


def train_forest(spark, folder) -> tuple[PipelineModel, DataFrame]:
    split = _departure_split(spark, folder)
    model = M.train_departure_forest(split.where(F.col("split") == "train"))
    return _save_model(spark, folder, "departure_forest", "flights", model), split


def train_departure_forest(spark, folder):
    model, split = train_forest(spark, folder)
    return _metrics(model, split, "delayed", M.DEPARTURE_NUMERIC)


def top_features(spark, folder):
    model = _saved_model(spark, folder, "departure_forest", "flights") or train_forest(spark, folder)[0]
    return M.top_features(spark, model, k=15)


def grouped_importances(spark, folder):
    return M.grouped_importances(spark, fit_monthly_model(spark, folder))


def predict_delay(spark, folder):
    known = A.known_scenarios(T.read_requests(spark, folder), evidence(spark, folder, layers=()))
    found = M.predict_delay(fit_monthly_model(spark, folder), C.estimate_arrivals(known))
    columns = ("arr_flights", "prediction", "delay_probability", "raw_label")
    return Q.with_scenarios(accepted(spark, folder), found.select("scenario", *columns)).select("request_id", *columns)


def analyze_scenarios(spark, folder):
    model = fit_monthly_model(spark, folder)
    return A.analyze_scenarios(T.read_requests(spark, folder), evidence(spark, folder, layers=()), model)


def assess_risk(spark, folder):
    """The flagship: every accepted, known request assessed with all layers."""
    model = fit_monthly_model(spark, folder)
    assessed = A.assess_risk(T.read_requests(spark, folder), evidence(spark, folder), model, latest_reports(spark, folder))
    return assessed.withColumn("contributions", S.contributions(F.col("layers"))).select(
        "request_id", "carrier", "airport", "month", "arr_flights",
        "prediction", "delay_probability", "context_grain", "reliability",
        F.col("flight.group_type").alias("flight_group"),
        F.col("wx.level").alias("weather_level"),
        F.col("blend.final_score").alias("final_score"),
        F.col("blend.final_label").alias("final_label"),
        F.col("blend.layers").alias("layers"),
        "contributions",
        S.flight_risk(F.col("flight"))["drivers"].alias("flight_drivers"),
        F.col("wx.drivers").alias("weather_drivers"),
        F.col("current_weather").dropFields("flight_category", "points").alias("current_weather"))


# Prediction log and dashboard ------------------------------------------------

def log_assessments(spark, folder, log_path):
    """Assess every accepted, known request and append those to the log at ``log_path`` that it does not have."""
    assessed = A.assess_risk(T.read_requests(spark, folder), evidence(spark, folder), fit_monthly_model(spark, folder))
    sinks.append_predictions(A.to_log_rows(assessed), log_path)


def recent_predictions(spark, folder):
    return L.recent_predictions(T.read_prediction_log(spark, folder), k=50)


def search_prediction_log(spark, folder):
    """The saved search: any airport, text 'a', the 30 days before 2025-04-01."""
    return L.search_predictions(T.read_prediction_log(spark, folder),
                                as_of="2025-04-01 00:00:00", airport=None, text="a",
                                window="30d")


def logged_airports(spark, folder):
    return L.logged_airports(T.read_prediction_log(spark, folder))


def compare_scenarios(spark, folder):
    return L.compare_scenarios(T.read_prediction_log(spark, folder))


def build_dashboard(spark, folder):
    snapshot = D.build_dashboard(history(spark, folder), T.read_prediction_log(spark, folder))
    path = P.publish(spark, "dashboard", _inputs(folder, "delay_causes", "prediction_log"),
                     lambda p: D.publish_dashboard(snapshot, p))
    return spark.read.schema(snapshot.schema).json(path)
