"""Stream runs over the landed tables: process every file there is, then read the result."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tarmac.plans import jobs as J
from tarmac.session import run_folder
from tarmac.sources import tables as T
from tarmac.streaming import jobs as S


def _stream(spark: SparkSession, folder: str, name: str):
    path = T.table_path(folder, name)
    return S.file_stream(spark, path, spark.read.parquet(path).schema)


def latest_station_reports(spark: SparkSession, folder: str):
    root = run_folder(spark, "latest_reports")
    S.run_to_end(S.latest_reports_stream(
        _stream(spark, folder, "metar_payloads"),
        f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def report_risk_stream(spark: SparkSession, folder: str):
    root = run_folder(spark, "report_risk")
    S.run_to_end(S.report_risk_stream(
        _stream(spark, folder, "metar_payloads"),
        f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table").drop("batch_id")


def flight_evidence_stream(spark: SparkSession, folder: str):
    root = run_folder(spark, "flight_evidence_stream")
    S.run_to_end(S.flight_evidence_stream(
        _stream(spark, folder, "flights"),
        f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def assess_request_stream(spark: SparkSession, folder: str):
    model = J.fit_monthly_model(spark, folder)
    evidence = J.evidence(spark, folder)
    root = run_folder(spark, "assess_stream")
    S.run_to_end(S.assess_stream(
        _stream(spark, folder, "scenario_requests"),
        evidence, model, f"{root}/log", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/log").drop("batch_id").select(
        "id", "carrier", "airport", "month", "arr_flights", "prediction", "prediction_label",
        "delay_probability", "final_risk_score", F.col("created_at"))
