"""The prediction log: newest rows, search, distinct airports and score changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import round_half_even

SHOWN_COLUMNS = ("id", "record_id", "route", "carrier", "airport", "month", "prediction",
                 "prediction_label", "shown_score", "model_delay_probability",
                 "final_risk_score", "confidence", "created_at")
WINDOWS = {"24h": "24 hours", "7d": "7 days", "30d": "30 days"}


def with_display_columns(log: DataFrame) -> DataFrame:
    """Record id, route, shown score and model confidence of each log row.

    The shown score is the blended score when the row has one, else the
    model probability; confidence always reads the model probability.
    """
    p = F.col("delay_probability")
    return log.withColumns({
        "record_id": F.concat(F.lit("PRED-"), F.col("id").cast("string")),
        "route": F.concat_ws(" @ ", F.col("carrier"), F.col("airport")),
        "shown_score": F.coalesce(F.col("final_risk_score"), p),
        "model_delay_probability": p,
        "confidence": round_half_even(F.greatest(p, 1 - p) * 100, 0).cast("int"),
    })


def recent_predictions(log: DataFrame, k: int = 50) -> DataFrame:
    """The newest ``k`` log rows (created_at, then id, descending), numbered from 1."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    top = with_display_columns(log).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "id", "record_id", "route", "carrier", "airport", "month", "prediction",
                      "prediction_label", "shown_score", "model_delay_probability",
                      "final_risk_score", "confidence", "created_at")


def search_predictions(log: DataFrame, as_of, airport: str | None = None, text: str = "",
                       window: str = "all") -> DataFrame:
    """Filter the whole log by airport, free text and age at ``as_of``.

    No clock is read: age is measured from the explicit ``as_of``, UTC if text. A row
    with no time, or saved after ``as_of``, passes the age test.
    """
    df = with_display_columns(log)
    cond = F.lit(True)
    if airport is not None:
        cond = cond & (F.col("airport") == F.lit(airport))
    if text:
        needle = F.lit(text.lower())
        cond = cond & (F.lower("record_id").contains(needle) | F.lower("route").contains(needle)
                       | F.lower("carrier").contains(needle) | F.lower("airport").contains(needle))
    if window != "all":
        if window not in WINDOWS:
            raise ValueError(f"window must be one of {sorted(WINDOWS) + ['all']}")
        at = F.to_timestamp(F.lit(f"{as_of}Z")) if isinstance(as_of, str) else F.lit(as_of)
        since = at - F.expr(f"INTERVAL {WINDOWS[window]}")
        cond = cond & (F.col("created_at").isNull() | (F.col("created_at") >= since))
    return df.where(F.coalesce(cond, F.lit(False))).select(*SHOWN_COLUMNS)


def logged_airports(log: DataFrame) -> DataFrame:
    """Sorted distinct airports of the log, compared exactly as stored."""
    return log.select("airport").distinct().orderBy("airport")


def compare_scenarios(log: DataFrame, bucket: str = "hour") -> DataFrame:
    """Change of shown score since the previous assessment of the same scenario.

    A scenario is (carrier, airport, month); rows are ordered by created_at,
    then id. One popular scenario can hold a large share of the log, so the
    ordering is split by time ``bucket``: the previous row is found inside
    each (scenario, bucket) partition, and the first row of a bucket takes
    the last score of the scenario's preceding bucket, looked up in a small
    per-bucket table. No task ever holds a whole scenario.
    """
    scenario = ["carrier", "airport", "month"]
    df = (with_display_columns(log)
          .select("id", *scenario, "created_at", "shown_score")
          .withColumn("_bucket", F.date_trunc(bucket, "created_at")))
    order = [F.col("created_at").asc_nulls_first(), F.col("id").asc()]
    in_bucket = Window.partitionBy(*scenario, "_bucket").orderBy(*order)
    df = df.withColumns({"_prev": F.lag("shown_score").over(in_bucket),
                         "_pos": F.row_number().over(in_bucket)})
    last = (df.groupBy(*scenario, "_bucket")
            .agg(F.max_by("shown_score", F.struct("created_at", "id")).alias("_last")))
    across = Window.partitionBy(*scenario).orderBy(F.col("_bucket").asc_nulls_first())
    carry = last.withColumn("_carry", F.lag("_last").over(across)).drop("_last")
    joined = df.join(carry, on=[*scenario, "_bucket"], how="left")
    previous = F.when(F.col("_pos") == 1, F.col("_carry")).otherwise(F.col("_prev"))
    delta = (F.col("shown_score") - F.col("previous_score")) * 100
    return (joined.withColumn("previous_score", previous)
            .select("id", *scenario, "created_at", "shown_score", "previous_score",
                    delta.alias("delta_pp"),
                    F.when(delta >= 0, "increase").when(delta < 0, "decrease").alias("direction")))
