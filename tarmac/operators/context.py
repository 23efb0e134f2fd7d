"""History evidence for each scenario: context, baselines, volume and records.

``with_history`` finds all of it in one join; the other functions read what it found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import ELEVATED_RISK, HIGH_RISK, LOWER_RISK
from tarmac.functions import round_half_even
from tarmac.operators.grains import GRAIN_KEYS, KEYS
from tarmac.operators.lookup import look_up, narrowest

CONTEXT_ORDER = ("CAM", "CA", "AM", "CM", "M")
ARRIVAL_ORDER = ("CAM", "CA", "AM", "CM", "M", "overall")
CONTEXT_PAYLOAD = ("records", "arrivals", "delayed", "delay_rate", "minutes_per_delay",
                   "cancel_rate", "diversion_rate")


def with_history(scenarios: DataFrame, evidence: DataFrame) -> DataFrame:
    """Add ``history``: the history evidence of each scenario at every grain that has any."""
    return look_up(scenarios, evidence, tuple(GRAIN_KEYS), (*CONTEXT_PAYLOAD, "median_arrivals"), "history")


def unknown_codes() -> Column:
    """Error codes of a scenario whose carrier or airport never occurs in history."""
    return F.array_compact(F.array(F.when(F.col("history.C").isNull(), F.lit("unknown_carrier")),
                                   F.when(F.col("history.A").isNull(), F.lit("unknown_airport"))))


def history_context(scenarios: DataFrame, order=CONTEXT_ORDER) -> DataFrame:
    """Add the narrowest history profile that exists for each scenario.

    Falls back CAM, CA, AM, CM, M however few records the group has, and
    takes the profile whole. Adds ``context_grain`` and the profile columns
    (null with no match).
    """
    found = narrowest(F.col("history"), {g: g for g in order}, "context_grain", CONTEXT_PAYLOAD)
    return scenarios.withColumn("_context", found).select(
        *scenarios.columns, "_context.context_grain", *[F.col(f"_context.{c}").alias(c) for c in CONTEXT_PAYLOAD])


def history_baselines(context: DataFrame) -> DataFrame:
    """Exact, month, airport and carrier baselines next to the context rate."""
    rate_vs_month = round_half_even(F.col("delay_rate") - F.col("history.M.delay_rate"), 4)
    return context.select(
        *context.columns,
        F.coalesce(F.col("history.CAM.records"), F.lit(0)).cast("long").alias("exact_records"),
        *[F.col(f"history.{g}.delay_rate").alias(f"{name}_delay_rate")
          for g, name in (("CAM", "exact"), ("M", "month"), ("A", "airport"), ("C", "carrier"))],
        rate_vs_month.alias("rate_vs_month"))


def estimate_arrivals(scenarios: DataFrame, order=ARRIVAL_ORDER) -> DataFrame:
    """Monthly arrivals for each scenario: supplied, else a history median.

    A supplied non-zero ``arr_flights`` wins ('supplied'); otherwise the
    median of the first grain with a row (CAM, CA, AM, CM, M, overall),
    rounded half to even and at least 1; with no row at all, 1 ('default').
    """
    median = narrowest(F.col("history"), {g: g for g in order}, "source_grain", ("median_arrivals",))
    supplied = F.coalesce(F.col("arr_flights") != 0, F.lit(False))
    found = scenarios.withColumn("_median", median)
    value = (F.when(supplied, F.col("arr_flights").cast("long"))
             .otherwise(F.coalesce(F.greatest(F.lit(1), F.rint("_median.median_arrivals").cast("long")), F.lit(1))))
    source = F.when(supplied, "supplied").otherwise(F.coalesce("_median.source_grain", F.lit("default")))
    return found.select(*[c for c in scenarios.columns if c != "arr_flights"], value.cast("long").alias("arr_flights"),
                        source.alias("source_grain"))


def grade_reliability(context: DataFrame) -> DataFrame:
    """Strong, Moderate, Limited or no match, from records and arrivals."""
    records, arrivals = F.col("records"), F.col("arrivals")
    grade = (F.when(F.col("context_grain").isNull(), "No historical match")
             .when((records >= 3) & (arrivals >= 500), "Strong")
             .when((records >= 2) | (arrivals >= 200), "Moderate")
             .otherwise("Limited"))
    return context.withColumn("reliability", grade)


def risk_label(probability, rate):
    """Three-level label from a model probability and a 4 dp delay rate."""
    return (F.when((probability >= 0.65) | (rate >= 0.25), F.lit(HIGH_RISK))
            .when((probability >= 0.40) | (rate >= 0.20), F.lit(ELEVATED_RISK))
            .otherwise(F.lit(LOWER_RISK)))


def history_risk_label(context: DataFrame, probability: str = "p") -> DataFrame:
    """Label each scenario from ``probability`` and its context delay rate."""
    return context.withColumn("label", risk_label(F.col(probability), F.col("delay_rate")))


def newest_records(history: DataFrame, k: int = 8) -> DataFrame:
    """The newest ``k`` history rows of every group, as ``records``, at each grain that a context can have.

    Each task keeps its own ``k`` newest rows of a group before the shuffle, so
    a month-level group never lands whole on one task.
    """
    grains = F.array(*[F.struct(F.lit(g).alias("grain"), *[
        (F.col(k) if k in GRAIN_KEYS[g] else F.lit(None).cast(history.schema[k].dataType)).alias(f"_{k}") for k in KEYS])
        for g in CONTEXT_ORDER])
    row = F.struct("year", "month", "carrier", "carrier_name", "airport", "airport_name",
                   F.rint("arr_flights").cast("long").alias("arrivals"),
                   F.rint("arr_del15").cast("long").alias("delayed_arrivals"),
                   round_half_even("delay_rate", 4).alias("delay_rate"))
    keys = ("grain", *[f"_{k}" for k in KEYS])
    newest = Window.partitionBy(*keys).orderBy(
        F.desc("row.year"), F.desc("row.month"), "row.carrier", "row.airport")
    ranked = (history.select(row.alias("row"), F.inline(grains))
              .withColumn("rank", F.row_number().over(newest)).where(F.col("rank") <= k))
    return ranked.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("rank", "row.*"))).alias("records")).select(
        "grain", *[F.col(f"_{k}").alias(k) for k in KEYS], "records")


def matched_records(scenarios: DataFrame, newest: DataFrame) -> DataFrame:
    """Add ``records``: the newest history rows of the narrowest grain that has any, null if none has."""
    found = look_up(scenarios, newest, CONTEXT_ORDER, ("records",), "_newest")
    return found.select(*scenarios.columns, F.coalesce(*[F.col(f"_newest.{g}.records") for g in CONTEXT_ORDER]).alias("records"))
