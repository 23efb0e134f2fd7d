"""Flight records: per-flight measures, additive totals and published evidence.

Flights are the large fact table. Every summary first aggregates to the
carrier-airport-month grain with partial (map-side) aggregation, so the
shuffle carries one row per key per task however skewed the airports are;
the coarser grains are then rolled up from those CAM totals, which are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import CAUSE_KEYS
from tarmac.functions import normalize_code, ratio, round_half_even, strip_ws, zero_fill
from tarmac.operators.grains import grouped_by_grains
from tarmac.sources.tables import DEPARTURE_COLUMNS, FLIGHT_EVIDENCE_COLUMNS, select_named

EVIDENCE_GRAINS = ("CAM", "AM", "CM", "M")
COUNT_MEASURES = ("completed", "delayed", "cancelled_flag", "diverted_flag")
MINUTE_MEASURES = ("arrival_minutes", "delayed_minutes", "distance_total",
                   *[f"{c}_minutes" for c in CAUSE_KEYS])
TOTAL_COLUMNS = ("grain", "carrier", "airport", "month", "flights", "completed", "delayed",
                 "cancelled", "diverted", *MINUTE_MEASURES)
EVIDENCE_COLUMNS = ("grain", "carrier", "airport", "month", "flights", "completed", "delayed",
                    "cancelled", "diverted", "delay_rate", "cancellation_rate", "diversion_rate",
                    "mean_arrival_delay", "mean_delay_when_late", "mean_distance", "top_cause",
                    "top_cause_minutes")


def flight_measures(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """Per-flight additive measures keyed by carrier, arrival airport and month.

    Reads only the evidence columns. Flights lacking month, carrier or
    destination are dropped; numerics are zero-filled (NaN too). A diverted
    flight that arrived late counts as delayed without being completed.
    """
    df = select_named(flights, FLIGHT_EVIDENCE_COLUMNS, "flights").where(
        F.col("month").isNotNull() & F.col("op_unique_carrier").isNotNull()
        & F.col("dest").isNotNull())
    arr_delay = zero_fill("arr_delay")
    cancelled = zero_fill(F.col("cancelled").cast("double"))
    diverted = zero_fill(F.col("diverted").cast("double"))
    completed = (cancelled == 0) & (diverted == 0)
    delayed = arr_delay >= late_minutes
    return df.select(
        normalize_code("op_unique_carrier").alias("carrier"),
        normalize_code("dest").alias("airport"),
        normalize_code("origin").alias("origin"),
        F.col("month").cast("int").alias("month"),
        completed.cast("int").alias("completed"),
        delayed.cast("int").alias("delayed"),
        (cancelled == 1).cast("int").alias("cancelled_flag"),
        (diverted == 1).cast("int").alias("diverted_flag"),
        F.when(completed, arr_delay).otherwise(0.0).alias("arrival_minutes"),
        F.when(delayed, arr_delay).otherwise(0.0).alias("delayed_minutes"),
        F.when(completed, zero_fill("distance")).otherwise(0.0).alias("distance_total"),
        *[zero_fill(f"{c}_delay").alias(f"{c}_minutes") for c in CAUSE_KEYS],
    )


def _cam_totals(measures: DataFrame) -> DataFrame:
    return measures.groupBy("carrier", "airport", "month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("completed").alias("completed"),
        F.sum("delayed").alias("delayed"),
        F.sum("cancelled_flag").alias("cancelled"),
        F.sum("diverted_flag").alias("diverted"),
        *[F.sum(m).alias(m) for m in MINUTE_MEASURES],
    )


def roll_up_totals(cam: DataFrame, grains=EVIDENCE_GRAINS) -> DataFrame:
    """Roll carrier-airport-month totals up to the requested grains."""
    return grouped_by_grains(
        cam, grains,
        *[F.sum(c).cast("long").alias(c) for c in ("flights", "completed", "delayed",
                                                     "cancelled", "diverted")],
        *[F.sum(m).alias(m) for m in MINUTE_MEASURES],
    ).select(*TOTAL_COLUMNS)


def flight_totals(measures: DataFrame, grains=EVIDENCE_GRAINS) -> DataFrame:
    """Additive totals at CAM, AM, CM and M; any split of the input sums to these."""
    return roll_up_totals(_cam_totals(measures), grains)


def merge_flight_totals(*totals: DataFrame) -> DataFrame:
    """Fold several sets of stored totals into one, summing by grain and key.

    The totals are additive, so merging stored totals with a new load's
    totals equals the totals of all the input together.
    """
    union = totals[0]
    for t in totals[1:]:
        union = union.unionByName(t.select(*TOTAL_COLUMNS))
    keys = ("grain", "carrier", "airport", "month")
    return union.groupBy(*keys).agg(
        *[F.sum(c).cast("long").alias(c) for c in ("flights", "completed", "delayed",
                                                     "cancelled", "diverted")],
        *[F.sum(m).alias(m) for m in MINUTE_MEASURES],
    ).select(*TOTAL_COLUMNS)


def flight_evidence(totals: DataFrame) -> DataFrame:
    """Rates, means and the top delay cause from additive totals.

    Rates are over completed flights (delay) or all flights (cancellation,
    diversion); a denominator of zero gives null. The top cause is the one
    with most minutes, the earlier cause winning a tie, null when none.
    """
    completed, flights, delayed = F.col("completed"), F.col("flights"), F.col("delayed")
    causes = F.array(*[F.struct(F.col(f"{c}_minutes").alias("minutes"), F.lit(-i).alias("neg_pos"),
                                F.lit(c).alias("cause"))
                       for i, c in enumerate(CAUSE_KEYS)])
    top = F.array_max(causes)
    has_top = top["minutes"] > 0
    return totals.select(
        "grain", "carrier", "airport", "month", "flights", "completed", "delayed", "cancelled",
        "diverted",
        round_half_even(ratio(delayed.cast("double"), completed), 4).alias("delay_rate"),
        round_half_even(ratio(F.col("cancelled").cast("double"), flights), 4).alias("cancellation_rate"),
        round_half_even(ratio(F.col("diverted").cast("double"), flights), 4).alias("diversion_rate"),
        round_half_even(ratio(F.col("arrival_minutes"), completed), 1).alias("mean_arrival_delay"),
        round_half_even(ratio(F.col("delayed_minutes"), delayed), 1).alias("mean_delay_when_late"),
        round_half_even(ratio(F.col("distance_total"), completed), 0).alias("mean_distance"),
        F.when(has_top, top["cause"]).alias("top_cause"),
        F.when(has_top, round_half_even(top["minutes"], 1)).alias("top_cause_minutes"),
    )


def build_flight_evidence(flights: DataFrame) -> DataFrame:
    """Flight evidence at CAM, AM, CM and M straight from flight records."""
    return flight_evidence(flight_totals(flight_measures(flights)))


def departure_features(flights: DataFrame, late_minutes: float = 15) -> DataFrame:
    """The labelled departure table: non-cancelled flights with a departure delay.

    ``delayed`` is 1 when the departure was ``late_minutes`` or more late;
    ``dep_hour`` is the scheduled hour (2400 drops out); codes are trimmed but
    keep their case; distance is truncated to whole miles.
    """
    df = select_named(flights, DEPARTURE_COLUMNS, "flights")
    dep_hour = F.floor(F.col("crs_dep_time") / 100).cast("int")
    kept = df.where((F.col("cancelled") == 0) & F.col("dep_delay").isNotNull()
                    & ~F.isnan("dep_delay") & F.col("crs_dep_time").isNotNull()
                    & dep_hour.between(0, 23)
                    & F.col("op_unique_carrier").isNotNull() & F.col("origin").isNotNull()
                    & F.col("dest").isNotNull() & F.col("distance").isNotNull()
                    & ~F.isnan("distance")
                    & F.col("day_of_week").isNotNull() & F.col("month").isNotNull())
    return kept.select(
        strip_ws("op_unique_carrier").alias("airline"),
        strip_ws("origin").alias("origin"),
        strip_ws("dest").alias("destination"),
        F.col("day_of_week").cast("int").alias("day_of_week"),
        F.col("month").cast("int").alias("month"),
        F.col("distance").cast("int").alias("distance"),
        dep_hour.alias("dep_hour"),
        (F.col("dep_delay") >= late_minutes).cast("int").alias("delayed"),
    )
