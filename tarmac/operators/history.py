"""Monthly delay history: cleaning, dashboard aggregates and profiles.

History is one row per year, month, carrier and arrival airport, so it stays
small next to the flight records; its aggregations shuffle only partial
aggregates, and rankings use ``TakeOrderedAndProject`` or grouped minima
instead of global sorts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.config import CAUSES, MONTH_NAMES
from tarmac.functions import nan_to_null, normalize_code, ratio, round_half_even
from tarmac.operators.grains import grouped_by_grains
from tarmac.sources.tables import DELAY_CAUSE_COLUMNS, DELAY_MEASURES, select_named

HISTORY_COLUMNS = DELAY_CAUSE_COLUMNS + ("delay_rate", "is_delay_heavy", "period_date")
HISTORY_SCHEMA = ("month int, carrier string, carrier_name string, airport string, airport_name string, "
                  + "".join(f"{c} double, " for c in DELAY_MEASURES)
                  + "delay_rate double, is_delay_heavy int, period_date date, year int")
PROFILE_GRAINS = ("CAM", "CA", "AM", "CM", "M", "A", "C")
MEDIAN_GRAINS = ("CAM", "CA", "AM", "CM", "M", "overall")
EVIDENCE_GRAINS = (*PROFILE_GRAINS, "overall")


def _whole_number(col: str):
    # Text or double input: go through double so '7.0' still reads as 7.
    return F.col(col).try_cast("double").try_cast("int")


def clean_delay_history(raw: DataFrame, heavy_threshold: float = 0.20) -> DataFrame:
    """Clean raw monthly delay-cause rows into the history table.

    Codes are trimmed and upper-cased, NaN measures become null, and rows
    lacking a key, arrivals or delayed arrivals, with no arrivals, or with no
    valid calendar month are dropped. Adds the unrounded ``delay_rate``, the
    0/1 ``is_delay_heavy`` label and the month's first day.
    """
    df = select_named(raw, DELAY_CAUSE_COLUMNS, "delay_causes")
    year, month = _whole_number("year"), _whole_number("month")
    df = df.select(
        year.alias("year"), month.alias("month"),
        normalize_code("carrier").alias("carrier"), F.col("carrier_name").cast("string"),
        normalize_code("airport").alias("airport"), F.col("airport_name").cast("string"),
        *[nan_to_null(F.col(c).try_cast("double")).alias(c) for c in DELAY_MEASURES],
    )
    valid_month = F.col("month").between(1, 12) & F.col("year").between(1, 9999)
    df = (df.where(F.col("year").isNotNull() & F.col("month").isNotNull()
                   & F.col("carrier").isNotNull() & F.col("airport").isNotNull()
                   & F.col("arr_del15").isNotNull() & (F.col("arr_flights") > 0)
                   & valid_month))
    rate = F.col("arr_del15") / F.col("arr_flights")
    return df.select(
        *DELAY_CAUSE_COLUMNS,
        rate.alias("delay_rate"),
        (rate >= heavy_threshold).cast("int").alias("is_delay_heavy"),
        F.make_date("year", "month", F.lit(1)).alias("period_date"),
    )


def history_summary(history: DataFrame) -> DataFrame:
    """One row: size, unweighted mean rate, years covered, distinct codes."""
    return history.agg(
        F.count(F.lit(1)).alias("records"),
        round_half_even(F.avg("delay_rate"), 4).alias("mean_delay_rate"),
        F.sort_array(F.collect_set("year")).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("airport").alias("airports"),
        F.count_distinct("carrier").alias("carriers"),
    )


def month_name(col) -> F.Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.get(names, col - 1)


def monthly_delay_rate(history: DataFrame) -> DataFrame:
    """Unweighted mean delay rate per calendar month, years pooled."""
    rate = round_half_even(F.avg("delay_rate"), 4)
    out = history.groupBy("month").agg(rate.alias("mean_delay_rate"))
    return out.select(
        "month", month_name(F.col("month")).alias("month_name"), "mean_delay_rate",
        round_half_even(F.col("mean_delay_rate") * 100, 1).alias("delay_rate_pct"),
    )


def cause_totals(history: DataFrame) -> DataFrame:
    """Total minutes per cause, percent shares and the leading cause.

    One global partial aggregation; the five rows are unpacked from the single
    result row, so no sort or window is needed.
    """
    sums = history.agg(*[
        round_half_even(F.coalesce(F.sum(f"{key}_delay"), F.lit(0.0)), 2).alias(key)
        for _, key, _ in CAUSES
    ])
    total = sum((F.col(key) for _, key, _ in CAUSES), F.lit(0.0))
    share = {key: F.when(total != 0, round_half_even(F.col(key) / total * 100, 1))
             for _, key, _ in CAUSES}
    rows = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(key).alias("cause"),
                 F.lit(name).alias("display_name"), F.col(key).alias("minutes"),
                 share[key].alias("share_pct"))
        for pos, key, name in CAUSES
    ])
    lead = F.array_max(F.transform(rows, lambda r: F.struct(r["share_pct"], -r["position"])))
    out = sums.select(F.inline(rows), F.when(total != 0, -lead.getField("col2")).alias("_lead"))
    return out.select("position", "cause", "display_name", "minutes", "share_pct",
                      F.coalesce(F.col("position") == F.col("_lead"), F.lit(False))
                      .alias("is_leading"))


def _ranked(df: DataFrame, order, k: int) -> DataFrame:
    """Keep the first ``k`` rows in ``order`` and number them from 1.

    The limit runs as a per-partition top-k merged on one task
    (``TakeOrderedAndProject``); only the k survivors are numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_airports(history: DataFrame, min_flights: float = 50000, k: int = 10) -> DataFrame:
    """Airports (code and name) whose total arrivals reach ``min_flights``,
    ranked by unweighted mean delay rate, worst first."""
    grouped = (history.where(F.col("airport_name").isNotNull())
               .groupBy("airport", "airport_name")
               .agg(F.avg("delay_rate").alias("_rate"),
                    F.sum("arr_flights").alias("total_flights"))
               .where(F.col("total_flights") >= min_flights))
    order = [F.col("_rate").desc(), F.col("total_flights").desc(),
             F.col("airport").asc(), F.col("airport_name").asc()]
    ranked = _ranked(grouped, order, k)
    rate = round_half_even(F.col("_rate"), 4)
    return ranked.select("rank", "airport", "airport_name", rate.alias("delay_rate"),
                         round_half_even(rate * 100, 1).alias("delay_rate_pct"),
                         "total_flights")


def top_carriers(history: DataFrame, k: int = 10) -> DataFrame:
    """Carriers (code and name) ranked by unweighted mean delay rate, worst first."""
    grouped = (history.where(F.col("carrier_name").isNotNull())
               .groupBy("carrier", "carrier_name")
               .agg(F.avg("delay_rate").alias("_rate"),
                    F.sum("arr_flights").alias("total_flights")))
    order = [F.col("_rate").desc(), F.col("carrier").asc(), F.col("carrier_name").asc()]
    ranked = _ranked(grouped, order, k)
    rate = round_half_even(F.col("_rate"), 4)
    return ranked.select("rank", "carrier", "carrier_name", rate.alias("delay_rate"),
                         round_half_even(rate * 100, 1).alias("delay_rate_pct"),
                         "total_flights")


def peak_months(monthly: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` months with the highest 1 dp percent; the earlier month wins a tie."""
    ranked = _ranked(monthly, [F.col("delay_rate_pct").desc(), F.col("month").asc()], k)
    return ranked.select("rank", "month", "month_name", "delay_rate_pct")


def suggest_scenarios(history: DataFrame, min_arrivals: float = 1000,
                      min_records: int = 2) -> DataFrame:
    """One representative carrier-airport-month group per delay band.

    Each band's winner is a grouped minimum over a struct of sort keys, which
    aggregates partially before the shuffle, so a crowded band never lands
    whole on one task.
    """
    groups = (history.groupBy("carrier", "airport", "month")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.sum("arr_flights").alias("arrivals"),
                   F.sum("arr_del15").alias("_delayed"))
              .where((F.col("arrivals") >= min_arrivals) & (F.col("records") >= min_records))
              .withColumn("rate", F.col("_delayed") / F.col("arrivals")))
    rate, arrivals = F.col("rate"), F.col("arrivals")
    band = (F.when(rate < 0.16, "Low")
            .when((rate >= 0.20) & (rate < 0.25), "Medium")
            .when(rate >= 0.28, "High"))
    first_key = (F.when(band == "Low", -arrivals)
                 .when(band == "Medium", F.abs(rate - 0.225))
                 .otherwise(-rate))
    second_key = F.when(band == "Low", F.lit(0.0)).otherwise(-arrivals)
    pick = F.min(F.struct(first_key.alias("k1"), second_key.alias("k2"), "carrier", "airport",
                          "month", "records", "arrivals", "rate")).alias("best")
    chosen = groups.withColumn("band", band).where(F.col("band").isNotNull()) \
        .groupBy("band").agg(pick)
    return chosen.select(
        "band", "best.carrier", "best.airport", "best.month", "best.records", "best.arrivals",
        round_half_even(F.col("best.rate") * 100, 1).alias("delay_rate_pct"))


def profile_sums(history: DataFrame, grains=PROFILE_GRAINS) -> DataFrame:
    """Additive sums and the exact median of monthly arrivals, at each grain, years pooled.

    Rows are first added up per carrier, airport, month and arrival count. A median
    needs only how often each count occurs, so all grains roll up from these rows in
    one pass over history.
    """
    zero = F.lit(0.0)
    measures = {"delayed": "arr_del15", "_cancelled": "arr_cancelled", "_diverted": "arr_diverted", "_delay_minutes": "arr_delay",
                **{f"_{key}_minutes": f"{key}_delay" for _, key, _ in CAUSES}}
    counts = history.groupBy("carrier", "airport", "month", "arr_flights").agg(
        F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_set("year")).alias("years"),
        *[F.coalesce(F.sum(source), zero).alias(name) for name, source in measures.items()])
    return grouped_by_grains(
        counts, grains,
        F.sum("n").alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("years")))).alias("years"),
        F.sum(F.col("arr_flights") * F.col("n")).alias("arrivals"),
        *[F.sum(name).alias(name) for name in measures],
        F.expr("percentile(arr_flights, 0.5, n)").alias("median_arrivals"),
    )


PROFILE_COLUMNS = ("grain", "carrier", "airport", "month", "records", "years", "arrivals",
                   "delayed", "delay_rate", "minutes_per_delay", "cancel_rate",
                   "diversion_rate")


def history_evidence(history: DataFrame, grains=EVIDENCE_GRAINS) -> DataFrame:
    """Arrival-weighted delay profile and median arrivals of every group, at each grain and overall."""
    arrivals, delayed = F.col("arrivals"), F.col("delayed")
    return profile_sums(history, grains).select(
        "grain", "carrier", "airport", "month", "records", "years", "arrivals", "delayed",
        round_half_even(ratio(delayed, arrivals), 4).alias("delay_rate"),
        round_half_even(ratio(F.col("_delay_minutes"), delayed), 1).alias("minutes_per_delay"),
        round_half_even(ratio(F.col("_cancelled"), arrivals), 4).alias("cancel_rate"),
        round_half_even(ratio(F.col("_diverted"), arrivals), 4).alias("diversion_rate"), "median_arrivals",
    )


def history_profiles(history: DataFrame, grains=PROFILE_GRAINS) -> DataFrame:
    """Arrival-weighted delay profiles at the seven grains of C, A and M."""
    return history_evidence(history, grains).select(*PROFILE_COLUMNS)


def cause_breakdown_from_sums(sums: DataFrame) -> DataFrame:
    total = sum((F.col(f"_{key}_minutes") for _, key, _ in CAUSES), F.lit(0.0))
    rows = F.array(*[
        F.struct(F.lit(pos).alias("position"), F.lit(key).alias("cause"),
                 round_half_even(F.col(f"_{key}_minutes"), 1).alias("minutes"),
                 round_half_even(round_half_even(F.col(f"_{key}_minutes"), 1) / total * 100, 1)
                 .alias("share_pct"))
        for pos, key, _ in CAUSES
    ])
    return (sums.where(total > 0)
            .select("grain", "carrier", "airport", "month", F.inline(rows)))


def history_cause_breakdown(history: DataFrame, grains=PROFILE_GRAINS) -> DataFrame:
    """Minutes and percent share of the five causes for every history profile."""
    return cause_breakdown_from_sums(profile_sums(history, grains))


def rank_causes(breakdown: DataFrame, k: int = 4) -> DataFrame:
    """Rank each profile's causes with a positive share; name primary and secondary.

    A profile has at most five cause rows, so the window partitions are tiny
    and ``row_number() <= k`` runs as a grouped limit.
    """
    keys = ["grain", "carrier", "airport", "month"]
    w = Window.partitionBy(*keys).orderBy(F.col("share_pct").desc(), F.col("position").asc())
    ranked = (breakdown.where(F.col("share_pct") > 0)
              .withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))
    role = F.when(F.col("rank") == 1, "primary").when(F.col("rank") == 2, "secondary")
    return ranked.select(*keys, "rank", "cause", "share_pct", role.alias("role"))


def arrival_medians(history: DataFrame, grains=MEDIAN_GRAINS) -> DataFrame:
    """Exact interpolated median of monthly arrivals per grain and overall."""
    return profile_sums(history, grains).select("grain", "carrier", "airport", "month", "records", "median_arrivals")


def training_profile(df: DataFrame, label: str, key_columns) -> DataFrame:
    """Rows, class counts, positive rate and exact distinct values per key column.

    One global aggregation; each output row repeats the totals.
    """
    agg = df.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
        *[F.count_distinct(c).alias(f"_d_{c}") for c in key_columns],
    )
    rows = F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(f"_d_{c}").alias("distinct_values"))
                     for c in key_columns])
    out = agg.select("records", "positives", "negatives", F.inline(rows))
    return out.select("key_column", "records", "positives", "negatives",
                      ratio(F.col("positives").cast("double"), F.col("records")).alias("positive_rate"),
                      "distinct_values")
