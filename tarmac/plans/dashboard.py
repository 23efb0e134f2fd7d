"""The dashboard snapshot: seven small sections built from history and the log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.operators import history as H
from tarmac.operators import logs as L


def dashboard_sections(history: DataFrame, log: DataFrame, min_flights: float = 50000,
                       carriers_shown: int = 7, recent: int = 50) -> dict[str, DataFrame]:
    """The seven sections, each a small DataFrame bounded by its ranking size."""
    monthly = H.monthly_delay_rate(history)
    carriers = H.top_carriers(history, carriers_shown).withColumn(
        "display_name", F.when(F.coalesce(F.col("carrier_name"), F.lit("")) == "", F.col("carrier"))
        .otherwise(F.col("carrier_name")))
    return {
        "summary": H.history_summary(history),
        "monthly": monthly,
        "top_airports": H.top_airports(history, min_flights),
        "cause_totals": H.cause_totals(history),
        "top_carriers": carriers,
        "recent_predictions": L.recent_predictions(log, recent),
        "suggestions": H.suggest_scenarios(history),
    }


def build_dashboard(history: DataFrame, log: DataFrame, **kwargs) -> DataFrame:
    """One nested row holding every section.

    Each section is folded to a single row (lists of at most ``k`` entries),
    so the final one-row joins combine bounded values only.
    """
    sections = dashboard_sections(history, log, **kwargs)
    row = None
    for name, df in sections.items():
        if name == "summary":
            folded = df.select(F.struct(*df.columns).alias(name))
        else:
            order = df.columns[0]
            folded = df.agg(F.sort_array(F.collect_list(F.struct(order, *[c for c in df.columns
                                                                          if c != order])))
                            .alias(name))
        row = folded if row is None else row.crossJoin(folded)
    return row


def publish_dashboard(snapshot: DataFrame, path: str) -> None:
    """Write the snapshot as one JSON document, replacing the previous one."""
    snapshot.coalesce(1).write.mode("overwrite").json(path)
