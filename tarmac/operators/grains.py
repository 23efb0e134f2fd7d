"""Grouping grains over carrier (C), airport (A) and month (M).

Multi-grain summaries are one ``groupingSets`` aggregation; the grain of each
output row is named from ``grouping()`` flags, so a real null key is never
confused with a rolled-up one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ("carrier", "airport", "month")
GRAIN_KEYS = {
    "CAM": ("carrier", "airport", "month"),
    "CA": ("carrier", "airport"),
    "AM": ("airport", "month"),
    "CM": ("carrier", "month"),
    "M": ("month",),
    "A": ("airport",),
    "C": ("carrier",),
    "overall": (),
}


def grouped_by_grains(df: DataFrame, grains, *aggs: Column) -> DataFrame:
    """Aggregate ``df`` at each named grain in one pass.

    Returns ``grain, carrier, airport, month`` plus the aggregates; key columns
    outside a row's grain are null.
    """
    sets = [[F.col(k) for k in GRAIN_KEYS[g]] for g in grains]
    flags = [F.grouping(k).alias(f"_g_{k}") for k in KEYS]
    out = df.groupingSets(sets, *KEYS).agg(*flags, *aggs)
    name = F.concat(*[F.when(F.col(f"_g_{k}") == 0, F.lit(k[0].upper())).otherwise(F.lit(""))
                      for k in KEYS])
    out = out.withColumn("grain", F.when(name == "", F.lit("overall")).otherwise(name))
    return out.select("grain", *KEYS, *[c for c in out.columns
                                        if c not in KEYS and c != "grain" and not c.startswith("_g_")])
