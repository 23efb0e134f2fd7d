"""One join that finds every evidence row of a scenario, from the narrowest grain to the widest.

A scenario's keys at each grain (carrier-airport-month, carrier-airport, and so on)
become rows of their own. These meet the evidence in a single equi-join and are put
together again, so the evidence is read once however many grains there are. The
evidence is bounded by the code domain (carriers x airports x 12 months), which lets
adaptive execution broadcast it once it has measured it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.grains import GRAIN_KEYS, KEYS


def _grain_key(grain: Column, present) -> list[Column]:
    """The key columns of a grain; those outside it are blank, so that equality can compare them."""
    blank = {"carrier": F.lit(""), "airport": F.lit(""), "month": F.lit(0)}
    return [grain.alias("_grain"), *[F.coalesce(present(k), blank[k]).alias(f"_{k}") for k in KEYS]]


def look_up(scenarios: DataFrame, evidence: DataFrame, grains, payload, out: str) -> DataFrame:
    """Add the struct ``out`` with one field per grain: the evidence row's ``payload`` columns, null where there is none.

    ``scenarios`` has distinct rows. All of a row's columns are grouping keys, so
    give it few: distinct scenarios rather than requests.
    """
    asked = scenarios.withColumn("_asked", F.explode(F.array(*[
        F.struct(*_grain_key(F.lit(g), lambda k, g=g: F.col(k) if k in GRAIN_KEYS[g] else F.lit(None))) for g in grains])))
    side = evidence.where(F.col("grain").isin(*grains)).select(
        F.struct(*_grain_key(F.col("grain"), F.col)).alias("_key"), F.struct(*payload).alias("_found"))
    keys = ("_grain", *[f"_{k}" for k in KEYS])
    joined = asked.join(side, [F.col(f"_asked.{k}") == F.col(f"_key.{k}") for k in keys], "left")
    found = joined.groupBy(*scenarios.columns).agg(*[
        F.any_value(F.when(F.col("_asked._grain") == g, F.col("_found")), F.lit(True)).alias(f"_{g}") for g in grains])
    return found.select(*scenarios.columns, F.struct(*[F.col(f"_{g}").alias(g) for g in grains]).alias(out))


def narrowest(found: Column, steps: dict[str, str], step_name: str, payload) -> Column:
    """The first grain with a row, taken whole, with its name as ``step_name``.

    ``steps`` maps grains, narrowest first, to the names they go by. A field that is
    null in that row is never borrowed from a wider grain.
    """
    return F.coalesce(*[F.when(found[g].isNotNull(), F.struct(F.lit(name).alias(step_name), *[found[g][c].alias(c) for c in payload]))
                        for g, name in steps.items()])
