"""Scenario requests: validation, de-duplication and known-code checks.

A request asks to rate one (carrier, arrival airport, month). Rejected
requests are returned with an error code, never raised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import ascii_digits, normalize_code, strip_ws

# An optional sign followed by decimal digits of any script.
_INTEGER_TEXT = r"^[+-]?\p{Nd}+$"


def earliest_per_request(raw: DataFrame) -> DataFrame:
    """One row per ``request_id``: the earliest received copy.

    Retries repeat a request's content, so the earliest row stands for it. A
    grouped ``min_by`` aggregates partially on each task, so a request retried
    millions of times still shuffles one row per task.
    """
    cols = [c for c in raw.columns if c not in ("request_id",)]
    # In a struct, a null time orders first instead of leaving its row out.
    first = F.min_by(F.struct(*cols), F.struct("received_at")).alias("_first")
    return raw.groupBy("request_id").agg(first).select("request_id", "_first.*")


def validate_scenarios(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Validate raw requests; ``error`` names the first failed check or is null.

    Checks, in order: missing fields, non-integer month, month outside 1..12,
    carrier length not 2 or 3, airport length not 3. ``strict`` adds the
    entry form's rules: alphanumeric carrier and alphabetic airport.
    """
    return _checked(earliest_per_request(raw), strict)


def _checked(df: DataFrame, strict: bool = False) -> DataFrame:
    """Normalised codes, integer month and first ``error`` of each row."""
    carrier, airport = normalize_code("carrier"), normalize_code("airport")
    month_text = strip_ws(F.col("month").cast("string"))
    is_integer = month_text.rlike(_INTEGER_TEXT)
    month_value = F.when(is_integer, ascii_digits(month_text).try_cast("int"))
    raw_missing = (F.col("carrier").isNull() | F.col("airport").isNull() | F.col("month").isNull()
                   | (F.col("carrier") == "") | (F.col("airport") == "")
                   | (F.col("month").cast("string") == ""))
    error = (F.when(raw_missing, "missing_fields")
             .when(~is_integer, "invalid_month")
             .when(month_value.isNull() | ~month_value.between(1, 12), "month_out_of_range")
             .when(~F.length(carrier).isin(2, 3), "invalid_carrier")
             .when(F.length(airport) != 3, "invalid_airport"))
    if strict:
        error = (error.when(~carrier.rlike(r"^[A-Z0-9]+$"), "invalid_carrier")
                 .when(~airport.rlike(r"^[A-Z]+$"), "invalid_airport"))
    changed = {"carrier": carrier, "airport": airport, "month": month_value}
    return df.select(*[changed.get(c, F.col(c)).alias(c) for c in df.columns], error.alias("error"))


def accepted_requests(raw: DataFrame) -> DataFrame:
    """Requests that pass validation, with normalised codes and integer month."""
    return validate_scenarios(raw).where(F.col("error").isNull()).drop("error")


def known_codes(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct carriers and distinct airports of history."""
    carriers = history.select(F.col("carrier").alias("_known_carrier")).distinct()
    airports = history.select(F.col("airport").alias("_known_airport")).distinct()
    return carriers, airports


def check_known_codes(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Whether each request's carrier and airport occur anywhere in history or a summary of it.

    The code lists are bounded by the code domain; the joins are left joins
    that adaptive execution broadcasts. ``errors`` lists 'unknown_carrier'
    then 'unknown_airport'.
    """
    carriers, airports = known_codes(history)
    out = (requests
           .join(carriers, F.col("carrier") == F.col("_known_carrier"), "left")
           .join(airports, F.col("airport") == F.col("_known_airport"), "left"))
    carrier_known = F.col("_known_carrier").isNotNull()
    airport_known = F.col("_known_airport").isNotNull()
    errors = F.array_compact(F.array(F.when(~carrier_known, F.lit("unknown_carrier")),
                                     F.when(~airport_known, F.lit("unknown_airport"))))
    return (out.withColumn("carrier_known", carrier_known)
            .withColumn("airport_known", airport_known)
            .withColumn("errors", errors)
            .drop("_known_carrier", "_known_airport"))


def _scenario(supplied: str) -> Column:
    """A request's scenario as one key, a supplied volume of 0 being none."""
    return F.struct("carrier", "airport", "month", F.coalesce(supplied, F.lit(0)).alias("supplied"))


def scenarios(raw: DataFrame) -> DataFrame:
    """The distinct scenarios that valid requests ask for: carrier, airport, month, arr_flights and ``scenario``, their key.

    Retries repeat a request's content, so copies need not be removed first: each
    task reduces its rows to their few distinct scenarios before the shuffle.
    """
    asked = _checked(raw).where(F.col("error").isNull()).select(_scenario("arr_flights").alias("scenario")).distinct()
    return asked.select("scenario.carrier", "scenario.airport", "scenario.month",
                        F.nullif("scenario.supplied", F.lit(0)).alias("arr_flights"), "scenario")


def with_scenarios(requests: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """Join what was found for each scenario to the requests that ask for it.

    Columns of ``found`` other than the keys replace those of ``requests`` that have the same name.
    """
    new = [c for c in found.columns if c not in ("carrier", "airport", "month", "scenario")]
    kept = [c for c in requests.columns if c not in new]
    asked = requests.select(*kept, _scenario("arr_flights").alias("_asked"))
    side = found.select(F.col("scenario").alias("_found"), *new)
    same = [F.col(f"_asked.{k}") == F.col(f"_found.{k}") for k in ("carrier", "airport", "month", "supplied")]
    return asked.join(side, same, how).select(*kept, *new)
