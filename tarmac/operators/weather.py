"""Weather: archived observations, monthly station profiles and their pressure.

Observations are hourly per station, so they are the second large input.
Profiles are one partial aggregation per (station, month); requests reach
them through the station candidates of their airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.config import CEILING_COVERS, REFERENCE_YEAR, THUNDER_CODE, WINTER_CODES
from tarmac.functions import contains_any, normalize_code, round_half_even, utc_clock
from tarmac.functions.numeric import number_text, parse_number
from tarmac.sources.tables import WEATHER_COLUMNS, select_named

PROFILE_MEASURES = ("observations", "avg_visibility_miles", "avg_wind_speed_kt", "max_gust_kt",
                    "low_visibility_rate", "low_ceiling_rate", "gusty_wind_rate",
                    "precipitation_rate", "thunderstorm_rate", "winter_precip_rate")
RATE_NAMES = ("low_visibility", "low_ceiling", "gusty_wind", "precipitation", "thunderstorm",
              "winter_precip")


def clean_weather_observations(raw: DataFrame, year: int = REFERENCE_YEAR) -> DataFrame:
    """Typed observations of ``year``: station and UTC time required, numbers lenient."""
    df = select_named(raw, WEATHER_COLUMNS, "weather_obs")
    station = normalize_code("station")
    valid = F.try_to_timestamp(F.concat("valid", F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm XXX"))
    numbers = ("tmpf", "sknt", "gust", "vsby", "p01i", "skyl1")
    kept = df.select(station.alias("station"), valid.alias("valid"),
                     *[number_text(c).alias(c) for c in numbers], "skyc1", "wxcodes", "metar") \
        .where((F.col("station") != "") & F.col("valid").isNotNull()
               & (F.year(utc_clock("valid")) == year))
    # The prepared texts are separate columns, so each is cleaned once and
    # then tested and cast.
    return kept.select("station", "valid", *[parse_number(F.col(c)).alias(c) for c in numbers],
                       "skyc1", "wxcodes", "metar")


def weather_profiles(observations: DataFrame, year: int = REFERENCE_YEAR) -> DataFrame:
    """Per station and calendar month: means, peak gust and six disruption rates.

    Codes match as substrings of the upper-cased present-weather codes and
    report text together, station ids and remarks included.
    """
    text = F.upper(F.concat(F.coalesce("wxcodes", F.lit("")), F.lit(" "),
                            F.coalesce("metar", F.lit(""))))
    vsby, sknt, gust = F.col("vsby"), F.col("sknt"), F.col("gust")
    flags = {
        "low_visibility": vsby < 3,
        "low_ceiling": (F.col("skyl1") < 1000) & F.upper("skyc1").isin(*CEILING_COVERS),
        "gusty_wind": (sknt >= 25) | (gust >= 30),
        "precipitation": F.col("p01i") > 0,
        "thunderstorm": text.contains(THUNDER_CODE),
        "winter_precip": contains_any(text, WINTER_CODES),
    }
    n = F.count(F.lit(1))
    agg = observations.groupBy("station", F.month(utc_clock("valid")).alias("month")).agg(
        n.alias("observations"),
        round_half_even(F.avg(vsby), 1).alias("avg_visibility_miles"),
        round_half_even(F.avg(sknt), 1).alias("avg_wind_speed_kt"),
        round_half_even(F.max(gust), 1).alias("max_gust_kt"),
        *[round_half_even(F.count_if(F.coalesce(cond, F.lit(False))) / n, 4).alias(f"{name}_rate")
          for name, cond in flags.items()],
    )
    return agg.select("station", "month", F.lit(year).alias("reference_year"), *PROFILE_MEASURES)


def icao_id(airport, overrides_station) -> F.Column:
    """Station id of an airport: its override, else a 4-letter code as is,
    else 'K' + a 3-letter code, else the code itself."""
    return (F.when(overrides_station.isNotNull(), overrides_station)
            .when(F.length(airport) == 4, airport)
            .when(F.length(airport) == 3, F.concat(F.lit("K"), airport))
            .otherwise(airport))


def with_station_ids(df: DataFrame, overrides: DataFrame, airport_col: str = "airport") -> DataFrame:
    """Add ``icao`` for ``airport_col``; the override table is a fixed dimension."""
    side = overrides.select(normalize_code("airport").alias("_ov_airport"),
                            F.col("station").alias("_ov_station"))
    joined = df.join(F.broadcast(side), F.col(airport_col) == F.col("_ov_airport"), "left")
    return joined.withColumn("icao", icao_id(F.col(airport_col), F.col("_ov_station"))) \
        .drop("_ov_airport", "_ov_station")


def resolve_stations(airports: DataFrame, overrides: DataFrame) -> DataFrame:
    """Each airport's station id and its ordered candidates (code, then id)."""
    with_ids = with_station_ids(airports.select("airport").distinct(), overrides)
    cands = F.array_distinct(F.array(F.col("airport"), F.col("icao")))
    return with_ids.select("airport", "icao", F.posexplode(cands).alias("pos", "station")) \
        .select("airport", (F.col("pos") + 1).alias("priority"), "station", "icao")


def weather_context(requests: DataFrame, overrides: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile of the first candidate station with observations in the request's month.

    Candidates are the airport code itself, then its station id; stations
    are never pooled. Adds ``weather`` (struct, null when unavailable).
    """
    df = with_station_ids(requests, overrides)
    payload = F.struct(F.col("station"), F.col("reference_year"),
                       *[F.col(c) for c in PROFILE_MEASURES])
    out = df
    picks = []
    for i, cand in enumerate(("airport", "icao")):
        alias = f"_wx{i}"
        side = profiles.select(F.col("station").alias(f"{alias}_station"),
                               F.col("month").alias(f"{alias}_month"), payload.alias(alias))
        out = out.join(side, (F.col(cand) == F.col(f"{alias}_station"))
                       & (F.col("month") == F.col(f"{alias}_month")), "left")
        picks.append(alias)
    return out.select(*[F.col(c) for c in requests.columns],
                      F.coalesce(*[F.col(p) for p in picks]).alias("weather"))


def weather_pressure(weather: F.Column) -> F.Column:
    """Pressure index, level, score, quality and drivers of a weather struct.

    Returns a struct; an unavailable (null) profile gives 'Unknown' with
    score 0, quality 0, null pressure and the single driver 'unavailable'.
    """
    rate = {name: F.coalesce(weather[f"{name}_rate"], F.lit(0.0)) for name in RATE_NAMES}
    pressure = round_half_even(
        F.lit(0.35) * F.greatest(rate["low_visibility"], rate["low_ceiling"])
        + F.lit(0.20) * rate["gusty_wind"] + F.lit(0.20) * rate["precipitation"]
        + F.lit(0.15) * rate["thunderstorm"] + F.lit(0.10) * rate["winter_precip"], 4)
    level = F.when(pressure >= 0.18, "High").when(pressure >= 0.08, "Moderate").otherwise("Low")
    score = F.when(pressure >= 0.18, 0.78).when(pressure >= 0.08, 0.55).otherwise(0.28)
    obs = F.coalesce(weather["observations"], F.lit(0))
    quality = (F.when(obs >= 500, 1.0).when(obs >= 150, 0.75).when(obs >= 40, 0.5)
               .when(obs > 0, 0.25).otherwise(0.0))
    thresholds = (("low_visibility", 0.05), ("low_ceiling", 0.05), ("gusty_wind", 0.05),
                  ("precipitation", 0.10), ("thunderstorm", 0.02), ("winter_precip", 0.02))
    drivers = F.array_compact(F.array(*[F.when(rate[n] >= t, F.lit(n)) for n, t in thresholds]))
    drivers = F.when(F.size(drivers) == 0, F.array(F.lit("no_signal"))).otherwise(drivers)
    available = weather.isNotNull()
    return F.struct(
        F.when(available, pressure).alias("pressure"),
        F.when(available, level).otherwise("Unknown").alias("level"),
        F.when(available, score).otherwise(0.0).alias("score"),
        F.when(available, quality).otherwise(0.0).alias("quality"),
        F.when(available, drivers).otherwise(F.array(F.lit("unavailable"))).alias("drivers"),
    )
