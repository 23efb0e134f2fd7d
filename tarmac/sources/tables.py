"""Readers for the landed input tables.

Every reader selects its columns by name, so the Parquet scan reads only those
columns, and fails early with the list of missing names when the input lacks
one. Tables are addressed as ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DELAY_CAUSE_COLUMNS = (
    "year", "month", "carrier", "carrier_name", "airport", "airport_name",
    "arr_flights", "arr_del15", "carrier_ct", "weather_ct", "nas_ct", "security_ct",
    "late_aircraft_ct", "arr_cancelled", "arr_diverted", "arr_delay", "carrier_delay",
    "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay",
)
DELAY_MEASURES = DELAY_CAUSE_COLUMNS[6:]

# Flight columns read to build flight evidence.
FLIGHT_EVIDENCE_COLUMNS = (
    "month", "op_unique_carrier", "origin", "dest", "arr_delay", "cancelled", "diverted",
    "distance", "carrier_delay", "weather_delay", "nas_delay", "security_delay",
    "late_aircraft_delay",
)
# Flight columns read to build the labelled departure table.
DEPARTURE_COLUMNS = (
    "month", "day_of_week", "op_unique_carrier", "origin", "dest", "crs_dep_time",
    "dep_delay", "cancelled", "distance",
)
WEATHER_COLUMNS = (
    "station", "valid", "tmpf", "sknt", "gust", "vsby", "p01i", "skyc1", "skyl1",
    "wxcodes", "metar",
)
PAYLOAD_COLUMNS = ("payload_id", "station", "fetched_at", "body")
REQUEST_COLUMNS = ("request_id", "received_at", "session_id", "carrier", "airport",
                   "month", "arr_flights")
LOG_COLUMNS = ("id", "carrier", "airport", "month", "arr_flights", "prediction",
               "prediction_label", "delay_probability", "final_risk_score", "created_at")

# Types of the raw tables that arrive as CSV.
RAW_SCHEMAS = {
    "delay_causes": "year int, month int, carrier string, carrier_name string, airport string, airport_name string, "
                    + ", ".join(f"{c} double" for c in DELAY_MEASURES),
    "flights": "year int, month int, day_of_month int, day_of_week int, fl_date date, op_unique_carrier string, "
               "op_carrier_fl_num int, tail_num string, origin string, origin_city_name string, dest string, "
               "dest_city_name string, crs_dep_time int, dep_time int, dep_delay double, taxi_out double, wheels_off int, "
               "wheels_on int, taxi_in double, crs_arr_time int, arr_time int, arr_delay double, cancelled int, "
               "cancellation_code string, diverted int, crs_elapsed_time double, actual_elapsed_time double, "
               "air_time double, distance double, carrier_delay double, weather_delay double, nas_delay double, "
               "security_delay double, late_aircraft_delay double",
    "weather_obs": ", ".join(f"{c} string" for c in WEATHER_COLUMNS),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def select_named(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Keep the named columns; raise listing every one that is missing."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
    return df.select(*columns)


LOG_SCHEMA = ("id bigint, carrier string, airport string, month int, arr_flights int, "
              "prediction int, prediction_label string, delay_probability double, "
              "final_risk_score double, created_at timestamp")


def read_table(spark: SparkSession, folder: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    if columns is not None:
        df = select_named(df, columns, name)
    return df


def read_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delay_causes", DELAY_CAUSE_COLUMNS)


def read_flights(spark: SparkSession, folder: str, columns=FLIGHT_EVIDENCE_COLUMNS) -> DataFrame:
    return read_table(spark, folder, "flights", columns)


def read_weather_obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "weather_obs", WEATHER_COLUMNS)


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "metar_payloads", PAYLOAD_COLUMNS)


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scenario_requests", REQUEST_COLUMNS)


def read_prediction_log(spark: SparkSession, folder: str) -> DataFrame:
    """The whole log under its declared schema: files older than a column read it as null."""
    return spark.read.schema(LOG_SCHEMA).parquet(table_path(folder, "prediction_log")).select(*LOG_COLUMNS)


def read_station_overrides(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "station_overrides", ("airport", "station"))


def read_climate_sets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "climate_sets", ("exposure", "airport"))
