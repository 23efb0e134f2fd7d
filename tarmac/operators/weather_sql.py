"""Reference SQL (DuckDB dialect) for weather history and current-weather reports."""

from tarmac.operators.history_sql import CLEAN_HISTORY_CTE
from tarmac.operators.requests_sql import VALIDATED_CTE

_NUMBER = "'^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][-+]?[0-9]+)?$'"


def _lenient(expr: str) -> str:
    text = f"replace(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '+', '')"
    return f"CASE WHEN regexp_matches({text}, {_NUMBER}) THEN TRY_CAST({text} AS DOUBLE) END"


OBSERVATIONS_CTE = f"""
WITH obs AS (
  SELECT upper(regexp_replace(station, '^\\s+|\\s+$', '', 'g')) AS station,
         try_strptime(valid, '%Y-%m-%d %H:%M') AS valid,
         {_lenient('tmpf')} AS tmpf, {_lenient('sknt')} AS sknt, {_lenient('gust')} AS gust,
         {_lenient('vsby')} AS vsby, {_lenient('p01i')} AS p01i, {_lenient('skyl1')} AS skyl1,
         skyc1, wxcodes, metar
  FROM weather_obs
),
observations AS (
  SELECT * FROM obs WHERE station <> '' AND valid IS NOT NULL AND year(valid) = 2024
),
profiles AS (
  SELECT station, CAST(month(valid) AS INTEGER) AS month, 2024 AS reference_year,
         count(*) AS observations,
         round_even(avg(vsby) * 10, 0) / 10 AS avg_visibility_miles,
         round_even(avg(sknt) * 10, 0) / 10 AS avg_wind_speed_kt,
         round_even(max(gust) * 10, 0) / 10 AS max_gust_kt,
         round_even(count(*) FILTER (WHERE vsby < 3) / count(*) * 1e4, 0) / 1e4 AS low_visibility_rate,
         round_even(count(*) FILTER (WHERE skyl1 < 1000 AND upper(skyc1) IN ('BKN', 'OVC', 'VV')) / count(*) * 1e4, 0) / 1e4 AS low_ceiling_rate,
         round_even(count(*) FILTER (WHERE sknt >= 25 OR gust >= 30) / count(*) * 1e4, 0) / 1e4 AS gusty_wind_rate,
         round_even(count(*) FILTER (WHERE p01i > 0) / count(*) * 1e4, 0) / 1e4 AS precipitation_rate,
         round_even(count(*) FILTER (WHERE contains(upper(coalesce(wxcodes, '') || ' ' || coalesce(metar, '')), 'TS')) / count(*) * 1e4, 0) / 1e4 AS thunderstorm_rate,
         round_even(count(*) FILTER (WHERE regexp_matches(upper(coalesce(wxcodes, '') || ' ' || coalesce(metar, '')), 'SN|FZRA|FZDZ|PL')) / count(*) * 1e4, 0) / 1e4 AS winter_precip_rate
  FROM observations GROUP BY station, month(valid)
)
"""

CLEAN_WEATHER_OBSERVATIONS_SQL = OBSERVATIONS_CTE + "SELECT * FROM observations"
BUILD_WEATHER_PROFILES_SQL = OBSERVATIONS_CTE + "SELECT * FROM profiles"

_ICAO = """CASE WHEN o.station IS NOT NULL THEN o.station
                WHEN length(x.airport) = 4 THEN x.airport
                WHEN length(x.airport) = 3 THEN 'K' || x.airport
                ELSE x.airport END"""

RESOLVE_STATIONS_SQL = CLEAN_HISTORY_CTE + f"""
, airports AS (SELECT DISTINCT airport FROM history),
ids AS (
  SELECT x.airport, {_ICAO} AS icao
  FROM airports x LEFT JOIN station_overrides o
    ON upper(regexp_replace(o.airport, '^\\s+|\\s+$', '', 'g')) = x.airport
)
SELECT airport, 1 AS priority, airport AS station, icao FROM ids
UNION ALL
SELECT airport, 2, icao, icao FROM ids WHERE icao <> airport
"""

WEATHER_CONTEXT_CTE = OBSERVATIONS_CTE.replace("WITH obs AS", "WITH dummy AS (SELECT 1), obs AS", 1) \
    + VALIDATED_CTE + f"""
, ids AS (
  SELECT x.request_id, x.airport, x.month, {_ICAO} AS icao
  FROM accepted x LEFT JOIN station_overrides o
    ON upper(regexp_replace(o.airport, '^\\s+|\\s+$', '', 'g')) = x.airport
),
hits AS (
  SELECT i.request_id, p.*, CASE WHEN p.station = i.airport THEN 1 ELSE 2 END AS priority
  FROM ids i JOIN profiles p ON p.month = i.month AND p.station IN (i.airport, i.icao)
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY priority) AS rn
                        FROM hits) WHERE rn = 1),
wctx AS (
  SELECT i.request_id, b.station IS NOT NULL AS available, b.station, b.reference_year,
         b.observations, b.avg_visibility_miles, b.avg_wind_speed_kt, b.max_gust_kt,
         b.low_visibility_rate, b.low_ceiling_rate, b.gusty_wind_rate, b.precipitation_rate,
         b.thunderstorm_rate, b.winter_precip_rate
  FROM ids i LEFT JOIN best b USING (request_id)
)
"""

WEATHER_CONTEXT_SQL = WEATHER_CONTEXT_CTE + "SELECT * FROM wctx"

WEATHER_PRESSURE_SQL = WEATHER_CONTEXT_CTE + """
, pr AS (
  SELECT *, round_even((0.35 * greatest(coalesce(low_visibility_rate, 0), coalesce(low_ceiling_rate, 0))
                        + 0.20 * coalesce(gusty_wind_rate, 0) + 0.20 * coalesce(precipitation_rate, 0)
                        + 0.15 * coalesce(thunderstorm_rate, 0) + 0.10 * coalesce(winter_precip_rate, 0)) * 1e4, 0) / 1e4 AS p
  FROM wctx
)
SELECT request_id,
       CASE WHEN available THEN p END AS pressure,
       CASE WHEN NOT available THEN 'Unknown' WHEN p >= 0.18 THEN 'High' WHEN p >= 0.08 THEN 'Moderate' ELSE 'Low' END AS level,
       CASE WHEN NOT available THEN 0.0 WHEN p >= 0.18 THEN 0.78 WHEN p >= 0.08 THEN 0.55 ELSE 0.28 END AS score,
       CASE WHEN NOT available THEN 0.0 WHEN observations >= 500 THEN 1.0 WHEN observations >= 150 THEN 0.75
            WHEN observations >= 40 THEN 0.5 WHEN observations > 0 THEN 0.25 ELSE 0.0 END AS quality,
       CASE WHEN NOT available THEN ['unavailable']
            WHEN len(list_filter([CASE WHEN coalesce(low_visibility_rate, 0) >= 0.05 THEN 'low_visibility' END,
                                  CASE WHEN coalesce(low_ceiling_rate, 0) >= 0.05 THEN 'low_ceiling' END,
                                  CASE WHEN coalesce(gusty_wind_rate, 0) >= 0.05 THEN 'gusty_wind' END,
                                  CASE WHEN coalesce(precipitation_rate, 0) >= 0.10 THEN 'precipitation' END,
                                  CASE WHEN coalesce(thunderstorm_rate, 0) >= 0.02 THEN 'thunderstorm' END,
                                  CASE WHEN coalesce(winter_precip_rate, 0) >= 0.02 THEN 'winter_precip' END],
                                 lambda x: x IS NOT NULL)) = 0 THEN ['no_signal']
            ELSE list_filter([CASE WHEN coalesce(low_visibility_rate, 0) >= 0.05 THEN 'low_visibility' END,
                              CASE WHEN coalesce(low_ceiling_rate, 0) >= 0.05 THEN 'low_ceiling' END,
                              CASE WHEN coalesce(gusty_wind_rate, 0) >= 0.05 THEN 'gusty_wind' END,
                              CASE WHEN coalesce(precipitation_rate, 0) >= 0.10 THEN 'precipitation' END,
                              CASE WHEN coalesce(thunderstorm_rate, 0) >= 0.02 THEN 'thunderstorm' END,
                              CASE WHEN coalesce(winter_precip_rate, 0) >= 0.02 THEN 'winter_precip' END],
                             lambda x: x IS NOT NULL) END AS drivers
FROM pr
"""

_FIELD = "json_extract_string(j, '$[0].{}')"

REPORTS_CTE = f"""
, one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY payload_id ORDER BY fetched_at) AS rn
                 FROM metar_payloads) WHERE rn = 1
),
guarded AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body ELSE 'null' END AS j FROM one
),
checked AS (
  SELECT *, coalesce(json_type(j) = 'ARRAY' AND json_type(j, '$[0]') = 'OBJECT', false) AS available
  FROM guarded
),
reports AS (
  SELECT payload_id, upper(regexp_replace(station, '^\\s+|\\s+$', '', 'g')) AS station,
         fetched_at, available,
         CASE WHEN available THEN {_FIELD.format('rawOb')} END AS raw_text,
         CASE WHEN available THEN {_FIELD.format('fltCat')} END AS flight_category,
         CASE WHEN available THEN {_lenient(_FIELD.format('temp'))} END AS temperature_c,
         CASE WHEN available THEN {_lenient(_FIELD.format('dewp'))} END AS dewpoint_c,
         CASE WHEN available THEN {_lenient(_FIELD.format('wdir'))} END AS wind_direction,
         CASE WHEN available THEN {_lenient(_FIELD.format('wspd'))} END AS wind_speed_kt,
         CASE WHEN available THEN {_lenient(_FIELD.format('wgst'))} END AS wind_gust_kt,
         CASE WHEN available THEN {_lenient(_FIELD.format('visib'))} END AS visibility_miles,
         CASE WHEN available THEN {_lenient(_FIELD.format('altim'))} END AS altimeter,
         CASE WHEN available THEN TRY_CAST({_FIELD.format('reportTime')} AS TIMESTAMPTZ) END AS observation_time
  FROM checked
),
risk AS (
  SELECT *,
    coalesce(CASE WHEN flight_category IN ('IFR', 'LIFR') THEN 3 WHEN flight_category = 'MVFR' THEN 1 END, 0)
    + CASE WHEN visibility_miles < 3 THEN 2 ELSE 0 END
    + CASE WHEN wind_speed_kt >= 25 THEN 2 ELSE 0 END
    + CASE WHEN wind_gust_kt >= 30 THEN 2 ELSE 0 END
    + CASE WHEN contains(upper(raw_text), 'TS') THEN 3 ELSE 0 END
    + CASE WHEN regexp_matches(upper(raw_text), 'SN|FZRA|FZDZ|PL') THEN 3 ELSE 0 END AS pts,
    list_filter([CASE WHEN flight_category IN ('IFR', 'LIFR', 'MVFR') THEN 'flight_category' END,
                 CASE WHEN visibility_miles < 3 THEN 'low_visibility' END,
                 CASE WHEN wind_speed_kt >= 25 THEN 'high_wind' END,
                 CASE WHEN wind_gust_kt >= 30 THEN 'gusts' END,
                 CASE WHEN contains(upper(raw_text), 'TS') THEN 'thunderstorm' END,
                 CASE WHEN regexp_matches(upper(raw_text), 'SN|FZRA|FZDZ|PL') THEN 'winter_precip' END],
                lambda x: x IS NOT NULL) AS drv
  FROM reports
),
scored AS (
  SELECT payload_id, station, available,
         CASE WHEN available THEN pts ELSE 0 END AS points,
         CASE WHEN NOT available THEN 'Unknown' WHEN pts >= 5 THEN 'High' WHEN pts >= 2 THEN 'Moderate' ELSE 'Low' END AS level,
         CASE WHEN NOT available THEN ['unavailable'] WHEN len(drv) = 0 THEN ['no_signal'] ELSE drv END AS drivers
  FROM risk
)
"""

PARSE_METAR_PAYLOADS_SQL = "WITH dummy AS (SELECT 1)" + REPORTS_CTE + "SELECT * FROM reports"
REPORT_RISK_SQL = "WITH dummy AS (SELECT 1)" + REPORTS_CTE + "SELECT * FROM scored"

LATEST_CTE = REPORTS_CTE + """
, latest AS (
  SELECT * EXCLUDE (rn, available) FROM (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY observation_time DESC, payload_id DESC) AS rn
    FROM reports WHERE available AND observation_time IS NOT NULL) WHERE rn = 1
)
"""

LATEST_STATION_REPORTS_SQL = "WITH dummy AS (SELECT 1)" + LATEST_CTE + "SELECT * FROM latest"

CURRENT_WEATHER_SQL = "WITH dummy AS (SELECT 1)" + LATEST_CTE + VALIDATED_CTE + f"""
, ids AS (
  SELECT x.request_id, {_ICAO} AS icao
  FROM accepted x LEFT JOIN station_overrides o
    ON upper(regexp_replace(o.airport, '^\\s+|\\s+$', '', 'g')) = x.airport
)
SELECT i.request_id, i.icao AS station, l.payload_id IS NOT NULL AS available,
       l.observation_time, l.flight_category, s.points,
       coalesce(s.level, 'Unknown') AS level
FROM ids i LEFT JOIN latest l ON l.station = i.icao
LEFT JOIN scored s ON s.payload_id = l.payload_id
"""
