"""Reference SQL (DuckDB dialect) for the combined evidence queries."""

from tarmac.operators.flights_sql import BUILD_FLIGHT_EVIDENCE_SQL, FLIGHT_CONTEXT_SQL
from tarmac.operators.history_sql import HISTORY_PROFILES_SQL
from tarmac.operators.requests_sql import (
    CHECK_KNOWN_CODES_SQL, HISTORY_BASELINES_SQL, HISTORY_CONTEXT_SQL,
)
from tarmac.operators.weather_sql import BUILD_WEATHER_PROFILES_SQL

COMPARE_TO_BASELINE_SQL = f"""
WITH known AS (SELECT request_id FROM ({CHECK_KNOWN_CODES_SQL}) WHERE len(errors) = 0),
hctx AS ({HISTORY_CONTEXT_SQL}),
base AS ({HISTORY_BASELINES_SQL}),
fctx AS ({FLIGHT_CONTEXT_SQL}),
g AS (
  SELECT k.request_id, (h.delay_rate - b.month_delay_rate) * 100 AS context_gap_pp,
         (f.delay_rate - h.delay_rate) * 100 AS recent_gap_pp, h.delay_rate AS c,
         h.minutes_per_delay AS mpd
  FROM known k JOIN hctx h USING (request_id) JOIN base b USING (request_id)
  JOIN fctx f USING (request_id)
)
SELECT request_id, context_gap_pp,
       CASE WHEN context_gap_pp IS NULL THEN NULL WHEN abs(context_gap_pp) < 1 THEN 'about_average'
            WHEN context_gap_pp > 0 THEN 'higher' ELSE 'better' END AS context_direction,
       recent_gap_pp,
       CASE WHEN recent_gap_pp IS NULL THEN NULL WHEN abs(recent_gap_pp) < 1 THEN 'about_average'
            WHEN recent_gap_pp > 0 THEN 'higher' ELSE 'better' END AS recent_direction,
       CASE WHEN c > 0 THEN CAST(greatest(1, floor(100 / (c * 100) + 0.5)) AS INTEGER) END AS frequency_n,
       CASE WHEN mpd IS NULL THEN 'unknown' WHEN mpd < 10 THEN 'minor' WHEN mpd < 25 THEN 'moderate'
            ELSE 'major' END AS impact
FROM g
"""

AIRPORT_MONTH_SCORECARD_SQL = f"""
WITH hp AS (SELECT airport, month, delay_rate, arrivals FROM ({HISTORY_PROFILES_SQL}) WHERE grain = 'AM'),
fe AS (SELECT airport, month, delay_rate, cancellation_rate, completed
       FROM ({BUILD_FLIGHT_EVIDENCE_SQL}) WHERE grain = 'AM'),
wp AS ({BUILD_WEATHER_PROFILES_SQL}),
am AS (
  SELECT coalesce(hp.airport, fe.airport) AS airport, coalesce(hp.month, fe.month) AS month,
         hp.delay_rate AS history_delay_rate, hp.arrivals AS history_arrivals,
         fe.delay_rate AS flight_delay_rate, fe.cancellation_rate AS flight_cancellation_rate,
         fe.completed AS flight_completed
  FROM hp FULL OUTER JOIN fe ON hp.airport = fe.airport AND hp.month = fe.month
),
ids AS (
  SELECT am.*, CASE WHEN o.station IS NOT NULL THEN o.station
                    WHEN length(am.airport) = 4 THEN am.airport
                    WHEN length(am.airport) = 3 THEN 'K' || am.airport ELSE am.airport END AS icao
  FROM am LEFT JOIN station_overrides o
    ON upper(regexp_replace(o.airport, '^\\s+|\\s+$', '', 'g')) = am.airport
),
hits AS (
  SELECT i.airport, i.month, w.*, CASE WHEN w.station = i.airport THEN 1 ELSE 2 END AS priority
  FROM ids i JOIN wp w ON w.month = i.month AND w.station IN (i.airport, i.icao)
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY airport, month ORDER BY priority) AS rn
                        FROM hits) WHERE rn = 1),
pr AS (
  SELECT i.*, b.station IS NOT NULL AS weather_available, coalesce(b.observations, 0) AS weather_observations,
         CASE WHEN b.station IS NOT NULL THEN
           round_even((0.35 * greatest(b.low_visibility_rate, b.low_ceiling_rate) + 0.20 * b.gusty_wind_rate
                       + 0.20 * b.precipitation_rate + 0.15 * b.thunderstorm_rate
                       + 0.10 * b.winter_precip_rate) * 1e4, 0) / 1e4 END AS weather_pressure
  FROM ids i LEFT JOIN best b ON b.airport = i.airport AND b.month = i.month
)
SELECT airport, month, history_delay_rate, history_arrivals, flight_delay_rate,
       flight_cancellation_rate, flight_completed, weather_available, weather_observations,
       weather_pressure,
       CASE WHEN NOT weather_available THEN 'Unknown' WHEN weather_pressure >= 0.18 THEN 'High'
            WHEN weather_pressure >= 0.08 THEN 'Moderate' ELSE 'Low' END AS weather_level
FROM pr
"""
