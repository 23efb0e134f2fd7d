"""Reference SQL (DuckDB dialect) for flight measures, totals, evidence and departures."""

from tarmac.operators.requests_sql import VALIDATED_CTE

MEASURES_CTE = """
WITH f AS (
  SELECT upper(regexp_replace(op_unique_carrier, '^\\s+|\\s+$', '', 'g')) AS carrier,
         upper(regexp_replace(dest, '^\\s+|\\s+$', '', 'g')) AS airport,
         upper(regexp_replace(origin, '^\\s+|\\s+$', '', 'g')) AS origin,
         month,
         coalesce(CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END, 0) AS arr_delay,
         coalesce(cancelled, 0) AS cancelled, coalesce(diverted, 0) AS diverted,
         coalesce(CASE WHEN isnan(distance) THEN NULL ELSE distance END, 0) AS distance,
         coalesce(CASE WHEN isnan(carrier_delay) THEN NULL ELSE carrier_delay END, 0) AS cm,
         coalesce(CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END, 0) AS wm,
         coalesce(CASE WHEN isnan(nas_delay) THEN NULL ELSE nas_delay END, 0) AS nm,
         coalesce(CASE WHEN isnan(security_delay) THEN NULL ELSE security_delay END, 0) AS sm,
         coalesce(CASE WHEN isnan(late_aircraft_delay) THEN NULL ELSE late_aircraft_delay END, 0) AS lm
  FROM flights
  WHERE month IS NOT NULL AND op_unique_carrier IS NOT NULL AND dest IS NOT NULL
),
measures AS (
  SELECT carrier, airport, origin, month,
         CAST(cancelled = 0 AND diverted = 0 AS INTEGER) AS completed,
         CAST(arr_delay >= 15 AS INTEGER) AS delayed,
         CAST(cancelled = 1 AS INTEGER) AS cancelled_flag,
         CAST(diverted = 1 AS INTEGER) AS diverted_flag,
         CASE WHEN cancelled = 0 AND diverted = 0 THEN arr_delay ELSE 0 END AS arrival_minutes,
         CASE WHEN arr_delay >= 15 THEN arr_delay ELSE 0 END AS delayed_minutes,
         CASE WHEN cancelled = 0 AND diverted = 0 THEN distance ELSE 0 END AS distance_total,
         cm AS carrier_minutes, wm AS weather_minutes, nm AS nas_minutes, sm AS security_minutes,
         lm AS late_aircraft_minutes
  FROM f
),
grained AS (
  SELECT 'CAM' AS grain, carrier AS k_c, airport AS k_a, month AS k_m, * FROM measures
  UNION ALL SELECT 'AM', NULL, airport, month, * FROM measures
  UNION ALL SELECT 'CM', carrier, NULL, month, * FROM measures
  UNION ALL SELECT 'M', NULL, NULL, month, * FROM measures
),
totals AS (
  SELECT grain, k_c AS carrier, k_a AS airport, k_m AS month, count(*) AS flights,
         sum(completed) AS completed, sum(delayed) AS delayed, sum(cancelled_flag) AS cancelled,
         sum(diverted_flag) AS diverted, sum(arrival_minutes) AS arrival_minutes,
         sum(delayed_minutes) AS delayed_minutes, sum(distance_total) AS distance_total,
         sum(carrier_minutes) AS carrier_minutes, sum(weather_minutes) AS weather_minutes,
         sum(nas_minutes) AS nas_minutes, sum(security_minutes) AS security_minutes,
         sum(late_aircraft_minutes) AS late_aircraft_minutes
  FROM grained GROUP BY grain, k_c, k_a, k_m
),
evidence AS (
  SELECT grain, carrier, airport, month, flights, completed, delayed, cancelled, diverted,
         CASE WHEN completed > 0 THEN round_even(delayed / completed * 1e4, 0) / 1e4 END AS delay_rate,
         CASE WHEN flights > 0 THEN round_even(cancelled / flights * 1e4, 0) / 1e4 END AS cancellation_rate,
         CASE WHEN flights > 0 THEN round_even(diverted / flights * 1e4, 0) / 1e4 END AS diversion_rate,
         CASE WHEN completed > 0 THEN round_even(arrival_minutes / completed * 10, 0) / 10 END AS mean_arrival_delay,
         CASE WHEN delayed > 0 THEN round_even(delayed_minutes / delayed * 10, 0) / 10 END AS mean_delay_when_late,
         CASE WHEN completed > 0 THEN round_even(distance_total / completed, 0) END AS mean_distance,
         CASE WHEN greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) > 0 THEN
           CASE greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes)
             WHEN carrier_minutes THEN 'carrier' WHEN weather_minutes THEN 'weather'
             WHEN nas_minutes THEN 'nas' WHEN security_minutes THEN 'security'
             ELSE 'late_aircraft' END END AS top_cause,
         CASE WHEN greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) > 0 THEN
           round_even(greatest(carrier_minutes, weather_minutes, nas_minutes, security_minutes, late_aircraft_minutes) * 10, 0) / 10
         END AS top_cause_minutes
  FROM totals
)
"""

FLIGHT_MEASURES_SQL = MEASURES_CTE + "SELECT * FROM measures"
FLIGHT_TOTALS_SQL = MEASURES_CTE + "SELECT * FROM totals"
BUILD_FLIGHT_EVIDENCE_SQL = MEASURES_CTE + "SELECT * FROM evidence"

FLIGHT_CONTEXT_CTE = MEASURES_CTE + VALIDATED_CTE + """
, hits AS (
  SELECT a.request_id, e.*, CASE e.grain WHEN 'CAM' THEN 1 WHEN 'AM' THEN 2 WHEN 'CM' THEN 3 ELSE 4 END AS priority
  FROM accepted a JOIN evidence e ON
       (e.grain = 'CAM' AND e.carrier = a.carrier AND e.airport = a.airport AND e.month = a.month)
    OR (e.grain = 'AM' AND e.airport = a.airport AND e.month = a.month)
    OR (e.grain = 'CM' AND e.carrier = a.carrier AND e.month = a.month)
    OR (e.grain = 'M' AND e.month = a.month)
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY priority) AS rn
                        FROM hits) WHERE rn = 1),
fctx AS (
  SELECT a.request_id, b.grain IS NOT NULL AS available, coalesce(b.grain = 'CAM', false) AS exact_match,
         CASE b.grain WHEN 'CAM' THEN 'exact' WHEN 'AM' THEN 'airport_month'
                      WHEN 'CM' THEN 'carrier_month' WHEN 'M' THEN 'month' END AS group_type,
         b.flights, b.completed, b.delayed, b.cancelled, b.diverted, b.delay_rate,
         b.cancellation_rate, b.diversion_rate, b.mean_arrival_delay, b.mean_delay_when_late,
         b.mean_distance, b.top_cause, b.top_cause_minutes
  FROM accepted a LEFT JOIN best b USING (request_id)
)
"""

FLIGHT_CONTEXT_SQL = FLIGHT_CONTEXT_CTE + "SELECT * FROM fctx"

FLIGHT_RISK_SQL = FLIGHT_CONTEXT_CTE + """
, pts AS (
  SELECT *, CASE WHEN coalesce(delay_rate, 0) >= 0.25 THEN 2 WHEN coalesce(delay_rate, 0) >= 0.20 THEN 1 ELSE 0 END AS dp,
            CASE WHEN coalesce(cancellation_rate, 0) >= 0.05 THEN 2 WHEN coalesce(cancellation_rate, 0) >= 0.025 THEN 1 ELSE 0 END AS cp,
            CASE WHEN coalesce(diversion_rate, 0) >= 0.01 THEN 1 ELSE 0 END AS vp
  FROM fctx
)
SELECT request_id,
       CASE WHEN NOT available THEN 'Unknown' WHEN dp + cp + vp >= 3 THEN 'High'
            WHEN dp + cp + vp >= 1 THEN 'Moderate' ELSE 'Low' END AS level,
       CASE WHEN available THEN dp + cp + vp END AS points,
       CASE WHEN NOT available THEN ['unavailable']
            ELSE list_filter([CASE WHEN coalesce(completed, 0) < 50 THEN 'small_sample' END,
                              CASE WHEN dp > 0 THEN 'delay_rate' END,
                              CASE WHEN cp > 0 THEN 'cancellation_rate' END,
                              CASE WHEN vp > 0 THEN 'diversion_rate' END,
                              CASE WHEN top_cause IS NOT NULL THEN 'top_cause' END,
                              CASE WHEN dp + cp + vp = 0 THEN 'no_signal' END],
                             lambda x: x IS NOT NULL) END AS drivers
FROM pts
"""

DEPARTURES_CTE = """
WITH departures AS (
  SELECT regexp_replace(op_unique_carrier, '^\\s+|\\s+$', '', 'g') AS airline,
         regexp_replace(origin, '^\\s+|\\s+$', '', 'g') AS origin,
         regexp_replace(dest, '^\\s+|\\s+$', '', 'g') AS destination,
         day_of_week, month, CAST(trunc(distance) AS INTEGER) AS distance,
         CAST(floor(crs_dep_time / 100) AS INTEGER) AS dep_hour,
         CAST(dep_delay >= 15 AS INTEGER) AS delayed
  FROM flights
  WHERE cancelled = 0 AND dep_delay IS NOT NULL AND NOT isnan(dep_delay)
    AND crs_dep_time IS NOT NULL AND floor(crs_dep_time / 100) BETWEEN 0 AND 23
    AND op_unique_carrier IS NOT NULL AND origin IS NOT NULL AND dest IS NOT NULL
    AND distance IS NOT NULL AND NOT isnan(distance)
    AND day_of_week IS NOT NULL AND month IS NOT NULL
)
"""

DEPARTURE_FEATURES_SQL = DEPARTURES_CTE + "SELECT * FROM departures"

DEPARTURE_TRAINING_PROFILE_SQL = DEPARTURES_CTE + """
, t AS (SELECT count(*) AS records, count(*) FILTER (WHERE delayed = 1) AS positives,
               count(*) FILTER (WHERE delayed = 0) AS negatives,
               count(DISTINCT airline) AS d1, count(DISTINCT origin) AS d2,
               count(DISTINCT destination) AS d3 FROM departures)
SELECT 'airline' AS key_column, records, positives, negatives, positives / records AS positive_rate, d1 AS distinct_values FROM t
UNION ALL SELECT 'origin', records, positives, negatives, positives / records, d2 FROM t
UNION ALL SELECT 'destination', records, positives, negatives, positives / records, d3 FROM t
"""

ROUTE_EXPOSURE_SQL = DEPARTURES_CTE + """
, routes AS (SELECT DISTINCT origin, destination, dep_hour, distance FROM departures),
sets AS (SELECT lower(exposure) AS exposure, upper(airport) AS airport FROM climate_sets),
flags AS (
  SELECT r.*,
    EXISTS (SELECT 1 FROM sets s WHERE s.exposure = 'fog' AND s.airport IN (upper(r.origin), upper(r.destination))) AS fog,
    EXISTS (SELECT 1 FROM sets s WHERE s.exposure = 'storm' AND s.airport IN (upper(r.origin), upper(r.destination))) AS storm,
    EXISTS (SELECT 1 FROM sets s WHERE s.exposure = 'winter' AND s.airport IN (upper(r.origin), upper(r.destination))) AS winter,
    EXISTS (SELECT 1 FROM sets s WHERE s.exposure = 'coastal' AND s.airport IN (upper(r.origin), upper(r.destination))) AS coastal
  FROM routes r
),
fired AS (
  SELECT *, (fog AND dep_hour <= 8) AS f1, (storm AND dep_hour >= 15) AS f2, winter AS f3,
            coastal AS f4, distance >= 1800 AS f5
  FROM flags
)
SELECT origin, destination, dep_hour, distance,
       CAST(f1 AS INTEGER) + 2 * CAST(f2 AS INTEGER) + CAST(f3 AS INTEGER) + CAST(f4 AS INTEGER) + CAST(f5 AS INTEGER) AS points,
       CASE WHEN CAST(f1 AS INTEGER) + 2 * CAST(f2 AS INTEGER) + CAST(f3 AS INTEGER) + CAST(f4 AS INTEGER) + CAST(f5 AS INTEGER) >= 4 THEN 'Elevated'
            WHEN CAST(f1 AS INTEGER) + 2 * CAST(f2 AS INTEGER) + CAST(f3 AS INTEGER) + CAST(f4 AS INTEGER) + CAST(f5 AS INTEGER) >= 2 THEN 'Moderate'
            ELSE 'Low' END AS watch_level,
       CASE WHEN NOT (f1 OR f2 OR f3 OR f4 OR f5) THEN [{'code': 'none', 'severity': 'low'}]
            ELSE list_filter([CASE WHEN f1 THEN {'code': 'morning_fog', 'severity': 'moderate'} END,
                              CASE WHEN f2 THEN {'code': 'late_day_storms', 'severity': 'high'} END,
                              CASE WHEN f3 THEN {'code': 'winter', 'severity': 'moderate'} END,
                              CASE WHEN f4 THEN {'code': 'coastal_wind', 'severity': 'low'} END,
                              CASE WHEN f5 THEN {'code': 'long_haul', 'severity': 'low'} END],
                             lambda x: x IS NOT NULL) END AS drivers
FROM fired
"""
