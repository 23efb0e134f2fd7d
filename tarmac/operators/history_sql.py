"""Reference SQL (DuckDB dialect) for the history queries.

Each constant states what one history query returns, over the landed tables
registered as views under their own names; the tests run it next to the
Spark query and compare the rows.
"""

# Cleaned history: trimmed upper-case codes, NaN measures as null, rows with
# keys, arrivals > 0, delayed arrivals and a valid month.
CLEAN_HISTORY_CTE = """
WITH typed AS (
  SELECT TRY_CAST(TRY_CAST(year AS DOUBLE) AS INTEGER) AS year,
         TRY_CAST(TRY_CAST(month AS DOUBLE) AS INTEGER) AS month,
         upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) AS carrier,
         carrier_name,
         upper(regexp_replace(airport, '^\\s+|\\s+$', '', 'g')) AS airport,
         airport_name,
         CASE WHEN isnan(arr_flights) THEN NULL ELSE arr_flights END AS arr_flights,
         CASE WHEN isnan(arr_del15) THEN NULL ELSE arr_del15 END AS arr_del15,
         CASE WHEN isnan(carrier_ct) THEN NULL ELSE carrier_ct END AS carrier_ct,
         CASE WHEN isnan(weather_ct) THEN NULL ELSE weather_ct END AS weather_ct,
         CASE WHEN isnan(nas_ct) THEN NULL ELSE nas_ct END AS nas_ct,
         CASE WHEN isnan(security_ct) THEN NULL ELSE security_ct END AS security_ct,
         CASE WHEN isnan(late_aircraft_ct) THEN NULL ELSE late_aircraft_ct END AS late_aircraft_ct,
         CASE WHEN isnan(arr_cancelled) THEN NULL ELSE arr_cancelled END AS arr_cancelled,
         CASE WHEN isnan(arr_diverted) THEN NULL ELSE arr_diverted END AS arr_diverted,
         CASE WHEN isnan(arr_delay) THEN NULL ELSE arr_delay END AS arr_delay,
         CASE WHEN isnan(carrier_delay) THEN NULL ELSE carrier_delay END AS carrier_delay,
         CASE WHEN isnan(weather_delay) THEN NULL ELSE weather_delay END AS weather_delay,
         CASE WHEN isnan(nas_delay) THEN NULL ELSE nas_delay END AS nas_delay,
         CASE WHEN isnan(security_delay) THEN NULL ELSE security_delay END AS security_delay,
         CASE WHEN isnan(late_aircraft_delay) THEN NULL ELSE late_aircraft_delay END AS late_aircraft_delay
  FROM delay_causes
),
history AS (
  SELECT *, arr_del15 / arr_flights AS delay_rate,
         CAST(arr_del15 / arr_flights >= 0.20 AS INTEGER) AS is_delay_heavy,
         make_date(year, month, 1) AS period_date
  FROM typed
  WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND carrier IS NOT NULL
    AND airport IS NOT NULL AND arr_del15 IS NOT NULL AND arr_flights > 0
)
"""

CLEAN_DELAY_HISTORY_SQL = CLEAN_HISTORY_CTE + "SELECT * FROM history"

HISTORY_SUMMARY_SQL = CLEAN_HISTORY_CTE + """
SELECT count(*) AS records,
       round_even(avg(delay_rate) * 1e4, 0) / 1e4 AS mean_delay_rate,
       list_sort(list(DISTINCT year)) AS years,
       min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT airport) AS airports, count(DISTINCT carrier) AS carriers
FROM history
"""

MONTHLY_DELAY_RATE_SQL = CLEAN_HISTORY_CTE + """
, m AS (SELECT month, round_even(avg(delay_rate) * 1e4, 0) / 1e4 AS r FROM history GROUP BY month)
SELECT month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
       r AS mean_delay_rate, round_even(r * 100 * 10, 0) / 10 AS delay_rate_pct
FROM m
"""

PEAK_MONTHS_SQL = CLEAN_HISTORY_CTE + """
, m AS (SELECT month, round_even(avg(delay_rate) * 1e4, 0) / 1e4 AS r FROM history GROUP BY month),
p AS (SELECT month,
             ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS month_name,
             round_even(r * 100 * 10, 0) / 10 AS delay_rate_pct FROM m)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY delay_rate_pct DESC, month) AS rank, month, month_name,
         delay_rate_pct FROM p) WHERE rank <= 3
"""

CAUSE_TOTALS_SQL = CLEAN_HISTORY_CTE + """
, s AS (
  SELECT round_even(coalesce(sum(carrier_delay), 0) * 100, 0) / 100 AS c1,
         round_even(coalesce(sum(weather_delay), 0) * 100, 0) / 100 AS c2,
         round_even(coalesce(sum(nas_delay), 0) * 100, 0) / 100 AS c3,
         round_even(coalesce(sum(security_delay), 0) * 100, 0) / 100 AS c4,
         round_even(coalesce(sum(late_aircraft_delay), 0) * 100, 0) / 100 AS c5
  FROM history
),
rows AS (
  SELECT 1 AS position, 'carrier' AS cause, 'Airline operations' AS display_name, c1 AS minutes, c1+c2+c3+c4+c5 AS total FROM s
  UNION ALL SELECT 2, 'weather', 'Weather', c2, c1+c2+c3+c4+c5 FROM s
  UNION ALL SELECT 3, 'nas', 'Air traffic system', c3, c1+c2+c3+c4+c5 FROM s
  UNION ALL SELECT 4, 'security', 'Security', c4, c1+c2+c3+c4+c5 FROM s
  UNION ALL SELECT 5, 'late_aircraft', 'Late inbound aircraft', c5, c1+c2+c3+c4+c5 FROM s
),
shares AS (
  SELECT *, CASE WHEN total <> 0 THEN round_even(minutes / total * 100 * 10, 0) / 10 END AS share_pct
  FROM rows
)
SELECT position, cause, display_name, minutes, share_pct,
       coalesce(share_pct IS NOT NULL AND
                row_number() OVER (ORDER BY share_pct DESC NULLS LAST, position) = 1, false) AS is_leading
FROM shares
"""

TOP_AIRPORTS_SQL = CLEAN_HISTORY_CTE + """
, g AS (
  SELECT airport, airport_name, avg(delay_rate) AS r, sum(arr_flights) AS total_flights
  FROM history WHERE airport_name IS NOT NULL GROUP BY airport, airport_name
  HAVING sum(arr_flights) >= 50000
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY r DESC, total_flights DESC, airport, airport_name) AS rank,
         airport, airport_name, round_even(r * 1e4, 0) / 1e4 AS delay_rate,
         round_even(round_even(r * 1e4, 0) / 1e4 * 100 * 10, 0) / 10 AS delay_rate_pct,
         total_flights
  FROM g) WHERE rank <= 10
"""

TOP_CARRIERS_SQL = CLEAN_HISTORY_CTE + """
, g AS (
  SELECT carrier, carrier_name, avg(delay_rate) AS r, sum(arr_flights) AS total_flights
  FROM history WHERE carrier_name IS NOT NULL GROUP BY carrier, carrier_name
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY r DESC, carrier, carrier_name) AS rank,
         carrier, carrier_name, round_even(r * 1e4, 0) / 1e4 AS delay_rate,
         round_even(round_even(r * 1e4, 0) / 1e4 * 100 * 10, 0) / 10 AS delay_rate_pct,
         total_flights
  FROM g) WHERE rank <= 10
"""

SUGGEST_SCENARIOS_SQL = CLEAN_HISTORY_CTE + """
, g AS (
  SELECT carrier, airport, month, count(*) AS records, sum(arr_flights) AS arrivals,
         sum(arr_del15) / sum(arr_flights) AS rate
  FROM history GROUP BY carrier, airport, month
  HAVING sum(arr_flights) >= 1000 AND count(*) >= 2
),
low AS (SELECT 'Low' AS band, * FROM g WHERE rate < 0.16
        ORDER BY arrivals DESC, carrier, airport, month LIMIT 1),
medium AS (SELECT 'Medium' AS band, * FROM g WHERE rate >= 0.20 AND rate < 0.25
           ORDER BY abs(rate - 0.225), arrivals DESC, carrier, airport, month LIMIT 1),
high AS (SELECT 'High' AS band, * FROM g WHERE rate >= 0.28
         ORDER BY rate DESC, arrivals DESC, carrier, airport, month LIMIT 1)
SELECT band, carrier, airport, month, records, arrivals,
       round_even(rate * 100 * 10, 0) / 10 AS delay_rate_pct
FROM (SELECT * FROM low UNION ALL SELECT * FROM medium UNION ALL SELECT * FROM high)
"""

# One row per grain and key: the seven grains are written out as a union.
PROFILE_SUMS_CTE = CLEAN_HISTORY_CTE + """
, grains AS (
  SELECT 'CAM' AS grain, carrier, airport, month, * EXCLUDE (carrier, airport, month) FROM history
  UNION ALL SELECT 'CA', carrier, airport, NULL, * EXCLUDE (carrier, airport, month) FROM history
  UNION ALL SELECT 'AM', NULL, airport, month, * EXCLUDE (carrier, airport, month) FROM history
  UNION ALL SELECT 'CM', carrier, NULL, month, * EXCLUDE (carrier, airport, month) FROM history
  UNION ALL SELECT 'M', NULL, NULL, month, * EXCLUDE (carrier, airport, month) FROM history
  UNION ALL SELECT 'A', NULL, airport, NULL, * EXCLUDE (carrier, airport, month) FROM history
  UNION ALL SELECT 'C', carrier, NULL, NULL, * EXCLUDE (carrier, airport, month) FROM history
),
sums AS (
  SELECT grain, carrier, airport, month, count(*) AS records,
         list_sort(list(DISTINCT year)) AS years,
         coalesce(sum(arr_flights), 0) AS arrivals, coalesce(sum(arr_del15), 0) AS delayed,
         coalesce(sum(arr_cancelled), 0) AS cancelled, coalesce(sum(arr_diverted), 0) AS diverted,
         coalesce(sum(arr_delay), 0) AS delay_minutes,
         coalesce(sum(carrier_delay), 0) AS m1, coalesce(sum(weather_delay), 0) AS m2,
         coalesce(sum(nas_delay), 0) AS m3, coalesce(sum(security_delay), 0) AS m4,
         coalesce(sum(late_aircraft_delay), 0) AS m5
  FROM grains GROUP BY grain, carrier, airport, month
)
"""

HISTORY_PROFILES_SQL = PROFILE_SUMS_CTE + """
SELECT grain, carrier, airport, month, records, years, arrivals, delayed,
       CASE WHEN arrivals > 0 THEN round_even(delayed / arrivals * 1e4, 0) / 1e4 END AS delay_rate,
       CASE WHEN delayed > 0 THEN round_even(delay_minutes / delayed * 10, 0) / 10 END AS minutes_per_delay,
       CASE WHEN arrivals > 0 THEN round_even(cancelled / arrivals * 1e4, 0) / 1e4 END AS cancel_rate,
       CASE WHEN arrivals > 0 THEN round_even(diverted / arrivals * 1e4, 0) / 1e4 END AS diversion_rate
FROM sums
"""

CAUSE_BREAKDOWN_CTE = PROFILE_SUMS_CTE + """
, parts AS (
  SELECT grain, carrier, airport, month, m1 + m2 + m3 + m4 + m5 AS total,
         unnest([1, 2, 3, 4, 5]) AS position,
         unnest(['carrier', 'weather', 'nas', 'security', 'late_aircraft']) AS cause,
         unnest([m1, m2, m3, m4, m5]) AS raw_minutes
  FROM sums WHERE m1 + m2 + m3 + m4 + m5 > 0
),
breakdown AS (
  SELECT grain, carrier, airport, month, position, cause,
         round_even(raw_minutes * 10, 0) / 10 AS minutes,
         round_even(round_even(raw_minutes * 10, 0) / 10 / total * 100 * 10, 0) / 10 AS share_pct
  FROM parts
)
"""

HISTORY_CAUSE_BREAKDOWN_SQL = CAUSE_BREAKDOWN_CTE + "SELECT * FROM breakdown"

RANK_CAUSES_SQL = CAUSE_BREAKDOWN_CTE + """
, ranked AS (
  SELECT grain, carrier, airport, month,
         row_number() OVER (PARTITION BY grain, carrier, airport, month
                            ORDER BY share_pct DESC, position) AS rank,
         cause, share_pct
  FROM breakdown WHERE share_pct > 0
)
SELECT *, CASE rank WHEN 1 THEN 'primary' WHEN 2 THEN 'secondary' END AS role
FROM ranked WHERE rank <= 4
"""

ARRIVAL_MEDIANS_SQL = CLEAN_HISTORY_CTE + """
SELECT 'CAM' AS grain, carrier, airport, month, count(*) AS records,
       quantile_cont(arr_flights, 0.5) AS median_arrivals FROM history GROUP BY carrier, airport, month
UNION ALL SELECT 'CA', carrier, airport, NULL, count(*), quantile_cont(arr_flights, 0.5)
  FROM history GROUP BY carrier, airport
UNION ALL SELECT 'AM', NULL, airport, month, count(*), quantile_cont(arr_flights, 0.5)
  FROM history GROUP BY airport, month
UNION ALL SELECT 'CM', carrier, NULL, month, count(*), quantile_cont(arr_flights, 0.5)
  FROM history GROUP BY carrier, month
UNION ALL SELECT 'M', NULL, NULL, month, count(*), quantile_cont(arr_flights, 0.5)
  FROM history GROUP BY month
UNION ALL SELECT 'overall', NULL, NULL, NULL, count(*), quantile_cont(arr_flights, 0.5) FROM history
"""

HISTORY_TRAINING_PROFILE_SQL = CLEAN_HISTORY_CTE + """
, t AS (SELECT count(*) AS records, count(*) FILTER (WHERE is_delay_heavy = 1) AS positives,
               count(*) FILTER (WHERE is_delay_heavy = 0) AS negatives,
               count(DISTINCT carrier) AS dc, count(DISTINCT airport) AS da FROM history)
SELECT 'carrier' AS key_column, records, positives, negatives,
       CASE WHEN records > 0 THEN positives / records END AS positive_rate, dc AS distinct_values FROM t
UNION ALL
SELECT 'airport', records, positives, negatives,
       CASE WHEN records > 0 THEN positives / records END, da FROM t
"""

SPLIT_BY_TIME_SQL = CLEAN_HISTORY_CTE + """
SELECT carrier, airport, month, arr_flights, is_delay_heavy, period_date,
       CASE WHEN period_date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split
FROM history
WHERE carrier IS NOT NULL AND airport IS NOT NULL AND month IS NOT NULL
  AND arr_flights IS NOT NULL AND is_delay_heavy IS NOT NULL AND period_date IS NOT NULL
"""

BALANCE_CLASSES_SQL = CLEAN_HISTORY_CTE + """
, train AS (
  SELECT is_delay_heavy FROM history
  WHERE period_date < DATE '2025-01-01' AND arr_flights IS NOT NULL
),
c AS (SELECT is_delay_heavy, count(*) AS rows FROM train GROUP BY is_delay_heavy)
SELECT is_delay_heavy, rows,
       (SELECT sum(rows) FROM c) / ((SELECT count(*) FROM c) * rows) AS weight
FROM c
"""
