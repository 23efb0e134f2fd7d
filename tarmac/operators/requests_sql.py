"""Reference SQL (DuckDB dialect) for request validation and history context."""

from tarmac.functions.text import _digit_table
from tarmac.operators.history_sql import CLEAN_HISTORY_CTE, PROFILE_SUMS_CTE

_DIGITS_FROM, _DIGITS_TO = _digit_table()

# Earliest copy of each request, normalised, with its first validation error.
VALIDATED_CTE = """
, firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn
    FROM scenario_requests) WHERE rn = 1
),
norm AS (
  SELECT request_id, received_at, session_id, arr_flights,
         carrier AS raw_carrier, airport AS raw_airport, month AS raw_month,
         upper(regexp_replace(carrier, '^\\s+|\\s+$', '', 'g')) AS carrier,
         upper(regexp_replace(airport, '^\\s+|\\s+$', '', 'g')) AS airport,
         regexp_replace(month, '^\\s+|\\s+$', '', 'g') AS month_text
  FROM firsts
),
parsed AS (
  SELECT *, regexp_matches(month_text, '^[+-]?\\p{Nd}+$') AS month_ok,
         CASE WHEN regexp_matches(month_text, '^[+-]?\\p{Nd}+$')
              THEN TRY_CAST(translate(month_text, 'DIGITS_FROM', 'DIGITS_TO') AS INTEGER) END AS month
  FROM norm
),
validated AS (
  SELECT request_id, received_at, session_id, arr_flights, carrier, airport, month,
         CASE WHEN raw_carrier IS NULL OR raw_airport IS NULL OR raw_month IS NULL
                   OR raw_carrier = '' OR raw_airport = '' OR raw_month = '' THEN 'missing_fields'
              WHEN NOT month_ok THEN 'invalid_month'
              WHEN month IS NULL OR month NOT BETWEEN 1 AND 12 THEN 'month_out_of_range'
              WHEN length(carrier) NOT IN (2, 3) THEN 'invalid_carrier'
              WHEN length(airport) <> 3 THEN 'invalid_airport'
         END AS error
  FROM parsed
),
accepted AS (SELECT * FROM validated WHERE error IS NULL)
""".replace("DIGITS_FROM", _DIGITS_FROM).replace("DIGITS_TO", _DIGITS_TO)

VALIDATE_SCENARIOS_SQL = """WITH dummy AS (SELECT 1)""" + VALIDATED_CTE + """
SELECT request_id, received_at, carrier, airport, month, error FROM validated
"""

CHECKED_CTE = VALIDATED_CTE + """
, checked AS (
  SELECT a.*, a.carrier IN (SELECT carrier FROM history) AS carrier_known,
         a.airport IN (SELECT airport FROM history) AS airport_known
  FROM accepted a
),
known AS (SELECT * FROM checked WHERE carrier_known AND airport_known)
"""

CHECK_KNOWN_CODES_SQL = CLEAN_HISTORY_CTE + CHECKED_CTE + """
SELECT request_id, carrier, airport, month, carrier_known, airport_known,
       list_filter([CASE WHEN NOT carrier_known THEN 'unknown_carrier' END,
                    CASE WHEN NOT airport_known THEN 'unknown_airport' END], lambda x: x IS NOT NULL) AS errors
FROM checked
"""

# Profiles per grain, then the first grain present for each request.
CONTEXT_CTE = PROFILE_SUMS_CTE + CHECKED_CTE + """
, profiles AS (
  SELECT grain, carrier, airport, month, records, arrivals, delayed,
         round_even(delayed / arrivals * 1e4, 0) / 1e4 AS delay_rate,
         CASE WHEN delayed > 0 THEN round_even(delay_minutes / delayed * 10, 0) / 10 END AS minutes_per_delay,
         round_even(cancelled / arrivals * 1e4, 0) / 1e4 AS cancel_rate,
         round_even(diverted / arrivals * 1e4, 0) / 1e4 AS diversion_rate
  FROM sums
),
candidates AS (
  SELECT r.request_id, p.*, CASE p.grain WHEN 'CAM' THEN 1 WHEN 'CA' THEN 2 WHEN 'AM' THEN 3
                                          WHEN 'CM' THEN 4 ELSE 5 END AS priority
  FROM accepted r JOIN profiles p ON
       (p.grain = 'CAM' AND p.carrier = r.carrier AND p.airport = r.airport AND p.month = r.month)
    OR (p.grain = 'CA' AND p.carrier = r.carrier AND p.airport = r.airport)
    OR (p.grain = 'AM' AND p.airport = r.airport AND p.month = r.month)
    OR (p.grain = 'CM' AND p.carrier = r.carrier AND p.month = r.month)
    OR (p.grain = 'M' AND p.month = r.month)
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY priority) AS rn
                 FROM candidates) WHERE rn = 1
),
context AS (
  SELECT a.request_id, a.carrier, a.airport, a.month, b.grain AS context_grain, b.records,
         b.arrivals, b.delayed, b.delay_rate, b.minutes_per_delay, b.cancel_rate, b.diversion_rate
  FROM accepted a LEFT JOIN best b USING (request_id)
)
"""

HISTORY_CONTEXT_SQL = CONTEXT_CTE + """
SELECT request_id, context_grain, records, arrivals, delayed, delay_rate, minutes_per_delay,
       cancel_rate, diversion_rate FROM context
"""

GRADE_RELIABILITY_SQL = CONTEXT_CTE + """
SELECT request_id, context_grain, records, arrivals,
       CASE WHEN context_grain IS NULL THEN 'No historical match'
            WHEN records >= 3 AND arrivals >= 500 THEN 'Strong'
            WHEN records >= 2 OR arrivals >= 200 THEN 'Moderate'
            ELSE 'Limited' END AS reliability
FROM context
"""

HISTORY_BASELINES_SQL = CONTEXT_CTE + """
SELECT c.request_id, coalesce(e.records, 0) AS exact_records, e.delay_rate AS exact_delay_rate,
       m.delay_rate AS month_delay_rate, a.delay_rate AS airport_delay_rate,
       cr.delay_rate AS carrier_delay_rate,
       round_even((c.delay_rate - m.delay_rate) * 1e4, 0) / 1e4 AS rate_vs_month
FROM context c
LEFT JOIN profiles e ON e.grain = 'CAM' AND e.carrier = c.carrier AND e.airport = c.airport AND e.month = c.month
LEFT JOIN profiles m ON m.grain = 'M' AND m.month = c.month
LEFT JOIN profiles a ON a.grain = 'A' AND a.airport = c.airport
LEFT JOIN profiles cr ON cr.grain = 'C' AND cr.carrier = c.carrier
"""

ESTIMATE_ARRIVALS_SQL = CLEAN_HISTORY_CTE + CHECKED_CTE + """
, med AS (
  SELECT 1 AS priority, 'CAM' AS grain, carrier, airport, month, quantile_cont(arr_flights, 0.5) AS m
    FROM history GROUP BY carrier, airport, month
  UNION ALL SELECT 2, 'CA', carrier, airport, NULL, quantile_cont(arr_flights, 0.5) FROM history GROUP BY carrier, airport
  UNION ALL SELECT 3, 'AM', NULL, airport, month, quantile_cont(arr_flights, 0.5) FROM history GROUP BY airport, month
  UNION ALL SELECT 4, 'CM', carrier, NULL, month, quantile_cont(arr_flights, 0.5) FROM history GROUP BY carrier, month
  UNION ALL SELECT 5, 'M', NULL, NULL, month, quantile_cont(arr_flights, 0.5) FROM history GROUP BY month
  UNION ALL SELECT 6, 'overall', NULL, NULL, NULL, quantile_cont(arr_flights, 0.5) FROM history
),
hits AS (
  SELECT k.request_id, med.grain, med.m, med.priority FROM known k JOIN med ON
       (med.priority = 1 AND med.carrier = k.carrier AND med.airport = k.airport AND med.month = k.month)
    OR (med.priority = 2 AND med.carrier = k.carrier AND med.airport = k.airport)
    OR (med.priority = 3 AND med.airport = k.airport AND med.month = k.month)
    OR (med.priority = 4 AND med.carrier = k.carrier AND med.month = k.month)
    OR (med.priority = 5 AND med.month = k.month)
    OR med.priority = 6
),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY priority) AS rn
                        FROM hits) WHERE rn = 1)
SELECT k.request_id,
       CASE WHEN k.arr_flights IS NOT NULL AND k.arr_flights <> 0 THEN k.arr_flights
            WHEN b.grain IS NOT NULL THEN greatest(1, CAST(round_even(b.m, 0) AS BIGINT))
            ELSE 1 END AS arr_flights,
       CASE WHEN k.arr_flights IS NOT NULL AND k.arr_flights <> 0 THEN 'supplied'
            WHEN b.grain IS NOT NULL THEN b.grain ELSE 'default' END AS source_grain
FROM known k LEFT JOIN best b USING (request_id)
"""

MATCHED_RECORDS_SQL = CONTEXT_CTE + """
, hits AS (
  SELECT c.request_id, h.*
  FROM context c JOIN history h ON
       (c.context_grain = 'CAM' AND h.carrier = c.carrier AND h.airport = c.airport AND h.month = c.month)
    OR (c.context_grain = 'CA' AND h.carrier = c.carrier AND h.airport = c.airport)
    OR (c.context_grain = 'AM' AND h.airport = c.airport AND h.month = c.month)
    OR (c.context_grain = 'CM' AND h.carrier = c.carrier AND h.month = c.month)
    OR (c.context_grain = 'M' AND h.month = c.month)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY year DESC, month DESC, carrier, airport) AS rank FROM hits
)
SELECT request_id, rank, year, month, carrier, carrier_name, airport, airport_name,
       CAST(round_even(arr_flights, 0) AS BIGINT) AS arrivals,
       CAST(round_even(arr_del15, 0) AS BIGINT) AS delayed_arrivals,
       round_even(delay_rate * 1e4, 0) / 1e4 AS delay_rate
FROM ranked WHERE rank <= 8
"""
