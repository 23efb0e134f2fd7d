"""Reference SQL (DuckDB dialect) for the prediction-log queries."""

SHOWN_CTE = """
WITH shown AS (
  SELECT *, 'PRED-' || CAST(id AS VARCHAR) AS record_id, carrier || ' @ ' || airport AS route,
         coalesce(final_risk_score, delay_probability) AS shown_score,
         delay_probability AS model_delay_probability,
         CAST(round_even(greatest(delay_probability, 1 - delay_probability) * 100, 0) AS INTEGER) AS confidence
  FROM prediction_log
)
"""

RECENT_PREDICTIONS_SQL = SHOWN_CTE + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank, id, record_id, route,
         carrier, airport, month, prediction, prediction_label, shown_score,
         model_delay_probability, final_risk_score, confidence, created_at
  FROM shown) WHERE rank <= 50
"""

SEARCH_PREDICTION_LOG_SQL = SHOWN_CTE + """
SELECT id, record_id, route, carrier, airport, month, prediction, prediction_label, shown_score,
       model_delay_probability, final_risk_score, confidence, created_at
FROM shown
WHERE (contains(lower(record_id), 'a') OR contains(lower(route), 'a')
       OR contains(lower(carrier), 'a') OR contains(lower(airport), 'a'))
  AND (created_at IS NULL OR created_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 30 DAY)
"""

LOGGED_AIRPORTS_SQL = "SELECT DISTINCT airport FROM prediction_log ORDER BY airport"

COMPARE_SCENARIOS_SQL = SHOWN_CTE + """
, prev AS (
  SELECT id, carrier, airport, month, created_at, shown_score,
         lag(shown_score) OVER (PARTITION BY carrier, airport, month ORDER BY created_at, id) AS previous_score
  FROM shown
)
SELECT *, (shown_score - previous_score) * 100 AS delta_pp,
       CASE WHEN previous_score IS NULL THEN NULL
            WHEN (shown_score - previous_score) * 100 >= 0 THEN 'increase' ELSE 'decrease' END AS direction
FROM prev
"""
