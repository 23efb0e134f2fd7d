"""Prediction-log queries against reference SQL."""

import pytest

from tarmac.operators import logs_sql as Q
from tarmac.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    ("recent_predictions", jobs.recent_predictions, Q.RECENT_PREDICTIONS_SQL),
    ("search_prediction_log", jobs.search_prediction_log, Q.SEARCH_PREDICTION_LOG_SQL),
    ("logged_airports", jobs.logged_airports, Q.LOGGED_AIRPORTS_SQL),
    ("compare_scenarios", jobs.compare_scenarios, Q.COMPARE_SCENARIOS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_logs_match_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
