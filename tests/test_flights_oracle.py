"""Flight queries against reference SQL."""

import pytest

from tarmac.operators import flights_sql as Q
from tarmac.plans import jobs
from tarmac.streaming import runs
from tests.oracle import assert_same_rows

CASES = [
    ("flight_measures", jobs.flight_measures, Q.FLIGHT_MEASURES_SQL),
    ("flight_totals", jobs.flight_totals, Q.FLIGHT_TOTALS_SQL),
    ("build_flight_evidence", jobs.build_flight_evidence, Q.BUILD_FLIGHT_EVIDENCE_SQL),
    ("flight_evidence_stream", runs.flight_evidence_stream, Q.BUILD_FLIGHT_EVIDENCE_SQL),
    ("flight_context", jobs.flight_context, Q.FLIGHT_CONTEXT_SQL),
    ("flight_risk", jobs.flight_risk, Q.FLIGHT_RISK_SQL),
    ("departure_features", jobs.departure_features, Q.DEPARTURE_FEATURES_SQL),
    ("departure_training_profile", jobs.departure_training_profile, Q.DEPARTURE_TRAINING_PROFILE_SQL),
    ("route_exposure", jobs.route_exposure, Q.ROUTE_EXPOSURE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_flights_match_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, tol=1e-7)
