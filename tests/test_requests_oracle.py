"""Request validation and history context against reference SQL."""

import pytest

from tarmac.operators import requests_sql as Q
from tarmac.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    ("validate_scenarios", jobs.validate_scenarios, Q.VALIDATE_SCENARIOS_SQL),
    ("check_known_codes", jobs.check_known_codes, Q.CHECK_KNOWN_CODES_SQL),
    ("history_context", jobs.history_context, Q.HISTORY_CONTEXT_SQL),
    ("grade_reliability", jobs.grade_reliability, Q.GRADE_RELIABILITY_SQL),
    ("history_baselines", jobs.history_baselines, Q.HISTORY_BASELINES_SQL),
    ("estimate_arrivals", jobs.estimate_arrivals, Q.ESTIMATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_requests_match_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matched_records_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    # Rank ties between repeated history rows are interchangeable, so compare
    # the multiset of listed rows per request rather than rank by rank.
    cols = ["request_id", "year", "month", "carrier", "carrier_name", "airport", "airport_name",
            "arrivals", "delayed_arrivals", "delay_rate"]
    assert_same_rows(jobs.matched_records(spark, folder), folder, Q.MATCHED_RECORDS_SQL,
                     columns=cols)
