"""Combined evidence queries against reference SQL."""

import pytest

from tarmac.plans import assessment_sql as Q
from tarmac.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    ("compare_to_baseline", jobs.compare_to_baseline, Q.COMPARE_TO_BASELINE_SQL),
    ("airport_month_scorecard", jobs.airport_month_scorecard, Q.AIRPORT_MONTH_SCORECARD_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_assessment_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, tol=1e-7)
