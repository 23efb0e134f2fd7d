"""History queries against reference SQL, on the regular and the odd tables."""

import pytest

from tarmac.operators import history_sql as Q
from tarmac.plans import jobs
from tests.oracle import assert_same_rows

CASES = [
    ("clean_delay_history", jobs.clean_delay_history, Q.CLEAN_DELAY_HISTORY_SQL),
    ("history_summary", jobs.history_summary, Q.HISTORY_SUMMARY_SQL),
    ("monthly_delay_rate", jobs.monthly_delay_rate, Q.MONTHLY_DELAY_RATE_SQL),
    ("peak_months", jobs.peak_months, Q.PEAK_MONTHS_SQL),
    ("cause_totals", jobs.cause_totals, Q.CAUSE_TOTALS_SQL),
    ("top_airports", jobs.top_airports, Q.TOP_AIRPORTS_SQL),
    ("top_carriers", jobs.top_carriers, Q.TOP_CARRIERS_SQL),
    ("suggest_scenarios", jobs.suggest_scenarios, Q.SUGGEST_SCENARIOS_SQL),
    ("history_profiles", jobs.history_profiles, Q.HISTORY_PROFILES_SQL),
    ("history_cause_breakdown", jobs.history_cause_breakdown, Q.HISTORY_CAUSE_BREAKDOWN_SQL),
    ("rank_causes", jobs.rank_causes, Q.RANK_CAUSES_SQL),
    ("arrival_medians", jobs.arrival_medians, Q.ARRIVAL_MEDIANS_SQL),
    ("history_training_profile", jobs.history_training_profile, Q.HISTORY_TRAINING_PROFILE_SQL),
    ("split_by_time", jobs.split_by_time, Q.SPLIT_BY_TIME_SQL),
    ("balance_classes", jobs.balance_classes, Q.BALANCE_CLASSES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_history_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql)
