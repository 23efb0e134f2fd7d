"""Weather history and current-weather queries against reference SQL."""

import pytest

from tarmac.operators import weather_sql as Q
from tarmac.plans import jobs
from tarmac.streaming import runs
from tests.oracle import assert_same_rows

CASES = [
    ("clean_weather_observations", jobs.clean_weather_observations, Q.CLEAN_WEATHER_OBSERVATIONS_SQL),
    ("build_weather_profiles", jobs.build_weather_profiles, Q.BUILD_WEATHER_PROFILES_SQL),
    ("resolve_stations", jobs.resolve_stations, Q.RESOLVE_STATIONS_SQL),
    ("weather_context", jobs.weather_context, Q.WEATHER_CONTEXT_SQL),
    ("weather_pressure", jobs.weather_pressure, Q.WEATHER_PRESSURE_SQL),
    ("parse_metar_payloads", jobs.parse_metar_payloads, Q.PARSE_METAR_PAYLOADS_SQL),
    ("report_risk", jobs.report_risk, Q.REPORT_RISK_SQL),
    ("report_risk_stream", runs.report_risk_stream, Q.REPORT_RISK_SQL),
    ("latest_station_reports", runs.latest_station_reports, Q.LATEST_STATION_REPORTS_SQL),
    ("current_weather", jobs.current_weather, Q.CURRENT_WEATHER_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_weather_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), folder, sql, tol=1e-7)
