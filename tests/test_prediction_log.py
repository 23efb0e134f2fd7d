"""The batch job that logs assessments, over the real steps, and the log it appends to."""

import pytest

from tarmac.operators import models as M
from tarmac.plans import jobs
from tarmac.sources import sinks, tables


def test_each_request_is_logged_once_however_often_the_job_runs(spark, odd, tmp_path, monkeypatch):
    split = M.split_by_time(jobs.history(spark, odd))
    small = M.train_monthly_model(split.where("split = 'train'"), num_trees=2, max_depth=3)
    monkeypatch.setattr(jobs, "fit_monthly_model", lambda *_: small)
    path = tables.table_path(str(tmp_path), "prediction_log")
    # Made-up log rows of an older kind, without the final score; one has the id of a request.
    requests = [r.request_id for r in jobs.predict_delay(spark, odd).select("request_id").collect()]
    spark.createDataFrame([(requests[0], "QA", "QZV", 3, 50, 1, "High Delay Risk", 0.7)],
                          "id long, carrier string, airport string, month int, arr_flights int, prediction int, "
                          "prediction_label string, delay_probability double").write.parquet(path)
    for _ in range(2):
        jobs.log_assessments(spark, odd, path)
    log = tables.read_prediction_log(spark, str(tmp_path))
    assert sorted(r.id for r in log.collect()) == sorted(requests)
    kept = log.where(log.id == requests[0]).first()
    assert (kept.carrier, kept.final_risk_score) == ("QA", None)
    assert log.where("final_risk_score IS NULL").count() == 1


def test_rows_of_a_cut_off_run_are_not_added_again(spark, tmp_path):
    path = str(tmp_path / "log")
    rows = spark.range(10).selectExpr(
        "id", "'QA' carrier", "'QZV' airport", "3 month", "5L arr_flights", "1.0D prediction", "'x' prediction_label",
        "0.5D delay_probability", "0.5D final_risk_score", "timestamp'2025-03-01 10:00:00' created_at")
    sinks.append_predictions(rows.where("id < 4"), path)  # what the first attempt left
    sinks.append_predictions(rows, path)
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == list(range(10))


@pytest.mark.parametrize("most", [1, 700, 5000])
def test_training_samples_have_the_exact_size(spark, most):
    """Made-up rows, most of them equal to thousands of others."""
    rows = spark.range(40_000).selectExpr("if(id < 39000, 0, id % 50) AS a", "'x' AS b")
    found = M.bounded(rows, most)
    taken = sorted(map(tuple, found.collect()))
    assert len(taken) == most and found.columns == ["a", "b"]
    assert taken == sorted(map(tuple, M.bounded(rows.repartition(7), most).collect()))
    assert most < 5000 or 0.95 < sum(a == 0 for a, _ in taken) / most < 1
    assert M.bounded(rows, 40_000).count() == 40_000
