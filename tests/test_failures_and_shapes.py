"""Jobs that must fail loudly, and shapes that must hold."""

import pytest
from pyspark.sql import functions as F

from tarmac.operators import history as H
from tarmac.operators import models as M
from tarmac.plans import jobs
from tarmac.sources import tables as T


def test_missing_input_column_is_named(spark, sf01):
    raw = T.read_table(spark, sf01, "delay_causes").drop("arr_del15")
    with pytest.raises(ValueError, match="arr_del15"):
        H.clean_delay_history(raw)


def test_time_split_fails_when_a_side_is_empty(spark, sf01):
    history = jobs.history(spark, sf01).where(F.col("year") < 2025)
    with pytest.raises(ValueError, match="test side is empty"):
        M.split_by_time(history)


def test_analysis_keeps_every_request_once(spark, odd):
    df = jobs.analyze_scenarios(spark, odd).cache()
    raw = T.read_requests(spark, odd)
    assert df.count() == raw.select("request_id").distinct().count()
    assert df.select("request_id").distinct().count() == df.count()
    rejected = df.where(F.col("error").isNotNull())
    assert rejected.where(F.col("label").isNotNull() | F.col("prediction").isNotNull()).count() == 0
    accepted = df.where(F.col("error").isNull())
    assert accepted.where(F.col("label").isNull() | F.col("delay_probability").isNull()).count() == 0
    assert accepted.where((F.col("delay_probability") < 0) | (F.col("delay_probability") > 1)).count() == 0
    df.unpersist()
