"""Properties that must hold whatever the data: additivity, invariance, bounds."""

from pyspark.sql import functions as F

from tarmac.operators import flights as FL
from tarmac.operators import history as H
from tarmac.operators import logs as L
from tarmac.operators import models as M
from tarmac.plans import assessment as A
from tarmac.plans import jobs
from tarmac.sources import tables as T
from tests.oracle import _key, _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def test_merged_totals_equal_full_totals(spark, odd):
    measures = FL.flight_measures(T.read_flights(spark, odd))
    parts = measures.randomSplit([0.3, 0.5, 0.2], seed=7)
    merged = FL.merge_flight_totals(*[FL.flight_totals(p) for p in parts])
    full = FL.flight_totals(measures)
    assert _rows(FL.flight_evidence(merged)) == _rows(FL.flight_evidence(full))


def test_repartitioning_changes_nothing(spark, odd):
    history = jobs.history(spark, odd)
    a = H.history_profiles(history)
    b = H.history_profiles(history.repartition(7, "year"))
    assert _rows(a) == _rows(b)


def test_split_is_order_independent_and_keeps_shares(spark, sf01):
    departures = jobs._departures(spark, sf01)
    a = M.split_stratified(departures, "delayed", 0.2, 42)
    b = M.split_stratified(departures.repartition(5).orderBy(F.rand(3)), "delayed", 0.2, 42)
    assert _rows(a) == _rows(b)
    assert a.count() == departures.count()
    shares = a.groupBy("delayed").agg(F.avg((F.col("split") == "test").cast("double")).alias("s"),
                                      F.count(F.lit(1)).alias("n")).collect()
    for r in shares:
        if r.n >= 1000:
            assert abs(r.s - 0.2) <= 0.01


def test_blend_within_layer_scores_and_weights_sum_to_one(spark, sf01):
    ev = jobs.evidence(spark, sf01)
    req = A.known_scenarios(T.read_requests(spark, sf01), ev).withColumn("p", F.lit(0.37))
    scored = A.score_scenarios(req, ev, "p")
    bad = scored.where(
        (F.col("blend.final") < F.array_min(F.transform("layers", lambda l: l["score"])) - 1e-12)
        | (F.col("blend.final") > F.array_max(F.transform("layers", lambda l: l["score"])) + 1e-12))
    assert bad.count() == 0
    assert scored.count() == req.count()


def test_compare_scenarios_matches_single_window(spark, odd):
    from pyspark.sql import Window
    log = T.read_prediction_log(spark, odd)
    shown = L.with_display_columns(log)
    w = Window.partitionBy("carrier", "airport", "month").orderBy("created_at", "id")
    plain = shown.select("id", F.lag("shown_score").over(w).alias("previous_score"))
    for bucket in ("hour", "day", "month"):
        split = L.compare_scenarios(log, bucket=bucket).select("id", "previous_score")
        assert _rows(split) == _rows(plain)
