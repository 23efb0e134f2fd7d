"""Models: reloading, unseen codes, planted signal, weights and encodings."""

from pyspark.sql import functions as F

from tarmac.operators import models as M
from tarmac.plans import jobs


def test_monthly_model_reloads_with_identical_predictions(spark, sf01, tmp_path):
    split = M.split_by_time(jobs.history(spark, sf01))
    train = split.where("split = 'train'")
    model = M.train_monthly_model(train, num_trees=5, max_depth=6)
    path = str(tmp_path / "model")
    model.write().save(path)
    from pyspark.ml import PipelineModel
    again = PipelineModel.load(path)
    test = split.where("split = 'test'")
    a = M.score(model, test).select("probability_1").collect()
    b = M.score(again, test).select("probability_1").collect()
    assert a == b


def test_unseen_codes_score_without_error(spark, sf01):
    split = M.split_by_time(jobs.history(spark, sf01))
    model = M.train_monthly_model(split.where("split = 'train'"), num_trees=3, max_depth=4)
    new = spark.createDataFrame([("ZZ", "QQQ", 7, 1200.0)],
                                "carrier string, airport string, month int, arr_flights double")
    out = M.predict_delay(model, new).first()
    assert 0.0 <= out.delay_probability <= 1.0
    assert out.raw_label in ("High Delay Risk", "Lower Delay Risk")


def test_forest_finds_planted_signal(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 2 == 0, "AA").otherwise("BB").alias("carrier"),
        F.concat(F.lit("A"), (F.col("id") % 5).cast("string"), F.lit("X")).alias("airport"),
        (F.col("id") % 12 + 1).cast("int").alias("month"),
        (F.col("id") % 97 * 10.0).alias("arr_flights"))
    rows = rows.withColumn("is_delay_heavy", ((F.col("carrier") == "AA") & (F.col("month") > 6)).cast("int"))
    train, test = rows.randomSplit([0.8, 0.2], seed=1)
    model = M.train_monthly_model(train, num_trees=10, max_depth=5)
    scored = M.score(model, test)
    auc = M.evaluate(scored, "is_delay_heavy", "probability_1", "prediction").first().roc_auc
    assert auc > 0.95


def test_forest_input_is_dealt_by_its_size(spark, monkeypatch):
    rows = spark.range(3000).select(
        F.format_string("C%d", F.col("id") % 3).alias("carrier"), F.format_string("A%d", F.col("id") % 500).alias("airport"),
        (F.col("id") % 12 + 1).cast("int").alias("month"), F.col("id").cast("double").alias("arr_flights"), (F.col("id") % 2).cast("int").alias("is_delay_heavy"))
    assert M.forest_partitions(rows, M.MONTHLY_CATEGORICAL, M.MONTHLY_NUMERIC, 2) == M.TRAINING_PARTITIONS
    monkeypatch.setattr(M, "MAX_TASK_NUMBERS", 12_000)
    dealt = []
    monkeypatch.setattr(M, "dealt", lambda df, *n, deal=M.dealt: dealt.append(deal(df, *n)) or dealt[-1])
    M.train_monthly_model(rows, num_trees=2, max_depth=2)
    sizes = [r["count"] for r in dealt[0].groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) * 507 < 2 * 12_000 and sum(sizes) == 3000


def test_class_weights_balance(spark):
    df = spark.createDataFrame([(1,)] * 30 + [(0,)] * 10, "y int")
    got = {r.y: (r.rows, r.weight) for r in M.balance_classes(df, "y").collect()}
    assert got == {1: (30, 40 / 60), 0: (10, 40 / 20)}


def test_encode_features_slots_and_scaling(spark, sf01):
    enc = M.encode_features(M.split_by_time(jobs.history(spark, sf01)))
    train = enc.where("split = 'train'")
    stats = train.agg(F.avg("month_scaled").alias("m"), F.stddev_pop("month_scaled").alias("s")).first()
    assert abs(stats.m) < 1e-9 and abs(stats.s - 1) < 1e-9
    slots = train.select("carrier", "carrier_slot").distinct().orderBy("carrier").collect()
    assert [r.carrier_slot for r in slots] == list(range(len(slots)))
    assert train.where(F.col("carrier_slot").isNull()).count() == 0


def test_departure_feature_names(spark, sf01):
    model = M.train_departure_forest(
        jobs._departures(spark, sf01).limit(3000), num_trees=3, max_depth=4)
    names = M.feature_names(model, M.DEPARTURE_CATEGORICAL, M.DEPARTURE_NUMERIC)
    assert names[-3:] == ["dep_hour", "day_of_week", "distance"]
    assert all("=" in n for n in names[:-3])
    assert len(names) == model.stages[-1].numFeatures
    top = M.top_features(spark, model, k=5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]


def test_departures_are_split_and_scored_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).select(
        *[F.format_string("%s%d", F.lit(c[0]), F.col("id") % 7).alias(c) for c in M.DEPARTURE_CATEGORICAL],
        *[(F.col("id") % 11 + i).cast("double").alias(c) for i, c in enumerate(M.DEPARTURE_NUMERIC)], (F.col("id") % 3 == 0).cast("int").alias("delayed"))
    split = M.split_stratified(rows.mapInArrow(counted, rows.schema), "delayed")
    assert seen.value == 1000
    model = M.train_departure_baseline(split.where("split = 'train'"), max_iter=5)
    assert seen.value == 3000  # counted, then read into memory
    metrics = jobs._metrics(model, split, "delayed", M.DEPARTURE_NUMERIC).first()
    assert seen.value == 5000 and metrics.train_rows + metrics.test_rows == 1000


def test_metrics_score_equal_departures_once(spark, monkeypatch):
    rows = spark.range(3000).select(
        *[F.format_string("%s%d", F.lit(c[0]), F.col("id") % 5).alias(c) for c in M.DEPARTURE_CATEGORICAL],
        *[(F.col("id") % 10 + i).cast("int").alias(c) for i, c in enumerate(M.DEPARTURE_NUMERIC)],
        (F.col("id") % 30 < F.col("id") % 10 * 3).cast("int").alias("delayed"),
        F.when(F.col("id") < 2000, "train").otherwise("test").alias("split"))
    model = M.train_departure_forest(rows.where("split = 'train'"), num_trees=3, max_depth=3)
    plain = M.evaluate(M.score(model, rows.where("split = 'test'"), M.DEPARTURE_NUMERIC), "delayed", "probability_1", "prediction").first()
    scored = []
    monkeypatch.setattr(M, "score", lambda m, df, *a, real=M.score: scored.append(df.count()) or real(m, df, *a))
    got = jobs._metrics(model, rows, "delayed", M.DEPARTURE_NUMERIC).first()
    assert scored == [10]
    assert (got.train_rows, got.test_rows) == (2000, 1000) and plain.rows == 1000
    assert abs(got.accuracy - plain.accuracy) < 1e-12 and abs(got.roc_auc - plain.roc_auc) < 1e-12
