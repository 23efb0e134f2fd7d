"""Delay classifiers with Spark ML: splits, encoding, weights, training and metrics.

Fitting uses Spark ML's distributed tree and logistic-regression trainers;
only fitted-model metadata (labels, importances) and one-row metrics reach
the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.config import HIGH_RISK, LOWER_RISK
from tarmac.functions import round_half_even
from tarmac.sources.tables import select_named

MONTHLY_CATEGORICAL = ("carrier", "airport")
MONTHLY_NUMERIC = ("month", "arr_flights")
MONTHLY_LABEL = "is_delay_heavy"
DEPARTURE_CATEGORICAL = ("airline", "origin", "destination")
DEPARTURE_NUMERIC = ("dep_hour", "day_of_week", "distance")
DEPARTURE_LABEL = "delayed"


def split_by_time(history: DataFrame, cutoff: str = "2025-01-01") -> DataFrame:
    """Training rows before ``cutoff`` and test rows from it on.

    Requires the four features, the label and ``period_date``; rows with a
    null in any are dropped. Fails when either side is empty.
    """
    cols = (*MONTHLY_CATEGORICAL, *MONTHLY_NUMERIC, MONTHLY_LABEL, "period_date")
    df = select_named(history, cols, "history").dropna(subset=list(cols))
    out = df.withColumn("split", F.when(F.col("period_date") < F.lit(cutoff).cast("date"),
                                        "train").otherwise("test"))
    sides = {r["split"]: r["n"] for r in out.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    for side in ("train", "test"):
        if not sides.get(side):
            raise ValueError(f"split_by_time: the {side} side is empty (cutoff {cutoff})")
    return out


def split_stratified(df: DataFrame, label: str, test_fraction: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """Seeded train/test split that keeps each class's share.

    Each row gets a uniform number from a seeded hash of its content, so the
    split does not depend on row order or partitioning. Per class, the rows
    below that class's ``test_fraction`` quantile of the number go to test;
    the quantile is a partial aggregate and only one cut per class (a
    handful of rows) is broadcast back.
    """
    u = (F.abs(F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))) % F.lit(1 << 52)) \
        / F.lit(float(1 << 52))
    scored = df.withColumn("_u", u)
    cuts = scored.groupBy(label).agg(
        F.percentile_approx("_u", test_fraction, 100000).alias("_cut"))
    # Found once: each later pass over the split would look for them again.
    cuts = df.sparkSession.createDataFrame(cuts.collect(), cuts.schema)
    out = scored.join(F.broadcast(cuts), on=label, how="left")
    split = F.when(F.col("_u") <= F.col("_cut"), "test").otherwise("train")
    return out.select(*df.columns, split.alias("split"))


def _training_stats(train: DataFrame, numeric) -> dict:
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in numeric],
                    *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in numeric}


def encode_features(split: DataFrame) -> DataFrame:
    """Slots for training carriers and airports, numerics standardised on training rows.

    Slots number the sorted distinct training codes from 0; unseen codes get
    a null slot (an all-zero one-hot). Scaling uses the training mean and
    population deviation, and only centres when the deviation is 0.
    """
    train = split.where(F.col("split") == "train")
    out = split
    for c in MONTHLY_CATEGORICAL:
        slots = (train.select(c).distinct()
                 .withColumn(f"{c}_slot", (F.row_number().over(Window.orderBy(c)) - 1).cast("int"))
                 .withColumnRenamed(c, f"_slot_{c}"))
        out = out.join(F.broadcast(slots), F.col(c) == F.col(f"_slot_{c}"), "left").drop(f"_slot_{c}")
    stats = _training_stats(train, MONTHLY_NUMERIC)
    for c, (mean, std) in stats.items():
        centred = F.col(c) - F.lit(mean)
        out = out.withColumn(f"{c}_scaled", centred / F.lit(std) if std else centred)
    return out.select("split", "carrier", "airport", "month", "arr_flights", MONTHLY_LABEL,
                      "carrier_slot", "airport_slot", "month_scaled", "arr_flights_scaled")


def balance_classes(train: DataFrame, label: str) -> DataFrame:
    """Weight per label value: total rows / (label values present x rows of the value)."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return counts.select(
        label, "rows",
        (F.sum("rows").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("rows")))
        .alias("weight"))


def with_class_weights(train: DataFrame, label: str, weight_col: str = "weight") -> DataFrame:
    weights = balance_classes(train, label).select(label, F.col("weight").alias(weight_col))
    # One row per label value: a proven-tiny side.
    return train.join(F.broadcast(weights), on=label, how="left")


# Tree bagging follows partitions and row order, so training inputs are always dealt alike.
TRAINING_PARTITIONS = 16
# Labelled rows that a departure model is fitted on at most.
MAX_TRAINING_ROWS = 100_000
# Numbers (4 bytes each, read twice in a pass) that one task of a forest's training holds at most, roughly.
MAX_TASK_NUMBERS = 12_000_000


def dealt(df: DataFrame, partitions: int = TRAINING_PARTITIONS) -> DataFrame:
    """The rows in an order and partitioning that depend on their values alone."""
    return df.repartition(partitions, *df.columns).sortWithinPartitions(*df.columns)


def forest_partitions(df: DataFrame, categorical, numeric, num_trees: int) -> int:
    """Partitions to train a forest on, so that a task's share stays the same size as rows and codes grow.

    Training holds one number per feature for each row, thus one per known code, and two per tree.
    """
    rows, *codes = df.agg(F.count(F.lit(1)), *[F.approx_count_distinct(c) for c in categorical]).first()
    width = sum(codes) + len(numeric) + 2 * num_trees
    return max(TRAINING_PARTITIONS, math.ceil(rows * width / MAX_TASK_NUMBERS))


def bounded(df: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Exactly ``max_rows`` rows, or all if there are fewer; the same ones however the rows are dealt.

    Equal rows are counted and numbered, which gives each row a key of its own. The
    rows whose key has the least hashes are taken: a threshold leaves a few more than
    asked for, and only those are put in order.
    """
    total = df.count()
    if total <= max_rows:
        return df
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    # Copies are numbered in blocks, so that no row holds a long list.
    blocks = groups.withColumn("_from", F.explode(F.expr("sequence(0L, _n - 1, 10000L)")))
    rows = blocks.withColumn("_copy", F.explode(F.expr("sequence(_from, least(_n, _from + 10000) - 1)")))
    share = min(1.0, (max_rows + 10 * max_rows**0.5 + 100) / total)  # ten deviations above
    hashed = rows.withColumn("_hash", F.xxhash64(*df.columns, "_copy")).where(F.col("_hash") < min(int(share * 2**64), 2**64 - 1) - 2**63)
    return hashed.orderBy("_hash", *df.columns, "_copy").limit(max_rows).select(*df.columns)


def feature_pipeline(categorical, numeric, prefix: str = "") -> list:
    """One-hot codes (sorted training values; unseen codes all zero) and
    standardised numerics, assembled into ``features``."""
    idx = [f"{prefix}{c}_idx" for c in categorical]
    ohe = [f"{prefix}{c}_ohe" for c in categorical]
    return [
        StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                      stringOrderType="alphabetAsc"),
        # The indexer puts unseen codes in one extra last category; dropping the
        # last slot leaves them all zero.
        OneHotEncoder(inputCols=idx, outputCols=ohe, dropLast=True),
        VectorAssembler(inputCols=list(numeric), outputCol=f"{prefix}numeric_raw"),
        StandardScaler(inputCol=f"{prefix}numeric_raw", outputCol=f"{prefix}numeric",
                       withMean=True, withStd=True),
        VectorAssembler(inputCols=[*ohe, f"{prefix}numeric"], outputCol="features"),
    ]


def forest(label: str, num_trees: int = 200, max_depth: int = 20, min_instances: int = 1,
           seed: int = 42, weight_col: str | None = None,
           node_memory_mb: int = 256) -> RandomForestClassifier:
    """A random forest; ``node_memory_mb`` bounds the split statistics one
    pass over the data gathers, so a larger budget means fewer passes per
    tree level (the trees themselves do not change)."""
    rf = RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=num_trees,
                                maxDepth=max_depth, minInstancesPerNode=min_instances, seed=seed,
                                cacheNodeIds=True, maxMemoryInMB=node_memory_mb)
    if weight_col:
        rf = rf.setWeightCol(weight_col)
    return rf


def train_monthly_model(train: DataFrame, balanced: bool = True, num_trees: int = 200,
                        max_depth: int = 20, min_instances: int = 1, seed: int = 42) -> PipelineModel:
    """Random forest for the delay-heavy label on carrier, airport, month and arrivals."""
    rows = train.select(*MONTHLY_CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in MONTHLY_NUMERIC],
                        MONTHLY_LABEL)
    weight_col = None
    if balanced:
        rows, weight_col = with_class_weights(rows, MONTHLY_LABEL), "weight"
    stages = feature_pipeline(MONTHLY_CATEGORICAL, MONTHLY_NUMERIC) + [
        forest(MONTHLY_LABEL, num_trees, max_depth, min_instances, seed, weight_col)]
    rows = dealt(rows, forest_partitions(rows, MONTHLY_CATEGORICAL, MONTHLY_NUMERIC, num_trees)).cache()
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    return model


def train_departure_forest(train: DataFrame, num_trees: int = 200, max_depth: int = 20,
                           min_instances: int = 10, seed: int = 42) -> PipelineModel:
    """Balanced random forest for 15-minute departure delays."""
    chosen = bounded(_departure_rows(train)).cache()
    rows = dealt(with_class_weights(chosen, DEPARTURE_LABEL),
                 forest_partitions(chosen, DEPARTURE_CATEGORICAL, DEPARTURE_NUMERIC, num_trees)).cache()
    stages = feature_pipeline(DEPARTURE_CATEGORICAL, DEPARTURE_NUMERIC) + [
        forest(DEPARTURE_LABEL, num_trees, max_depth, min_instances, seed, "weight")]
    model = Pipeline(stages=stages).fit(rows)
    rows.unpersist()
    chosen.unpersist()
    return model


def train_departure_baseline(train: DataFrame, max_iter: int = 1000) -> PipelineModel:
    """Balanced logistic regression for 15-minute departure delays.

    The L2 penalty approximates a unit-strength penalty on the summed loss:
    ``regParam = 1 / sum(weights)``, on standardised features.
    """
    chosen = bounded(_departure_rows(train)).cache()
    rows = dealt(with_class_weights(chosen, DEPARTURE_LABEL)).cache()
    total_weight = rows.agg(F.sum("weight")).first()[0] or 1.0
    lr = LogisticRegression(labelCol=DEPARTURE_LABEL, featuresCol="features", weightCol="weight",
                            maxIter=max_iter, regParam=1.0 / total_weight, standardization=False)
    model = Pipeline(stages=feature_pipeline(DEPARTURE_CATEGORICAL, DEPARTURE_NUMERIC) + [lr]).fit(rows)
    rows.unpersist()
    chosen.unpersist()
    return model


def _departure_rows(df: DataFrame) -> DataFrame:
    return df.select(*DEPARTURE_CATEGORICAL,
                     *[F.col(c).cast("double").alias(c) for c in DEPARTURE_NUMERIC], DEPARTURE_LABEL)


def score(model: PipelineModel, df: DataFrame, numeric=MONTHLY_NUMERIC) -> DataFrame:
    """Apply a fitted pipeline; adds ``prediction`` (int) and ``probability_1``.

    Numeric inputs are cast to double for the model and restored afterwards;
    intermediate feature columns are dropped.
    """
    prepared = df.withColumns({c: F.col(c).cast("double") for c in numeric})
    out = model.transform(prepared)
    scratch = [c for c in out.columns if c not in df.columns and c not in ("prediction", "probability")]
    out = (out.withColumn("probability_1", F.get(vector_to_array("probability"), 1))
           .withColumn("prediction", F.col("prediction").cast("int"))
           .drop(*scratch, "probability"))
    return out.withColumns({c: F.col(c).cast(df.schema[c].dataType) for c in numeric})


def predict_delay(model: PipelineModel, requests: DataFrame) -> DataFrame:
    """Class, positive-class probability (4 dp) and two-level raw label per request."""
    scored = score(model, requests)
    return (scored.withColumn("delay_probability", round_half_even("probability_1", 4))
            .withColumn("raw_label", F.when(F.col("prediction") == 1, F.lit(HIGH_RISK))
                        .otherwise(F.lit(LOWER_RISK)))
            .drop("probability_1"))


def score_labelled(model: PipelineModel, df: DataFrame, label: str, numeric=MONTHLY_NUMERIC) -> DataFrame:
    """Prediction and probability of labelled rows, with the number of ``rows`` that share features and label.

    Schedules repeat from week to week, and a forest takes far longer to score a
    row than Spark to group it, so rows with equal features are scored once.
    """
    features = [*model.stages[0].getInputCols(), *numeric]
    groups = df.groupBy(*features).agg(F.count_if(F.col(label) == 1).alias("_1"), F.count_if(F.col(label) == 0).alias("_0"))
    labels = F.array(*[F.struct(F.lit(k).alias(label), F.col(f"_{k}").alias("rows")) for k in (0, 1)])
    return score(model, groups, numeric).select("prediction", "probability_1", F.inline(labels)).where("rows > 0")


def evaluate(scored: DataFrame, label: str, probability: str, prediction: str, rows: str | None = None) -> DataFrame:
    """One row: rows, accuracy and exact ROC AUC (ties count half).

    ``rows`` names a column with the number of rows that each one stands for.
    The AUC comes from Spark ML's evaluator with binning switched off, which
    sorts the distinct scores in a distributed way; it is null when a class is
    absent.
    """
    spark = scored.sparkSession
    n = F.col(rows) if rows else F.lit(1)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    right = F.col(prediction) == F.col(label)
    stats = scored.agg(total(F.lit(True)).alias("rows"),
                       (total(right) / F.sum(F.when(right.isNotNull(), n))).alias("accuracy"),
                       total(F.col(label) == 1).alias("pos"),
                       total(F.col(label) == 0).alias("neg")).first()
    auc = None
    if stats["pos"] and stats["neg"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label,
                                                  weightCol="_rows", metricName="areaUnderROC", numBins=0)
        auc = float(evaluator.evaluate(scored.select(F.col(probability).cast("double"), F.col(label).cast("double"),
                                                     n.cast("double").alias("_rows"))))
    return spark.createDataFrame([(stats["rows"], stats["accuracy"], auc)],
                                 "rows bigint, accuracy double, roc_auc double")


def class_report(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted means.

    One global aggregation of the confusion counts; the four output rows are
    unpacked from it.
    """
    y, p = F.col(label), F.col(prediction)
    c = scored.agg(*[F.count_if((y == a) & (p == b)).alias(f"n{a}{b}") for a in (0, 1) for b in (0, 1)])

    def div(n, d):
        return F.when(d > 0, n / d).otherwise(F.lit(0.0))

    metrics = {}
    for k in (0, 1):
        o = 1 - k
        tp, fp, fn = F.col(f"n{k}{k}"), F.col(f"n{o}{k}"), F.col(f"n{k}{o}")
        prec, rec = div(tp, tp + fp), div(tp, tp + fn)
        metrics[k] = (prec, rec, div(2 * prec * rec, prec + rec), tp + fn)
    total = metrics[0][3] + metrics[1][3]

    def weighted(i):
        return div(metrics[0][i] * metrics[0][3] + metrics[1][i] * metrics[1][3], total)

    rows = F.array(
        *[F.struct(F.lit(str(k)).alias("class_name"), metrics[k][0].alias("precision"),
                   metrics[k][1].alias("recall"), metrics[k][2].alias("f1"),
                   metrics[k][3].cast("long").alias("support")) for k in (0, 1)],
        F.struct(F.lit("macro avg").alias("class_name"),
                 ((metrics[0][0] + metrics[1][0]) / 2).alias("precision"),
                 ((metrics[0][1] + metrics[1][1]) / 2).alias("recall"),
                 ((metrics[0][2] + metrics[1][2]) / 2).alias("f1"), total.cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class_name"), weighted(0).alias("precision"),
                 weighted(1).alias("recall"), weighted(2).alias("f1"),
                 total.cast("long").alias("support")),
    )
    return c.select(F.inline(rows))


def feature_names(model: PipelineModel, categorical, numeric) -> list[str]:
    """Names of the assembled features: '<column>=<value>' per one-hot slot, then numerics."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    names = []
    for col, labels in zip(categorical, indexer.labelsArray):
        names.extend(f"{col}={v}" for v in labels)
    return names + list(numeric)


def feature_owner(model: PipelineModel, categorical, numeric) -> list[str]:
    """The input column behind each assembled feature."""
    indexer = next(s for s in model.stages if hasattr(s, "labelsArray"))
    owners = []
    for col, labels in zip(categorical, indexer.labelsArray):
        owners.extend([col] * len(labels))
    return owners + list(numeric)


def top_features(spark: SparkSession, model: PipelineModel, categorical=DEPARTURE_CATEGORICAL,
                 numeric=DEPARTURE_NUMERIC, k: int = 15) -> DataFrame:
    """The ``k`` encoded features with the largest impurity importance."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    names = feature_names(model, categorical, numeric)
    df = spark.createDataFrame(list(zip(names, importances)), "feature string, importance double")
    order = [F.col("importance").desc(), F.col("feature").asc()]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "feature", "importance")


def grouped_importances(spark: SparkSession, model: PipelineModel,
                        categorical=MONTHLY_CATEGORICAL, numeric=MONTHLY_NUMERIC) -> DataFrame:
    """Importance of each input column in percent (1 dp), summing its encoded slots."""
    last = model.stages[-1]
    owners = feature_owner(model, categorical, numeric)
    has = hasattr(last, "featureImportances")
    values = last.featureImportances.toArray().tolist() if has else [None] * len(owners)
    df = spark.createDataFrame(list(zip(owners, values)), "input_column string, importance double")
    order = {c: i for i, c in enumerate((*categorical, *numeric))}
    grouped = df.groupBy("input_column").agg(F.sum("importance").alias("_s"))
    return grouped.select("input_column", round_half_even(F.col("_s") * 100, 1).alias("importance_pct"),
                          F.element_at(F.create_map(*[x for c, i in order.items()
                                                      for x in (F.lit(c), F.lit(i))]),
                                       F.col("input_column")).alias("_o")) \
        .orderBy("_o").drop("_o")
