"""Training, evaluating, storing and applying the injury risk models."""

from __future__ import annotations

import hashlib
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions.text import first_number, normal_form
from tablewise.operators import features
from tablewise.operators.dictionary import match_injuries
from tablewise.operators.models import CLASSIFIER, REGRESSOR, RiskModels, cut_forests, default_classifier
from tablewise.plans.records import CASE_KEY, current_cases
from tablewise.session import exists, file_signature, fresh_path, materialize, work_path
from tablewise.sources.tables import INJURY_RECORDS, INJURY_TYPES, SCORE_REQUESTS, read_table, table_path

CV_FOLDS = 5
# Columns of a current case that the models and their evaluation read.
MODEL_COLUMNS = ("player_id", "player_age", "weight_kg", "height", "player_position", "injury", "days")
PSI_FLOOR = 0.0001
PSI_BINS = 10
# Candidate complexity settings of the risk classifier, tried by cross-validation.
CLASSIFIER_TREES = 20
CLASSIFIER_DEPTHS = (4, 8, 12)


def case_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases with features, split side and risk target."""
    cases = current_cases(spark, data_dir, columns=MODEL_COLUMNS)
    return features.case_features(cases, read_table(spark, data_dir, INJURY_TYPES))


def _with_days(df: DataFrame) -> DataFrame:
    return df.where(F.col("days").isNotNull())


def _fit(spark, data_dir, train: DataFrame, regressor=None, classifier=None,
         which=(REGRESSOR, CLASSIFIER)) -> RiskModels:
    return RiskModels.fit(train, read_table(spark, data_dir, INJURY_TYPES), regressor, classifier, which)


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted preprocessing: medians, centres and scales, and one-hot slots."""
    return fitted_preprocessing(case_table(spark, data_dir))


def fitted_preprocessing(cases: DataFrame) -> DataFrame:
    """Preprocessing fitted on those of the cases that are on the training side and have days."""
    train = materialize(_with_days(cases.where(F.col("is_training"))), cases.sparkSession, "training-cases")
    return features.preprocessing(train)


def _split(spark, data_dir):
    """Training and held-out cases with days, from one written copy of the case table.

    Fitting runs several jobs over the same rows; writing them once keeps each job
    from recomputing cleaning and de-duplication, and survives executor loss.
    """
    cases = materialize(_with_days(case_table(spark, data_dir)), spark, "model-cases")
    return cases.where(F.col("is_training")), cases.where(~F.col("is_training"))


def training_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current cases with days on the training side, with features and risk target."""
    return _with_days(case_table(spark, data_dir).where(F.col("is_training")))


def _held_out_predictions(spark, data_dir, which=(CLASSIFIER,)) -> DataFrame:
    train, held = _split(spark, data_dir)
    models = _fit(spark, data_dir, train, which=which)
    return models.predict_raw(held, keep=(CASE_KEY, "days", "class_id", "category"))


def fit_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases with their days and the regressor's prediction."""
    train, held = _split(spark, data_dir)
    models = _fit(spark, data_dir, train, which=(REGRESSOR,))
    return models.predict_raw(held, keep=(CASE_KEY, "days")).select(CASE_KEY, "days", "predicted_days")


def _labelled(scored: DataFrame) -> DataFrame:
    labels = F.array(*[F.lit(x) for x in features.RISK_LABELS])
    best = F.array_position(F.col("_probs"), F.array_max(F.col("_probs"))) - 1
    return scored.withColumn("risk_category", features.risk_label(F.col("class_id"))) \
                 .withColumn("predicted_category", F.get(labels, best.cast("int")))


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out cases with their actual and predicted risk label."""
    return _labelled(_held_out_predictions(spark, data_dir)).select(CASE_KEY, "risk_category",
                                                                     "predicted_category")


def risk_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four rows per held-out case: each risk label's probability."""
    scored = _held_out_predictions(spark, data_dir)
    items = F.array(*[F.struct(F.lit(label).alias("label"), F.col("_probs")[i].alias("probability"))
                      for i, label in enumerate(features.RISK_LABELS)])
    return scored.select(CASE_KEY, F.explode(items).alias("_p")).select(CASE_KEY, "_p.label", "_p.probability")


def evaluate_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the days regressor per injury category."""
    scored = _held_out_predictions(spark, data_dir, which=(REGRESSOR,))
    err = F.col("predicted_days") - F.col("days")
    return scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"), F.avg(err).alias("bias"))


def evaluate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out confusion matrix over the four labels, zero cells included."""
    scored = _labelled(_held_out_predictions(spark, data_dir))
    counts = scored.groupBy(F.col("risk_category").alias("actual"),
                            F.col("predicted_category").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    labels = F.array(*[F.lit(x) for x in features.RISK_LABELS])
    grid = spark.range(1).select(F.explode(labels).alias("actual")).crossJoin(
        spark.range(1).select(F.explode(labels).alias("predicted")))
    return (F.broadcast(grid).join(counts, ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_rows")))


def model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on ``data_dir`` are stored, under the shared work folder.

    The folder depends on the files of the export too: when they change, models must be
    trained again before they can score.
    """
    where = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    version = (where, file_signature(spark, table_path(data_dir, INJURY_RECORDS)))
    digest = hashlib.sha1(repr(version).encode()).hexdigest()[:12]
    return work_path(spark, "risk_models", digest)


def _metrics(scored: DataFrame) -> DataFrame:
    err = F.col("predicted_days") - F.col("days")
    labelled = _labelled(scored)
    wide = labelled.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"),
                        F.avg(F.abs(err)).alias("mae"),
                        F.avg((F.col("risk_category") == F.col("predicted_category")).cast("double")).alias("acc"))
    rows = F.array(
        F.struct(F.lit("regressor").alias("model"), F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
        F.struct(F.lit("regressor").alias("model"), F.lit("mae").alias("metric"), F.col("mae").alias("value")),
        F.struct(F.lit("classifier").alias("model"), F.lit("accuracy").alias("metric"), F.col("acc").alias("value")))
    return wide.select(F.explode(rows).alias("_m"), "n").select("_m.model", "_m.metric", "_m.value",
                                                                  F.col("n").alias("n_rows"))


def train_risk_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Fit both models on training cases, store them, write and return held-out metrics."""
    output = output or model_dir(spark, data_dir)
    train, held = _split(spark, data_dir)
    models = _fit(spark, data_dir, train)
    models.save(spark, output)
    metrics = _metrics(models.predict_raw(held, keep=(CASE_KEY, "days", "class_id")))
    metrics.write.mode("overwrite").parquet(f"{output}/metrics")
    return spark.read.parquet(f"{output}/metrics")


def stored_models(spark: SparkSession, data_dir: str, path: str | None = None) -> RiskModels:
    """Load the stored models; fails if none have been trained on the data as it is."""
    path = path or model_dir(spark, data_dir)
    if not exists(spark, f"{path}/metrics/_SUCCESS"):
        raise FileNotFoundError(f"no risk models are stored in {path}; run train_risk_models first")
    return RiskModels.load(spark, path)


def score_injury_records(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Score every current case with the stored models and write the scored table."""
    output = output or fresh_path(spark, "scored_cases")
    models = stored_models(spark, data_dir)
    scored = models.score(current_cases(spark, data_dir, columns=MODEL_COLUMNS), keep=[CASE_KEY])
    scored.write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with fresh models, store them, reload in a new session, score again."""
    train, _ = _split(spark, data_dir)
    models = _fit(spark, data_dir, train)
    cases = current_cases(spark, data_dir, columns=MODEL_COLUMNS)
    first = models.score(cases, keep=[CASE_KEY]).select(CASE_KEY, "predicted_days", "risk_category")
    path = fresh_path(spark, "risk_models")
    models.save(spark, path)
    other = spark.newSession()
    reloaded = RiskModels.load(other, path)
    again = reloaded.score(current_cases(other, data_dir, columns=MODEL_COLUMNS), keep=[CASE_KEY]).select(
        CASE_KEY, F.col("predicted_days").alias("reloaded_days"),
        F.col("risk_category").alias("reloaded_category"))
    first_path = fresh_path(spark, "first_scores")
    first.write.parquet(first_path)
    again_path = fresh_path(spark, "reloaded_scores")
    again.write.parquet(again_path)
    return spark.read.parquet(first_path).join(spark.read.parquet(again_path), CASE_KEY)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days regressor's feature importances, one-hot slots summed per feature."""
    train, _ = _split(spark, data_dir)
    models = _fit(spark, data_dir, train, which=(REGRESSOR,))
    weights = models.regressor.stages[-1].featureImportances.toArray()
    totals: dict[str, float] = {}
    for name, weight in zip(models.slots(), weights, strict=True):
        totals[name] = totals.get(name, 0.0) + float(weight)
    return spark.createDataFrame(sorted(totals.items()), "feature string, importance double")


def _fold_rows(spark, data_dir):
    train, _ = _split(spark, data_dir)
    return train.withColumn("fold", (F.col("bucket") % CV_FOLDS).cast("int"))


def cross_validate_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated error of the days regressor, folds by player."""
    rows = _fold_rows(spark, data_dir).persist()
    try:
        results = []
        for k in range(CV_FOLDS):
            models = _fit(spark, data_dir, rows.where(F.col("fold") != k), which=(REGRESSOR,))
            scored = models.predict_raw(rows.where(F.col("fold") == k), keep=("days",))
            err = F.col("predicted_days") - F.col("days")
            r = scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")).first()
            results.append((k, r["n"], r["rmse"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(results, "fold int, n_rows bigint, rmse double")


def tune_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the classifier setting with the best mean five-fold accuracy.

    Each fold grows its forest once, to the greatest depth; the forests of the other settings
    are its earlier states.
    """
    rows = _fold_rows(spark, data_dir)
    deepest = default_classifier(numTrees=CLASSIFIER_TREES, maxDepth=max(CLASSIFIER_DEPTHS))
    accuracies = {depth: [] for depth in CLASSIFIER_DEPTHS}
    for k in range(CV_FOLDS):
        train, held = rows.where(F.col("fold") != k), rows.where(F.col("fold") == k)
        models = _fit(spark, data_dir, train, classifier=deepest, which=(CLASSIFIER,))
        forests = cut_forests(models.classifier.stages[-1], CLASSIFIER_DEPTHS, spark)
        prepared = models.preparation.transform(models.features_of(held, ("class_id",)))
        prepared = prepared.select("class_id", "features").persist()
        try:
            right = F.col("risk_category") == F.col("predicted_category")
            for depth, forest in forests.items():
                scored = _labelled(replace(models, classifier=forest).predict_prepared(prepared))
                accuracies[depth].append(scored.agg(F.avg(right.cast("double"))).first()[0])
        finally:
            prepared.unpersist()
    scores = [(f"random forest, {CLASSIFIER_TREES} trees, depth {depth}", sum(found) / len(found))
              for depth, found in accuracies.items()]
    best = max(range(len(scores)), key=lambda i: scores[i][1])
    return spark.createDataFrame([(s, a, i == best) for i, (s, a) in enumerate(scores)],
                                 "setting string, mean_accuracy double, chosen boolean")


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: its earliest delivery (copies and retries dropped)."""
    rest = [c for c in requests.columns if c not in ("request_id", "received_at")]
    packed = F.min(F.struct("received_at", *rest)).alias("_r")
    return requests.groupBy("request_id").agg(packed).select(
        "request_id", F.col("_r.received_at").alias("received_at"), *[F.col(f"_r.{c}").alias(c) for c in rest])


def request_features(requests: DataFrame, injury_types: DataFrame) -> DataFrame:
    """Requests cleaned like the export: first numbers, normalised position, dictionary match."""
    matched = match_injuries(requests, injury_types, "injury", ["injury_name"])
    return matched.select(
        "*",
        first_number(F.col("player_age")).alias("_age"),
        first_number(F.col("weight")).alias("_weight"),
        first_number(F.col("height")).alias("_height"),
        normal_form(F.col("player_position")).alias("position"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of each feature, training cases against requests."""
    train, _ = _split(spark, data_dir)
    requests = request_features(first_requests(read_table(spark, data_dir, SCORE_REQUESTS)),
                                read_table(spark, data_dir, INJURY_TYPES))
    numeric = {"player_age": ("player_age", "_age"), "weight": ("weight_kg", "_weight"),
               "height": ("height", "_height")}
    bounds = train.agg(*[F.min(t).alias(f"lo_{f}") for f, (t, _) in numeric.items()],
                       *[F.max(t).alias(f"hi_{f}") for f, (t, _) in numeric.items()]).first()

    def binned(df, side):
        items = []
        for f, cols in numeric.items():
            x = F.col(cols[0] if side == "train" else cols[1])
            lo, hi = bounds[f"lo_{f}"], bounds[f"hi_{f}"]
            if lo is None:
                continue
            if hi > lo:
                b = F.least(F.greatest(F.floor((x - lo) * PSI_BINS / (hi - lo)), F.lit(0)), F.lit(PSI_BINS - 1))
            else:
                b = F.lit(0)
            items.append(F.when(x.isNotNull(), F.struct(F.lit(f).alias("feature"),
                                                         b.cast("string").alias("bin"))))
        for f in ("position", "injury_name"):
            items.append(F.struct(F.lit(f).alias("feature"), F.coalesce(F.col(f), F.lit("\u0000null")).alias("bin")))
        long = df.select(F.explode(F.array(*items)).alias("_b")).where(F.col("_b").isNotNull())
        return long.groupBy("_b.feature", "_b.bin").agg(F.count(F.lit(1)).alias(side))

    both = binned(train, "train").join(binned(requests, "requests"), ["feature", "bin"], "full_outer").fillna(0)
    totals = both.groupBy("feature").agg(F.sum("train").alias("n_train"), F.sum("requests").alias("n_requests"))
    shares = both.join(totals, "feature").select(
        "feature", "n_train", "n_requests",
        F.greatest(F.col("train") / F.col("n_train"), F.lit(PSI_FLOOR)).alias("p"),
        F.greatest(F.col("requests") / F.col("n_requests"), F.lit(PSI_FLOOR)).alias("q"))
    return shares.groupBy("feature", "n_train", "n_requests").agg(
        F.sum((F.col("q") - F.col("p")) * F.log(F.col("q") / F.col("p"))).alias("psi")).select(
        "feature", F.col("n_train").cast("bigint"), F.col("n_requests").cast("bigint"), "psi")
