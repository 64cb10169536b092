"""Risk models: preprocessing, quality laws, probabilities, storage."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import functions as F

from tablewise.operators import features
from tablewise.operators.models import (RiskModels, cut_forests, default_classifier, default_regressor,
                                        with_numeric_slots)
from tablewise.plans import models


@pytest.fixture(scope="module")
def split(spark, medium):
    return models._split(spark, medium)


@pytest.fixture(scope="module")
def fitted(spark, medium, split):
    train, _ = split
    return models._fit(spark, medium, train)


def test_split_keeps_players_on_one_side(spark, small):
    from tablewise.plans import cases
    split = cases.holdout_split(spark, small)
    sides = split.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.countDistinct("is_training").alias("n"))
    assert sides.where("n > 1").count() == 0
    assert split.where(F.col("player_id").isNull() & F.col("is_training")).count() == 0


def test_held_out_cases_change_no_preprocessing(spark, small):
    cases = models.case_table(spark, small)
    held = ~F.col("is_training")
    changed = cases.withColumns({"player_age": F.when(held, 99.0).otherwise(F.col("player_age")),
                                 "position": F.when(held, "nowhere").otherwise(F.col("position"))})
    assert changed.where("position = 'nowhere'").count() > 0
    fitted = sorted(models.fitted_preprocessing(cases).collect(), key=str)
    assert fitted == sorted(models.fitted_preprocessing(changed).collect(), key=str)
    leaking = models.fitted_preprocessing(changed.withColumn("is_training", F.lit(True)))
    assert fitted != sorted(leaking.collect(), key=str)
    levels = [r.level for r in sorted((r for r in fitted if r.feature == "position"), key=lambda r: r.slot)]
    assert levels == sorted(levels) and "days" not in {r.feature for r in fitted}


def test_preprocessing_median_is_exact(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "player_age double")
    median, center, scale = features.fit_numeric(df, numeric=("player_age",))["player_age"]
    assert median == 2.5
    assert center == pytest.approx((1 + 2 + 3 + 10 + 2.5) / 5)


def test_categories_with_many_levels(spark):
    # made-up injuries: 20,000 names, each seen twice
    types = spark.range(20_000).selectExpr("id as injury_type_id", "concat('injury ', id) as injury_name",
                                           "'knee' as body_part", "'joint' as category", "array(concat('alias ', id)) as aliases")
    rows = spark.range(40_000).selectExpr(
        "25.0D as player_age", "80.0D as weight_kg", "180.0D as height", "'keeper' as player_position",
        "concat('INJURY  ', id % 20000) as injury", "cast(id % 50 as double) as days", "cast(id % 4 as int) as class_id")
    fitted = RiskModels.fit(rows, types, default_regressor().setNumTrees(2).setMaxDepth(2), which=("regressor",))
    assert len(fitted.slots()) == 4 + 1 + 20_000
    assert fitted.predict_raw(rows.limit(10)).where("predicted_days is not null and injury_name is not null").count() == 10


def test_cut_forests_equal_forests_fitted_at_that_depth(spark, split, fitted):
    train, held = split
    rows, others = (fitted.preparation.transform(fitted.features_of(x, ("case_id", "class_id"))) for x in (train, held))
    deep = default_classifier(numTrees=5, maxDepth=9).fit(rows)
    for depth, cut in cut_forests(deep, (0, 3, 6, 9), spark).items():
        grown = default_classifier(numTrees=5, maxDepth=depth).fit(rows)
        assert cut.toDebugString.splitlines()[1:] == grown.toDebugString.splitlines()[1:]
        found, expected = (dict(m.transform(others).select("case_id", "class_probability").collect())
                           for m in (cut, grown))
        assert found == expected and len(found) > 1000


def test_numeric_slots_leave_the_forest_as_it_is(spark):
    # made-up cases: common levels 0 to 3, and level 4 in one case of a thousand
    rows = spark.range(0, 20_000, 1, 4).selectExpr(
        "id", "if(id % 1000 = 7, 4, id % 4) as level", "cast(hash(id) % 50 as double) as x",
        "cast(if(id % 1000 = 7, 3, (id % 4 + abs(hash(id, 1)) % 3) % 4) as int) as class_id")
    rows = OneHotEncoder(inputCol="level", outputCol="slots", dropLast=False).fit(rows).transform(rows)
    rows = VectorAssembler(inputCols=["x", "slots"], outputCol="features").transform(rows)
    described = with_numeric_slots(rows)
    slots = described.schema["features"].metadata["ml_attr"]["attrs"]
    assert [s["idx"] for s in slots["binary"]] == [5] and len(slots["numeric"]) == 5
    forests = [default_classifier(numTrees=5, maxDepth=6).fit(x) for x in (rows, described)]
    before, after = (m.transform(rows).select("id", "class_probability") for m in forests)
    assert forests[0].totalNumNodes == forests[1].totalNumNodes > 5
    assert before.exceptAll(after).count() == 0


def test_tuning_grows_one_forest_for_each_fold(spark, small, monkeypatch):
    fits, fit = [], RandomForestClassifier._fit
    monkeypatch.setattr(RandomForestClassifier, "_fit", lambda self, rows: fits.append(1) or fit(self, rows))
    assert models.tune_classifier(spark, small).count() == 3
    assert len(fits) == models.CV_FOLDS


def test_scoring_without_stored_models_fails(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError, match="train_risk_models"):
        models.stored_models(spark, small, str(tmp_path / "nothing"))


def test_quality_laws(spark, split, fitted):
    _, held = split
    scored = models._labelled(fitted.predict_raw(held, keep=("case_id", "days", "class_id")))
    stats = scored.agg(F.sqrt(F.avg((F.col("predicted_days") - F.col("days")) ** 2)).alias("rmse"),
                       F.stddev_pop("days").alias("sd"),
                       F.avg((F.col("risk_category") == F.col("predicted_category")).cast("double")).alias("acc"),
                       F.count(F.lit(1)).alias("n")).first()
    top = held.groupBy("class_id").count().agg(F.max("count")).first()[0] / stats.n
    assert stats.rmse <= 0.7 * stats.sd
    assert stats.acc >= top + 0.05
    assert scored.count() == held.count()


def test_probabilities_sum_to_one_and_name_the_category(spark, medium, fitted):
    from tablewise.plans.records import current_cases
    scored = fitted.score(current_cases(spark, medium), keep=["case_id"])
    probs = scored.select("case_id", "risk_category", F.explode("risk_probabilities").alias("label", "p"))
    sums = probs.groupBy("case_id").agg(F.sum("p").alias("s"), F.count(F.lit(1)).alias("k"),
                                        F.max_by("label", "p").alias("best"), F.first("risk_category").alias("c"))
    assert sums.where((F.abs(F.col("s") - 1) > 1e-9) | (F.col("k") != 4)).count() == 0
    assert probs.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    assert set(r.label for r in probs.select("label").distinct().collect()) == set(features.RISK_LABELS)


def test_unseen_and_missing_inputs_still_score(spark, fitted):
    # made-up scoring requests for the test
    rows = [("r1", "24 years", "Space Keeper", "Dragon bite", None, "184cm"),
            ("r2", None, None, None, None, None),
            ("r3", "Unknown", " centre   BACK ", "hamstring  injury", "78.4kg", "1,84 m")]
    df = spark.createDataFrame(rows, "request_id string, player_age string, player_position string, "
                                     "injury string, weight_kg string, height string")
    got = {r.request_id: r for r in fitted.score(df, keep=["request_id"]).collect()}
    assert all(r.predicted_days is not None and r.risk_category in features.RISK_LABELS for r in got.values())
    assert got["r1"].composite_risk_index == pytest.approx(0.05 * 24)
    assert got["r2"].composite_risk_index is None
    assert got["r3"].composite_risk_index is None


def test_days_never_influence_a_prediction(spark, medium, fitted):
    from tablewise.plans.records import current_cases
    cases = current_cases(spark, medium).limit(200)
    a = fitted.score(cases, keep=["case_id"])
    b = fitted.score(cases.withColumn("days", F.lit(500.0)), keep=["case_id"])
    assert sorted(a.collect()) == sorted(b.collect())


def test_stored_models_score_identically(spark, medium, fitted, tmp_path):
    from tablewise.plans.records import current_cases
    cases = current_cases(spark, medium)
    path = str(tmp_path / "models dir")
    fitted.save(spark, path)
    reloaded = RiskModels.load(spark.newSession(), path)
    a = fitted.score(cases, keep=["case_id"]).select("case_id", "predicted_days", "risk_category")
    b = reloaded.score(cases, keep=["case_id"]).select("case_id", "predicted_days", "risk_category")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_missing_top_class_gets_zero_probability(spark, split, medium):
    train, held = split
    low_only = train.where(F.col("class_id") < 3)
    m = models._fit(spark, medium, low_only, which=("classifier",))
    scored = m.predict_raw(held.limit(50), keep=("case_id",))
    assert scored.where(F.col("_probs")[3] != 0).count() == 0
    assert scored.where(F.size("_probs") != 4).count() == 0


def test_feature_importances(spark, medium):
    rows = {r.feature: r.importance for r in models.feature_importance(spark, medium).collect()}
    assert set(rows) == set(features.NUMERIC_FEATURES + features.CATEGORY_FEATURES)
    assert abs(sum(rows.values()) - 1) < 1e-9 and min(rows.values()) >= 0
    assert max(rows, key=rows.get) in ("injury_name", "composite_risk_index")


def test_cross_validation_quality_law(spark, medium):
    folds = {r.fold: r for r in models.cross_validate_regressor(spark, medium).collect()}
    rows = models._fold_rows(spark, medium)
    sd = {r.fold: r.sd for r in rows.groupBy("fold").agg(F.stddev_pop("days").alias("sd")).collect()}
    assert sorted(folds) == [0, 1, 2, 3, 4]
    for k, r in folds.items():
        assert r.rmse <= 0.75 * sd[k]
