"""Risk models: a days regressor and a four-class risk classifier on shared features.

Scoring matches the injury text to a dictionary table stored with the models, then applies
one preparation pipeline (fill, scale, one-hot) and both models.  The pipelines use built-in
stages only, so they save and load with Spark ML's own writers, and scoring shuffles nothing
while the dictionary is small.  One-hot vectors are sparse, so categories may have many levels.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewise.functions.text import first_number, normal_form
from tablewise.operators.dictionary import dictionary_forms
from tablewise.operators.features import (CATEGORY_FEATURES, RISK_LABELS, fit_numeric, risk_index)
from tablewise.session import broadcast_if_small, fresh_path

MODEL_INPUTS = ("player_age", "weight_kg", "height", "player_position", "injury")
TEXT_NUMBERS = ("player_age", "weight_kg", "height")
REGRESSOR = "regressor"
CLASSIFIER = "classifier"
PREPARATION = "preparation"
DICTIONARY = "dictionary"
MANIFEST = "manifest"
# What a stored tree holds in place of the gain, children and split of a leaf.
LEAF = dict(gain=-1.0, leftChild=-1, rightChild=-1, split=(-1, [], -1))
# Forests look for the thresholds of numbers in about 10,000 rows, where a level of this share is sure to occur.
COMMON_SHARE = 0.002


def scaling_statement(numeric: dict[str, tuple[float, float, float]]) -> str:
    """The SQL stage that fills and scales the numeric features with their fitted values."""
    scaled = [f"(coalesce({name}, {median!r}D) - {center!r}D) / {scale!r}D AS f_{name}"
              for name, (median, center, scale) in numeric.items()]
    return ", ".join(["SELECT *", *scaled]) + " FROM __THIS__"


def fit_preparation(rows: DataFrame) -> PipelineModel:
    """Fits fill, scale and one-hot coding on training rows (see ``RiskModels.features_of``)."""
    numeric = fit_numeric(rows)
    present = rows.agg(*[F.count(c).alias(c) for c in CATEGORY_FEATURES]).first()
    categories = [c for c in CATEGORY_FEATURES if present[c]]
    stages = [SQLTransformer(statement=scaling_statement(numeric))]
    if categories:
        # Unseen and missing levels share a last slot, which the encoder drops: all zeros.
        stages += [StringIndexer(inputCols=categories, outputCols=[f"i_{c}" for c in categories],
                                 handleInvalid="keep", stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCols=[f"i_{c}" for c in categories], outputCols=[f"f_{c}" for c in categories])]
    stages.append(VectorAssembler(inputCols=[f"f_{c}" for c in [*numeric, *categories]], outputCol="features"))
    return Pipeline(stages=stages).fit(rows)


def default_regressor(seed: int = 7) -> RandomForestRegressor:
    return RandomForestRegressor(labelCol="days", featuresCol="features", predictionCol="predicted_days",
                                 numTrees=30, maxDepth=8, seed=seed)


def default_classifier(seed: int = 7, **params) -> RandomForestClassifier:
    settings = dict(numTrees=30, maxDepth=8)
    settings.update(params)
    return RandomForestClassifier(labelCol="class_id", featuresCol="features", predictionCol="class_pred",
                                  probabilityCol="class_probability", rawPredictionCol="class_raw",
                                  seed=seed, **settings)


def with_numeric_slots(rows: DataFrame) -> DataFrame:
    """``rows`` with the one-hot slots of common levels described as numbers instead of categories.

    A slot of 0 and 1 has one possible split either way, so a classification forest stays the same,
    but it is fitted in half the time.  Slots of rare levels stay categories, whose split needs no
    threshold to be found.
    """
    described = rows.schema["features"].metadata.get("ml_attr", {})
    slots = described.get("attrs", {})
    if not slots.get("binary"):
        return rows
    seen = rows.select(Summarizer.metrics("count", "numNonZeros").summary(F.col("features")).alias("_s")).first()["_s"]
    ones, n = seen["numNonZeros"], seen["count"]
    kinds = {"numeric": list(slots.get("numeric", [])), "binary": []}
    for slot in slots["binary"]:
        common = min(ones[slot["idx"]], n - ones[slot["idx"]]) >= COMMON_SHARE * n
        kinds["numeric" if common else "binary"].append(slot)
    attrs = {**slots, **kinds}
    return rows.withMetadata("features", {"ml_attr": {**described, "attrs": {k: v for k, v in attrs.items() if v}}})


def cut_tree(nodes: list[Row], depth: int) -> list[dict]:
    """The stored nodes of a tree that stopped growing at ``depth``, from those of the full tree.

    As in every fitted tree, two leaves of one parent that predict the same class are one leaf.
    """
    kept: list[dict] = []

    def grow(place: int, levels: int) -> bool:
        """Adds the node at ``place`` with all below it; whether it became a leaf."""
        node, number = nodes[place].asDict(), len(kept)
        node["id"] = number
        kept.append(node)
        if levels and node["leftChild"] >= 0:
            left, right = node["leftChild"], node["rightChild"]
            node["leftChild"] = len(kept)
            left_ends = grow(left, levels - 1)
            node["rightChild"] = len(kept)
            right_ends = grow(right, levels - 1)
            if not (left_ends and right_ends and kept[-1]["prediction"] == kept[-2]["prediction"]):
                return False
            del kept[number + 1:]
        node.update(LEAF)
        return True

    grow(0, depth)
    return kept


def cut_forests(forest: RandomForestClassificationModel, depths: Iterable[int],
                spark: SparkSession) -> dict[int, RandomForestClassificationModel]:
    """The forest as it was when its trees had reached each of the depths.

    Trees grow level by level, and no split depends on the levels below it.  So these are the
    forests that fitting with the same seed and a smaller ``maxDepth`` gives (while the statistics of
    a level fit into ``maxMemoryInMB``), without more passes over the training rows.
    """
    full = fresh_path(spark, "forest")
    forest.save(full)
    stored = spark.read.parquet(f"{full}/data")
    trees: dict[int, list[Row]] = {}
    for row in stored.orderBy("treeID", "nodeData.id").collect():
        trees.setdefault(row["treeID"], []).append(row["nodeData"])
    forests = {}
    for depth in depths:
        if depth >= forest.getMaxDepth():
            forests[depth] = forest
            continue
        path = fresh_path(spark, "forest")
        nodes = [(tree, node) for tree, full_tree in trees.items() for node in cut_tree(full_tree, depth)]
        spark.createDataFrame(nodes, stored.schema).write.parquet(f"{path}/data")
        spark.read.parquet(f"{full}/treesMetadata").write.parquet(f"{path}/treesMetadata")
        spark.read.text(f"{full}/metadata").coalesce(1).write.text(f"{path}/metadata")
        forests[depth] = RandomForestClassificationModel.load(path)
        forests[depth].set(forests[depth].maxDepth, depth)
    return forests


def model_inputs(df: DataFrame, converted: tuple[str, ...] = TEXT_NUMBERS,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Bring any table to the inputs the models read, replaying the frozen cleaning.

    Converted columns that arrive as text take their first number; absent inputs are
    added as nulls, which the fitted medians and all-zero one-hot slots absorb.
    """
    out = []
    fields = {f.name: f.dataType for f in df.schema.fields}
    for name in MODEL_INPUTS:
        if name not in fields:
            kind = "double" if name in converted else "string"
            out.append(F.lit(None).cast(kind).alias(name))
        elif name in converted:
            c = F.col(name)
            out.append((first_number(c) if isinstance(fields[name], StringType) else c.cast("double")).alias(name))
        else:
            out.append(F.col(name).cast("string").alias(name))
    return df.select(*[F.col(c) for c in keep if c not in MODEL_INPUTS], *out)


@dataclass
class RiskModels:
    """The fitted models with the dictionary, cleaning and preparation that they rely on."""
    preparation: PipelineModel
    dictionary: DataFrame
    regressor: PipelineModel | None = None
    classifier: PipelineModel | None = None
    converted: tuple[str, ...] = TEXT_NUMBERS
    labels: tuple[str, ...] = RISK_LABELS

    @classmethod
    def prepare(cls, train: DataFrame, injury_types: DataFrame) -> "RiskModels":
        """Fits the preparation on training rows; no model yet."""
        dictionary = dictionary_forms(injury_types).select("norm", "injury_name", F.col("category").alias("injury_category"))
        unfitted = cls(None, dictionary)
        return replace(unfitted, preparation=fit_preparation(unfitted.features_of(train)))

    @classmethod
    def fit(cls, train: DataFrame, injury_types: DataFrame, regressor=None, classifier=None,
            which: tuple[str, ...] = (REGRESSOR, CLASSIFIER)) -> "RiskModels":
        """Fit the models named in ``which`` on ``train`` (cleaned cases with ``days`` and ``class_id``)."""
        return cls.prepare(train, injury_types).with_models(train, regressor, classifier, which)

    def with_models(self, train: DataFrame, regressor=None, classifier=None,
                    which: tuple[str, ...] = (REGRESSOR, CLASSIFIER)) -> "RiskModels":
        """These models refitted on ``train``, which is prepared once for both."""
        rows = self.features_of(train.where(F.col("days").isNotNull()), ("days", "class_id"))
        rows = self.preparation.transform(rows).select("days", "class_id", "features").persist()
        try:
            reg = Pipeline(stages=[regressor or default_regressor()]).fit(rows) if REGRESSOR in which else None
            clf = (Pipeline(stages=[classifier or default_classifier()]).fit(with_numeric_slots(rows))
                   if CLASSIFIER in which else None)
        finally:
            rows.unpersist()
        return replace(self, regressor=reg, classifier=clf)

    def features_of(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """``keep`` and the model inputs with position, dictionary entry and risk index."""
        inputs = model_inputs(df, self.converted, tuple(keep)).withColumn("_norm", normal_form(F.col("injury")))
        matched = inputs.join(broadcast_if_small(self.dictionary), F.col("_norm") == F.col("norm"), "left")
        return (matched.drop("_norm", "norm").withColumn("position", normal_form(F.col("player_position")))
                .withColumn("composite_risk_index", risk_index(F.col("player_age"), F.col("injury_category"))))

    def slots(self) -> list[str]:
        """The feature that each place of the feature vector belongs to."""
        assembler, names = self.preparation.stages[-1], []
        levels = {}
        for stage in self.preparation.stages:
            if hasattr(stage, "labelsArray"):
                levels = {f"f_{c}": len(x) for c, x in zip(stage.getInputCols(), stage.labelsArray)}
        for column in assembler.getInputCols():
            names += [column[len("f_"):]] * levels.get(column, 1)
        return names

    def save(self, spark: SparkSession, path: str) -> None:
        self.preparation.write().overwrite().save(f"{path}/{PREPARATION}")
        self.regressor.write().overwrite().save(f"{path}/{REGRESSOR}")
        self.classifier.write().overwrite().save(f"{path}/{CLASSIFIER}")
        self.dictionary.write.mode("overwrite").parquet(f"{path}/{DICTIONARY}")
        manifest = spark.createDataFrame(
            [("converted", list(self.converted)), ("labels", list(self.labels))],
            "key string, values array<string>")
        manifest.coalesce(1).write.mode("overwrite").parquet(f"{path}/{MANIFEST}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RiskModels":
        preparation, reg, clf = [PipelineModel.load(f"{path}/{name}") for name in (PREPARATION, REGRESSOR, CLASSIFIER)]
        manifest = {r["key"]: tuple(r["values"]) for r in spark.read.parquet(f"{path}/{MANIFEST}").collect()}
        return cls(preparation, spark.read.parquet(f"{path}/{DICTIONARY}"), reg, clf,
                   manifest.get("converted", TEXT_NUMBERS), manifest.get("labels", RISK_LABELS))

    def predict_raw(self, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """``keep`` columns plus model inputs, the risk index, and each fitted model's output:
        ``predicted_days`` and / or ``_probs`` (one probability per label, padded with 0)."""
        return self.predict_prepared(self.preparation.transform(self.features_of(df, keep)))

    def predict_prepared(self, scored: DataFrame) -> DataFrame:
        """``predict_raw`` of rows that the preparation has transformed already."""
        if self.regressor is not None:
            scored = self.regressor.transform(scored)
        if self.classifier is None:
            return scored
        scored = self.classifier.transform(scored)
        probs = vector_to_array(F.col("class_probability"))
        padded = F.array(*[F.coalesce(F.get(probs, i), F.lit(0.0)) for i in range(len(self.labels))])
        return scored.withColumn("_probs", padded)

    def score(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """``keep..., predicted_days, risk_category, risk_probabilities, composite_risk_index``.

        ``risk_category`` is the label of the highest probability (first on ties).
        """
        scored = self.predict_raw(df, tuple(keep))
        labels = F.array(*[F.lit(x) for x in self.labels])
        best = F.array_position(F.col("_probs"), F.array_max(F.col("_probs"))) - 1
        return scored.select(
            *keep,
            F.col("predicted_days"),
            F.get(labels, best.cast("int")).alias("risk_category"),
            F.map_from_arrays(labels, F.col("_probs")).alias("risk_probabilities"),
            F.col("composite_risk_index"),
        )
