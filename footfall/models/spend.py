"""The spend model: a random forest classifier with one class per spending score.

Training rows are (gender_code, age, annual_income_k) with the score as label.
Scores are very unevenly frequent, so the training side is balanced: random oversampling
would give every score as many rows as the most frequent one has, and weights do the same
without making copies.  The forest gets each distinct row once, however many customers
there are.  Labels are indexed with a
saved mapping, so any score, 100 included, is a class, and predictions map back
to scores seen in training.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product
from math import prod
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.operators.sampling import exact_split
from footfall.operators.scoring import SpendPredictor

SPEND_FEATURES = ["gender_code", "age", "annual_income_k"]


@dataclass(frozen=True)
class ForestParams:
    """Forest settings: 100 trees.  Trees are kept shallow with
    large leaves: scores are very noisy given the three features (the published
    bands themselves miss by 15 on average), and on class-balanced training data
    deep trees chase rare scores.  Depth 5 with at least 1% of the weight per leaf gives a
    hold-out mean absolute error near 19 where depth 10 gives 21, and trains an
    order of magnitude faster.  All three features are candidates at every split."""

    num_trees: int = 100
    max_depth: int = 5
    max_bins: int = 64
    feature_subset: str = "all"
    min_leaf_share: float = 0.01
    #: Memory for split statistics per pass; more lets one pass grow more nodes.
    max_memory_mb: int = 1024
    cache_node_ids: bool = True
    seed: int = 42


def spend_pipeline(params: ForestParams) -> Pipeline:
    """Label indexing, feature assembly, forest and the index-to-score mapping."""
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label_index",
                            stringOrderType="alphabetAsc", handleInvalid="error")
    assembler = VectorAssembler(inputCols=SPEND_FEATURES, outputCol="_features",
                                handleInvalid="error")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label_index", predictionCol="_prediction",
        probabilityCol="_probability", rawPredictionCol="_raw", numTrees=params.num_trees,
        maxDepth=params.max_depth, maxBins=params.max_bins,
        featureSubsetStrategy=params.feature_subset,
        minWeightFractionPerNode=params.min_leaf_share, weightCol="weight", maxMemoryInMB=params.max_memory_mb,
        cacheNodeIds=params.cache_node_ids, seed=params.seed)
    return Pipeline(stages=[indexer, assembler, forest])


def _label_text(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn("_label_text", F.col(label).cast("string"))


def fit_forest(train: DataFrame, label: str = "label", params: ForestParams = ForestParams()) -> PipelineModel:
    """Fit the pipeline on training rows: features, an integer label and optionally a ``weight``."""
    if "weight" not in train.columns:
        train = train.withColumn("weight", F.lit(1.0))
    model = spend_pipeline(params).fit(_label_text(train, label).select(*SPEND_FEATURES, "_label_text", "weight"))
    labels = model.stages[0].labelsArray[0]
    to_score = IndexToString(inputCol="_prediction", outputCol="_predicted_text", labels=labels)
    return PipelineModel(stages=[*model.stages[1:], to_score])


def predict_spend(model: PipelineModel, df: DataFrame, out_col: str = "spending_score") -> DataFrame:
    """Add the predicted score (the class with the highest mean tree probability)."""
    scored = model.transform(df)
    return scored.withColumn(out_col, F.col("_predicted_text").cast("int")) \
                 .drop("_features", "_raw", "_probability", "_prediction", "_predicted_text")


#: Most feature cells for which predictions are tabulated (the default forest has at most 64 per feature).
MAX_CELLS = 1_000_000


def _split_points(model: PipelineModel) -> list[list[float]]:
    """For each feature, where the trees of the forest split it, ascending."""
    splits = re.findall(r"If \(feature (\d+) <= ([^)]+)\)", model.stages[1].toDebugString)
    return [sorted({float(point) for at, point in splits if int(at) == feature}) for feature in range(len(SPEND_FEATURES))]


def _cell(value: Column, points: list[float], first: int = 0) -> Column:
    """Number of the interval between split points that holds ``value``, by binary search."""
    if not points:
        return F.lit(first)
    mid = len(points) // 2
    return F.when(value <= points[mid], _cell(value, points[:mid], first)) \
            .otherwise(_cell(value, points[mid + 1:], first + mid + 1))


def forest_predictor(model: PipelineModel) -> SpendPredictor:
    """Spend prediction with a trained forest, as a predictor function for offer scoring.

    Between two neighbouring split points nothing changes for any tree.  So the forest is
    asked once for each cell of features, and scoring a row is a look-up of its cell's
    answer, in place of a hundred trees.  A null feature gives a null score.
    """
    points = _split_points(model)
    if prod(len(p) + 1 for p in points) > MAX_CELLS:
        return lambda sightings: predict_spend(model, sightings)
    # A value of each cell: its upper split point, which belongs to it, or one beyond the last.
    inside = [[*p, p[-1] + 1] if p else [0.0] for p in points]
    spark = SparkSession.getActiveSession()
    cells = spark.createDataFrame([(n, *values) for n, values in enumerate(product(*inside))],
                                  ["cell", *SPEND_FEATURES])
    answers = sorted((row["cell"], row["spending_score"]) for row in predict_spend(model, cells)
                     .select("cell", "spending_score").collect())
    table = F.split(F.lit(",".join(str(score) for _, score in answers)), ",").cast("array<int>")

    def predict(sightings: DataFrame) -> DataFrame:
        cell = F.lit(0)
        for feature, p in zip(SPEND_FEATURES, points):
            cell = cell * (len(p) + 1) + _cell(F.col(feature), p)
        known = reduce(and_, (F.col(feature).isNotNull() for feature in SPEND_FEATURES))
        return sightings.withColumn("spending_score", F.when(known, F.get(table, cell)))

    return predict


def split_rows(rows: DataFrame, seed: int, test_fraction: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """Exact seeded split of customers' rows into training and test rows."""
    split = exact_split(rows, "customer_id", seed, test_fraction)
    return split.filter(~F.col("is_test")).drop("is_test"), split.filter(F.col("is_test")).drop("is_test")


def balanced_rows(train: DataFrame, label: str = "label") -> DataFrame:
    """The distinct training rows, with weights that add up to the same for every label.

    That is what topping up each label with random copies of its own rows gives on average.
    The number of rows is bounded by the values that features and label can take.
    """
    distinct = train.groupBy(*SPEND_FEATURES, label).agg(F.count("*").alias("rows"))
    of_label = F.sum("rows").over(Window.partitionBy(label))
    return distinct.withColumn("weight", F.col("rows") / of_label).drop("rows")
