"""Probability that the first-listed team wins, learned from pre-match attributes.

Features are known before a ball is bowled: both teams, whether the first team won the
toss, the toss decision, the short ground name, the match type and gender.  Categorical
values are one-hot encoded (unseen values get their own slot) and a regularised logistic
regression is fitted with MLlib, which trains with distributed tree aggregation - the
training set is never collected.

Matches with a declared result are labelled (1 when the first team won).  A fixed hash of
the document id puts about a fifth of them in a held-out ``test`` split, so the reported
accuracy does not depend on partitioning or run order.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.plans.clean import DOC_ID
from lakestar.plans.star import short_venue

CATEGORICAL = ["first_team", "second_team", "toss_decision", "venue_name", "match_type", "gender"]


def features(matches: DataFrame, test_buckets: int = 5) -> DataFrame:
    declared = F.col("match_result") == "Result declared"
    label = F.when(declared, (F.col("winner") == F.col("first_team")).cast("double"))
    split = F.when(F.pmod(F.xxhash64(*DOC_ID), F.lit(test_buckets)) == 0, F.lit("test")).otherwise(F.lit("train"))
    return matches.select(
        *DOC_ID,
        "match_type_number",
        *[F.coalesce(F.col(c), F.lit("NA")).alias(c) for c in ("first_team", "second_team", "toss_decision", "match_type", "gender")],
        F.coalesce(short_venue(F.col("venue")), F.lit("NA")).alias("venue_name"),
        F.coalesce((F.col("toss_winner") == F.col("first_team")).cast("double"), F.lit(0.0)).alias("first_won_toss"),
        label.alias("label"),
        split.alias("split"),
    )


def result_model(matches: DataFrame, reg_params=(0.01, 0.1, 1.0, 10.0), max_iter: int = 50, seed: int = 7) -> DataFrame:
    """Per match: split, label (NULL without a declared result) and P(first team wins).

    The regularisation strength is chosen among ``reg_params`` by log loss
    on a validation quarter of the training split; the test split is never looked at.
    """
    data = features(matches)
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + ["first_won_toss"], outputCol="features")
    lr = LogisticRegression(elasticNetParam=0.0, maxIter=max_iter)
    pipeline = Pipeline(stages=[*indexers, encoder, assembler, lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    tuner = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(metricName="logLoss"),
        trainRatio=0.75,
        seed=seed,
    )
    train = data.filter((F.col("split") == "train") & F.col("label").isNotNull())
    scored = tuner.fit(train).bestModel.transform(data)
    return scored.select(
        *DOC_ID,
        "match_type_number",
        "first_team",
        "second_team",
        "split",
        "label",
        vector_to_array("probability")[1].alias("p_first_team_wins"),
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Accuracy and log loss per split over labelled matches (one small aggregate)."""
    p = F.greatest(F.least(F.col("p_first_team_wins"), F.lit(1 - 1e-9)), F.lit(1e-9))
    loss = -(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))
    hit = ((F.col("p_first_team_wins") >= 0.5).cast("double") == F.col("label")).cast("double")
    return (
        scored.filter(F.col("label").isNotNull())
        .groupBy("split")
        .agg(F.count(F.lit(1)).alias("matches"), F.avg(hit).alias("accuracy"), F.avg(loss).alias("log_loss"))
    )
