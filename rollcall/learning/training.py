"""Reproducible training and out-of-fold prediction without label leakage."""

import math
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.operators.relational import drop_nulls, union_all
from rollcall.session import run_concurrently
from rollcall.sources.scratch import materialize, materialize_and_measure

EXAMPLES_PER_TASK = 20_000
MAX_TASKS = 10_000
NUM_FOLDS = 3
# Training stops when the relative improvement in the loss falls below this value.
TOLERANCE = 1e-3
# Distributed floating-point sums vary slightly between runs; keep few enough digits to hide that.
SCORE_DIGITS = 4


class Examples(NamedTuple):
    """Deduplicated training rows with a ``weight`` column, and the number of tasks to train with."""

    rows: DataFrame
    tasks: int

    @classmethod
    def of(cls, df: DataFrame) -> "Examples":
        weighted_df = df.groupBy(df.columns).agg(F.count("*").alias("weight"))
        materialized_df, metrics = materialize_and_measure(
            weighted_df, examples=F.count("*")
        )
        num_tasks = math.ceil(metrics["examples"] / EXAMPLES_PER_TASK)
        return cls(materialized_df, min(max(num_tasks, 1), MAX_TASKS))

    def arranged(self) -> DataFrame:
        """Partition and sort the rows by value, so seeded training is reproducible on any cluster."""
        columns = self.rows.columns
        return self.rows.repartition(self.tasks, *columns).sortWithinPartitions(columns)


class CrossFitResult(NamedTuple):
    """Rows with out-of-fold class ``probabilities`` and, optionally, a model fit on all labels."""

    scored: DataFrame
    full_model: PipelineModel | None


def cross_fit(
    df: DataFrame,
    subject_col: str,
    num_classes: int,
    seed: int,
    with_full_model: bool = False,
) -> CrossFitResult:
    """Predict the class index ``target`` from the tokens in ``traits``, training on non-null targets.

    Rows are hashed into folds by ``subject_col``, and each row is scored by a logistic regression
    trained on the other folds, so no score depends on its own subject's labels.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), subject_col), F.lit(NUM_FOLDS))
    df = materialize(df.withColumn("fold", fold))
    examples = Examples.of(drop_nulls(df, "target").select("fold", "target", "traits"))

    def fit_excluding_fold(held_out_fold: int) -> PipelineModel:
        train_df = examples.rows.filter(F.col("fold") != held_out_fold).drop("fold")
        return _fit_pipeline(examples._replace(rows=train_df), num_classes)

    # Fold NUM_FOLDS does not exist, so holding it out trains the full model on all examples.
    models = run_concurrently(
        df.sparkSession, fit_excluding_fold, range(NUM_FOLDS + with_full_model)
    )
    scored_df = union_all(
        score(models[i], df.filter(F.col("fold") == i)) for i in range(NUM_FOLDS)
    )
    return CrossFitResult(
        scored_df.drop("fold"), models[NUM_FOLDS] if with_full_model else None
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``probabilities`` array column with one element per class."""
    probabilities = vector_to_array("probability").alias("probabilities")
    return model.transform(df).select(*df.columns, probabilities)


def _fit_pipeline(examples: Examples, num_classes: int) -> PipelineModel:
    spark = examples.rows.sparkSession
    # One featureless example per class acts as a weak prior and makes any set of labels trainable.
    prior_df = spark.range(num_classes, numPartitions=1).selectExpr(
        "id AS target", "array() AS traits", "1 AS weight"
    )
    train_df = examples._replace(rows=examples.rows.unionByName(prior_df)).arranged()
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=4096, binary=True
    )
    lr_model = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=0.003,
        standardization=False,
        tol=TOLERANCE,
        maxIter=2**31 - 1,
    ).fit(hashing_tf.transform(train_df))
    # Drop the training summary: it references the session, which is not always serializable.
    lr_model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return PipelineModel([hashing_tf, lr_model])
