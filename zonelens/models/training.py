"""Shared model utilities: feature hashing, training, persistence and evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from zonelens import files
from zonelens.lineage import checkpoint
from zonelens.sources.stored import BASE, next_part_path, require_parts


def build_feature_hasher(columns: Sequence[str], size: int) -> FeatureHasher:
    """Build a feature hasher. Hashing needs no vocabulary and handles nulls and unseen categories."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=size
    )


def add_prior_examples(examples: DataFrame, weight: float) -> DataFrame:
    """Add two featureless examples, labelled 0 and 1, so that training succeeds on empty or single-class data."""
    prior = (
        examples.sparkSession.range(2, numPartitions=1)
        .toDF("label")
        .withColumn("weight", lit(weight))
    )
    # Floating-point sums are order-dependent, so sort to make training reproducible.
    return checkpoint(
        examples.unionByName(prior, allowMissingColumns=True).sortWithinPartitions(
            *examples.columns
        )
    )


def fit_classifier(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, size: int
) -> PipelineModel:
    """Fit a logistic regression on the boolean `label_col`, aggregating duplicate examples into weighted rows."""
    examples = df.groupBy(
        *feature_cols, col(label_col).cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=50, tol=1e-4
    )
    return Pipeline(stages=[build_feature_hasher(feature_cols, size), regression]).fit(
        add_prior_examples(examples, 0.5)
    )


def with_risk_score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the classifier's positive-class probability as `risk`."""
    return model.transform(df).select(
        *df.columns, F.round(vector_to_array("probability")[1], 9).alias("risk")
    )


def evaluate_auc(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the count of labelled holdout rows and their ROC AUC (null unless both classes occur)."""
    holdout = scored.filter(col("held_out") & col(label_col).isNotNull())
    score_counts = checkpoint(
        holdout.groupBy("risk", col(label_col).cast("double").alias("label")).count()
    )
    counts_by_label = dict(score_counts.groupBy("label").sum("count").collect())
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="risk", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(score_counts) if len(counts_by_label) == 2 else None
    return scored.sparkSession.range(1, numPartitions=1).select(
        lit(sum(counts_by_label.values())).cast("bigint").alias("held_out_rows"),
        lit(auc).cast("double").alias("area_under_roc"),
    )


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> PipelineModel:
    """Save `model` as a new version under `path` and return the reloaded copy."""
    model_dir = next_part_path(spark, path, BASE)
    model.save(model_dir)
    files.create_empty_file(spark, f"{model_dir}/_SUCCESS")
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest fully written model under `path`."""
    return PipelineModel.load(require_parts(spark, path)[0])
