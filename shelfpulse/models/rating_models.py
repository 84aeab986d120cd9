"""Scorers trained on star ratings, with the ``review`` text as their only input.

Feature hashing avoids building a vocabulary and keeps the model size fixed. A saved model is a
plain Spark ML ``PipelineModel`` that loads without this package.
"""

import logging

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfpulse.functions import text
from shelfpulse.functions.polarity import clamp
from shelfpulse.operators.ratings import (
    MAX_STARS,
    NEUTRAL_STARS,
    get_non_neutral_reviews,
    get_rated_reviews,
)
from shelfpulse.storage.files import Location
from shelfpulse.streaming.sentiment import Scorer

log = logging.getLogger(__name__)

NUM_FEATURES = 2**16
HOLDOUT_MODULUS = 5
NEGATIONS = "not no never neither nor hardly barely cannot cant dont doesnt didnt isnt wasnt arent werent"

# Standardization is disabled so that rare words are regularized as strongly as common ones.
_TRAINING_PARAMS = {"regParam": 0.003, "standardization": False, "maxIter": 15}

# Merge each negation with the next token. Upper-casing first case-folds letters such as the sharp s.
_TERMS_SQL = rf"""
    SELECT *, array_remove(split(
        regexp_replace(
            regexp_replace(' ' || lower(upper(review)), r'[^a-z\s]+', ''),
            r'\s(?:{"|".join(NEGATIONS.split())})\s+', ' not_'),
        r'\s+'), '') AS terms
    FROM __THIS__
"""


def _fit(estimator: Estimator, examples: DataFrame) -> PipelineModel:
    if examples.isEmpty():
        raise ValueError("There are no rated reviews to learn from")
    stages: list[Transformer] = [
        SQLTransformer(statement=_TERMS_SQL),
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
    ]
    features = (
        PipelineModel(stages).transform(examples).select("features", "label").persist()
    )
    try:
        return PipelineModel([*stages, estimator.fit(features)])
    finally:
        features.unpersist()


def train_classifier(export: DataFrame, output_dir: str) -> DataFrame:
    """Train a positive/negative review classifier and return its predictions on the holdout set.

    ``output_dir`` must be a new directory. The ``model``, the ``held_out`` predictions and their
    metrics (``quality.json``) are written to it.
    """
    spark = export.sparkSession
    examples = get_non_neutral_reviews(export).withColumn(
        "label", F.col("is_positive").cast("double")
    )
    is_holdout = F.col("row_id") % HOLDOUT_MODULUS == 0
    estimator = LogisticRegression(family="binomial", **_TRAINING_PARAMS)
    _fit(estimator, examples.where(~is_holdout)).save(f"{output_dir}/model")

    # Reload the model: a newly fitted one references the session in its summary and cannot be serialized for tasks.
    model = PipelineModel.load(f"{output_dir}/model")
    predictions = classify(
        model, examples.where(is_holdout).select("row_id", "is_positive", "review")
    )
    predictions = predictions.drop("review")
    predictions.write.parquet(f"{output_dir}/held_out")
    predictions = spark.read.schema(predictions.schema).parquet(
        f"{output_dir}/held_out"
    )
    metrics = (Location(spark, output_dir) / "quality.json").remember(
        lambda: evaluate_predictions(predictions)
    )
    log.info("Classifier saved in %s, held-out quality %s", output_dir, metrics)
    return predictions


def classify(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add the ``probability`` that each review is positive, and the ``predicted`` class."""
    probability = vector_to_array("probability")[1]
    return model.transform(reviews).select(
        *reviews.columns,
        probability.alias("probability"),
        (probability >= 0.5).alias("predicted"),
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the row count, accuracy and area under the ROC curve of the predictions."""
    is_correct = F.col("predicted") == F.col("is_positive")
    num_rows, accuracy = predictions.agg(
        F.count("*"), F.avg(is_correct.cast("double"))
    ).first()
    labelled = predictions.withColumn("label", F.col("is_positive").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        "rows": num_rows,
        "accuracy": accuracy,
        "area_under_roc": evaluator.evaluate(labelled) if num_rows else None,
    }


def load_or_train_rating_scorer(export: DataFrame, model_dir: str) -> Scorer:
    """Return a scorer that predicts a review's rating, scaled from -1 (one star) to 1 (five stars).

    The first call trains the model on ``export`` and saves it. Later calls load it from
    ``model_dir``, so scores stay consistent across stream restarts.
    """
    model_root = Location(export.sparkSession, model_dir)

    def train() -> str:
        label = (F.col("stars") - NEUTRAL_STARS) / (MAX_STARS - NEUTRAL_STARS)
        model = _fit(
            LinearRegression(**_TRAINING_PARAMS),
            get_rated_reviews(export).withColumn("label", label),
        )
        name = f"model-{len(model_root.glob('model-*'))}"
        model.save((model_root / name).path)
        return name

    saved_model = PipelineModel.load(
        (model_root / (model_root / "current.json").remember(train)).path
    )

    def score(reviews: DataFrame) -> DataFrame:
        predictions = saved_model.transform(reviews.where(text.is_scorable("review")))
        return predictions.select(
            *reviews.columns,
            clamp(F.col("prediction")).cast("float").alias("sentiment"),
        )

    return score
