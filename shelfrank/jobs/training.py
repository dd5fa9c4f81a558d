"""Train the relevance model. The output folder contains the ``model`` and a ``report`` of its holdout error."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators import ranker
from shelfrank.session import run_concurrently
from shelfrank.sources.workspace import materialize

_REPORT_SCHEMA = (
    "n_training bigint, n_held_out bigint, model_mse double, baseline_mse double"
)


def train_ranker(examples: DataFrame, path: str) -> DataFrame:
    """Train on labelled pairs with features, save to the new folder ``path``, and return each pair's prediction."""
    examples = materialize(ranker.with_holdout_flag(examples))
    model = ranker.fit(examples.where("NOT held_out"))
    predictions = ranker.predict(model, examples)
    run_concurrently(
        examples.sparkSession,
        lambda: model.save(f"{path}/model"),
        lambda: ranker.compute_holdout_mse(predictions).write.json(f"{path}/report"),
    )
    return predictions


def load_ranker(path: str) -> PipelineModel:
    """Load the model saved by ``train_ranker``, for use with ``ranker.predict``."""
    return PipelineModel.load(f"{path}/model")


def read_ranker_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the one-row report of holdout MSE for the model and for a baseline that predicts the training mean."""
    return spark.read.json(f"{path}/report", _REPORT_SCHEMA)
