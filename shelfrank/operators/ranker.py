"""A relevance model trained on rater grades to combine lexical and dense features."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.encoders import Encoder
from shelfrank.operators.fusion import with_cosine
from shelfrank.operators.pair_scoring import pair_score, with_shared_terms
from shelfrank.operators.query_batch import QueryBatch

FEATURES = ("lexical", "coverage", "cosine")
WORST_GRADE, BEST_GRADE = 0.0, 3.0
# Hold out one in every N queries. Splitting by query ensures the model is evaluated on unseen queries.
HOLDOUT_MODULUS = 5


def with_pair_features(
    batch: QueryBatch, pairs: DataFrame, queries: DataFrame, encoder: Encoder
) -> DataFrame:
    """Add model features to pairs of query and indexed product, using only the query text and product name."""
    features = {
        "lexical": F.log1p(pair_score(batch.index.corpus)),
        "coverage": F.aggregate(
            "shared",
            F.lit(0.0),
            lambda total, term: total + term.occurrences / term.query_len,
        ),
    }
    lexical_features = (
        with_shared_terms(batch, pairs).withColumns(features).drop("shared", "doc_len")
    )
    return with_cosine(lexical_features, queries, encoder).select(
        *pairs.columns, *FEATURES
    )


def with_holdout_flag(examples: DataFrame) -> DataFrame:
    """Add a ``held_out`` flag marking the examples to exclude from training."""
    return examples.withColumn("held_out", F.col("query_id") % HOLDOUT_MODULUS == 0)


def fit(train_df: DataFrame) -> PipelineModel:
    """Fit a ridge regression of ``mean_grade`` on polynomial features, in one pass over the examples.

    If the training set is empty, the model predicts the midpoint of the grade scale.
    """
    if train_df.isEmpty():
        midpoint = (WORST_GRADE + BEST_GRADE) / 2
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, DOUBLE({midpoint}) AS prediction FROM __THIS__"
                )
            ]
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="evidence"),
        PolynomialExpansion(degree=3, inputCol="evidence", outputCol="features"),
        LinearRegression(labelCol="mean_grade", solver="normal", regParam=0.001),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add the ``predicted`` grade, clipped to the grade scale."""
    grade = F.least(F.greatest("prediction", F.lit(WORST_GRADE)), F.lit(BEST_GRADE))
    return model.transform(examples).select(*examples.columns, grade.alias("predicted"))


def compute_holdout_mse(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout MSE of the model and of a baseline that always predicts the training mean."""
    held_out = F.col("held_out")
    grade = F.col("mean_grade")
    bias = F.avg(F.when(held_out, grade)) - F.avg(F.when(~held_out, grade))
    return predictions.agg(
        F.count_if(~held_out).alias("n_training"),
        F.count_if(held_out).alias("n_held_out"),
        F.avg(F.when(held_out, (F.col("predicted") - grade) ** 2)).alias("model_mse"),
        (F.var_pop(F.when(held_out, grade)) + bias**2).alias("baseline_mse"),
    )
